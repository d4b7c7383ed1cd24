"""Jobs that decide which trimmed copies are needed, and write just those.

What is to be written is settled on narrow rows (paths, times, digests) before
any file is parsed, and files are parsed where they lie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.paths import is_pdf, normalize_path, trimmed_path
from quire.operators.joins import join_in_place, skew_safe_lookup
from quire.operators.pdf_udfs import trim_files
from quire.operators.profile import check_trim_arguments, profile_and_trim
from quire.operators.spread import spread_small_input
from quire.session import materialize
from quire.sinks.copies import commit_copies, stage_copies
from quire.sources.path_table import profile_path_table
from quire.sources.storage import Mounts


def outdated_files(files: DataFrame, copies: DataFrame, source_root: str, dest_root: str) -> DataFrame:
    """``path`` and ``modificationTime`` of the newest version of every PDF that
    has no copy, or none from later than itself.  ``copies`` lists the regular
    files under the destination."""
    newest = files.where(is_pdf()).groupBy("path").agg(F.max("modificationTime").alias("modificationTime"))
    newest = newest.withColumn("target", trimmed_path("path", source_root, dest_root))
    copied = copies.groupBy(F.col("path").alias("target")).agg(F.max("modificationTime").alias("copied"))
    return (newest.join(copied, "target", "left")
            .where(F.col("copied").isNull() | (F.col("copied") <= F.col("modificationTime")))
            .select("path", "modificationTime"))


def retrim_outdated(files: DataFrame, copies: DataFrame, source_root: str, dest_root: str, max_pages: int = 10,
                    mounts: Mounts | None = None) -> DataFrame:
    """Write the copies that are missing or older than their file, and return one
    result row for each of these files.

    Other files under the destination aren't touched, and neither is the copy of
    a file whose newest version is unreadable.  Of several rows of one version,
    one counts.  Run again with a new listing of the copies, it takes only files
    that had an error.
    """
    check_trim_arguments(source_root, dest_root, max_pages)
    wanted = materialize(outdated_files(files, copies, source_root, dest_root), "outdated-files")
    chosen = join_in_place(files, wanted, ["path", "modificationTime"])
    return profile_and_trim(chosen, source_root, dest_root, max_pages, mounts=mounts).dropDuplicates(["path"])


def _folder(collection: Column) -> Column:
    """A folder's name for any text: readable, and never a way out of the destination."""
    return F.concat(F.lit("collection="), F.url_encode(F.coalesce(collection, F.lit(""))))


def hand_off(requests: DataFrame, files: DataFrame, dest_root: str, max_pages: int = 10,
             mounts: Mounts | None = None) -> tuple[DataFrame, DataFrame]:
    """Give each collection the documents that it asked for, each of them once.

    ``requests`` has ``request_id``, ``path`` and ``collection``.  Files of the
    same bytes are one document, which is parsed once and written to all
    collections that want it.  The first result has a row per collection and
    document: ``collection``, ``path`` (the smallest asked for), ``requests``,
    ``paths``, ``total_pages``, ``pages_handed_on``, ``copy_path`` and
    ``write_error``.  The second is the quarantine: ``request_id`` and ``error``
    of every request without a readable file.
    """
    check_trim_arguments(None, dest_root, max_pages)
    profiled = materialize(profile_path_table(requests.select("request_id", "collection", "path"), files)
                           .withColumn("key", normalize_path("path")), "profiled-requests")
    readable = profiled.where("error IS NULL")
    wanted = materialize(readable.select("key", "modificationTime").distinct(), "wanted-files")
    listed = spread_small_input(files).withColumn("key", normalize_path("path"))
    documents = materialize(join_in_place(listed, wanted, ["key", "modificationTime"]).groupBy("key").agg(
        F.min(F.struct("path", F.sha2("content", 256).alias("digest"), "modificationTime")).alias("file"))
        .select("key", F.col("file.path").alias("file"), "file.digest", F.col("file.modificationTime").alias("time")),
        "documents")

    asked = readable.groupBy("collection", "key").agg(F.count(F.lit(1)).alias("requests"),
                                                      F.first("total_pages").alias("total_pages"))
    rows = materialize(
        skew_safe_lookup(asked, documents, "key", "inner").groupBy("collection", "digest").agg(
            F.min("file").alias("path"), F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("paths"),
            F.first("total_pages").alias("total_pages"))
        .withColumn("pages_handed_on", F.least(F.lit(max_pages), "total_pages"))
        .withColumn("copy_path", F.concat(F.lit(dest_root.rstrip("/") + "/"), _folder(F.col("collection")),
                                          F.lit("/"), "digest", F.lit(".pdf"))), "documents-by-collection")

    # one file stands for each document, with all places that it goes to
    places = rows.groupBy("digest").agg(F.collect_list("copy_path").alias("targets"))
    sources = materialize(documents.groupBy("digest").agg(F.min(F.struct("key", "time")).alias("file"))
                          .join(places, "digest").select(
                              "digest", "targets", "file.key", F.col("file.time").alias("modificationTime")), "sources")
    found = join_in_place(listed, sources, ["key", "modificationTime"], "inner")
    copies = trim_files(found.select("digest", "modificationTime", "targets", "content"), max_pages).select(
        F.col("digest").alias("id"), "modificationTime", F.explode("targets").alias("target"), "copy",
        F.coalesce("parse_error", "copy_error").alias("copy_error"))
    written = materialize(stage_copies(copies, mounts), "handed-on")
    commit_copies(written, mounts)
    failed = written.groupBy(F.col("target").alias("copy_path")).agg(F.max("write_error").alias("write_error"))
    return (rows.join(failed, "copy_path", "left").select(
        "collection", "path", "requests", "paths", "total_pages", "pages_handed_on", "copy_path", "write_error"),
            profiled.where("error IS NOT NULL").select("request_id", "error"))
