"""Profiling the files named in a table of paths.

A path names a file when, with one leading ``file:`` removed, it equals a
listed file's path (also without ``file:``), byte for byte.  Of several
versions the newest is used.  The job never shuffles file bytes: requested
paths are reduced to distinct keys first, the newest version per key is
chosen on narrow listing rows, and the bytes are fetched where they lie, by
a broadcast of those (key, time) pairs, in parts if they are many.  Each distinct file is
parsed once; the per-key results are then attached to every request with a
skew-safe lookup, because a handful of paths may account for a large share
of all requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.functions.paths import file_id, is_pdf, normalize_path
from quire.operators.joins import join_in_place, skew_safe_lookup
from quire.operators.pdf_udfs import page_count
from quire.operators.spread import spread_small_input
from quire.schemas import NOT_FOUND_PREFIX, NOT_PDF_ERROR, TOO_LARGE_PREFIX
from quire.session import materialize


def _requested_keys(paths: DataFrame, path_col: str) -> DataFrame:
    """Distinct non-NULL path keys of a request table, written once."""
    keys = (paths.where(F.col(path_col).isNotNull())
            .select(normalize_path(path_col).alias("_key")).distinct())
    return materialize(keys, "requested-keys")


def file_matches(paths: DataFrame, files: DataFrame, path_col: str = "path") -> DataFrame:
    """``paths`` plus ``found``: whether a listed file stands behind each path.

    Compared byte for byte after removing one leading ``file:`` on both sides;
    case, white space and other schemes count.  The listing is filtered by
    the distinct requested keys (a size-checked broadcast), so a listing far
    larger than the requests is never shuffled.
    """
    wanted = _requested_keys(paths, path_col)
    found = materialize(files.select(normalize_path("path").alias("_key"))
                        .transform(lambda listed: join_in_place(listed, wanted, ["_key"]))
                        .distinct().withColumn("_found", F.lit(True)), "found-keys")
    req = paths.withColumn("_key", normalize_path(path_col))
    out = skew_safe_lookup(req, found, "_key", "left")
    return out.withColumn("found", F.coalesce(F.col("_found"), F.lit(False))).drop("_key", "_found")


def profile_distinct_paths(paths: DataFrame, files: DataFrame, path_col: str = "path",
                           size_limit: int | None = None) -> DataFrame:
    """One row per distinct path key that names a listed file: ``_key``,
    ``modificationTime`` (of the newest version) and, for names ending in
    ``.pdf``, ``length``, ``total_pages`` and ``parse_error``.

    Only the newest version of each PDF named is read and parsed, once.
    Written once under the checkpoint folder, so the parse runs once however
    often the result is used.
    """
    wanted = _requested_keys(paths, path_col)
    listed = files.select(normalize_path("path").alias("_key"), "modificationTime")
    newest = (join_in_place(listed, wanted, ["_key"])
              .groupBy("_key").agg(F.max("modificationTime").alias("modificationTime")))
    newest = materialize(newest, "newest-versions")
    with_bytes = join_in_place(
        spread_small_input(files).withColumn("_key", normalize_path("path")).where(is_pdf(F.col("_key"))),
        newest.where(is_pdf(F.col("_key"))), ["_key", "modificationTime"])
    too_big = (F.col("length") > F.lit(int(size_limit))) if size_limit is not None else F.lit(False)
    parsed = with_bytes.select(
        "_key", "length", too_big.alias("_too_big"),
        page_count(F.when(~too_big, F.col("content"))).alias("_p"))
    per_pdf = (parsed.select(
        "_key", F.col("length").cast("bigint").alias("length"),
        F.col("_p.total_pages").alias("total_pages"),
        F.when(F.col("_too_big"),
               F.lit(f"{TOO_LARGE_PREFIX}: over the limit of {size_limit} bytes"))
        .otherwise(F.col("_p.error")).alias("parse_error"))
        # repeated listings of one version parse alike; keep one row per key
        .groupBy("_key").agg(F.max_by(F.struct("length", "total_pages", "parse_error"),
                                      F.struct(F.col("total_pages").isNotNull(), "length"))
                             .alias("_r"))
        .select("_key", "_r.*"))
    return materialize(newest.join(per_pdf, "_key", "left"), "path-profiles")


def profile_path_table(requests: DataFrame, files: DataFrame, path_col: str = "path",
                       size_limit: int | None = None) -> DataFrame:
    """Profile the file behind every row of ``requests``.

    Keeps the columns of ``requests`` other than the path and adds the nine
    result columns.  Outcomes: NULL or non-``.pdf`` path, ``Path is not a PDF
    file.``; no file behind it, ``PDF not found: <path without file:>``;
    then the parse as in :func:`quire.operators.profile.profile`.  The
    modification time (and so the id) is the named file's whenever a file
    stands behind the path, whatever its name.
    """
    per_key = profile_distinct_paths(requests, files, path_col, size_limit)
    req = requests.withColumn("_key", normalize_path(path_col))
    joined = skew_safe_lookup(req, per_key, "_key", "left")
    pdf = F.col(path_col).isNotNull() & is_pdf(F.col(path_col))
    found = F.col("modificationTime").isNotNull()
    error = (F.when(~pdf, F.lit(NOT_PDF_ERROR))
             .when(~found, F.concat(F.lit(NOT_FOUND_PREFIX), F.col("_key")))
             .otherwise(F.col("parse_error")))
    others = [c for c in requests.columns if c != path_col]
    return joined.select(
        *others,
        file_id("modificationTime", path_col).alias("id"),
        "modificationTime",
        F.col(path_col).alias("path"),
        F.when(pdf & found, F.col("length")).alias("size_bytes"),
        F.when(pdf & found, F.col("total_pages")).alias("total_pages"),
        F.lit(False).alias("trimmed"),
        F.lit(None).cast("string").alias("trimmed_path"),
        F.lit(None).cast("int").alias("pages_after_trim"),
        error.alias("error"),
    )
