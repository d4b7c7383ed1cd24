"""Reports over profile rows, the listing and the result table.

All are plain DataFrame plans: aggregations run with map-side partial
aggregation, so a folder, path or error class holding a large share of rows
collapses before the shuffle; top-k lists use ``orderBy().limit()``, which
Spark runs as a per-partition top-k followed by a small merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quire.functions.paths import is_pdf, normalize_path, trimmed_path, utc_text
from quire.operators.joins import skew_safe_lookup

# Page-count buckets of the histogram: (low, high), high None = no bound.
PAGE_BUCKETS = [(1, 1), (2, 5), (6, 10), (11, 20), (21, 50), (51, 100), (101, 500), (501, None)]
# Page limits compared by the trim plan.
TRIM_PLAN_LIMITS = [1, 3, 5, 10, 20, 50]


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row per file version (``id``); repeated listings collapse."""
    return rows.dropDuplicates(["id"])


def readable(rows: DataFrame) -> DataFrame:
    return one_per_id(rows).where(F.col("total_pages").isNotNull())


def page_count_histogram(profile_rows: DataFrame) -> DataFrame:
    """Files per page-count bucket, every bucket present even when empty."""
    pages = F.col("total_pages")
    low = None
    for lo, hi in PAGE_BUCKETS:
        cond = pages >= lo if hi is None else pages.between(lo, hi)
        low = F.when(cond, F.lit(lo)) if low is None else low.when(cond, F.lit(lo))
    counts = (readable(profile_rows).groupBy(low.alias("bucket_low"))
              .agg(F.count(F.lit(1)).alias("files")))
    # every bucket is produced from a fixed 8-element array, no extra input
    spec = counts.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(lo).alias("bucket_low"), F.lit(hi).cast("int").alias("bucket_high"))
        for lo, hi in PAGE_BUCKETS])))
    return (F.broadcast(spec).join(counts, "bucket_low", "left")
            .select(F.col("bucket_low").cast("int"), "bucket_high",
                    F.coalesce(F.col("files"), F.lit(0)).cast("bigint").alias("files")))


def largest_documents(profile_rows: DataFrame, k: int = 10) -> DataFrame:
    """The k readable PDFs with the most pages (ties: path, then time)."""
    top = (readable(profile_rows)
           .orderBy(F.col("total_pages").desc(), F.col("path").asc(),
                    F.col("modificationTime").asc())
           .limit(k))
    rank = F.row_number().over(Window.orderBy(
        F.col("total_pages").desc(), F.col("path").asc(), F.col("modificationTime").asc()))
    return top.select(rank.cast("int").alias("rank"), "id", "path", "modificationTime",
                      "total_pages", "size_bytes")


def approx_page_quantiles(profile_rows: DataFrame, quantiles=(0.5, 0.9, 0.99),
                          accuracy: int = 10_000) -> DataFrame:
    """Median and upper percentiles of page counts, within 1/accuracy of rank."""
    qs = [float(q) for q in quantiles]
    agg = readable(profile_rows).agg(
        F.percentile_approx("total_pages", qs, accuracy).alias("v"))
    return agg.select(F.posexplode("v").alias("i", "total_pages")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"),
        F.col("total_pages").cast("int").alias("total_pages"))


def trim_plan(profile_rows: DataFrame, limits=TRIM_PLAN_LIMITS) -> DataFrame:
    """Files cut and pages kept/removed for several page limits, one pass."""
    p = F.col("total_pages")
    aggs = [F.count(F.lit(1)).alias("files")]
    for n in limits:
        aggs += [F.sum(F.when(p > n, 1).otherwise(0)).alias(f"over_{n}"),
                 F.sum(F.least(p, F.lit(n))).alias(f"kept_{n}"),
                 F.sum(F.greatest(p - n, F.lit(0))).alias(f"removed_{n}")]
    one = readable(profile_rows).agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(n).cast("int").alias("max_pages"),
        F.col("files").cast("bigint").alias("files"),
        F.coalesce(F.col(f"over_{n}"), F.lit(0)).cast("bigint").alias("files_over"),
        F.coalesce(F.col(f"kept_{n}"), F.lit(0)).cast("bigint").alias("pages_kept"),
        F.coalesce(F.col(f"removed_{n}"), F.lit(0)).cast("bigint").alias("pages_removed"))
        for n in limits])
    return one.select(F.inline(rows))


def daily_landing_summary(profile_rows: DataFrame) -> DataFrame:
    """Per UTC day of modification: file versions, bytes, pages, errors.

    ``profile_rows`` must carry the listing's ``length``.
    """
    day = F.to_date(F.substring(utc_text("modificationTime"), 1, 10))
    return (one_per_id(profile_rows).groupBy(day.alias("day"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("bytes"),
                 F.coalesce(F.sum("total_pages"), F.lit(0)).cast("bigint").alias("pages"),
                 F.count("error").alias("errors")))


def folder_of(path: str) -> F.Column:
    """Path up to, not including, its last '/'."""
    c = F.col(path)
    return F.substring(c, F.lit(1),
                       F.length(c) - F.length(F.substring_index(c, "/", -1)) - F.lit(1))


def folder_summary(profile_rows: DataFrame) -> DataFrame:
    """Per source folder: file versions, bytes, pages and errors."""
    return (one_per_id(profile_rows).groupBy(folder_of("path").alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"),
                 F.coalesce(F.sum("total_pages"), F.lit(0)).cast("bigint").alias("pages"),
                 F.count("error").alias("errors")))


def copy_coverage(profile_rows: DataFrame, dest_entries: DataFrame, source_root: str, dest_root: str) -> DataFrame:
    """Per source folder: readable file versions, and how many of them have a
    copy from later than themselves."""
    readable = one_per_id(profile_rows).where("total_pages IS NOT NULL").select(
        "path", "modificationTime", trimmed_path("path", source_root, dest_root).alias("target"))
    copies = dest_entries.where("NOT is_dir").groupBy(F.col("path").alias("target")).agg(
        F.max("modificationTime").alias("copied"))
    return (readable.join(copies, "target", "left").groupBy(folder_of("path").alias("folder"))
            .agg(F.count(F.lit(1)).alias("versions"), F.count_if(F.col("copied") > F.col("modificationTime"))
                 .alias("covered"))
            .withColumn("coverage", F.col("covered") / F.col("versions")))


def requests_before_landing(requests: DataFrame, listing: DataFrame) -> DataFrame:
    """Per collection: requests made before the newest version of their file
    landed, after it, and for files that never did."""
    landed = listing.groupBy(normalize_path("path").alias("key")).agg(F.max("modificationTime").alias("landed_at"))
    asked = requests.select("collection", "requested_at", normalize_path("path").alias("key"))
    return (skew_safe_lookup(asked, landed, "key").groupBy("collection")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count_if(F.col("landed_at") > F.col("requested_at")).alias("early"),
                 F.count_if(F.col("landed_at") <= F.col("requested_at")).alias("landed"),
                 F.count_if(F.col("landed_at").isNull()).alias("missing")))


def error_class(error) -> F.Column:
    """Text before the first ':' (or all of it), without surrounding white space."""
    e = F.col(error) if isinstance(error, str) else error
    return F.regexp_replace(F.substring_index(e, ":", 1), r"(?U)^\s+|\s+$", "")


def error_summary(result: DataFrame) -> DataFrame:
    """Failed result rows per kind of error: rows and distinct file versions."""
    return (result.where(F.col("error").isNotNull())
            .groupBy(error_class("error").alias("error_class"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids")))


def request_outcome_summary(request_rows: DataFrame) -> DataFrame:
    """Per collection: requests by outcome and the pages readable ones hand on."""
    err = F.col("error")
    return (request_rows.groupBy("collection")
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.count(F.when(err.isNull(), 1)).alias("readable"),
                 F.count(F.when(err == "Path is not a PDF file.", 1)).alias("not_pdf"),
                 F.count(F.when(err.startswith("PDF not found"), 1)).alias("not_found"),
                 F.count(F.when(err.startswith("Unreadable PDF"), 1)).alias("unreadable"),
                 F.coalesce(F.sum(F.when(err.isNull(), F.col("total_pages"))), F.lit(0))
                 .cast("bigint").alias("pages")))


def top_requested_paths(requests: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested non-NULL paths, compared exactly."""
    counts = (requests.where(F.col("path").isNotNull()).groupBy("path")
              .agg(F.count(F.lit(1)).alias("n_requests")))
    top = counts.orderBy(F.col("n_requests").desc(), F.col("path").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n_requests").desc(), F.col("path").asc()))
    return top.select(rank.cast("int").alias("rank"), "path", "n_requests")


def overwritten_files(listing: DataFrame) -> DataFrame:
    """Paths with two or more distinct modification times."""
    return (listing.groupBy("path")
            .agg(F.countDistinct("modificationTime").alias("versions"),
                 F.min("modificationTime").alias("first_time"),
                 F.max("modificationTime").alias("last_time"))
            .where(F.col("versions") >= 2))


def misnamed_pdfs(files: DataFrame) -> DataFrame:
    """Files whose name is not ``.pdf`` but whose bytes start with ``%PDF-``."""
    magic = F.substring(F.col("content"), 1, 5) == F.lit(bytearray(b"%PDF-"))
    return (files.where(~is_pdf(F.col("path")) & F.coalesce(magic, F.lit(False)))
            .select("path", "modificationTime", "length"))


def flat_name_collisions(listing: DataFrame) -> DataFrame:
    """Base names shared by two or more distinct ``.pdf`` paths.

    The sorted list of paths is the report's content; ``collect_set`` runs as
    a partial aggregate, so repeated rows collapse before the shuffle.
    """
    paths = listing.where(is_pdf(F.col("path"))).select("path").distinct()
    base = F.substring_index(F.col("path"), "/", -1)
    return (paths.groupBy(base.alias("base_name"))
            .agg(F.count(F.lit(1)).alias("n_paths"),
                 F.array_sort(F.collect_list("path")).alias("paths"))
            .where(F.col("n_paths") >= 2))


def content_duplicates(files: DataFrame) -> DataFrame:
    """Byte-identical files landed under two or more paths.

    One row per SHA-256 of the bytes shared by several distinct paths: how
    many listing rows and distinct paths carry it, their size, and the first
    path in code-point order.  Such files need one parse and one copy only.
    The distinct count runs as a two-level aggregation, so one content
    shared by a third of all rows never lands on a single task.
    """
    digest = F.sha2(F.col("content"), 256)
    return (files.groupBy(digest.alias("content_sha256"))
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.countDistinct("path").alias("n_paths"),
                 F.max("length").alias("length"),
                 F.min("path").alias("first_path"))
            .where(F.col("n_paths") >= 2))


def trim_savings(trimmed: DataFrame) -> DataFrame:
    """What trimming saves, per source folder, before any copy is written.

    ``trimmed`` is :func:`quire.operators.profile.trimmed_rows` output: one
    row per file with the copy's bytes.  Per folder: readable PDFs, their
    pages and bytes, and the pages and bytes of their copies.  Repeated
    listings of one file version count once.
    """
    rows = (trimmed.where(F.col("copy").isNotNull())
            .select("id", "path", "size_bytes", "total_pages", "copy_pages",
                    F.octet_length("copy").cast("bigint").alias("copy_bytes"))
            .dropDuplicates(["id"]))
    return (rows.groupBy(folder_of("path").alias("folder"))
            .agg(F.count(F.lit(1)).alias("files"),
                 F.sum("total_pages").cast("bigint").alias("pages"),
                 F.sum("copy_pages").cast("bigint").alias("pages_kept"),
                 F.sum("size_bytes").cast("bigint").alias("bytes"),
                 F.sum("copy_bytes").cast("bigint").alias("copy_bytes")))
