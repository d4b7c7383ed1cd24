"""Named jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``pdf_files``, ``path_requests``, ``inventory_history``, ``dest_entries``,
``job_settings``, each ``<name>.parquet``) and returns a DataFrame.  They are
the everyday questions a team running the PDF ingest asks: profile the
landing zone, check a table of paths, tidy the result table, plan a page
limit.  Jobs that write files or run streams live in
:mod:`quire.streaming.ingest` and :mod:`quire.operators.profile`, and take
explicit locations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.paths import (
    file_id,
    file_size,
    flat_trimmed_path,
    is_pdf,
    normalize_path,
    trimmed_path,
)
from quire.operators import profile as prof
from quire.operators.pdf_udfs import page_count, trim_pages
from quire.operators.settings import settings_mismatch, validate_settings
from quire.operators.spread import spread_small_input
from quire.plans import inventory as inv
from quire.plans import reports
from quire.sources.files import file_listing, with_listing_order
from quire.sources.path_table import file_matches, profile_path_table

# Where the landing zone and the copy destination are published.
SOURCE_ROOT = "file:/mnt/landing"
DEST_ROOT = "file:/mnt/trimmed"
# Page limit of the trimming jobs.
PAGE_LIMIT = 10
# Size limit of the guarded profile, in bytes.
SIZE_LIMIT = 65_536


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _files(spark, d):
    return table(spark, d, "pdf_files")


def _profiled(spark, d, keep=()):
    return prof.profile(_files(spark, d), keep=keep)


# -- per-file operators -------------------------------------------------------

def profile_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, page count and error for every landed file; writes nothing."""
    return _profiled(spark, tables_dir)


def flatten_profile_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The profile as one struct per file, expanded into the nine columns."""
    p = _profiled(spark, tables_dir)
    nested = p.select("id", "modificationTime",
                      F.struct(*[c for c in p.columns if c not in ("id", "modificationTime")])
                      .alias("profile"))
    return prof.flatten_profile(nested)


def file_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte size of each file; NULL when the name is not ``.pdf``."""
    return _files(spark, tables_dir).select(
        "path", "modificationTime", file_size("path", "length").alias("size_bytes"))


def page_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Page count (or unreadable error) of every file named ``.pdf``."""
    f = spread_small_input(_files(spark, tables_dir)).where(is_pdf(F.col("path")))
    return (f.select("path", "modificationTime", page_count(F.col("content")).alias("_p"))
            .select("path", "modificationTime", "_p.total_pages", "_p.error"))


def trimmed_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each readable PDF, a new PDF of its first pages, and the copy's
    page count read back from the copy's own bytes."""
    f = spread_small_input(_files(spark, tables_dir)).where(is_pdf(F.col("path")))
    t = (f.select("path", "modificationTime", trim_pages(F.col("content"), PAGE_LIMIT).alias("_t"))
         .where(F.col("_t.copy").isNotNull())
         .select("path", "modificationTime", F.col("_t.total_pages").alias("total_pages"),
                 F.col("_t.copy").alias("copy")))
    return (t.withColumn("_c", page_count(F.col("copy")))
            .select("path", "modificationTime", "total_pages", "copy",
                    F.col("_c.total_pages").alias("copy_pages")))


def file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifier of each file version (time-zone independent MD5)."""
    return _files(spark, tables_dir).select(
        "path", "modificationTime", file_id("modificationTime", "path").alias("id"))


def copy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy path per file: destination, subfolder 'ai ready', relative path."""
    return _files(spark, tables_dir).select(
        "path", trimmed_path("path", SOURCE_ROOT, DEST_ROOT, "ai ready").alias("trimmed_path"))


def flat_copy_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy path per file in the flat layout (base name only)."""
    return _files(spark, tables_dir).select(
        "path", flat_trimmed_path("path", DEST_ROOT).alias("trimmed_path"))


def local_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested paths with a leading ``file:`` scheme removed."""
    return table(spark, tables_dir, "path_requests").select(
        "request_id", "path", normalize_path("path").alias("local_path"))


def pdf_name_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each requested path ends in ``.pdf`` in any letter case."""
    return table(spark, tables_dir, "path_requests").select(
        "request_id", is_pdf("path").alias("is_pdf"))


def requested_file_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a listed file stands behind each requested path."""
    req = table(spark, tables_dir, "path_requests").select("request_id", "path")
    return file_matches(req, _files(spark, tables_dir)).select("request_id", "found")


def listing_without_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modification time, path and length; the content column is never read."""
    return file_listing(_files(spark, tables_dir))


def size_guarded_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile in which PDFs over 64 KiB are reported, never parsed."""
    return prof.profile(_files(spark, tables_dir), size_limit=SIZE_LIMIT)


def encrypted_pdf_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of encrypted PDFs, opening those whose user password is empty."""
    f = _files(spark, tables_dir)
    encrypted = F.expr("instr(cast(content as string), '/Encrypt') > 0")
    return prof.profile(f.where(is_pdf(F.col("path")) & encrypted), open_empty_password=True)


# -- tables of paths -----------------------------------------------------------

def profile_requested_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the file behind every path request; missing files are error rows."""
    req = table(spark, tables_dir, "path_requests").select("request_id", "path")
    return profile_path_table(req, _files(spark, tables_dir))


def profile_distinct_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct requested path profiled once, with its request count."""
    req = table(spark, tables_dir, "path_requests")
    counts = (req.where(F.col("path").isNotNull()).groupBy("path")
              .agg(F.count(F.lit(1)).alias("n_requests")))
    out = profile_path_table(counts, _files(spark, tables_dir))
    return out.select("path", "n_requests", "size_bytes", "total_pages", "error")


def request_outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: requests by outcome and the pages they hand on."""
    req = table(spark, tables_dir, "path_requests").select("request_id", "path", "collection")
    return reports.request_outcome_summary(profile_path_table(req, _files(spark, tables_dir)))


def top_requested_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested paths."""
    return reports.top_requested_paths(table(spark, tables_dir, "path_requests"))


def retry_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed paths of the result table, profiled again against the listing."""
    paths = inv.retry_paths(table(spark, tables_dir, "inventory_history"))
    return profile_path_table(paths, _files(spark, tables_dir))


# -- reports over the landing zone ---------------------------------------------

def page_count_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How page counts of readable PDFs are spread, to choose a page limit."""
    return reports.page_count_histogram(_profiled(spark, tables_dir))


def largest_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten readable PDFs with the most pages."""
    return reports.largest_documents(_profiled(spark, tables_dir))


def approx_page_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of page counts."""
    return reports.approx_page_quantiles(_profiled(spark, tables_dir))


def trim_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files cut and pages kept and removed for several page limits."""
    return reports.trim_plan(_profiled(spark, tables_dir))


def trim_savings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per folder, pages and bytes of readable PDFs against their copies at
    the page limit, measured without writing any copy."""
    rows = prof.trimmed_rows(_files(spark, tables_dir), SOURCE_ROOT, DEST_ROOT, PAGE_LIMIT)
    return reports.trim_savings(rows)


def daily_landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day of modification: file versions, bytes, pages and errors."""
    return reports.daily_landing_summary(_profiled(spark, tables_dir, keep=("length",)))


def folder_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source folder: file versions, bytes, pages and errors."""
    return reports.folder_summary(_profiled(spark, tables_dir))


def copy_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source folder: the share of readable file versions with an up-to-date copy."""
    return reports.copy_coverage(_profiled(spark, tables_dir), table(spark, tables_dir, "dest_entries"),
                                 SOURCE_ROOT, DEST_ROOT)


def requests_before_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per collection: requests that came too early, and those for files that never landed."""
    return reports.requests_before_landing(table(spark, tables_dir, "path_requests"),
                                           file_listing(_files(spark, tables_dir)))


def overwritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths replaced in place, with several versions in the listing."""
    return reports.overwritten_files(file_listing(_files(spark, tables_dir)))


def misnamed_pdfs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files rejected for their name although their bytes are PDF."""
    return reports.misnamed_pdfs(_files(spark, tables_dir))


def content_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-identical files landed under several paths."""
    return reports.content_duplicates(_files(spark, tables_dir))


def flat_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base names whose copies would collide in the flat layout."""
    return reports.flat_name_collisions(file_listing(_files(spark, tables_dir)))


# -- the result table -----------------------------------------------------------

def _inventory(spark, d):
    return table(spark, d, "inventory_history")


def read_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table as stored."""
    return inv.read_inventory(spark, f"{tables_dir.rstrip('/')}/inventory_history.parquet")


def failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows that carry an error."""
    return inv.failed_files(read_inventory(spark, tables_dir))


def trimmed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows for which a copy was written."""
    return inv.trimmed_files(read_inventory(spark, tables_dir))


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Any five rows of the result table."""
    return inv.preview(read_inventory(spark, tables_dir))


def inventory_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table with one row per file version."""
    return inv.inventory_dedup(read_inventory(spark, tables_dir))


def current_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path, the row of the newest file version."""
    return inv.current_versions(read_inventory(spark, tables_dir))


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed rows of the result table per kind of error."""
    return reports.error_summary(read_inventory(spark, tables_dir))


def pending_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files the next incremental run would take."""
    listing = with_listing_order(_files(spark, tables_dir)).select(
        "path", "modificationTime", "length", "_row")
    return inv.pending_files(listing, read_inventory(spark, tables_dir))


def inventory_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File versions found only in the listing or only in the result table."""
    return inv.inventory_reconcile(file_listing(_files(spark, tables_dir)),
                                   read_inventory(spark, tables_dir))


def orphan_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies under the destination that no result row claims."""
    return inv.orphan_copies(table(spark, tables_dir, "dest_entries"),
                             read_inventory(spark, tables_dir))


def stale_trimmed_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies older than the newest version of their source."""
    return inv.stale_trimmed_copies(table(spark, tables_dir, "dest_entries"),
                                    file_listing(_files(spark, tables_dir)),
                                    SOURCE_ROOT, DEST_ROOT)


def missing_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copies that the result table claims but that no longer stand."""
    return inv.missing_copies(table(spark, tables_dir, "inventory_history"), table(spark, tables_dir, "dest_entries"),
                              file_listing(_files(spark, tables_dir)))


def merged_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The result table with freshly profiled rows replacing rows of the same id."""
    fresh = reports.one_per_id(_profiled(spark, tables_dir))
    return inv.merge_by_id(read_inventory(spark, tables_dir), fresh)


# -- job settings ----------------------------------------------------------------

def validate_job_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first rule each submitted job setting breaks."""
    return validate_settings(table(spark, tables_dir, "job_settings"))


def settings_mismatch_guard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each valid submission matches its checkpoint's first settings."""
    return settings_mismatch(table(spark, tables_dir, "job_settings"))
