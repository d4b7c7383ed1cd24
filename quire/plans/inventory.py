"""Looking after the result ("inventory") table: inspection, clean-up,
merging fresh rows, and comparing it with the listing and the copies.

Every job is one declarative plan.  Per-key choices use ``max_by``/``min_by``
aggregates, which combine map-side, so a path repeated millions of times
costs one partial row per task rather than one hot reduce task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.paths import file_id, is_pdf, normalize_path
from quire.schemas import RESULT_COLUMNS


def read_inventory(spark: SparkSession, table: str) -> DataFrame:
    """The result table as stored: a catalog name or a Parquet location."""
    if "/" in table or ":" in table:
        df = spark.read.parquet(table)
    else:
        df = spark.read.table(table)
    return df.select(*RESULT_COLUMNS)


def failed_files(inventory: DataFrame) -> DataFrame:
    """Rows with an error (an empty error text counts)."""
    return inventory.where(F.col("error").isNotNull())


def trimmed_files(inventory: DataFrame) -> DataFrame:
    """Rows for which a trimmed copy was written."""
    return inventory.where(F.col("trimmed"))


def preview(inventory: DataFrame, n: int = 5) -> DataFrame:
    """Any ``n`` rows, for a quick look; no order is implied."""
    return inventory.limit(n)


def inventory_dedup(inventory: DataFrame) -> DataFrame:
    """One row per ``id``; repeated rows (a replayed batch) collapse."""
    return inventory.dropDuplicates(["id"])


def current_versions(inventory: DataFrame) -> DataFrame:
    """Per path, the row of the newest file version."""
    row = F.struct(*RESULT_COLUMNS)
    return (inventory.groupBy("path")
            .agg(F.max_by(row, F.struct("modificationTime", "id")).alias("_r"))
            .select("_r.*"))


def merge_by_id(inventory: DataFrame, fresh: DataFrame) -> DataFrame:
    """Fresh rows replace history rows with the same ``id``; other history
    rows are kept once each."""
    new = fresh.select(*RESULT_COLUMNS).dropDuplicates(["id"])
    old = inventory_dedup(inventory.select(*RESULT_COLUMNS)).join(
        new.select("id"), "id", "left_anti")
    return new.unionByName(old)


def first_rows_by_path(listing: DataFrame, order_col: str = "_row") -> DataFrame:
    """One row per path: the first in listing order (``order_col``)."""
    cols = [c for c in listing.columns if c != "path"]
    return (listing.groupBy("path")
            .agg(F.min_by(F.struct(*cols), F.col(order_col)).alias("_r"))
            .select("path", "_r.*"))


def pending_files(listing: DataFrame, inventory: DataFrame) -> DataFrame:
    """Files the next incremental run would take: per listed path not yet in
    the table, its first row in listing order.

    ``listing`` needs a ``_row`` order column (see
    :func:`quire.sources.files.with_listing_order`).
    """
    first = first_rows_by_path(listing.select("path", "modificationTime", "length", "_row"))
    taken = inventory.select("path").distinct()
    return (first.join(taken, "path", "left_anti")
            .select(file_id("modificationTime", "path").alias("id"), "path",
                    "modificationTime", "length"))


def inventory_reconcile(listing: DataFrame, inventory: DataFrame) -> DataFrame:
    """File versions found on one side only: ``listing_only`` or ``table_only``.

    Both sides are reduced to one row per id before the full outer join, so
    repeated rows count once and no id is hot in the join.
    """
    listed = (listing.select(file_id("modificationTime", "path").alias("id"),
                             "path", "modificationTime")
              .groupBy("id").agg(F.first("path").alias("l_path"),
                                 F.first("modificationTime").alias("l_time"),
                                 F.lit(True).alias("in_listing")))
    stored = (inventory.groupBy("id").agg(F.first("path").alias("t_path"),
                                          F.first("modificationTime").alias("t_time"),
                                          F.lit(True).alias("in_table")))
    both = listed.join(stored, "id", "full_outer")
    in_listing = F.coalesce(F.col("in_listing"), F.lit(False))
    in_table = F.coalesce(F.col("in_table"), F.lit(False))
    return (both.where(in_listing != in_table)
            .select("id",
                    F.when(in_listing, F.col("l_path")).otherwise(F.col("t_path")).alias("path"),
                    F.when(in_listing, F.col("l_time")).otherwise(F.col("t_time"))
                    .alias("modificationTime"),
                    F.when(in_listing, F.lit("listing_only")).otherwise(F.lit("table_only"))
                    .alias("side")))


def orphan_copies(dest_entries: DataFrame, inventory: DataFrame) -> DataFrame:
    """PDF files under the destination that no result row claims."""
    claimed = (inventory.where(F.col("trimmed_path").isNotNull())
               .select(F.col("trimmed_path").alias("path")).distinct())
    return (dest_entries.where(~F.col("is_dir") & is_pdf(F.col("path")))
            .join(claimed, "path", "left_anti")
            .select("path", "modificationTime", "length"))


def stale_trimmed_copies(dest_entries: DataFrame, listing: DataFrame,
                         source_root: str, dest_root: str) -> DataFrame:
    """Copies older than the newest version of their source file."""
    d, s = dest_root.rstrip("/"), source_root.rstrip("/")
    copies = (dest_entries.where(~F.col("is_dir") & F.col("path").startswith(d + "/"))
              .select(F.col("path").alias("copy_path"),
                      F.concat(F.lit(s), F.substring("path", len(d) + 1, 1 << 30))
                      .alias("source_path"),
                      F.col("modificationTime").alias("copy_time")))
    newest = (listing.groupBy(F.col("path").alias("source_path"))
              .agg(F.max("modificationTime").alias("source_time")))
    return (copies.join(newest, "source_path")
            .where(F.col("source_time") > F.col("copy_time"))
            .select("copy_path", "source_path", "copy_time", "source_time"))


def missing_copies(inventory: DataFrame, dest_entries: DataFrame, listing: DataFrame) -> DataFrame:
    """Copies that result rows claim but that don't stand at the destination, with
    the time of the newest claim and whether the source is still listed.  A claim
    without a path for its copy is one of them."""
    claims = (inventory.where("trimmed").groupBy("path", "trimmed_path")
              .agg(F.max("modificationTime").alias("last_time"))
              .withColumn("_copy", normalize_path("trimmed_path")))
    standing = dest_entries.where("NOT is_dir").select(normalize_path("path").alias("_copy"))
    listed = listing.select("path").distinct().withColumn("_listed", F.lit(True))
    return (claims.join(standing, "_copy", "left_anti").join(listed, "path", "left")
            .select("path", "trimmed_path", "last_time", F.coalesce("_listed", F.lit(False)).alias("source_listed")))


def retry_paths(inventory: DataFrame) -> DataFrame:
    """Distinct paths of failed rows, to feed back through the path-table job."""
    return failed_files(inventory).select("path").distinct()
