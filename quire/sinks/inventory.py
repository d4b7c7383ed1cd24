"""The result table: one catalog table that jobs append to, merge into and read.

It is a partitioned Parquet table at an explicit location.  Whatever is written
at once is a partition of its own, and becomes part of the table by one catalog
update after its files are complete.  A job that repeats a write gives it the
same name, so the new files take the place of the old ones and no row counts
twice.  Files that no partition refers to any more are left in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.plans.inventory import merge_by_id
from quire.schemas import RESULT_COLUMNS, RESULT_SCHEMA

BATCH = "batch"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(spark: SparkSession, table: str, location: str) -> None:
    """Create an empty result table unless it is there."""
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RESULT_SCHEMA)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {BATCH} string) USING parquet "
              f"PARTITIONED BY ({BATCH}) LOCATION {_text(location)}")


def _location(spark: SparkSession, table: str) -> str:
    return next(r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect() if r[0] == "Location")


def point_batch(spark: SparkSession, table: str, batch: str, folder: str) -> None:
    """Make the result rows stored in ``folder`` the partition ``batch`` of an existing table."""
    where = f"PARTITION ({BATCH} = {_text(batch)})"
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {where} LOCATION {_text(folder)}")
    spark.sql(f"ALTER TABLE {table} {where} SET LOCATION {_text(folder)}")


def write_batch(spark: SparkSession, rows: DataFrame, table: str, batch: str) -> None:
    """Make ``rows`` the partition ``batch`` of an existing table, in place of
    what it held."""
    folder = f"{_location(spark, table).rstrip('/')}/{batch}-{uuid.uuid4().hex}"
    rows.select(*RESULT_COLUMNS).write.parquet(folder)
    point_batch(spark, table, batch, folder)


def append_rows(spark: SparkSession, rows: DataFrame, table: str, location: str) -> str:
    """Append result rows to ``table`` at ``location``; the first append creates
    it.  Returns the name of the new partition, once its rows are committed."""
    create_table(spark, table, location)
    batch = f"rows-{uuid.uuid4().hex}"
    write_batch(spark, rows, table, batch)
    return batch


def replace_older(spark: SparkSession, table: str, newer: str) -> None:
    """Drop every row whose id also stands in a partition whose name begins with
    ``newer``, except those partitions' own rows.

    Partitions without such a row aren't touched.  The others are written again
    without them and switched one by one; a run that stops halfway leaves some
    rows to be dropped by the next one, and never loses any.
    """
    rows = spark.table(table)
    fresh = F.col(BATCH).startswith(newer)
    ids = rows.where(fresh).select("id").distinct()
    older = rows.where(~fresh)
    touched = [r[0] for r in older.join(ids, "id", "left_semi").select(BATCH).distinct().collect()]
    if not touched:
        return
    folder = f"{_location(spark, table).rstrip('/')}/merged-{uuid.uuid4().hex}"
    # rows without an id stand for themselves
    (older.where(F.col(BATCH).isin(touched)).join(ids, "id", "left_anti")
     .select(*RESULT_COLUMNS, F.col(BATCH).alias("of")).write.partitionBy("of").parquet(folder))
    left = {r[0] for r in spark.read.parquet(folder).select(F.col("of").cast("string")).distinct().collect()}
    for batch in touched:
        if batch in left:
            point_batch(spark, table, batch, f"{folder}/of={batch}")
        else:
            spark.sql(f"ALTER TABLE {table} DROP PARTITION ({BATCH} = {_text(batch)})")


def merge_into_table(spark: SparkSession, table: str, fresh: DataFrame) -> None:
    """Upsert by ``id``: fresh rows take the place of stored rows with their id,
    and the table is left with one row per id, all in one partition.

    If it had one partition before, a single catalog update switches it from the
    old rows to the new ones.  If it had more, they go right after that; a merge
    that stops in between leaves rows twice until the next one, and loses none.
    """
    batches = [r[0].partition("=")[2] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    first, *others = batches or ["merged"]
    folder = f"{_location(spark, table).rstrip('/')}/merged-{uuid.uuid4().hex}"
    merge_by_id(spark.table(table), fresh).write.parquet(folder)
    point_batch(spark, table, first, folder)
    if others:
        spark.sql(f"ALTER TABLE {table} DROP " + ", ".join(f"PARTITION ({BATCH} = {_text(b)})" for b in others))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table).select(*RESULT_COLUMNS)
