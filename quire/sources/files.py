"""Tables shaped like a listing of files."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_listing(files: DataFrame) -> DataFrame:
    """Modification time, path and length only; the scan reads no bytes."""
    return files.select("modificationTime", "path", "length")


def read_listing(spark: SparkSession, table_path: str) -> DataFrame:
    """A stored binary-file listing (path, modificationTime, length, content)."""
    return spark.read.parquet(table_path)


def number_rows(files: DataFrame, first: int = 0) -> DataFrame:
    """Add ``row``: consecutive numbers from ``first`` on, in the order of the
    stored rows, over all files of the table.

    Call it on the DataFrame returned by the reader.  Only a count per stored
    file passes the driver, and no row moves.
    """
    place = F.col("_metadata.file_path")
    counts = sorted(files.groupBy(place.alias("_file")).count().collect())
    starts = [(name, start + first) for (name, _), start in zip(counts, accumulate((n for _, n in counts), initial=0))]
    known = files.sparkSession.createDataFrame(starts, "_file string, _start long")
    return (files.withColumns({"_file": place, "_index": F.col("_metadata.row_index")})
            .join(F.broadcast(known), "_file").withColumn("row", F.col("_start") + F.col("_index"))
            .drop("_file", "_start", "_index"))


def with_listing_order(files: DataFrame) -> DataFrame:
    """Add ``_row``, the position of each row in a stored listing.

    Uses the Parquet scan's hidden ``_metadata`` (file, row index), so the
    order is that of the stored rows and survives any partitioning; call it
    on the DataFrame returned by the reader, before other projections.
    """
    return files.withColumn(
        "_row", F.struct(F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.row_index").alias("index")))
