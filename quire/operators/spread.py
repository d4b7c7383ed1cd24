"""Spreading a small input over all cores before the CPU-bound parse.

A listing stored as one Parquet row group is read by a single task, which
would then parse every PDF alone, however many splits the file is cut into
(only the split holding the row group's start reads it).  When the planned
input is small (below ``max_bytes``), its rows are dealt round-robin over
the cores first; that shuffle moves at most ``max_bytes``.  Large inputs are
left alone: they arrive in many row groups and files, and no bytes are
shuffled at scale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_MAX_BYTES = 1 << 30


#: Tasks for each core when files are opened in place.
OPENING_TASKS = 4


def spread_paths(files: DataFrame) -> DataFrame:
    """Deal a listing without bytes over all cores, before its files are opened.
    A folder is listed by one task, which would otherwise also parse all of it."""
    return files.repartition(OPENING_TASKS * files.sparkSession.sparkContext.defaultParallelism)


def spread_small_input(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    if df.isStreaming:
        return df
    sc = df.sparkSession.sparkContext
    cores = sc.defaultParallelism
    try:
        size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return df
    if 0 < size <= max_bytes and cores > 1:
        return df.repartition(cores)
    return df
