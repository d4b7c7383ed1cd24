"""Join strategies that stay safe when one key holds a large share of rows.

* :func:`checked_broadcast` broadcasts a side only after counting it against
  a bound, and otherwise leaves the join to a shuffle.
* :func:`join_in_place` never moves its large side, however many keys there are.
* :func:`skew_safe_lookup` attaches one-row-per-key facts to a large table
  whose keys may be heavily repeated (a single path asked for by a third of
  all requests).  The hottest keys are found with a partially aggregated
  count, their rows are spread over several salt buckets, and only those
  keys' lookup rows are replicated; everything else joins normally.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest row count a side may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Largest estimated size a broadcast side may have.
DEFAULT_BROADCAST_BYTES = 64 << 20
# A key with more rows than this on the large side is salted ...
DEFAULT_HOT_ROWS = 100_000
# ... if it also holds more than one in so many of all rows; fewer keys than
# this can, which bounds the broadcast of hot keys.
DEFAULT_MAX_HOT_KEYS = 10_000
# Buckets a hot key's rows are spread over.
DEFAULT_SALT_BUCKETS = 64


def _row_width(dt: T.DataType) -> int:
    """A generous per-row size estimate (paths are long; bytes are longer)."""
    if isinstance(dt, T.StructType):
        return sum(_row_width(f.dataType) for f in dt.fields) + 8
    if isinstance(dt, (T.StringType, T.VarcharType, T.CharType)):
        return 160
    if isinstance(dt, T.BinaryType):
        return 4096
    if isinstance(dt, (T.ArrayType, T.MapType)):
        return 1024
    return 8


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                      max_bytes: int = DEFAULT_BROADCAST_BYTES):
    """``F.broadcast(df)`` when ``df`` is proven small, else ``df`` unchanged
    (the join then shuffles).

    Small means at most ``max_rows`` rows and, with a generous width per
    row, at most ``max_bytes``.  Counting stops one row past the bound.  Pass
    a materialized or cheap DataFrame: it is evaluated once for the count
    and again by the join.
    """
    bound = max(0, min(max_rows, max_bytes // _row_width(df.schema)))
    n = df.limit(bound + 1).count()
    return F.broadcast(df) if n <= bound else df


def join_in_place(rows: DataFrame, keys: DataFrame, on: list[str], how: str = "left_semi",
                  max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``rows`` joined with ``keys`` without moving any of ``rows``, which may hold
    whole files.  The keys are broadcast; if there are more than ``max_rows``, in
    several parts, each of which scans ``rows`` once.  ``how`` may be
    ``left_semi`` or ``inner``.  Pass materialized keys."""
    bound = max(1, min(max_rows, DEFAULT_BROADCAST_BYTES // _row_width(keys.schema)))
    parts = max(1, -(-keys.count() // bound))
    part = F.pmod(F.xxhash64(*on), F.lit(parts))
    joined = [rows.join(F.broadcast(keys.where(part == k)), on, how) for k in range(parts)]
    return reduce(DataFrame.unionByName, joined)


def skew_safe_lookup(big: DataFrame, lookup: DataFrame, key: str, how: str = "left",
                     hot_rows: int = DEFAULT_HOT_ROWS,
                     max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
                     salt_buckets: int = DEFAULT_SALT_BUCKETS,
                     broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join ``lookup`` (at most one row per ``key``) onto every row of ``big``.

    A lookup side under ``broadcast_rows`` is broadcast and no row moves.
    Otherwise hot keys are salted: each hot row gets a salt derived from its
    own values (stable across task retries) and the hot keys' lookup rows are
    replicated once per salt.  Rows with a null key match nothing and are
    spread in the same way.
    """
    small = checked_broadcast(lookup, broadcast_rows)
    if small is not lookup:
        return big.join(small, key, how)

    counts = big.groupBy(key).count()
    least = max(hot_rows, big.count() // max_hot_keys)
    hot = F.broadcast(counts.where((F.col("count") > least) & F.col(key).isNotNull())
                      .select(key, F.lit(salt_buckets).alias("_salts")))
    row_hash = F.xxhash64(*[F.col(c) for c in big.columns])
    salted_big = (big.join(hot, key, "left")
                  .withColumn("_salt", F.when(F.col("_salts").isNotNull() | F.col(key).isNull(),
                                              F.pmod(row_hash, F.lit(salt_buckets)))
                              .otherwise(F.lit(0).cast("bigint")))
                  .drop("_salts"))
    salted_lookup = (lookup.join(hot, key, "left")
                     .withColumn("_salt", F.explode(
                         F.when(F.col("_salts").isNotNull(),
                                F.sequence(F.lit(0).cast("bigint"), (F.col("_salts") - 1).cast("bigint")))
                         .otherwise(F.array(F.lit(0).cast("bigint")))))
                     .drop("_salts"))
    return salted_big.join(salted_lookup, [key, "_salt"], how).drop("_salt")
