"""Exact duplicates, shuffling only documents that may have one.

A first pass marks, in a Bloom filter of fixed size, the slots that more than
one document falls into; it moves one small number per document and hash
function.  The second pass tests every document against the filter.  A
document with a slot to itself has no copy and passes straight through; only
the others are shuffled by the hash of their text, which settles them exactly.

The filter's size is fixed.  With many more documents than slots it lets more
of them through to the shuffle, and the result stays exact.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import materialize

#: Slots of the filter, one bit each: 16 MB are sent to every executor, however large the input.
FILTER_BITS = 1 << 27
#: A text that makes up more than this share of all rows isn't shuffled by its hash;
#: there are at most 1 / HOT_SHARE such texts.
HOT_SHARE = 1 / 1000


def normalise(text: Column) -> Column:
    """Lower-case A to Z and nothing else; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _slots(text: Column, bits: int) -> list[Column]:
    """Two slots of a text, one in each half of the filter."""
    # lower() also maps other letters, which only brings more documents together
    h = F.xxhash64(F.lower(F.coalesce(text, F.lit(""))))
    half = bits // 2
    return [F.pmod(h, F.lit(half)), F.pmod(F.shiftrightunsigned(h, 32), F.lit(half)) + half]


def shared_slots(docs: DataFrame, text_column: str = "text", bits: int = FILTER_BITS) -> DataFrame:
    """The filter: slots that more than one document falls into, as bitmaps of
    4 KB by page number, ``bits`` bits in all at most."""
    taken = docs.select(F.explode(F.array(*_slots(F.col(text_column), bits))).alias("slot"))
    return (taken.groupBy("slot").count().where("count > 1")
            .groupBy(F.expr("bitmap_bucket_number(slot)").alias("page"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bitmap")))


def _resolved(docs: DataFrame, id_column: str, text_column: str, bits: int) -> tuple[DataFrame, DataFrame]:
    """Documents without a copy, and those that may have one, each as ``row``
    with ``id``, ``sha``, ``keep_id`` and ``group_size``."""
    pages = F.broadcast(materialize(shared_slots(docs, text_column, bits), "shared-slots"))
    tested = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_column]
    for k, slot in enumerate(_slots(text, bits)):
        tested = tested.withColumn(f"slot{k}", slot)
    shared = F.lit(True)
    for k in (0, 1):
        page = pages.select(F.col("page").alias(f"page{k}"), F.col("bitmap").alias(f"bitmap{k}"))
        tested = tested.join(page, F.expr(f"bitmap_bucket_number(slot{k}) = page{k}"), "left")
        shared &= F.coalesce(F.expr(
            f"(shiftright(cast(conv(hex(substring(bitmap{k},"
            f" cast(bitmap_bit_position(slot{k}) div 8 as int) + 1, 1)), 16, 10) as int),"
            f" cast(bitmap_bit_position(slot{k}) % 8 as int)) & 1) = 1"), F.lit(False))
    facts = [F.col("row"), F.col("row")[id_column].alias("id"), F.sha2(normalise(text), 256).alias("sha")]
    alone = (tested.where(~shared).select(*facts)
             .withColumn("keep_id", F.col("id")).withColumn("group_size", F.lit(1).cast("long")))

    maybe = tested.where(shared).select(*facts)
    groups = materialize(maybe.groupBy("sha").agg(F.max("id").alias("keep_id"),
                                                  F.count(F.lit(1)).alias("group_size"))
                         .where("group_size > 1"), "copy-groups")
    # rows of the few largest groups get their facts where they are, and a key of their own
    many = F.col("group_size") > max(1, int(docs.count() * HOT_SHARE))
    hot = F.broadcast(groups.where(many).select(
        F.col("sha").alias("hot_sha"), F.struct("keep_id", "group_size").alias("hot")))
    rest = groups.where(~many).select(F.col("sha").alias("key"),
                                      F.struct("keep_id", "group_size").alias("rest"))
    found = (maybe.join(hot, F.col("sha") == F.col("hot_sha"), "left")
             .withColumn("key", F.when(F.col("hot").isNull(), F.col("sha"))
                         .otherwise(F.xxhash64("id").cast("string")))
             .join(rest, "key", "left")
             .withColumn("group", F.coalesce("hot", "rest")))
    return alone, found.select(
        "row", "id", "sha",
        F.when(F.col("group").isNull(), F.col("id")).otherwise(F.col("group.keep_id")).alias("keep_id"),
        F.coalesce("group.group_size", F.lit(1).cast("long")).alias("group_size"))


def mark_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    bits: int = FILTER_BITS) -> DataFrame:
    """One row per document: its id, ``keep_id`` (the largest id with the same
    text), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Texts are the same when they are equal after lower-casing A to Z; a null
    text counts as empty.  Rows that repeat an id and its text get the same
    marks; a null id is smaller than any other.  An empty table gives no rows.
    Other columns are ignored.
    """
    alone, found = _resolved(docs.select(id_column, text_column), id_column, text_column, bits)
    return alone.unionByName(found).select(
        F.col("id").alias(id_column), "keep_id", "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("sha").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    bits: int = FILTER_BITS) -> DataFrame:
    """The documents that stay, with all their columns: of equal texts the one
    with the largest id, and one of rows that repeat an id and its text."""
    alone, found = _resolved(docs, id_column, text_column, bits)
    best = found.where(F.col("id").eqNullSafe(F.col("keep_id")))
    single = best.where("group_size = 1").select("row")
    repeated = best.where("group_size > 1").groupBy("sha").agg(F.first("row").alias("row")).select("row")
    return alone.select("row").unionByName(single).unionByName(repeated).select("row.*")
