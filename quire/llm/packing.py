"""Packing documents into training sequences of a fixed length.

Documents are dealt into random groups of a few thousand, and each group is
packed on its own by first-fit decreasing: the longest piece first, each into
the first sequence that still has room.  A tournament tree over the free room
finds that sequence in logarithmic time.  Groups are independent, so the work
grows in proportion to the documents, and a lost task packs only its own
groups again, with the same outcome.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.tokenizing import CACHE_BYTES, worker_encoder
from quire.session import ship_package

SEQUENCE_LENGTH = 4096
DOCUMENTS_PER_GROUP = 4096


def first_fit_decreasing(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin of each item and its offset there.  No length may exceed
    ``capacity``.  Equal lengths are placed in the order given."""
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # a node holds the most room of any bin below it
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for item in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        need, node = lengths[item], 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= need
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return bins, offsets


def pack_documents(docs: DataFrame, definition: str, *, end_id: int = 2,
                   sequence_length: int = SEQUENCE_LENGTH,
                   documents_per_group: int = DOCUMENTS_PER_GROUP, cache_bytes: int = CACHE_BYTES,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence,
    and its token ids.

    ``definition`` is the text of a ``tokenizers`` file.  Each document's ids
    are followed by ``end_id``; a document longer than a sequence is cut into
    full sequences and a rest.  Result columns: the id column, ``start`` and
    ``length`` of the piece in its document, ``ids`` (little-endian unsigned
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``, where
    the pieces of a sequence follow each other without gaps from 0.

    A worker keeps up to ``cache_bytes`` of what it has learned about words.

    A null text counts as empty and gives one piece holding just ``end_id``;
    null and repeated ids are kept as they are, each row being a document of
    its own.  An empty table gives no rows.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    groups = max(1, -(-docs.count() // documents_per_group))
    # dealt by position, so that no repeated id or text fills a group
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.monotonically_increasing_id().alias("position"),
    ).withColumn("group", F.pmod(F.xxhash64("position"), F.lit(groups)))
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    long = T.LongType()
    schema = T.StructType([
        T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("start", long),
        T.StructField("length", long), T.StructField("ids", T.BinaryType()),
        T.StructField("doc_tokens", long), T.StructField("sequence_id", long),
        T.StructField("offset", long)])
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("position")
        encoded = worker_encoder(shared.value, cache_bytes).encode(group["text"].to_pylist())
        owner, starts, pieces, totals = [], [], [], []
        step = 4 * sequence_length
        for row, ids in enumerate(encoded):
            ids += end
            for at in range(0, len(ids), step):
                owner.append(row)
                starts.append(at // 4)
                pieces.append(ids[at:at + step])
                totals.append(len(ids) // 4)
        lengths = [len(p) // 4 for p in pieces]
        bins, offsets = first_fit_decreasing(lengths, sequence_length)
        first = group["group"][0].as_py() << 32
        return pa.table([
            group["id"].take(pa.array(owner, pa.int64())), pa.array(starts, pa.int64()),
            pa.array(lengths, pa.int64()), pa.array(pieces, pa.binary()),
            pa.array(totals, pa.int64()), pa.array([first + b for b in bins], pa.int64()),
            pa.array(offsets, pa.int64())], names=schema.names)

    return rows.groupBy("group").applyInArrow(pack, schema)
