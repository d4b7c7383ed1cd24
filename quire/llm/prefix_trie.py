"""Conversations that begin alike, as a trie of their turns.

Each distinct sequence of first turns is a node; conversations that share a
prompt or were continued from the same point share a path from the root.  The
nodes tell where conversations part and how much text a cache of prefixes saves.

Equal conversations are first joined to one row.  Rows are then dealt to shards
by their first turn; where more begin with one turn than a shard should hold,
by their first two, four, eight and so on.  Each shard packs its conversations
into a double-array trie and walks it.  A node as deep as the split lies in one
shard alone and is complete there; only the few nodes above are shared between
shards, and their sums are merged over all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.operators.joins import checked_broadcast, skew_safe_lookup
from quire.session import materialize, ship_package

#: Distinct conversations that one shard should hold.
SHARD_CONVERSATIONS = 1000
# Free slots tried for a node's children before they go behind all others.
TRIES = 64
# Equal conversations are gathered first where their ids agree but for so many bits.
SPAN_BITS = 12
# Stands for a null id: larger than any other.
NO_ID = (1 << 63) - 1


class DoubleArray:
    """A trie in two arrays.  The child of the node in slot ``s`` by symbol ``c``
    is in slot ``base[s] + c`` if ``check`` there says ``s``.  The root is slot 0."""

    def __init__(self):
        self.base, self.check = [0], [-1]
        self.taken = bytearray(b"\x01")
        self.free = 1  # no slot before this one is free

    def grow(self, slots: int) -> None:
        more = slots - len(self.base)
        if more > 0:
            more = max(more, len(self.base))
            self.base += [0] * more
            self.check += [-1] * more
            self.taken += bytes(more)

    def add_children(self, parent: int, symbols: list[int]) -> None:
        """Place all children of a node at once; ``symbols`` ascend."""
        taken, first = self.taken, symbols[0]
        span = symbols[-1] - first
        at = self.free = self._next_free(self.free)
        for _ in range(TRIES):
            self.grow(at + span + 1)
            if not any(taken[at - first + c] for c in symbols):
                break
            at = self._next_free(at + 1)
        else:
            at = max(at, taken.rfind(1) + 1)
            self.grow(at + span + 1)
        self.base[parent] = at - first
        for c in symbols:
            taken[at - first + c] = 1
            self.check[at - first + c] = parent

    def _next_free(self, at: int) -> int:
        found = self.taken.find(0, at)
        return found if found >= 0 else len(self.taken)


def build(symbols: np.ndarray, lengths: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The trie of sequences that stand one after the other in ``symbols``, and
    the slot that each symbol leads to."""
    trie = DoubleArray()
    slots = np.empty(len(symbols), np.int64)
    rows, here = np.arange(len(lengths)), np.zeros(len(lengths), np.int64)
    starts, depth = np.cumsum(lengths) - lengths, 0
    while len(rows := rows[lengths[rows] > depth]):
        edges, which = np.unique(here[rows] << 32 | symbols[starts[rows] + depth], return_inverse=True)
        parents, begins = np.unique(edges >> 32, return_index=True)
        to = edges & 0xFFFFFFFF
        for parent, children in zip(parents.tolist(), np.split(to, begins[1:])):
            trie.add_children(parent, children.tolist())
        to += np.repeat([trie.base[p] for p in parents.tolist()], np.diff([*begins, len(edges)]))
        slots[starts[rows] + depth] = here[rows] = to[which]
        depth += 1
    return trie, slots


NODES = ("key binary, parent_key binary, above array<binary>, depth int, conv_id long, parent_conv_id long,"
         " n_convs long, n_children long, n_leaves long, saved_bytes long, last_bytes long, ends_sha256 string")


def _shard_nodes(rows: pa.Table) -> pa.Table:
    """All nodes of a shard.  Those above the split have a ``key`` and hold what
    lies below the split only; the others are complete, and their topmost ones
    have the key of their parent."""
    turns = rows["turns"].combine_chunks()
    lengths = np.diff(turns.offsets.to_numpy())
    # symbols are numbered as they first appear turn by turn, so that siblings are close
    depth_of = np.arange(len(turns.flatten())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    order = np.argsort(depth_of, kind="stable")
    digests = turns.flatten().take(pa.array(order)).dictionary_encode()
    symbols = np.empty(len(order), np.int64)
    symbols[order] = digests.indices.to_numpy()
    trie, slots = build(symbols, lengths)

    size = len(trie.base)
    owner = np.repeat(np.arange(len(rows)), lengths)
    n, least, splits = (rows[c].to_numpy() for c in ("n", "least", "split"))
    n_convs, depths, last_bytes, split = np.zeros((4, size), np.int64)
    conv_id = np.full(size, np.iinfo(np.int64).max)
    n_convs[0], conv_id[0], split[0] = n.sum(), least.min(), 1
    np.add.at(n_convs, slots, n[owner])
    np.minimum.at(conv_id, slots, least[owner])
    # conversations through a node at or below its split have the same split
    np.maximum.at(split, slots, splits[owner])
    depths[slots] = depth_of + 1
    last_bytes[slots] = rows["sizes"].combine_chunks().flatten().to_numpy()
    ends = np.full(size, None, object)
    last = np.cumsum(lengths) - 1
    ends[np.where(lengths > 0, slots[last] if len(slots) else 0, 0)] = rows["ends_sha256"].to_pylist()

    parent = np.array(trie.check)
    nodes = np.flatnonzero(n_convs)
    children = np.bincount(parent[nodes[nodes > 0]], minlength=size)
    above = depths < split
    leaves = np.where(~above & (children == 0), 1, 0)
    saved = np.where(above, 0, (n_convs - 1) * last_bytes)
    deepest_first = nodes[np.argsort(-depths[nodes], kind="stable")]
    for level in np.split(deepest_first, np.flatnonzero(np.diff(depths[deepest_first])) + 1):
        if level[0]:
            np.add.at(leaves, parent[level], leaves[level])
            np.add.at(saved, parent[level], saved[level])
    shared = nodes[above[nodes] & (nodes > 0)]
    children -= np.bincount(parent[shared], minlength=size)  # counted when merged

    keys: dict[int, bytes] = {0: hashlib.sha256().digest()}
    hashes = {0: hashlib.sha256()}
    paths: dict[int, list[bytes]] = {0: []}
    for node in shared[np.argsort(depths[shared], kind="stable")].tolist():
        up = int(parent[node])
        hashes[node] = hashes[up].copy()
        hashes[node].update(digests.dictionary[node - trie.base[up]].as_py())
        keys[node] = hashes[node].digest()
        paths[node] = [*paths[up], keys[up]]
    listed, ups = nodes.tolist(), parent[nodes].tolist()
    inside = [up >= 0 and up not in keys for up in ups]
    return pa.table({
        "key": pa.array([keys.get(n) for n in listed], pa.binary()),
        "parent_key": pa.array([keys.get(up) for up in ups], pa.binary()),
        "above": pa.array([paths.get(n) for n in listed], pa.list_(pa.binary())),
        "depth": pa.array(depths[nodes], pa.int32()), "conv_id": pa.array(conv_id[nodes]),
        "parent_conv_id": pa.array(conv_id[parent[nodes]], pa.int64(), mask=~np.array(inside, bool)),
        "n_convs": pa.array(n_convs[nodes]), "n_children": pa.array(children[nodes]),
        "n_leaves": pa.array(leaves[nodes]), "saved_bytes": pa.array(saved[nodes]),
        "last_bytes": pa.array(last_bytes[nodes]), "ends_sha256": pa.array(ends[nodes], pa.string())})


def _distinct(conversations: DataFrame, id_column: str, turns_column: str) -> DataFrame:
    """One row per distinct sequence of turns: ``turns`` (digests), ``sizes`` of
    their texts in bytes, ``n`` conversations, the ``least`` id and the digest
    of all ids, ``ends_sha256``."""
    empty = F.lit("")
    turn = lambda t: F.struct(F.coalesce(t["role"], empty).alias("role"), F.coalesce(t["text"], empty).alias("text"))
    turns = F.transform(F.coalesce(F.col(turns_column), F.array()), turn)
    # the length of the role parts it from the text
    digest = lambda t: F.unhex(F.sha2(F.concat(F.length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256))
    rows = conversations.select(F.col(id_column).cast("long").alias("id"), F.transform(turns, digest).alias("turns"),
                                F.transform(turns, lambda t: F.octet_length(t["text"]).cast("long")).alias("sizes"))
    rows = rows.withColumn("path", F.sha2(F.array_join(F.transform("turns", F.hex), ""), 256))
    # ids in portions, so that very many equal conversations are no burden
    portions = rows.groupBy("path", F.shiftright("id", SPAN_BITS).alias("span")).agg(
        F.first("turns").alias("turns"), F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"),
        F.coalesce(F.min("id"), F.lit(NO_ID)).alias("least"),
        F.array_join(F.array_sort(F.collect_list("id")), ",").alias("ids"))
    return (portions.repartition("path").sortWithinPartitions("path", "span")
            .mapInArrow(_joined, "turns array<binary>, sizes array<long>, n long, least long, ends_sha256 string"))


def _joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the portions of a path, which stand next to each other in order."""
    path, open_rows, facts = None, None, []

    def rows(heads: pa.Table, facts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [*(c.combine_chunks() for c in heads.columns), pa.array([f[0] for f in facts], pa.int64()),
             pa.array([f[1] for f in facts], pa.int64()),
             pa.array([f[2].hexdigest() for f in facts], pa.string())],
            names=["turns", "sizes", "n", "least", "ends_sha256"])

    for batch in batches:
        table = pa.Table.from_batches([batch]).select(["turns", "sizes"])
        heads = []
        if open_rows is not None:
            table, heads = pa.concat_tables([open_rows, table]), [0]
        before = len(heads)
        columns = [batch[c].to_pylist() for c in ("path", "n", "least", "ids")]
        for at, (of, n, least, ids) in enumerate(zip(*columns)):
            if of == path:
                fact = facts[-1]
                fact[0], fact[1] = fact[0] + n, min(fact[1], least)
                fact[2].update(("," * fact[3] + ids).encode())
                fact[3] |= bool(ids)
            else:
                path = of
                heads.append(at + before)
                facts.append([n, least, hashlib.sha256(ids.encode()), bool(ids)])
        if heads:
            yield rows(table.take(pa.array(heads[:-1], pa.int64())), facts[:-1])
            open_rows, facts = table.slice(heads[-1], 1).combine_chunks(), facts[-1:]
    if facts:
        yield rows(open_rows, facts)


def _split(distinct: DataFrame, shard_conversations: int) -> DataFrame:
    """Add ``split``, how many first turns decide on a conversation's shard."""
    rows, depth = distinct.withColumn("split", F.lit(1)), 1
    while True:
        first = F.xxhash64(F.slice("turns", 1, depth))
        crowded = materialize(
            rows.where(F.col("split") == depth).groupBy(first.alias("first")).count()
            .where(F.col("count") > shard_conversations).select("first", F.lit(True).alias("crowded")), "crowded")
        if crowded.isEmpty():
            return rows
        rows = (rows.withColumn("first", F.when(F.col("split") == depth, first))
                .join(checked_broadcast(crowded), "first", "left")
                .withColumn("split", F.when(F.col("crowded"), 2 * depth).otherwise(F.col("split")))
                .drop("first", "crowded"))
        depth *= 2


def prefix_nodes(conversations: DataFrame, *, id_column: str = "conv_id", turns_column: str = "turns",
                 shard_conversations: int = SHARD_CONVERSATIONS) -> DataFrame:
    """One row per node, a distinct sequence of first turns.

    ``conversations`` has a row for each, with its turns in order as an array of
    ``role`` and ``text``.  The result has, per node: ``conv_id``, the smallest id
    that begins with it, and ``depth``, which name it together; its parent's
    ``parent_conv_id`` (null for the root, of depth 0); ``n_convs`` that begin
    with it; ``n_children``; ``n_leaves``, the nodes without children from it
    down, itself included; ``saved_bytes``, the UTF-8 bytes that needn't be
    processed again from it down, if each node's last text is processed once;
    and ``ends_sha256``, the SHA-256 of the ids of the conversations that end
    with it, in order and joined by commas.

    A null role or text is empty, and null turns are none: such a conversation
    counts at the root.  Rows that repeat an id count as conversations of their
    own.  Conversations with a null id count, but aren't named; where there are
    no others, ``conv_id`` is null.  An empty table gives no nodes.  Other
    columns are ignored.  A conversation has to fit into a row.
    """
    ship_package(conversations.sparkSession)
    distinct = materialize(_distinct(conversations, id_column, turns_column), "distinct-conversations")
    shards = max(1, -(-distinct.count() // shard_conversations))
    dealt = _split(distinct, shard_conversations).withColumn(
        "shard", F.pmod(F.xxhash64(F.slice("turns", F.lit(1), F.col("split"))), F.lit(shards)))
    nodes = materialize(dealt.groupBy("shard").applyInArrow(_shard_nodes, NODES), "shard-nodes")

    merged = materialize(nodes.where("key IS NOT NULL").groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("above").alias("above"),
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
        F.first("last_bytes").alias("last_bytes"), F.max("ends_sha256").alias("ends_sha256")), "upper-nodes")
    children = merged.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    upper = merged.join(children, "key", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    # what the upper nodes themselves add to all above them
    added = upper.select(
        F.explode(F.concat("above", F.array("key"))).alias("key"),
        (F.col("n_children") == 0).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("last_bytes")).alias("saved"),
    ).groupBy("key").agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    upper = (upper.join(added, "key").withColumn("n_leaves", F.col("n_leaves") + F.col("leaf"))
             .withColumn("saved_bytes", F.col("saved_bytes") + F.col("saved")))

    names = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("up"))
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
               "ends_sha256"]
    below = nodes.where("key IS NULL")
    inner = below.where("parent_key IS NULL").select(columns)
    top = below.where("parent_key IS NOT NULL").select("parent_key", *columns).unionByName(
        upper.withColumn("parent_conv_id", F.lit(None).cast("long")).select("parent_key", *columns))
    top = skew_safe_lookup(top, names, "parent_key").withColumn("parent_conv_id", F.col("up")).select(columns)
    named = lambda c: F.when(F.col(c) != NO_ID, F.col(c)).alias(c)
    return inner.unionByName(top).select(
        named("conv_id"), "depth", named("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
