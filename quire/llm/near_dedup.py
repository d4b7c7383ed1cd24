"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the bag of its runs of five words, each weighted by how often it
occurs there and by how rare it is in all documents.  Improved consistent
weighted sampling draws from every bag so that two documents draw the same
with a probability equal to their weighted Jaccard similarity.  Documents that
agree in a whole band of draws become candidates, and their exact similarity
decides.

Document frequencies are counted over all documents into a table of fixed size
that shingles share by hash.  What the other shingles of a slot add on average
is taken off, so only passages that truly recur lose weight.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import components
from quire.llm.counting import count_slots
from quire.llm.recent import forget
from quire.operators.joins import skew_safe_lookup
from quire.session import materialize, ship_package

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 13 bands of 3 draws miss one in 10,000 pairs of similarity 0.8.
BANDS, BAND_DRAWS = 13, 3
#: A shingle of up to RARE documents has the weight 1, so that small groups of
#: copies aren't held against themselves; one of every document keeps LEAST_WEIGHT.
RARE, LEAST_WEIGHT = 10, 0.8
#: All pairs of a band's bucket are compared at once up to this size; members of
#: larger ones first meet LEADERS leaders, then whatever they aren't connected with.
SMALL_BUCKET, LEADERS = 32, 3
#: Texts and bytes of shingles in a block of a large bucket, on average.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 4 << 20
FREQUENCY_SLOTS = 1 << 20
# Text handled at a time, in bytes, and documents, which have to fit into _DOC_BITS.
_SLICE_BYTES, _DOC_BITS = 1 << 17, 12

_MIX = np.uint64(0xFF51AFD7ED558CCD)
_BASE = 0x9E3779B97F4A7C15
_WORD_BYTE = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_ODD = np.random.default_rng(11).integers(0, 1 << 62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(33))) * _MIX
    return h ^ (h >> np.uint64(32))


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(max(n, _SLICE_BYTES * 2), base, np.uint64)
            steps[0] = 1
            _POWERS[k] = np.multiply.accumulate(steps)
    return _POWERS


def _word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in the bytes of several documents, and each one's document."""
    inside = _WORD_BYTE[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True  # a word never reaches into the next document
    starts = np.flatnonzero(inside & (first[:-1] | ~np.concatenate([[False], inside[:-1]])))
    stops = np.flatnonzero(inside & (first[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=total[1:])
    return _mixed((total[stops] - total[starts]) * down[starts]), np.searchsorted(bounds, starts, "right") - 1


def shingles(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Shingle hashes of documents, a few documents at a time: the number of the
    first document, each shingle's document counted from there, and the hash.

    Words are runs of letters and digits in lower case.  A document of fewer
    than five words is one shingle, one without words has none.
    """
    lowered = pc.utf8_lower(texts.cast(pa.large_string()))
    bounds = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset:lowered.offset + len(lowered) + 1]
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(lowered):
        to = int(np.searchsorted(bounds, bounds[at] + _SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + (1 << _DOC_BITS), len(lowered))
        words, doc = _word_hashes(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        counts = np.bincount(doc, minlength=to - at)
        begins = np.cumsum(counts) - counts
        full = np.flatnonzero(doc[:1 - SHINGLE_WORDS] == doc[SHINGLE_WORDS - 1:])
        short = begins[(counts > 0) & (counts < SHINGLE_WORDS)]
        hashes = np.zeros(len(full) + len(short), np.uint64)
        for k in range(SHINGLE_WORDS):
            hashes[:len(full)] += words[full + k] * _ODD[k]
            more = counts[doc[short]] > k
            hashes[len(full):][more] += words[short[more] + k] * _ODD[k]
        yield at, np.concatenate([doc[full], doc[short]]), _mixed(hashes)
        at = to


def _bags(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """As ``shingles``, with each document's distinct hashes in order and their counts."""
    cut = np.uint64(64 - _DOC_BITS)
    for at, doc, hashes in shingles(texts):
        both = np.sort((doc.astype(np.uint64) << cut) | (hashes >> np.uint64(_DOC_BITS)))
        new = np.flatnonzero(np.concatenate([[True], both[1:] != both[:-1]])) if len(both) else both.astype(int)
        counts = np.diff(np.append(new, len(both)))
        both = both[new]
        yield at, (both >> cut).astype(np.int64), both & np.uint64((1 << int(cut)) - 1), counts


def shingle_weights(docs: DataFrame, text_column: str = "text", slots: int = FREQUENCY_SLOTS) -> np.ndarray:
    """The weight of a shingle by its hash modulo ``slots``, from the number of
    documents that hold it."""
    def named(texts: pa.Array) -> Iterator[np.ndarray]:
        return ((hashes % np.uint64(slots)).astype(np.int64) for _, _, hashes, _ in _bags(texts))

    counts = count_slots(docs.select(F.coalesce(text_column, F.lit(""))), named, slots).astype(float)
    others = counts.mean()
    frequency = np.maximum(1, (counts - others - 3 * math.sqrt(others)) / RARE)
    return np.clip(1 - np.log(frequency) / math.log(max(3, docs.count())), LEAST_WEIGHT, 1)


class WeightedSampler:
    """Improved consistent weighted sampling with ``draws`` draws.

    Its random numbers are functions of the shingle's hash, looked up in tables.
    """

    def __init__(self, draws: int):
        rng = np.random.default_rng(5)
        self.odd = rng.integers(0, 1 << 62, draws, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.r, self.beta = rng.gamma(2, 1, 1 << 13), rng.random(1 << 13)
        self.per_r = 1 / self.r
        self.log_c = np.log(rng.gamma(2, 1, 1 << 15))

    def draw(self, hashes: np.ndarray, weights: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Draws of each bag, whose shingles begin at ``begins``; one row per
        draw.  Equal numbers mean the same shingle at the same level."""
        log_weight = np.log(weights)
        tie = (hashes & np.uint64(0xFFFFFF)).astype(float) * 1e-13  # parts equal table entries
        out = np.empty((len(self.odd), len(begins)))
        mixed = _mixed(hashes)
        for k, odd in enumerate(self.odd):
            bits = mixed * odd
            at = (bits >> np.uint64(51)).view(np.int64)
            r, beta = self.r.take(at), self.beta.take(at)
            level = self.per_r.take(at)
            level *= log_weight
            level += beta
            np.floor(level, out=level)
            level -= beta
            level += 1
            level *= r
            a = self.log_c.take(((bits >> np.uint64(36)) & np.uint64(0x7FFF)).view(np.int64))
            a -= level
            a += tie
            out[k] = np.minimum.reduceat(a, begins)
        return out


def weighted_jaccard(a: bytes, b: bytes, weights: np.ndarray) -> float:
    """Similarity of two bags given as sorted 32-bit hashes with repeats."""
    x, n = np.unique(np.frombuffer(a, "<u4"), return_counts=True)
    y, m = np.unique(np.frombuffer(b, "<u4"), return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    shared = float(np.minimum(n[i], m[j]) @ weights[x[i] % len(weights)])
    total = float(n @ weights[x % len(weights)] + m @ weights[y % len(weights)])
    return shared / (total - shared) if total else 0.0


def _lists(columns: np.ndarray) -> pa.Array:
    """The columns of a table as lists."""
    values = pa.array(np.ascontiguousarray(columns.T).ravel())
    return pa.FixedSizeListArray.from_arrays(values, len(columns)).cast(pa.list_(values.type))


def _signatures(docs: DataFrame, weights) -> DataFrame:
    """Per document: ``bag`` (a hash of all its shingles), its ``shingles`` as
    sorted 32-bit hashes with repeats, ``bands``, and ``draws`` cut to 16 bits."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        sampler = WeightedSampler(BANDS * BAND_DRAWS)
        for batch in batches:
            for at, doc, hashes, counts in _bags(batch["text"]):
                if not len(doc):
                    continue
                begins = np.flatnonzero(np.concatenate([[True], doc[1:] != doc[:-1]]))
                weight = counts * weights.value[(hashes % np.uint64(len(weights.value))).astype(np.int64)]
                draws = _mixed(sampler.draw(hashes, weight, begins).view(np.uint64))
                bands = np.zeros((BANDS, len(begins)), np.uint64)
                for k in range(BAND_DRAWS):
                    bands += draws[k::BAND_DRAWS] * _ODD[k]
                bands = _mixed(bands + np.arange(BANDS, dtype=np.uint64)[:, None])
                bag = np.add.reduceat(_mixed(hashes * _ODD[9]) * counts.astype(np.uint64), begins)
                small = np.repeat((hashes & np.uint64(0xFFFFFFFF)).astype("<u4"), counts)
                ends = np.cumsum(counts)[np.append(begins[1:], len(doc)) - 1]
                stored = [np.sort(small[a:b]).tobytes() for a, b in zip(np.append(0, ends[:-1]), ends)]
                yield pa.RecordBatch.from_arrays([
                    batch["id"].take(pa.array(at + doc[begins])), pa.array(bag.view(np.int64)),
                    pa.array(stored, pa.binary()), _lists(bands.view(np.int64)),
                    _lists((draws >> np.uint64(48)).astype(np.uint16).view(np.int16))],
                    names=["id", "bag", "shingles", "bands", "draws"])

    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"id {id_type}, bag long, shingles binary, bands array<long>,"
                                 " draws array<smallint>")


def _candidates(members: DataFrame, similarity: float, turn: int = 0) -> DataFrame:
    """Pairs ``a`` and ``b`` of different components that share a bucket and, by
    their draws, may be similar enough: all of a small bucket, and one member of
    a large one, another each ``turn``, with every other.  ``members`` has
    ``band``, ``bag``, ``draws`` and ``component``."""
    order = F.xxhash64("bag", F.lit(turn)).alias("order")
    buckets = members.groupBy("band").agg(
        F.count(F.lit(1)).alias("size"), F.min(F.struct(order, "bag", "draws", "component")).alias("leader"),
        F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    small, large = buckets.where(F.col("size") <= SMALL_BUCKET), buckets.where(F.col("size") > SMALL_BUCKET)
    rows = members.join(small.select("band"), "band", "left_semi")
    pairs = rows.alias("x").join(rows.alias("y"), "band").where("x.bag < y.bag AND x.component != y.component").select(
        F.col("x.bag").alias("a"), F.col("y.bag").alias("b"), F.col("x.draws").alias("p"), F.col("y.draws").alias("q"))
    led = members.join(large.select("band", "leader"), "band").where("component != leader.component").select(
        F.col("leader.bag").alias("a"), F.col("bag").alias("b"), F.col("leader.draws").alias("p"), F.col("draws").alias("q"))
    agreed = F.size(F.filter(F.zip_with("p", "q", lambda x, y: x == y), lambda same: same))
    # the share of equal draws strays by 0.06 from the similarity; 0.25 below it is over 3 times that
    enough = agreed >= (similarity - 0.25) * BANDS * BAND_DRAWS
    return pairs.unionByName(led).where(enough).select("a", "b").distinct()


class _Block:
    """Bags given as in ``weighted_jaccard``, to compare one with many at a time."""

    def __init__(self, bags: list[bytes], weights: np.ndarray):
        self.sizes = np.array([len(bag) // 4 for bag in bags])
        self.begins = np.cumsum(self.sizes) - self.sizes
        hashes = np.frombuffer(b"".join(bags), "<u4")
        new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
        new[self.begins] = True
        at = np.arange(len(hashes))
        repeat = at - np.maximum.accumulate(np.where(new, at, 0))
        # the second of two equal shingles is another element than the first
        names, self.elements = np.unique(hashes.astype(np.uint64) << np.uint64(32) | repeat.astype(np.uint64),
                                         return_inverse=True)
        self.weights = weights[hashes % len(weights)]
        self.totals = np.add.reduceat(self.weights, self.begins)
        self.held = np.zeros(len(names))

    def similarities(self, one: int, many: np.ndarray) -> np.ndarray:
        own = slice(self.begins[one], self.begins[one] + self.sizes[one])
        self.held[self.elements[own]] = self.weights[own]
        sizes = self.sizes[many]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.begins[many] - begins, sizes) + np.arange(sizes.sum())
        shared = np.add.reduceat(self.held[self.elements[at]], begins)
        self.held[self.elements[own]] = 0
        return shared / (self.totals[one] + self.totals[many] - shared)


def _block_links(members: DataFrame, stored: DataFrame, weights, similarity: float) -> DataFrame:
    """Links ``a``, ``b`` between components that hold similar members of one bucket.

    Every member outside a bucket's largest component meets all members of other
    components, block against block.  A task returns only links that connect
    what it hasn't connected yet, so there are fewer of them than members.
    ``members`` is as for ``_candidates``, with the ``bytes`` of the shingles.
    """
    parts = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("bytes"))
    buckets = parts.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.sum("n").alias("n"), F.max("n").alias("most"), F.sum("bytes").alias("bytes"))
    blocks = F.greatest(F.col("n") / BLOCK_TEXTS, F.col("bytes") / BLOCK_BYTES)
    buckets = buckets.select("band", "main", F.ceil(blocks).alias("all_blocks"),
                             F.ceil(blocks * (1 - F.col("most") / F.col("n"))).alias("own_blocks"))
    rows = members.join(buckets, "band").join(stored, "bag").withColumn("apart", F.col("component") != F.col("main"))
    columns = ["band", "bag", "component", "draws", "shingles", "apart"]
    own = rows.where("apart").select(*columns, F.lit(True).alias("own"), F.pmod(F.xxhash64("bag"), "own_blocks").alias("i"),
                                     F.explode(F.expr("sequence(0L, all_blocks - 1)")).alias("j"))
    other = rows.select(*columns, F.lit(False).alias("own"), F.explode(F.expr("sequence(0L, own_blocks - 1)")).alias("i"),
                        F.pmod(F.xxhash64("bag"), "all_blocks").alias("j"))

    def join(group: pa.Table) -> pa.Table:
        mine, apart = group["own"].to_numpy(), group["apart"].to_numpy()
        bags, component = group["bag"].to_numpy(), group["component"].to_numpy()
        a, b = np.flatnonzero(mine), np.flatnonzero(~mine)
        links: list[tuple[int, int]] = []
        if len(a) and len(b):
            draws = pc.list_flatten(group["draws"]).to_numpy().reshape(len(bags), -1).T
            # the share of equal draws is this far below the similarity once in a million times
            enough = (similarity - 0.35) * len(draws)
            block = _Block(group["shingles"].to_pylist(), weights.value)
            root = np.unique(component, return_inverse=True)[1]  # of the part of the graph that this task has seen
            part = root.copy()
            root = np.arange(root.max() + 1)
            for at in range(0, len(a), 250):
                some = a[at:at + 250]
                agreed = np.zeros((len(some), len(b)), np.int16)
                for draw in draws:
                    agreed += draw[some][:, None] == draw[b]
                # two members that are both apart meet twice
                agreed[apart[b] & (bags[some][:, None] >= bags[b])] = -1
                for one, equal in zip(some, agreed):
                    likely = np.flatnonzero(equal >= enough)
                    left, step = b[likely[np.argsort(-equal[likely])]], 8
                    while len(left := left[root[part[left]] != root[part[one]]]):
                        now, left = left[:step], left[step:]
                        for near in now[block.similarities(one, now) >= similarity]:
                            if root[part[near]] != root[part[one]]:
                                root[root == root[part[near]]] = root[part[one]]
                                links.append((component[one], component[near]))
                        step *= 4
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": found[:, 0], "b": found[:, 1]})

    return own.unionByName(other).groupBy("band", "i", "j").applyInArrow(join, "a long, b long")


def _groups(signed: DataFrame, weights, similarity: float) -> DataFrame:
    """The component (``node``, ``component``) of every bag that is similar to another.

    Members of a large bucket first meet a few leaders, which mostly makes a
    group of copies one component at little cost.  In buckets that still hold
    several components, all members of different components are compared.
    """
    bags = signed.select("bag", "bands", "draws", F.octet_length("shingles").alias("bytes")).dropDuplicates(["bag"])
    rows = bags.select("bag", "draws", "bytes", F.explode("bands").alias("band"), F.col("bag").alias("component"))
    sizes = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = materialize(rows.join(sizes, "band"), "band-members")
    wanted = members.select("bag").distinct()
    stored = materialize(signed.select("bag", "shingles").join(wanted, "bag", "left_semi")
                         .groupBy("bag").agg(F.first("shingles").alias("shingles")), "shingles")

    @F.pandas_udf("double")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([weighted_jaccard(x, y, weights.value) for x, y in zip(a, b)], dtype=float)

    def linked(pairs: DataFrame) -> DataFrame:
        pairs = materialize(pairs, "candidates")
        return materialize(pairs.join(stored.toDF("a", "x"), "a").join(stored.toDF("b", "y"), "b")
                           .where(similar("x", "y") >= similarity).select("a", "b"), "similar")

    found = components(linked(_candidates(members.drop("size", "bytes"), similarity)))
    large = members.where(F.col("size") > SMALL_BUCKET).select("band", "bag", "draws", "bytes")
    for turn in range(1, LEADERS + 1):
        named = large.join(found.toDF("bag", "component"), "bag", "left").withColumn(
            "component", F.coalesce("component", "bag"))
        several = named.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most"))
        named = materialize(named.join(several.where("least < most"), "band", "left_semi"), "unsettled")
        if named.isEmpty():
            break
        large = named.drop("component")
        if turn < LEADERS:
            more = linked(_candidates(named, similarity, turn))
        else:
            more = materialize(_block_links(named, stored, weights, similarity), "block-links")
        if not more.isEmpty():
            found = components(found.toDF("a", "b").unionByName(more))
    return found


def near_duplicates(docs: DataFrame, *, similarity: float = SIMILARITY, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``group_id`` (the smallest id among the
    documents that similar pairs connect it with) and ``kept`` (whether that is
    the document itself).

    A pair is similar at a weighted Jaccard similarity of ``similarity`` or
    more.  A text that is null or has no words is similar to nothing.  Rows
    that repeat an id get one group each but the same marks if their texts are
    alike; a null id takes its group's id.  An empty table gives no rows.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    weights = spark.sparkContext.broadcast(shingle_weights(rows))
    signed = materialize(_signatures(rows, weights), "signatures")
    first = signed.groupBy("bag").agg(F.min("id").alias("least"))
    roots = _groups(signed, weights, similarity).toDF("bag", "component")
    facts = first.join(roots, "bag", "left").withColumn("component", F.coalesce("component", "bag"))
    least = facts.groupBy("component").agg(F.min("least").alias("group_id"))
    facts = materialize(facts.join(least, "component").select("bag", "group_id"), "groups")
    marked = skew_safe_lookup(signed.select("id", "bag"), facts, "bag").select("id", "group_id")
    wordless = rows.where(~F.col("text").rlike(r"[0-9A-Za-z\x{80}-\x{10FFFF}]")).select("id", F.col("id").alias("group_id"))
    return marked.unionByName(wordless).select(
        F.col("id").alias(id_column), "group_id", F.col("id").eqNullSafe(F.col("group_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents that stay, one of each group, with all their columns.
    Rows that repeat an id and its text stay or go together; rows that share
    an id but not the text are documents of their own, and so are rows without
    an id."""
    # ids may repeat, so a row is known by its id and text
    row = F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    marks = near_duplicates(docs.select(row.alias("row"), text_column), id_column="row", text_column=text_column)
    gone = materialize(marks.where("NOT kept").select("row.*").distinct(), "near-duplicates").toDF("gone_id", "gone_text")
    same = F.col(id_column).eqNullSafe(F.col("gone_id")) & (F.xxhash64(text_column) == F.col("gone_text"))
    return docs.join(gone, same, "left_anti")
