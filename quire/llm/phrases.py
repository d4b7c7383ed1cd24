"""Phrases whose words occur together more often than their parts suggest.

The words of all texts form a weighted de Bruijn graph.  A node is three words,
an edge the four words of two overlapping nodes, and only edges are counted in
the texts.  The count of three words is the flow out of their node plus the
pieces of text that end there, and that of two words follows likewise; ends
stand in the table as edges to the word 0.

A phrase is no more frequent than its rarest word, so words below the least
count part a text as its marks do.  They never reach the shuffle, and no count
of a frequent phrase changes by it.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.tokenizing import portions
from quire.operators.joins import skew_safe_lookup
from quire.session import materialize, ship_package

LEAST_COUNT = 30
#: A phrase goes if a longer one that holds it has this share of its count, in hundredths.
LONGER_SHARE = 80
TOP = 2000
#: So many frequent words are sent to every worker; more are looked up by a join.
SENT_WORDS = 1_000_000
# Distinct words that a worker counts before it passes them on.
COUNTED_WORDS = 300_000

# In UTF-8, 255 never occurs; it stands for an end of a piece.
_END = b"\xff"
_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t.,;:!?\n\v\f\r",
    string.ascii_lowercase.encode() + b" " + _END * 10)


def words_of(texts: Iterable[str]) -> list[bytes]:
    """The words of all texts in order, with ``_END`` where a piece ends."""
    joined = _END.join(t.encode() for t in texts).translate(_TABLE)
    return joined.replace(_END, b" \xff ").split()


def _by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    for batch in batches:
        texts = defaultdict(list)
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            texts[lang].append(text)
        for lang, some in texts.items():
            for portion in portions(t.as_py() for t in some):
                yield lang, words_of(portion)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(_END, None)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.string()),
                "word": pa.array(list(found), pa.binary()).cast(pa.string()),
                "n": pa.array(list(found.values()), pa.int64())})
        counts.clear()

    for lang, words in _by_language(batches):
        counts[lang].update(words)
        if sum(map(len, counts.values())) > COUNTED_WORDS:
            yield from rows()
    yield from rows()


def edges(codes: np.ndarray) -> pa.RecordBatch:
    """The edge from every word that has a next one: four words in two numbers.
    0 in ``codes`` ends a piece, and stands for all words after an end."""
    one, two, three, four = (np.append(codes, [0, 0, 0])[k:len(codes) + k] for k in range(4))
    at = np.flatnonzero((one > 0) & (two > 0))
    three = three[at]
    return pa.RecordBatch.from_arrays([
        pa.array(one[at] << 32 | two[at]), pa.array(three << 32 | np.where(three > 0, four[at], 0))],
        names=["a", "b"])


def _sent_edges(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Edges by a table of words that every worker has."""
    numbers: dict[str, dict[bytes, int]] = defaultdict(dict)
    for r in frequent.select("lang", "word", "id").toLocalIterator():
        numbers[r.lang][r.word.encode()] = r.id
    shared = texts.sparkSession.sparkContext.broadcast(dict(numbers))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _by_language(batches):
            if lang in shared.value:
                yield edges(np.fromiter(map(shared.value[lang].get, words, repeat(0)), np.int64, len(words)))

    return texts.mapInArrow(find, "a long, b long")


def _joined_edges(texts: DataFrame, frequent: DataFrame) -> DataFrame:
    """Edges by a join: the places of every word of a portion of text meet the
    word's number, and then each other."""

    def places(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for portion, (lang, words) in enumerate(_by_language(batches)):
            found = defaultdict(list)
            for at, word in enumerate(words):
                found[word].append(at)
            found.pop(_END, None)
            yield pa.RecordBatch.from_pydict({
                "portion": pa.array([part + portion] * len(found), pa.int64()),
                "lang": pa.array([lang] * len(found), pa.string()),
                "word": pa.array(list(found), pa.binary()).cast(pa.string()),
                "places": pa.array(list(found.values()), pa.list_(pa.int32()))})

    def restore(portion: pa.Table) -> pa.Table:
        at = portion["places"].combine_chunks()
        codes = np.zeros(int(at.flatten().to_numpy().max()) + 1, np.int64)
        codes[at.flatten().to_numpy()] = np.repeat(portion["id"].to_numpy(), np.diff(at.offsets.to_numpy()))
        return pa.Table.from_batches([edges(codes)])

    # stored, so that a portion's words are the same whenever they are read
    found = materialize(texts.mapInArrow(places, "portion long, lang string, word string, places array<int>"),
                        "word-places")
    return (found.join(frequent.select("lang", "word", "id"), ["lang", "word"])
            .select("portion", "places", "id").groupBy("portion").applyInArrow(restore, "a long, b long"))


def _numbered(words: DataFrame) -> DataFrame:
    """Add ``id`` from 1 on without gaps, so that two fit into one number."""
    words = materialize(words.withColumn("at", F.monotonically_increasing_id()), "frequent-words")
    part = F.shiftright("at", 33)
    sizes = sorted(words.groupBy(part.alias("part")).count().collect())  # a row for each task
    before = np.cumsum([1, *(r["count"] for r in sizes)]).tolist()
    starts = words.sparkSession.createDataFrame(
        [(r.part, b) for r, b in zip(sizes, before)], "part long, start long")
    return (words.withColumn("part", part).join(F.broadcast(starts), "part")
            .withColumn("id", F.col("start") + F.col("at") - F.shiftleft("part", 33))
            .drop("at", "part", "start"))


def _row(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"), F.col("n"))


def frequent_phrases(found: DataFrame, least: int) -> DataFrame:
    """Two to four words (``a`` and ``b``, padded by 0) that occur ``least``
    times, with that count ``n``."""
    third = F.col("b").bitwiseAND(F.lit(-1 << 32))
    last = F.col("b").bitwiseAND(F.lit((1 << 32) - 1))
    often, itself = F.col("n") >= least, _row(F.col("a"), F.col("b"))
    total = lambda rows: rows.groupBy("a", "b").agg(F.sum("n").alias("n"))
    node = _row(F.col("a"), third)
    threes = total(found.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).select(F.inline(
        F.when(often & (last > 0), F.array(node, itself)).otherwise(F.array(node)))))
    pair = _row(F.col("a"), F.lit(0).cast("long"))
    twos = total(threes.select(F.inline(
        F.when(last > 0, F.array(itself)).when(often & (third > 0), F.array(pair, itself)).otherwise(F.array(pair)))))
    return twos.where(often)


def _key(words: Column) -> Column:
    """Two numbers as text that stand for up to four words."""
    return F.array_join(words.cast("array<string>"), " ")


def _part(start: int | Column, length: int | Column) -> Column:
    return F.slice("words", F.lit(start) if isinstance(start, int) else start,
                   F.lit(length) if isinstance(length, int) else length)


def collocations(docs: DataFrame, *, least: int = LEAST_COUNT, top: int = TOP, text_column: str = "text",
                 lang_column: str = "lang", sent_words: int = SENT_WORDS) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, its
    count ``a``, those of its two parts (``l``, ``r``), the language's words
    ``n`` and ``score``, floor(2000000 a / (l + r)) for the cut where it is lowest.

    Texts are lower-cased from A to Z; the marks ``.,;:!?`` and line breaks end a
    piece, and spaces and tabs part words.  Phrases have two to four words of one
    piece and occur ``least`` times, overlaps included.  One that lies in a
    longer phrase with 80 % of its count is left out.  Equal scores are ordered
    by count and then by the bytes of the phrase.

    A null text is empty and a null language ``und``.  Repeated rows count each
    time, and an empty table gives no rows.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_column).alias("text")).where(F.col("text") != "")
    counted = materialize(texts.mapInArrow(_count_words, "lang string, word string, n long")
                          .groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = materialize(_numbered(counted.where(F.col("n") >= least)), "numbered-words")
    find = _sent_edges if frequent.count() <= sent_words else _joined_edges
    low = lambda c: F.col(c).bitwiseAND(F.lit((1 << 32) - 1))
    phrases = materialize(frequent_phrases(find(texts, frequent), least).select(
        F.filter(F.array(F.shiftright("a", 32), low("a"), F.shiftright("b", 32), low("b")), lambda w: w > 0)
        .alias("words"), F.col("n").alias("a")), "phrases")

    # each phrase is cut after its first words, and both parts get their counts
    counts = materialize(phrases.select(_key(F.col("words")).alias("key"), F.col("a").alias("count")).unionByName(
        frequent.select(F.col("id").cast("string").alias("key"), F.col("n").alias("count"))), "phrase-counts")
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    for side, part in (("l", _part(1, F.col("k"))), ("r", _part(F.col("k") + 1, size - F.col("k")))):
        cuts = skew_safe_lookup(cuts.withColumn("key", _key(part)), counts, "key").withColumnRenamed(
            "count", side).drop("key")
    score = F.expr("cast(a AS decimal(20)) * 2000000 div (cast(l AS decimal(20)) + r)")
    scored = cuts.groupBy(_key(F.col("words")).alias("key")).agg(
        F.min(F.struct(score.alias("score"), "k", "l", "r", "a", "words")).alias("cut")).select("key", "cut.*")

    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda length: F.transform(
        F.sequence(F.lit(1), size - length + 1), lambda at: F.slice("words", at, length))))
    longer = phrases.where(size > 2).select(F.explode(inner).alias("part"), "a").groupBy(
        _key(F.col("part")).alias("key")).agg(F.max("a").alias("longer"))
    kept = materialize(scored.join(longer, "key", "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * LONGER_SHARE)), "kept-phrases")

    spelled = skew_safe_lookup(kept.select("key", F.posexplode("words").alias("at", "id")),
                               frequent.select("id", "lang", "word"), "id")
    spelled = spelled.groupBy("key").agg(
        F.first("lang").alias("lang"), F.array_join(F.transform(F.array_sort(F.collect_list(
            F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    best = kept.join(spelled, "key").withColumn("part", F.pmod(F.xxhash64("key"), F.lit(64)))
    # first in parts, so that no task gets all phrases of a language
    for by in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(
            F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
