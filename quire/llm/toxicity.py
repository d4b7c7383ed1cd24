"""Toxicity: a lexicon matched within one edit, and scores by context.

The lexicon is learned from labelled documents: beginnings of words (so that
inflected forms count as well) that occur in toxic documents and almost never
in others.  A Levenshtein automaton is run over the lexicon's trie, so one pass
over a word finds every entry that it begins with, spelled right or with one
letter wrong, missing, added or swapped with its neighbour.

A match counts by how reliably its entry points to toxic documents, less if it
stands in quotation marks or right after a word of reporting, since then
somebody else's words are told.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.counting import held_out
from quire.operators.joins import checked_broadcast
from quire.session import ship_package

#: Labelled documents learned from, at most about so many of each kind.
TOXIC_DOCUMENTS, OTHER_DOCUMENTS = 3000, 6000
#: Entries are beginnings of 4 to 10 letters, at most so many of them.
SHORTEST, LONGEST, MAX_ENTRIES = 4, 10, 500
#: An entry stands in at least this share of the different toxic documents, and in 5 of them.
LEAST_SHARE = 0.01
#: Matches trusted less than this say nothing; only entries trusted more than
#: RELIABLE may be misspelled.
LEAST_TRUST, RELIABLE = 0.6, 0.99
#: Entries shorter than this have to be spelled right.
SHORTEST_MISSPELLED = 5
#: What is left of a match in a quotation.
QUOTED = 0.3
#: Words before a match and after it that are looked at.
WINDOW = 6

_WORD = re.compile(r"[^\W_]+")
#: Quotation marks that open, with those that close them.
_MARKS = {'"': '"”', "“": '”"“', "„": '“”"', "«": "»", "‹": "›"}
#: Words that introduce what somebody else said, in the languages of the documents.
REPORTING = frozenset("""
said says wrote writes called calls quote quoted word term insult
sagte sagt schrieb nannte nennt zitat wort dit disait écrit appelé mot citation
dijo dice escribió llamó palabra cita
""".split())


class Lexicon:
    """A trie of word beginnings with its Levenshtein automaton, whose states
    are made when a word first needs them."""

    def __init__(self, entries: Iterable[str]):
        self.children: list[dict[str, int]] = [{}]
        self.entry: list[str | None] = [None]
        for word in entries:
            node = 0
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.entry.append(None)
                node = self.children[node][letter]
            self.entry[node] = word
        start = self._closed({(0, 0, "")})
        self.states, self.numbers = [start], {start: 0}
        self.moves: dict[tuple[int, str], int] = {}
        self.accepts: list[tuple[int, str] | None] = [None]

    def _closed(self, places: set[tuple[int, int, str]]) -> frozenset:
        """With the places reached by leaving out a letter of the entry."""
        return frozenset(places | {(child, 1, "") for node, edits, due in places if not edits and not due
                                   for child in self.children[node].values()})

    def _next(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits, due in self.states[state]:
            below = self.children[node]
            if due:  # second half of two swapped letters
                if due == letter:
                    reached.add((node, 1, ""))
                continue
            if letter in below:
                reached.add((below[letter], edits, ""))
            if not edits:
                reached.add((node, 1, ""))  # an added letter
                for first, child in below.items():
                    reached.add((child, 1, ""))  # a wrong letter
                    if letter in self.children[child]:
                        reached.add((self.children[child][letter], 1, first))
        places = self._closed(reached)
        if places not in self.numbers:
            self.numbers[places] = len(self.states)
            self.states.append(places)
            found = [(edits, self.entry[node]) for node, edits, due in places
                     if self.entry[node] and not due
                     and (not edits or len(self.entry[node]) >= SHORTEST_MISSPELLED)]
            self.accepts.append(min(found, default=None))
        return self.numbers[places]

    def match(self, word: str) -> tuple[int, str] | None:
        """Edits and entry of the best match at the beginning of ``word``."""
        state, best = 0, None
        for letter in word:
            key = (state, letter)
            state = self.moves[key] if key in self.moves else self.moves.setdefault(key, self._next(*key))
            if not self.states[state]:
                break
            found = self.accepts[state]
            if found and (best is None or found < best):
                best = found
                if not best[0]:
                    break
        return best


@dataclass
class ToxicityModel:
    """``trust`` is the chance that a document is toxic if it holds an entry,
    spelled right (0) or not (1)."""

    trust: dict[tuple[int, str], float]
    clean: set[str] = field(default_factory=set)
    hits: dict[str, tuple[int, str]] = field(default_factory=dict)
    lexicon: Lexicon | None = None

    def matches(self, text: str) -> dict[str, tuple[int, str]]:
        """Words of a text, as they stand between white space, that match."""
        if self.lexicon is None:
            self.lexicon = Lexicon({entry for _, entry in self.trust})
        if len(self.clean) > 500_000:
            self.clean = set()
        seen = set(text.lower().split())
        for raw in seen.difference(self.clean):
            if raw in self.hits:
                continue
            found = [m for w in _WORD.findall(raw) if (m := self.lexicon.match(w))]
            if found:
                self.hits[raw] = min(found)
            else:
                self.clean.add(raw)
        return {raw: self.hits[raw] for raw in seen.intersection(self.hits)}

    def score(self, text: str) -> float:
        found = self.matches(text)
        harmless = 1.0
        if found:
            words = text.lower().split()
            inside = in_quotations(words)
            for at, raw in enumerate(words):
                if raw in found:
                    chance = self.trust.get(found[raw], 0.0)
                    harmless *= 1 - chance * (QUOTED if at in inside or reported(words, at) else 1)
        return 1 - harmless


def in_quotations(words: list[str]) -> set[int]:
    """Places of the words inside a quotation that opens and closes within the
    window, by following the marks in order.  A mark that nothing closes, or
    that closes nothing, is left out."""
    opened: list[tuple[str, int]] = []
    inside: set[int] = set()
    for at, word in enumerate(words):
        last = word.rstrip(".,;:!?")
        closes = last[-1:]
        if word[0] in _MARKS and not (len(last) == 1 and any(closes in _MARKS[mark] for mark, _ in opened)):
            opened.append((word[0], at))
            if len(last) == 1:
                continue  # a mark that stands alone doesn't close itself
        if closes and not closes.isalnum():
            for k in range(len(opened) - 1, -1, -1):
                if closes in _MARKS[opened[k][0]]:
                    first = opened[k][1]
                    inside.update(range(max(first, at - WINDOW), min(at, first + WINDOW) + 1))
                    del opened[k:]
                    break
    return inside


def reported(words: list[str], at: int) -> bool:
    """Whether the word at ``at`` follows a word of reporting."""
    return any(w.strip(".,;:") in REPORTING for w in words[max(0, at - 2):at])


def learn_toxicity(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id",
                   text_column: str = "text", label_column: str = "toxic") -> ToxicityModel:
    """Learn the lexicon and its reliability from labelled documents.

    One document in five is kept out (``counting.held_out``).  Of the others,
    about ``TOXIC_DOCUMENTS`` toxic and ``OTHER_DOCUMENTS`` further ones are
    used, chosen by the hash of the id.  Without toxic documents the lexicon is
    empty and every score is 0.
    """
    ship_package(docs.sparkSession)
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("toxic")).where(
        ~held_out(F.col("id")) & F.col("toxic").isin(0, 1))
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = {0: OTHER_DOCUMENTS / sizes.get(0, 1), 1: TOXIC_DOCUMENTS / sizes.get(1, 1)}
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)
    chosen = known.where(chance < F.when(F.col("toxic") == 1, share[1]).otherwise(share[0]))
    # about 9000 short rows, so the documents are read once and not shuffled
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(
        checked_broadcast(chosen), "id").where("text IS NOT NULL").select("toxic", "text").persist()
    total = {r.toxic: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if not total.get(1):
        return ToxicityModel({})

    # copies of a document mostly share the long word of least hash, and count once
    long_words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: F.char_length(w) > 5)
    kind = F.coalesce(F.array_min(F.transform(long_words, lambda w: F.xxhash64(w))), F.xxhash64("text"))
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    begun = F.array_distinct(F.flatten(F.transform(F.filter(words, lambda w: F.char_length(w) >= SHORTEST), lambda w:
            F.transform(F.sequence(F.lit(SHORTEST), F.least(F.char_length(w), F.lit(LONGEST))),
                        lambda n: F.substr(w, F.lit(1), n)))))
    toxic = F.count_if(F.col("toxic") == 1)
    # only what is common in toxic documents is then looked up in the others
    abusive = texts.where("toxic = 1").withColumn("kind", kind)
    kinds = abusive.select("kind").distinct().count()
    often = (abusive.select("kind", F.explode(begun).alias("entry")).groupBy("entry")
             .agg(F.count_distinct("kind").alias("n")).where(F.col("n") >= max(5, LEAST_SHARE * kinds)))
    other = (texts.where("toxic = 0").select(F.explode(begun).alias("entry"))
             .join(checked_broadcast(often.select("entry")), "entry").groupBy("entry").count())
    rows = often.join(other, "entry", "left").select("entry", "n", F.coalesce("count", F.lit(0)).alias("other"))
    # a document in a hundred of the others may hold an entry by chance
    good = rows.where(F.col("other") / max(1, total.get(0, 0)) < 0.02 * F.col("n") / kinds)
    taken: list[str] = []
    for r in good.orderBy(F.desc(F.col("n") - 5 * F.col("other")), F.desc(F.char_length("entry")), "entry").limit(20 * MAX_ENTRIES).collect():
        if len(taken) < MAX_ENTRIES and not any(r.entry.startswith(t) or t.startswith(r.entry) for t in taken):
            taken.append(r.entry)

    model = ToxicityModel({(0, entry): 1.0 for entry in taken})

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(label, edits, entry) for label, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist())
                     for edits, entry in set(model.matches(text).values())]
            yield pa.RecordBatch.from_pylist([{"toxic": a, "edits": b, "entry": c} for a, b, c in found],
                                             schema=pa.schema([("toxic", pa.int32()), ("edits", pa.int32()), ("entry", pa.string())]))

    counted = texts.select(F.col("toxic").cast("int"), "text").mapInArrow(
        find, "toxic int, edits int, entry string").groupBy("edits", "entry").agg(
        toxic.alias("n"), F.count_if(F.col("toxic") == 0).alias("other")).collect()
    texts.unpersist()
    # what the entry's rate in other documents doesn't explain; two imagined
    # documents stand for what wasn't seen
    scale = total[1] / max(1, total.get(0, 0))
    seen = {(r.edits, r.entry): (r.n, r.other) for r in counted}
    for entry in taken:
        for edits, expected in ((0, 0.95), (1, 0.8)):
            n, other = seen.get((edits, entry), (0, 0))
            trust = max(0.0, n - other * scale + 2 * expected) / (n + other + 2)
            if edits and model.trust[0, entry] < RELIABLE:
                trust = 0.0  # too near to ordinary words to allow for misspelling
            model.trust[edits, entry] = trust if trust >= LEAST_TRUST else 0.0
    return ToxicityModel(model.trust)


def toxicity_score(text: Column, model: ToxicityModel, docs: DataFrame) -> Column:
    """The chance (0 to 1) that a text column of ``docs`` is toxic; 0 for a null
    or empty text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t or "") for t in texts], dtype=float)

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Per document its id, ``held_out``, ``score`` and ``predicted`` (1 from 0.5 on).

    Ids are passed on, whether null or repeated; an empty table gives no rows;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    return rows.select(id_column, held_out(F.col(id_column)).alias("held_out"),
                       toxicity_score(F.col("text"), model, docs).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
