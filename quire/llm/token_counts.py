"""Counting the tokens of documents without storing or shuffling any.

The count of a text is the sum of its pieces' counts.  A table of the counts
of frequent words goes to every worker once; each worker looks up the other
pieces in a cache of its own and encodes only those it has never met.
"""

from __future__ import annotations

import json
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.tokenizing import WordwiseEncoder, pieces, portions
from quire.session import ship_package


def frequent_lengths(definition: str) -> dict[str, int]:
    """Token counts of frequent words, each with a space in front.

    A BPE vocabulary is itself a list of frequent strings: its whole words are
    the ones that its training text held most often.  The table is as long as
    the vocabulary at most.
    """
    spec = json.loads(definition)["model"]
    ends = spec.get("end_of_word_suffix") or ""
    words = {t.removesuffix(ends) if ends else t[1:] for t in spec["vocab"]
             if (t.endswith(ends) if ends else t.startswith("Ġ"))}
    encoder = WordwiseEncoder(definition)
    encoder.learn({w for w in words if w.isascii() and w.isalpha()})
    return {w: len(ids) // 4 for w, ids in encoder.known.now.items()}


class TokenCounter:
    """Token counts of texts, from the frequent words and what this worker has met."""

    def __init__(self, definition: str, frequent: dict[str, int], cached_pieces: int = 1_000_000):
        self.encoder = WordwiseEncoder(definition)
        self.frequent, self.limit = frequent, cached_pieces
        self.lengths = dict(frequent)

    def count(self, texts: Iterable[str]) -> list[int]:
        return [n for some in portions(texts) for n in self._count(some)]

    def _count(self, texts: list[str]) -> list[int]:
        cut = [pieces(t) for t in texts]
        if len(self.lengths) > self.limit:
            self.lengths = dict(self.frequent)
        unseen = {p for c in cut for p in c[1:]}.difference(self.lengths)
        self.encoder.learn(unseen)
        known = self.encoder.known.now
        self.lengths.update({p: len(known[p]) // 4 for p in unseen})
        self.encoder.known.clear()  # its words stay, the pieces are counted
        first = self.encoder.encode([c[0] for c in cut])
        get = self.lengths.__getitem__
        return [len(f) // 4 + sum(map(get, c[1:])) for f, c in zip(first, cut)]


_COUNTERS: dict[int, TokenCounter] = {}


def token_count(text: Column, definition: str, docs: DataFrame) -> Column:
    """The number of tokens of a text column of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast((definition, frequent_lengths(definition)))

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        key = hash(shared.value[0])
        if key not in _COUNTERS:
            _COUNTERS.clear()
            _COUNTERS[key] = TokenCounter(*shared.value)
        return pd.Series(_COUNTERS[key].count(texts.tolist()), dtype=np.int64)

    return count(text)


def count_tokens(docs: DataFrame, definition: str, *, limit: int = 1024,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document its id, ``n_bytes`` in UTF-8, ``n_tokens`` and whether
    these are over ``limit``.

    ``definition`` is the text of a ``tokenizers`` file; special strings in a
    text count as that file says.  A null text counts as empty, with 0 bytes
    and tokens; ids are passed on, whether null or repeated; an empty table
    gives no rows.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    counted = rows.select(id_column, F.octet_length("text").cast("long").alias("n_bytes"),
                          token_count(F.col("text"), definition, docs).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
