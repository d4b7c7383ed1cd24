"""Byte-level BPE from a file of ranks: exact encoding in linear time, and decoding.

Merging pairs step by step takes quadratic time on a long word.  Instead, the
vocabulary's automaton gives the longest token at a position (bytes stand for
the Latin-1 characters of the same number).  The
encoder goes from left to right taking longest tokens; where the next token
couldn't stand beside the last one in any merge result, it tries the next
shorter one and, if none is left, steps back.  A sequence in which all
neighbours are compatible is the one that merging gives, and a position left
without success is never tried again.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quire.llm.recent import RecentlyUsed, held
from quire.llm.tokenizing import pieces, portions
from quire.session import ship_package

#: How texts are split before encoding: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Memory of a worker for what it has learned.
CACHE_BYTES = 240 << 20
# What a remembered pair of tokens takes.
PAIR_BYTES = 200


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks by token from lines of a base64 token and its rank."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class ByteEncoder:
    """Encodes and decodes by ranks; keeps what it has learned about pieces of
    text and about pairs of tokens, within ``cache_bytes`` together."""

    def __init__(self, ranks: dict[bytes, int], cache_bytes: int = CACHE_BYTES):
        self.ranks = {t.decode("latin-1"): r for t, r in ranks.items()}
        self.packed = {t: r.to_bytes(4, "little") for t, r in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.widest = max(map(len, self.ranks))
        self.find_words = regex.compile(SPLIT_PATTERN).findall
        self.strings = {r: t for t, r in ranks.items()}
        self.known = RecentlyUsed(cache_bytes // 2)
        self.words = RecentlyUsed(cache_bytes // 4)
        self.pairs = cache_bytes // 4 // PAIR_BYTES
        self.beside: dict[tuple[str, str], bool] = {}
        self.shorter: dict[str, str | None] = {}

    def merge(self, word: str) -> list[str]:
        """The definition of BPE: join the neighbours of lowest rank, leftmost first."""
        parts = list(word)
        rank, none = self.ranks.get, 1 << 60
        while len(parts) > 1:
            ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == none:
                break
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging the two tokens' text gives just these two tokens;
        remembered in ``beside``."""
        if len(self.beside) > self.pairs:
            self.beside.clear()
        fits = self.beside[left, right] = self.merge(left + right) == [left, right]
        return fits

    def longest(self, rest: str) -> str:
        """The longest token that begins ``rest``."""
        token = rest[:self.automaton.longest_prefix(rest)]
        return token if token in self.ranks else self.next_shorter(token)

    def next_shorter(self, token: str) -> str | None:
        """The longest token that begins ``token`` and is shorter."""
        if token not in self.shorter:
            self.shorter[token] = next((token[:n] for n in range(len(token) - 1, 0, -1)
                                        if token[:n] in self.ranks), None)
        return self.shorter[token]

    def encode_word(self, word: str) -> list[str]:
        """Tokens of one match of the split pattern, given as Latin-1 characters."""
        if word in self.ranks:
            return [word]
        taken: list[str] = []
        failed = set()
        at, token, beside = 0, self.longest(word[:self.widest]), self.beside
        while True:
            after = at + len(token)
            if after not in failed:
                if taken and (fits := beside.get((taken[-1], token))) is None:
                    fits = self.compatible(taken[-1], token)
                if not taken or fits:
                    taken.append(token)
                    if after == len(word):
                        return taken
                    at, token = after, self.longest(word[after:after + self.widest])
                    continue
            token = self.next_shorter(token)
            while token is None:  # nothing fits here: give up this position
                failed.add(at)
                last = taken.pop()
                at -= len(last)
                token = self.next_shorter(last)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [pieces(t) for t in texts]
        # all pieces but the first have lost the space in front of them
        found = {p: self.find_words(" " + p) for p in self.known.lacking({p for c in cut for p in c[1:]})}
        first = [self.find_words(c[0]) for c in cut]
        new = self.words.lacking({w for words in (*found.values(), *first) for w in words})
        packed = self.packed
        self.words.add({w: b"".join([packed[t] for t in self.encode_word(w.encode().decode("latin-1"))])
                        for w in new})
        word = self.words.now.__getitem__
        self.known.add({p: b"".join(map(word, words)) for p, words in found.items()})
        get = self.known.now.__getitem__
        return [b"".join(map(word, f)) + b"".join(map(get, c[1:])) for f, c in zip(first, cut)]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], *, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document its id, ``ids`` (the whole text's tokens as little-endian
    unsigned 32-bit integers) and ``decoded``, the bytes that these ids stand for.

    Special strings are ordinary text.  A null text counts as empty and gives
    two empty values, not null; document ids are passed on, whether
    null or repeated; an empty table gives no rows.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared, name = docs.sparkSession.sparkContext.broadcast(ranks), ("byte BPE", hash(frozenset(ranks.items())))
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType),
                           T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.BinaryType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(name, lambda: ByteEncoder(shared.value))
        for batch in batches:
            at = 0
            for texts in portions(t.as_py() for t in batch["text"]):
                ids = encoder.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, len(texts)), pa.array(ids, pa.binary()),
                     pa.array(map(encoder.decode, ids), pa.binary())], names=schema.names)
                at += len(texts)

    return docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(encode, schema)
