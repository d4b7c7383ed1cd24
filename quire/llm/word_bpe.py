"""BPE with word ends, from a ``tokenizers`` file: encoding by merges, and decoding.

The symbols of a word form a doubly linked list, and a priority queue holds the
merges of neighbours, lowest rank first and leftmost first among equals.  A
merge leaves queue entries behind whose symbols are gone; they are recognised
when they come up and skipped.  A word of n symbols takes O(n log n) steps.

The file's own normalizer and pre-tokenizer cut text into words.  White space
only parts words, so texts are cut there first, and each worker keeps the ids
of the pieces it used last.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from quire.llm.recent import RecentlyUsed, held
from quire.llm.tokenizing import portions, split_at_breaks
from quire.session import ship_package

WORD_END = "</w>"
#: Memory of a worker for pieces of text and for words.
CACHE_BYTES = 240 << 20

# Letters that are composed and don't combine with what follows, then marks that
# are one word together.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

# The byte-level alphabet shows most bytes as the Latin-1 character of their number
# and the others, in order, as the characters from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}


class WordBpe:
    """Encodes and decodes as the file says, special strings in a text included."""

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        spec = json.loads(definition)
        model = spec["model"]
        if (model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END or model["unk_token"]
                or model["continuing_subword_prefix"] or model["byte_fallback"] or model["ignore_merges"]):
            raise ValueError("only BPE files with word ends and without fallbacks are supported")
        whole = Tokenizer.from_str(definition)
        self.normalize = whole.normalizer.normalize_str
        self.cut = whole.pre_tokenizer.pre_tokenize_str
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.find_special = re.compile("(%s)" % "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True)))).split if self.special else None
        strings = {i: t for t, i in (self.ids | self.special).items()}
        self.strings = pa.array([strings.get(i) for i in range(max(strings) + 1)], pa.string())
        self.size = len(self.strings)
        self.packed = [i.to_bytes(4, "little") for i in range(self.size)]
        # the rank of a pair of symbols, and what a merge of that rank gives
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.ranks = {self.ids[a] * self.size + self.ids[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [self.ids[a + b] for a, b in merges]
        self.pieces, self.words = RecentlyUsed(cache_bytes * 2 // 3), RecentlyUsed(cache_bytes // 3)

    def merge(self, word: str) -> list[int]:
        """Ids of one word, given in the byte-level alphabet."""
        size, rank_of, merged = self.size, self.ranks.get, self.merged
        symbols = [*map(self.ids.__getitem__, word[:-1]), self.ids[word[-1] + WORD_END]]
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        # the rank of each symbol with the next one, -1 for none
        ranks = [rank_of(a * size + b, -1) for a, b in zip(symbols, symbols[1:])]
        ranks.append(-1)
        # rank and position in one number
        queue = [rank << 32 | at for at, rank in enumerate(ranks) if rank >= 0]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> 32, entry & 0xFFFFFFFF
            if ranks[at] != rank:
                continue  # stale: one of the two symbols has been merged since
            right = after[at]
            new = symbols[at] = merged[rank]
            symbols[right] = ranks[right] = ranks[at] = -1
            right = after[at] = after[right]
            if right < end:
                before[right] = at
                rank = ranks[at] = rank_of(new * size + symbols[right], -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | at)
            left = before[at]
            if left >= 0:
                rank = ranks[left] = rank_of(symbols[left] * size + new, -1)
                if rank >= 0:
                    heappush(queue, rank << 32 | left)
        return [s for s in symbols if s >= 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        cut = [split_at_breaks(t) for t in texts]
        unknown = self.pieces.lacking(set().union(*cut))
        if unknown:
            self._learn(unknown)
        get = self.pieces.now.__getitem__
        return [b"".join(map(get, c)) for c in cut]

    def _learn(self, unknown: set[str]) -> None:
        cut = {piece: self._words_of(piece) for piece in unknown}
        new = self.words.lacking({w for words in cut.values() for w in words if w not in self.special})
        packed = self.packed
        self.words.add({w: b"".join([packed[i] for i in self.merge(w)]) for w in new})
        ids = self.words.now
        self.pieces.add({piece: b"".join([ids[w] if w in ids else packed[self.special[w]] for w in words])
                         for piece, words in cut.items()})

    def _words_of(self, piece: str) -> list[str]:
        """The words of a piece in the byte-level alphabet, and its special strings."""
        if plain := _PLAIN.fullmatch(piece):
            word = plain[1].lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(_BYTE_LETTERS)
            return [word, plain[2]] if plain[2] else [word]
        parts = self.find_special(piece) if self.find_special else [piece]
        found = []
        for part in parts:
            found += [part] if part in self.special else [w for w, _ in self.cut(self.normalize(part))]
        return found

    def decode(self, ids: list[bytes]) -> pa.Array:
        """The vocabulary's strings of packed ids, joined by spaces."""
        ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
        strings = self.strings.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), strings), " ")


def encode_documents(docs: DataFrame, definition: str, *, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Per document its id, ``ids`` (little-endian unsigned 32-bit integers) and
    ``decoded``, the text that these ids give.

    ``definition`` is the text of a ``tokenizers`` file.  Special strings in a
    text get their own ids; no others are added.  A null text counts as empty
    and gives two empty values.  Ids are passed on, whether null or repeated; an
    empty table gives no rows.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType),
                           T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = held(("word BPE", hash(shared.value)), lambda: WordBpe(shared.value))
        for batch in batches:
            at = 0
            for texts in portions(t.as_py() for t in batch["text"]):
                ids = codec.encode(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(at, len(texts)), pa.array(ids, pa.binary()), codec.decode(ids)],
                    names=schema.names)
                at += len(texts)

    return docs.select(F.col(id_column).alias("id"),
                       F.coalesce(F.col(text_column), F.lit("")).alias("text")).mapInArrow(encode, schema)
