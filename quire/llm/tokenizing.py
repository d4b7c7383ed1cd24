"""Encoding texts with a ``tokenizers`` file, each distinct word once per worker.

Running the library over whole texts spends most of its time on words it has
seen before.  No pre-token of the supported tokenizers reaches over a space
that stands between two other characters, so a text is cut there, every
distinct piece is encoded once, and the text's ids are the pieces' ids joined.
The result is the library's own, id for id.

Supported are byte-level BPE files that keep the space in front of a word
(``" word"`` is one pre-token) and BPE files with word ends (``</w>``) that
drop white space.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np

# one thread per task: Spark already runs a task on every core
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

from tokenizers import Tokenizer, pre_tokenizers

from quire.llm.recent import RecentlyUsed, held

PORTION = 1_500_000
#: Memory of a worker for what it has learned.
CACHE_BYTES = 240 << 20

# A space between two characters that aren't white space.
_CUT = re.compile(r"(?<=\S) (?=\S)")
_RUN = re.compile(r"\s\s")
# Letters that stay one pre-token and don't combine with their neighbours, and
# the marks behind them, which are another; or else any line.
_PLAIN = re.compile(r"^(?:([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)|.*)$", re.MULTILINE)
_NOT_ASCII = re.compile(r"[^\x00-\x7f]+")
# Bytes that the byte-level alphabet shows as themselves; the others follow from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}
del _BYTE_LETTERS[ord(" ")]  # parts the words of a line


def read_definition(path: str) -> str:
    """The text of a tokenizer file, to be sent to the workers."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def pieces(text: str) -> list[str]:
    """``text`` cut at single spaces; all pieces but the first have lost the
    space in front of them."""
    return _CUT.split(text) if _RUN.search(text) else text.split(" ")


def split_at_breaks(text: str) -> list[str]:
    """``text`` cut at every space, tab and line break, for tokenizers that drop
    white space; the result may hold empty pieces."""
    for mark in "\n\r\t\v\f":
        text = text.replace(mark, " ")
    return text.split(" ")


def portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """Texts in lists of about PORTION characters, since a text cut into pieces
    takes many times its size."""
    some, size = [], 0
    for text in texts:
        some.append(text)
        size += len(text)
        if size >= PORTION:
            yield some
            some, size = [], 0
    if some:
        yield some


class WordwiseEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    ``cache_bytes`` bounds the memory for what the worker has learned; it keeps
    the pieces and words that it used last.
    """

    def __init__(self, definition: str, cache_bytes: int = CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        self.word_ends = spec["model"].get("end_of_word_suffix") == "</w>"
        # the same model without the steps that plain words don't need
        self.words_only = Tokenizer(self.tokenizer.model)
        self.words_only.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        vocabulary = spec["model"]["vocab"]
        self.edge = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        for token, number in vocabulary.items():
            self.edge[number] = token.endswith("</w>") if self.word_ends else token.startswith("Ġ")
        self.known = RecentlyUsed(cache_bytes * 2 // 3)
        self.words = RecentlyUsed(cache_bytes // 3)

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        return [ids for some in portions(texts) for ids in self._encode(some)]

    def _encode(self, texts: list[str]) -> list[bytes]:
        if self.word_ends:
            cut = [split_at_breaks(t) for t in texts]
            self.learn(set().union(*cut))
            get = self.known.now.__getitem__
            return [b"".join(map(get, c)) for c in cut]
        cut = [pieces(t) for t in texts]
        self.learn({p for c in cut for p in c[1:]})
        first = self._whole({c[0] for c in cut}, "")
        get = self.known.now.__getitem__
        return [first[c[0]] + b"".join(map(get, c[1:])) for c in cut]

    def learn(self, wanted: set[str]) -> None:
        """Have the ids of all ``wanted`` pieces, each with a space in front, in ``known.now``."""
        self._learn(self.known.lacking(wanted))

    def _whole(self, texts: Iterable[str], before: str) -> dict[str, bytes]:
        texts = list(texts)
        found = self.tokenizer.encode_batch_fast([before + t for t in texts], add_special_tokens=False)
        return {t: np.array(e.ids, dtype="<u4").tobytes() for t, e in zip(texts, found)}

    def _learn(self, unseen: set[str]) -> None:
        lines = [p for p in unseen if "\n" not in p]
        parts = _PLAIN.findall("\n".join(lines)) if lines else []
        others = [p for p, (word, _) in zip(lines, parts) if not word]
        if len(lines) < len(unseen):
            others += [p for p in unseen if "\n" in p]
        forms = [w.lower() for w, _ in parts] if self.word_ends else [w for w, _ in parts]
        self._learn_words(self.words.lacking(set(forms) - {""}))
        ends = self._whole({t for _, t in parts}, "")
        words = self.words.now
        self.known.add({p: words[form] + ends[t] if t else words[form]
                        for p, (_, t), form in zip(lines, parts, forms) if form})
        self.known.add(self._whole(others, " "))

    def _learn_words(self, words: set[str]) -> None:
        """Encode words of plain letters in one call and part the ids again
        where a word ends (or begins, if words carry their space)."""
        if not words:
            return
        ordered = list(words)
        line = _NOT_ASCII.sub(lambda m: m[0].encode().decode("latin-1").translate(_BYTE_LETTERS),
                              " ".join(ordered))
        if not self.word_ends:
            line = "Ġ" + line.replace(" ", " Ġ")
        ids = np.array(self.words_only.encode_batch_fast([line], add_special_tokens=False)[0].ids,
                       dtype="<u4")
        edges = np.flatnonzero(self.edge[ids]) * 4
        raw = ids.tobytes()
        if self.word_ends:
            stops = (edges + 4).tolist()
            begins = [0, *stops[:-1]]
        else:
            begins = edges.tolist()
            stops = [*begins[1:], len(raw)]
        self.words.add({w: raw[a:b] for w, a, b in zip(ordered, begins, stops)})


def worker_encoder(definition: str, cache_bytes: int = CACHE_BYTES) -> WordwiseEncoder:
    """This worker's encoder for a definition, kept from task to task with
    what it has learned."""
    return held((hash(definition), cache_bytes), lambda: WordwiseEncoder(definition, cache_bytes))
