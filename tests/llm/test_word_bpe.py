"""BPE with word ends, against the tokenizers library."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quire.llm.recent import ENTRY_BYTES, RecentlyUsed
from quire.llm.tokenizing import read_definition
from quire.llm.word_bpe import WordBpe, encode_documents


@pytest.fixture(scope="module")
def definition(tokenizer_dir):
    return read_definition(os.path.join(tokenizer_dir, "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def codec(definition):
    return WordBpe(definition, cache_bytes=50_000)  # small, so that it forgets


@pytest.fixture(scope="module")
def library(definition):
    return Tokenizer.from_str(definition)


def same_as_library(codec, library, texts):
    found = codec.encode(texts)
    for text, ids, decoded in zip(texts, found, codec.decode(found).to_pylist()):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert decoded == library.decode(want, skip_special_tokens=False)


# made up: pieces of text that are easy to cut or compose wrongly
PARTS = ["the", "Word", "'s", "don't", "<|endoftext|>", "<|startoftext|", ">", " ", "\n", "\x85", "\x1c",
         "é", "é", "́", "ÉCOLE", "Straße", "ΑΣ", "İ", "...", "12", "½", "日本", "😀", "a" * 300]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PARTS) | st.text(max_size=5), max_size=12).map("".join), max_size=4))
def test_any_text(codec, library, texts):
    same_as_library(codec, library, texts)


def test_long_words(codec, library):
    same_as_library(codec, library, ["ab" * 20_000, "z" * 30_000, "-" * 5000])


def test_documents(spark, odd_docs, definition, codec):
    rows = odd_docs.select("doc_id", "text").collect()
    found = encode_documents(odd_docs, definition)
    assert found.columns == ["doc_id", "ids", "decoded"]
    want = codec.encode([r.text or "" for r in rows])
    expected = zip([r.doc_id for r in rows], want, codec.decode(want).to_pylist())
    assert sorted(map(repr, ((r.doc_id, bytes(r.ids), r.decoded) for r in found.collect()))) == sorted(
        map(repr, expected))
    assert encode_documents(odd_docs.limit(0), definition).count() == 0


def test_other_files_are_refused(tokenizer_dir):
    with pytest.raises(ValueError):
        WordBpe(read_definition(os.path.join(tokenizer_dir, "byte_bpe_50k.json")))


def test_recent_entries_stay():
    cache = RecentlyUsed(20 * ENTRY_BYTES)
    for n in range(100):
        wanted = {"often", str(n)}
        new = cache.lacking(wanted)
        assert ("often" in new) == (n == 0)
        cache.add({k: b"" for k in new})
        assert wanted <= cache.now.keys()
        assert len(cache.now) + len(cache.before) < 30
