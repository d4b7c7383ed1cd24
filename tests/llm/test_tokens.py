"""Packing, token files, token counts and byte-level BPE against the libraries."""

import base64
import os
import random
import zlib
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm import byte_bpe, packing, token_counts, token_files
from quire.llm.tokenizing import WordwiseEncoder, read_definition
from quire.session import scratch_path


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request, tokenizer_dir):
    return read_definition(os.path.join(tokenizer_dir, request.param))


@lru_cache(2)
def library(definition):
    return Tokenizer.from_str(definition)


def library_ids(definition, text):
    ids = library(definition).encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4").tobytes()


def test_wordwise_ids_are_the_librarys(definition, odd_docs, spark, data_dir):
    texts = [r.text or "" for r in odd_docs.collect()]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()]
    encoder = WordwiseEncoder(definition, cache_bytes=400_000)
    tokenizer = library(definition)
    for k in range(0, len(texts), 7):
        for text, ids in zip(texts[k:k + 7], encoder.encode(texts[k:k + 7])):
            want = tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ids, "<u4").tolist() == want, text[:80]


def test_first_fit_decreasing_equals_plain_search():
    rng = random.Random(4)
    for n in (0, 1, 2, 7, 300):
        lengths = [rng.choice([rng.randint(0, 100), 50]) for _ in range(n)]
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        used = [0] * (n + 1)
        for i in sorted(range(n), key=lambda i: -lengths[i]):
            at = next(b for b in range(n + 1) if used[b] + lengths[i] <= 100)
            assert (bins[i], offsets[i]) == (at, used[at])
            used[at] += lengths[i]


def test_pieces_cover_documents_and_sequences(odd_docs, definition):
    rows = packing.pack_documents(odd_docs, definition, sequence_length=64, documents_per_group=9).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length and 0 < r.length <= 64
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for spans in by_sequence.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 64
    end = np.array([2], "<u4").tobytes()
    for doc_id, text in {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id != 3}.items():
        parts = sorted(by_doc[doc_id], key=lambda r: r.start)
        assert b"".join(p.ids for p in parts) == library_ids(definition, text) + end
        assert {p.doc_tokens for p in parts} == {sum(p.length for p in parts)}
    assert sum(r.start == 0 for r in by_doc[3]) == 2  # the repeated row is packed twice


def test_little_padding(spark, definition):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"),
                                    F.expr("repeat('word ', cast(id * 37 % 900 as int))").alias("text"))
    rows = packing.pack_documents(docs, definition).collect()
    assert sum(r.length for r in rows) / (4096 * len({r.sequence_id for r in rows})) > 0.98


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("n", [1, 7, 8, 1000])
def test_planes_round_trip(plane_bits, n):
    ids = np.random.default_rng(n).integers(0, 1 << 32, n, dtype=np.uint64).astype("<u4")
    planes = token_files.to_planes(ids, plane_bits)
    assert len(planes) == 32 // plane_bits
    assert token_files.from_planes(planes, n, plane_bits).tolist() == ids.tolist()


def test_token_files_hold_documents_in_order(spark, odd_docs, definition):
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(odd_docs, path, definition)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    assert len(rows) == odd_docs.count()
    order = [-1 if r.doc_id is None else r.doc_id for r in rows]
    assert order == sorted(order)
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    start, end = 0, np.array([1], "<u4").tobytes()
    for r in rows:
        assert r.start == start and len(r.ids) == 4 * r.n_tokens
        assert zlib.crc32(r.ids) == zlib.crc32(library_ids(definition, texts[r.doc_id]) + end)
        start += r.n_tokens


def test_any_span_of_a_token_file(tmp_path):
    import pyarrow as pa
    ids = np.random.default_rng(1).integers(0, 50_000, 200_000).astype("<u4")
    path = str(tmp_path / "x.tokens")
    with pa.OSFile(path, "wb") as out:
        writer = token_files.TokenFileWriter(out, pa.string(), plane_bits=1)
        writer.add("a", ids[:150_000].tobytes())
        writer.add(None, b"")
        writer.add("b", ids[150_000:].tobytes())
        assert writer.close() == 200_000
    with pa.OSFile(path, "rb") as source:
        tokens = token_files.TokenFile(source)
        assert tokens.doc_ids.to_pylist() == ["a", None, "b"]
        for start, count in ((0, 1), (65_535, 2), (65_536, 65_536), (0, 200_000), (199_999, 1), (5, 0)):
            assert tokens.read(start, count).tolist() == ids[start:start + count].tolist()


def test_token_counts(odd_docs, definition):
    found = token_counts.count_tokens(odd_docs, definition, limit=20).collect()
    want = Counter((r.doc_id, len((r.text or "").encode()), len(library_ids(definition, r.text)) // 4)
                   for r in odd_docs.collect())
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in found) == want
    assert all(r.over_limit == (r.n_tokens > 20) for r in found)


def test_counter_forgets_within_bounds(definition):
    frequent = token_counts.frequent_lengths(definition)
    counter = token_counts.TokenCounter(definition, frequent, cached_pieces=len(frequent) + 5)
    for k in range(20):
        text = f"the word{k} and qzx{k},"
        assert counter.count([text]) == [len(library_ids(definition, text)) // 4]


@pytest.fixture(scope="module")
def ranks(tokenizer_dir):
    return byte_bpe.read_ranks(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"))


def test_byte_bpe_is_tiktokens(spark, odd_docs, ranks, data_dir):
    reference = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks,
                                special_tokens={})
    docs = odd_docs.select("doc_id", "text").unionByName(
        spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("doc_id + 1000 AS doc_id", "text"))
    found = byte_bpe.encode_documents(docs, ranks).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    assert len(found) == docs.count()
    for r in found:
        assert np.frombuffer(r.ids, "<u4").tolist() == reference.encode_ordinary(texts[r.doc_id])
        assert bytes(r.decoded) == texts[r.doc_id].encode()


def test_backtracking_equals_merging(ranks):
    encoder, rng = byte_bpe.ByteEncoder(ranks), random.Random(9)
    for alphabet in ("ab", "aeiounrst", "".join(map(chr, range(256)))):
        for _ in range(400):
            word = "".join(rng.choices(alphabet, k=rng.randint(1, 24)))
            assert encoder.encode_word(word) == encoder.merge(word)


def test_ranks_file(tmp_path):
    path = tmp_path / "r"
    path.write_bytes(base64.b64encode(b"ab") + b" 7\n")
    assert byte_bpe.read_ranks(str(path)) == {b"ab": 7}


def test_empty_tables(spark, definition, ranks):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none, definition).count() == 0
    assert token_counts.count_tokens(none, definition).count() == 0
    assert byte_bpe.encode_documents(none, ranks).count() == 0
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(none, path, definition)
    assert token_files.read_token_files(spark, path).count() == 0
