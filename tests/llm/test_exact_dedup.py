"""Exact duplicates against grouping in plain Python."""

import hashlib
from collections import defaultdict

import pytest

from quire.llm import exact_dedup


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("bits", [1 << 27, 1 << 5])  # the small filter lets all rows through
def test_marks(spark, odd_docs, bits):
    more = spark.createDataFrame([(200, "ÉCOLE a"), (201, "école a"), (202, "ÉCOLE A"), (203, "Once only")],
                                 "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").unionByName(more).unionByName(
        spark.range(1000, 1400).selectExpr("id", "'Hot text'").toDF("doc_id", "text"))
    groups = defaultdict(list)
    for r in docs.collect():
        groups[lowered(r.text)].append(r.doc_id)
    found = exact_dedup.mark_duplicates(docs, bits=bits).collect()
    assert len(found) == docs.count()
    texts = {r.doc_id: lowered(r.text) for r in docs.collect()}
    for r in found:
        group = groups[texts[r.doc_id]]
        keep = max((i for i in group if i is not None), default=None)
        assert (r.keep_id, r.group_size, r.kept) == (keep, len(group), r.doc_id == keep)
        assert r.text_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_kept_documents_are_whole_rows(odd_docs):
    kept = exact_dedup.drop_duplicates(odd_docs)
    assert kept.dtypes == odd_docs.dtypes
    rows = kept.collect()
    assert len({lowered(r.text) for r in rows}) == len(rows)
    assert {lowered(r.text) for r in rows} == {lowered(r.text) for r in odd_docs.collect()}


def test_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string, kept int")
    assert exact_dedup.mark_duplicates(none).count() == 0
    assert exact_dedup.drop_duplicates(none).count() == 0
