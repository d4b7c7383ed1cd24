"""Near-duplicate documents against brute force on sets of shingles."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from quire.llm import near_dedup


def plain_shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_shingles_are_runs_of_five_words():
    texts = ["", "One two", "one  TWO.", "a b c d e f", "a b c d e f " * 3, "É a, b c d e", "é A b-c d;e", None, "x " * 200_000]
    found = [set() for _ in texts]
    for at, doc, hashes in near_dedup.shingles(pa.array([t or "" for t in texts])):
        for d, h in zip(doc, hashes):
            found[at + d].add(int(h))
    assert [len(f) for f in found] == [len(plain_shingles(t)) for t in texts]
    assert found[1] == found[2] and found[5] == found[6] and found[3] < found[4]


def test_equal_draws_estimate_weighted_similarity():
    rng = np.random.default_rng(2)
    sampler = near_dedup.WeightedSampler(64)
    errors = []
    for _ in range(200):
        hashes = rng.integers(0, 1 << 52, 400, dtype=np.uint64)
        a, b = rng.uniform(0.7, 3, 300), rng.uniform(0.7, 3, 300)
        drawn = sampler.draw(np.concatenate([hashes[:300], hashes[100:]]), np.concatenate([a, b]),
                             np.array([0, 300]))
        left, right = np.zeros(400), np.zeros(400)
        left[:300], right[100:] = a, b
        want = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        errors.append((drawn[:, 0] == drawn[:, 1]).mean() - want)
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.1


@pytest.fixture(scope="module")
def groups(spark):
    """Made-up documents: families of edited copies, unrelated ones, odd ones."""
    rng, rows = random.Random(6), []
    for family in range(25):
        base = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for member in range([1, 2, 5, 45][family % 4]):
            words = list(base)
            for _ in range(rng.choice([0, 1, 2])):
                words[rng.randrange(200)] = f"edit{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(words), family, "x"))
    for text in (None, "", "!!", "only three words", "Only  THREE words."):
        rows.append((len(rows), text, 1000 + len(rows), None))
    return rows


def test_families_are_found(spark, groups):
    docs = spark.createDataFrame(groups, "doc_id long, text string, bag int, kept string").repartition(3)
    found = {r.doc_id: r for r in near_dedup.near_duplicates(docs).collect()}
    assert len(found) == len(groups)
    first = {}
    for doc_id, text, family, _ in groups:
        key = "three" if text and "three" in text.lower() else family
        first.setdefault(key, doc_id)
        assert found[doc_id].group_id == first[key], text
        assert found[doc_id].kept == (first[key] == doc_id)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.kept}


def test_rows_with_repeated_and_missing_ids(spark):
    """Made-up texts: a copy goes, but no other text that has its id."""
    text = [" ".join(f"w{k}x{i}" for i in range(60)) for k in range(4)]
    rows = [(1, text[0]), (5, text[0] + " end"), (5, text[1]), (None, text[2]), (None, text[2] + " end"),
            (None, text[3]), (7, None), (7, ""), (7, None)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int")
    kept = [(r.doc_id, r.text) for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert len(kept) == 7 and (1, text[0]) in kept and (5, text[1]) in kept and (None, text[3]) in kept
    assert sum(t in (text[2], text[2] + " end") for _, t in kept) == 1


def test_copies_among_many_texts_with_a_common_passage(spark):
    """Made-up documents in pairs; all share two thirds of their words, so that
    their buckets are large and hold many groups."""
    rng = random.Random(9)
    common, rows = " ".join(f"c{i}" for i in range(200)), []
    for _ in range(150):
        own = [f"w{rng.randrange(10**6)}" for _ in range(100)]
        rows.append((len(rows), f"{common} {' '.join(own)}"))
        rows.append((len(rows), f"{common} {' '.join(own[:-3])} {len(rows)}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: i - i % 2 for i in range(len(rows))}


def test_large_family_against_all_pairs(spark):
    """Made-up copies of one text with three to six edits, similar to some of the
    others but not to most, and a few with more edits."""
    rng, rows = random.Random(4), []
    base = [f"w{i}" for i in range(400)]
    for i in range(1200):
        words = list(base)
        for at in rng.sample(range(400), rng.choice([3, 4, 5, 6] * 5 + [12])):
            words[at] = f"edit{rng.randrange(10**9)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    weights = near_dedup.shingle_weights(docs)
    doc, hashes = (np.concatenate(parts) for parts in zip(*(
        (at + d, h) for at, d, h in near_dedup.shingles(pa.array([text for _, text in rows])))))
    names, column = np.unique(hashes, return_inverse=True)
    holds = np.zeros((len(rows), len(names)), np.float32)
    holds[doc, column] = 1
    weighted = holds * weights[(names % np.uint64(len(weights))).astype(int)].astype(np.float32)
    shared, total = weighted @ holds.T, weighted.sum(axis=1)
    similar = shared / (total[:, None] + total - shared) >= near_dedup.SIMILARITY
    group = np.arange(len(rows))
    while (least := np.where(similar, group, len(rows)).min(axis=1)).tolist() != group.tolist():
        group = least
    assert 1 < len(set(group.tolist())) < len(rows)
    found = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()}
    assert found == dict(enumerate(group.tolist()))


def test_empty(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert near_dedup.near_duplicates(none).count() == 0
    assert near_dedup.drop_near_duplicates(none).count() == 0
