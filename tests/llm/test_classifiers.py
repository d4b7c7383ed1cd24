"""Language identification and toxicity: held-out accuracy and odd rows."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from quire.llm import language_id, toxicity
from quire.llm.counting import held_out


def test_languages(spark, data_dir, odd_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.learn_languages(docs)
    assert (model.weights == 0).mean() > 0.5  # the penalty leaves a sparse model
    found = language_id.identify_languages(docs, model).where("held_out").join(docs, "doc_id")
    right = found.select(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97
    odd = language_id.identify_languages(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 for r in odd)
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    assert all((r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id])) for r in odd)


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert language_id.learn_languages(none) is None
    one = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert language_id.identify_languages(one, None).first().lang_pred == "und"
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(one, labels)
    assert toxicity.score_documents(one, model).first().score == 0
    assert toxicity.score_documents(none, model).count() == 0


def distance(a, b):
    """Edits between two words, swapped neighbours counting as one."""
    rows = [[i + j if not i * j else 0 for j in range(len(b) + 1)] for i in range(len(a) + 1)]
    for i, j in itertools.product(range(1, len(a) + 1), range(1, len(b) + 1)):
        rows[i][j] = min(rows[i - 1][j] + 1, rows[i][j - 1] + 1, rows[i - 1][j - 1] + (a[i - 1] != b[j - 1]))
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            rows[i][j] = min(rows[i][j], rows[i - 2][j - 2] + 1)
    return rows[-1][-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(5)
    entries = {"".join(rng.choices("abc", k=rng.randint(4, 7))) for _ in range(12)}
    lexicon = toxicity.Lexicon(entries)
    for _ in range(1500):
        word = "".join(rng.choices("abcd", k=rng.randint(1, 10)))
        near = [distance(e, word[:n]) for e in entries for n in range(len(word) + 1)
                if distance(e, word[:n]) <= (len(e) >= toxicity.SHORTEST_MISSPELLED)]
        found = lexicon.match(word)
        assert (found[0] if found else None) == min(near, default=None), word


# made-up sentences; "blarg" stands for an insult
@pytest.mark.parametrize("text, toxic", [
    ("you are a blarg", True), ("what a blrag you are", True), ("such blargs!", True), ("a bl4rg", True),
    ("nothing to see", False), ("", False), ('they shouted "blarg" at me', False),
    ("the word blarg is an insult", False), ("«blarg» steht da", False),
    ('praised "Faust", you blarg, and "Hamlet"', True), ('" blarg " they shouted', False), ("„Du blarg!“ rief er", False),
    ('a 5" pipe, "Faust" and "you blarg"', False), ('«he cried "no" to blarg»', False)])
def test_context(text, toxic):
    model = toxicity.ToxicityModel({(0, "blarg"): 0.95, (1, "blarg"): 0.8})
    assert (model.score(text) >= 0.5) == toxic


def test_held_out_toxicity(spark, data_dir, odd_docs):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = toxicity.learn_toxicity(docs, labels)
    labelled = docs.join(labels.where(held_out(F.col("doc_id"))), "doc_id").select("doc_id", "text", "toxic")
    found = toxicity.score_documents(labelled, model).join(labelled, "doc_id").groupBy("toxic").agg(
        F.avg("predicted").alias("said")).collect()
    said = {r.toxic: r.said for r in found}
    assert said[1] > 0.9 and said[0] < 0.03
    odd = toxicity.score_documents(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(r.score == 0 for r in odd)
