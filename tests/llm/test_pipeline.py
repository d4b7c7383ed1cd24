"""The chain from documents to packed sequences, followed document by document."""

from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm import toxicity as toxicity_of
from quire.session import materialize


def run_stages(spark, docs, folder):
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(materialize(stage(spark, kept[-1], folder), name.replace(" ", "-")))
    return kept


def ids(df):
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_each_document_through_all_stages(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    given = spark.read.parquet(f"{folder}/documents.parquet").withColumn("group", F.lit("extra"))
    clean = given.join(spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0"), "doc_id", "left_semi")
    one = clean.where("lang = 'en' AND size(split(text, ' ')) BETWEEN 200 AND 400").orderBy("doc_id").first()
    # made up for the test: an equal text, one with another last word, and rows without a letter
    texts = {-2: one.text + " indeed", -3: None, -4: "", -5: "12 34"}
    texts[-1] = "".join(c.upper() if c.isascii() else c for c in one.text)
    made = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    docs, language, toxicity, exact, near, packed = run_stages(spark, given.unionByName(made, allowMissingColumns=True), folder)

    for before, after in zip((docs, language, toxicity, exact), (language, toxicity, exact, near)):
        assert after.columns == docs.columns and after.exceptAll(before).isEmpty()
    assert not {-3, -4, -5} & set(ids(language))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = toxicity_of.score_documents(language, toxicity_of.learn_toxicity(language, labels))
    assert ids(toxicity) == ids(scored.where("predicted = 0"))
    judged = {r.doc_id: r.toxic for r in labels.collect()}
    gone = [judged.get(i) for i in set(ids(language)) - set(ids(toxicity))]
    assert 1 in gone and 0 not in gone

    last = {}
    for r in toxicity.collect():
        key = "".join(c.lower() if c.isascii() else c for c in r.text)
        last[key] = max(last.get(key, r.doc_id), r.doc_id)
    assert ids(exact) == sorted(last.values()) and -1 not in last.values()
    assert -2 in last.values() and len({-2, one.doc_id} & set(ids(near))) <= 1

    pieces = packed.groupBy("doc_id").agg(F.sum("length").alias("found"), F.max("doc_tokens").alias("all"))
    assert ids(pieces) == ids(near) and pieces.where("found <> all").isEmpty()


def test_no_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for kept in run_stages(spark, spark.read.parquet(f"{folder}/documents.parquet").limit(0), folder):
        assert kept.isEmpty()
