"""From raw documents to packed training sequences, stage by stage.

Every stage works on what the one before it kept and returns documents with
their columns unchanged; only the last returns packed pieces.  ``run`` writes
each stage's result to the shared checkpoint folder and reads it again, so a
lost executor never costs more than the current stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import exact_dedup, language_id, near_dedup, packing, toxicity
from quire.llm.tokenizing import read_definition
from quire.session import materialize

#: A document goes if no language reaches this score, or if it is toxic with this chance.
LEAST_LANGUAGE_SCORE = 0.5
MOST_TOXICITY = 0.5


def in_a_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without a letter go."""
    model = language_id.learn_languages(docs)
    found = language_id.predicted_language(F.col("text"), model, docs)
    return docs.where(found["score"] >= LEAST_LANGUAGE_SCORE)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't abusive, by a model of the labelled ones among them."""
    model = toxicity.learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model, docs) < MOST_TOXICITY)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of nearly the same texts."""
    return near_dedup.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4096 ids, one row per piece of a document."""
    definition = read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # workers share their memory with what the stages before have left in the executor
    return packing.pack_documents(docs, definition, documents_per_group=1024, cache_bytes=64 << 20)


STAGES = [
    ("language", in_a_known_language),
    ("toxicity", not_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
