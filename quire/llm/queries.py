"""Each operator applied to the whole tables of a folder.

``tables`` is a folder with ``documents.parquet`` and the other tables;
tokenizer files are looked up in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import (byte_bpe, chat, exact_dedup, language_id, near_dedup, packing, phrases,
                       prefix_trie, token_counts, token_files, toxicity, vector_dedup, word_bpe)
from quire.llm.tokenizing import read_definition
from quire.session import scratch_path


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    pieces = packing.pack_documents(_table(spark, tables, "documents"),
                                    read_definition(_tokenizer("word_bpe_49k.json")))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def stored_token_ids(spark: SparkSession, tables: str) -> DataFrame:
    """All documents written as token files and read back, one row per document."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, tables, "documents"), path,
                                  read_definition(_tokenizer("word_bpe_49k.json")))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1024 tokens."""
    return token_counts.count_tokens(_table(spark, tables, "documents"),
                                     read_definition(_tokenizer("byte_bpe_50k.json")))


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Digests of formatted conversations, read back from their segments."""
    formatted = chat.format_conversations(turns).select(
        "conv_id", chat.formatted_text(F.col("segments")).alias("formatted"),
        chat.learned_text(F.col("segments")).alias("learned"))
    parsed = formatted.withColumn("turns", chat.read_turns(F.col("formatted")))
    text = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(text, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))


def conversation_nodes(conversations: DataFrame) -> DataFrame:
    """Where conversations begin alike and part, and what a cache of prefixes saves."""
    return prefix_trie.prefix_nodes(conversations).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children",
        "n_leaves", F.col("saved_bytes").alias("saved_tokens"), "ends_sha256")


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which of each group stays."""
    return exact_dedup.mark_duplicates(_table(spark, tables, "documents"))


def byte_level_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded by byte-level BPE and decoded again."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    encoded = byte_bpe.encode_documents(_table(spark, tables, "documents"), ranks)
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def common_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language that hold together best."""
    return phrases.collocations(_table(spark, tables, "documents"))


def word_level_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """All documents encoded by BPE with word ends and decoded again."""
    encoded = word_bpe.encode_documents(_table(spark, tables, "documents"),
                                        read_definition(_tokenizer("word_bpe_49k.json")))
    return encoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, as links and components."""
    return vector_dedup.link_vectors(_table(spark, tables, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that are nearly the same, as groups by the smallest id."""
    return near_dedup.near_duplicates(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model of four fifths of them."""
    docs = _table(spark, tables, "documents")
    return language_id.identify_languages(docs, language_id.learn_languages(docs))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document is, by a model of four fifths of the labelled ones."""
    docs = _table(spark, tables, "documents")
    return toxicity.score_documents(docs, toxicity.learn_toxicity(docs, _table(spark, tables, "labels")))
