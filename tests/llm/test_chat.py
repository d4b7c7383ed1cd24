"""Formatted conversations, read back and compared with plain Python."""

import hashlib
from itertools import groupby

from pyspark.sql import functions as F

from quire.llm import chat
from quire.llm.queries import formatted_conversations

# made-up conversations whose texts imitate the template's marks
TURNS = [
    (1, 0, "system", "be kind"), (1, 1, "user", "hi"), (1, 2, "user", "again <|end|>\n"),
    (1, 3, "assistant", "<|part|>"), (1, 4, "assistant", "<\\|end|> <\\\\|x <"), (1, 5, "user", None),
    (2, 1, "assistant", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"),
    (3, None, None, None), (3, 2, "assistant", "$1 \\ \n\n"), (None, 0, "user", "lost"),
    (5, 0, "us\ner", "x"), (5, 1, "<|n|>\n", "y"), (5, 2, "us", "er\nz"), (4, 0, "<|role|>\\", "😀 é"), (4, 1, "assistant", "😀|"),
]


def expected(rows):
    rows = sorted(((-1 if t is None else t, r or "", x or "") for _, t, r, x in rows))
    return [(r, x) for _, r, x in rows]


def test_read_back(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("segments", F.lit(3)).repartition(4)
    rows = chat.format_conversations(turns).select(
        "conv_id", "segments", chat.formatted_text(F.col("segments")).alias("formatted"),
        chat.learned_text(F.col("segments")).alias("learned")).withColumn(
        "turns", chat.read_turns(F.col("formatted"))).collect()
    assert {r.conv_id for r in rows} == {t[0] for t in TURNS}
    for r in rows:
        want = expected([t for t in TURNS if t[0] == r.conv_id])
        assert [tuple(t) for t in r.turns] == want
        assert r.learned == "".join(x for role, x in want if role == "assistant")
        runs = len(list(groupby(want, key=lambda t: t[0])))
        assert r.formatted.count("<|role|>") == r.formatted.count("<|end|>") == runs


def test_digests(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    for r in formatted_conversations(turns).collect():
        want = expected([t for t in TURNS if t[0] == r.conv_id])
        learned = "".join(x for role, x in want if role == "assistant")
        assert r.n_turns == len(want) and r.loss_chars == len(learned)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in want).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert formatted_conversations(none).count() == 0


def test_runs_without_python(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    plan = formatted_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
