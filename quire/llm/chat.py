"""Conversations as training text, with a mask of what is to be learned.

Turns are gathered per conversation, sorted, and neighbours of the same role
are merged under one header.  The result is a row of segments: joined, they
are the formatted text; those marked ``learn`` are the assistant's own words.

The template, where ``<|part|>`` stands between merged turns::

    <|role|>assistant
    first text<|part|>second text<|end|>

Marks all begin with ``<|``.  In a text, a backslash is put between such a
pair (after any backslashes that stand there already), so no text can pass
for a mark, and taking one backslash out again restores it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def escape_role(role: Column) -> Column:
    """A role in one line: a line break in it is written as ``<|n|>``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|n|>"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_conversations(turns: DataFrame, *, id_column: str = "conv_id", turn_column: str = "turn",
                         role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: its id and ``segments``, an array of
    ``text`` and ``learn``.

    Turns are ordered by number; a null number comes first, and equal ones are
    ordered by role and text, so repeated rows stand next to each other and
    all stay.  A null text counts as empty and a null role as an empty name.
    Rows without a conversation id form one conversation with a null id.  An
    empty table gives no rows.  Other columns are ignored.  A conversation
    becomes one value, so it has to fit into a row.
    """
    gathered = turns.groupBy(F.col(id_column)).agg(F.array_sort(F.collect_list(F.struct(
        F.coalesce(F.col(turn_column).cast("long"), F.lit(-(1 << 63))).alias("turn"),
        escape_role(F.coalesce(F.col(role_column), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text_column), F.lit(""))).alias("text")))).alias("turns"))
    # a run begins where the role differs from the turn before
    begins = F.expr("filter(sequence(0, size(turns) - 1),"
                    " i -> i = 0 or turns[i].role != turns[greatest(i - 1, 0)].role)")
    runs = F.expr("transform(begins, (b, k) -> slice(turns, b + 1,"
                  " coalesce(get(begins, k + 1), size(turns)) - b))")
    parts = F.flatten(F.transform("runs", lambda run: F.concat(
        F.array(_segment(F.concat(F.lit("<|role|>"), run[0]["role"], F.lit("\n")))),
        F.flatten(F.transform(run, lambda turn, i: F.concat(
            F.when(i > 0, F.array(_segment(F.lit("<|part|>"))))
            .otherwise(F.array().cast("array<struct<text:string,learn:boolean>>")),
            F.array(_segment(turn["text"], turn["role"] == LEARNED_ROLE))))),
        F.array(_segment(F.lit("<|end|>\n"))))))
    return (gathered.withColumn("begins", begins).withColumn("runs", runs)
            .select(id_column, parts.alias("segments")))


def _segment(text: Column, learn: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (F.lit(False) if learn is None else learn).alias("learn"))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask as it was before formatting."""
    learned = F.filter(segments, lambda s: s["learn"])
    return F.array_join(F.transform(learned, lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn, parsed from formatted text alone."""
    runs = F.slice(F.split(formatted, r"<\|role\|>"), 2, 1 << 30)

    def turns_of(run: Column) -> Column:
        role = F.substring_index(run, "\n", 1)
        body = F.regexp_replace(F.substr(run, F.char_length(role) + 2), r"<\|end\|>\n$", "")
        return F.transform(F.split(body, r"<\|part\|>"), lambda text: F.struct(
            unescape(F.replace(role, F.lit("<|n|>"), F.lit("\n"))).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(runs, turns_of))
