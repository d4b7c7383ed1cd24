"""Language identification: sparse multinomial logistic regression.

Texts become TF-IDF weights of hashed runs of one to three characters.  The
weights of the classes are learned online by follow-the-regularised-leader
with an elastic-net penalty, which leaves most of them at zero, and the scores
are calibrated by a temperature on documents that weren't learned from.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.llm.counting import count_slots, held_out
from quire.session import ship_package

SLOTS = 1 << 15
LONGEST_RUN = 3
#: Documents learned from, of each language and in all.
DOCUMENTS_PER_LANGUAGE, MAX_DOCUMENTS = 1000, 8000
UNKNOWN = "und"


def run_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Slots of the runs of one to three characters in a whole text, and how
    often each occurs."""
    letters = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    total = np.zeros(SLOTS, np.int64)
    h = np.zeros(len(letters), np.uint32)
    for n in range(1, LONGEST_RUN + 1):
        if len(letters) < n:
            break
        h = (h[:len(letters) - n + 1] + letters[n - 1:]) * np.uint32(2654435761)
        h ^= h >> np.uint32(15)
        total += np.bincount(h & np.uint32(SLOTS - 1), minlength=SLOTS)
    slots = np.flatnonzero(total)
    return slots, total[slots]


def _present(texts: pa.Array) -> Iterator[np.ndarray]:
    return (run_counts(t)[0] for t in texts.to_pylist())


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray  # slots by languages
    bias: np.ndarray
    temperature: float = 1.0

    def features(self, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = np.log1p(counts) * self.idf[slots]
        return x / (math.sqrt(x @ x) or 1.0)

    def probabilities(self, slots: np.ndarray, x: np.ndarray) -> np.ndarray:
        scores = (x @ self.weights[slots] + self.bias) / self.temperature
        scores = np.exp(scores - scores.max())
        return scores / scores.sum()

    def predict(self, text: str) -> tuple[str, float]:
        slots, counts = run_counts(text)
        p = self.probabilities(slots, self.features(slots, counts))
        return self.languages[int(p.argmax())], float(p.max())


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], idf: np.ndarray, *, rate: float = 0.5,
        l1: float = 0.02, l2: float = 0.1, epochs: int = 3) -> LanguageModel:
    """Learn from rows of a language, slots and counts; every fifth row only
    sets the temperature."""
    languages = sorted({r[0] for r in rows})
    number = {name: k for k, name in enumerate(languages)}
    model = LanguageModel(languages, idf, np.zeros((len(idf), len(languages))), np.zeros(len(languages)))
    ready = [(number[name], slots, model.features(slots, counts)) for name, slots, counts in rows]
    learned = [r for i, r in enumerate(ready) if i % 5] or ready
    z, n = np.zeros_like(model.weights), np.zeros_like(model.weights)
    order = np.random.default_rng(7)
    for _ in range(epochs):
        for i in order.permutation(len(learned)):
            label, slots, x = learned[i]
            error = model.probabilities(slots, x)
            error[label] -= 1
            g = x[:, None] * error
            square = n[slots] + g * g
            z[slots] += g - (np.sqrt(square) - np.sqrt(n[slots])) / rate * model.weights[slots]
            n[slots] = square
            part = z[slots]
            model.weights[slots] = np.where(
                np.abs(part) <= l1, 0.0,
                (np.sign(part) * l1 - part) / ((1 + np.sqrt(square)) / rate + l2))
            model.bias -= 0.05 * error
    checked = ready[::5]

    def loss(temperature: float) -> float:
        model.temperature = temperature
        return -sum(math.log(max(1e-12, model.probabilities(s, x)[k])) for k, s, x in checked)

    model.temperature = min(np.geomspace(0.05, 5, 25).tolist(), key=loss) if checked else 1.0
    return model


def learn_languages(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                    language_column: str = "lang") -> LanguageModel | None:
    """A model of the languages named in ``docs``, or None if none is named.

    One document in five is kept out (``counting.held_out``).  How common a run
    of characters is gets counted over all others; the weights are fitted to
    about ``DOCUMENTS_PER_LANGUAGE`` of each language and ``MAX_DOCUMENTS`` at
    most in all, chosen by the hash of the id.
    """
    ship_package(docs.sparkSession)
    usable = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                         F.col(language_column).alias("lang")).where(
        ~held_out(F.col("id")) & F.col("text").isNotNull() & F.col("lang").isNotNull())
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return None
    frequency = count_slots(usable.select("text"), _present, SLOTS)
    idf = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1
    each = min(DOCUMENTS_PER_LANGUAGE, MAX_DOCUMENTS // len(sizes))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, each / n)])
    chance = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) / (1 << 30)

    def prepare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [run_counts(t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["lang"], batch["id"], pa.array([s.astype("<u2").tobytes() for s, _ in runs], pa.binary()),
                pa.array([c.astype("<u4").tobytes() for _, c in runs], pa.binary())],
                names=["lang", "id", "slots", "counts"])

    chosen = usable.where(chance < share[F.col("lang")]).select(F.col("id").cast("string"), "lang", "text")
    rows = (chosen.mapInArrow(prepare, "lang string, id string, slots binary, counts binary")
            .limit(MAX_DOCUMENTS + MAX_DOCUMENTS // 4).collect())
    rows.sort(key=lambda r: (r.id or "", r.lang))
    return fit([(r.lang, np.frombuffer(r.slots, "<u2").astype(np.int64), np.frombuffer(r.counts, "<u4"))
                for r in rows], idf)


def predicted_language(text: Column, model: LanguageModel | None, docs: DataFrame) -> Column:
    """``lang`` and ``score`` of a text column of ``docs``; ``und`` and 0 for a
    null text, one without a letter, and where nothing was learned."""
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model is None or not model.languages:
        return unknown
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t or "") for t in texts], columns=["lang", "score"])

    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), predict(text)).otherwise(unknown)


def identify_languages(docs: DataFrame, model: LanguageModel | None, *, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Per document its id, ``held_out``, ``lang_pred`` and ``score``.

    Ids are passed on, whether null or repeated; an empty table gives no rows;
    other columns are ignored.
    """
    rows = docs.select(F.col(id_column), F.col(text_column).alias("text"))
    found = rows.select(id_column, predicted_language(F.col("text"), model, docs).alias("found"))
    return found.select(id_column, held_out(F.col(id_column)).alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
