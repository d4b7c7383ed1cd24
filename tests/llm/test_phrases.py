"""Collocations, against counts of every phrase in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from quire.llm.phrases import collocations


def expected(rows, least, top):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = set()
    for lang, f in counts.items():
        phrases = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        longer = Counter()
        for p, n in phrases.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], n)
        scored = []
        for p, a in phrases.items():
            if 100 * longer[p] >= 80 * a:
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return found


@pytest.fixture(scope="module")
def rows():
    # made-up words; phrases repeat within and across languages
    rng = random.Random(5)
    words = ["the", "The", "of", "é", "É", "x", "x\x85y", "don't", "\U0001f600", "a-b", "New", "york", "city"]
    phrase = ["new york city", "new York city hall", "x x x x x", "of the"]
    parts = [*words, *phrase]
    made = [("".join(rng.choice(parts) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\v"])
                     for _ in range(rng.randint(0, 40))), rng.choice(["en", "fr", None, "und"])) for _ in range(400)]
    return [*made, (None, "en"), ("", None), ("only once", "zz"), ("long " * 5000, "en")]


@pytest.mark.parametrize("sent_words", [1000, 0])
def test_against_all_counts(spark, rows, sent_words):
    docs = spark.createDataFrame([(t, g, "x", 1) for t, g in rows], "text string, lang string, n string, a int")
    found = collocations(docs.repartition(5), least=7, top=40, sent_words=sent_words)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in found.collect()} == expected(rows, 7, 40)


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([("a b c", "en")], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
