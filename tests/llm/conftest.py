import os

import pytest

# made up for the tests: texts that are easy to get wrong
ODD_TEXTS = [
    None, "", " ", "  ", "a", "a ", " a", "a  b", "one   two \n three\n\n four ", "don't 'street it's",
    "x <|endoftext|> y", "<|startoftext|>", "ÉCOLE Straße, ß.", "é ́x", "\x1c a\x85 b\x00c",
    "İstanbul ΑΣ. 12 3,45", "日本語 テスト 😀", "word," * 30, "ab" * 4000, "the end. " * 3000,
]


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, each twice, with a null id, and columns named like results."""
    rows = [(i, t, "x", 1.5) for i, t in enumerate(ODD_TEXTS)]
    rows += [(i + 100, t, None, None) for i, t in enumerate(ODD_TEXTS)]
    rows += [(None, "no id", "x", 0.0), (3, ODD_TEXTS[3], "x", 1.5)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, ids double").repartition(5)
