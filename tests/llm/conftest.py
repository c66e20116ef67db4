"""Small corpora built by the tests; every text in them is made up."""

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def corpus(spark):
    """Random words with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(400)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.randint(1, 300))
        texts.append(" ".join(words))
        if len(words) > 100:
            texts += [" ".join(words), " ".join([*words[:50], "changed", *words[51:]]).upper(), f"{words[3]} {passage}\n{words[4]}"]
    texts += [None, "", " \n ", "one", "a b c", "x" * 50_000, "é à ü " * 30, " ".join(vocabulary) * 20, "12 34 ..."]
    rows = [(3 * i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[5], (None, texts[0], None, None, None)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)
