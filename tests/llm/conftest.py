"""Documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _copies int, text_hash string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, blanks, repeated rows and ids, a long text, near copies, and columns named like internal ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(3000)]
    base = [" ".join(rng.sample(words, 120)) for _ in range(12)]
    near = " ".join(base[0].split()[:-2] + ["other", "end"])
    texts = [*base, base[1], near, None, "", " \n\t", "one", "one two", " ".join(rng.choices(words, k=20_000))]
    rows = [(i, text, "en", f"s{i % 3}", None, 1, "x") for i, text in enumerate(texts)]
    rows += [rows[2], rows[2], (3, "another text for the same id", None, None, None, None, None)]
    rows += [(None, base[4], "en", None, 5, 2, "y"), (None, None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    """The same columns without a row."""
    return spark.createDataFrame([], SCHEMA)
