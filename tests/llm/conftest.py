"""Fixtures of the corpus tests: small invented documents with odd rows among them."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, words string"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented texts plus NULLs, blanks, a very long text, repeated rows and a clashing column name."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdeèñß", k=draw.randint(2, 7))) for _ in range(300)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n)).capitalize() + "."
    rows = [(i, text(draw.randint(1, 120)), "en", f"s{i % 4}", 1, "x") for i in range(120)]
    rows += [(200 + i, rows[i][1] + " " + vocabulary[i], "en", "s0", None, None) for i in range(30)]
    rows += [(300 + i, rows[0][1], None, None, 2, "y") for i in range(40)]
    rows += [(400, None, None, None, None, None), (401, "", "en", "s1", 0, ""), (402, " \n\t ", "en", "s1", 0, ""),
             (403, text(30_000), "en", "s2", 0, ""), (None, text(20), "en", "s2", 0, ""), (None, None, None, None, None, None)]
    rows += [rows[3], rows[3], rows[-1]]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
