from __future__ import annotations

import pytest

#: Made-up rows that any text table may hold: nulls, empty and blank texts, repeats, one id with two texts, a long text.
ODD = [(1, "Alpha beta gamma delta epsilon zeta eta.", "en", "a"), (1, "Alpha beta gamma delta epsilon zeta eta.", "en", "a"),
       (2, None, None, None), (3, "", "en", "b"), (None, "no id here", "fr", None), (None, None, None, None),
       (4, " \n\t ", "de", "a"), (5, "12 ... 34", "en", "b"), (5, "another text of the same id", "en", "b"),
       (6, "word " * 30_000, "en", "a"), (7, "É ü 漢字 \U0001f600\n\nx", "de", "c")]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd(spark):
    """The odd rows, with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, i, "x", 0.5) for i, row in enumerate(ODD)], SCHEMA + ", n long, digest string, size double")


@pytest.fixture(scope="session")
def empty(odd):
    return odd.limit(0)
