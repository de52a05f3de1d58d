"""Small tables with odd rows; all texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, key int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls, blanks, ties, repeated rows, a very long text and columns named like internal ones."""
    prose = " ".join(f"word{i}" for i in range(80))
    texts = [
        (1, prose, "a"), (2, prose, "a"), (3, prose + " more", "b"), (4, None, "b"), (5, "", None), (6, " \n\t", None),
        (7, "one", "c"), (8, "one", "c"), (9, "One\x0btwo", "a"), (None, prose, "a"), (10, "x y z " * 20_000, "b"),
        (11, "É é   ünï", "a"), (11, "É é   ünï", "a"), (12, "a b c d e\na b c d e\n\na b c", None),
    ]
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "own", 7) for i, t, s in texts], DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
