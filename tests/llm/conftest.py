"""Rows that the tests of the text operators share."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from a list of texts, with ids 0, 1, ... and the other columns of the table."""

    def make(texts, first=0, **columns):
        rows = [
            (first + i, t, columns.get("lang", ["en"] * len(texts))[i], columns.get("source", ["web"] * len(texts))[i],
             None if t is None else len(t))
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
