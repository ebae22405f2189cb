"""Helpers to build small document tables."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(texts, first_id=0):
        rows = [(first_id + i, t, "en", "made", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
