from __future__ import annotations

import pytest


@pytest.fixture()
def docs(spark):
    """Make a documents table with a clashing extra column from (doc_id, text) rows."""

    def make(rows, lang="en"):
        full = [(i, text, lang, "made-up", len(text or ""), -1) for i, text in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long, n long")

    return make
