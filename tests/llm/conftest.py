"""Small frames for the corpus operators."""

import pytest


@pytest.fixture
def docs_of(spark):
    """Documents (doc_id, text, source, n_chars) with columns whose names invite clashes."""
    def build(texts, sources=None):
        rows = [
            (i, text, sources[i] if sources else "a", None if text is None else len(text), 1, "x", 2.0)
            for i, text in enumerate(texts)
        ]
        return spark.createDataFrame(
            rows, "doc_id long, text string, source string, n_chars long, size int, key string, score double"
        )
    return build
