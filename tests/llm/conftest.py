"""Small made-up tables for the training-data operators."""

from __future__ import annotations

import pytest
from plain import prose

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture()
def make_docs(spark):
    def make(rows, schema: str = DOCS):
        return spark.createDataFrame(rows, schema).repartition(3)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """NULLs in every column, empty, blank and long texts, repeated rows and ids."""
    long = prose(1, 30_000)
    return [
        (1, "one two three four five six", "en", "a"),
        (1, "one two three four five six", "en", "a"),
        (2, "one  two\tthree four\nfive six", "en", None),
        (None, "one two three four five six", None, "b"),
        (None, None, None, None),
        (None, "", "de", "b"),
        (5, None, "en", "a"),
        (6, "", "en", "a"),
        (7, " \n\t", "en", "a"),
        (8, long, "en", "c"),
        (9, long + " more", "fr", "c"),
        (9, "another text with the same id as a long one", "fr", "c"),
        (10, "### $$$ !!!", "fr", "é"),
        (11, "日本語のテキスト 🎉", "ja", "é"),
    ]
