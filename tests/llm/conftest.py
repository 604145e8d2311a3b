"""Documents with everything that may go wrong, made up for these tests."""

import pytest

LONG = "an endless tale without an end " * 4000


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [
        (1, "The cat sat on the mat.", "a"),
        (1, "The cat sat on the mat.", "a"),  # a repeated row
        (2, None, None),
        (3, "", "b"),
        (4, " \t\n ", "b"),
        (5, LONG, "a"),
        (6, "The  cat sat\non the mat.", "c"),
        (None, "a text nobody numbered", "c"),
        (None, None, None),
        (7, "漢字 and 🙂 emoji ▁ here", "a"),
    ]
    # Columns that jobs might want to add themselves.
    extra = {"n_tokens": 1, "kept": 2, "size": 3, "code": 4, "runs": 5, "passes": 6, "score": 7, "ids": 8, "spans": 9}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.selectExpr("*", *(f"{value} AS {name}" for name, value in extra.items()))


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
