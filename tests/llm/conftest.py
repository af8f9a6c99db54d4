"""Small documents for the corpus operators, odd rows included."""

import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, or from (doc_id, text, lang, source) rows."""

    def build(*rows):
        full = [r if isinstance(r, tuple) else (i, r, "en", "a") for i, r in enumerate(rows)]
        return spark.createDataFrame([(*r, None if r[1] is None else len(r[1])) for r in full], DOCS)

    return build


@pytest.fixture(scope="session")
def odd(docs_of):
    """Null, empty, repeated and very long texts, missing ids and names."""
    long = "word other thing " * 30000
    return docs_of((1, None, None, None), (2, "", "en", ""), (3, long, "en", "a"), (3, long, "en", "a"), (None, "no id here at all", "de", "b"), (4, " \n\t ", "en", "a"), (5, "x" * 5000, "en", "b"))
