import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """Rows of (doc_id, text) as a table with columns whose names operators use inside."""

    def make(rows):
        table = [(doc_id, text, "en", "host", len(text or ""), 1, 2) for doc_id, text in rows]
        return spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, key int, size int")

    return make
