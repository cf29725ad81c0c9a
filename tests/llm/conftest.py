import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR must name the folder of tokenizer files")
    return folder


@pytest.fixture(scope="session")
def make_docs(spark):
    """A document table from texts or (doc_id, text) pairs, with a column that clashes with results."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, "en", "a", len(t or ""), "mine") for i, t in rows],
                                     "doc_id long, text string, lang string, source string, n_chars long, kept string")
    return make
