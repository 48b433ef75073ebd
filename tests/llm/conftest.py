from __future__ import annotations

import pytest

#: Made-up texts with odd cases: NULL, empty, white space only, repeats, no letters, one very long.
ODD_TEXTS = [None, "", "  \n", "a", "12 34 !!", "The cat sat.\nThe cat sat.", "The cat sat.\nThe cat sat.", "é́ x\ty  z", "wort " * 30_000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd documents with columns named like those that operators add."""
    names = "doc_id long, text string, lang string, score string, shard string, slot string, items string, licenses string"
    rows = [(k, t, None if k % 4 == 0 else "en", "s", None, "x", "i", "l") for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, names).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")
