import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """The documents of a small and of a deliberately dirty table."""
    folder = os.environ["TEST_DATA_DIR"]
    frames = [spark.read.parquet(f"{folder}/{name}/documents.parquet") for name in ("sf0.001", "odd") if os.path.isdir(f"{folder}/{name}")]
    return frames


#: Rows that break naive code: null, empty, blank, control characters, repeated rows and ids. All made up for the tests.
ODD_TEXTS = [
    (1, None), (2, ""), (3, " \t\n "), (4, "one"), (None, "no id here"), (None, None), (5, "a b c\x85d \x01\x1f e"),
    (6, "same row " * 40), (6, "same row " * 40), (7, "same id, first text"), (7, "same id, second text"), (8, "x" * 30000),
    (9, "word " * 20000), (10, "▁ 　 é ß 漢字 🎉 ퟿ end"),
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    rows = [(i, text, "en", None if i == 3 else f"s{(i or 0) % 3}", len(text or ""), "kept out") for i, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row_key string")
