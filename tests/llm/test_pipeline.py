import re

import pytest
from pyspark.sql import functions as F

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def make(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")


def test_stages_on_tables(spark, documents, tmp_path):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = documents[-1]
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        if name != "token ids":
            assert out.columns == documents[-1].columns
        out.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.count() > 0
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_stages_on_empty_and_odd_rows(spark, odd_documents):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    names = ["row_key", "copy", "found_spans", "spans", "row", "copies", "size"]
    docs = odd_documents.select("*", *(F.concat(F.lit(f"{name} "), F.coalesce("doc_id", F.lit(-1))).alias(name) for name in names if name != "row_key"))
    for name, stage in corpus_pipeline.STAGES:
        rows = stage(spark, docs, folder).collect()
        assert stage(spark, docs.limit(0), folder).count() == 0
        if name != "token ids":
            for r in rows:
                assert r.row_key == "kept out"
                assert all(r[name] == f"{name} {-1 if r.doc_id is None else r.doc_id}" for name in names[1:])


def test_one_of_each_near_duplicate_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    rows = [(3, text, "a"), (2, text + " more", "a"), (2, text + " more", "a"), (9, "something else", "a"), (5, None, "a"), (6, "", "b"), (None, text, "b")]
    kept = corpus_pipeline.without_near_duplicates(spark, make(spark, rows), "").collect()
    assert sorted(r.doc_id for r in kept) == [2, 5, 6, 9]


def test_redacted_rows_keep_the_rest(spark):
    # The address is made up for the test.
    rows = [(1, "write to me@mail.example.com today", "a"), (2, "nothing here", "a"), (3, None, "a")]
    got = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.without_personal_data(spark, make(spark, rows), "").collect()}
    assert got == {1: ("write to [EMAIL] today", 22), 2: ("nothing here", 12), 3: (None, None)}


def test_mix_repeats_documents(spark):
    rows = [(i, "word " * (i % 7 + 1), "big" if i % 4 else "small") for i in range(200)] + [(7, "word", "small")] * 5
    docs = make(spark, rows)
    got = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    words = sum(len(re.findall(r"\S+", r.text)) for r in got)
    assert abs(words - 1.5 * sum(len(t.split()) for _, t, _ in rows)) <= 14
