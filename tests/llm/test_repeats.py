import random
import re
from collections import Counter

import pytest

from marquee.llm.repeats import levels, remove_repeated_passages

WORD = re.compile("[^ \t\n\v\f\r]+")


def expected(rows, length):
    split = [(i, WORD.findall(text or "")) for i, text in rows]
    seen = Counter(tuple(w[at : at + length]) for _, w in split for at in range(len(w) - length + 1))
    out = []
    for i, w in split:
        gone = set()
        for at in range(len(w) - length + 1):
            if seen[tuple(w[at : at + length])] > 1:
                gone.update(range(at, at + length))
        out.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=str)


def check(df, length):
    rows = [(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()]
    got = sorted((tuple(r) for r in remove_repeated_passages(df, length).collect()), key=str)
    assert got == expected(rows, length)
    return got


def test_levels_at_most_double():
    for length in (1, 7, 35, 50, 64):
        found = levels(length)
        assert found[-1] == length and all(b <= 2 * a for a, b in zip(found, found[1:]))


@pytest.mark.parametrize("length", [1, 6, 35])
def test_odd_rows(odd_documents, length):
    check(odd_documents, length)


def test_tables(documents):
    for df in documents:
        assert sum(r[2] for r in check(df, 35)) > 0


def test_overlapping_and_shifted_passages(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(400)]
    rows = []
    for i in range(60):
        at, size = rng.randrange(360), rng.randrange(5, 60)
        rows.append((i, " ".join([f"u{i}"] + base[at : at + size] + [f"v{i}"] + base[: rng.randrange(20)])))
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for length in (8, 17, 20):
        check(df, length)


def test_common_passage_over_many_batches(spark):
    passage = [f"w{i}" for i in range(40)]
    rows = [(i // 2 if i < 100 else i, " ".join([*passage[i % 3 :], f"own{i // 2}", *passage[: i % 7]])) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        check(df, 20)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_many_identical_rows(spark):
    text = " ".join(f"w{i}" for i in range(300))
    got = check(spark.createDataFrame([(1, text)] * 400, "doc_id long, text string").repartition(4), 35)
    assert {r[2] for r in got} == {300}


def test_empty_table(odd_documents):
    assert remove_repeated_passages(odd_documents.limit(0)).count() == 0
