import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from marquee.llm import audit, jobs

WORD = re.compile("[^ \t\n\v\f\r]+")


def counts(text):
    words = WORD.findall(text or "")
    return len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(re.findall("[#$%&*|]", text or "")), len(text or "")


def test_counts(documents, odd_documents):
    for df in [*documents, odd_documents]:
        got = audit.measure(df, "text").collect()
        assert len(got) == df.count()
        for r in got:
            assert tuple(r[c] for c in audit.COUNTS) == counts(r.row.text)


def expected(docs, labels):
    """Apply the filters one after the other, in every order, to plain rows."""
    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = {i for i, q, _ in labels if q == 1} - {None}, {i for i, _, t in labels if t == 1} - {None}
    rows = []
    for i, text, lang in docs:
        words, distinct, capitals, symbols, size = counts(text)
        tests = {"A": words < 100, "B": 100 * distinct < 80 * words, "C": 100 * capitals > 10 * size, "D": symbols > 0, "E": i is not None and i > first[text or ""]}
        rows.append((lang or "", {name for name, fails in tests.items() if fails}, i in good, i in toxic))
    out, credit = {}, Counter()
    for part in {r[0] for r in rows}:
        for order in permutations("ABCDE"):
            left = [r for r in rows if r[0] == part]
            gone = []
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[1]]
                left = [r for r in left if name not in r[1]]
                alone = sum(r[1] == {name} for r in rows if r[0] == part)
                out[part, "".join(order), step] = [len(left), len(removed), sum(name in r[1] for r in gone), alone, sum(r[2] for r in removed), sum(r[3] for r in removed)]
                credit[part, name] += len(removed)
                gone += removed
    return {key: (*values, credit[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def check(spark, folder, docs, labels):
    path = f"{folder}/{len(list(folder.iterdir()))}"
    docs.write.parquet(f"{path}/documents.parquet")
    labels.write.parquet(f"{path}/labels.parquet")
    got = jobs.filter_interactions(spark, path).collect()
    want = expected([tuple(r) for r in docs.select("doc_id", "text", "lang").collect()], [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == want
    assert len(got) == len(want)


def test_every_order(spark, documents, odd_documents, tmp_path):
    kind = "doc_id long, quality int, toxic int"
    labels = spark.createDataFrame([(i, i % 2, i % 3 == 0 and 1 or 0) for i in range(0, 300, 2)] + [(None, 1, 1), (6, None, 1), (6, 0, 0)], kind)
    for df in [*documents, odd_documents.withColumn("lang", F.when(F.col("doc_id") != 8, F.col("lang")))]:
        check(spark, tmp_path, df, labels)
    check(spark, tmp_path, odd_documents.limit(0), labels.limit(0))
