import hashlib
import re

import pytest

from marquee.llm import infill


def expected(doc_id, text, seed=7, rate=100, spm=50):
    """Cut and join a text as strings."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_and_round_trip(spark, documents, odd_documents):
    # Made up: texts that hold sentinels or parts of them, and unusual line ends.
    rows = [(20, "has <S> inside\nend"), (21, "almost <P\n>\n<<M\n"), (22, "\n\n\n"), (23, "no line end"), (24, "é\r\n漢字 x\n🎉\n")]
    rows += [(i, "".join(f"line {k} ü\n" for k in range(i % 9)) + "<" * (i % 2)) for i in range(30, 90)]
    extra = spark.createDataFrame(rows, "doc_id long, text string")
    for df in [*documents, odd_documents, extra]:
        for options in ({}, {"seed": 3, "rate": 60, "spm": 20}):
            texts = {(r.doc_id, *expected(r.doc_id, r.text, **options), r.text or "") for r in df.select("doc_id", "text").collect()}
            got = infill.restored(infill.fill_in_middle(df, **options)).collect()
            assert {tuple(r) for r in got} == texts
            assert len(got) == df.count()
    assert infill.fill_in_middle(extra.limit(0)).count() == 0


def test_sentinels_that_could_form_by_chance_are_refused(spark):
    docs = spark.createDataFrame([(1, "a\nb")], "doc_id long, text string")
    for marks in (("aa", "b", "c"), ("ab", "ba", "x"), ("<P>", "<P>", "<M>"), ("", "x", "y"), ("<a>", "x<a>y", "z")):
        with pytest.raises(ValueError):
            infill.fill_in_middle(docs, sentinels=marks)
