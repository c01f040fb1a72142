"""Ranked searches against plain Python."""

import math
import unicodedata
from collections import Counter
from itertools import groupby

import pytest

from marquee.operators import text_index
from marquee.plans import catalog, search


def words(text):
    runs = groupby(text, lambda c: unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")
    return ["".join(run).lower() for inside, run in runs if inside]


def expected(texts, searches, most=20):
    bags = {i: Counter(words(t)) for i, t in texts.items() if t is not None}
    mean = sum(map(Counter.total, bags.values())) / max(len(bags), 1)
    holding = Counter(w for bag in bags.values() for w in bag)
    out = {}
    for query in searches:
        scores = {}
        for i, bag in bags.items():
            found = [math.log((len(bags) + 1) / (holding[w] + 0.5)) * 2.2 * bag[w] / (bag[w] + 0.3 + 0.9 * bag.total() / mean) for w in set(words(query)) if bag[w]]
            if round(sum(found), 6) > 0:
                scores[i] = round(sum(found), 6)
        for place, i in enumerate(sorted(scores, key=lambda i: (-scores[i], i))[:most], 1):
            out[query, place] = (i, scores[i])
    return out


def rows(df, id_column):
    return {(r["search"], r["place"]): (r[id_column], pytest.approx(r["score"], abs=2e-6)) for r in df.collect()}


def test_small_index(spark, scratch_dir):
    texts = {1: "The cat, the CAT and the dog", 2: "Ein Käfer läuft — ÜBER 12 Wiesen", 3: "", 4: None, 5: "cat", 6: "cat", 7: "東京 物語 cat3 " * 50, 8: "one_two"}
    texts |= {i: "cat " * (i % 5) + "filler " * (i % 7) for i in range(100, 160)}
    df = spark.createDataFrame(list(texts.items()), "id long, text string").repartition(5)
    text_index.write_index(df, "id", "text", f"{scratch_dir}/index")
    searches = ["cat", "the Dog", "über wiesen", "東京", "two", "nothing here", "", "cat", "cat cat filler"]
    got = text_index.search(spark, f"{scratch_dir}/index", searches)
    assert rows(got, "id") == expected(texts, searches)
    assert got.count() == len(expected(texts, searches))
    text_index.write_index(df.limit(0), "id", "text", f"{scratch_dir}/none")
    assert text_index.search(spark, f"{scratch_dir}/none", ["cat"]).count() == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_overview_search(spark, scale, request, scratch_dir):
    folder = request.getfixturevalue(scale)
    texts = {}
    for r in catalog.reconciled_films(spark, folder).select("kaggle_id", "overview").collect():
        if r.kaggle_id is not None and r.overview is not None:
            texts[r.kaggle_id] = min(r.overview, texts.get(r.kaggle_id, r.overview))
    search.index_overviews(spark, folder, f"{scratch_dir}/index")
    got = rows(search.overview_search(spark, folder, index=f"{scratch_dir}/index"), "kaggle_id")
    assert got == expected(texts, search.SEARCHES) and got
    assert rows(search.overview_search(spark, folder, ["winter"]), "kaggle_id") == expected(texts, ["winter"])


def test_searches_read_only_matching_row_groups(spark, scratch_dir):
    df = spark.createDataFrame([(1, "cat dog")], "id long, text string")
    text_index.write_index(df, "id", "text", f"{scratch_dir}/index")
    plan = text_index.search(spark, f"{scratch_dir}/index", ["cat dog"])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(word, [cat,dog])" in plan or "PushedFilters: [In(word, [dog,cat])" in plan
