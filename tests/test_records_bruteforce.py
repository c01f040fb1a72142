"""Record jobs against plain-Python readings of their rules, over real tables."""

import json
import re
from collections import Counter

import duckdb
import pytest

from marquee.plans import catalog, films, ratings
from tests.conftest import data_folder


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


def raw(folder):
    return duckdb.sql(f"select src_pos, record from '{folder}/wiki_movies.parquet'").fetchall()


def is_film(rec):
    return ("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec


def imdb_id(rec):
    link = rec.get("imdb_link")
    m = re.search(r"tt[0-9]{7}", link) if isinstance(link, str) else None
    return m.group(0) if m else None


def compact(v):
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def first_films(folder):
    best = {}
    for pos, text in raw(folder):
        rec = json.loads(text)
        if is_film(rec):
            key = imdb_id(rec)
            if key not in best or pos < best[key][0]:
                best[key] = (pos, rec)
    return best


def merged(rec):
    rec = dict(rec)
    alt = {k: rec.pop(k) for k in films.ALT_TITLE_KEYS if k in rec}
    out = {k: v for k, v in rec.items() if not any(k in src for src in films.ALIAS_RULES.values())}
    for target, sources in films.ALIAS_RULES.items():
        for k in sources:
            if k in rec:
                out[target] = rec[k]
                break
    return out, alt


def test_sparse_column_report(spark, folder):
    rows = [merged(rec) + (key,) for key, (_, rec) in first_films(folder).items()]
    n = len(rows)
    filled = Counter()
    keys = set()
    for m, alt, key in rows:
        keys |= set(m)
        filled.update(k for k, v in m.items() if v is not None)
        filled["alt_titles"] += bool(alt)
        filled["imdb_id"] += key is not None
    keys |= {"alt_titles", "imdb_id"}
    want = {k: (n, n - filled[k], (n - filled[k]) < 0.9 * n) for k in keys}
    got = {r["column_name"]: (r["rows"], r["null_count"], r["kept"]) for r in catalog.sparse_column_report(spark, folder).collect()}
    assert got == want


def test_merge_alias_keys(spark, folder):
    want = {}
    for pos, text in raw(folder):
        rec = json.loads(text)
        if is_film(rec):
            m, _ = merged(rec)
            want[pos] = tuple(compact(m[t]) if t in m else None for t in catalog.ALIAS_ORDER)
    got = {r["src_pos"]: tuple(r[films.ALIAS_OUTPUT[t]] for t in catalog.ALIAS_ORDER) for r in catalog.merge_alias_keys(spark, folder).collect()}
    assert got == want


def test_fold_alt_titles(spark, folder):
    want = {}
    for pos, text in raw(folder):
        rec = json.loads(text)
        if is_film(rec):
            alt = {k: compact(rec[k]) for k in films.ALT_TITLE_KEYS if k in rec}
            if alt:
                want[pos] = alt
    got = {r["src_pos"]: dict(r["alt_titles"]) for r in catalog.fold_alt_titles(spark, folder).collect()}
    assert got == want


def test_scraped_key_values(spark, folder):
    kinds = {str: "string", list: "array", type(None): "null", int: "number", float: "number", bool: "boolean", dict: "object"}
    want = Counter()
    for pos, text in raw(folder):
        for k, v in json.loads(text).items():
            want[(pos, k, compact(v), kinds[type(v)])] += 1
    got = Counter(tuple(r) for r in catalog.scraped_key_values(spark, folder).collect())
    assert got == want


def test_stage_counts(spark, folder):
    got = {r["stage"]: r["rows"] for r in ratings.stage_counts(spark, folder).collect()}
    recs = [json.loads(t) for _, t in raw(folder)]
    assert got["raw_records"] == len(recs)
    assert got["film_records"] == sum(map(is_film, recs))
    assert got["first_per_id"] == len(first_films(folder))
    assert got["metadata_rows"] == duckdb.sql(f"select count(*) from '{folder}/movie_metadata.parquet'").fetchall()[0][0]
    assert got["rating_rows"] == duckdb.sql(f"select count(*) from '{folder}/user_ratings.parquet'").fetchall()[0][0]
    if folder.endswith("odd"):
        return
    assert got["metadata_kept"] == catalog.clean_movie_metadata(spark, folder).count()
    assert got["joined_pairs"] == catalog.pairs(spark, folder).count()
    assert got["movies"] == catalog.build_movies(spark, folder).count()
    mwr = catalog.movies_with_ratings(spark, folder)
    assert got["unrated_movies"] == mwr.filter(" + ".join(films.RATING_COLUMNS) + " = 0").count()
