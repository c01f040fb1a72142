"""The whole film pipeline against a plain-Python rebuild over the real tables.

Scraped records are parsed with ``json`` and ``re``, metadata rows converted
in Python, pairs joined with dictionaries; every reconciliation job is then
compared with its Spark counterpart.
"""

import datetime as dt
import json
import os
import re
from collections import Counter

import duckdb
import pytest

from marquee.plans import catalog, films, ratings
from tests.conftest import DATA_DIR
from tests.test_parsers_bruteforce import py_date, py_minutes, py_money, text_of

FOLDER = os.path.join(DATA_DIR, "sf0.01")


def arr(v):
    if v is None:
        return None
    return (v,) if isinstance(v, str) else tuple(v) if isinstance(v, list) else None


def merged_value(rec, target):
    for k in films.ALIAS_RULES.get(target, [target]):
        if k in rec:
            return rec[k]
    return None


def scraped():
    rows = duckdb.sql(f"select src_pos, record from '{FOLDER}/wiki_movies.parquet'").fetchall()
    best = {}
    for pos, text in rows:
        rec = json.loads(text)
        if not (("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec):
            continue
        link = rec["imdb_link"] if isinstance(rec["imdb_link"], str) else None
        m = re.search(r"tt[0-9]{7}", link) if link else None
        key = m.group(0) if m else None
        if key not in best or pos < best[key][0]:
            best[key] = (pos, rec)
    out = []
    for key, (pos, rec) in best.items():
        def s(k, rec=rec):
            return rec.get(k) if isinstance(rec.get(k), str) else None

        out.append({
            "src_pos": pos, "imdb_id": key, "url": s("url"), "imdb_link": s("imdb_link"), "title": s("title"),
            "release_date": py_date(text_of(rec, "Release date")),
            "running_time": py_minutes(text_of(rec, "Running time")),
            "budget": py_money(text_of(rec, "Budget"), True),
            "box_office": py_money(text_of(rec, "Box office"), False),
            "language_json": None if rec.get("Language") is None else json.dumps(rec["Language"], separators=(",", ":"), ensure_ascii=False),
            **{name: arr(merged_value(rec, key_)) for name, key_ in films.CREDIT_COLUMNS},
        })
    return out


def num(v, kind):
    try:
        return kind(v) if v is not None else None
    except ValueError:
        return None


def metadata():
    cols = [c for c, in duckdb.sql(f"select column_name from (describe select * from '{FOLDER}/movie_metadata.parquet')").fetchall()]
    out = []
    for row in duckdb.sql(f"select * from '{FOLDER}/movie_metadata.parquet'").fetchall():
        r = dict(zip(cols, row))
        if r["adult"] != "False":
            continue
        vc = num(r["vote_count"], float)
        out.append({
            **r,
            "kaggle_id": int(r["id"]) if r["id"] is not None else None,
            "budget": int(r["budget"]),
            "popularity": float(r["popularity"]) if r["popularity"] is not None else None,
            "release_date": dt.date.fromisoformat(r["release_date"]) if r["release_date"] else None,
            "revenue": num(r["revenue"], float), "runtime": num(r["runtime"], float),
            "vote_average": num(r["vote_average"], float),
            "vote_count": int(vc) if vc is not None and vc == int(vc) else None,
            "video": r["video"] == "True",
        })
    return out


@pytest.fixture(scope="module")
def pairs():
    by_id = {}
    for m in metadata():
        if m["imdb_id"] is not None:
            by_id.setdefault(m["imdb_id"], []).append(m)
    out = []
    for w in scraped():
        for m in by_id.get(w["imdb_id"], []) if w["imdb_id"] is not None else []:
            conflict = (w["release_date"] is not None and m["release_date"] is not None
                        and w["release_date"] > dt.date(1996, 1, 1) and m["release_date"] < dt.date(1965, 1, 1))
            out.append((w, m, conflict))
    return out


def fill(k, w):
    return w if k == 0 else k


def movie_row(w, m):
    return (
        w["imdb_id"], m["kaggle_id"], m["title"], m["original_title"], m["tagline"], m["belongs_to_collection"],
        w["url"], w["imdb_link"], fill(m["runtime"], w["running_time"]),
        fill(float(m["budget"]), w["budget"]), fill(m["revenue"], w["box_office"]), m["release_date"],
        m["popularity"], m["vote_average"], m["vote_count"], m["genres"], m["original_language"], m["overview"],
        m["spoken_languages"], w["country"], m["production_companies"], m["production_countries"],
        w["distributor"], w["producers"], w["director"], w["starring"], w["cinematography"], w["editors"],
        w["writers"], w["composers"], w["based_on"],
    )


def spark_rows(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_build_movies(spark, pairs):
    want = Counter(movie_row(w, m) for w, m, c in pairs if not c)
    assert spark_rows(catalog.build_movies(spark, FOLDER)) == want


def test_movies_with_ratings(spark, pairs):
    counts = Counter()
    for u, movie, r in duckdb.sql(f"select userId, movieId, rating from '{FOLDER}/user_ratings.parquet'").fetchall():
        if u is not None and movie is not None and r is not None:
            counts[(movie, r)] += 1
    steps = [0.5 * i for i in range(1, 11)]
    want = Counter(
        movie_row(w, m) + tuple(counts[(m["kaggle_id"], s)] for s in steps) for w, m, c in pairs if not c
    )
    assert spark_rows(catalog.movies_with_ratings(spark, FOLDER)) == want


def test_pair_audits(spark, pairs):
    got = spark_rows(catalog.title_disagreements(spark, FOLDER))
    want = Counter((w["imdb_id"], w["src_pos"], m["kaggle_id"], w["title"], m["title"]) for w, m, _ in pairs
                   if w["title"] is None or m["title"] is None or w["title"] != m["title"])
    assert got == want
    got = spark_rows(catalog.missing_metadata_titles(spark, FOLDER))
    assert got == Counter((w["imdb_id"], w["src_pos"], m["kaggle_id"], w["title"]) for w, m, _ in pairs if not m["title"])
    got = spark_rows(catalog.release_date_conflicts(spark, FOLDER))
    assert got == Counter((w["imdb_id"], w["src_pos"], m["kaggle_id"], w["release_date"], m["release_date"], w["title"],
                           m["title"]) for w, m, c in pairs if c)
    got = spark_rows(catalog.films_missing_wiki_date(spark, FOLDER))
    assert got == Counter((w["imdb_id"], w["src_pos"], m["kaggle_id"], m["release_date"]) for w, m, c in pairs
                          if not c and w["release_date"] is None)
    got = spark_rows(catalog.release_year_pairs(spark, FOLDER))
    want = Counter()
    for w, m, _ in pairs:
        want[(w["release_date"].year if w["release_date"] else None, m["release_date"].year if m["release_date"] else None)] += 1
    assert got == Counter({k + (v,): 1 for k, v in want.items()})
    got = spark_rows(catalog.box_office_under_billion(spark, FOLDER))
    assert got == Counter((w["imdb_id"], w["src_pos"], m["kaggle_id"], w["box_office"], m["revenue"] or 0.0)
                          for w, m, _ in pairs if w["box_office"] is not None and w["box_office"] < 1e9)


def classify(x, y):
    x, y = x or 0.0, y or 0.0
    if x == 0 and y == 0:
        return "both_zero"
    if y == 0:
        return "wiki_only"
    if x == 0:
        return "kaggle_only"
    return "equal" if x == y else "wiki_higher" if x > y else "kaggle_higher"


def test_numeric_and_source_audits(spark, pairs):
    want = Counter()
    for w, m, _ in pairs:
        want[("runtime", classify(w["running_time"], m["runtime"]))] += 1
        want[("budget", classify(w["budget"], m["budget"]))] += 1
        want[("box_office", classify(w["box_office"], m["revenue"]))] += 1
    assert spark_rows(catalog.rival_numeric_agreement(spark, FOLDER)) == Counter({k + (v,): 1 for k, v in want.items()})
    want = Counter()
    for w, m, c in pairs:
        if c:
            continue
        for field, k, v in (("runtime", m["runtime"], w["running_time"]), ("budget", m["budget"], w["budget"]),
                            ("revenue", m["revenue"], w["box_office"])):
            want[(field, "kaggle" if k not in (None, 0) else "wiki" if k == 0 and v is not None else "null")] += 1
    assert spark_rows(catalog.fill_source_counts(spark, FOLDER)) == Counter({k + (v,): 1 for k, v in want.items()})
    want = Counter()
    for w, m, c in pairs:
        if not c:
            want[("wiki", w["language_json"])] += 1
            want[("kaggle", m["original_language"])] += 1
    assert spark_rows(catalog.language_value_counts(spark, FOLDER)) == Counter({k + (v,): 1 for k, v in want.items()})


def test_orphans_and_duplicates(spark, pairs):
    known = {m["kaggle_id"] for w, m, c in pairs if not c}
    want = Counter(movie for movie, in duckdb.sql(f"select movieId from '{FOLDER}/user_ratings.parquet'").fetchall()
                   if movie is not None and movie not in known)
    assert spark_rows(ratings.orphan_ratings(spark, FOLDER)) == Counter({(k, v): 1 for k, v in want.items()})
    by_id = {}
    for m in metadata():
        if m["imdb_id"] is not None:
            by_id.setdefault(m["imdb_id"], []).append(m["kaggle_id"])
    want = Counter((k, len(v), len({x for x in v if x is not None})) for k, v in by_id.items() if len(v) >= 2)
    assert spark_rows(catalog.metadata_duplicate_ids(spark, FOLDER)) == want


def test_clean_scraped_movies(spark):
    cols = ["src_pos", "imdb_id", "url", "imdb_link", "title", "release_date", "running_time", "budget", "box_office",
            "country", "distributor", "producers", "director", "starring", "cinematography", "editors", "writers",
            "composers", "based_on"]
    want = Counter(tuple(w[c] for c in cols) for w in scraped())
    assert spark_rows(catalog.clean_scraped_movies(spark, FOLDER).select(*cols)) == want


def test_clean_movie_metadata(spark):
    cols = ["kaggle_id", "imdb_id", "title", "budget", "revenue", "runtime", "release_date", "popularity",
            "vote_average", "vote_count", "video", "status"]
    want = Counter(tuple(m[c] for c in cols) for m in metadata())
    assert spark_rows(catalog.clean_movie_metadata(spark, FOLDER).select(*cols)) == want


def test_constant_columns(spark, pairs):
    rows = [movie_row(w, m) + (m["video"],) for w, m, c in pairs if not c]
    names = films.MOVIE_COLUMNS + ["video"]
    want = {n for i, n in enumerate(names) if rows and len({r[i] for r in rows}) == 1}
    assert {r["column_name"] for r in catalog.constant_columns(spark, FOLDER).collect()} == want
