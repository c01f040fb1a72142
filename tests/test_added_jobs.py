"""Credit counts and title variants against plain-Python readings over the joined films."""

import os
import re
from collections import Counter

from marquee.plans import catalog
from tests.conftest import DATA_DIR

FOLDER = os.path.join(DATA_DIR, "sf0.1")


def test_film_credit_counts(spark):
    rows = catalog.build_movies(spark, FOLDER).collect()
    assert len({r["imdb_id"] for r in rows}) < len(rows), "some films have two metadata rows"
    credits = {(role, name, r["imdb_id"]) for r in rows for role in catalog.CREDIT_ROLES for name in r[role] or [] if name is not None}
    want = Counter((role, name) for role, name, _ in credits)
    got = {(r["role"], r["name"]): r["films"] for r in catalog.film_credit_counts(spark, FOLDER).collect()}
    assert got == dict(want)


def key(t):
    t = re.sub(r"\s+", " ", t).strip().lower()
    return re.sub(r", (the|a|an)$", "", re.sub(r"^(the|a|an) ", "", t))


def kind(w, k):
    if w is None or k is None:
        return "missing"
    if w.strip() == k.strip():
        return "padding"
    if re.sub(r"\s+", " ", w).strip().lower() == re.sub(r"\s+", " ", k).strip().lower():
        return "case"
    if key(w) == key(k):
        return "article"
    for a, b in ((w, k), (k, w)):
        m = re.match(r"^(.*?)[ :]+(\d+|[ivx]+)$", key(b))
        if m and m.group(1) == key(a):
            return "sequel_suffix"
    return "different"


def test_title_variants(spark):
    want = Counter(
        (r["src_pos"], r["kaggle_id"], kind(r["title_wiki"], r["title_kaggle"]))
        for r in catalog.pairs(spark, FOLDER).collect()
        if r["title_wiki"] is None or r["title_kaggle"] is None or r["title_wiki"] != r["title_kaggle"]
    )
    got = Counter((r["src_pos"], r["kaggle_id"], r["kind"]) for r in catalog.title_variants(spark, FOLDER).collect())
    assert got == want
    assert {k for _, _, k in got} >= {"padding", "case", "article", "sequel_suffix"}


def test_title_variant_cases(spark):
    from pyspark.sql import functions as F

    rows = [("Stranger", "Stranger 2"), ("Garden", "Garden, The"), (" Iron ", "Iron"), ("Blue Sky", "blue  sky"),
            ("The Hunt", "Hunt"), ("Edge", "Edge (Director's Cut)"), ("Night", None), ("Part: II", "Part")]
    want = ["sequel_suffix", "article", "padding", "case", "article", "different", "missing", "sequel_suffix"]
    assert [kind(w, k) for w, k in rows] == want
    df = spark.createDataFrame([(i, w, k) for i, (w, k) in enumerate(rows)], "i int, w string, k string")
    got = [r["kind"] for r in df.select("i", catalog.title_variant_kind(F.col("w"), F.col("k")).alias("kind")).orderBy("i").collect()]
    assert got == want


def test_director_rating_profile(spark):
    import duckdb

    from marquee.plans import ratings

    per_film = {}
    for movie, r in duckdb.sql(f"select movieId, rating from '{FOLDER}/user_ratings.parquet'").fetchall():
        if movie is not None and r is not None:
            n, t = per_film.get(movie, (0, 0.0))
            per_film[movie] = (n + 1, t + r)
    pairs = {(row["kaggle_id"], d) for row in catalog.build_movies(spark, FOLDER).collect()
             for d in (row["director"] or []) if d is not None}
    assert any(film not in per_film for film, _ in pairs), "some films have no ratings"
    agg = {}
    for film, d in pairs:
        films_, n, t = agg.get(d, (set(), 0, 0.0))
        films_.add(film)
        agg[d] = (films_, n + per_film.get(film, (0, 0))[0], t + per_film.get(film, (0, 0))[1])
    got = {r["director"]: (r["films"], r["ratings"], r["mean_rating"] and round(r["mean_rating"], 9))
           for r in ratings.director_rating_profile(spark, FOLDER).collect()}
    assert got == {d: (len(f), n, round(t / n, 9) if n else None) for d, (f, n, t) in agg.items()}


def test_genre_rating_profile(spark):
    import ast

    import duckdb

    from marquee.plans import ratings

    per_film = {}
    for movie, r in duckdb.sql(f"select movieId, rating from '{FOLDER}/user_ratings.parquet'").fetchall():
        if movie is not None and r is not None:
            n, t = per_film.get(movie, (0, 0.0))
            per_film[movie] = (n + 1, t + r)
    pairs = {(row["kaggle_id"], d["name"]) for row in catalog.build_movies(spark, FOLDER).collect()
             if row["genres"] for d in ast.literal_eval(row["genres"])}
    agg = {}
    for film, g in pairs:
        films_, n, t = agg.get(g, (set(), 0, 0.0))
        films_.add(film)
        agg[g] = (films_, n + per_film.get(film, (0, 0))[0], t + per_film.get(film, (0, 0))[1])
    got = {r["genre"]: (r["films"], r["ratings"], r["mean_rating"] and round(r["mean_rating"], 9))
           for r in ratings.genre_rating_profile(spark, FOLDER).collect()}
    assert got == {g: (len(f), n, round(t / n, 9) if n else None) for g, (f, n, t) in agg.items()}


def test_listed_names(spark):
    from pyspark.sql import functions as F

    from marquee.functions.text import listed_names

    rows = ["[{'id': 18, 'name': 'Drama'}, {'id': 35, 'name': 'Comedy'}]", "[]", None,
            """[{'id': 10751, 'name': "Children's"}]"""]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(rows)], "i int, t string")
    got = [r["n"] for r in df.select("i", listed_names(F.col("t")).alias("n")).orderBy("i").collect()]
    assert got == [["Drama", "Comedy"], [], None, ["Children's"]]


def test_low_budget_hits(spark):
    from marquee.plans import films, ratings

    rows = catalog.movies_with_ratings(spark, FOLDER).collect()
    table = [(r["imdb_id"], r["kaggle_id"], r["budget"], sum(r[c] for c in films.RATING_COLUMNS)) for r in rows]
    hits = ratings.low_budget_hits(spark, FOLDER).collect()
    assert hits, "the tables hold low-budget films with many ratings"
    budget_cut, ratings_cut = hits[0]["budget_cut"], hits[0]["ratings_cut"]
    want = sorted((i, k) for i, k, b, n in table if b is not None and 0 < b <= budget_cut and n >= ratings_cut)
    assert sorted((h["imdb_id"], h["kaggle_id"]) for h in hits) == want
    budgets = sorted(b for _, _, b, _ in table if b is not None and b > 0)
    counts = sorted(n for _, _, _, n in table)
    tolerance = 0.01
    assert sum(b < budget_cut for b in budgets) <= (0.25 + tolerance) * len(budgets)
    assert sum(b <= budget_cut for b in budgets) >= (0.25 - tolerance) * len(budgets)
    assert sum(n < ratings_cut for n in counts) <= (0.75 + tolerance) * len(counts)
    assert sum(n <= ratings_cut for n in counts) >= (0.75 - tolerance) * len(counts)
