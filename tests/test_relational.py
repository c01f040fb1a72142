"""Relational rules of the film pipeline on small hand-built tables."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.operators import reconcile, tables
from marquee.operators.ratings import pivot_counts
from marquee.plans import films


def test_keep_first_treats_null_keys_as_one_group(spark):
    df = spark.createDataFrame(
        [(0, "a", "x"), (1, None, "y"), (2, "a", "z"), (3, None, "w"), (4, "b", "v")], "pos long, k string, v string"
    )
    got = sorted(r["pos"] for r in tables.dedup_keep_first(df.repartition(3), ["k"], "pos").collect())
    assert got == [0, 1, 4]
    again = tables.dedup_keep_first(tables.dedup_keep_first(df, ["k"], "pos"), ["k"], "pos")
    assert sorted(r["pos"] for r in again.collect()) == [0, 1, 4]


def test_prune_sparse_columns(spark):
    rows = [(i, None if i < 8 else 1, None if i < 9 else 1) for i in range(10)]
    df = spark.createDataFrame(rows, "i int, eight int, nine int")
    assert tables.prune_sparse_columns(df).columns == ["i", "eight"]


def test_zero_fill(spark):
    df = spark.createDataFrame([(0.0, 7.0), (5.0, 7.0), (None, 7.0), (0.0, None)], "p double, f double")
    got = [r["p"] for r in tables.fill_zero_from(df, "p", "f").collect()]
    assert got == [7.0, 5.0, None, None]


def test_disagreeing(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("a", None), (None, None)], "x string, y string")
    assert reconcile.filter_disagreeing(df, "x", "y").count() == 3


def test_date_conflicts_keep_null_dates(spark):
    df = spark.createDataFrame(
        [(dt.date(2005, 6, 15), dt.date(1950, 1, 1)), (dt.date(1996, 1, 1), dt.date(1950, 1, 1)), (None, dt.date(1950, 1, 1))],
        "a date, b date",
    )
    kept = reconcile.drop_date_conflicts(df, "a", "1996-01-01", "b", "1965-01-01").collect()
    assert [r["a"] for r in kept] == [dt.date(1996, 1, 1), None]
    found = reconcile.find_date_conflicts(df, "a", "1996-01-01", "b", "1965-01-01").collect()
    assert [r["a"] for r in found] == [dt.date(2005, 6, 15)]


def test_join_nulls_do_not_match_unless_asked(spark):
    left = spark.createDataFrame([("k", 1), (None, 2)], "id string, l int")
    right = spark.createDataFrame([("k", 10), ("k", 11), (None, 12), (None, 13)], "id string, l int")
    assert reconcile.join_with_suffixes(left, right, "id").count() == 2
    assert reconcile.join_with_suffixes(left, right, "id", match_nulls=True).count() == 4
    assert set(reconcile.join_with_suffixes(left, right, "id").columns) == {"id", "l_left", "l_right"}


def test_pivot_counts_nulls_for_unseen_values(spark):
    df = spark.createDataFrame(
        [(1, 1, 4.0), (2, 1, 4.0), (3, 1, 0.5), (None, 1, 3.0), (4, 9, 3.0), (5, None, 3.0), (6, 1, 3.25)],
        "userId long, movieId long, rating double",
    )
    rows = {r["movieId"]: r for r in pivot_counts(df, "movieId", "rating", "userId").collect()}
    assert set(rows) == {1, 9}
    assert rows[1]["rating_4_0"] == 2 and rows[1]["rating_0_5"] == 1 and rows[1]["rating_3_0"] == 0
    assert rows[1]["rating_5_0"] is None and rows[9]["rating_3_0"] == 1


def test_movies_with_ratings_zero_fills_and_ignores_unknown_films(spark):
    movie = {c: None for c in films.MOVIE_COLUMNS}
    base = spark.range(2).select(
        *[
            (F.when(F.col("id") == 0, F.lit(1)).otherwise(F.lit(2)).cast("bigint") if c == "kaggle_id" else F.lit(None)).alias(c)
            for c in movie
        ]
    )
    ratings = spark.createDataFrame(
        [(1, 1, 4.0), (2, 1, 4.0), (3, 1, 0.5), (4, 9, 3.0)], "userId long, movieId long, rating double"
    )
    out = {r["kaggle_id"]: r for r in films.movies_with_ratings(base, ratings).collect()}
    assert set(out) == {1, 2}
    assert [out[1][c] for c in films.RATING_COLUMNS] == [1, 0, 0, 0, 0, 0, 0, 2, 0, 0]
    assert [out[2][c] for c in films.RATING_COLUMNS] == [0] * 10


def test_movies_with_ratings_columns(spark, sf0001):
    from marquee.plans import catalog

    df = catalog.movies_with_ratings(spark, sf0001)
    assert df.columns == films.MOVIE_COLUMNS + films.RATING_COLUMNS
    types = dict(df.dtypes)
    assert types["kaggle_id"] == "bigint" and types["release_date"] == "date" and types["director"] == "array<string>"
    assert all(types[c] == "bigint" for c in films.RATING_COLUMNS)


def test_strict_metadata_conversion_fails_on_kept_rows_only(spark):
    import pytest

    names = ["adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id", "original_language",
             "original_title", "overview", "popularity", "poster_path", "production_companies",
             "production_countries", "release_date", "revenue", "runtime", "spoken_languages", "status", "tagline",
             "title", "video", "vote_average", "vote_count"]

    def row(adult, id_, budget):
        r = {n: None for n in names}
        r.update(adult=adult, id=id_, budget=budget, popularity="1.5", video="True")
        return tuple(r[n] for n in names)

    schema = ", ".join(f"{n} string" for n in names)
    ok = spark.createDataFrame([row("False", "1", "0"), row("True", "1997-05-02", "0")], schema)
    out = films.clean_metadata(ok).collect()
    assert len(out) == 1 and out[0]["kaggle_id"] == 1 and out[0]["video"] is True
    bad = spark.createDataFrame([row("False", "abc", "0")], schema)
    with pytest.raises(Exception):
        films.clean_metadata(bad).collect()
    assert films.metadata_cast_failures(bad).count() == 1
    null_budget = spark.createDataFrame([row("False", "1", None)], schema)
    with pytest.raises(Exception):
        films.clean_metadata(null_budget).collect()
