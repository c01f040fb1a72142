"""Rater reach, level shifts, time to popularity and sessions against plain-Python readings of the same tables."""

import datetime
import math
from collections import Counter, defaultdict

import duckdb
import pytest

from marquee.operators.reach import daily_summaries, distinct_within
from marquee.operators.sessions import sessions
from marquee.operators.shifts import splits, spread_splits, strongest_shifts
from marquee.plans import catalog, trends

DAY = 86400


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def ratings(folder):
    query = f"select userId, movieId, rating, timestamp from '{folder}/user_ratings.parquet' where userId is not null and rating is not null"
    return duckdb.sql(query).fetchall()


def test_rater_reach(spark, folder):
    users = defaultdict(set)
    for user, _, _, time in ratings(folder):
        users[time // DAY].add(user)
    got = {(r["day"], r["span_days"]): r["raters"] for r in trends.rater_reach(spark, folder).collect()}
    assert len(got) == 4 * len(users)
    epoch = datetime.date(1970, 1, 1)
    for day in sorted(users)[:: max(1, len(users) // 200)]:
        for span in (1, 7, 30, 365):
            want = len(set().union(*(users[d] for d in range(day - span + 1, day + 1) if d in users)))
            assert got[epoch + datetime.timedelta(day), span] == pytest.approx(want, rel=0.05)


@pytest.mark.parametrize("days", [1, 2, 3, 5, 8, 11])
def test_spans_cover_exactly_their_days(spark, days):
    start = datetime.date(2001, 12, 20)
    rows = [(start + datetime.timedelta(d), f"u{d}") for d in (0, 1, 2, 4, 9, 10, 11, 12, 25)]
    got = distinct_within(daily_summaries(spark.createDataFrame(rows, "day date, who string"), "day", "who"), "day", days)
    want = {day: sum(0 <= (day - d).days < days for d, _ in rows) for day, _ in rows}
    assert {r["day"]: r["distinct"] for r in got.collect()} == want


def best_split(values, least):
    """The strongest split of (time, value) pairs by trying all, the earliest of equals."""
    times, found = sorted({t for t, _ in values})[1:], []
    values = sorted(values)
    n, total, at = len(values), sum(v for _, v in values), 0
    left = 0.0
    for time in times:
        while values[at][0] < time:
            left, at = left + values[at][1], at + 1
        if at >= least and n - at >= least:
            p, q = left / at, (total - left) / (n - at)
            found.append((time, at, n - at, p, q, at * (n - at) / n * (p - q) ** 2))
    top = max((f[-1] for f in found), default=0)
    return next((f for f in found if f[-1] >= top * (1 - 1e-9)), None) if top > 1e-12 else None


def test_rating_level_shifts(spark, folder):
    films = defaultdict(list)
    for _, movie, rating, time in ratings(folder):
        films[movie].append((time, rating))
    want = {m: s for m, v in films.items() if (s := best_split(v, 20))}
    got = {r[0]: tuple(r)[1:] for r in trends.rating_level_shifts(spark, folder).collect()}
    assert got.keys() == want.keys()
    for movie, split in want.items():
        assert got[movie] == pytest.approx(split, rel=1e-9)


def test_equal_splits_and_flat_series(spark):
    level = {"up": [1, 1, 5, 5], "flat": [3, 3, 3, 3], "both": [1, 5, 5, 1], "short": [1]}
    rows = [(k, 1000 * i + DAY * (i // 2), float(v)) for k, values in level.items() for i, v in enumerate(values)]
    rows += [("together", 7, 1.0), ("together", 7, 5.0)]
    got = strongest_shifts(spark.createDataFrame(rows, "k string, t bigint, v double"), "k", "t", "v", least=1).collect()
    assert {r["k"]: (r["shifted_at"], r["n_before"]) for r in got} == {"up": (2000 + DAY, 2), "both": (1000, 1)}


def test_only_the_strongest_moments_of_a_day_are_compared_over_all_days(spark):
    rows = spark.range(20_000).selectExpr("'one' as k", "id * 43 as t", "if(id < 9000, 1.0, 5.0) as v").repartition(4)
    got = strongest_shifts(rows, "k", "t", "v")
    assert [(r["shifted_at"], r["n_before"]) for r in got.collect()] == [(9000 * 43, 9000)]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1  # a join of all moments by key alone would bring them into one task


def test_values_of_usual_keys_are_shuffled_once(spark):
    rows = spark.range(8000).selectExpr("id % 2000 as k", "id * 43 as t", "if(id < 4000, 1.0, 5.0) as v")
    got = strongest_shifts(rows, "k", "t", "v", least=1)
    assert {(r["shifted_at"] // 43 // 2000, r["n_before"]) for r in got.collect()} == {(2, 2)} and got.count() == 2000
    assert got._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0].count("Exchange hashpartitioning") == 1


def test_splits_of_usual_and_large_keys_are_the_same(spark):
    # Equal moments, repeated rows and values without a time, which count as the earliest.
    rows = [(k, t, v) for k in ("a", "b", None) for t, v in [(None, 2.0), (None, 2.0), (5, 1.0), (5, 1.0), (5, 4.5), (7, 3.0), (DAY, 0.5), (DAY + 1, 5.0)]]
    rows = spark.createDataFrame([*rows, ("c", None, 1.0), ("d", -3, 1.0)], "k string, t bigint, v double")
    whole, spread = (f(rows.filter("k is not null"), "k", "t", "v") for f in (splits, spread_splits))
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, spread.drop("block").collect()))
    assert ("a", 7, 5, 3, 10.5, 8.5) in map(tuple, whole.collect())
    assert {r["k"] for r in strongest_shifts(rows, "k", "t", "v", least=1).collect()} == {"a", "b"}


@pytest.mark.parametrize("popular", [100, 3])
def test_time_to_popularity(spark, folder, popular):
    released = {}
    for r in catalog.reconciled_films(spark, folder).select("kaggle_id", "release_date").collect():
        if r["kaggle_id"] is not None and r["release_date"]:
            start = int(datetime.datetime.combine(r["release_date"], datetime.time(), datetime.UTC).timestamp())
            released[r["kaggle_id"]] = min(start, released.get(r["kaggle_id"], start))
    [(low, high)] = duckdb.sql(f"select min(timestamp), max(timestamp) from '{folder}/user_ratings.parquet'").fetchall()
    times = defaultdict(list)
    for _, movie, _, time in ratings(folder):
        if time >= released.get(movie, math.inf):
            times[movie].append(time)
    last, became = {}, Counter()
    for movie, start in released.items():
        if low <= start <= high:
            rated = sorted(times[movie])
            last[movie] = ((rated[popular - 1] if len(rated) >= popular else high) - start) // DAY
            became[last[movie]] += len(rated) >= popular
    want, others = [], 1.0
    for day in sorted(d for d in became if became[d]):
        watched = sum(d >= day for d in last.values())
        others *= 1 - became[day] / watched
        want.append((day, watched, became[day], pytest.approx(1 - others)))
    got = sorted(tuple(r) for r in trends.time_to_popularity(spark, folder, popular).collect())
    assert got == want and (want or popular == 100)


def test_sessions_break_after_the_longest_pause(spark):
    rows = [("a", 0), ("a", 10), ("a", 10), ("a", 20), ("a", 31), ("b", -5), ("b", 5), ("b", 16), ("c", 99)]
    got = sessions(spark.createDataFrame(rows, "who string, t bigint"), "who", "t", 10).collect()
    assert sorted(map(tuple, got)) == [("a", 0, 20, 4), ("a", 31, 31, 1), ("b", -5, 5, 2), ("b", 16, 16, 1), ("c", 99, 99, 1)]
