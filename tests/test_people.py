"""The walk through common films against plain Python."""

from collections import Counter, defaultdict

import duckdb
import pytest

from marquee.operators.network import walk_shares
from marquee.plans import catalog, people


def walk(links, weights, restart=0.15, steps=400):
    """Repeat the walk until it settles."""
    members, groups = defaultdict(list), defaultdict(list)
    for group, member in links:
        members[group].append(member)
        groups[member].append(group)
    weights = {g: weights.get(g, 0) for g in members}
    if not any(weights.values()):
        weights = dict.fromkeys(weights, 1)
    total = sum(weights.values())
    score = dict.fromkeys(groups, 1 / max(len(groups), 1))
    for _ in range(steps):
        picked = {g: restart * w / total for g, w in weights.items()}
        for member, share in score.items():
            for g in groups[member]:
                picked[g] += (1 - restart) * share / len(groups[member])
        score = dict.fromkeys(groups, 0.0)
        for g, share in picked.items():
            for member in members[g]:
                score[member] += share / len(members[g])
    return {m: (len(groups[m]), s) for m, s in score.items()}


LINKS = [(1, "a"), (1, "b"), (2, "b"), (2, "c"), (3, "c"), (3, "d"), (3, "e"), (4, "lone"), (5, "x"), (5, "y"), (6, "y")]


@pytest.mark.parametrize("weights", [{1: 10, 2: 1, 4: 5}, {}, {3: 1}])
def test_small_networks(spark, weights):
    links = spark.createDataFrame(LINKS, "group long, member string")
    table = spark.createDataFrame(list(weights.items()) + [(99, 7)] * bool(weights), "group long, weight long")
    got = {r.member: (r.groups, r.score) for r in walk_shares(links, table).collect()}
    want = walk(LINKS, weights)
    assert got.keys() == want.keys()
    for member, (groups, score) in want.items():
        assert got[member][0] == groups and got[member][1] == pytest.approx(score, abs=1e-8)
    assert sum(s for _, s in got.values()) == pytest.approx(1, abs=1e-8)
    if weights == {3: 1}:
        assert got["lone"][1] == got["x"][1] == 0


def test_no_links(spark):
    assert walk_shares(spark.createDataFrame([], "group long, member string"), spark.createDataFrame([], "group long, weight long")).count() == 0


@pytest.mark.parametrize("scale", ["sf0001", "odd"])
def test_credit_network(spark, scale, request):
    folder = request.getfixturevalue(scale)
    rated = Counter(m for (m,) in duckdb.sql(f"select movieId from '{folder}/user_ratings.parquet' where userId is not null and rating is not null").fetchall())
    links, ids = set(), set()
    for r in catalog.reconciled_films(spark, folder).select("imdb_id", "kaggle_id", *catalog.CREDIT_ROLES).collect():
        ids.add((r.imdb_id, r.kaggle_id))
        links |= {(r.imdb_id, p) for role in catalog.CREDIT_ROLES for p in r[role] or [] if p is not None}
    weights = Counter()
    for film, number in ids:
        weights[film] += rated[number]
    want = walk(links, weights)
    got = {r.person: (r.films, r.score) for r in people.credit_network(spark, folder).collect()}
    assert got.keys() == want.keys() and want
    for person, (films, score) in want.items():
        assert got[person][0] == films and got[person][1] == pytest.approx(score, abs=1e-8)
