"""Traits that films have in common against plain Python."""

import ast
import math
import random
from collections import defaultdict

import pytest

from marquee.operators.common_sets import common_sets
from marquee.plans import catalog, people


def patterns(held, least, smallest=2):
    """Every set of items shared by a group of owners, found by splitting groups of owners."""
    items, owners = defaultdict(set), defaultdict(set)
    for owner, item in held:
        items[owner].add(item)
        owners[item].add(owner)
    found, open_ = set(), [frozenset(o) for o in owners.values()]
    while open_:
        group = open_.pop()
        if len(group) >= least and group not in found:
            found.add(group)
            open_ += {group & owners[item] for owner in group for item in items[owner]}
    sets = {tuple(sorted(set.intersection(*(items[o] for o in group)))): len(group) for group in found}
    return {s: n for s, n in sets.items() if len(s) >= smallest}


def found(df):
    rows = df.collect()
    out = {tuple(r["items"]): r["owners"] for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("least", [1, 2, 4])
def test_random_sets(spark, least):
    rng = random.Random(least)
    held = {(o, rng.choice("abcdefgÄ😀") * rng.randrange(1, 3)) for o in range(25) for _ in range(rng.randrange(7))}
    df = spark.createDataFrame(sorted(held), "owner long, item string")
    assert found(common_sets(df, least)) == patterns(held, least)
    assert found(common_sets(df, least, 1)) == patterns(held, least, 1)


def test_equal_owners_give_one_set(spark):
    held = [(o, f"{i:02}") for o in range(6) for i in range(30)]  # 2**30 subsets
    assert found(common_sets(spark.createDataFrame(held, "owner long, item string"), 5)) == {tuple(f"{i:02}" for i in range(30)): 6}


def test_nothing_in_common(spark):
    assert common_sets(spark.createDataFrame([], "owner long, item string"), 1).count() == 0
    assert common_sets(spark.createDataFrame([(1, "a"), (2, "b")], "owner long, item string"), 2, 1).count() == 0


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_credit_patterns(spark, scale, request):
    folder = request.getfixturevalue(scale)
    held, ids = set(), set()
    for r in catalog.reconciled_films(spark, folder).select("imdb_id", "genres", "production_countries", "director", "starring").collect():
        ids.add(r.imdb_id)
        for kind, text in (("genre", r.genres), ("country", r.production_countries)):
            held |= {(r.imdb_id, f"{kind}: {e['name']}") for e in ast.literal_eval(text or "[]") if e.get("name") is not None}
        for role in ("director", "starring"):
            held |= {(r.imdb_id, f"{role}: {name}") for name in r[role] or [] if name is not None}
    single = defaultdict(int)
    for _, trait in held:
        single[trait] += 1
    want = patterns(held, 5)
    rows = people.credit_patterns(spark, folder).collect()
    assert want and {tuple(r.traits): r.films for r in rows} == want and len(rows) == len(want)
    for r in rows:
        assert r.lift == pytest.approx(r.films / len(ids) / math.prod(single[t] / len(ids) for t in r.traits))
