"""Property tests: formatted amounts convert back, dedup ignores partitioning, pivots sum to counts.

Each example is one Spark job over a batch of generated rows, so examples stay few.
"""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.functions import money
from marquee.operators import tables
from marquee.operators.ratings import HALF_STEPS, pivot_counts

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def grouped(n: int) -> str:
    return "$" + f"{n:,}"


@SLOW
@given(st.lists(st.integers(min_value=1000, max_value=999_999_999_999), min_size=1, max_size=40),
       st.lists(st.tuples(st.integers(1, 999), st.integers(0, 9), st.sampled_from(["million", "billion", "Millon"])),
                min_size=1, max_size=40))
def test_formatted_amounts_convert_back(spark, whole, scaled):
    texts = [grouped(n) for n in whole] + [f"${a}.{d} {w}" for a, d, w in scaled]
    want = [float(n) for n in whole] + [
        float(f"{a}.{d}") * (1e9 if w == "billion" else 1e6) for a, d, w in scaled
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["v"] for r in df.select("i", money.parse_money(F.col("t")).alias("v")).orderBy("i").collect()]
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 99)), min_size=1, max_size=60),
       st.integers(1, 7))
def test_dedup_is_partition_independent_and_idempotent(spark, rows, parts):
    data = [(pos, key, val) for pos, (key, val) in enumerate(rows)]
    df = spark.createDataFrame(data, "pos long, k string, v int")
    once = tables.dedup_keep_first(df.repartition(parts), ["k"], "pos")
    twice = tables.dedup_keep_first(once.repartition(parts + 1), ["k"], "pos")
    want = {}
    for pos, key, val in data:
        want.setdefault(key, (pos, key, val))
    assert sorted(map(tuple, once.collect()), key=str) == sorted(want.values(), key=str)
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(want.values(), key=str)


@SLOW
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 5)), st.one_of(st.none(), st.integers(1, 4)),
                          st.one_of(st.none(), st.sampled_from(HALF_STEPS + [0.0, 3.25]))), min_size=1, max_size=80))
def test_pivot_cells_sum_to_counted_rows(spark, rows):
    df = spark.createDataFrame(rows, "userId long, movieId long, rating double")
    pivot = pivot_counts(df.repartition(3), "movieId", "rating", "userId")
    labels = [c for c in pivot.columns if c != "movieId"]
    total = sum(sum(v or 0 for v in (r[c] for c in labels)) for r in pivot.collect())
    counted = sum(1 for u, m, r in rows if u is not None and m is not None and r in HALF_STEPS)
    assert total == counted
    films = {m for u, m, r in rows if m is not None and r in HALF_STEPS}
    assert pivot.count() == len(films)
