"""Hot keys: one film with a third of all ratings, a third of records without an id.

Results must stay exact, and each plan must aggregate partially before its
shuffle, so a hot key is collapsed on the map side instead of landing whole
on one task.
"""

import re

from pyspark.sql import functions as F

from marquee.operators import tables
from marquee.operators.ratings import pivot_counts


def partial_before_exchange(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = "\n".join(lines[i + 1: i + 4])
            if re.search(r"(Hash|Sort|ObjectHash)Aggregate\(keys=.*partial_|functions=\[partial_", below):
                return True
    return False


def test_hot_film_pivot(spark):
    n = 30_000
    ratings = spark.range(n).select(
        F.col("id").alias("userId"),
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 997 + 2).cast("long").alias("movieId"),
        ((F.col("id") % 10 + 1) / 2).cast("double").alias("rating"),
    ).repartition(8)
    pivot = pivot_counts(ratings, "movieId", "rating", "userId")
    hot = pivot.filter("movieId = 1").first()
    assert sum(hot[c] or 0 for c in pivot.columns if c != "movieId") == n // 3
    assert pivot.agg(*[F.sum(c) for c in pivot.columns if c != "movieId"]).first() is not None
    assert partial_before_exchange(pivot)


def test_hot_null_id_keep_first(spark):
    n = 30_000
    df = spark.range(n).select(
        F.col("id").alias("pos"),
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise((F.col("id") % 5000).cast("string")).alias("k"),
        F.lit("x").alias("v"),
    ).repartition(8)
    kept = tables.dedup_keep_first(df, ["k"], "pos")
    rows = {r["k"]: r["pos"] for r in kept.collect()}
    assert rows[None] == 0 and len(rows) == 5001
    assert partial_before_exchange(kept)
