"""The moment at which the level of a series changed most."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.workspace import written_once

_BLOCK_SECONDS = 86400
#: A key with more than this share of all values is spread over tasks; at any data size there are fewer than a thousand.
_LARGE_SHARE = 0.001
#: Strengths that differ by less than this share of the highest count as equal.
_EQUAL = 1e-9


def large_keys(values: DataFrame, key: str) -> list:
    """The keys that hold more than a thousandth of all values each."""
    counts = written_once(values.groupBy(key).agg(F.count(F.lit(1)).alias("n")), "value_counts")
    total = counts.agg(F.sum("n").alias("n")).first()["n"] or 0
    return [row[key] for row in counts.filter(F.col("n") > total * _LARGE_SHARE).collect()]


def splits(values: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Every moment of each ``key``, and the number and sum of the values before it and from it on.

    All values of a key are read in order by one task, so they are shuffled only once.
    """
    ordered = Window.partitionBy(key).orderBy(at)
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = values.select(
        key, F.col(at).alias("shifted_at"), F.lag(at).over(ordered).alias("previous"),
        F.count(F.lit(1)).over(before).alias("n_before"), F.coalesce(F.sum(value).over(before), F.lit(0)).alias("total_before"),
        F.count(F.lit(1)).over(whole).alias("n_all"), F.sum(value).over(whole).alias("total_all"),
    )
    # Of the values of one moment, the first has just the earlier moments before it.
    moments = rows.filter(F.col("shifted_at").isNotNull() & ~F.col("shifted_at").eqNullSafe(F.col("previous")))
    return moments.select(
        key, "shifted_at", "n_before", (F.col("n_all") - F.col("n_before")).alias("n_after"),
        "total_before", (F.col("total_all") - F.col("total_before")).alias("total_after"),
    )


def spread_splits(values: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """The same as :func:`splits`, with the day (``block``) of each moment, for keys with very many values.

    Sums run over the moments of one day; those of the days before are added from
    one row per key and day.  So each key is spread over many tasks.
    """
    moments = values.groupBy(key, F.floor(F.col(at) / _BLOCK_SECONDS).alias("block"), F.col(at).alias("shifted_at"))
    moments = moments.agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    days = values.groupBy(key, F.floor(F.col(at) / _BLOCK_SECONDS).alias("block")).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    earlier = Window.partitionBy(key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(key)
    days = days.select(
        key, "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_earlier") for c in ("n", "total")],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in ("n", "total")],
    )
    same_day = Window.partitionBy(key, "block").orderBy("shifted_at").rowsBetween(Window.unboundedPreceding, -1)
    inside = {c: F.coalesce(F.sum(c).over(same_day), F.lit(0)) for c in ("n", "total")}
    moments = moments.select(key, "block", "shifted_at", *[inside[c].alias(f"{c}_inside") for c in inside])
    before = {c: F.col(f"{c}_earlier") + F.col(f"{c}_inside") for c in inside}
    return moments.join(days, [key, "block"]).select(
        key, "block", "shifted_at", before["n"].alias("n_before"), (F.col("n_all") - before["n"]).alias("n_after"),
        before["total"].alias("total_before"), (F.col("total_all") - before["total"]).alias("total_after"),
    )


def strongest(found: DataFrame, key: str, least: int, *parts: list[str]) -> DataFrame:
    """The strongest of the splits ``found`` of each ``key``, compared within each of the ``parts`` in turn."""
    n, m = F.col("n_before").cast("double"), F.col("n_after").cast("double")
    apart = F.col("total_before") * m - F.col("total_after") * n  # zero exactly when both means are equal
    found = found.filter((F.col("n_before") >= least) & (F.col("n_after") >= least))
    found = found.withColumn("strength", F.try_divide(apart * apart, n * m * (n + m))).filter(F.col("strength") > 0)
    for part in parts:
        highest = F.max("strength").over(Window.partitionBy(*part))
        found = found.withColumn("highest", highest).filter(F.col("strength") >= F.col("highest") * (1 - _EQUAL))
    details = F.struct(*[c for c in found.columns if c not in (key, "block", "highest")])
    return found.groupBy(key).agg(F.min_by(details, "shifted_at").alias("best")).select(key, "best.*")


def strongest_shifts(values: DataFrame, key: str, at: str, value: str, least: int = 20) -> DataFrame:
    """The split of each ``key`` that parts its values into the two most different levels.

    ``strength`` is the part of the squared deviations from the mean that the split
    explains.  Each side has ``least`` values or more, and values of one moment stay
    together.  Among equally strong splits the earliest counts.  Keys without a split,
    or whose level never changes, are left out.  ``values`` must hold no nulls.
    """
    values = values.filter(F.col(key).isNotNull())
    large = F.col(key).isin(large_keys(values, key))
    usual = strongest(splits(values.filter(~large), key, at, value), key, least, [key])
    # Only the strongest moments of each day are compared over all days, so no task reads every moment of a large key.
    spread = strongest(spread_splits(values.filter(large), key, at, value), key, least, [key, "block"], [key])
    return usual.unionByName(spread)
