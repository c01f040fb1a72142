"""Operators that pair and compare two sources of the same entities.

Joins are written as plain equi-joins so that the planner and AQE pick
broadcast or sort-merge from measured sizes and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.tables import col


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    suffixes: tuple[str, str] = ("_left", "_right"),
    match_nulls: bool = False,
) -> DataFrame:
    """Inner equi-join on ``on``; other clashing names get the suffixes.

    Repeated right keys multiply rows.  Null keys never match unless
    ``match_nulls`` is set, which pairs them null-safely.
    """
    clash = (set(left.columns) & set(right.columns)) - {on}
    lsel = [col(c).alias(c + suffixes[0]) if c in clash else col(c) for c in left.columns]
    rsel = [col(c).alias(c + suffixes[1]) if c in clash else col(c) for c in right.columns if c != on]
    l = left.select(*lsel)
    r = right.select(*rsel, col(on).alias("__key"))
    cond = l[on].eqNullSafe(r["__key"]) if match_nulls else l[on] == r["__key"]
    return l.join(r, cond, "inner").drop("__key")


def join_left_lookup(left: DataFrame, right: DataFrame, left_on: str, right_on: str) -> DataFrame:
    """Left equi-join; the right key is not output."""
    r = right.withColumnRenamed(right_on, "__rkey")
    return left.join(r, left[left_on] == r["__rkey"], "left").drop("__rkey")


def differs(a: Column, b: Column) -> Column:
    """True when two values differ; a null on either or both sides differs."""
    return F.coalesce(a != b, F.lit(True))


def filter_disagreeing(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.filter(differs(col(a), col(b)))


def date_conflict(a: Column, after: str, b: Column, before: str) -> Column:
    """``a`` strictly after ``after`` and ``b`` strictly before ``before``; null when a date is null."""
    return (a > F.lit(after).cast("date")) & (b < F.lit(before).cast("date"))


def find_date_conflicts(df: DataFrame, a: str, after: str, b: str, before: str) -> DataFrame:
    return df.filter(date_conflict(col(a), after, col(b), before))


def drop_date_conflicts(df: DataFrame, a: str, after: str, b: str, before: str) -> DataFrame:
    """Remove conflicting rows; rows with a null date stay."""
    return df.filter(~F.coalesce(date_conflict(col(a), after, col(b), before), F.lit(False)))


def key_overlap(left_keys: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Distinct keys per side, shared and one-sided, from one partial aggregate.

    Both key sets are tagged and unioned, so the only shuffle is one
    aggregate by key; no join is needed.
    """
    tagged = left_keys.select(col(key).alias("k"), F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right_keys.select(col(key).alias("k"), F.lit(0).alias("l"), F.lit(1).alias("r"))
    ).filter(F.col("k").isNotNull())
    per_key = tagged.groupBy("k").agg(F.max("l").alias("l"), F.max("r").alias("r"))
    return per_key.agg(
        F.coalesce(F.sum("l"), F.lit(0)).cast("bigint").alias("left_keys"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("bigint").alias("right_keys"),
        F.count_if((F.col("l") == 1) & (F.col("r") == 1)).alias("shared_keys"),
        F.count_if((F.col("l") == 1) & (F.col("r") == 0)).alias("left_only"),
        F.count_if((F.col("l") == 0) & (F.col("r") == 1)).alias("right_only"),
    )


def compare_class(a: Column, b: Column, a_name: str = "left", b_name: str = "right") -> Column:
    """Class of two numbers with nulls as 0: both_zero, <a>_only, <b>_only, equal, <a>_higher, <b>_higher.

    ``<a>_only`` means ``b`` is 0 and ``a`` is not.
    """
    x, y = F.coalesce(a.cast("double"), F.lit(0.0)), F.coalesce(b.cast("double"), F.lit(0.0))
    return (
        F.when((x == 0) & (y == 0), "both_zero")
        .when(y == 0, f"{a_name}_only")
        .when(x == 0, f"{b_name}_only")
        .when(x == y, "equal")
        .when(x > y, f"{a_name}_higher")
        .otherwise(f"{b_name}_higher")
    )
