"""Profiling operators: null profiles, value frequencies, constant columns,
pattern coverage, histograms and summary statistics.

Each profile is one aggregate pass over its input (plus, for histograms, a
pass over a per-value pre-aggregate) and returns a small DataFrame; nothing
is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.tables import col


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """``table_name, column_name, data_type, null_count, non_null_count`` per column, one pass."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        aggs.append(F.count(col(c)).alias(f"nn__{c}"))
    one = df.agg(*aggs)
    types = dict(df.dtypes)
    entries = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            F.lit(types[c].lower()).alias("data_type"),
            (F.col("__rows") - F.col(f"`nn__{c}`")).alias("null_count"),
            F.col(f"`nn__{c}`").alias("non_null_count"),
        )
        for c in df.columns
    ]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def value_counts(df: DataFrame, cols: Sequence[str], keep_null: bool = True, as_text: bool = True) -> DataFrame:
    """Frequencies of each column's values: ``column_name, value, rows``, from one scan.

    The columns are unpivoted into (name, value) pairs and counted in a
    single aggregate.  Lists count as one ordered value (compared as JSON
    text when ``as_text``).
    """
    def text(c: str) -> Column:
        dtype = dict(df.dtypes)[c]
        if not as_text or dtype == "string":
            return col(c)
        return F.to_json(col(c)) if dtype.startswith(("array", "map", "struct")) else col(c).cast("string")

    texts = df.select(*[text(c).alias(c) for c in cols])
    pairs = texts.unpivot([], [col(c) for c in cols], "column_name", "value")
    if not keep_null:
        pairs = pairs.filter(F.col("value").isNotNull())
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def constant_columns(df: DataFrame) -> DataFrame:
    """Names of columns with exactly one value over a non-empty frame; null counts as a value.

    One aggregate computes, per column, the non-null count and the extremes;
    a column is constant when it is all null, or has no null and equal
    extremes.  Arrays compare element by element in order.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        v = col(c)
        dtype = dict(df.dtypes)[c]
        if dtype.startswith(("map", "variant")):
            v = F.to_json(v)
        aggs += [F.count(v).alias(f"nn__{c}"), F.min(v).alias(f"lo__{c}"), F.max(v).alias(f"hi__{c}")]
    one = df.agg(*aggs)
    entries = []
    for c in df.columns:
        rows, nn = F.col("__rows"), F.col(f"`nn__{c}`")
        same = F.col(f"`lo__{c}`") == F.col(f"`hi__{c}`")
        constant = (rows > 0) & ((nn == 0) | ((nn == rows) & F.coalesce(same, F.lit(False))))
        entries.append(F.struct(F.lit(c).alias("column_name"), constant.alias("constant")))
    flags = one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    return flags.filter("constant").select("column_name")


def pattern_coverage(df: DataFrame, text: str, patterns: Mapping[str, Column]) -> DataFrame:
    """Count non-null texts and those matching each named predicate, in one pass."""
    t = col(text)
    aggs = [F.count(t).alias("total")]
    for name, pred in patterns.items():
        aggs.append(F.count_if(t.isNotNull() & F.coalesce(pred, F.lit(False))).alias(name))
    return df.agg(*aggs)


def histogram(df: DataFrame, value: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between min and max: ``bin, lower, upper, rows`` for every bin.

    Bin ``b`` covers ``[lo + (b-1)*w, lo + b*w)`` and the last bin also holds
    the maximum; when min equals max, bin 1 holds every value.  Values are
    first counted per distinct value (one partial aggregate), so the
    binning runs over a table bounded by the number of distinct values.
    """
    spark = df.sparkSession
    per_value = df.filter(col(value).isNotNull()).groupBy(col(value).alias("v")).agg(F.count(F.lit(1)).alias("n"))
    bounds = per_value.select(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = bounds["lo"], bounds["hi"]
    width = (hi - lo) / F.lit(bins)
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).select(
        "bin",
        (lo + (F.col("bin") - 1) * width).alias("lower"),
        (lo + F.col("bin") * width).alias("upper"),
    )
    idx = F.lit(1)
    for b in range(1, bins):
        idx = idx + F.when(F.col("v") >= lo + F.lit(b) * width, 1).otherwise(0)
    assigned = per_value.select(F.when(width == 0, F.lit(1)).otherwise(idx).cast("int").alias("bin"), "n")
    counted = assigned.groupBy("bin").agg(F.sum("n").alias("rows"))
    return (
        grid.join(counted, "bin", "left")
        .select("bin", "lower", "upper", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"))
        .orderBy("bin")
    )


def summary_stats(df: DataFrame, value: str) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact interpolated quartiles of non-null values.

    Spark's exact ``percentile`` keeps a value-to-frequency map per group,
    which stays small for low-cardinality measures such as ratings.
    """
    v = col(value)
    q = F.percentile(v, [0.25, 0.5, 0.75])
    return df.agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("stddev"),
        F.min(v).alias("min"),
        q.alias("__q"),
        F.max(v).alias("max"),
    ).select(
        "count", "mean", "stddev", "min",
        F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"), "max",
    )


def approx_quartiles(df: DataFrame, value: str, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles (rank error about ``1/accuracy``)."""
    v = col(value)
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return df.agg(F.count(v).alias("count"), q.alias("__q")).select(
        "count",
        F.col("__q")[0].cast("double").alias("q1"),
        F.col("__q")[1].cast("double").alias("median"),
        F.col("__q")[2].cast("double").alias("q3"),
    )


def joint_counts(df: DataFrame, a: Column, b: Column, a_name: str, b_name: str, counted: str = "pairs") -> DataFrame:
    """Rows per distinct ``(a, b)``, nulls kept as their own value."""
    return df.groupBy(a.alias(a_name), b.alias(b_name)).agg(F.count(F.lit(1)).alias(counted))
