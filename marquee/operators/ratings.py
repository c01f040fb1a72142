"""Count and cross-tab operators for rating logs.

A cross-tab is computed with one conditional count per rating value in a
single aggregate: one shuffle, partial aggregation before it, and a result
bounded by the number of distinct films.  A hot film only grows the
map-side partial counts, never one task's input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten half-step rating values.
HALF_STEPS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def rating_label(value: float, prefix: str = "rating_") -> str:
    """Column label of a rating value: ``rating_3_5`` for 3.5."""
    return prefix + repr(float(value)).replace(".", "_")


def count_by_keys(df: DataFrame, keys: Sequence[str], counted: str) -> DataFrame:
    """Rows per key combination with non-null keys; ``count`` counts non-null ``counted``."""
    kept = df.dropna(subset=list(keys))
    return kept.groupBy(*keys).agg(F.count(counted).alias("count"))


def pivot_counts(
    df: DataFrame,
    index: str,
    column: str,
    counted: str,
    values: Sequence = HALF_STEPS,
    labels: Sequence[str] | None = None,
    fill: int | None = None,
) -> DataFrame:
    """One row per ``index`` value seen with one of ``values``; one count column per value.

    A cell counts rows with that value and a non-null ``counted``.  Cells for
    values a key never had are null, or ``fill`` when given.  Rows with a
    null index or a value outside ``values`` are ignored.
    """
    labels = list(labels) if labels is not None else [rating_label(v) for v in values]
    kept = df.filter(F.col(index).isNotNull() & F.col(column).isin(list(values)))
    present = F.when(F.col(counted).isNotNull(), F.lit(1)).otherwise(F.lit(0))
    aggs: list[Column] = []
    for v, label in zip(values, labels):
        cell = F.sum(F.when(F.col(column) == F.lit(v), present))
        if fill is not None:
            cell = F.coalesce(cell, F.lit(fill))
        aggs.append(cell.cast("bigint").alias(label))
    return kept.groupBy(index).agg(*aggs)
