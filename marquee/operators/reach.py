"""Distinct counts over any span of days, from one small summary per day.

A summary is a HyperLogLog sketch.  The union of two sketches counts what they
share once, so spans may overlap: a span of 30 days is the union of two spans of
16 days, and a span of 16 days is the union of two of 8.  Any span thus takes a
few steps, each over one row per day, and never reads the counted rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Size of a sketch as a power of two; the standard error is about 0.6 percent.
SKETCH_BITS = 15


def daily_summaries(rows: DataFrame, day: str, counted: str) -> DataFrame:
    """A ``sketch`` of the distinct values of ``counted`` per ``day``."""
    return rows.groupBy(day).agg(F.hll_sketch_agg(counted, SKETCH_BITS).alias("sketch"))


def _with_later(spans: DataFrame, day: str, shift: int) -> DataFrame:
    """Unite the span that ends on each day with the one that ends ``shift`` days before."""
    ends = F.explode(F.array(F.col(day), F.date_add(day, shift))).alias(day)
    return spans.select(ends, "sketch").groupBy(day).agg(F.hll_union_agg("sketch").alias("sketch"))


def distinct_within(summaries: DataFrame, day: str, days: int) -> DataFrame:
    """Estimated ``distinct`` values within the ``days`` days up to each day that has a summary."""
    spans, length = summaries.select(day, "sketch"), 1
    while 2 * length <= days:
        spans, length = _with_later(spans, day, length), 2 * length
    if length < days:
        spans = _with_later(spans, day, days - length)
    counts = spans.select(day, F.hll_sketch_estimate("sketch").cast("double").alias("distinct"))
    return counts.join(summaries.select(day), day, "left_semi")
