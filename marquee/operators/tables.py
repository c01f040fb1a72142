"""Generic table operators: keep-first dedup, sparse-column pruning, zero and
null filling, ordered slices and reproducible samples.

Every operator is a plain ``DataFrame -> DataFrame`` function meant for
``DataFrame.transform``.  None moves a whole group or table through one task:
the dedup is an aggregate with a map-side partial step, and slices and
samples number only their key columns.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import workspace


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(quote(name))


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the row with the smallest ``order``; null keys form one group.

    ``order`` must be unique for the result to be deterministic.  The
    aggregate runs partially before the shuffle, so a hot key (or the null
    key) is reduced to one row per input partition before it moves.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[col(c) for c in others])
    first = df.groupBy(*[col(k) for k in keys]).agg(F.min_by(packed, col(order)).alias("__first"))
    return first.select(*[col(k) for k in keys], "__first.*").select(*[col(c) for c in df.columns])


def null_counts(df: DataFrame, null_when: dict[str, Column] | None = None) -> DataFrame:
    """One-row frame: ``rows`` and, per column, its null count, in a single pass.

    ``null_when`` overrides the null test for some columns (for example a
    variant column where a JSON null should count as null).
    """
    null_when = null_when or {}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        cond = null_when.get(c, col(c).isNull())
        aggs.append(F.count_if(cond).alias(c))
    return df.agg(*aggs)


def sparse_columns(df: DataFrame, max_null_share: float = 0.9) -> list[str]:
    """Columns whose null count is not strictly below ``max_null_share`` of the rows."""
    row = null_counts(df).collect()[0]
    rows = row["__rows"]
    return [c for c in df.columns if not row[c] < rows * max_null_share]


def prune_sparse_columns(df: DataFrame, max_null_share: float = 0.9, protect: Sequence[str] = ()) -> DataFrame:
    """Drop columns that are at least ``max_null_share`` null, except ``protect``ed ones.

    Needs one aggregate pass; persist ``df`` first if it is expensive.
    """
    drop = [c for c in sparse_columns(df, max_null_share) if c not in protect]
    return df.select(*[col(c) for c in df.columns if c not in drop])


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` has a value."""
    return df.filter(col(column).isNotNull())


def filter_missing(df: DataFrame, column: str, include_empty: bool = False) -> DataFrame:
    """Rows where ``column`` is null, or optionally the empty string."""
    c = F.nullif(col(column), F.lit("")) if include_empty else col(column)
    return df.filter(c.isNull())


def filter_out_of_domain(df: DataFrame, column: str, allowed: Sequence) -> DataFrame:
    """Rows whose value is not one of ``allowed``; null counts as outside."""
    return df.filter(~F.coalesce(col(column).isin(list(allowed)), F.lit(False)))


def filter_flag(df: DataFrame, column: str, value, drop: bool = True) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly, optionally without that column."""
    kept = df.filter(col(column) == F.lit(value))
    return kept.drop(column) if drop else kept


def filter_below(df: DataFrame, column: str, bound) -> DataFrame:
    """Rows strictly below ``bound``; nulls are left out."""
    return df.filter(col(column) < F.lit(bound))


def zero_filled_from(primary: Column, fallback: Column) -> Column:
    """``fallback`` where ``primary`` equals 0; a null ``primary`` stays null."""
    return F.when(primary == 0, fallback).otherwise(primary)


def fill_zero_from(df: DataFrame, primary: str, fallback: str) -> DataFrame:
    """Take ``fallback`` where ``primary`` is 0, then drop ``fallback``."""
    return df.withColumn(primary, zero_filled_from(col(primary), col(fallback))).drop(fallback)


def fill_nulls(df: DataFrame, value, cols: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with ``value`` in ``cols`` (all columns by default), in one projection."""
    cols = list(df.columns if cols is None else cols)
    return df.select(
        *[(F.coalesce(col(c), F.lit(value)).alias(c) if c in cols else col(c)) for c in df.columns]
    )


def prefix_columns(df: DataFrame, prefix: str, exclude: Sequence[str] = ()) -> DataFrame:
    return df.toDF(*[c if c in exclude else prefix + c for c in df.columns])


def slice_rows(df: DataFrame, order: str, start: int = 0, n: int = 5) -> DataFrame:
    """Rows at 0-based positions ``start .. start+n-1`` in ``order``; a negative start counts from the end.

    Only the order column is numbered (:func:`row_positions`); the rows of the
    slice are then looked up by it.  ``order`` must be unique.
    """
    positions = row_positions(df, [order], "__position")
    first = F.lit(start) if start >= 0 else positions.select(F.count(F.lit(1))).scalar() + F.lit(start)
    kept = positions.filter((F.col("__position") >= first) & (F.col("__position") < first + F.lit(n)))
    return df.join(kept, order).orderBy("__position").select(*[col(c) for c in df.columns])


def sample_rows(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, each equally likely, the same for one seed and input.

    Every row gets a seeded hash of its file and row position in the scan
    (``_metadata``), independent of how the scan is split, and the ``n``
    smallest hashes win.  Only hashes and places are numbered; the rows are then
    looked up by place.  ``df`` must be a direct file scan so that ``_metadata``
    is available.
    """
    place = {"__file": F.col("_metadata.file_path"), "__row": F.col("_metadata.row_index")}
    placed = df.withColumns(place)
    keyed = placed.select(F.xxhash64(F.lit(seed), "__file", "__row").alias("__key"), "__file", "__row")
    kept = row_positions(keyed, ["__key", "__file", "__row"], "__position").filter(F.col("__position") < n)
    return placed.join(kept, ["__file", "__row"]).orderBy("__position").select(*[col(c) for c in df.columns])


def row_positions(df: DataFrame, order: Sequence[str], into: str = "position") -> DataFrame:
    """The ``order`` columns of every row with its 0-based position, without a single-task window.

    The columns are sorted once and checkpointed in the session's shared
    folder.  Counts per partition and places within partitions both come from
    that copy, so they always agree.  ``order`` must be unique.
    """
    workspace(df.sparkSession)
    ranked = df.select(*[col(c) for c in order]).orderBy(*[col(c) for c in order])
    ranked = ranked.withColumn("__id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("__id", 33)
    # One row per partition of the sorted copy, so the counts are few.
    counts = sorted(ranked.groupBy(part).agg(F.count(F.lit(1))).collect())
    before = itertools.accumulate((n for _, n in counts), initial=0)
    offsets = df.sparkSession.createDataFrame([(p, b) for (p, _), b in zip(counts, before)], "__part bigint, __before bigint")
    within = F.col("__id") - F.shiftleft(F.col("__part"), 33)
    joined = ranked.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    return joined.select(*[col(c) for c in order], (F.col("__before") + within).alias(into))
