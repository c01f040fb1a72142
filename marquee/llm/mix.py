"""Mix sources to target weights by balanced sampling (the cube method).

A source with a target of 1.3 times its words gives each document once and some
of them twice.  Which ones is a sampling problem: every document starts with the
same chance, 0.3, and the chances move along directions that change neither the
expected number of documents nor the expected number of words of the source,
until one after the other reaches 0 or 1.  A few undecided documents remain;
they meet those of other buckets and go on, until one small bucket per source is
left and lands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.llm.tables import saved

BUCKET = 5_000


def _step(chance: list[float], move: list[float], draw: float) -> list[float]:
    """Go along ``move`` or against it until a chance reaches 0 or 1; both ways keep the expectation."""
    ahead = min((1 - p) / m if m > 0 else -p / m for p, m in zip(chance, move) if m)
    back = min(p / m if m > 0 else (p - 1) / m for p, m in zip(chance, move) if m)
    way = ahead if draw * (ahead + back) < back else -back
    moved = [p + way * m for p, m in zip(chance, move)]
    return [0.0 if p < 1e-9 else 1.0 if p > 1 - 1e-9 else p for p in moved]


def balance(chances: np.ndarray, sizes: np.ndarray, draws: np.ndarray, land: bool) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and the sum of chance times size stay.

    At most two stay between 0 and 1; ``land`` settles these too, keeping first
    the expected words alone and then neither.
    """
    chances, open_ = chances.copy(), []
    for i in np.flatnonzero((chances > 0) & (chances < 1)).tolist():
        open_.append(i)
        if len(open_) == 3:
            a, b, c = (float(sizes[j]) for j in open_)
            move = [c - b, a - c, b - a] if a != b or b != c else [1.0, -1.0, 0.0]
            chances[open_] = _step(chances[open_].tolist(), move, draws[i])
            open_ = [j for j in open_ if 0 < chances[j] < 1]
    while land and open_:
        move = [float(sizes[open_[1]]), -float(sizes[open_[0]])] if len(open_) == 2 else [1.0]
        move = move if any(move) else [1.0, -1.0]
        chances[open_] = _step(chances[open_].tolist(), move, draws[open_[0]])
        open_ = [j for j in open_ if 0 < chances[j] < 1]
    return chances


def _balance(land: bool):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("draw", "ascending")])  # small ones are decided last
        draws = np.random.default_rng(table.num_rows).random(table.num_rows)
        chances = balance(table["chance"].to_numpy(), table["size"].to_numpy(), draws, land)
        return table.set_column(table.column_names.index("chance"), "chance", pa.array(chances))

    return run


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in W.pieces(batch.column("text")):
            part = batch.slice(low, high - low)
            yield pa.record_batch([*(part.column(c) for c in ("row_id", "row_key", "source")), pa.array(W.split(part.column("text")).counts)], ["row_id", "row_key", "source", "size"])


def targets(sources: DataFrame, share: float, weights: list[float], most: float) -> DataFrame:
    """Add ``target`` to sources with their ``source_size``.

    Sources in code point order, null last, take the ``weights`` in turn and share
    ``share`` times all words by them.  None gets over ``most`` times its own
    words; what it leaves goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1  # one row per source
    sources = saved(sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")).cast("double")), "sources")
    limit, rate, before = F.col("source_size") * float(most), 0.0, -1.0
    total = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    while rate > before:
        full = F.col("weight") * rate >= limit
        fixed, free = sources.agg(F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        before, rate = rate, (total - (fixed or 0)) / free if free else rate
    return sources.withColumn("target", F.least(F.col("weight") * rate, limit)).drop("weight")


def mix_sources(docs: DataFrame, share: float = 1.5, weights: list[float] = (3, 1, 2), most: float = 2.0, id_column: str = "doc_id") -> DataFrame:
    """How often the mix takes each document: id, ``row_key``, ``source``, ``size`` in words, ``source_size``, ``target``, ``copies``.

    Each source comes within about one small document of its target, and no
    document is taken more than ``most`` times, rounded up.  The choice depends on
    the rows alone, so reruns agree.  Null texts have no words, a null source is a
    source of its own, and repeated rows are drawn each.
    """
    rows = docs.select(F.col(id_column).alias("row_id"), F.xxhash64(id_column, "text").alias("row_key"), F.col("source").cast("string"), "text")
    kind = dict(rows.dtypes)["row_id"]
    sizes = saved(rows.mapInArrow(_sizes, f"row_id {kind}, row_key long, source string, size long"), "sizes")
    sources = saved(targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("members")), share, list(weights), most), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    left = sizes.join(sources.withColumnRenamed("source", "other"), F.col("source").eqNullSafe(F.col("other"))).drop("other")
    left = left.withColumn("base", F.floor(rate)).withColumn("chance", rate - F.floor(rate)).withColumn("draw", F.xxhash64("row_key", F.lit(1)))
    most_left, done, land = sources.agg(F.max("members")).first()[0] or 0, [], False
    while not land:
        land = most_left <= BUCKET
        buckets = 1 if land else -(-most_left // BUCKET)
        bucket = F.pmod(F.xxhash64("draw", F.lit(len(done))), F.least(F.lit(buckets), F.ceil(F.col("members") / BUCKET))).cast("int")
        moved = saved(left.groupBy("source", bucket.alias("bucket")).applyInArrow(_balance(land), left.schema), "mixed")
        undecided = (F.col("chance") > 0) & (F.col("chance") < 1)
        done.append(moved.where(~undecided))
        left, most_left = moved.where(undecided), 2 * buckets
    result = done[0]
    for more in done[1:]:
        result = result.union(more)
    copies = (F.col("base") + F.col("chance")).cast("long")
    return result.select(F.col("row_id").alias(id_column), "row_key", "source", "size", "source_size", "target", copies.alias("copies"))
