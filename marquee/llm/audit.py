"""Audit how quality filters overlap before their order is fixed.

Every order of some filters removes the same documents, but each filter gets
the credit for those that no earlier one removed.  The audit shows for each
order and step what a filter removes, what it would have removed had it come
first, what only it finds, and what good or harmful documents it costs.

The counts that filters test come from one pass of a transducer over the UTF-8
bytes.  Its tables give, for the state before a byte (between words or inside
one) and the byte, what the byte counts for.  The next state depends on the
byte alone, so numpy sends a whole batch through the tables at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm import words as W
from marquee.llm.words import _buffers

COUNTS = ["n_words", "n_distinct_words", "n_capitals", "n_symbols", "n_chars"]

_OPENS, _CLOSES, _CAPITAL, _SYMBOL, _POINT = 1, 2, 4, 8, 16


def tables(symbols: str) -> tuple[np.ndarray, np.ndarray]:
    """The state after each byte (1: inside a word), and the events of each byte in either state."""
    after = np.ones(256, np.uint8)
    after[list(W.SPACE_BYTES)] = 0
    events = np.zeros((2, 256), np.uint8)
    events[0, after == 1] |= _OPENS
    events[1, after == 0] |= _CLOSES
    events[:, ord("A") : ord("Z") + 1] |= _CAPITAL
    events[:, list(symbols.encode("ascii"))] |= _SYMBOL
    events[:, (np.arange(256) & 0xC0) != 0x80] |= _POINT
    return after, events


def count_texts(data: np.ndarray, starts: np.ndarray, after: np.ndarray, events: np.ndarray) -> list[np.ndarray]:
    """The counts of each text, in the order of ``COUNTS``; text ``t`` has the bytes ``starts[t]:starts[t + 1]``."""
    before = np.append(np.uint8(0), after[data])
    before[starts] = 0
    seen = events[before[:-1], data]

    def places(event: int) -> np.ndarray:
        return np.flatnonzero(seen & event)

    def per_text(found: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(found, starts))

    begin, limits = places(_OPENS), np.append(places(_CLOSES), len(data))
    first = np.searchsorted(begin, starts)
    end = np.minimum(limits[np.searchsorted(limits, begin)], np.repeat(starts[1:], np.diff(first)))
    raw, begin_, end_ = data.tobytes(), begin.tolist(), end.tolist()
    # A set is a hash table that compares the bytes of words with equal hashes, so different words never merge.
    distinct = [len({raw[i:j] for i, j in zip(begin_[a:b], end_[a:b])}) for a, b in zip(first.tolist(), first[1:].tolist())]
    return [np.diff(first), np.array(distinct, np.int64), per_text(places(_CAPITAL)), per_text(places(_SYMBOL)), per_text(places(_POINT))]


def _measure(symbols: str):
    after, events = tables(symbols)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.pieces(batch.column("text")):
                part = batch.slice(low, high - low)
                counts = count_texts(*_buffers(part.column("text")), after, events)
                yield pa.record_batch([part.column("row"), *map(pa.array, counts)], ["row", *COUNTS])

    return run


def measure(docs: DataFrame, *columns: str | Column, symbols: str = "#$%&*|") -> DataFrame:
    """The given columns of each document as struct ``row``, and the counts of its text; a null text counts as empty."""
    rows = docs.select(F.struct(*columns).alias("row"), "text")
    return rows.mapInArrow(_measure(symbols), StructType([rows.schema["row"], *(StructField(c, LongType()) for c in COUNTS)]))


def failures(docs: DataFrame, labels: DataFrame, conditions: dict[str, Column], repeated: str, outcomes: dict[str, Column], part: str = "lang", id_column: str = "doc_id") -> DataFrame:
    """Count documents by the filters that they fail: columns ``part``, ``failed`` (filter names), the outcomes, ``n``.

    ``conditions`` names filters and says, over ``COUNTS``, when a document
    fails them.  The filter ``repeated`` fails a document whose text a smaller
    id has too.  ``outcomes`` names conditions on the columns of ``labels``;
    unlabelled documents meet none, and of several labels of an id any counts.
    A null part counts as an empty one.  Rows without an id have no label,
    are no repetition and make none.  Other columns are ignored.

    Equal texts are counted per part and outcome before they meet, so that one
    text may fill any share of the table.
    """
    row = [F.col(id_column).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")]
    failed = F.array_compact(F.array(*(F.when(c, F.lit(name)) for name, c in conditions.items())))
    counted = measure(docs, *row).select("row.*", failed.alias("failed")).groupBy("id", "part", "digest", "failed").agg(F.count("*").alias("n"))
    # Rows without an id have no label; the second key only spreads them over the tasks.
    counted = counted.withColumn("spread", F.when(F.col("id").isNull(), F.xxhash64("digest")).otherwise(0))
    known = labels.groupBy(F.col(id_column).alias("id")).agg(*(F.max(c).alias(name) for name, c in outcomes.items())).withColumn("spread", F.lit(0).cast("long"))
    judged = counted.join(known, ["id", "spread"], "left").fillna(False, list(outcomes))
    holder = F.when(F.col("id").isNotNull(), F.struct("id", "n"))
    keys = ["part", "failed", *outcomes]
    texts = judged.groupBy("digest", *keys).agg(F.sum("n").alias("n"), F.sum(F.when(F.col("id").isNull(), F.col("n")).otherwise(0)).alias("nameless"), F.min(holder).alias("first"))
    first_id = texts.groupBy("digest").agg(F.min("first.id").alias("first_id"), F.sum("n").alias("copies")).where("copies > 1")
    texts = texts.join(first_id, "digest", "left")
    original = F.col("nameless") + F.when(F.col("first.id") == F.col("first_id"), F.col("first.n")).otherwise(0)
    original = F.when(F.col("copies").isNull(), F.col("n")).otherwise(original)
    both = F.array(
        F.struct("failed", original.alias("n")),
        F.struct(F.array_append("failed", F.lit(repeated)).alias("failed"), (F.col("n") - original).alias("n")),
    )
    split = texts.select("part", *outcomes, F.explode(both).alias("x")).select("part", *outcomes, "x.*").where("n > 0")
    return split.groupBy(*keys).agg(F.sum("n").alias("n"))


def interactions(failed: DataFrame, filters: list[str], outcomes: dict[str, str]) -> DataFrame:
    """What each filter does at each step of every order of ``filters``, per part.

    Takes the counts of ``failures``.  Columns: ``part``, ``filter_order`` (the
    names joined), ``step`` from 1, then document counts: ``kept`` after the
    step, ``removed`` by it, ``redundant`` (it fails them, but they were gone),
    ``unique_fails`` (no other filter fails them), one column per outcome
    (``outcomes`` maps columns of ``failed`` to their names here) of those
    removed, and ``shapley``: what the filter removes, summed over all orders.
    Every part has all rows; an empty table has none.
    """
    orders = F.array(*(F.array(*map(F.lit, order)) for order in permutations(filters)))
    counts = failed.groupBy("part").agg(F.collect_list(F.struct("failed", "n", *outcomes)).alias("groups"))  # at most a few per set of filters
    steps = counts.withColumn("names", F.explode(orders)).select("*", F.posexplode("names").alias("at", "filter"))

    def total(condition) -> Column:
        return F.aggregate(F.filter("groups", condition), F.lit(0).cast("long"), lambda total, g: total + g.n)

    earlier = F.slice("names", 1, F.col("at"))

    def removed(g: Column) -> Column:
        return F.array_contains(g.failed, F.col("filter")) & ~F.arrays_overlap(g.failed, earlier)

    def lost(outcome: str) -> Column:
        return total(lambda g: removed(g) & g[outcome])

    # Of k filters that a document fails, each comes first in one k-th of all orders.
    share = F.aggregate(
        F.filter("groups", lambda g: F.array_contains(g.failed, F.col("filter"))), F.lit(0).cast("long"),
        lambda total, g: total + (g.n * math.factorial(len(filters)) / F.size(g.failed)).cast("long"))
    return steps.select(
        "part", F.array_join("names", "").alias("filter_order"), (F.col("at") + 1).alias("step"),
        total(lambda g: ~F.arrays_overlap(g.failed, F.slice("names", 1, F.col("at") + 1))).alias("kept"),
        total(removed).alias("removed"),
        total(lambda g: F.array_contains(g.failed, F.col("filter")) & F.arrays_overlap(g.failed, earlier)).alias("redundant"),
        total(lambda g: F.array_contains(g.failed, F.col("filter")) & (F.size(g.failed) == 1)).alias("unique_fails"),
        *(lost(o).alias(name) for o, name in outcomes.items()),
        share.alias("shapley"),
    )
