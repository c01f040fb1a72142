"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

The join works on count vectors.  The shingles of a document are hashed into
groups, and its point holds how many fall into each.  Two documents share at
most the sum, over the groups, of the smaller count, so an R-tree over the
points skips whole branches whose largest counts can't reach the overlap that
the threshold asks for.  The pairs that remain are verified on their shingles.

One R-tree over a whole corpus would compare each document with every other of
its size, so documents are first routed: those that share a key made of three
minimum hashes land in one bucket, and each bucket gets its own tree.  Enough
keys are used that a pair at the threshold meets with a chance of all but 1e-10.

Buckets hold count vectors, no texts.  Pages that share a template may meet in
many buckets, but most of them are too far apart there.  Only those that are near
enough form cells, whose texts are then read and compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.llm.graph import components
from marquee.llm.tables import saved

_MINIMA_PER_KEY = 3
_MISSED = 1e-10
#: A tile of a large cell holds about so many shingles and documents; two tiles meet in one task.
TILE_SHINGLES, TILE_DOCUMENTS = 1_000_000, 4_000
#: A tile of a large bucket holds about so many points.
TILE_POINTS = 20_000

_GROUPS = 64


def shingle_sets(texts: W.Texts, size: int) -> list[np.ndarray]:
    """Sorted distinct codes of the runs of ``size`` words, A-Z folded; a shorter text is one shingle."""
    words = W.word_codes(texts, lower=True)
    runs = W.window_codes(words, size)
    out = []
    for a, b in zip(texts.first[:-1].tolist(), texts.first[1:].tolist()):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            out.append(W.window_codes(words[a:b], b - a) ^ np.uint64(b - a))
        else:
            out.append(words[:0])
    return out


def group_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles of each set fall into each group."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    group = (np.concatenate([*sets, np.zeros(0, np.uint64)]) % np.uint64(_GROUPS)).astype(np.int64)
    return np.bincount(owner * _GROUPS + group, minlength=len(sets) * _GROUPS).reshape(-1, _GROUPS)


_MANY = 2**16 - 1


def _packed_points(points: np.ndarray) -> pa.Array:
    data = np.minimum(points, _MANY).astype(np.uint16)
    limits = np.arange(len(points) + 1, dtype=np.int32) * data.itemsize * _GROUPS
    return pa.Array.from_buffers(pa.binary(), len(points), [None, pa.py_buffer(limits), pa.py_buffer(np.ascontiguousarray(data))])


def _points(packed: pa.Array) -> np.ndarray:
    """Count vectors; a count too large to be stored stands for any number, so that no bound falls too low."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint16).reshape(-1, _GROUPS).astype(np.int64)
    data[data == _MANY] = 2**40
    return data


def _sketch(size: int, keys: int):
    rng = np.random.default_rng(7)
    seeds, factors = rng.integers(1, 2**63, (2, keys * _MINIMA_PER_KEY)).astype(np.uint64)
    factors |= np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.pieces(batch.column("text")):
                part = batch.slice(low, high - low)
                sets = shingle_sets(W.split(part.column("text")), size)
                counts = np.array([len(s) for s in sets])
                full = np.flatnonzero(counts)
                code, routes = np.zeros(len(sets), np.uint64), np.zeros((len(sets), keys), np.uint64)
                if len(full):
                    flat, starts = np.concatenate(sets), (np.cumsum(counts) - counts)[full]
                    code[full] = W.mix(np.add.reduceat(W.mix(flat), starts))
                    for k in range(keys):
                        key = np.full(len(full), k, np.uint64)
                        for j in range(k * _MINIMA_PER_KEY, (k + 1) * _MINIMA_PER_KEY):
                            key = W.mix(key + np.minimum.reduceat((flat ^ seeds[j]) * factors[j], starts))
                        routes[full, k] = key
                limits = np.append(0, np.cumsum(np.where(counts > 0, keys, 0))).astype(np.int32)
                yield pa.record_batch(
                    [part.column("row_id"), part.column("row_key"), pa.array(counts), pa.array(code.view(np.int64), mask=counts == 0),
                     pa.ListArray.from_arrays(pa.array(limits), pa.array(routes[full].ravel().view(np.int64))), _packed_points(group_counts(sets))],
                    ["row_id", "row_key", "n_shingles", "set_code", "routes", "point"],
                )

    return run


class CountTree:
    """R-tree over count vectors that finds the points whose overlap bound meets a threshold."""

    FAN = 8

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.percent = percent
        self.order = self._packed(points, np.arange(len(points)))
        highs, least = points[self.order], sizes[self.order]
        self.levels = [(highs, least)]
        while len(highs) > self.FAN:
            cuts = np.arange(0, len(highs), self.FAN)
            highs, least = np.maximum.reduceat(highs, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((highs, least))

    def _packed(self, points: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows in an order that keeps near points together: halves along the widest coordinate."""
        if len(rows) <= self.FAN:
            return rows
        own = points[rows]
        widest = int(np.argmax(own.max(0) - own.min(0)))
        rows = rows[np.argsort(own[:, widest], kind="stable")]
        half = self.FAN * (-(-len(rows) // (2 * self.FAN)))
        return np.concatenate([self._packed(points, rows[:half]), self._packed(points, rows[half:])])

    def search(self, point: np.ndarray, size: int) -> np.ndarray:
        """Rows that may be similar enough to a point: none that is gets lost."""
        at = np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            highs, least = self.levels[depth]
            overlap = np.minimum(highs[at], point).sum(1)
            at = at[(100 + self.percent) * overlap >= self.percent * (size + least[at])]
            if depth:
                at = (at[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


    def take(self, point: np.ndarray, size: int) -> np.ndarray:
        """Like ``search``, but each row is found once only; branches without rows left are skipped."""
        if not hasattr(self, "left"):
            self.left = [np.ones(len(highs), bool) for highs, _ in self.levels]
        at = np.flatnonzero(self.left[-1])
        for depth in range(len(self.levels) - 1, -1, -1):
            highs, least = self.levels[depth]
            overlap = np.minimum(highs[at], point).sum(1)
            at = at[(100 + self.percent) * overlap >= self.percent * (size + least[at])]
            if depth:
                at = (at[:, None] * self.FAN + np.arange(self.FAN)).ravel()
                at = at[at < len(self.left[depth - 1])]
                at = at[self.left[depth - 1][at]]
        if len(at):
            self.left[0][at] = False
            for depth in range(1, len(self.left)):
                below = self.left[depth - 1]
                self.left[depth] = np.logical_or.reduceat(below, np.arange(0, len(below), self.FAN))
        return self.order[at]


def near_points(points: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of points that connect all whose bound meets the threshold, directly or through others."""
    tree, found, open_ = CountTree(points, sizes, percent), [], []
    reached = np.zeros(len(points), bool)
    for start in range(len(points)):
        if reached[start]:
            continue
        open_.append(start)
        while open_:
            row = open_.pop()
            for other in tree.take(points[row], sizes[row]).tolist():
                if not reached[other] and other != start:
                    open_.append(other)
                    found.append((row, other))
                reached[other] = True
    return found


def _near(percent: int):
    """Link documents of each bucket whose count vectors are near enough; rows of a bucket arrive one after the other."""

    def links(codes: np.ndarray, sizes: np.ndarray, points: np.ndarray, limits: np.ndarray) -> Iterator[pa.RecordBatch]:
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        members = np.diff(limits)
        bucket = np.repeat(np.arange(len(members)), members)
        at = np.flatnonzero(members[bucket] <= CountTree.FAN)
        for step in range(1, CountTree.FAN):  # small buckets are one leaf each: all at once, row by next row
            at = at[at + step < len(bucket)]
            at = at[bucket[at] == bucket[at + step]]
            overlap = np.minimum(points[at], points[at + step]).sum(1)
            near = at[(100 + percent) * overlap >= percent * (sizes[at] + sizes[at + step])]
            left.append(codes[near])
            right.append(codes[near + step])
        for b in np.flatnonzero(members > CountTree.FAN).tolist():
            own = slice(limits[b], limits[b + 1])
            if pairs := near_points(points[own], sizes[own], percent):
                a, b = codes[own][np.array(pairs).T]
                left.append(a)
                right.append(b)
        yield pa.record_batch([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last bucket of a batch may go on in the next
        for batch in batches:
            rows = [batch.column(c).to_numpy() for c in ("route", "tile", "set_code", "n")] + [_points(batch.column("point"))]
            rows = [np.concatenate(both) for both in zip(waiting, rows)] if waiting else rows
            route, tile = rows[:2]
            limits = np.concatenate([[0], np.flatnonzero((route[1:] != route[:-1]) | (tile[1:] != tile[:-1])) + 1])
            yield from links(*rows[2:], limits)
            waiting = [r[limits[-1] :] for r in rows]
        if waiting:
            yield from links(*waiting[2:], np.array([0, len(waiting[0])]))

    return run


def link_sets(sets: list[np.ndarray], percent: int, groups: int = 64) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets linked directly or through others."""
    sizes = np.array([len(s) for s in sets])
    owner, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    points = np.bincount(owner * groups + (flat % np.uint64(groups)).astype(np.int64), minlength=len(sets) * groups).reshape(-1, groups)
    tree = CountTree(points, sizes, percent)
    names, ids = np.unique(flat, return_inverse=True)
    ids = np.split(ids, np.cumsum(sizes)[:-1])
    marked, group, found = np.zeros(len(names), np.int64), np.arange(len(sets)), []
    for i in range(1, len(sets)):
        near = tree.search(points[i], sizes[i])
        near = near[near < i]
        marked[ids[i]] = 1
        while len(near := near[group[near] != group[i]]):
            some, near = near[:32], near[32:]
            shared = np.add.reduceat(marked[np.concatenate([ids[j] for j in some])], np.cumsum(sizes[some]) - sizes[some])
            for j in some[(100 + percent) * shared >= percent * (sizes[i] + sizes[some])]:
                if group[j] != group[i]:
                    found.append((i, int(j)))
                    group[group == group[j]] = group[i]
        marked[ids[i]] = 0
    return found


def _link(size: int, percent: int):
    """Link the documents of each cell; rows of a cell arrive one after the other."""

    def close(codes: list[int], sets: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if pairs := link_sets(sets, percent):
            a, b = np.array(codes)[np.array(pairs).T]
            yield pa.record_batch([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, codes, sets = None, [], []
        for batch in batches:
            for low, high in W.pieces(batch.column("text")):
                part = batch.slice(low, high - low)
                keys = zip(part.column("component").to_pylist(), part.column("tiles").to_pylist())
                for key, code, own in zip(keys, part.column("set_code").to_pylist(), shingle_sets(W.split(part.column("text")), size)):
                    if key != cell:
                        if codes:
                            yield from close(codes, sets)
                        cell, codes, sets = key, [], []
                    codes.append(code)
                    sets.append(own)
        if codes:
            yield from close(codes, sets)

    return run


def _meetings(code: Column, count: Column) -> Column:
    """Tiles that a document enters, if its group is split into ``count`` parts: one with each other part."""
    own = F.pmod(F.xxhash64(code), count).cast("int")
    others = F.filter(F.sequence(F.lit(0), count - 1), lambda t: t != own)
    meetings = F.transform(others, lambda t: F.least(t, own).cast("long") * count + F.greatest(t, own))
    return F.when(count == 1, F.array(F.lit(0).cast("long"))).otherwise(meetings)


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """Put documents whose shingle sets have a Jaccard similarity of ``percent`` or more into groups.

    Returns one row per input row: the id, ``row_key`` (a hash of id and text),
    ``n_shingles`` and ``component_id``, the smallest id reachable through links.
    Documents with equal sets are one node of the join, so exact copies cost
    nothing beyond their own row.  A text shorter than a shingle counts as one
    shingle; null and empty texts have none and stay alone.  Rows without an id
    take part, but only name a group if no other member can (then null).
    """
    keys = math.ceil(math.log(_MISSED) / math.log(1 - (percent / 100) ** _MINIMA_PER_KEY)) if percent < 100 else 0
    texts = docs.select(F.xxhash64(id_column, "text").alias("row_key"), F.col(id_column).alias("row_id"), "text")
    kind = dict(texts.dtypes)["row_id"]
    sketches = saved(texts.mapInArrow(_sketch(shingle_words, keys), f"row_id {kind}, row_key long, n_shingles long, set_code long, routes array<long>, point binary"), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set_code").agg(
        F.min("row_id").alias("smallest"), F.min("row_key").alias("row_key"), F.first("n_shingles").alias("n"), F.first("routes").alias("routes"), F.first("point").alias("point"))
    sets = saved(sets, "sets")
    routes = sets.select("set_code", F.explode("routes").alias("route"))
    shared = routes.groupBy("route").agg(F.ceil(F.count("*") / TILE_POINTS).cast("int").alias("parts"), F.count("*").alias("members")).where("members > 1")
    bucketed = routes.join(shared, "route").withColumn("tile", F.explode(_meetings(F.col("set_code"), F.col("parts"))))
    bucketed = bucketed.join(sets.select("set_code", "n", "point"), "set_code").select("route", "tile", "set_code", "n", "point")
    bucketed = bucketed.repartition("route", "tile").sortWithinPartitions("route", "tile")
    cells = saved(components(bucketed.mapInArrow(_near(percent), "a long, b long")), "cells")

    routed = cells.withColumnRenamed("node", "set_code").join(sets.drop("routes", "point"), "set_code")
    tiles = routed.groupBy("component").agg(F.ceil(F.greatest(F.sum("n") / TILE_SHINGLES, F.count("*") / TILE_DOCUMENTS)).cast("int").alias("count"))
    meetings = _meetings(F.col("set_code"), F.col("count"))
    placed = routed.join(tiles, "component").select("row_key", "set_code", "component", F.explode(meetings).alias("tiles"))
    met = texts.select("row_key", "text").join(placed, "row_key").repartition("component", "tiles").sortWithinPartitions("component", "tiles")
    groups = components(met.mapInArrow(_link(shingle_words, percent), "a long, b long"))

    members = groups.withColumnRenamed("node", "set_code").join(sets.select("set_code", "smallest"), "set_code")
    named = members.join(members.groupBy("component").agg(F.min("smallest").alias("first_id")), "component").select("set_code", "first_id")
    named = sets.select("set_code", "smallest").join(named, "set_code", "left").select("set_code", F.coalesce("first_id", "smallest").alias("component_id"))
    first = F.when(F.col("n_shingles") == 0, F.col("row_id")).otherwise(F.col("component_id"))
    return sketches.join(named, "set_code", "left").select(F.col("row_id").alias(id_column), "row_key", "n_shingles", first.alias("component_id"))
