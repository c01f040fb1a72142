"""Exact top-k search by inner product over whole-number vectors.

Candidates are kept as postings: for each term, the candidates that have a
weight for it.  A query adds its weight times the postings of its terms, one term
at a time, to an array with one score for each candidate of a block; a partition
selects the best of the block, and the best of all blocks are merged.  Every
query meets every candidate, in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import saved

_LONG = 2**63 - 1


def quantized(vectors: DataFrame, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id`` and ``weights``: each component times ``scale``, rounded down. Vectors with null or non-finite parts go."""
    sound = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(vector_column).isNotNull() & sound)
    return rows.select(F.col(id_column).alias("vec_id"), F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("weights"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of weights; shorter ones are filled up with zeros."""
    lists = column.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def scores(queries: np.ndarray, candidates: np.ndarray, step: int = 16):
    """Scores of some queries at a time against all candidates, added up term by term."""
    width = min(queries.shape[1], candidates.shape[1])
    bound = width * max(1, *(abs(int(x)) for m in (queries, candidates) if m.size for x in (m.min(), m.max()))) ** 2
    kind = np.int32 if bound < 2**31 else np.int64 if bound < 2**40 else object
    terms = [np.flatnonzero(candidates[:, t]) for t in range(width)]
    full = [len(p) * 2 > len(candidates) for p in terms]
    postings = [np.ascontiguousarray(candidates[:, t] if full[t] else candidates[terms[t], t]).astype(kind) for t in range(width)]
    for low in range(0, len(queries), step):
        some = queries[low : low + step].astype(kind)
        total = np.zeros((len(some), len(candidates)), kind)
        for t in range(width):
            rows = np.flatnonzero(some[:, t])
            if not len(rows) or not len(terms[t]):
                continue
            if full[t] and len(rows) == len(some):
                total += some[:, t, None] * postings[t]
            elif full[t]:
                total[rows] += some[rows, t, None] * postings[t]
            else:
                total[np.ix_(rows, terms[t])] += some[rows, t, None] * postings[t]
        yield low, total


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        queries, candidates, found = table.filter(pc.field("asks")), table.filter(~pc.field("asks")), []
        if queries.num_rows and candidates.num_rows:
            candidates = candidates.sort_by([("vec_id", "ascending"), ("row", "ascending")])  # nulls last
            rows, own = candidates["row"].to_numpy(), queries["row"].to_numpy()
            count = len(rows)
            place = np.argsort(rows)
            at = place[np.minimum(np.searchsorted(rows, own, sorter=place), count - 1)]
            at = np.where(rows[at] == own, at, -1)
            for low, total in scores(_matrix(queries["weights"]), _matrix(candidates["weights"])):
                order = total.astype(np.int64 if total.dtype != object else object) * count - np.arange(count)
                keep = np.arange(count) != at[low : low + len(total), None]
                for i in range(len(total)):
                    open_ = np.flatnonzero(keep[i])
                    values = order[i][open_]
                    best = open_[np.argpartition(values, -k)[-k:]] if len(open_) > k and total.dtype != object else open_[np.argsort(-values, kind="stable")[:k]]
                    found.append((np.full(len(best), low + i), best, np.clip(total[i][best], -_LONG - 1, _LONG).astype(np.int64)))
        q, c, score = (np.concatenate(x) for x in zip(*found)) if found else np.zeros((3, 0), np.int64)
        return pa.table({"row": queries["row"].take(pa.array(q)), "query_id": queries["vec_id"].take(pa.array(q)), "vec_id": candidates["vec_id"].take(pa.array(c)), "score": pa.array(score)})

    return run


def top_k(vectors: DataFrame, is_query: str, k: int = 20, query_block: int = 2_000, candidate_block: int = 20_000) -> DataFrame:
    """The ``k`` best candidates of each query: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``vectors`` comes from ``quantized``; ``is_query`` is an SQL condition on it.
    Every row but the query's own is a candidate, so a repeated row finds its
    copies and repeated query rows are answered each.  Ties go to the smaller id,
    null ids last; scores beyond the range of a long stay at its limit.
    """
    rows = saved(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = rows.where(is_query)
    sizes = math.ceil(queries.count() / query_block) or 1, math.ceil(rows.count() / candidate_block) or 1
    own = [F.pmod(F.xxhash64("row"), F.lit(n)).cast("int") for n in sizes]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in sizes]
    queries = queries.select("*", own[0].alias("q"), every[1].alias("c"), F.lit(True).alias("asks"))
    candidates = rows.select("*", every[0].alias("q"), own[1].alias("c"), F.lit(False).alias("asks"))
    kind = dict(rows.dtypes)["vec_id"]
    best = queries.union(candidates).groupBy("q", "c").applyInArrow(_search(k), f"row long, query_id {kind}, vec_id {kind}, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
