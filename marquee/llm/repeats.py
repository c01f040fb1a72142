"""Remove long passages that occur more than once in a corpus.

A passage is a window of consecutive words (50 by default).  Testing every
window at once would shuffle one row per word, so the search doubles lengths:
it first looks for repeated windows of about a quarter of the full length,
extends only those that repeat to twice the length, and ends at the full one.

At a length below the full one, each full window is represented by its
smallest-coded inner window.  Equal full windows have the same representative,
so a full window can only repeat if its representative does; one
representative serves many neighbouring windows, which keeps the first levels
to a few rows per hundred words.  At the last level every window counts.  There,
neighbours that share their smallest inner window travel in one row to the task
of that window, where they are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import words as W

_ROW = ["row_key", "row_check"]
_SEEN = "route long, seen int, row_key long, row_check int, place int, codes array<long>, packed binary"
_LAST = np.uint64(2**64 - 1)


def levels(length: int, shortest: int = 8) -> list[int]:
    """Window lengths from about ``shortest`` up to ``length``, each at most twice the one before."""
    found = [length]
    while (found[0] + 1) // 2 >= shortest:
        found.insert(0, (found[0] + 1) // 2)
    return found


def _slide(pick: np.ufunc, codes: np.ndarray, span: int) -> np.ndarray:
    """The smallest (``np.minimum``) or largest of each ``span`` neighbouring codes."""
    done, out = 1, codes
    while done < span:
        step = min(done, span - done)
        out = pick(out[: len(out) - step], out[step:])
        done += step
    return out


def _places(part: pa.RecordBatch) -> list[np.ndarray]:
    """Per row, the word positions of repeated windows: the single ones and those packed as 32-bit integers."""
    single, packed = part.column("single"), part.column("packed").to_pylist()
    limits, values = single.offsets.to_numpy(), single.values.to_numpy(zero_copy_only=False)
    return [np.concatenate([values[a:b], np.frombuffer(b"".join(p or ()), np.int32)]).astype(np.int64) for a, b, p in zip(limits, limits[1:], packed)]


def _open_windows(texts: W.Texts, words: np.ndarray, length: int, before: int, kept: list[np.ndarray]) -> np.ndarray:
    """Which full windows still may repeat, given the places that repeated at the length before."""
    fits = W.window_fits(texts, length)
    if not before or not len(fits):
        return fits
    short = W.window_codes(words, before)
    alive = np.zeros(len(short), bool)
    alive[np.concatenate([k + texts.first[t] for t, k in enumerate(kept)])] = True
    span = length - before + 1
    return fits & (_slide(np.minimum, np.where(alive, short, _LAST), span) == _slide(np.minimum, short, span))


def _represent(codes: np.ndarray, open_: np.ndarray, span: int) -> np.ndarray:
    """Positions of the windows that represent the full windows still open."""
    if span == 1 or not open_.any():
        return np.flatnonzero(open_)
    least = np.where(open_, _slide(np.minimum, codes, span), np.uint64(0))
    edge = np.zeros(span - 1, np.uint64)
    return np.flatnonzero(codes == _slide(np.maximum, np.concatenate([edge, least, edge]), span))


def _windows(length: int, now: int, before: int):
    """Rows for the windows of ``now`` words that represent full windows still open.

    A row holds the codes of neighbouring windows with the same smallest inner
    window, the ``route``; equal windows have equal routes.  A window seen twice
    within one piece of a batch is known to repeat: its code is sent once with a
    count of two, and the other places travel together in one row per text under
    a code of their own.  So even a passage that a third of all documents share
    sends its codes once per piece.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("text")
            for low, high in W.pieces(text):
                part = batch.slice(low, high - low)
                texts = W.split(part.column("text"))
                words = W.word_codes(texts)
                kept = _places(part) if before else []
                codes = W.window_codes(words, now)
                at = _represent(codes, _open_windows(texts, words, length, before, kept), length - now + 1)
                if not len(at):
                    continue
                owner = np.searchsorted(texts.first, at, side="right") - 1
                place = (at - texts.first[owner]).astype(np.int32)
                inner = _slide(np.minimum, W.window_codes(words, before), now - before + 1) if before else codes
                _, first, group, count = np.unique(codes[at], return_index=True, return_inverse=True, return_counts=True)
                rest = np.ones(len(at), bool)
                rest[first] = False
                key, check = (part.column(c).to_numpy() for c in _ROW)
                seen, sent = np.minimum(count[group], 2), np.flatnonzero(~rest)
                same = np.stack([at[sent] - np.arange(len(sent)), owner[sent], seen[sent], inner[at[sent]].view(np.int64)])
                begin = np.flatnonzero(np.append(True, (same[:, 1:] != same[:, :-1]).any(0)))
                run_, text_ = sent[begin], owner[sent[begin]]
                yield _rows(inner[at[run_]], seen[run_], key[text_], check[text_], place[run_], codes[at[sent]], np.append(begin, len(sent)))
                rest = np.flatnonzero(rest)
                if len(rest):
                    who, begin = np.unique(owner[rest], return_index=True)
                    own = W.mix(key[who].view(np.uint64) + np.uint64(low + 1))
                    packed = [p.tobytes() for p in np.split(place[rest], begin[1:])]
                    yield _rows(own, np.full(len(who), 2), key[who], check[who], np.zeros(len(who)), own, np.arange(len(who) + 1), packed)

    return run


def _rows(route, seen, key, check, place, codes, limits, packed=None) -> pa.RecordBatch:
    lists = pa.ListArray.from_arrays(pa.array(limits.astype(np.int32)), pa.array(codes.view(np.int64)))
    packed = pa.nulls(len(route), pa.binary()) if packed is None else pa.array(packed, pa.binary())
    columns = [pa.array(route.view(np.int64)), pa.array(seen.astype(np.int32)), pa.array(key), pa.array(check), pa.array(place.astype(np.int32)), lists, packed]
    return pa.record_batch(columns, ["route", "seen", *_ROW, "place", "codes", "packed"])


def _remove(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.pieces(batch.column("text")):
                part = batch.slice(low, high - low)
                texts = W.split(part.column("text"))
                marks = np.zeros(int(texts.first[-1]) + 1, np.int64)
                for t, places in enumerate(_places(part)):
                    at = np.unique(places) + texts.first[t]
                    marks[at] += 1
                    marks[at + length] -= 1
                gone = np.cumsum(marks[:-1]) > 0
                total = np.append(0, np.cumsum(gone))
                yield pa.record_batch(
                    [part.column("row_id"), pa.array(texts.counts), pa.array(total[texts.first[1:]] - total[texts.first[:-1]]), _joined(texts, ~gone)],
                    ["row_id", "n_words", "n_removed", "kept_text"],
                )

    return run


def _joined(texts: W.Texts, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    data, out = texts.data.tobytes(), []
    begin, end, owner = texts.begin[keep], texts.end[keep], np.searchsorted(np.flatnonzero(keep), texts.first)
    begin, end = begin.tolist(), end.tolist()
    for t in range(len(texts)):
        a, b = owner[t], owner[t + 1]
        out.append(b" ".join([data[i:j] for i, j in zip(begin[a:b], end[a:b])]).decode())
    return pa.array(out, pa.string())


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_column: str = "doc_id") -> DataFrame:
    """Take out every word covered by a window of ``length`` words that starts anywhere else too.

    Returns one row per input row: the id, ``n_words``, ``n_removed`` and
    ``kept_text``, the other words joined by single spaces.  Windows are judged
    on the texts as given, so all copies of a passage go.  Null and empty texts
    have no words, null ids stay null, repeated rows count as separate texts,
    and other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("row_id"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
    texts = texts.select(F.xxhash64("row_id", "text").alias("row_key"), F.hash("text", "row_id").alias("row_check"), "row_id", "text")
    kept, before = None, 0
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # rows grow after the shuffle, so small parts must not be merged
    for now in levels(length):
        source = texts if kept is None else texts.join(kept, _ROW)
        runs = source.mapInArrow(_windows(length, now, before), _SEEN).repartition(tasks, "route")
        windows = runs.select("route", "seen", *_ROW, "place", "packed", F.posexplode("codes").alias("step", "code"))
        repeated = windows.withColumn("total", F.sum("seen").over(Window.partitionBy("route", "code"))).where("total > 1")
        single = F.when(F.col("packed").isNull(), F.col("place") + F.col("step"))
        kept, before = repeated.groupBy(*_ROW).agg(F.collect_set(single).alias("single"), F.collect_set("packed").alias("packed")), now
    done = texts.join(kept, _ROW, "left").mapInArrow(_remove(length), f"row_id {dict(texts.dtypes)['row_id']}, n_words long, n_removed long, kept_text string")
    return done.withColumnRenamed("row_id", id_column)
