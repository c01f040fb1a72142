"""Groups of documents whose SimHash fingerprints differ in a few bits.

A fingerprint has 64 bits.  Each bit is the majority vote of the hashes of all
word shingles of a text, so texts that differ in few words differ in few bits.

To find near fingerprints without comparing all of them, each is reduced to the
numbers of set bits in its 16 segments of four bits.  One changed bit moves one
number by one, so the Manhattan distance of two such points is never more than
the number of differing bits.  The points form a grid.  Each fingerprint visits
all cells at distance one or less, where two at distance two or less always
meet; those that meet are compared bit by bit.

A large group of near copies crowds some cells.  There, the same search runs on
segments of one bit.  Its distance is the number of differing bits itself, so
all that meet in a cell are linked to the smallest one, and no pairs are formed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.llm.graph import components
from marquee.llm.tables import looked_up, saved

#: Two fingerprints are linked if they differ in so many bits at most; the grid is built for this number.
DISTANCE = 2
#: Cells with more members are searched by single bits.
CROWD = 256

_BLOCK = 1 << 16


def fingerprint(text: bytes, size: int = 3, seed: int = 42) -> int:
    """Bits set in over half of the hashes of all runs of ``size`` words, A-Z folded; zero without words."""
    words = text.lower().split()  # for bytes, both treat ASCII only
    joined = b" ".join(words)
    if not words:
        return 0
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.append(0, ends[:-1] + 1)
    size = min(size, len(words))
    begins, ends = begins[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist()
    digest, votes = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for low in range(0, len(begins), _BLOCK):
        hashes = b"".join([digest(joined[a:b], seed) for a, b in zip(begins[low : low + _BLOCK], ends[low : low + _BLOCK])])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(begins)).tobytes(), "big")


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py() or b"", size) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column("row_id"), pa.array(prints.view(np.int64))], ["row_id", "print"])

    return run


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """The number of set bits in each group of four bits, in place of the group."""
    twos = prints - ((prints >> np.uint64(1)) & np.uint64(0x5555555555555555))
    return (twos & np.uint64(0x3333333333333333)) + ((twos >> np.uint64(2)) & np.uint64(0x3333333333333333))


def cells_in_range(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All cells at Manhattan distance one or less from each point, and the row of the point."""
    cells, rows = [points], [np.arange(len(points))]
    for segment in range(16):
        step = np.uint64(1 << (4 * segment))
        count = (points >> np.uint64(4 * segment)) & np.uint64(15)
        for near, fits in ((points + step, count < 4), (points - step, count > 0)):
            cells.append(near[fits])
            rows.append(np.flatnonzero(fits))
    return np.concatenate(cells), np.concatenate(rows)


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy().view(np.uint64)
        cells, rows = cells_in_range(segment_counts(prints))
        yield pa.record_batch([pa.array(cells.view(np.int64)), pa.array(prints[rows].view(np.int64))], ["cell", "print"])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link near fingerprints of each cell; members of crowded cells are returned with a null partner.

    Rows of a cell arrive one after the other.  Each row is compared with the
    next one, then the one after that and so on, for all cells of a batch at
    once.  The last rows of a batch join the next one, as their cell may go on.
    """
    cells = prints = np.zeros(0, np.uint64)
    for batch in batches:
        old = len(cells)
        cells = np.concatenate([cells, batch.column("cell").to_numpy().view(np.uint64)])
        prints = np.concatenate([prints, batch.column("print").to_numpy().view(np.uint64)])
        full = np.flatnonzero(cells[CROWD:] == cells[:-CROWD])
        depth = np.zeros(len(cells) + 1, np.int64)
        np.add.at(depth, full, 1)
        np.add.at(depth, full + CROWD + 1, -1)
        crowded = np.cumsum(depth[:-1]) > 0
        left, right = [prints[crowded]], [pa.nulls(int(crowded.sum()), pa.int64())]
        at = np.flatnonzero(~crowded)
        for step in range(1, CROWD):
            at = at[at + step < len(cells)]
            at = at[cells[at] == cells[at + step]]
            if not len(at):
                break
            near = at[(at + step >= old) & (np.bitwise_count(prints[at] ^ prints[at + step]) <= DISTANCE)]
            left.append(prints[near])
            right.append(pa.array(prints[near + step].view(np.int64)))
        yield pa.record_batch([pa.array(np.concatenate(left).view(np.int64)), pa.concat_arrays(right)], ["a", "b"])
        cells, prints = cells[-CROWD:], prints[-CROWD:]


def _by_single_bits(prints: DataFrame) -> DataFrame:
    """Links among fingerprints of crowded cells: each visits itself and its 64 neighbours, where at most 65 can meet."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << bit if bit < 63 else -(1 << 63)) for bit in range(64)))
    visits = prints.select("print", F.explode(F.transform(flips, lambda bit: F.col("print").bitwiseXOR(bit))).alias("cell"))
    return visits.select(F.col("print").alias("a"), F.min("print").over(Window.partitionBy("cell")).alias("b")).where("a <> b")


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all of the distinct fingerprints in column ``print`` that are near each other."""
    visits = prints.mapInArrow(_visit, "cell long, print long").repartition("cell").sortWithinPartitions("cell")
    met = saved(visits.mapInArrow(_compare, "a long, b long").distinct(), "met")
    return met.where("b is not null").union(_by_single_bits(met.where("b is null").select(F.col("a").alias("print")).distinct()))


def near_fingerprints(docs: DataFrame, shingle_words: int = 3, id_column: str = "doc_id") -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits, directly or through others.

    Returns one row per input row: the id, ``print`` (the fingerprint as a
    signed number) and ``component_id``, the smallest id reachable.  A text
    shorter than a shingle is hashed as a whole.  Null, empty and blank texts
    have the fingerprint zero and are linked like any other.  Repeated rows
    share a fingerprint and so a group.  Rows without an id take part, but name
    a group only if no member has one (then null).  Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("row_id"), "text")
    kind = texts.schema["row_id"].dataType.simpleString()
    rows = saved(texts.mapInArrow(_fingerprints(shingle_words), f"row_id {kind}, print long"), "fingerprints")
    prints = saved(rows.groupBy("print").agg(F.min("row_id").alias("smallest"), F.count("*").alias("copies")), "prints")
    groups = components(links(prints.select("print"))).withColumnRenamed("node", "print").join(prints.drop("copies"), "print")
    named = groups.join(groups.groupBy("component").agg(F.min("smallest").alias("first_id")), "component").select("print", "first_id")
    named = saved(prints.join(named, "print", "left").select("print", F.coalesce("first_id", "smallest").alias("component_id"), "copies"), "named")
    return looked_up(rows, named, "print", "copies").select(F.col("row_id").alias(id_column), "print", "component_id")
