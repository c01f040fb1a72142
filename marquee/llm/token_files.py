"""Token ids of a corpus in a compact binary format.

A shard holds the ids of many documents as one array of 16- or 32-bit integers.
The limits of the documents in it are Elias-Fano encoded: the low bits of each
limit are packed side by side, and the high bits stand as a unary bit string, so
a limit takes about two bits more than the logarithm of the mean document
length.  Every 256th set bit is indexed, so that any document is found without
decoding the limits before it.

Shards are the ``payload`` column of a Parquet table, with the ids of their
documents beside them: any store that Spark can write then holds them, and a
task that is lost and repeated leaves no partial file.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm import words as W
from marquee.llm.units import UnitEncoder, can_cut

_MAGIC, _HEAD, _STEP = b"MTOK", struct.Struct("<4sBBxxIQ"), 256


class EliasFano:
    """A rising sequence of integers in near-minimal space, with random access."""

    def __init__(self, count: int, low_bits: int, low: np.ndarray, high: np.ndarray, index: np.ndarray):
        self.count, self.low_bits, self.low, self.high, self.index = count, low_bits, low, high, index

    @staticmethod
    def low_bits_for(count: int, top: int) -> int:
        return max(0, (top // max(1, count)).bit_length() - 1)

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        top = int(values[-1]) if len(values) else 0
        bits = cls.low_bits_for(len(values), top)
        low = np.packbits((values[:, None] >> np.arange(bits)) & 1, bitorder="little")
        places = (values >> bits) + np.arange(len(values))
        flags = np.zeros(len(values) + (top >> bits) + 1, np.uint8)
        flags[places] = 1
        return cls(len(values), bits, low, np.packbits(flags, bitorder="little"), places[::_STEP].astype(np.uint32))

    @staticmethod
    def sizes(count: int, top: int) -> tuple[int, int, int]:
        """Bytes of the low bits and of the high bits, and entries of the index."""
        bits = EliasFano.low_bits_for(count, top)
        return -(-count * bits // 8), -(-(count + (top >> bits) + 1) // 8), -(-count // _STEP)

    def _value(self, place: np.ndarray, rank: np.ndarray) -> np.ndarray:
        at = rank[:, None] * self.low_bits + np.arange(self.low_bits)
        low = ((self.low[at >> 3] >> (at & 7).astype(np.uint8)) & 1).astype(np.int64) << np.arange(self.low_bits)
        return ((place - rank) << self.low_bits) + low.sum(1)

    def __getitem__(self, rank: int) -> int:
        """The value of a rank: jumps to the indexed bit before it and scans on from there."""
        start = int(self.index[rank // _STEP])
        left, byte = rank % _STEP, start >> 3
        bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        bits[: start & 7] = 0
        while len(found := np.flatnonzero(bits)) <= left:
            left, byte = left - len(found), byte + 64
            bits = np.unpackbits(self.high[byte : byte + 64], bitorder="little")
        return int(self._value(np.array([8 * byte + found[left]]), np.array([rank]))[0])

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))[: self.count]
        return self._value(places, np.arange(self.count))


def pack(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """One shard: the ids of some documents and where each document ends in them."""
    width = 2 if not len(ids) or int(ids.max()) < 2**16 else 4
    limits = EliasFano.encode(ends)
    head = _HEAD.pack(_MAGIC, 1, width, len(ends), len(ids))
    return b"".join([head, limits.low.tobytes(), limits.high.tobytes(), limits.index.astype("<u4").tobytes(), ids.astype(f"<u{width}").tobytes()])


class Shard:
    """Random access to the documents of a packed shard."""

    def __init__(self, payload: bytes):
        magic, version, width, count, total = _HEAD.unpack_from(payload)
        if magic != _MAGIC or version != 1:
            raise ValueError("not a token shard of a known version")
        low, high, index = EliasFano.sizes(count, total)
        at = _HEAD.size
        parts = []
        for kind, size in (("u1", low), ("u1", high), ("<u4", index), (f"<u{width}", total)):
            parts.append(np.frombuffer(payload, kind, size, at))
            at += parts[-1].nbytes
        self.ids = parts.pop()
        self.ends = EliasFano(count, EliasFano.low_bits_for(count, total), *parts)

    def __len__(self) -> int:
        return self.ends.count

    def __getitem__(self, row: int) -> np.ndarray:
        return self.ids[self.ends[row - 1] if row else 0 : self.ends[row]]


@cache
def _encoder(tokenizer_file: str) -> UnitEncoder:
    """One encoder for all tasks of a Python worker, so that they share the units seen."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    special = tokenizer.get_added_tokens_decoder().values()
    cut = can_cut(tokenizer) and not any(t.lstrip or t.rstrip or t.single_word for t in special)
    encode = tokenizer.encode_batch_fast
    return UnitEncoder(lambda x: [e.ids for e in encode(x, add_special_tokens=False)], cut, 700_000, [t.content for t in special])


def _write(tokenizer_file: str, end_id: int, shard_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        part, before = TaskContext.get().partitionId(), 0
        names, ids, sizes, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            documents = pa.ListArray.from_arrays(pa.array([0, sum(map(len, names))], pa.int32()), pa.concat_arrays(names))
            payload = pa.array([pack(flat, np.cumsum(np.concatenate(sizes)))], pa.binary())
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([before]), pa.array([len(flat)]), documents, payload], ["part", "before", "n_tokens", "ids", "payload"])

        for batch in batches:
            for low, high in W.pieces(batch.column("text")):
                own = batch.slice(low, high - low)
                found, begin = encoder(own.column("text"))
                names.append(own.column("row_id"))
                ids.append(np.insert(found, begin[1:], end_id))
                sizes.append(np.diff(begin) + 1)
                held += len(ids[-1])
                if held >= shard_tokens:
                    yield close()
                    names, ids, sizes, held, before = [], [], [], 0, before + held
        if names:
            yield close()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_tokens: int = 2_000_000, id_column: str = "doc_id") -> None:
    """Encode every text, add ``end_id`` to each and write the shards to ``path``, by rising id.

    ``tokenizer_file`` is a tokenizers JSON file that all executors can read.
    The names of special tokens within a text are ordinary text.  Null and empty
    texts become the end id alone; rows without an id come first, and rows with
    the same id follow each other by a hash of their text.
    """
    rows = docs.select(F.col(id_column).alias("row_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.repartitionByRange("row_id").sortWithinPartitions("row_id", F.xxhash64("text"))
    kind = dict(rows.dtypes)["row_id"]
    rows.mapInArrow(_write(tokenizer_file, end_id, shard_tokens), f"part int, before long, n_tokens long, ids array<{kind}>, payload binary").write.parquet(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            shard, start = Shard(batch.column("payload")[row].as_py()), batch.column("start")[row].as_py()
            ends = shard.ends.values()
            begin = np.append(0, ends[:-1])
            names = batch.column("ids").slice(row, 1).flatten()
            for low in range(0, len(ends), 500):
                some = slice(low, low + 500)
                flat = shard.ids[begin[low] : ends[some][-1]].astype("<u4")
                limits = (4 * (np.append(begin[low], ends[some]) - begin[low])).astype(np.int32)
                ids = pa.Array.from_buffers(pa.binary(), len(limits) - 1, [None, pa.py_buffer(limits), pa.py_buffer(flat)])
                yield pa.record_batch([names.slice(low, 500), pa.array(start + begin[some]), pa.array((ends - begin)[some]), ids], ["row_id", "start", "n_tokens", "token_ids"])


def read_tokens(spark, path: str, id_column: str = "doc_id") -> DataFrame:
    """The documents in shards at ``path``: id, ``start`` (ids of all documents before it), ``n_tokens``, ``token_ids``.

    ``token_ids`` are little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
    """
    shards = spark.read.parquet(path)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))  # one row per partition of the write
    parts = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("earlier"))
    kind = shards.schema["ids"].dataType.elementType.simpleString()
    rows = shards.join(F.broadcast(parts), "part").select("ids", "payload", (F.col("earlier") + F.col("before")).alias("start"))
    return rows.mapInArrow(_read, f"row_id {kind}, start long, n_tokens long, token_ids binary").withColumnRenamed("row_id", id_column)
