"""Turn documents into fill-in-the-middle examples, and back.

A model that reads left to right learns to fill gaps from documents whose parts
were moved: the text is cut at two line ends, and the middle goes last.  The
suffix comes second (form ``psm``) or first (``spm``).  Each part starts with
its own sentinel, so the exact text can be rebuilt.

The parts change places inside one byte array: two neighbouring blocks are
exchanged by reversing each of them and then both together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import words as W

SENTINELS = ("<P>", "<S>", "<M>")


def exchange(text: bytearray, begin: int, middle: int, end: int) -> None:
    """Exchange the neighbouring blocks ``begin:middle`` and ``middle:end`` in place."""
    whole = np.frombuffer(text, np.uint8)
    for a, b in ((begin, middle), (middle, end), (begin, end)):
        whole[a:b] = whole[a:b][::-1]


def rearrange(text: bytearray, first: int, second: int, form: str, sentinels: tuple[bytes, bytes, bytes]) -> None:
    """Cut a text before the bytes ``first`` and ``second``, mark the parts and put them in the order of ``form``."""
    prefix, suffix, middle = sentinels
    text[second:second] = suffix
    text[first:first] = middle
    text[:0] = prefix
    middle_at = len(prefix) + first
    suffix_at = second + len(prefix) + len(middle)
    exchange(text, middle_at, suffix_at, len(text))
    if form == "spm":
        exchange(text, 0, middle_at, middle_at + len(text) - suffix_at)


def restore(text: bytearray, form: str, sentinels: tuple[bytes, bytes, bytes]) -> None:
    """Undo ``rearrange``."""
    prefix, suffix, middle = sentinels
    if form == "spm":
        exchange(text, 0, text.index(prefix), text.index(middle))
    suffix_at, middle_at = text.index(suffix), text.index(middle)
    exchange(text, suffix_at, middle_at, len(text))
    for mark in (suffix, middle, prefix):
        at = text.index(mark)
        del text[at : at + len(mark)]


def _check(sentinels: tuple[str, str, str]) -> tuple[bytes, bytes, bytes]:
    """Sentinels must be unable to form where a part of a text meets a sentinel."""
    for x in sentinels:
        for y in sentinels:
            if not x or (x != y and x in y) or any(x[-n:] == y[:n] for n in range(1, min(len(x), len(y)))):
                raise ValueError(f"sentinels {x!r} and {y!r} may overlap")
    if len(set(sentinels)) < 3:
        raise ValueError("sentinels must differ")
    return tuple(s.encode() for s in sentinels)


def _points(data: bytes | bytearray) -> int:
    """Code points in a piece of UTF-8."""
    return int(np.count_nonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80))


def _example(text: bytes, draws: list[int], rate: int, spm: int, marks: tuple[bytes, bytes, bytes]) -> tuple:
    lines = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    cuts = np.unique(np.concatenate([[0], lines, [len(text)]]))
    n = len(cuts) - 1
    if not text or draws[2] % 100 >= rate or any(m in text for m in marks):
        return n, "plain", None, None, text
    first, second = sorted(int(cuts[d % (n + 1)]) for d in draws[:2])
    form = "spm" if draws[3] % 100 < spm else "psm"
    moved = bytearray(text)
    rearrange(moved, first, second, form, marks)
    return n, form, _points(text[:first]), _points(text[first:second]), bytes(moved)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in W.pieces(batch.column("text")):
            yield batch.slice(low, high - low)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50, sentinels: tuple[str, str, str] = SENTINELS, id_column: str = "doc_id") -> DataFrame:
    """Rearrange ``rate`` percent of the documents, ``spm`` percent of them with the suffix first.

    Returns one row per input row: the id, ``n`` (lines of the text), ``form``
    (``plain``, ``psm`` or ``spm``), ``prefix_chars`` and ``middle_chars`` (code
    points, null if plain) and ``output``.  ``sentinels`` begin the prefix, the
    suffix and the middle.  Empty texts and those that hold a sentinel stay
    plain; a null text counts as empty.  All choices follow from ``seed`` and
    the id, so reruns agree and repeated rows are treated alike; rows without
    an id share one choice.  Other columns are ignored.
    """
    marks = _check(sentinels)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = F.array(*(F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)))
    rows = docs.select(F.col(id_column).alias("row_id"), draws.alias("draws"), F.coalesce("text", F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            texts = part.column("text").cast(pa.binary()).to_pylist()
            made = [_example(t, d, rate, spm, marks) for t, d in zip(texts, part.column("draws").to_pylist())]
            n, form, prefix, middle, output = zip(*made)
            yield pa.record_batch(
                [part.column("row_id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["row_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = rows.schema["row_id"].dataType.simpleString()
    done = rows.mapInArrow(run, f"row_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")
    return done.withColumnRenamed("row_id", id_column)


def restored(examples: DataFrame, sentinels: tuple[str, str, str] = SENTINELS) -> DataFrame:
    """Add the exact text behind each ``output`` and ``form`` as column ``restored``; null for a null output."""
    marks = _check(sentinels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for output, form in zip(batch.column("output").cast(pa.binary()).to_pylist(), batch.column("form").to_pylist()):
                if output is not None and form != "plain":
                    output = bytearray(output)
                    restore(output, form, marks)
                texts.append(output)
            yield batch.append_column("restored", pa.array(texts, pa.binary()).cast(pa.string()))

    return examples.mapInArrow(run, examples.withColumn("restored", F.lit("")).schema)
