"""Quality rules: a decision list learned from labelled documents.

Each text is reduced to a few counts.  Sequential covering then grows one rule
after the other, a conjunction of thresholds on shares of these counts, that
separates low-quality documents from the rest; prunes it on held-out rows; sets
aside what it covers; and stops when no precise rule is left.  The list becomes
one Spark ``CASE`` expression, which people can read and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm import words as W
from marquee.llm.tables import saved

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_distinct_words"]

#: What rules may test, as Spark expressions over the counts.
SHARES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "words": "double(n_words)",
}


def _of(characters: str) -> np.ndarray:
    table = np.zeros(256, np.int64)
    table[list(characters.encode())] = 1
    return table


_SYMBOLS, _MARKS, _UPPER = _of("#*$%&|<>"), _of("!?"), _of("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTER_STARTS = np.ones(256, np.int64)
_LETTER_STARTS[128:192] = 0
_LETTER_STARTS[list(W.SPACE_BYTES)] = 0


def measure_texts(texts: W.Texts) -> list[np.ndarray]:
    """The counts of each text, in the order of ``COUNTS``."""

    def total(flags: np.ndarray, limits: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags))[limits])

    data, count, owner = texts.data, len(texts), texts.owner()
    words = W.word_codes(texts)
    salt = W.mix(np.arange(1, count + 1).astype(np.uint64))

    breaks = np.flatnonzero(data == 10)
    begin = np.sort(np.concatenate([texts.starts[:-1], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([texts.starts[1:], breaks]), kind="stable")
    filled = np.searchsorted(texts.begin, end) > np.searchsorted(texts.begin, begin)
    begin, end = begin[filled], end[filled]
    line_owner = np.searchsorted(texts.starts, begin, side="right") - 1
    _, first = np.unique(W.codes(data, begin, end) ^ salt[line_owner], return_index=True)
    again = np.ones(len(begin), np.int64)
    again[first] = 0

    runs = np.flatnonzero(W.window_fits(texts, 3))
    _, group, size = np.unique(W.window_codes(words, 3)[runs] ^ salt[owner[runs]], return_inverse=True, return_counts=True)
    covered = np.zeros(len(words), np.int64)
    for shift in range(3):
        covered[runs[size[group] > 1] + shift] = 1
    _, first = np.unique(words ^ salt[owner], return_index=True)
    return [
        texts.counts, total(_LETTER_STARTS[data], texts.starts), total(_SYMBOLS[data], texts.starts),
        np.bincount(line_owner, again, count).astype(np.int64), total(covered, texts.first), np.bincount(line_owner, minlength=count),
        total(_UPPER[data], texts.starts), total(_MARKS[data], texts.starts), np.bincount(owner[first], minlength=count),
    ]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in W.pieces(batch.column("text")):
            part = batch.slice(low, high - low)
            counts = measure_texts(W.split(part.column("text")))
            yield pa.record_batch([part.column("row"), *map(pa.array, counts)], ["row", *COUNTS])


def measure(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each document as struct ``row``, and its counts. A null text counts as empty."""
    rows = docs.select(F.struct(*columns).alias("row"), "text")
    return rows.mapInArrow(_measure, StructType([rows.schema["row"], *(StructField(c, LongType()) for c in COUNTS)]))


@dataclass
class Rule:
    """Documents that meet all conditions (share, at least or at most, threshold) are of low quality."""

    conditions: list[tuple[str, str, float]]
    precision: float
    covered: int

    def sql(self) -> str:
        return " AND ".join(f"({SHARES[share]}) {sign} {threshold!r}D" for share, sign, threshold in self.conditions)


def _meets(columns: dict[str, np.ndarray], conditions: list[tuple[str, str, float]]) -> np.ndarray:
    held = np.ones(len(next(iter(columns.values()))), bool)
    for share, sign, threshold in conditions:
        held &= columns[share] >= threshold if sign == ">=" else columns[share] <= threshold
    return held


def learn_rules(columns: dict[str, np.ndarray], low: np.ndarray, precision: float = 0.95, support: int = 5, longest: int = 4, cuts: int = 64) -> list[Rule]:
    """Sequential covering: rules for the rows where ``low`` is true, in the order found.

    Two thirds of the rows grow a rule, the others prune it and must confirm the
    wanted ``precision`` on at least ``support`` rows.
    """
    growing, rules = np.arange(len(low)) % 3 > 0, []
    options = {c: np.unique(np.quantile(v[low], np.linspace(0, 1, cuts))) for c, v in columns.items()} if low.any() else {}
    open_ = np.ones(len(low), bool)
    while (open_ & low & growing).sum() >= support:
        conditions, held = [], open_ & growing
        while len(conditions) < longest and (held & ~low).any():
            good, base = (held & low).sum(), np.log2((held & low).sum() / held.sum())
            best = (0.0, None)
            for share, values in columns.items():
                for threshold in options[share].tolist():
                    for sign in (">=", "<="):
                        now = held & _meets({share: values}, [(share, sign, threshold)])
                        kept = (now & low).sum()
                        if kept >= support and kept <= good:
                            best = max(best, (float(kept * (np.log2(kept / now.sum()) - base)), (share, sign, threshold)), key=lambda x: x[0])
            if best[1] is None:
                break
            conditions.append(best[1])
            held &= _meets(columns, [best[1]])
        found = []
        for size in range(1, len(conditions) + 1):
            held = open_ & ~growing & _meets(columns, conditions[:size])
            found.append(((held & low).sum() / max(1, held.sum()), int(held.sum()), conditions[:size]))
        found = [x for x in found if x[0] >= precision and x[1] >= support]
        if not found:
            break
        share, count, conditions = max(found, key=lambda x: x[1])
        rules.append(Rule(conditions, float(share), count))
        open_ &= ~_meets(columns, conditions)
    return rules


def fit_rules(measured: DataFrame, labels: DataFrame, most_rows: int = 20_000, id_column: str = "doc_id", **options) -> list[Rule]:
    """Learn rules from the labelled rows of ``measure(docs, id_column)``.

    ``labels`` has the id and ``quality``, 0 for low and 1 for good; rows without
    either are left out.  At most ``most_rows`` distinct labelled rows, the first by
    a hash, go to the driver, where the rules are grown.  No labels, no rules.
    """
    known = labels.select(F.col(id_column).alias("id"), "quality").where("id IS NOT NULL AND quality IS NOT NULL").distinct()
    shares = [F.expr(e).alias(c) for c, e in SHARES.items()]
    rows = measured.join(known, F.col(f"row.{id_column}") == F.col("id")).select("id", "quality", *shares).distinct()
    rows = saved(rows.withColumn("place", F.xxhash64("*") / 2.0**64 + 0.5), "labelled")
    # Sorting sends the first rows of every partition to the driver, so most others are left out before.
    likely = 1.1 * most_rows / max(1, rows.count())
    rows = rows.where(F.col("place") <= likely).orderBy("place", "id", "quality", *SHARES).limit(most_rows).collect()
    if not rows:
        return []
    return learn_rules({c: np.array([r[c] for r in rows], float) for c in SHARES}, np.array([r.quality == 0 for r in rows]), **options)


def verdict(rules: list[Rule]) -> Column:
    """True for documents to keep: the first rule that holds rejects, and without one a document stays."""
    return F.expr(f"CASE {' '.join(f'WHEN {r.sql()} THEN false' for r in rules)} ELSE true END" if rules else "true")


def base_failed() -> Column:
    """Fewer than 50 words, or more than half of them in repeated three-word runs."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
