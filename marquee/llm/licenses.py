"""Find licence notices in texts and report how much of a template they match.

Word runs of all templates are hashed and winnowed into an inverted index.  A
text with a run that hits the index is aligned with the template around the
hit, within a narrow band, so that changed, missing and added words are
tolerated and the exact span is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import words as W
from marquee.llm.license_notices import notices

#: Notices by SPDX identifier.
TEMPLATES = notices()

_RUN, _BAND = 3, 4
_APART = np.zeros(256, bool)
_APART[:128] = [not chr(i).isalnum() for i in range(128)]

MATCHES = "array<struct<license:string,coverage:double,start:long,end:long>>"


def _winnowed(runs: np.ndarray, fits: np.ndarray) -> np.ndarray:
    """Positions of the smallest of each two neighbouring runs; any match of four words keeps one."""
    runs = np.where(fits, runs, np.uint64(2**64 - 1))
    after, before = np.append(runs[1:], runs[-1:]), np.append(runs[:1], runs[:-1])
    return np.flatnonzero(fits & ((runs <= after) | (runs <= before)))


@dataclass
class Index:
    """Winnowed runs of the templates: sorted codes with the template and place of each.

    ``needed`` holds the codes of the phrases in braces of each template, as bytes.
    """

    names: list[str]
    words: list[np.ndarray]
    needed: list[list[bytes]]
    codes: np.ndarray
    where: np.ndarray

    @classmethod
    def build(cls, templates: dict[str, list[str]]) -> Index:
        names = [name for name, texts in templates.items() for _ in texts]
        texts = W.split(pa.array([t for texts in templates.values() for t in texts]), _APART)
        words = W.word_codes(texts, lower=True)
        runs, fits = W.window_codes(words, _RUN), W.window_fits(texts, _RUN)
        at = _winnowed(runs, fits)
        owner = texts.owner()[at]
        order = np.argsort(runs[at], kind="stable")
        where = np.stack([owner, at - texts.first[owner]], 1)[order]
        needed = [[W.word_codes(W.split(pa.array([p]), _APART), lower=True).tobytes() for p in re.findall(r"\{(.*?)\}", t)] for texts_ in templates.values() for t in texts_]
        return cls(names, np.split(words, texts.first[1:-1]), needed, runs[at][order], where)

    def may_match(self, template: int, text: np.ndarray, coverage: float) -> bool:
        """Whether ``text`` has the needed phrases and enough of the template's words, in any order."""
        codes = text.tobytes()
        if not all(phrase in codes for phrase in self.needed[template]):
            return False
        words, there = self.words[template].tolist(), set(text.tolist())
        return sum(word in there for word in words) >= coverage * len(words)


def align(template: np.ndarray, text: np.ndarray, band: int = _BAND) -> tuple[int, int, int]:
    """Most template words found in order in ``text``, with first and last place, staying ``band`` words off the diagonal.

    ``text`` starts ``band`` words before the place where the template would start.
    """
    best = {}  # place reached in text -> (matched, first, last)
    for i, word in enumerate(template.tolist()):
        now, carried = {}, (0, -1, -1)
        for j in range(max(0, i), min(len(text), i + 2 * band + 1)):
            stay, step = best.get(j, (0, -1, -1)), best.get(j - 1, (0, -1, -1))
            if int(text[j]) == word:
                step = (step[0] + 1, j if step[1] < 0 else step[1], j)
            carried = max(carried, stay, step, key=lambda x: (x[0], x[1], -x[2]))
            now[j] = carried
        best = now or best
    return max(best.values(), key=lambda x: (x[0], x[1], -x[2]), default=(0, -1, -1))


def find_in(texts: W.Texts, index: Index, coverage: float) -> list[list[dict]]:
    """The best matches of each text that don't overlap, by their start in code points."""
    out = [[] for _ in range(len(texts))]
    words = W.word_codes(texts, lower=True)
    runs = W.window_codes(words, _RUN)
    if not len(runs):
        return out
    at = np.flatnonzero(W.window_fits(texts, _RUN))
    low, high = np.searchsorted(index.codes, runs[at]), np.searchsorted(index.codes, runs[at], side="right")
    points, tried, found = None, set(), {}
    for place, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
        text = int(np.searchsorted(texts.first, place, side="right")) - 1
        for template, offset in index.where[a:b].tolist():
            start = place - offset - _BAND
            if any((text, template, start + shift) in tried for shift in range(-_BAND, _BAND + 1)):
                continue
            tried.add((text, template, start))
            begin, stop = max(start, int(texts.first[text])), min(place - offset + len(index.words[template]) + _BAND, int(texts.first[text + 1]))
            if not index.may_match(template, words[begin:stop], coverage):
                continue
            own = np.concatenate([np.zeros(begin - start, np.uint64), words[begin:stop]])
            matched, first, last = align(index.words[template], own)
            share = matched / len(index.words[template])
            if share >= coverage and index.may_match(template, own[first : last + 1], coverage):
                found.setdefault(text, []).append((-matched, -share, start + first, start + last, index.names[template]))
    for text, matches in found.items():
        points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80)) if points is None else points
        zero, taken = points[texts.starts[text]], []
        for _, share, first, last, name in sorted(matches):
            if all(last < a or first > b for a, b in taken):
                taken.append((first, last))
                out[text].append({"license": name, "coverage": -share, "start": int(points[texts.begin[first]] - zero), "end": int(points[texts.end[last]] - zero)})
        out[text].sort(key=lambda m: m["start"])
    return out


def find_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, coverage: float = 0.8, id_column: str = "doc_id") -> DataFrame:
    """Each document's id and ``matches``: licence, share of the template's words found, start and end in code points.

    Case and punctuation don't matter.  A template needs three words or more; those
    in braces must be in the text, next to each other.  Where matches overlap, the
    one with most words stays, as it is the most specific.  Null
    and empty texts have none; null ids and repeated rows are kept.
    """
    index = Index.build(templates)
    kind = pa.list_(pa.struct([("license", pa.string()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in W.pieces(batch.column("text")):
                part = batch.slice(low, high - low)
                yield pa.record_batch([part.column("row_id"), pa.array(find_in(W.split(part.column("text"), _APART), index, coverage), kind)], ["row_id", "matches"])

    texts = docs.select(F.col(id_column).alias("row_id"), "text")
    return texts.mapInArrow(run, f"row_id {dict(texts.dtypes)['row_id']}, matches {MATCHES}").withColumnRenamed("row_id", id_column)
