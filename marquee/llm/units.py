"""Fast exact encoding of many texts with the tokenizers library.

Most of a corpus is the same words again and again.  Where a tokenizer never
joins a letter with a space or mark after it, a text is cut at these places into
units, each distinct unit is encoded once, and the ids are put together with
numpy.  The result equals encoding each whole text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marquee.llm.words import _buffers

MARKS = ",.!?;:|#*$%&"

_VISIBLE, _LETTER, _MARK = np.zeros((3, 256), bool)
_VISIBLE[0x21:0x7F] = _LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK[list(MARKS.encode())] = True


def can_cut(tokenizer: Tokenizer) -> bool:
    """Whether a byte-level tokenizer splits texts wherever ``unit_starts`` does."""
    parts = json.loads(tokenizer.to_str())
    split = parts["pre_tokenizer"] or {}
    return split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space") and not parts["normalizer"]


def unit_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where units begin: at each text, at single spaces between visible characters, and at marks after letters.

    Letters are those of ASCII and Latin-1.  Other places stay uncut, which is always safe.
    """
    latin = np.zeros(len(data), bool)
    latin[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80)
    space = data == 0x20
    cut = np.zeros(len(data), bool)
    cut[1:-1] = space[1:-1] & (_VISIBLE[data] | latin)[:-2] & ~space[2:]
    last = starts[1:] - 1
    cut[last[last >= 0]] = False
    cut[1:] |= _MARK[data[1:]] & (_LETTER[data] | latin)[:-1]
    cut[starts[starts < len(data)]] = True
    return np.flatnonzero(cut)


class UnitEncoder:
    """Encodes batches of texts; keeps the ids of about ``keep`` distinct units between batches.

    No text is cut inside one of the strings in ``whole``, such as special tokens.
    """

    AT_ONCE = 10_000  # the library's results take far more memory than the ids kept of them

    def __init__(self, encode: Callable[[Sequence[str]], list[Sequence[int]]], cut: bool = True, keep: int = 400_000, whole: Sequence[str] = ()):
        self.encode, self.cut, self.keep, self.whole = encode, cut, keep, [w.encode() for w in whole]
        self._clear()

    def _clear(self) -> None:
        self.number: dict[str, int] = {}
        self.ids, self.begin = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _numbers(self, units: list[str]) -> np.ndarray:
        if len(self.number) > self.keep:
            self._clear()
        new, ids, begin = [u for u in units if u not in self.number], [self.ids], [self.begin]
        for low in range(0, len(new), self.AT_ONCE):
            found = self.encode(new[low : low + self.AT_ONCE])
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids.append(np.fromiter((i for x in found for i in x), np.uint32, int(sizes.sum())))
            begin.append(begin[-1][-1] + np.cumsum(sizes))
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.ids, self.begin = np.concatenate(ids), np.concatenate(begin)
        return np.fromiter(map(self.number.__getitem__, units), np.int64, len(units))

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after the other, and the place in them where each text begins (and the last ends)."""
        data, starts = _buffers(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        begin = unit_starts(data, starts) if self.cut else np.unique(starts[starts < len(data)])
        for word in self.whole if self.cut else ():
            at = np.array([m.start() for m in re.finditer(re.escape(word), data)], np.int64)
            inside = np.searchsorted(at, begin) > np.searchsorted(at + len(word), begin, side="right")
            begin = begin[~inside | np.isin(begin, np.concatenate([at, starts]))]
        limits = pa.py_buffer(np.append(begin, len(data)).astype(np.int64))
        units = pa.Array.from_buffers(pa.large_string(), len(begin), [None, limits, pa.py_buffer(data)]).dictionary_encode()
        which = self._numbers(units.dictionary.to_pylist())[units.indices.to_numpy()]
        first, size = self.begin[which], self.begin[which + 1] - self.begin[which]
        end = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(first - end[:-1], size) + np.arange(end[-1])]
        return ids, end[np.searchsorted(begin, starts)]
