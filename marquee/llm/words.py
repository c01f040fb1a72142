"""Words, lines and word windows of many texts at once.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  All of these are single bytes in UTF-8, so the
functions work on the UTF-8 bytes of a whole Arrow batch with numpy and never
build a Python string per word.  Equal words, lines and windows get equal
64-bit codes; different ones collide with a chance of about 2**-64 per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE_BYTES = b" \t\n\v\f\r"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACE_BYTES)] = True
#: A code is a pair of polynomials of the bytes, modulo a prime each (modulo 2**64, patterned texts would collide).
_PRIMES = (2**31 - 1, 2**31 - 19)
_BASES = (1_103_515_245, 1_812_433_253)
_BYTE_CODE = np.random.default_rng(20240607).integers(1, min(_PRIMES), 256).astype(np.uint64)
_BYTE_CODE_LOWER = _BYTE_CODE.copy()
_BYTE_CODE_LOWER[65:91] = _BYTE_CODE[97:123]
_CHUNK = 1 << 17


@dataclass
class Texts:
    """UTF-8 bytes of some texts, one after the other, with their limits and words.

    Text ``t`` has the bytes ``starts[t]:starts[t + 1]`` and the words
    ``first[t]:first[t + 1]``; word ``w`` has the bytes ``begin[w]:end[w]``.
    """

    data: np.ndarray
    starts: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)


def pieces(texts: pa.Array, limit: int = 2 << 20) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes of text each, so that working memory stays small."""
    at = np.concatenate([[0], np.cumsum(np.nan_to_num(_lengths(texts)))])
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        yield row, stop
        row = stop


def _lengths(texts: pa.Array) -> np.ndarray:
    _, offsets = _buffers(texts)
    return np.diff(offsets)


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def split(texts: pa.Array, apart: np.ndarray = _IS_SPACE) -> Texts:
    """Find the words of each text; a null text has none. ``apart`` flags the bytes between words."""
    if not len(texts):
        nothing = np.zeros(0, np.int64)
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64), nothing, nothing, np.zeros(1, np.int64))
    data, starts = _buffers(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~apart[data]
    opens = inside[1:] & ~inside[:-1]
    closes = inside[:-1] & ~inside[1:]
    cuts = starts[1:-1]
    cuts = cuts[inside[cuts] & inside[cuts + 1]]  # a word may not run on into the next text
    opens[cuts] = closes[cuts] = True
    begin, end = np.flatnonzero(opens), np.flatnonzero(closes)
    return Texts(data, starts, begin, end, np.searchsorted(begin, starts))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit codes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_powers: dict[tuple[int, int], np.ndarray] = {}


def _powers_of(base: int, prime: int, count: int) -> np.ndarray:
    """The first powers of a base modulo a prime; those that most batches need are kept."""
    found = _powers.get((base, prime), np.ones(1, np.uint64))
    while len(found) < count:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), prime)) % np.uint64(prime)])
    if len(found) <= 4 * _CHUNK:
        _powers[base, prime] = found
    return found[:count]


def codes(data: np.ndarray, begin: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit code of each byte range; ranges ascend and don't overlap. ``lower`` folds A-Z."""
    table = _BYTE_CODE_LOWER if lower else _BYTE_CODE
    out = np.zeros(len(begin), np.uint64)
    row = 0
    while row < len(begin):
        low = int(begin[row])
        stop = max(row + 1, int(np.searchsorted(begin, low + _CHUNK)))
        high = int(end[stop - 1])
        values, a, b = table[data[low:high]], begin[row:stop] - low, end[row:stop] - low
        both = np.zeros(stop - row, np.uint64)
        for base, prime in zip(_BASES, _PRIMES):
            total = np.zeros(high - low + 1, np.uint64)
            np.cumsum(values * _powers_of(base, prime, high - low) % np.uint64(prime), out=total[1:])
            part = (total[b] - total[a]) % np.uint64(prime) * _powers_of(pow(base, -1, prime), prime, high - low + 1)[a] % np.uint64(prime)
            both = (both << np.uint64(32)) | part
        out[row:stop] = both + mix((b - a).astype(np.uint64))
        row = stop
    return mix(out)


def word_codes(texts: Texts, lower: bool = False) -> np.ndarray:
    return codes(texts.data, texts.begin, texts.end, lower)


def window_codes(words: np.ndarray, length: int) -> np.ndarray:
    """A code of each run of ``length`` words, built from two runs of half that length.

    Entry ``i`` covers words ``i`` to ``i + length - 1``; runs that cross into the
    next text are for the caller to leave out.
    """
    if length == 1 or len(words) < length:
        return words[: max(0, len(words) - length + 1)]
    half = (length + 1) // 2
    part = window_codes(words, half)
    other = part[length - half :]
    return mix(part[: len(other)] * np.uint64(0xD6E8FEB86659FD93) + other + np.uint64(length))


def window_fits(texts: Texts, length: int) -> np.ndarray:
    """Whether the run of ``length`` words from each word on ends within its text."""
    count = int(texts.first[-1])
    left = np.repeat(texts.first[1:], texts.counts) - np.arange(count)
    return (left >= length)[: max(0, count - length + 1)]
