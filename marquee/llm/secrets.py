"""Find credentials in texts.

An Aho-Corasick automaton looks for all keywords in one pass over the bytes of
a batch.  A regular expression then runs only where a keyword begins, and some
formats must also pass the checksum that their issuer embeds in the token, or
hold a readable header.  Runs of hexadecimal digits have no keyword; they are
found by their length.
"""

from __future__ import annotations

import base64
import json
import re
import zlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm import words as W

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "checked", "service", "web_token", "private_key", "login"]

_ASSIGN = re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_CHECKED = re.compile(rb"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_SERVICE = re.compile(rb"xox[abeoprs]-[A-Za-z0-9-]{10,}|[rs]k_live_[A-Za-z0-9]{16,}|AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])")
_WEB_TOKEN = re.compile(rb"(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]{16,}")
_PRIVATE_KEY = re.compile(rb"-----BEGIN ([A-Z0-9 ]{0,30}?PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))*+-----END \1-----")
_LOGIN = re.compile(rb"[^\s/:@]{1,100}:[^\s/:@]{1,200}(?=@[A-Za-z0-9])")
_SHORTEST_VALUE, _SHORTEST_ACCESS, _SHORTEST_HEX = 12, 18, 16
_KEYWORDS = {
    "assign": ["password", "passwd", "secret", "token", "apikey", "api_key"],
    "access": ["akia"],
    "checked": ["gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_"],
    "service": ["xox", "rk_live_", "sk_live_", "aiza"],
    "web_token": ["eyj"],
    "private_key": ["-----begin "],
    "login": ["://"],
}
#: Kinds that never begin inside a longer word, and the bytes of such words.
_WHOLE = {"service", "web_token"}
_WORD = frozenset(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz_-")
_PLAIN = {"service": _SERVICE, "private_key": _PRIVATE_KEY, "login": _LOGIN}
_IS_HEX = np.zeros(256, bool)
_IS_HEX[list(b"0123456789abcdef")] = True
_DIGITS = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

SPANS = "array<struct<kind:string,start:long,end:long>>"


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords in _KEYWORDS.items():
        for keyword in keywords:
            found.add_word(keyword, (kind, 0 if kind == "login" else len(keyword)))  # a login begins after its keyword
    found.make_automaton()
    return found


def checksum(body: bytes) -> bytes:
    """The six base-62 digits of the CRC-32 that ends a checked token."""
    value, out = zlib.crc32(body), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        out = _DIGITS[digit : digit + 1] + out
    return out


def _match(kind: str, data: bytes, at: int, stop: int) -> tuple[int, bool] | None:
    """End of the match that starts at a keyword, and whether it is long enough or its checksum right."""
    if kind == "assign" and (m := _ASSIGN.match(data, at, stop)):
        return m.end(), len(m[1]) >= _SHORTEST_VALUE
    if kind == "access" and (m := _ACCESS.match(data, at, stop)):
        return m.end(), m.end() - at >= _SHORTEST_ACCESS
    if kind == "checked" and (m := _CHECKED.match(data, at, stop)):
        return m.end(), checksum(m[1]) == m[2]
    if kind == "web_token" and (m := _WEB_TOKEN.match(data, at, stop)):
        return m.end(), _names_algorithm(m[1])
    if kind in _PLAIN and (m := _PLAIN[kind].match(data, at, stop)):
        return m.end(), True
    return None


def _names_algorithm(header: bytes) -> bool:
    """Whether the header of a web token is a JSON object that names its algorithm."""
    try:
        return "alg" in json.loads(base64.urlsafe_b64decode(header + b"=" * (-len(header) % 4)))
    except (ValueError, TypeError, RecursionError):
        return False


def _hex_runs(texts: W.Texts) -> list[tuple[int, int]]:
    inside = np.zeros(len(texts.data) + 1, bool)
    inside[:-1] = _IS_HEX[texts.data]
    cut = np.zeros(len(inside), bool)
    cut[texts.starts] = True
    opens = inside & (~np.append(False, inside[:-1]) | cut)
    closes = ~inside | cut
    begin, stops = np.flatnonzero(opens), np.flatnonzero(closes)
    end = stops[np.searchsorted(stops, begin, side="right")]
    long = end - begin >= _SHORTEST_HEX
    return list(zip(begin[long].tolist(), end[long].tolist()))


def find_in(texts: W.Texts, automaton: ahocorasick.Automaton) -> list[list[dict]]:
    """Spans of each text, by start and then kind, in code points."""
    data = texts.data.tobytes()
    hits = sorted((last + 1 - size, kind) for last, (kind, size) in automaton.iter(data.lower().decode("latin-1")))
    found = [(a, "hex", b) for a, b in _hex_runs(texts)]
    free = dict.fromkeys(KINDS, 0)
    for at, kind in hits:
        after = np.searchsorted(texts.starts, at - (kind == "login"), side="right")  # the keyword's own text, even if it ends there
        if kind in _WHOLE and at > texts.starts[after - 1] and data[at - 1] in _WORD:
            continue
        stop = int(texts.starts[after])
        if at >= free[kind] and (match := _match(kind, data, at, stop)):
            free[kind] = match[0]
            if match[1]:
                found.append((at, kind, match[0]))
    points = np.append(0, np.cumsum((texts.data & 0xC0) != 0x80)) if found else None
    out = [[] for _ in range(len(texts))]
    for at, kind, end in sorted(found, key=lambda x: (x[0], KINDS.index(x[1]))):
        text = int(np.searchsorted(texts.starts, at, side="right")) - 1
        zero = points[texts.starts[text]]
        out[text].append({"kind": kind, "start": int(points[at] - zero), "end": int(points[end] - zero)})
    return out


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    automaton = _automaton()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for low, high in W.pieces(batch.column("text")):
            part = batch.slice(low, high - low)
            spans = find_in(W.split(part.column("text")), automaton)
            yield pa.record_batch([part.column("row_id"), pa.array(spans, kind)], ["row_id", "spans"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document's id and ``spans``: kind, start and end (exclusive) in code points.

    Kinds: ``assign`` (a named password, token or key with its value), ``access``
    (cloud access key ids), ``hex`` (long lower-case hexadecimal runs),
    ``checked`` (tokens whose embedded checksum is right), ``service`` (keys of chat,
    payment and map services), ``web_token`` (signed JSON web tokens),
    ``private_key`` (whole key blocks) and ``login`` (user and password in an
    address).  Spans of one kind don't overlap.  Null and empty texts have none; null ids and repeated rows are kept.
    """
    texts = docs.select(F.col(id_column).alias("row_id"), "text")
    return texts.mapInArrow(_find, f"row_id {dict(texts.dtypes)['row_id']}, spans {SPANS}").withColumnRenamed("row_id", id_column)
