"""Find personal data with boosted trees over candidate spans, in Spark expressions alone.

Strict patterns find what is certain: e-mail addresses, IP addresses, card
numbers and international phone numbers.  Several looser patterns propose
everything that resembles them, and their proposals may overlap, so a number is
seen on its own even where a strict pattern runs on into its neighbour.
Format and context of each proposal fall into a few bins;
trees boosted on the counts of these bins learn which proposals look like certain
ones, and a threshold per format, set to find nearly all certain ones again,
selects further spans.  So a mistyped card number next to good ones is found too.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved

#: Strict kinds in the order in which spans with the same start are listed.
#: The patterns never step back within a run of characters, so long runs stay linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_VALID = {
    "email": "true",
    "ip": "forall(split(m.value, '[.]'), p -> char_length(ltrim('0', p)) <= 3 AND int(concat('0', right(p, 3))) <= 255)",
    "card": "char_length(translate(m.value, ' -', '')) BETWEEN 14 AND 19 AND luhn_check(translate(m.value, ' -', ''))",
    "phone": "char_length(translate(m.value, '+ ().-', '')) BETWEEN 10 AND 15",
}
_NEEDED = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_QUAD = r"(?![0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]))"

#: Patterns that propose spans, with the characters that they need: mailboxes, dotted hosts, card and
#: phone numbers in their usual groups, and any run of digits and separators that stays out of IP addresses.
_PROPOSED = [
    (r"(?<![^\s@])[^\s@]++@[^\s@]++", "@"),
    (PATTERNS["ip"], "."),
    (
        r"(?<![0-9])(?<![0-9][.])[0-9]{4}(?:[\x20.-]?[0-9]{4}){3}(?![0-9])|(?<![0-9])(?<![0-9][.])[0-9]{4}[\x20.-]?[0-9]{6}[\x20.-]?[0-9]{5}(?![0-9])"
        r"|\+[0-9]{10,15}(?![0-9])|\+[0-9]{1,3}[\x20.-]?\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-]?[0-9]{4}(?![0-9])",
        "",
    ),
    (rf"(?<![0-9])(?<![0-9][.])\+?\(?{_QUAD}[0-9](?:[0-9]|[\x20().-]{{1,2}}{_QUAD}[0-9])++", ""),
]

#: Formats of proposals, and the bins that the trees see.
_FORMAT = "CASE WHEN contains(m.value, '@') THEN 'mailbox' WHEN m.value RLIKE '[.][0-9]+[.][0-9]+[.]' THEN 'host' WHEN m.value LIKE '+%' OR digits < 13 THEN 'line' ELSE 'number' END"
FORMATS = ["mailbox", "host", "line", "number"]
BINS = {
    "digits": "least(digits, 20)",
    "plus": "int(m.value LIKE '+%')",
    "spaces": "int(contains(m.value, ' '))",
    "dashes": "int(contains(m.value, '-'))",
    "brackets": "int(contains(m.value, '('))",
    "dots": "least(char_length(m.value) - char_length(replace(m.value, '.')), 4)",
    "glued": "int(m.before RLIKE '[A-Za-z0-9_/]$')",
    "cue": "int(m.before RLIKE '(?i)(phone|tel|call|mobile|fax|card|credit|account|mail|contact|address|host|from|ip)[^A-Za-z]*$')",
}

_MATCH = "struct<start:bigint,end:bigint,value:string,before:string>"
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def let(name: str, value: str, body: str) -> str:
    """SQL that evaluates ``value`` once, for use under ``name`` as often as ``body`` needs."""
    return f"transform(array({value}), {name} -> {body})[0]"


def matches(text: str, pattern: str, needed: str = "") -> str:
    """SQL for the leftmost matches that don't overlap: start, end, value and the characters before, in code points.

    Matches are marked in the text, which is then split at the marks; adding up the
    lengths of the parts gives the places.  Parts are handled 256 at a time, so the
    work stays in proportion to the number of matches.  Texts without the
    characters ``needed`` are not searched.
    """
    blocks = f"""aggregate(sequence(1, size(parts), 256), named_struct('at', 0L, 'blocks', CAST(array() AS array<struct<at:bigint,parts:array<string>>>)),
        (a, i) -> named_struct('at', a.at + char_length(array_join(slice(parts, i, 256), '')), 'blocks', concat(a.blocks, array(named_struct('at', a.at, 'parts', slice(parts, i, 256))))),
        a -> a.blocks)"""
    found = f"""aggregate(block.parts, named_struct('at', block.at, 'gap', '', 'inside', false, 'found', CAST(array() AS array<{_MATCH}>)),
        (a, part) -> named_struct('at', a.at + char_length(part), 'gap', part, 'inside', NOT a.inside, 'found', IF(a.inside,
            concat(a.found, array(named_struct('start', a.at, 'end', a.at + char_length(part), 'value', part, 'before', right(a.gap, 24)))), a.found)),
        a -> a.found)"""
    marked = f"split(regexp_replace({text}, r'{pattern}', concat(char(1), '$0', char(1))), char(1), -1)"
    return f"IF(contains({text}, '{needed}'), {let('parts', marked, f'flatten(transform({blocks}, block -> {found}))')}, CAST(array() AS array<{_MATCH}>))"


def certain_spans(text: str) -> str:
    """SQL for the spans of the strict kinds in a text, by start and then kind."""
    each = [f"transform(filter({matches(text, PATTERNS[k], _NEEDED[k])}, m -> {_VALID[k]}), m -> named_struct('start', m.start, 'place', {i}, 'end', m.end, 'kind', '{k}'))" for i, k in enumerate(PATTERNS)]
    return f"transform(array_sort(concat({', '.join(each)})), m -> named_struct('kind', m.kind, 'start', m.start, 'end', m.end))"


def proposals(text: str, certain: str) -> str:
    """SQL for everything that resembles personal data: place, format, bins, and whether it is known.

    ``certain`` says that a certain span of the same format is there; ``valid``, that the
    proposal by itself passes the check of its format.
    """
    bins = ", ".join(f"'{name}', {sql}" for name, sql in BINS.items())
    address = f"CASE WHEN translate(m.value, '.0123456789', '') = '' THEN {_VALID['ip']} ELSE false END"
    valid = f"CASE format WHEN 'host' THEN {address} WHEN 'number' THEN {_VALID['card']} WHEN 'line' THEN m.value LIKE '+%' AND {_VALID['phone']} ELSE false END"
    known = f"""CASE format WHEN 'mailbox' THEN m.value RLIKE '[A-Za-z0-9._%+-]@[A-Za-z0-9-]+[.][A-Za-z0-9-]' WHEN 'host' THEN {address}
        ELSE exists(numbers, c -> c.start < m.end AND m.start < c.end AND c.kind = IF(format = 'number', 'card', 'phone')) END"""
    fields = f"named_struct('start', m.start, 'end', m.end, 'format', format, 'certain', {known}, 'valid', {valid}, {bins})"
    each = let("digits", "char_length(regexp_replace(m.value, r'[^0-9]', ''))", let("format", _FORMAT, fields))
    found = f"concat({', '.join(matches(text, pattern, needed) for pattern, needed in _PROPOSED)})"
    return let("numbers", f"filter({certain}, c -> c.kind IN ('card', 'phone'))", f"transform({found}, m -> {each})")


def examine(docs: DataFrame, *columns: str) -> DataFrame:
    """The given columns of each document as struct ``row``, with ``certain`` spans and ``proposals``.

    Texts without a digit or an at sign, which is most of them, are not searched.
    """
    text = F.when(F.col("text").rlike("[0-9@]"), F.expr("replace(text, char(1), char(2))")).otherwise("")
    rows = docs.select(F.struct(*columns).alias("row"), text.alias("searched"))
    rows = rows.withColumn("certain", F.expr(certain_spans("searched")))
    return rows.withColumn("proposals", F.expr(proposals("searched", "certain"))).drop("searched")


def _leaf(known: np.ndarray, count: np.ndarray, chance: np.ndarray, rows: np.ndarray) -> float:
    return float((known - count * chance)[rows].sum() / ((count * chance * (1 - chance))[rows].sum() + 1.0))


def _cut(bins: np.ndarray, known: np.ndarray, count: np.ndarray, chance: np.ndarray, rows: np.ndarray) -> tuple[int, int] | None:
    """The bin and highest value on the left that lower the loss most."""
    best, cut = 1e-9, None
    pull, weight = (known - count * chance), count * chance * (1 - chance)
    gain = lambda r: pull[r].sum() ** 2 / (weight[r].sum() + 1.0)
    for b in range(bins.shape[1]):
        for value in np.unique(bins[rows, b])[:-1].tolist():
            left = rows & (bins[:, b] <= value)
            better = gain(left) + gain(rows & ~left) - gain(rows)
            if better > best:
                best, cut = better, (b, int(value))
    return cut


def boost(bins: np.ndarray, known: np.ndarray, count: np.ndarray, rounds: int = 20, rate: float = 0.5) -> tuple[np.ndarray, str]:
    """Boosted trees of depth two on counts per cell: the score of each cell, and the same model as SQL over ``p``."""
    names, score, trees = list(BINS), np.zeros(len(bins)), []

    def grow(rows: np.ndarray, depth: int) -> str:
        cut = _cut(bins, known, count, chance, rows) if depth else None
        if cut is None:
            value = rate * _leaf(known, count, chance, rows)
            score[rows] += value
            return f"{value!r}D"
        left = bins[:, cut[0]] <= cut[1]
        return f"IF(p.{names[cut[0]]} <= {cut[1]}, {grow(rows & left, depth - 1)}, {grow(rows & ~left, depth - 1)})"

    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-score))
        trees.append(grow(np.ones(len(bins), bool), 2))
    return score, " + ".join(trees)


def learn_selection(examined: DataFrame, recall: float = 0.95, least: float = 0.02) -> str:
    """SQL that decides on a proposal ``p``, learned from all proposals.

    Proposals are counted by format and bins, so the driver receives one row per
    combination, a number that the bins bound.  The threshold of a format is the
    highest score that finds ``recall`` of its certain spans again, with a chance
    of ``least`` or more; a format without certain spans selects nothing.
    """
    cells = examined.select(F.explode("proposals").alias("p")).groupBy("p.format", *(f"p.{b}" for b in BINS)).agg(F.count("*").alias("n"), F.count_if(F.col("p.certain") | F.col("p.valid")).alias("known"))
    cells = sorted(cells.collect())
    if not cells:
        return "false"
    formats, bins = np.array([c.format for c in cells]), np.array([[c[b] for b in BINS] for c in cells])
    known, count = np.array([[c.known, c.n] for c in cells], float).T
    score, model = boost(bins, known, count)
    rules = []
    for format_ in FORMATS:
        rows = np.flatnonzero((formats == format_) & (known > 0))
        if len(rows):
            rows = rows[np.argsort(-score[rows], kind="stable")]
            enough = int(np.searchsorted(np.cumsum(known[rows]), recall * known[rows].sum()))
            threshold = max(float(score[rows[min(enough, len(rows) - 1)]]) - 1e-9, math.log(least / (1 - least)))
            rules.append(f"WHEN p.format = '{format_}' THEN {model} >= {threshold!r}D")
    return f"CASE {' '.join(rules)} ELSE false END" if rules else "false"


def selected_spans(selection: str) -> Column:
    """All spans of an examined document: the certain ones, and valid or selected proposals with a part that no span before them covers."""
    more = f"transform(filter(proposals, p -> NOT p.certain AND (p.valid OR {selection})), p -> named_struct('kind', p.format, 'start', p.start, 'end', p.end))"
    order = f"array_position(array({', '.join(repr(k) for k in [*PATTERNS, *FORMATS])}), s.kind)"
    sorted_ = f"array_sort(transform(concat(certain, more), s -> named_struct('start', s.start, 'place', {order}, 'back', -s.end, 'end', s.end, 'kind', s.kind)))"
    kept = f"""aggregate({sorted_}, named_struct('reach', 0L, 'spans', CAST(array() AS {SPANS})),
        (a, s) -> named_struct('reach', greatest(a.reach, s.end), 'spans', IF(s.place > {len(PATTERNS)} AND s.end <= a.reach, a.spans,
            concat(a.spans, array(named_struct('kind', s.kind, 'start', s.start, 'end', s.end))))),
        a -> a.spans)"""
    return F.expr(let("more", more, f"IF(size(more) = 0, CAST(certain AS {SPANS}), {kept})"))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Each document's id and ``spans`` of personal data: kind, start and end (exclusive) in code points.

    Certain kinds are ``email``, ``ip``, ``card`` and ``phone``; ``mailbox``, ``host``,
    ``line`` and ``number`` are proposals that pass the check of their format or that
    the learned model adds.  Null and empty texts have none; null ids and repeated
    rows are kept.
    """
    examined = saved(examine(docs, id_column), "proposals")
    return examined.select(f"row.{id_column}", selected_spans(learn_selection(examined)).alias("spans"))


def redacted(text: str, spans: str) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    return F.expr(f"""aggregate({spans}, named_struct('at', 0L, 'out', CAST(array() AS array<string>)),
        (a, s) -> named_struct('at', greatest(a.at, s.end), 'out', IF(s.start < a.at, a.out,
            concat(a.out, array(substring({text}, int(a.at) + 1, int(s.start - a.at)), concat('[', upper(s.kind), ']'))))),
        a -> concat(array_join(a.out, ''), substring({text}, int(a.at) + 1)))""")
