"""The Spark parsers against a plain-Python reading of the same rules, over real tables.

The Python side uses the standard ``re`` module on the raw JSON, so it
shares no code path with the Spark expressions it checks.
"""

import datetime as dt
import itertools
import json
import re

import pytest

from marquee.plans import catalog
from tests.conftest import data_folder

MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
FORMS = [
    rf"(?:{MONTHS})\s[123]\d,\s\d{{4}}",
    r"\d{4}.[01]\d.[123]\d",
    rf"(?:{MONTHS})\s\d{{4}}",
    r"\d{4}",
]
ALIASES = {
    "Release date": ["Released", "Release Date", "Original release", "Release date"],
    "Running time": ["Length", "Running time"],
}


def text_of(rec, key):
    for k in ALIASES.get(key, [key]):
        if k in rec:
            v = rec[k]
            break
    else:
        return None
    if v is None:
        return None
    if isinstance(v, list):
        return " ".join(v)
    return v if isinstance(v, str) else json.dumps(v)


def leading(text, allowed):
    """The longest start of ``text`` whose characters are all allowed."""
    return "".join(itertools.takewhile(allowed, text))


def scaled_amount(text):
    """Dollars of ``12.5 million`` and the like at the start of the text, else None."""
    whole = leading(text, str.isdecimal)
    rest = text[len(whole):]
    part = "." + leading(rest[1:], str.isdecimal) if rest.startswith(".") else ""
    word = rest[len(part):].lstrip().lower()
    factor = next((f for f, names in ((1e6, ("million", "millon")), (1e9, ("billion", "billon"))) if word.startswith(names)), None)
    return float(whole + part) * factor if whole and factor else None


def grouped_figure(text):
    """The longest figure in groups of three at the start of the text that no scale word follows, else None."""
    head = leading(text, str.isdecimal)
    ends = [len(head)] if 1 <= len(head) <= 3 else []
    while ends and text[ends[-1]:ends[-1] + 1] in (",", ".") and len(leading(text[ends[-1] + 1:ends[-1] + 4], str.isdecimal)) == 3:
        ends.append(ends[-1] + 4)
    free = [e for e in ends[1:] if not (text[e:e + 1].isspace() and text[e + 1:].lower().startswith(("million", "billion")))]
    return text[:free[-1]] if free else None


def upper_figure(line):
    """A line with everything from its first dollar sign to its last range dash replaced by one dollar sign."""
    first = line.find("$")
    dashes = [i for i, c in enumerate(line) if c in "-—–" and i > first and not "a" <= line[i + 1:i + 2] <= "z"]
    return line[:first] + "$" + line[dashes[-1] + 1:] if first >= 0 and dashes else line


def py_money(text, citations):
    """Dollars of the leftmost amount, reading the text from one dollar sign to the next."""
    if text is None:
        return None
    text = "\n".join(map(upper_figure, text.split("\n")))
    if citations:
        text = re.sub(r"\[\d+\]\s*", "", text)
    for after in (text[i + 1:].lstrip() for i, c in enumerate(text) if c == "$"):
        amount, figure = scaled_amount(after), grouped_figure(after)
        if amount is not None:
            return amount
        if figure is not None:
            plain = figure.replace(",", "")
            return float(plain) if plain.count(".") < 2 else None
    return None


def py_date(text):
    if text is None:
        return None
    m = re.search("(" + "|".join(FORMS) + ")", text)
    if not m:
        return None
    tok = m.group(1)
    try:
        if re.fullmatch(FORMS[0], tok):
            name, day, year = re.fullmatch(rf"({MONTHS})\s(\d\d),\s(\d{{4}})", tok).groups()
            return dt.date(int(year), MONTHS.split("|").index(name) + 1, int(day))
        if re.fullmatch(FORMS[1], tok):
            return dt.date(int(tok[0:4]), int(tok[5:7]), int(tok[8:10]))
        if re.fullmatch(FORMS[2], tok):
            name, year = re.fullmatch(rf"({MONTHS})\s(\d{{4}})", tok).groups()
            return dt.date(int(year), MONTHS.split("|").index(name) + 1, 1)
        return dt.date(int(tok), 1, 1)
    except ValueError:
        return None


def py_minutes(text):
    if text is None:
        return None
    m = re.search(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m", text)
    g = [float(x) if x else 0.0 for x in (m.groups() if m else (None, None, None))]
    return g[2] if g[2] != 0 else g[0] * 60 + g[1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data_folder(request.param)


def first_records(spark, folder):
    rows = catalog.scraped_first_per_id(spark, folder).collect()
    return {r["src_pos"]: json.loads(r["record"]) for r in rows}


def test_money_matches_python(spark, folder):
    recs = first_records(spark, folder)
    box = {r["src_pos"]: r["box_office"] for r in catalog.box_office_amounts(spark, folder).collect()}
    bud = {r["src_pos"]: r["budget"] for r in catalog.budget_amounts(spark, folder).collect()}
    assert set(box) == set(recs) == set(bud)
    for pos, rec in recs.items():
        assert box[pos] == py_money(text_of(rec, "Box office"), False), (pos, rec.get("Box office"))
        assert bud[pos] == py_money(text_of(rec, "Budget"), True), (pos, rec.get("Budget"))


def test_dates_match_python(spark, folder):
    recs = first_records(spark, folder)
    got = {r["src_pos"]: r["release_date"] for r in catalog.release_dates(spark, folder).collect()}
    for pos, rec in recs.items():
        assert got[pos] == py_date(text_of(rec, "Release date")), (pos, text_of(rec, "Release date"))


def test_minutes_match_python(spark, folder):
    recs = first_records(spark, folder)
    got = {r["src_pos"]: r["running_time"] for r in catalog.running_times(spark, folder).collect()}
    for pos, rec in recs.items():
        assert got[pos] == py_minutes(text_of(rec, "Running time")), (pos, text_of(rec, "Running time"))


def test_first_per_id_matches_python(spark, folder):
    import duckdb

    rows = duckdb.sql(f"select src_pos, record from '{folder}/wiki_movies.parquet'").fetchall()
    best = {}
    for pos, text in rows:
        rec = json.loads(text)
        if not (("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec):
            continue
        link = rec["imdb_link"] if isinstance(rec["imdb_link"], str) else None
        m = re.search(r"tt[0-9]{7}", link) if link else None
        key = m.group(0) if m else None
        if key not in best or pos < best[key]:
            best[key] = pos
    assert sorted(best.values()) == sorted(first_records(spark, folder))
