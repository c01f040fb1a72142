"""Film attributes and matches of unlinked films against plain-Python readings."""

import ast
import json
import re
from collections import defaultdict

import duckdb
import pytest

from marquee.functions.literals import read_entries
from marquee.plans import catalog, films, matching
from marquee.sources import tables


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_entries_of_odd_texts():
    assert read_entries("""[{'name': "It's [a], {b}", 'id': 7}, {'iso_639_1': 'en', 'name': None}, {}]""", False) == [
        {"code": "7", "name": "It's [a], {b}"}, {"code": "en", "name": None}, {"code": None, "name": None}]
    assert read_entries(r"[{'id': None, 'name': 'caf\xe9 😀'}]", False) == [{"code": None, "name": "café 😀"}]
    assert read_entries("{'id': 1, 'name': 'Saga'}", True) == [{"code": "1", "name": "Saga"}]
    assert read_entries(None, False) == read_entries("[]", False) == []
    for text in ["", "None", "[1]", "{'id': 1}", "[{'id': 1}", "prose, with a comma", "[" * 5000]:
        assert read_entries(text, False) is None
    assert read_entries("[{'id': 1}]", True) is None


def test_film_attributes(spark, folder):
    want = set()
    for r in {tuple(r) for r in catalog.reconciled_films(spark, folder).select("imdb_id", *matching.ATTRIBUTES).collect()}:
        for name, text in zip(matching.ATTRIBUTES, r[1:]):
            if text is not None:
                value = ast.literal_eval(text)
                for e in [value] if isinstance(value, dict) else value:
                    code = e.get("id", e.get("iso_3166_1", e.get("iso_639_1")))
                    want.add((r[0], name, None if code is None else str(code), e["name"]))
    got = [tuple(r) for r in matching.film_attributes(spark, folder).collect()]
    assert want and len(got) == len(set(got)) and set(got) == want
    assert matching.unreadable_film_attributes(spark, folder).count() == 0


def test_unlinked_film_matches(spark, folder):
    def key(title):
        return " ".join(title.lower().split()) if isinstance(title, str) else ""

    known = defaultdict(set)
    for r in films.clean_metadata(tables.read_metadata(spark, folder)).select("title", "release_date", "imdb_id").collect():
        if r["imdb_id"] is not None and r["release_date"] is not None and key(r["title"]):
            known[key(r["title"]), r["release_date"].year].add(r["imdb_id"])
    scraped = {r["imdb_id"] for r in catalog.clean_scraped_movies(spark, folder).select("imdb_id").collect()}
    want = set()
    for pos, text in duckdb.sql(f"select src_pos, record from '{folder}/wiki_movies.parquet'").fetchall():
        rec = json.loads(text)
        link = rec.get("imdb_link") if isinstance(rec, dict) else None
        if not isinstance(rec, dict) or not {"Director", "Directed by"} & rec.keys() or "No. of episodes" in rec or isinstance(link, str) and re.search("tt[0-9]{7}", link):
            continue
        title, year = rec.get("title"), rec.get("year")
        found = known.get((key(title), year), set()) if isinstance(year, (int, float)) and key(title) else set()
        title = title if isinstance(title, str) else None
        want |= {(pos, title, i, len(found), i in scraped) for i in found} or {(pos, title, None, 0, False)}
    got = [tuple(r) for r in matching.unlinked_film_matches(spark, folder).collect()]
    assert want and len(got) == len(want) and set(got) == want
