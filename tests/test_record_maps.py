"""Record parsing on hand-built JSON: repeated keys, non-objects, JSON null versus absence."""

from pyspark.sql import functions as F

from marquee.functions import text as T
from marquee.operators import records as R
from marquee.plans import films
from marquee.sources.records import non_object_records, parse_record

# Made-up records for the test, including deliberately broken JSON.
RECORDS = [
    (1, '{"a": "first", "b": 1, "a": "second"}'),
    (2, '[1, 2]'),
    (3, 'not json'),
    (4, '{"Director": null, "imdb_link": "https://x/title/tt0000001/", "Budget": ["$1", "million"]}'),
    (5, '{"Directed by": "X", "imdb_link": null, "No. of episodes": null}'),
    (6, '{"Release Date": "May 1990", "Released": null, "k": {"x": "é"}, "t": true, "n": 2.5}'),
]


def frame(spark):
    return spark.createDataFrame(RECORDS, "src_pos long, record string").select(
        "src_pos", "record", parse_record(F.col("record")).alias("rec")
    )


def test_last_value_of_a_repeated_key_counts(spark):
    got = sorted((r["key"], r["value_json"]) for r in R.key_values(frame(spark)).filter("src_pos = 1").collect())
    assert got == [("a", '"second"'), ("b", "1")]


def test_non_objects_give_no_keys_and_are_reported(spark):
    assert R.key_values(frame(spark)).filter("src_pos in (2, 3)").count() == 0
    df = spark.createDataFrame(RECORDS, "src_pos long, record string")
    assert sorted(r["src_pos"] for r in non_object_records(df).collect()) == [2, 3]


def test_kinds_and_compact_json(spark):
    got = {(r["src_pos"], r["key"]): (r["value_json"], r["value_kind"]) for r in R.key_values(frame(spark)).collect()}
    assert got[(4, "Director")] == ("null", "null")
    assert got[(4, "Budget")] == ('["$1","million"]', "array")
    assert got[(6, "k")] == ('{"x":"é"}', "object")
    assert got[(6, "t")] == ("true", "boolean")
    assert got[(6, "n")] == ("2.5", "number")


def test_film_filter_counts_json_null_keys_as_present(spark):
    kept = sorted(r["src_pos"] for r in frame(spark).filter(films.is_film(F.col("rec"))).collect())
    assert kept == [4]


def test_alias_precedence_keeps_json_null_winner(spark):
    rec = F.col("rec")
    row = frame(spark).filter("src_pos = 6").select(
        F.to_json(R.alias_value(rec, films.ALIAS_RULES["Release date"])).alias("v"),
        T.joined_text(R.alias_value(rec, films.ALIAS_RULES["Release date"])).alias("t"),
    ).first()
    assert row["v"] == "null" and row["t"] is None


def test_text_and_arrays(spark):
    rec = F.col("rec")
    row = frame(spark).filter("src_pos = 4").select(
        T.joined_text(rec["Budget"]).alias("t"), T.as_array(rec["Budget"]).alias("a"),
        T.as_array(rec["Director"]).alias("d"), T.as_array(rec["missing"]).alias("m"),
    ).first()
    assert row["t"] == "$1 million" and row["a"] == ["$1", "million"] and row["d"] is None and row["m"] is None


def test_json_lines_keep_source_positions(spark, scratch_dir, sf001):
    import json
    import os

    from marquee.operators.tables import row_positions
    from marquee.sources.records import read_json_lines

    wiki = spark.read.parquet(f"{sf001}/wiki_movies.parquet")
    ranked = wiki.join(row_positions(wiki, ["src_pos"]), "src_pos")
    out = os.path.join(scratch_dir, "lines")
    # Files split by position ranges, lines in position order inside each file.
    ranked.repartitionByRange(4, "position").sortWithinPartitions("position").select("record").write.text(out)
    got = {r["src_pos"]: json.loads(r["record"]) for r in read_json_lines(spark, out).collect()}
    want = {r["position"]: json.loads(r["record"]) for r in ranked.collect()}
    assert got == want


def test_json_arrays_report_bad_files(spark, scratch_dir):
    import os

    from marquee.sources.records import read_scraped_arrays

    folder = os.path.join(scratch_dir, "arrays")
    os.makedirs(folder)
    # Made-up files for the test: two arrays and one file that is not an array.
    for name, text in [("a.json", '[{"k": 1}, {"k": 2}]'), ("b.json", '[{"k": 3}]'), ("c.json", '{"k": 4}')]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(text)
    reports = []
    rows = read_scraped_arrays(spark, folder, report=reports.append).orderBy("src_pos").collect()
    assert [(r["src_pos"], r["record"]) for r in rows] == [(0, '{"k":1}'), (1, '{"k":2}'), (2, '{"k":3}')]
    assert len(reports) == 1 and "c.json" in reports[0]
