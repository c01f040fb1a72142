"""Slices, samples, approximate quartiles and the wide record table."""

import json
import os
import tempfile

import duckdb
import pytest

from pyspark.sql import functions as F

from marquee.operators.records import column_names
from marquee.operators.tables import row_positions, sample_rows, slice_rows
from marquee.plans import catalog, ratings
from tests.conftest import DATA_DIR

FOLDER = os.path.join(DATA_DIR, "sf0.01")


def positions():
    return [p for p, in duckdb.sql(f"select src_pos from '{FOLDER}/wiki_movies.parquet' order by src_pos").fetchall()]


def window(pos, start, n):
    """Positions start .. start+n-1, a negative start counted from the end, clipped to the table."""
    lo = start if start >= 0 else len(pos) + start
    return pos[max(lo, 0):max(lo + n, 0)]


@pytest.mark.parametrize("start,n", [(0, 5), (100, 7), (-5, 5), (-3, 10), (235, 10), (10_000, 5), (-300, 4), (-300, 100)])
def test_slices(spark, start, n):
    pos = positions()
    want = window(pos, start, n)
    got = [r["src_pos"] for r in catalog.slice_records(spark, FOLDER, start, n).collect()]
    assert got == want


def test_sample_is_exact_distinct_and_reproducible(spark):
    a = catalog.sample_metadata_rows(spark, FOLDER, n=7, seed=3).collect()
    b = catalog.sample_metadata_rows(spark, FOLDER, n=7, seed=3).collect()
    c = catalog.sample_metadata_rows(spark, FOLDER, n=7, seed=4).collect()
    assert len(a) == 7 and a == b and a != c
    total = duckdb.sql(f"select count(*) from '{FOLDER}/movie_metadata.parquet'").fetchall()[0][0]
    assert catalog.sample_metadata_rows(spark, FOLDER, n=total + 10, seed=1).count() == total


def test_sample_spreads_over_the_table(spark):
    hits = set()
    for seed in range(20):
        hits |= {r["id"] for r in catalog.sample_metadata_rows(spark, FOLDER, n=5, seed=seed).collect()}
    assert len(hits) > 60


def test_approx_quartiles_within_one_percent_rank(spark):
    values = sorted(r for r, in duckdb.sql(f"select rating from '{FOLDER}/user_ratings.parquet' where rating is not null").fetchall())
    n = len(values)
    row = ratings.rating_quartiles_approx(spark, FOLDER).first()
    assert row["count"] == n
    for p, q in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        lo = sum(1 for v in values if v < q)
        hi = sum(1 for v in values if v <= q)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n


def test_wide_table(spark):
    raw = duckdb.sql(f"select src_pos, record from '{FOLDER}/wiki_movies.parquet'").fetchall()
    keys = sorted({k for _, t in raw for k in json.loads(t)})
    wide = catalog.scraped_wide_table(spark, FOLDER)
    assert len(wide.columns) == len(keys) + 1 == len({c.lower() for c in wide.columns})
    path = tempfile.mkdtemp(prefix="marquee-run-") + "/wide"
    wide.write.parquet(path)
    got = {r[0]: tuple(r[1:]) for r in spark.read.parquet(path).select("src_pos", *[f"`{c}`" for c in wide.columns[1:]]).collect()}
    for pos, text in raw:
        rec = json.loads(text)
        want = tuple(None if rec.get(k) is None else json.dumps(rec[k], separators=(",", ":"), ensure_ascii=False) for k in keys)
        assert got[pos] == want


def test_column_names_differ_beyond_case():
    names = column_names(["b", "a", "A", "A_2", "src_pos"], ["src_pos"])
    assert names == {"A": "A", "A_2": "A_2", "a": "a_3", "b": "b", "src_pos": "src_pos_2"}


@pytest.fixture(scope="module")
def large_table(spark):
    """300,000 wide rows in mixed order, more than one partition holds after any shuffle."""
    path = tempfile.mkdtemp(prefix="marquee-run-") + "/large"
    rows = spark.range(300_000).select((F.col("id") * 7919 % 300_007).alias("k"), *[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256).alias(f"c{i}") for i in range(4)])
    rows.repartition(16).write.parquet(path)
    return spark.read.parquet(path)


def test_positions_slices_and_samples_of_a_large_table(spark, large_table):
    keys = sorted(r.k for r in large_table.select("k").collect())
    numbered = row_positions(large_table, ["k"])
    assert sorted((r.position, r.k) for r in numbered.collect()) == list(enumerate(keys))
    assert [r.k for r in slice_rows(large_table, "k", 150_000, 10).collect()] == keys[150_000:150_010]
    assert [r.k for r in slice_rows(large_table, "k", -200_000, 3).collect()] == keys[100_000:100_003]
    drawn = [r.k for r in sample_rows(large_table, 150_000, seed=1).select("k").collect()]
    assert len(drawn) == len(set(drawn)) == 150_000 and set(drawn) <= set(keys)
