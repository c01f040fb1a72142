"""Value cases for the money, date, duration and id parsers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marquee.functions import casts, dates, durations, ids, money


def run(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    rows = df.select("i", expr(F.col("t")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


MONEY_CASES = [
    ("$12.5 million", 12500000.0),
    ("$ 3 Millon", 3000000.0),
    ("$1.250 billion", 1250000000.0),
    ("$4,200,300", 4200300.0),
    ("$1,234.56", 1234.0),
    ("US$8 million (est.)", 8000000.0),
    ("$10–12 million", 12000000.0),
    ("$10-$12 million", 12000000.0),
    ("$5 million (re-release)", 5000000.0),
    ("$5 million (1990-1991)", None),
    ("$1,234 million", None),
    ("$1,234,567 million", 1234.0),
    ("$1.234", 1.234),
    ("$1.234.567", None),
    ("$500", None),
    ("$5000", None),
    ("£3 million", None),
    ("$12.5 million", 12500000.0),
    (None, None),
]


@pytest.mark.parametrize("citations", [False, True])
def test_money_cases(spark, citations):
    values = [v for v, _ in MONEY_CASES]
    got = run(spark, values, lambda c: money.parse_money(c, citations=citations))
    assert got == [e for _, e in MONEY_CASES]


def test_citations_only_for_budget(spark):
    got = run(spark, ["$4.5[2] million"], lambda c: money.parse_money(c, citations=True))
    assert got == [4500000.0]
    got = run(spark, ["$4.5[2] million"], lambda c: money.parse_money(c, citations=False))
    assert got == [None]


DATE_CASES = [
    ("March 14, 1997", dt.date(1997, 3, 14)),
    ("March 14, 1997", dt.date(1997, 3, 14)),
    ("1997-03-14", dt.date(1997, 3, 14)),
    ("1997/03/14", dt.date(1997, 3, 14)),
    ("March 1997", dt.date(1997, 3, 1)),
    ("14 March 1997", dt.date(1997, 3, 1)),
    ("1997", dt.date(1997, 1, 1)),
    ("March 4, 1997", dt.date(1997, 1, 1)),
    ("1997-03-04", dt.date(1997, 1, 1)),
    ("march 14, 1997", dt.date(1997, 1, 1)),
    ("1996 (festival) March 14, 1997", dt.date(1996, 1, 1)),
    ("February 30, 1997", None),
    ("1997-13-14", None),
    ("1997-02-30", None),
    ("0000", None),
    ("TBA", None),
    (None, None),
]


def test_date_cases(spark):
    got = run(spark, [v for v, _ in DATE_CASES], dates.parse_release_date)
    assert got == [e for _, e in DATE_CASES]


DURATION_CASES = [
    ("102 minutes", 102.0),
    ("102 min", 102.0),
    ("1 hour 42 minutes", 102.0),
    ("1h 42m", 102.0),
    ("2 hours", 120.0),
    ("95 minutes 110 minutes (extended)", 95.0),
    ("90–95 minutes", 95.0),
    ("1 hr, 42 min", 60.0),
    ("1.5 hours", 300.0),
    ("102 Minutes", 0.0),
    ("varies", 0.0),
    (None, None),
]


def test_duration_cases(spark):
    got = run(spark, [v for v, _ in DURATION_CASES], durations.parse_minutes)
    assert got == [e for _, e in DURATION_CASES]


def test_imdb_ids(spark):
    got = run(
        spark,
        ["https://x/title/tt0000042/", "https://x/title/tt12345678", "https://x/", "TT1234567", None],
        ids.extract_id,
    )
    assert got == ["tt0000042", "tt1234567", None, None, None]


def test_flag_to_boolean(spark):
    got = run(spark, ["True", "true", "False", None], casts.flag_to_boolean)
    assert got == [True, False, False, False]


def test_epoch_to_timestamp_has_no_zone_shift(spark):
    df = spark.createDataFrame([(0,), (1000000000,), (None,)], "s long")
    rows = df.select(casts.epoch_to_timestamp(F.col("s")).alias("t")).collect()
    assert [r["t"] for r in rows] == [dt.datetime(1970, 1, 1), dt.datetime(2001, 9, 9, 1, 46, 40), None]
    assert dict(df.select(casts.epoch_to_timestamp(F.col("s")).alias("t")).dtypes)["t"] == "timestamp_ntz"
