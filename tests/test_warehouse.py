"""The linked film tables, joined again and compared with the film table."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.plans import  warehouse
from marquee.sources import tables


def bag(df):
    return sorted(map(str, df.collect()))


def test_film_with_several_rows(spark):
    df = spark.createDataFrame([("a", 7, "x"), ("a", 3, "y"), ("a", None, "z"), ("b", None, "w")], "imdb_id string, kaggle_id long, title string")
    assert sorted(map(tuple, warehouse.one_row_per_film(df).collect())) == [("a", 3, "y"), ("b", None, "w")]


def test_ratings_are_linked_without_sorting_them(spark):
    rows = [(1, 7, 4.0), (1, 7, 4.0), (2, 8, None), (None, None, 3.0), (3, 9, 1.0)]
    ratings = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double")
    linked = warehouse.link_ratings(ratings, spark.createDataFrame([(7, 70), (8, 80), (5, 50)], "movieId bigint, film_id bigint"))
    assert bag(linked) == bag(spark.createDataFrame([({7: 70, 8: 80}.get(r[1]), *r) for r in rows], linked.schema))
    plan = linked._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort " not in plan


def test_missing_key_fails(spark):
    df = spark.range(1).select(F.lit(None).cast("bigint").alias("film_id"))
    with pytest.raises(PySparkException, match="missing film_id"):
        df.select(warehouse._referred("film_id")).collect()
