"""What films without a known budget probably cost."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import catalog
from marquee.sources.workspace import written_once

log = logging.getLogger(__name__)


def _number(name: str) -> Column:
    """A column's positive, finite values; null otherwise."""
    value = F.col(name).cast("double")
    return F.when((value > 0) & (value < float("inf")), value)


#: What the estimate depends on; trees tell a missing value, which becomes -1, from all others.
FEATURES = {
    "log_revenue": lambda: F.log1p(_number("revenue")),
    "log_votes": lambda: F.log1p(_number("vote_count")),
    "popularity": lambda: _number("popularity"),
    "runtime": lambda: _number("runtime"),
    "year": lambda: F.year("release_date"),
    "month": lambda: F.month("release_date"),
    "english": lambda: (F.col("original_language") == "en").cast("int"),
    "in_collection": lambda: F.col("belongs_to_collection").isNotNull().cast("int"),
    "stars": lambda: F.size("starring"),
    "producers": lambda: F.size("producers"),
    "companies": lambda: F.regexp_count("production_companies", F.lit("'name'")),
    "genres": lambda: F.regexp_count("genres", F.lit("'name'")),
}


def budget_features(movies: DataFrame) -> DataFrame:
    """One row per film: ``imdb_id``, the features and ``log_budget``, null if no row of the film has a budget."""
    values = [F.coalesce(F.max(make().cast("double")), F.lit(-1.0)).alias(name) for name, make in FEATURES.items()]
    return movies.groupBy("imdb_id").agg(*values, F.log(F.max(_number("budget"))).alias("log_budget"))


def budget_model(known: DataFrame) -> PipelineModel:
    """A random forest for the logarithm of the budget; each tree level is one pass over ``known``.

    Trees see all rows and differ by their features: of few rows, a sample may be empty, and its tree would answer zero.
    """
    forest = RandomForestRegressor(
        labelCol="log_budget", numTrees=60, maxDepth=5, minInstancesPerNode=5, bootstrap=False, featureSubsetStrategy="onethird", seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"), forest]).fit(known)


def held_out_error(films: DataFrame, parts: int = 5) -> DataFrame:
    """Errors on one of ``parts`` parts of the known budgets, learned from the others.

    ``error`` is the median of ``|ln(estimate / budget)|`` and ``median_error`` that of always giving the
    median budget.  Both are null if there are too few known budgets to hold any out.
    """
    known = films.filter(F.col("log_budget").isNotNull()).withColumn("hidden", F.pmod(F.xxhash64("imdb_id"), F.lit(parts)) == 0)
    train, test = known.filter(~F.col("hidden")), known.filter("hidden")
    middle = train.select(F.percentile_approx("log_budget", 0.5, 10000)).first()[0]
    if middle is None:
        return films.sparkSession.createDataFrame([(0, None, None)], "held_out bigint, error double, median_error double")
    off = [F.percentile_approx(F.abs(F.col("log_budget") - guess), 0.5, 10000) for guess in (F.col("prediction"), F.lit(middle))]
    return budget_model(train).transform(test).agg(F.count(F.lit(1)).alias("held_out"), off[0].alias("error"), off[1].alias("median_error"))


def budget_estimate_error(spark: SparkSession, folder: str) -> DataFrame:
    """How far budget estimates are off on held-out films, beside always giving the median budget."""
    return held_out_error(written_once(budget_features(catalog.reconciled_films(spark, folder)), "budget_features"))


def budget_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Probable budget in dollars of each film for which no source has one; the held-out error goes to the log."""
    return estimated_budgets(catalog.reconciled_films(spark, folder))


def estimated_budgets(movies: DataFrame) -> DataFrame:
    """``imdb_id`` and ``estimated_budget`` of films without a known budget; null only if no film has one."""
    films = written_once(budget_features(movies), "budget_features")
    known, unknown = films.filter(F.col("log_budget").isNotNull()), films.filter(F.col("log_budget").isNull())
    if known.isEmpty():
        return unknown.select("imdb_id", F.lit(None).cast("double").alias("estimated_budget"))
    log.info("budget estimates on held-out films: %s", held_out_error(films).first().asDict())
    return budget_model(known).transform(unknown).select("imdb_id", F.exp("prediction").alias("estimated_budget"))
