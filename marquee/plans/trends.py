"""Jobs on how the audience and the ratings of films develop over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.operators.reach import daily_summaries, distinct_within
from marquee.operators.shifts import strongest_shifts
from marquee.plans import catalog
from marquee.sources import tables
from marquee.sources.workspace import written_once

_DAY = 86400


def _counted(ratings: DataFrame) -> DataFrame:
    return ratings.filter(F.col("userId").isNotNull() & F.col("rating").isNotNull())


def daily_raters(ratings: DataFrame) -> DataFrame:
    """One summary of the raters of each UTC day; write it once and count the raters of any span from it."""
    day = F.date_from_unix_date(F.floor(F.col("timestamp") / _DAY).cast("int"))
    return daily_summaries(_counted(ratings).select(day.alias("day"), "userId"), "day", "userId")


def rater_reach(spark: SparkSession, folder: str, spans: tuple[int, ...] = (1, 7, 30, 365)) -> DataFrame:
    """How many different users rated films within the day, week, month and year up to each day.

    Counts are estimates with a standard error of about 0.6 percent.
    """
    daily = written_once(daily_raters(tables.read_ratings(spark, folder)), "daily_raters")
    counts = None
    for days in spans:
        one = distinct_within(daily, "day", days).select("day", F.lit(days).alias("span_days"), F.col("distinct").alias("raters"))
        counts = one if counts is None else counts.unionByName(one)
    return counts


def rating_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """When the level of each film's ratings changed most, to spot manipulated votes and mixed-up films."""
    rated = _counted(tables.read_ratings(spark, folder)).select("movieId", "timestamp", "rating")
    return strongest_shifts(rated, "movieId", "timestamp", "rating").select(
        "movieId", "shifted_at", F.col("n_before").alias("ratings_before"), F.col("n_after").alias("ratings_after"),
        (F.col("total_before") / F.col("n_before")).alias("mean_before"), (F.col("total_after") / F.col("n_after")).alias("mean_after"), "strength",
    )


def time_to_popularity(spark: SparkSession, folder: str, popular: int = 100) -> DataFrame:
    """What share of films reaches ``popular`` ratings within how many days of release.

    Films that have not got there yet count for as long as they were watched, so the
    share is that of a Kaplan-Meier estimate and not too low for recent films.
    """
    ratings = tables.read_ratings(spark, folder)
    log = ratings.agg(F.min("timestamp").alias("log_start"), F.max("timestamp").alias("log_end"))
    released = catalog.reconciled_films(spark, folder).filter(F.col("kaggle_id").isNotNull()).groupBy(F.col("kaggle_id").alias("movieId"))
    released = released.agg((F.unix_date(F.min("release_date")).cast("bigint") * _DAY).alias("released"))
    watched = released.join(F.broadcast(log), F.col("released").between(F.col("log_start"), F.col("log_end")))
    watched = written_once(watched.select("movieId", "released", F.floor((F.col("log_end") - F.col("released")) / _DAY).alias("until")), "released_films")

    # Releases are at midnight, so whole days since the release are calendar days.
    per_day = _counted(ratings).groupBy("movieId", F.floor(F.col("timestamp") / _DAY).alias("rated")).agg(F.count(F.lit(1)).alias("n"))
    per_day = per_day.join(watched, "movieId").select("movieId", (F.col("rated") - F.col("released") / _DAY).cast("bigint").alias("day"), "n")
    so_far = F.sum("n").over(Window.partitionBy("movieId").orderBy("day"))
    reached = per_day.filter(F.col("day") >= 0).withColumn("so_far", so_far).filter(F.col("so_far") >= popular)
    reached = reached.groupBy("movieId").agg(F.min("day").alias("reached"))

    ends = watched.join(reached, "movieId", "left").groupBy(F.coalesce("reached", "until").alias("day"))
    ends = ends.agg(F.count(F.lit(1)).alias("films"), F.count("reached").alias("became_popular"))
    # One row per day is left, so these windows stay small however many films there are.
    ends = ends.withColumn("watched", F.sum("films").over(Window.orderBy(F.desc("day"))))
    others = F.product((F.col("watched") - F.col("became_popular")) / F.col("watched")).over(Window.orderBy("day"))
    return ends.withColumn("share_popular", 1 - others).filter(F.col("became_popular") > 0).select("day", "watched", "became_popular", "share_popular")
