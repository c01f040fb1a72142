"""Readers for the raw inputs of the film catalogue jobs.

A *source folder* holds one Parquet file or folder per table, named
``<table>.parquet``.  Only the columns a query selects are read: Catalyst
prunes the scan and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCRAPED = "wiki_movies"
METADATA = "movie_metadata"
RATINGS = "user_ratings"
RATING_LOG = "rating_log"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_scraped(spark: SparkSession, folder: str) -> DataFrame:
    """Scraped film records: ``src_pos BIGINT, record STRING`` (one JSON object each)."""
    return read_table(spark, folder, SCRAPED)


def read_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Film metadata export with every column as text."""
    return read_table(spark, folder, METADATA)


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings log: ``userId, movieId, rating, timestamp``."""
    return read_table(spark, folder, RATINGS)


def read_rating_log(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with their place of arrival: ``log_pos, userId, movieId, rating, timestamp``."""
    return read_table(spark, folder, RATING_LOG)
