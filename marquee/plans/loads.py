"""Load jobs: the film table and the ratings log written to table targets.

Each job takes a session, the source folder and optionally a target; with
no target it writes to a new folder under the session's shared workspace
(``spark.checkpoint.dir``) and returns the written table read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from marquee.plans import catalog
from marquee.sources import sinks, tables
from marquee.sources.streams import stream_table
from marquee.sources.workspace import run_folder

log = logging.getLogger(__name__)

MOVIES = "movies"
RATINGS = "ratings"


def _target(spark: SparkSession, target):
    return target if target is not None else sinks.FolderTarget(run_folder(spark, "tables"))


def movies_table_create(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Create and fill the film table; fails if it already exists."""
    target = _target(spark, target)
    sinks.create_table(catalog.build_movies(spark, folder), target, MOVIES)
    return sinks.read_table(spark, target, MOVIES)


def movies_table_append(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Append the reconciled films to the film table, creating it when missing."""
    target = _target(spark, target)
    sinks.append_table(catalog.build_movies(spark, folder), target, MOVIES)
    return sinks.read_table(spark, target, MOVIES)


def movies_table_reload(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Replace every row of the film table with a fresh build."""
    target = _target(spark, target)
    sinks.reload_table(catalog.build_movies(spark, folder), target, MOVIES)
    return sinks.read_table(spark, target, MOVIES)


def movies_upsert(spark: SparkSession, batch: DataFrame, target: sinks.FolderTarget) -> DataFrame:
    """Merge a batch of reconciled films into the film table by ``imdb_id`` in one commit."""
    sinks.upsert_table(batch, target, MOVIES, "imdb_id")
    return sinks.read_table(spark, target, MOVIES)


def movies_with_ratings_write(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write the films-with-ratings table as a plain Parquet folder, replacing earlier output of this job."""
    path = path or run_folder(spark, "output")
    sinks.replace_output(catalog.movies_with_ratings(spark, folder), path)
    return spark.read.parquet(path)


def load_ratings(
    spark: SparkSession, folder: str, target, load_id: str | None = None, batch_rows: int = 1_000_000
) -> sinks.LoadResult:
    """Append the whole ratings log to table ``ratings`` in files of at most ``batch_rows`` rows.

    A batch takes a few input files per task slot.  Every call loads the log once
    more, unless ``load_id`` names an earlier load into a folder target: then the
    batches that it committed are skipped.  A database
    commits each partition on its own, so a load that failed there is to be
    repeated into an emptied table.
    """
    ratings = tables.read_ratings(spark, folder)
    if isinstance(target, sinks.JdbcTarget):
        result = sinks.timed_load(ratings, target, RATINGS)
    else:
        files = max(64, 4 * spark.sparkContext.defaultParallelism)
        arriving = stream_table(spark, tables.table_path(folder, tables.RATINGS), ratings.schema, files)
        result = sinks.bulk_load(arriving, target, RATINGS, load_id, batch_rows)
    log.info("loaded %d rows into %s in %.1f s", result.rows, RATINGS, result.seconds)
    return result


def ratings_load(spark: SparkSession, folder: str, target=None, load_id: str | None = None) -> DataFrame:
    """Copy the ratings log into table ``ratings`` and return the table read back; ``load_id`` resumes a stopped load."""
    target = _target(spark, target)
    load_ratings(spark, folder, target, load_id)
    return sinks.read_table(spark, target, RATINGS)


def load_metrics(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Rows written and elapsed seconds of a ratings load."""
    result = load_ratings(spark, folder, _target(spark, target))
    return spark.createDataFrame(
        [(result.table_name, result.rows, float(result.seconds))], "table_name string, rows bigint, seconds double"
    )


def movie_data_prep(
    spark: SparkSession,
    folder: str,
    target=None,
    reload: bool = False,
    with_ratings_path: str | None = None,
) -> DataFrame:
    """The whole batch job: validate, load ``movies`` and ``ratings``, report rows per table.

    Strict metadata conversions are checked over all kept rows before any
    write, so a bad value fails the job with nothing written.  The film
    table is appended (or replaced with ``reload``); ratings are appended in
    bounded batches.  Elapsed seconds are logged per table.  A target that can't
    take both tables is refused before any write.
    """
    target = _target(spark, target)
    if not isinstance(target, (sinks.FolderTarget, sinks.JdbcTarget)):
        raise TypeError(f"a {type(target).__name__} can't hold the film and ratings tables")
    movies = catalog.build_movies(spark, folder)
    write = sinks.reload_table if reload else sinks.append_table
    movie_load = sinks.timed_load(movies, target, MOVIES, write)
    log.info("loaded %d rows into %s in %.1f s", movie_load.rows, MOVIES, movie_load.seconds)
    rating_load = load_ratings(spark, folder, target)
    if with_ratings_path:
        movies_with_ratings_write(spark, folder, with_ratings_path)
    return spark.createDataFrame(
        [(MOVIES, movie_load.rows), (RATINGS, rating_load.rows)], "table_name string, rows_loaded bigint"
    )
