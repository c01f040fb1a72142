"""Search in the film table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import text_index
from marquee.plans import catalog
from marquee.sources.workspace import run_folder

SEARCHES = ("silent island", "Ghost in a winter storm", "the secret stranger")


def index_overviews(spark: SparkSession, folder: str, path: str) -> None:
    """Index the overview of every film in the new folder ``path``; of several, the first in code point order."""
    films = catalog.reconciled_films(spark, folder).where("kaggle_id is not null and overview is not null")
    text_index.write_index(films.groupBy("kaggle_id").agg(F.min("overview").alias("overview")), "kaggle_id", "overview", path)


def overview_search(spark: SparkSession, folder: str, searches: Sequence[str] = SEARCHES, index: str | None = None) -> DataFrame:
    """The 20 films whose overviews fit each search best.

    ``index`` names a folder that :func:`index_overviews` wrote; without one, a new
    index is written first.
    """
    if index is None:
        index = run_folder(spark, "overview_index")
        index_overviews(spark, folder, index)
    return text_index.search(spark, index, searches).withColumnRenamed("id", "kaggle_id")
