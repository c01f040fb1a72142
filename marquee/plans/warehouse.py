"""Films, people, credits, attributes and ratings as linked tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import catalog
from marquee.plans.matching import ATTRIBUTES, attributes_of
from marquee.sources import sinks, tables
from marquee.sources.workspace import run_folder, written_once


def _referred(key: str) -> Column:
    """A key that must exist: a row without it fails the load."""
    return F.coalesce(F.col(key), F.raise_error(F.lit(f"a row refers to a missing {key}"))).alias(key)


def one_row_per_film(movies: DataFrame) -> DataFrame:
    """Of several rows of a film, the one with the smallest metadata id."""
    others = [c for c in movies.columns if c != "imdb_id"]
    order = F.struct(F.col("kaggle_id").isNull(), "kaggle_id", F.xxhash64(*others))
    return movies.groupBy("imdb_id").agg(F.min_by(F.struct(*others), order).alias("film")).select("imdb_id", "film.*")


def film_credits(movies: DataFrame) -> DataFrame:
    """Each distinct film, role and credited person: ``imdb_id``, ``role``, ``name``."""
    roles = F.explode(F.array(*(F.struct(F.lit(r).alias("role"), F.col(r).alias("names")) for r in catalog.CREDIT_ROLES)))
    credited = movies.select("imdb_id", roles.alias("r")).select("imdb_id", "r.role", F.explode("r.names").alias("name"))
    return credited.filter(F.col("name").isNotNull()).distinct()


def link_ratings(ratings: DataFrame, film_ids: DataFrame) -> DataFrame:
    """Each rating with the ``film_id`` of its ``movieId``, null if ``film_ids`` has none; there each ``movieId`` comes once.

    A task holds its share of the film keys and lets the ratings pass by.  Sorting
    the ratings instead would spill to disk where a film has very many.
    """
    return ratings.join(film_ids.hint("shuffle_hash"), "movieId", "left").select("film_id", *ratings.columns)


def film_warehouse_load(spark: SparkSession, folder: str, target=None) -> DataFrame:
    """Load six linked tables, replacing earlier ones, and report the rows of each.

    ``films``, ``people`` and ``attributes`` have the unique keys ``film_id``, ``person_id`` and
    ``attribute_id``.  ``credits``, ``film_traits`` and ``ratings`` refer to them; the load fails if such a key
    doesn't exist.  Ratings of films outside the film table have a null ``film_id`` and count as ``unlinked``.
    Where films share a metadata id, its ratings belong to the smallest IMDb id.

    Tables are replaced one after the other and each load makes new keys, so
    tables shouldn't be joined while a load is running or after one that failed.
    """
    target = target if target is not None else sinks.FolderTarget(run_folder(spark, "warehouse"))

    def load(df: DataFrame, table: str, key: str | None = None) -> DataFrame:
        # Keys are read back from the table: computed again, they might differ.
        sinks.reload_table(df.select(F.monotonically_increasing_id().alias(key), "*") if key else df, target, table)
        return sinks.read_table(spark, target, table)

    movies = written_once(catalog.build_movies(spark, folder), "films")
    credits = written_once(film_credits(movies), "credits")
    traits = written_once(attributes_of(movies), "film_traits")
    loaded = {
        "films": load(one_row_per_film(movies).drop(*catalog.CREDIT_ROLES, *ATTRIBUTES), "films", "film_id"),
        "people": load(credits.select("name").distinct(), "people", "person_id"),
        "attributes": load(traits.select("attribute", "code", "name").distinct(), "attributes", "attribute_id"),
    }
    film_ids = loaded["films"].select("imdb_id", "film_id")

    people = credits.join(film_ids, "imdb_id", "left").join(loaded["people"], "name", "left")
    loaded["credits"] = load(people.select(_referred("film_id"), "role", _referred("person_id")), "credits")

    a, t = loaded["attributes"].alias("a"), traits.join(film_ids, "imdb_id", "left").alias("t")
    same = [F.col(f"t.{c}").eqNullSafe(F.col(f"a.{c}")) for c in ("attribute", "code", "name")]
    loaded["film_traits"] = load(t.join(a, same, "left").select(_referred("film_id"), _referred("attribute_id")), "film_traits")

    rated = movies.filter(F.col("kaggle_id").isNotNull()).groupBy(F.col("kaggle_id").alias("movieId")).agg(F.min("imdb_id").alias("imdb_id"))
    rated = rated.join(film_ids, "imdb_id", "left").select("movieId", _referred("film_id"))
    loaded["ratings"] = load(link_ratings(tables.read_ratings(spark, folder), rated), "ratings")

    report = None
    for name, table in loaded.items():
        unlinked = F.count_if(F.col("film_id").isNull()) if name == "ratings" else F.lit(0).cast("bigint")
        one = table.agg(F.count(F.lit(1)).alias("rows"), unlinked.alias("unlinked")).select(F.lit(name).alias("table_name"), "rows", "unlinked")
        report = one if report is None else report.unionByName(one)
    return report
