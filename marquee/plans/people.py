"""Jobs on the people who make films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.common_sets import common_sets
from marquee.operators.network import walk_shares
from marquee.plans import catalog
from marquee.plans.matching import attributes_of
from marquee.sources import tables
from marquee.sources.workspace import written_once


def film_people(movies: DataFrame) -> DataFrame:
    """Each distinct film and credited person, whatever the role: ``imdb_id``, ``person``."""
    people = F.explode(F.flatten(F.array(*(F.coalesce(F.col(role), F.array().cast("array<string>")) for role in catalog.CREDIT_ROLES))))
    return movies.select("imdb_id", people.alias("person")).filter(F.col("person").isNotNull()).distinct()


def rating_weights(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Ratings per film over all of its metadata ids: ``imdb_id``, ``weight``."""
    rated = ratings.filter(F.col("userId").isNotNull() & F.col("rating").isNotNull())
    counts = rated.groupBy(F.col("movieId").alias("kaggle_id")).agg(F.count("*").alias("ratings"))
    ids = movies.select("imdb_id", "kaggle_id").distinct()
    return ids.join(counts, "kaggle_id").groupBy("imdb_id").agg(F.sum("ratings").alias("weight"))


def credit_network(spark: SparkSession, folder: str) -> DataFrame:
    """How closely shared films tie each film maker to much-rated films.

    The score is the share of steps that end at a person on an endless walk from
    person to person through common films, which starts anew at a film, in
    proportion to its ratings, every seventh step or so.
    """
    movies = catalog.reconciled_films(spark, folder).select("imdb_id", "kaggle_id", *catalog.CREDIT_ROLES)
    movies = written_once(movies, "credited_films")
    links = film_people(movies).select(F.col("imdb_id").alias("group"), F.col("person").alias("member"))
    weights = rating_weights(movies, tables.read_ratings(spark, folder)).withColumnRenamed("imdb_id", "group")
    scores = walk_shares(links, weights)
    return scores.select(F.col("member").alias("person"), F.col("groups").alias("films"), "score")


#: What films may have in common: the name of each kind of trait and where it comes from.
TRAIT_ATTRIBUTES = {"genres": "genre", "production_countries": "country"}
TRAIT_ROLES = ["director", "starring"]


def film_traits(movies: DataFrame) -> DataFrame:
    """Each distinct film and genre, country, director or star, such as ``genre: Drama``: ``imdb_id``, ``trait``."""
    kind = F.create_map(*(F.lit(text) for pair in TRAIT_ATTRIBUTES.items() for text in pair))[F.col("attribute")]
    traits = attributes_of(movies, list(TRAIT_ATTRIBUTES)).select("imdb_id", F.concat(kind, F.lit(": "), "name").alias("trait"))
    for role in TRAIT_ROLES:
        traits = traits.unionByName(movies.select("imdb_id", F.explode(role).alias("name")).select("imdb_id", F.concat(F.lit(f"{role}: "), "name").alias("trait")))
    return traits.filter(F.col("trait").isNotNull()).distinct()


def credit_patterns(spark: SparkSession, folder: str, least_films: int = 5) -> DataFrame:
    """Genres, countries, directors and stars that at least ``least_films`` films have in common.

    ``lift`` tells how many times more films have all these traits than if each
    trait fell on films by chance.
    """
    movies = catalog.reconciled_films(spark, folder).select("imdb_id", *TRAIT_ATTRIBUTES, *TRAIT_ROLES)
    movies = written_once(movies, "films_with_traits")
    traits = written_once(film_traits(movies), "film_traits")
    total = movies.select("imdb_id").distinct().count()
    found = written_once(common_sets(traits.select(F.col("imdb_id").alias("owner"), F.col("trait").alias("item")), least_films), "patterns")
    shares = traits.groupBy("trait").agg((F.count(F.lit(1)) / F.lit(total)).alias("share"))
    by_chance = found.select("items", F.explode("items").alias("trait")).join(shares, "trait").groupBy("items").agg(F.product("share").alias("chance"))
    return found.join(by_chance, "items").select(
        F.col("items").alias("traits"), F.col("owners").alias("films"), (F.col("owners") / F.lit(total) / F.col("chance")).alias("lift"))
