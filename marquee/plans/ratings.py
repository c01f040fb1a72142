"""Jobs over the ratings log: cross-tabs, counts, distributions and the
ratings that point at films missing from the film table.

Every job reads only the columns it needs (the Parquet scan is pruned) and
aggregates before any join, so the log shrinks to one row per film or per
rating value before it meets anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marquee.functions.casts import epoch_to_timestamp
from marquee.functions.text import listed_names
from marquee.operators import profile, reconcile
from marquee.operators.ratings import count_by_keys
from marquee.operators.tables import filter_not_null
from marquee.plans import catalog, films
from marquee.sources import tables
from marquee.sources.records import parse_record
from marquee.sources.workspace import run_folder


def rating_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rated film, one count column per half-step value, unseen values null."""
    return films.rating_counts(tables.read_ratings(spark, folder))


def rating_counts_long(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with a user per film and rating value (the unpivoted cross-tab)."""
    return count_by_keys(tables.read_ratings(spark, folder), ["movieId", "rating"], "userId")


def rating_histogram(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Equal-width bins of all rating values between their minimum and maximum."""
    return profile.histogram(tables.read_ratings(spark, folder), "rating", bins)


def rating_summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count, mean, sample deviation, extremes and interpolated quartiles of all ratings."""
    return profile.summary_stats(tables.read_ratings(spark, folder), "rating")


def rating_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and approximate quartiles (within 1% rank error) of all ratings."""
    return profile.approx_quartiles(tables.read_ratings(spark, folder), "rating", accuracy=10000)


def ratings_timed(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings with Unix-second times as zone-less UTC timestamps."""
    r = tables.read_ratings(spark, folder)
    return r.select("userId", "movieId", "rating", epoch_to_timestamp(F.col("timestamp")).alias("rated_at"))


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows per film id that matches no film of the reconciled table."""
    per_film = (
        tables.read_ratings(spark, folder)
        .filter(F.col("movieId").isNotNull())
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    known = catalog.reconciled_films(spark, folder).select(F.col("kaggle_id").alias("movieId"))
    return per_film.join(known, "movieId", "left_anti")


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage of the film job.

    Raw, film and first-per-id counts come from one pass over the scrape,
    metadata counts from one pass over the metadata, pair, film and unrated
    counts from one pass over the joined pairs, and the rating count from
    the Parquet footers.
    """
    scraped = tables.read_scraped(spark, folder)
    recs = films.with_imdb_ids(scraped.select("src_pos", parse_record(F.col("record")).alias("rec")))
    film = films.is_film(F.col("rec"))
    scrape_counts = recs.agg(
        F.count(F.lit(1)).alias("raw_records"),
        F.count_if(film).alias("film_records"),
        (
            F.count_distinct(F.when(film, F.col("imdb_id")))
            + F.max(F.when(film & F.col("imdb_id").isNull(), 1).otherwise(0))
        ).alias("first_per_id"),
    )
    metadata = tables.read_metadata(spark, folder)
    meta_counts = metadata.agg(
        F.count(F.lit(1)).alias("metadata_rows"),
        F.count_if(F.col("adult") == "False").alias("metadata_kept"),
    )
    # Joined pairs, films and unrated films from one pass: every pair is
    # flagged by the date-conflict rule and looked up in the per-film counts.
    pairs = catalog.pairs(spark, folder)
    kept = ~F.coalesce(
        reconcile.date_conflict(
            F.col("release_date_wiki"), films.CONFLICT_AFTER, F.col("release_date_kaggle"), films.CONFLICT_BEFORE
        ),
        F.lit(False),
    )
    counts = films.rating_counts(tables.read_ratings(spark, folder))
    looked_up = reconcile.join_left_lookup(pairs.withColumn("__kept", kept), counts, "kaggle_id", "movieId")
    rated = sum((F.coalesce(F.col(c), F.lit(0)) for c in films.RATING_COLUMNS), F.lit(0))
    pair_counts = looked_up.agg(
        F.count(F.lit(1)).alias("joined_pairs"),
        F.count_if("__kept").alias("movies"),
        F.count_if(F.col("__kept") & (rated == 0)).alias("unrated_movies"),
    )
    rating_rows = tables.read_ratings(spark, folder).agg(F.count(F.lit(1)).alias("rating_rows"))
    parts = [scrape_counts, meta_counts, pair_counts, rating_rows]
    out = None
    for part in parts:
        long = part.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("stage"), F.col(c).cast("bigint").alias("rows")) for c in part.columns])
            ).alias("s")
        ).select("s.*")
        out = long if out is None else out.unionByName(long)
    return out


def rating_activity_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC calendar year of the rating time: rating rows, distinct raters and films, mean rating.

    Distinct counts are planned as an expand-and-aggregate on (year, id), so a
    busy year is spread over many tasks rather than counted in one.
    """
    r = tables.read_ratings(spark, folder)
    year = F.year(epoch_to_timestamp(F.col("timestamp"))).alias("year")
    return r.groupBy(year).agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("userId").alias("raters"),
        F.count_distinct("movieId").alias("films"),
        F.avg("rating").alias("mean_rating"),
    )


def rating_activity_by_release_decade(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows per release decade of the rated film and UTC year of the rating.

    A film's release date is the earliest one among kept metadata rows of its
    id; films with no known date fall under a null decade, and ratings of ids
    missing from the metadata are left out.  Ratings are first reduced to
    (film, year) counts, so the join meets at most films x years rows.
    """
    per_film_year = (
        tables.read_ratings(spark, folder)
        .filter(F.col("movieId").isNotNull())
        .groupBy("movieId", F.year(epoch_to_timestamp(F.col("timestamp"))).alias("rating_year"))
        .agg(F.count(F.lit(1)).alias("ratings"))
    )
    released = (
        films.clean_metadata(tables.read_metadata(spark, folder))
        .filter(F.col("kaggle_id").isNotNull())
        .groupBy(F.col("kaggle_id").alias("movieId"))
        .agg(F.min("release_date").alias("release_date"))
    )
    decade = (F.floor(F.year("release_date") / 10) * 10).cast("int").alias("release_decade")
    return (
        per_film_year.join(released, "movieId")
        .groupBy(decade, "rating_year")
        .agg(F.sum("ratings").cast("bigint").alias("ratings"))
    )


def rating_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each half-step rating value among the ratings of each UTC rating year.

    Ratings are counted per (year, value) with a partial aggregate; the yearly
    totals come from a window partitioned by year over that small table.
    """
    r = tables.read_ratings(spark, folder).filter(F.col("rating").isin(films.HALF_STEPS))
    per_value = r.groupBy(
        F.year(epoch_to_timestamp(F.col("timestamp"))).alias("rating_year"), "rating"
    ).agg(F.count(F.lit(1)).alias("ratings"))
    total = F.sum("ratings").over(Window.partitionBy("rating_year"))
    return per_value.select("rating_year", "rating", "ratings", (F.col("ratings") / total).alias("share"))


def _rating_profile(spark: SparkSession, folder: str, names: Column, into: str) -> DataFrame:
    """Films, ratings and mean rating per name, with unrated films counted and their ratings 0.

    Ratings are first reduced to a sum and a count per film, so the join with
    the (film, name) pairs meets one row per film.
    """
    per_film = (
        filter_not_null(filter_not_null(tables.read_ratings(spark, folder), "movieId"), "rating")
        .groupBy("movieId")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    )
    pairs = catalog.reconciled_films(spark, folder).select(
        F.col("kaggle_id").alias("movieId"), F.explode(F.array_distinct(names)).alias(into)
    )
    pairs = filter_not_null(filter_not_null(pairs, into), "movieId").distinct()
    return pairs.join(per_film, "movieId", "left").groupBy(into).agg(
        F.count(F.lit(1)).alias("films"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
        (F.sum("total") / F.sum("n")).alias("mean_rating"),
    )


def director_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Films, ratings and mean rating per credited director over the reconciled films.

    Each rating of a film counts once for every distinct director credited on
    it, even when the film id appears in several reconciled rows.  A director
    with unrated films only has 0 ratings and no mean.
    """
    return _rating_profile(spark, folder, F.col("director"), "director")


def genre_rating_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Films, ratings and mean rating per genre of the reconciled films.

    Genre names are read from the metadata's list-of-dict text.  Each rating of a
    film counts once for every distinct genre of that film id.
    """
    return _rating_profile(spark, folder, listed_names(F.col("genres")), "genre")


def low_budget_hits(spark: SparkSession, folder: str, share: float = 0.25) -> DataFrame:
    """Films in the lowest ``share`` of known budgets whose rating count is in the top ``share``.

    The budget cut is the ``share`` quantile of positive budgets, the
    ratings cut the ``1 - share`` quantile of rating counts over all
    reconciled films (unrated films count 0).  Both are approximate
    quantiles (rank error about 1e-4): an exact global quantile would merge
    a map as large as the film table in one task.  The cuts are returned
    with every row.
    """
    films_rated = catalog.movies_with_ratings(spark, folder).select(
        "imdb_id", "kaggle_id", "title", "budget", "popularity",
        sum((F.col(c) for c in films.RATING_COLUMNS), F.lit(0)).alias("ratings"),
    )
    # Written once in the shared folder: the two cuts and the rows all read it.
    path = run_folder(spark, "films_rated")
    films_rated.write.parquet(path)
    films_rated = spark.read.schema(films_rated.schema).parquet(path)
    budget_cut = films_rated.filter(F.col("budget") > 0).select(F.percentile_approx("budget", share, 10000)).scalar()
    ratings_cut = films_rated.select(F.percentile_approx("ratings", 1.0 - share, 10000)).scalar()
    hits = films_rated.filter((F.col("budget") > 0) & (F.col("budget") <= budget_cut) & (F.col("ratings") >= ratings_cut))
    return hits.select(
        "imdb_id", "kaggle_id", "title", "budget", "ratings", "popularity",
        budget_cut.alias("budget_cut"), ratings_cut.cast("bigint").alias("ratings_cut"),
    )


# Activity buckets by ratings per user: (label, lowest count, highest count or None).
ACTIVITY_BUCKETS = [("1", 1, 1), ("2-10", 2, 10), ("11-100", 11, 100), ("over 100", 101, None)]


def rating_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Raters and their ratings per activity bucket (ratings per user: 1, 2-10, 11-100, over 100).

    Rows with a null user are left out.  Ratings are counted per user with a
    partial aggregate, then per bucket over the (much smaller) user table.
    """
    per_user = (
        tables.read_ratings(spark, folder)
        .filter(F.col("userId").isNotNull())
        .groupBy("userId")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    bucket = None
    for label, lo, hi in ACTIVITY_BUCKETS:
        cond = F.col("n") >= lo if hi is None else F.col("n").between(lo, hi)
        bucket = F.when(cond, label) if bucket is None else bucket.when(cond, label)
    return per_user.groupBy(bucket.alias("activity")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("n").cast("bigint").alias("ratings")
    )


def repeat_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """User and film pairs rated more than once: count, first and last value, seconds between.

    First and last follow the rating time; at equal times the lower value
    counts as first and the higher as last.  Rows with a null user, film or
    rating are left out.  One partial aggregate per (user, film) pair.
    """
    r = tables.read_ratings(spark, folder).filter(
        F.col("userId").isNotNull() & F.col("movieId").isNotNull() & F.col("rating").isNotNull()
    )
    per_pair = r.groupBy("userId", "movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.min_by("rating", F.struct("timestamp", "rating")).alias("first_rating"),
        F.max_by("rating", F.struct("timestamp", "rating")).alias("last_rating"),
        (F.max("timestamp") - F.min("timestamp")).alias("seconds_between"),
    )
    return per_pair.filter(F.col("ratings") > 1)
