"""Plan checks: jobs stay on the JVM, avoid all-pairs joins and never window a whole table in one task."""

import json

import pytest

from marquee.plans import catalog, popularity, ratings

JOBS = {
    **{n: getattr(catalog, n) for n in [
        "movies_with_ratings", "build_movies", "clean_scraped_movies", "clean_movie_metadata", "film_records",
        "scraped_imdb_ids", "scraped_first_per_id", "fold_alt_titles", "merge_alias_keys", "scraped_key_values",
        "key_census", "sparse_column_report", "non_string_values", "slice_records", "box_office_amounts",
        "budget_amounts", "release_dates", "running_times", "money_pattern_coverage",
        "running_time_pattern_coverage", "unparsed_money_values", "unparsed_running_times", "corrupt_metadata_rows",
        "metadata_cast_failures", "flag_value_counts", "metadata_duplicate_ids", "null_profile", "join_key_coverage",
        "title_disagreements", "missing_metadata_titles", "release_date_conflicts", "films_missing_wiki_date",
        "rival_numeric_agreement", "release_year_pairs", "box_office_under_billion", "fill_source_counts",
        "language_value_counts", "constant_columns", "sample_metadata_rows", "film_credit_counts", "title_variants",
    ]},
    **{n: getattr(ratings, n) for n in [
        "rating_pivot", "rating_counts_long", "rating_histogram", "rating_summary_stats", "rating_quartiles_approx",
        "ratings_timed", "orphan_ratings", "stage_counts", "rating_activity_by_year", "rating_activity_by_release_decade", "rating_value_drift", "rating_user_activity", "repeat_ratings", "director_rating_profile", "genre_rating_profile", "low_budget_hits",
    ]},
}

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def unpartitioned_windows(df):
    """Window operators of the physical plan whose partition list is empty."""
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return [n for n in nodes if n.get("class", "").endswith("WindowExec") and not n.get("partitionSpec")]


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_is_jvm_only_and_partitioned(spark, sf0001, name):
    text = plan_text(JOBS[name](spark, sf0001))
    for node in FORBIDDEN:
        assert node not in text, f"{name} plans {node}"
    assert not unpartitioned_windows(JOBS[name](spark, sf0001)), f"{name} windows a whole table in one task"


def test_window_check_detects_unpartitioned_windows(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("g", F.col("id") % 2)
    whole = df.withColumn("r", F.row_number().over(Window.orderBy("id")))
    per_group = df.withColumn("r", F.row_number().over(Window.partitionBy("g").orderBy("id")))
    assert unpartitioned_windows(whole)
    assert not unpartitioned_windows(per_group)


def test_flagship_scans_are_pruned_and_filtered(spark, sf0001):
    text = plan_text(catalog.movies_with_ratings(spark, sf0001))
    assert "PushedFilters: [IsNotNull(movieId), In(rating" in text
    assert "ReadSchema: struct<userId:bigint,movieId:bigint,rating:double>" in text
    assert "EqualTo(adult,False)" in text


def test_popularity_scoring_stays_on_the_jvm(spark, sf0001):
    text = plan_text(popularity.scored_films(popularity.rated_films(spark, sf0001)))
    for node in FORBIDDEN:
        assert node not in text
