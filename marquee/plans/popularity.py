"""Which low-budget films are likely to become popular?

The reconciled film table gives pre-release features (budget, runtime,
release month and year, collection membership, cast and country counts,
language, genre count).  A film is *popular* when its number of user ratings is
in the top quarter of all films.  A logistic regression is trained with
Spark ML on a deterministic 80% of films (split by a hash of the IMDb id)
and scores the rest; the job returns low-budget films (budget at or below
the median known budget) with their predicted probability.

Training is distributed: feature assembly is a projection, the quartile and
median are approximate aggregates, and logistic regression runs as
iterative tree aggregates over the partitions.  Rating counts are the outcome,
so they and vote counts are no features: they are only known after release.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans import catalog, films
from marquee.sources.workspace import run_folder

FEATURES = [
    "log_budget", "runtime_min", "release_year", "release_month", "in_collection", "n_starring",
    "n_countries", "english", "n_genres", "budget_known",
]


def rated_films(spark: SparkSession, folder: str) -> DataFrame:
    """The film table with the number of ``ratings`` of each film, written once for the steps of the model."""
    rated = catalog.movies_with_ratings(spark, folder)
    rated = rated.withColumn("ratings", sum((F.col(c) for c in films.RATING_COLUMNS), F.lit(0))).drop(*films.RATING_COLUMNS)
    path = run_folder(spark, "films_rated")
    rated.write.parquet(path)
    return spark.read.schema(rated.schema).parquet(path)


def film_features(movies: DataFrame) -> DataFrame:
    """Pre-release features of reconciled films, nulls replaced by 0 with a known-flag for budget."""
    budget = F.coalesce(F.col("budget"), F.lit(0.0))
    return movies.select(
        "imdb_id", "kaggle_id", "title", "budget", "ratings",
        F.log1p(F.greatest(budget, F.lit(0.0))).alias("log_budget"),
        F.coalesce(F.col("runtime"), F.lit(0.0)).alias("runtime_min"),
        F.coalesce(F.year("release_date"), F.lit(0)).cast("double").alias("release_year"),
        F.coalesce(F.month("release_date"), F.lit(0)).cast("double").alias("release_month"),
        F.col("belongs_to_collection").isNotNull().cast("double").alias("in_collection"),
        F.coalesce(F.size("starring"), F.lit(0)).cast("double").alias("n_starring"),
        F.coalesce(F.size("country"), F.lit(0)).cast("double").alias("n_countries"),
        (F.col("original_language") == "en").cast("double").alias("english"),
        F.coalesce(F.regexp_count(F.col("genres"), F.lit("'name'")), F.lit(0)).cast("double").alias("n_genres"),
        (budget > 0).cast("double").alias("budget_known"),
    ).na.fill(0.0, subset=FEATURES)


def labelled(features: DataFrame, top_share: float = 0.25) -> DataFrame:
    cut = features.select(F.percentile_approx("ratings", 1.0 - top_share, 10000)).scalar()
    split = F.when(F.abs(F.xxhash64("imdb_id", "kaggle_id")) % 10 < 8, "train").otherwise("test")
    return features.filter(F.col("ratings").isNotNull()).select(
        "*", (F.col("ratings") >= cut).cast("double").alias("popular"), split.alias("split")
    )


def popularity_model(train: DataFrame):
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="popular", maxIter=50, regParam=0.01),
        ]
    )
    return pipeline.fit(train)


def scored_films(movies: DataFrame) -> DataFrame:
    """All labelled films with ``probability`` and ``predicted``, and whether each was trained on.

    Logistic regression caches its own training instances, so the input is
    not persisted here and nothing stays cached after the job.
    """
    data = labelled(film_features(movies))
    model = popularity_model(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        "imdb_id", "kaggle_id", "title", "budget", "ratings", "popular", "split",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").alias("predicted"),
    )


def popularity_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Low-budget films with the predicted probability of becoming popular."""
    scored = scored_films(rated_films(spark, folder))
    median_budget = scored.filter(F.col("budget") > 0).select(F.percentile_approx("budget", 0.5, 10000)).scalar()
    low = scored.filter((F.col("budget") > 0) & (F.col("budget") <= median_budget))
    return low.select(
        "imdb_id", "kaggle_id", "title", "budget", "probability", "predicted", "popular", "split"
    )


def popularity_backtest(spark: SparkSession, folder: str, test_share: float = 0.2) -> DataFrame:
    """The model trained on earlier releases and scored on the latest ``test_share`` of them.

    The cut-off is the approximate ``1 - test_share`` quantile of known
    release years; films before it train the model, films from it on are
    scored.  One row: cut-off year, film counts, held-out AUC, accuracy and
    the accuracy of always predicting the majority class.
    """
    data = labelled(film_features(rated_films(spark, folder))).filter(F.col("release_year") > 0).persist()
    cut = data.select(F.percentile_approx("release_year", 1.0 - test_share, 10000)).first()[0]
    train, test = data.filter(F.col("release_year") < cut), data.filter(F.col("release_year") >= cut)
    scored = popularity_model(train).transform(test).persist()
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="popular").evaluate(scored)
    summary = scored.agg(
        F.count(F.lit(1)).alias("test_films"),
        F.avg((F.col("prediction") == F.col("popular")).cast("double")).alias("accuracy"),
        F.avg("popular").alias("positive_share"),
    ).first()
    train_films = train.count()
    data.unpersist()
    scored.unpersist()
    positive = summary["positive_share"] or 0.0
    return spark.createDataFrame(
        [(int(cut), train_films, summary["test_films"], float(auc), summary["accuracy"], max(positive, 1 - positive))],
        "cut_year int, train_films bigint, test_films bigint, auc double, accuracy double, majority_accuracy double",
    )
