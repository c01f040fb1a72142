"""Popularity model: learns a known rule on held-out films; no worse than the majority on real tables."""

from pyspark.sql import functions as F

from marquee.plans import popularity


def test_model_learns_a_known_rule(spark):
    # Invented films for the test: popular exactly when budget is high and the film is in a collection.
    rows = []
    for i in range(800):
        budget = float((i * 7919) % 1000) * 1e5
        collection = "c" if i % 10 < 6 else None
        pop = 50.0 if (budget > 5e7 and collection) else 1.0 + (i % 5) / 100
        rows.append((f"tt{i:07d}", i, f"film {i}", budget, pop, 100.0, None, collection, [], [], "en", "[]"))
    schema = (
        "imdb_id string, kaggle_id bigint, title string, budget double, ratings double, runtime double, "
        "release_date date, belongs_to_collection string, starring array<string>, country array<string>, "
        "original_language string, genres string"
    )
    scored = popularity.scored_films(spark.createDataFrame(rows, schema))
    test = scored.filter(F.col("split") == "test")
    acc = test.select(F.avg((F.col("predicted") == F.col("popular")).cast("double"))).first()[0]
    assert test.count() > 100 and acc > 0.9


def test_real_tables_not_worse_than_majority(spark, sf001):
    import os

    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    scored = popularity.scored_films(popularity.rated_films(spark, folder))
    test = scored.filter(F.col("split") == "test")
    acc, share = test.select(
        F.avg((F.col("predicted") == F.col("popular")).cast("double")), F.avg("popular")
    ).first()
    assert acc >= max(share, 1 - share) - 0.02
    out = popularity.popularity_prediction(spark, folder)
    assert out.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert out.filter(~(F.col("budget") > 0)).count() == 0


def test_backtest_splits_by_release_year(spark, sf001):
    import os

    folder = os.path.join(os.path.dirname(sf001), "sf0.1")
    row = popularity.popularity_backtest(spark, folder).first()
    labelled = popularity.labelled(popularity.film_features(popularity.rated_films(spark, folder)))
    dated = labelled.filter(F.col("release_year") > 0)
    assert row["train_films"] == dated.filter(F.col("release_year") < row["cut_year"]).count()
    assert row["test_films"] == dated.filter(F.col("release_year") >= row["cut_year"]).count()
    assert 0 <= row["auc"] <= 1 and 0 <= row["accuracy"] <= 1 and 0.5 <= row["majority_accuracy"] <= 1
