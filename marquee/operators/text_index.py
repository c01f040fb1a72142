"""An index of the words of many texts, kept as Parquet, and ranked searches in it.

The index folder holds three tables:

* ``postings``: ``word``, ``id``, ``times`` (how often the text has the word) and
  ``length`` (words of the text), sorted by word.  A search reads only the row
  groups that may hold its words.
* ``words``: the number of ``texts`` per word, sorted too.
* ``totals``: one row with the number of ``texts`` and their ``length``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def words(text: Column | str) -> Column:
    """The longest runs of Unicode letters and digits, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower)


def write_index(texts: DataFrame, id_column: str, text_column: str, path: str) -> None:
    """Index one row per text in the new folder ``path``; a null text is left out, one without words counts.

    Rows of a frequent word are spread over files by id, so no task holds them all.
    """
    counted = texts.select(F.col(id_column).alias("id"), words(text_column).alias("words")).where("words is not null")
    counted = counted.select("id", "words", F.size("words").cast("long").alias("length"))
    postings = counted.select("id", "length", F.explode("words").alias("word")).groupBy("word", "id", "length").agg(F.count("*").alias("times"))
    postings.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{path}/postings")
    spark = texts.sparkSession
    per_word = spark.read.parquet(f"{path}/postings").groupBy("word").agg(F.count("*").alias("texts"))
    per_word.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/words")
    counted.agg(F.count("*").alias("texts"), F.coalesce(F.sum("length"), F.lit(0)).alias("length")).write.parquet(f"{path}/totals")


def search(spark: SparkSession, path: str, searches: Sequence[str], most: int = 20, saturation: float = 1.2, by_length: float = 0.75) -> DataFrame:
    """The ``most`` best texts for each search: ``search``, ``place``, ``id``, ``score``.

    Texts are ranked by BM25: rare words weigh more, repetitions less and less,
    and a word in a long text less than in a short one.  Scores have six
    decimals; equal ones are placed by id.  A search whose words no text has
    gives no rows.
    """
    totals = spark.read.parquet(f"{path}/totals").first()
    wanted = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    wanted = wanted.select("search", F.explode(F.array_distinct(words("search"))).alias("word"))
    terms = [r["word"] for r in wanted.select("word").distinct().collect()]  # bounded by the searches, which the caller wrote
    known = F.col("word").isin(terms)
    per_word = spark.read.parquet(f"{path}/words").where(known).select("word", F.log((totals["texts"] + 1) / (F.col("texts") + 0.5)).alias("weight"))
    hits = spark.read.parquet(f"{path}/postings").where(known).join(F.broadcast(wanted.join(per_word, "word")), "word")
    mean = max(totals["length"], 1) / max(totals["texts"], 1)
    damping = saturation * (1 - by_length + by_length * F.col("length") / mean)
    part = F.col("weight") * (saturation + 1) * F.col("times") / (F.col("times") + damping)
    scored = hits.groupBy("search", "id").agg(F.round(F.sum(part), 6).alias("score")).where("score > 0")
    place = F.row_number().over(Window.partitionBy("search").orderBy(F.desc("score"), "id"))
    return scored.withColumn("place", place).where(F.col("place") <= most).select("search", "place", "id", "score")
