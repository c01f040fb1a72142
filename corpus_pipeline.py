"""Prepare a document table for training: filter, deduplicate, redact, mix and encode.

Each stage takes the documents that the stage before it kept.  All but the last
return the columns of ``documents``; the last returns the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm import mix, near, personal, pieces, quality
from marquee.llm.tables import saved


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or meet a learned rule for low quality.

    Null and empty texts count as too short; repeated rows are judged alike.
    """
    rules = quality.fit_rules(quality.measure(docs, "doc_id"), spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.measure(docs, *docs.columns).where(~quality.base_failed() & quality.verdict(rules)).select("row.*")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near-duplicates, and one of each repeated row.

    Null and empty texts are near nothing and stay.
    """
    groups = near.near_duplicates(docs)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    same = F.when(F.col("n_shingles") > 0, F.col("component_id"))
    alone = F.when(same.isNull(), F.col("row_key"))
    keepers = groups.groupBy(same.alias("group"), alone.alias("alone")).agg(F.min(first).alias("first")).select("first.row_key")
    return _numbered(_keyed(docs).join(keepers, "row_key", "left_semi")).where("copy = 1").select("row.*")


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in brackets and update the number of characters.

    Null and empty texts stay as they are, and repeated rows stay repeated.
    """
    selection = personal.learn_selection(saved(personal.examine(docs, "doc_id"), "proposals"))
    spans = personal.examine(docs, *docs.columns).select("row", F.col("row.text").alias("text"), personal.selected_spans(selection).alias("spans"))
    clean = F.when(F.size("spans") > 0, personal.redacted("text", "spans")).otherwise(F.col("text"))
    new = {"text": clean, "n_chars": F.length(clean).cast(docs.schema["n_chars"].dataType)}
    return spans.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source reaches its target share of the words.

    Null and empty texts have no words, so the balance of their source decides on them alone; repeated rows are drawn each.
    """
    taken = _numbered(mix.mix_sources(docs).select("row_key", "copies"), "copies").where("copies > 0")
    rows = _numbered(_keyed(docs)).join(taken, ["row_key", "copy"])
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn each text into SentencePiece ids; null and empty texts have none, and repeated rows are encoded each."""
    return pieces.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "doc_id", "source")


def _keyed(docs: DataFrame) -> DataFrame:
    """All columns as struct ``row``, so that none can clash with those of a stage, and a hash of id and text."""
    return docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number rows with the same id and text from 1 in column ``copy``."""
    return rows.withColumn("copy", F.row_number().over(Window.partitionBy("row_key").orderBy("row_key", *order)))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again by the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
