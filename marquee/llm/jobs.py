"""Jobs that apply the operators to the tables of a folder and return digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import audit, infill, licenses, mix, near, personal, pieces, quality, repeats, secrets, simhash, token_files, topk
from marquee.llm.tables import saved
from marquee.sources.workspace import run_folder


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("spans", lambda s: s.kind.isin(kinds))


def _span_report(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts per strict kind, a digest of the strict spans, and all spans as text."""
    counts = [F.size(_of_kinds([k])).cast("long").alias(f"n_{k}") for k in kinds]
    strict = found.withColumn("strict", _of_kinds(kinds))
    return strict.select("doc_id", *counts, F.sha2(_listed("strict"), 256).alias("base_sha256"), _listed("spans").alias("spans"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return _span_report(personal.find_personal_data(_documents(spark, folder)), list(personal.PATTERNS))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = topk.quantized(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return topk.top_k(vectors, "vec_id % 20 = 0")


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token shards and list what the shards hold."""
    path = run_folder(spark, "tokens")
    token_files.write_tokens(_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from each document."""
    taken = mix.mix_sources(_documents(spark, folder))
    return taken.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.find_licenses(_documents(spark, folder))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    return pieces.encode_pieces(_documents(spark, folder), _tokenizer("piece_bpe_32k.model"), "doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether the learned quality rules keep it."""
    measured = saved(quality.measure(_documents(spark, folder), "doc_id"), "measures")
    rules = quality.fit_rules(measured, spark.read.parquet(f"{folder}/labels.parquet"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    failed = quality.base_failed()
    return measured.select("row.doc_id", *counts, failed.alias("base_failed"), (~failed & quality.verdict(rules)).alias("kept"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return _span_report(secrets.find_secrets(_documents(spark, folder)), ["assign", "access", "hex"])


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return near.near_duplicates(_documents(spark, folder), shingle_words=4, percent=85).drop("row_key")


def unrepeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere too."""
    rest = repeats.remove_repeated_passages(_documents(spark, folder), length=35)
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove in every possible order, per language.

    They drop short texts (A), those with few different words (B), many
    capitals (C) or symbols (D), and copies of an earlier document (E).
    """
    conditions = {
        "A": F.expr("n_words < 100"),
        "B": F.expr("100 * n_distinct_words < 80 * n_words"),
        "C": F.expr("100 * n_capitals > 10 * n_chars"),
        "D": F.expr("n_symbols > 0"),
    }
    outcomes = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    failed = audit.failures(_documents(spark, folder), labels, conditions, "E", outcomes)
    return audit.interactions(failed, [*conditions, "E"], {"good": "good_lost", "toxic": "toxic_lost"})


def infill_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, and the text rebuilt from it."""
    made = infill.restored(infill.fill_in_middle(_documents(spark, folder)))
    counts = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
    return made.select(*counts, F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near ones that it belongs to."""
    groups = simhash.near_fingerprints(_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
