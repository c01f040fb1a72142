"""Scraped JSON records as ``MAP<STRING, VARIANT>``.

Keys vary per record, some differ only by case, and one key may hold a
string in one record and a list in another.  Schema inference cannot hold
such data, so each record is parsed into a map from key to ``VARIANT``:
absent keys stay absent, a JSON null stays a (non-SQL-null) variant null,
and strings stay apart from lists.  Parsing is a narrow, per-row expression.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

log = logging.getLogger(__name__)

RECORD_MAP = "map<string,variant>"


def parse_record(text: Column) -> Column:
    """Parse JSON object text into ``MAP<STRING,VARIANT>``; non-objects give null.

    When a key repeats inside one object, its last value counts.
    """
    parsed = F.from_json(text, RECORD_MAP)
    entries = F.map_entries(parsed)
    last_wins = F.map_from_entries(
        F.filter(
            entries,
            lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]),
        )
    )
    has_repeats = F.size(F.array_distinct(F.map_keys(parsed))) < F.size(parsed)
    return F.when(has_repeats, last_wins).otherwise(parsed)


def with_record_map(df: DataFrame, record_col: str = "record", into: str = "rec") -> DataFrame:
    """Add the parsed record map as column ``into``."""
    return df.withColumn(into, parse_record(F.col(record_col)))


def non_object_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Records that are not JSON objects (arrays, scalars or broken text)."""
    return df.filter(F.from_json(F.col(record_col), RECORD_MAP).isNull())


def read_json_arrays(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read files that each hold one JSON array of record objects.

    Returns ``file, pos, record``: ``pos`` is the element's position in its
    array and ``record`` the element as compact JSON text.  Each file is
    read whole by one task, so the input should be many moderate files;
    files that do not hold a JSON array give no rows (see
    :func:`bad_array_files`).
    """
    items = _array_items(spark, paths)
    return items.select("file", F.posexplode("items").alias("pos", "item")).select(
        "file", "pos", F.to_json("item").alias("record")
    )


def bad_array_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Files that do not hold a JSON array, so that a load can report them."""
    return _array_items(spark, paths).filter(F.col("items").isNull()).select("file")


def _array_items(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    raw = spark.read.option("wholetext", True).text(paths)
    return raw.select(
        F.col("_metadata.file_path").alias("file"),
        F.from_json("value", "array<variant>").alias("items"),
    )


def with_source_positions(arrays: DataFrame, into: str = "src_pos") -> DataFrame:
    """Number records by file order then array position, 0-based, without a global sort.

    Per-file counts (one row per file) become offsets in a small window, then
    every element adds its file's offset to its array position.
    """
    counts = arrays.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    # One row per file: the window over the file list is bounded by the file count.
    offsets = counts.select(
        "file",
        F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(
            "offset"
        ),
    )
    return arrays.join(offsets, "file").select(
        (F.col("offset") + F.col("pos")).cast("bigint").alias(into), "record"
    )


def read_json_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read JSON Lines files (one record per line) with each record's source position.

    Unlike a JSON array, a JSON Lines file is split across tasks.  Positions
    follow file path order, then line order: each split numbers its lines
    locally, a table with one row per split turns split sizes into offsets,
    and every line adds its split's offset, so ``src_pos`` is the global line
    number; blank lines are numbered but not returned.  Returns
    ``src_pos, record``.
    """
    lines = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("mid"),
        F.col("value").alias("record"),
    )
    splits = lines.groupBy("file", "block").agg(F.min("mid").alias("first"), F.count(F.lit(1)).alias("n"))
    # One row per input split: the running total is bounded by the split count.
    offsets = splits.select(
        "file", "block", "first",
        F.coalesce(
            F.sum("n").over(Window.orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
    )
    joined = lines.join(offsets, ["file", "block"])
    numbered = joined.select((F.col("offset") + F.col("mid") - F.col("first")).alias("src_pos"), "record")
    return numbered.filter(F.trim("record") != "")


def read_scraped_arrays(spark: SparkSession, paths: str | list[str], report=log.warning) -> DataFrame:
    """Scraped records from JSON-array files as ``src_pos, record``, reporting files that are not arrays.

    Files that do not hold a JSON array are passed to ``report`` (one call
    listing them, bounded by the number of files) and contribute no rows.
    """
    bad = [r["file"] for r in bad_array_files(spark, paths).collect()]
    if bad:
        report(f"{len(bad)} file(s) do not hold a JSON array: {', '.join(sorted(bad))}")
    return with_source_positions(read_json_arrays(spark, paths))
