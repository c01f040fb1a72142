"""Dirty CSV files with headers, read as text columns bound by header name.

Spark's CSV reader takes the header of the first file and binds every other
file by position, which silently mixes columns when files list them in
different orders.  :func:`read_text_csv` first reads the header line of each
file, groups files by header, reads each group with
its own header and unions the groups by column name.  Quoted fields may
hold line breaks and doubled quotes; empty fields and the given null tokens
become null, and a short row gets nulls for its missing fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def file_headers(spark: SparkSession, paths: Sequence[str]) -> dict[str, str]:
    """First line of each file, keyed by file path; only the start of each file is read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()

    def first_line(file: str) -> tuple[str, str]:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(path.getFileSystem(conf).open(path), "UTF-8"))
        try:
            return path.toString(), reader.readLine() or ""
        finally:
            reader.close()

    files = spark.read.text(list(paths)).inputFiles()
    with ThreadPoolExecutor(32) as pool:  # the time goes into opening files
        return dict(pool.map(first_line, files))


def read_text_csv(
    spark: SparkSession,
    paths: Sequence[str],
    columns: Sequence[str] | None = None,
    null_tokens: Sequence[str] = ("NA",),
    multiline: bool = True,
) -> DataFrame:
    """Read CSV files with headers into STRING columns bound by name.

    ``columns`` fixes the output columns and their order (missing ones are
    null); by default it is the union of all headers in first-seen order.
    ``multiline`` allows line breaks inside quotes, which makes each file one
    task; tall files without them (such as a ratings log) should pass False
    so Spark can split them.
    """
    groups: dict[str, list[str]] = {}
    for file, header in sorted(file_headers(spark, paths).items()):
        groups.setdefault(header, []).append(file)
    frames = []
    for files in groups.values():
        df = (
            spark.read.option("header", True)
            .option("multiLine", multiline)
            .option("escape", '"')
            .option("mode", "PERMISSIVE")
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            # Only unquoted empty fields are null; a quoted "" stays an empty text.
            .option("nullValue", "\u0000")
            .csv(files)
        )
        frames.append(df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns]))
    if columns is None:
        seen: list[str] = []
        for df in frames:
            seen += [c for c in df.columns if c not in seen]
        columns = seen
    aligned = [
        df.select(*[(F.col(f"`{c}`") if c in df.columns else F.lit(None).cast("string")).alias(c) for c in columns])
        for df in frames
    ]
    out = reduce(DataFrame.unionByName, aligned)
    tokens = [t for t in null_tokens]
    return out.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in columns])


def read_typed_csv(spark: SparkSession, paths: Sequence[str], types: dict[str, str]) -> DataFrame:
    """Read splittable CSV files with headers and convert columns by name to ``types``.

    Text that does not convert becomes null; columns keep the order of ``types``.
    """
    text = read_text_csv(spark, paths, columns=list(types), null_tokens=(), multiline=False)
    return text.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()])
