"""Intermediate tables in the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in a new shared folder and read it back.

    This cuts the lineage, so a lost executor never makes Spark repeat the steps
    before it, and a table that is read several times is computed once.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, table: DataFrame, key: str, count: str) -> DataFrame:
    """Join ``rows`` to the one row of ``table`` with their ``key``, which must exist.

    ``count`` is the column of ``table`` that says how many rows have the key.  Keys
    with over a thousandth of all rows, at most a thousand, are sent to every
    task; so no task receives all rows of a frequent key.
    """
    total = table.agg(F.sum(count)).first()[0] or 0
    frequent = F.col(count) * 1000 > total
    few, many = F.broadcast(table.where(frequent).drop(count)), table.where(~frequent).drop(count)
    return rows.join(few, key).unionByName(rows.join(F.broadcast(table.where(frequent).select(key)), key, "left_anti").join(many, key))
