"""Spells of activity: moments of one owner with no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(moments: DataFrame, owner: str, at: str, longest_pause: int) -> DataFrame:
    """One row per session of each ``owner``: ``session_start``, ``session_end`` and the number of ``moments``.

    ``at`` holds whole seconds.  A pause of exactly ``longest_pause`` seconds continues a session, a longer one ends it.

    Moments within one stretch of ``longest_pause`` seconds always belong together, so each stretch is first reduced to
    one row.  The window per owner then orders stretches, of which even the busiest owner has few.
    """
    stretch = F.floor(F.col(at) / longest_pause).alias("stretch")
    parts = moments.groupBy(owner, stretch).agg(F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy(owner).orderBy("stretch")
    pause = F.col("first") - F.lag("last").over(in_order)
    parts = parts.withColumn("begins", F.when(pause <= longest_pause, 0).otherwise(1))
    parts = parts.withColumn("session", F.sum("begins").over(in_order))
    return parts.groupBy(owner, "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("moments")
    ).drop("session")
