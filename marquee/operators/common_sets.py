"""Sets of items that many owners have in common."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import written_once


def common_sets(held: DataFrame, least: int, smallest: int = 2) -> DataFrame:
    """Sets of ``smallest`` or more items that at least ``least`` owners have in common: ``items``, ``owners``.

    ``held`` has distinct rows (``owner``, ``item``) without nulls.  Each group of owners gives one set,
    that of all items which they share; items are in order of their UTF-8 bytes.

    The search starts from all owners and splits each group by one more item at a time.  A group that is
    reached in several ways is followed once, so the work grows with the sets returned and not with
    their subsets.  Owners of one set are spread over all tasks, even if a third of them share an item.
    """
    # A group is known by its size and two hashes of its owners that don't depend on their order.
    owners = F.struct(F.count(F.lit(1)).alias("n"), F.bit_xor("one").alias("one"), F.bit_xor("two").alias("two"))
    everyone = F.struct(*(F.lit(0).cast("bigint").alias(c) for c in ("n", "one", "two")))
    often = held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least).select("item")
    held = written_once(held.join(often, "item").select("owner", "item"), "held_items")
    members = held.select("owner").distinct().select(everyone.alias("group"), "owner")
    steps, reached = [], []
    while True:
        hashed = members.select("group", "owner", F.xxhash64("owner").alias("one"), F.xxhash64(F.lit("two"), "owner").alias("two"))
        split = hashed.join(held, "owner").groupBy("group", "item").agg(owners.alias("part")).filter(F.col("part.n") >= least)
        steps.append(written_once(split, "split_groups"))
        parts = steps[-1].filter(F.col("part") != F.col("group")).groupBy("part").agg(F.min(F.struct("group", "item")).alias("way"))
        for earlier in reached:
            parts = parts.join(earlier.select("part"), "part", "left_anti")
        reached.append(written_once(parts, "owner_groups"))
        if reached[-1].isEmpty():
            break
        ways = reached[-1].select("part", "way.*")
        members = written_once(members.join(ways, "group").join(held, ["owner", "item"]).select(F.col("part").alias("group"), "owner"), "group_members")
    shared = reduce(DataFrame.unionByName, steps).filter(F.col("part") == F.col("group"))
    sets = shared.groupBy("group").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return sets.filter(F.size("items") >= smallest).select("items", F.col("group.n").alias("owners"))
