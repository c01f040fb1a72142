"""Importance of the members of overlapping groups, by a random walk through their common groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.workspace import written_once


def _passed_on(links: DataFrame, moves: DataFrame) -> DataFrame:
    """What each group receives as ``received`` when every group spreads ``step`` over its members and these over their groups."""
    held = links.join(moves.select("group", (F.col("step") / F.col("size")).alias("part")), "group")
    held = held.groupBy("member").agg(F.sum("part").alias("part"))
    return links.join(held, "member").groupBy("group").agg(F.sum(F.col("part") / F.col("groups")).alias("received"))


def walk_shares(links: DataFrame, weights: DataFrame, restart: float = 0.15, error: float = 1e-9) -> DataFrame:
    """Share of the steps of an endless walk that end at each member: ``member``, ``groups``, ``score``.

    Each step picks a group, with chance ``restart`` any one in proportion to
    its weight and otherwise one of the current member's, and then one of its
    members.  ``links`` has distinct rows (``group``, ``member``), ``weights`` one
    row (``group``, ``weight``) per group.  If all weights are zero, all groups
    weigh the same.  Members whom the walk can't reach have a score of 0.

    The shares solve a linear system with real eigenvalues between ``restart``
    and 1.  Chebyshev's iteration uses these limits: 26 steps reach an accuracy
    for which repeating the walk takes 130.  Only one number per group or member
    moves in a step; the links are read from a table.
    """
    degree = links.groupBy("member").agg(F.count("*").alias("groups"))
    links = written_once(links.join(degree, "member"), "links")
    sizes = links.groupBy("group").agg(F.count("*").alias("size"))
    groups = written_once(sizes.join(weights, "group", "left").select("group", "size", F.coalesce("weight", F.lit(0)).alias("weight")), "groups")
    total, count = groups.agg(F.sum("weight"), F.count("*")).first()
    chance = F.col("weight") / float(total) if total else F.lit(1.0 / max(count, 1))

    middle, reach = (1 + restart) / 2, (1 - restart) / 2
    rate = (1 - math.sqrt(restart)) / (1 + math.sqrt(restart))
    state = groups.select("group", "size", F.lit(0.0).alias("found"), (chance * restart).alias("rest"), (chance * restart / middle).alias("step"))
    pace = reach / middle
    for turn in range(math.ceil(math.log(error / 2) / math.log(rate))):
        rest = F.col("rest") - F.col("step") + (1 - restart) * F.coalesce("received", F.lit(0.0))
        after = 1 / (2 * middle / reach - pace)
        step = F.col("step") * (after * pace) + rest * (2 * after / reach)
        state = state.join(_passed_on(links, state), "group", "left").select(
            "group", "size", (F.col("found") + F.col("step")).alias("found"), rest.alias("rest"), step.alias("step"))
        pace = after
        if turn % 2:  # each step reads the one before twice, so plans must stay short
            state = written_once(state, "walk")
    shares = links.join(state.select("group", (F.greatest("found", F.lit(0.0)) / F.col("size")).alias("share")), "group")
    return shares.groupBy("member").agg(F.first("groups").alias("groups"), F.sum("share").alias("score"))
