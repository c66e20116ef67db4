"""Groups of records that are linked with each other, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla.operators.numbering import ensure_checkpoint_dir


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach over ``links`` (columns ``a``, ``b``).

    Returns ``id`` and ``group``, one row per id of a link. In each round every
    id points to the smallest id among its own and its neighbours' groups, and
    then to where that one points, so chains shorten by more than half and the
    rounds grow with the logarithm of the longest chain. Everything stays in
    Spark; each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    both = links.where("a <> b").select("a", "b")
    both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("group")).checkpoint()
    while True:
        near = both.join(groups.toDF("b", "near"), "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        lower = groups.join(near, "id").select("id", "group", F.least("group", "near").alias("next"))
        # Where an id moves, its old group's head may move along, which links whole groups at once.
        heads = lower.groupBy(F.col("group").alias("id")).agg(F.min("next").alias("head"))
        moved = lower.join(heads, "id", "left").select(
            "id", "group", F.least("next", F.coalesce("head", "next")).alias("next")
        )
        jumped = moved.join(
            moved.select(F.col("id").alias("next"), F.col("next").alias("further")), "next", "left"
        ).select("id", "group", F.least("next", F.coalesce("further", "next")).alias("next")).checkpoint()
        groups = jumped.select("id", F.col("next").alias("group"))
        if jumped.where(F.col("next") < F.col("group")).isEmpty():
            return groups
