"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla.llm.storage import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has the columns ``a`` and ``b``. Returns ``node`` and
    ``component``, one row per node of a link. Each pass hands every node to
    its smallest neighbour and contracts the graph, so the passes grow with the
    logarithm of the longest path. Nodes and links stay in Spark throughout.
    """
    links = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    labels = labels.withColumn("component", F.col("node"))
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("old"), F.col("b").alias("new")),
            F.struct(F.col("b").alias("old"), F.col("a").alias("new")))).alias("s")).select("s.*")
        moves = saved(ends.groupBy("old").agg(F.min("new").alias("new")).where("new < old"))
        links = saved(
            links.join(moves.toDF("a", "to_a"), "a", "left").join(moves.toDF("b", "to_b"), "b", "left")
            .select(F.coalesce("to_a", "a").alias("x"), F.coalesce("to_b", "b").alias("y"))
            .where("x <> y")
            .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
        labels = saved(
            labels.join(moves.toDF("component", "to"), "component", "left")
            .select("node", F.coalesce("to", "component").alias("component")))
    return labels
