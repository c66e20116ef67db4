"""Gapless per-batch line numbers and the report's reading order.

A plain ``row_number()`` over ``Window.partitionBy(batch)`` puts each batch in
one task, which does not hold when one batch carries a large share of all
lines. Instead the lines are range-partitioned on (batch, order keys), so a
large batch spreads over many tasks; each task numbers its rows locally and a
small table of per-(batch, task) counts turns local positions into gapless
per-batch numbers. The range-partitioned frame is checkpointed to the
session's checkpoint folder so that its positions are fixed before the counts
are taken (and so that a lost executor does not recompute them differently).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


class CheckpointFolderMissing(RuntimeError):
    """The session names no checkpoint folder."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise CheckpointFolderMissing(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def _ordering(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def place_in_order(df: DataFrame, group: str, keys: Sequence[str]) -> DataFrame:
    """``df`` range-partitioned and sorted on (group, keys), checkpointed.

    Adds ``_task`` (the partition holding the row) and ``_pos`` (increasing
    along the order within a task). A group larger than a partition spans
    several tasks.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [F.col(group).asc_nulls_first(), *_ordering(keys)]
    # The range partitioner samples its input before the shuffle; keeping the
    # input for the checkpoint avoids computing it a second time.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        placed = (
            source.repartitionByRange(*order)
            .sortWithinPartitions(*order)
            .withColumn("_task", F.spark_partition_id())
            .withColumn("_pos", F.monotonically_increasing_id())
            .checkpoint(eager=True)
        )
    finally:
        source.unpersist()
    return placed


def number_within(
    df: DataFrame, group: str, keys: Sequence[str], name: str = "num_linea"
) -> DataFrame:
    """Add ``name``: 1..N within each ``group`` value, ordered by ``keys``.

    Ascending, NULLs first. Rows equal in ``group`` and every key may be
    numbered in either order. The numbers do not depend on how ``df`` is
    partitioned.
    """
    placed = place_in_order(df, group, keys)
    # At most (#groups + #tasks) rows: range partitioning keeps each group's
    # rows contiguous, so only one group can straddle each task boundary.
    counts = placed.groupBy(group, "_task").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        group, "_task", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    numbered = placed.join(F.broadcast(offsets), [group, "_task"])
    return numbered.select(
        *df.columns,
        (F.col("_pos") - F.col("_first") + F.col("_offset") + 1).cast("bigint").alias(name),
    )


LINE_ORDER = ("empleado", "pronro", "orden", "fechadesde", "fechahasta", "cliqnro", "nrodoc")


def number_lines(lines: DataFrame) -> DataFrame:
    """Number each batch's declaration lines 1..N in the declaration's order.

    The order is employee, run, movement code, dates, payslip and national id,
    ascending with NULLs first.
    """
    return number_within(lines, "bpronro", LINE_ORDER)


def order_report(report: DataFrame) -> DataFrame:
    """Rows sorted by batch, then line number (a range-partitioned global sort)."""
    return report.orderBy(F.col("bpronro").asc(), F.col("num_linea").asc())
