"""How many tasks share a step whose rows multiply or widen after the shuffle."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The task that a row is dealt to, where rows lie together by batch.
TASK = "_task"


def dealt_by_size(rows: DataFrame, size_of: DataFrame, per_task: int, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys`` over one task per ``per_task`` rows of ``size_of``.

    Adaptive execution joins shuffled partitions by their compressed bytes. Where
    each row then gives dozens of rows or columns, its tasks outgrow their memory
    with the input; a number of tasks taken from the rows keeps them equally large.
    There is at least one task per core.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(size_of.count() // per_task + 1, cores), *keys)


@dataclass(frozen=True)
class BatchTasks:
    """Tasks that each hold the rows of some employees of one batch or a few.

    ``batches`` lists where each batch starts in the row of all payslips and how
    many it has; every task takes an equal piece of that row. A large batch has
    several tasks and small ones share a task, so rows that are written by batch
    need no further shuffle.
    """

    batches: DataFrame
    per_task: int
    count: int

    @classmethod
    def of(cls, payslips: DataFrame, per_task: int) -> "BatchTasks":
        """Tasks of ``per_task`` payslips each, or fewer where some cores would have none."""
        spark = payslips.sparkSession
        # One row per batch: bounded by the requests.
        sizes = sorted(tuple(r) for r in payslips.groupBy("bpronro").count().collect())
        total, starts = 0, []
        for batch, size in sizes:
            starts.append((batch, total, size))
            total += size
        per_task = min(per_task, total // spark.sparkContext.defaultParallelism + 1)
        batches = spark.createDataFrame(starts, "bpronro bigint, _start bigint, _size bigint")
        return cls(batches, per_task, total // per_task + 1)

    def deal(self, rows: DataFrame) -> DataFrame:
        """``rows`` of the payslips' batches with their :data:`TASK`, dealt out by it.

        All rows of a batch employee have the same task.
        """
        place = F.col("_start") + F.pmod(F.xxhash64("empleado"), F.col("_size"))
        task = F.floor(place / self.per_task).cast("int")
        placed = rows.join(F.broadcast(self.batches), "bpronro").withColumn(TASK, task)
        return placed.drop("_start", "_size").repartitionById(self.count, F.col(TASK))
