"""Incremental slot totals and payslip arrival counts over arriving files.

Fact files (pay items, accumulators) and payslip headers arrive as parquet
files appended to folders. Structured Streaming reads them as file streams; the
checkpoint folder makes a restart resume without losing or double-counting files.

Each micro-batch appends its results to its own ``epoch=N`` folder:

* Slot amounts: facts are joined to the static payslip and rule tables, and each
  micro-batch writes the sums of its own facts. Readers add up a key's sums. No
  state is kept for the hundreds of slot totals of every employee, so a
  micro-batch costs what its own facts cost.
* Arrival counts: running counts in the state store, in ``update`` mode. Readers
  take each key's value from its latest epoch.

A micro-batch replayed after a failure computes the same values from the same
files, so a second copy in its epoch folder changes nothing that readers see.
Facts of any age are accepted: there is no watermark. Readers scan all epochs; a
long-running stream would periodically fold old epochs into one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planilla import schemas as S
from planilla.functions import columns as C
from planilla.operators import slots as SL
from planilla.operators.lines import select_payslips
from planilla.operators.partitions import dealt_by_size
from planilla.operators.requests import decode_requests, layout_rules
from planilla.sources.inputs import Inputs, conform

# Written sums that one task adds up.
SUMS_PER_TASK = 500_000

SLOT_KEY = ("bpronro", "empleado", "confnrocol")
ARRIVAL_KEY = ("pronro", "arrival_date")


def _epoch_writer(out_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("append").parquet(os.path.join(out_path, f"epoch={epoch_id}"))

    return write


def latest_by_key(spark: SparkSession, out_path: str, key: tuple[str, ...]) -> DataFrame:
    """Each key's row from the latest epoch that wrote it."""
    epochs = spark.read.parquet(out_path)
    value_cols = [c for c in epochs.columns if c not in key and c != "epoch"]
    latest = epochs.groupBy(*key).agg(
        F.max_by(F.struct(*value_cols), F.col("epoch")).alias("_v")
    )
    return latest.select(*key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def start_slot_amount_stream(
    inputs: Inputs,
    detliq_dir: str,
    acu_liq_dir: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start keeping batch-employee slot totals current as fact files arrive.

    Requests, payslips and rules are read as tables from ``inputs``; the two
    fact tables are read as streams from their folders.
    """
    spark = inputs.batch_proceso.sparkSession
    opts = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    det = conform(
        spark.readStream.schema(S.SCHEMAS["detliq"]).options(**opts).parquet(detliq_dir), "detliq"
    )
    acu = conform(
        spark.readStream.schema(S.SCHEMAS["acu_liq"]).options(**opts).parquet(acu_liq_dir),
        "acu_liq",
    )
    requests = decode_requests(inputs.batch_proceso)
    payslips = select_payslips(inputs.cabliq, requests)
    rules = layout_rules(inputs.confrep, requests)
    rows = SL.slot_amount_rows(payslips, det, acu, rules)
    write = _epoch_writer(out_path)

    def write_sums(batch: DataFrame, epoch_id: int) -> None:
        write(batch.groupBy(*SLOT_KEY).agg(F.sum("valor").cast(S.MONEY_SUM).alias("valor")), epoch_id)

    return (
        rows.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_sums)
        .start()
    )


def current_slot_amounts(spark: SparkSession, out_path: str) -> DataFrame:
    """The slot totals as of the latest processed micro-batch."""
    sums = spark.read.parquet(out_path)
    # One shuffle serves both steps: an epoch's sum counts once, however often it was written.
    dealt = dealt_by_size(sums, sums, SUMS_PER_TASK, *SLOT_KEY)
    once = dealt.groupBy(*SLOT_KEY, "epoch").agg(F.max("valor").alias("valor"))
    return once.groupBy(*SLOT_KEY).agg(C.money(F.abs(F.sum("valor"))).alias("valor"))


def start_payslip_arrival_stream(
    spark: SparkSession,
    cabliq_dir: str,
    out_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start counting payslips per run and arrival day as header files arrive.

    No watermark: a recalculation arriving hundreds of days late still updates
    its (run, day) count. The key space is runs x days, so state stays small.
    """
    opts = {} if max_files_per_trigger is None else {"maxFilesPerTrigger": max_files_per_trigger}
    heads = conform(
        spark.readStream.schema(S.SCHEMAS["cabliq"]).options(**opts).parquet(cabliq_dir), "cabliq"
    )
    counts = (
        heads.where(F.col("cliqfec").isNotNull())
        .groupBy("pronro", F.to_date("cliqfec").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("payslips"))
    )
    return (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_epoch_writer(out_path))
        .start()
    )


def current_payslip_arrivals(spark: SparkSession, out_path: str) -> DataFrame:
    """Payslip counts per run and arrival day as of the latest micro-batch."""
    return latest_by_key(spark, out_path, ARRIVAL_KEY).select(
        "pronro", "arrival_date", F.col("payslips").cast("bigint")
    )
