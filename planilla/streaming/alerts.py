"""Warnings about payslips recalculated after their batch was declared.

Requests and payslips both arrive as files and are read as streams. A
stream-to-stream join keeps both in its state, because a request may come more
than a year after its payslips or before them; so there is no watermark, and the
state grows with the payslips. Use the RocksDB state store on a cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from planilla import schemas as S
from planilla.operators.lines import named_runs
from planilla.operators.requests import decode_requests, valid_requests
from planilla.plans.filing import FILING_DAYS, declared_until
from planilla.sources.inputs import conform

ALERT = (
    "bpronro bigint, cliqnro bigint, pronro bigint, empleado bigint, cliqfec timestamp_ntz, days_late bigint"
)


def recalculated_after_filing(
    batch_proceso: DataFrame, cabliq: DataFrame, filing_days: int = FILING_DAYS, buckets: int = 16
) -> DataFrame:
    """Requested payslips calculated later than ``filing_days`` after the batch's period.

    Both tables may be streams. Each run's payslips are dealt over ``buckets``,
    so that a run with a large share of all payslips has its state on several
    executors; a request is copied to every bucket.
    """
    requests = valid_requests(decode_requests(batch_proceso))
    requests = requests.select("bpronro", "procesos", declared_until(requests, filing_days).alias("filed"))
    runs = named_runs(requests, "bpronro", "filed").withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1)))
    )
    slips = cabliq.where(F.col("cliqfec").isNotNull()).withColumn(
        "bucket", F.pmod(F.xxhash64("cliqnro"), F.lit(buckets)).cast("int")
    )
    return slips.join(runs, ["pronro", "bucket"]).where(F.col("cliqfec") > F.col("filed")).select(
        "bpronro", "cliqnro", "pronro", "empleado", "cliqfec",
        F.expr("timestampdiff(DAY, filed, cliqfec)").alias("days_late"),
    )


def start_recalculation_alerts(
    spark: SparkSession, requests_path: str, cabliq_path: str, out_path: str, checkpoint: str,
    filing_days: int = FILING_DAYS, until_done: bool = False,
) -> StreamingQuery:
    """Start writing alerts to ``out_path`` while requests and payslips arrive.

    After a stop, a start with the same ``checkpoint`` goes on where it ended,
    and no alert is written twice. With ``until_done`` the query ends by itself
    once it has read all files that are there.
    """
    tables = [
        conform(spark.readStream.schema(S.SCHEMAS[table]).parquet(path), table)
        for table, path in (("batch_proceso", requests_path), ("cabliq", cabliq_path))
    ]
    writer = (
        recalculated_after_filing(*tables, filing_days=filing_days).writeStream.format("parquet")
        .outputMode("append").option("checkpointLocation", checkpoint)
    )
    if until_done:
        writer = writer.trigger(availableNow=True)
    return writer.start(out_path)


def read_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """All alerts written so far."""
    return spark.read.schema(ALERT).parquet(out_path)
