"""Batches that fail are listed, withheld everywhere, and leave the others alone."""

import datetime as dt
import os

from planilla import jobs
from planilla.functions.columns import day_first_date
from planilla.operators import layout
from planilla.plans import declaration
from planilla.sources import inputs, sinks
from pyspark.sql import functions as F


def test_non_numeric_fund_code_is_listed_and_withheld(spark, data_root):
    path = os.path.join(data_root, "sf0.001")
    tables = inputs.read_inputs(spark, path)
    before = {r["bpronro"] for r in declaration.build_report(tables).select("bpronro").distinct().collect()}
    victim = min(before)
    requests = tables.batch_proceso.where(F.col("bpronro").isin(*sorted(before)[:3]))
    slots = spark.createDataFrame(
        [(victim, 1, None, "HAB-X"), (victim + 1, 1, None, "12"), (victim + 2, 1, None, None)],
        "bpronro long, empleado long, amount_26 decimal(19,4), code_26 string")
    slots = slots.withColumnsRenamed({"amount_26": layout.amount_column(26), "code_26": layout.code_column(26)})
    failures = declaration.fund_code_failures(slots)
    assert [r["bpronro"] for r in failures.collect()] == [victim]
    kept = declaration.withhold(requests.select("bpronro"), failures)
    assert {r["bpronro"] for r in kept.collect()} == set(sorted(before)[1:3])


def test_batch_id_keeps_its_type_in_the_table(spark, scratch):
    sinks.write_report(spark.range(3).select(F.col("id").alias("bpronro"), F.lit(1).alias("num_linea")), f"{scratch}/t")
    assert dict(sinks.read_report(spark, f"{scratch}/t").dtypes)["bpronro"] == "bigint"


def test_dates_are_at_midnight_in_every_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Santiago")
    try:
        row = spark.createDataFrame([("08/09/2024",), ("31/02/2024",)], "d string").select(day_first_date(F.col("d"))).collect()
        assert [r[0] for r in row] == [dt.datetime(2024, 9, 8), None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_failed_batches_of_the_tables_have_a_reason(spark, data_root):
    rows = jobs.failed_batches(spark, os.path.join(data_root, "sf0.001")).collect()
    assert rows and all(r["reason"] for r in rows)
