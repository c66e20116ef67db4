"""Slot totals over facts that arrive in several files."""

from __future__ import annotations

import os

from planilla import jobs
from planilla.sources.inputs import read_inputs
from planilla.streaming import slots


def test_slot_totals_add_up_over_arrivals_without_state(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001")
    tables = read_inputs(spark, path)
    # Facts of one payslip arrive apart, and the query stops in between.
    for half in (0, 1):
        tables.detliq.where(f"concnro % 2 = {half}").write.mode("append").parquet(f"{scratch}/items")
        tables.acu_liq.where(f"acunro % 2 = {half}").write.mode("append").parquet(f"{scratch}/totals")
        query = slots.start_slot_amount_stream(
            tables, f"{scratch}/items", f"{scratch}/totals", f"{scratch}/out", f"{scratch}/checkpoint")
        query.processAllAvailable()
        query.stop()
    want = sorted(map(str, jobs.sum_slot_amounts(spark, path).collect()))
    assert want and sorted(map(str, slots.current_slot_amounts(spark, f"{scratch}/out").collect())) == want
    assert not os.path.exists(f"{scratch}/checkpoint/state")
    # A micro-batch written again after a failure counts once.
    again = spark.read.parquet(f"{scratch}/out/epoch=0").localCheckpoint()
    again.write.mode("append").parquet(f"{scratch}/out/epoch=0")
    assert sorted(map(str, slots.current_slot_amounts(spark, f"{scratch}/out").collect())) == want
