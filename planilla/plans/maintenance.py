"""Keeping a declaration table current: reruns and incremental rebuilds.

Both jobs rebuild only the batches that need it and replace only their
partitions, so a stopped or partial earlier run is repaired without touching
other batches, and repeating a job leaves the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.operators.lines import select_payslips
from planilla.operators.requests import decode_requests, valid_requests
from planilla.plans.declaration import declaration_lines
from planilla.sources.inputs import Inputs
from planilla.sources.sinks import read_report, replace_batches

Builder = Callable[[Inputs, Iterable[int] | None], DataFrame]


def rerun_batches(
    inputs: Inputs, table_path: str, batch_ids: Iterable[int],
    build: Builder = declaration_lines,
) -> DataFrame:
    """Rebuild the listed valid batches and replace their partitions.

    Listed ids that are not valid requests are left alone. Returns the table
    as it stands afterwards.
    """
    spark = inputs.batch_proceso.sparkSession
    wanted = sorted({int(b) for b in batch_ids})
    valid = valid_requests(decode_requests(inputs.batch_proceso)).where(
        F.col("bpronro").isin(wanted)
    )
    # Valid requests come from the request catalogue: a short list of ids.
    listed = [r["bpronro"] for r in valid.select("bpronro").collect()]
    if listed:
        replace_batches(build(inputs, listed), table_path, listed)
    return read_report(spark, table_path)


def touched_batches(inputs: Inputs, cutoff: dt.datetime) -> DataFrame:
    """Valid batches selecting a payslip calculated after ``cutoff`` or never dated."""
    requests = decode_requests(inputs.batch_proceso)
    late = inputs.cabliq.where(
        F.col("cliqfec").isNull() | (F.col("cliqfec") > F.lit(cutoff).cast(S.TS))
    )
    return select_payslips(late, requests).select("bpronro").distinct()


def upsert_after_cutoff(
    inputs: Inputs, table_path: str, cutoff: dt.datetime, build: Builder = declaration_lines
) -> DataFrame:
    """Fold payslips calculated after ``cutoff`` into a declaration table.

    Only the batches they touch are rebuilt (over all data) and replaced.
    Returns the table as it stands afterwards.
    """
    spark = inputs.batch_proceso.sparkSession
    touched = [r["bpronro"] for r in touched_batches(inputs, cutoff).collect()]
    if touched:
        replace_batches(build(inputs, touched), table_path, touched)
    return read_report(spark, table_path)
