"""Appending and replacing batch partitions of a declaration table folder.

The rows are made up for the tests.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from planilla.sources import sinks as SK


def _rows(spark, batches):
    data = [(b, n, 1000 + n) for b, count in batches.items() for n in range(1, count + 1)]
    return spark.createDataFrame(data, "bpronro bigint, num_linea bigint, ternro bigint")


def _counts(spark, path):
    table = SK.read_report(spark, path)
    return {r["bpronro"]: r["lines"] for r in SK.batch_line_counts(table).collect()}


def test_append_doubles_and_replace_restores(spark, scratch):
    path = os.path.join(scratch, "table")
    first = _rows(spark, {1: 3, 2: 2, 3: 4})
    SK.write_report(first, path)
    SK.write_report(first, path)
    assert _counts(spark, path) == {1: 6, 2: 4, 3: 8}

    # Batch 1 is rebuilt with one line, batch 2 now gives none, batch 3 is not listed.
    rebuilt = _rows(spark, {1: 1})
    SK.replace_batches(rebuilt, path, [1, 2])
    assert _counts(spark, path) == {1: 1, 3: 8}
    SK.replace_batches(rebuilt, path, [1, 2])
    assert _counts(spark, path) == {1: 1, 3: 8}


def test_written_files_keep_reading_order(spark, scratch):
    path = os.path.join(scratch, "ordered")
    rows = _rows(spark, {7: 50}).repartition(5)
    SK.write_report(rows, path)
    files = sorted(
        os.path.join(path, "bpronro=7", f)
        for f in os.listdir(os.path.join(path, "bpronro=7")) if f.endswith(".parquet")
    )
    for f in files:
        nums = [r[0] for r in spark.read.parquet(f).select("num_linea").collect()]
        assert nums == sorted(nums)
    assert spark.read.parquet(path).agg(F.count("*")).first()[0] == 50


def test_quarantine_holds_exactly_the_rejected_rows(spark, data_root, scratch):
    from planilla.sources.inputs import load_payroll_inputs

    quarantine = os.path.join(scratch, "quarantine")
    clean, counts = load_payroll_inputs(spark, os.path.join(data_root, "odd"), quarantine)
    for row in counts.collect():
        table = row["table_name"]
        kept = getattr(clean, table).count()
        rejected = spark.read.parquet(os.path.join(quarantine, table)).count()
        assert rejected == row["rows_rejected"]
        assert kept + rejected == row["rows_read"]
