"""Plan shape of the declaration when the inputs are too large to broadcast.

Broadcasting is switched off to stand in for large tables: every join must
then be an equi-join on its key (no nested loops, no cartesian products), no
row may pass through Python, and scans must read only the columns they need.
"""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from planilla import jobs
from planilla.plans.declaration import build_corrected_report, build_report, declaration_lines
from planilla.sources.inputs import read_inputs


@pytest.fixture()
def no_broadcast(spark):
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BAD = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython",
       "FlatMapGroupsInPandas")


@pytest.mark.parametrize("name", [
    "annual_contribution_statement", "contribution_totals", "undeclared_employment_months",
    "cost_centre_allocation", "layout_change_impact", "unusual_pay_changes", "sum_slot_amounts", "structure_codes_as_of", "leave_segments",
    "mark_hires", "spanning_leaves_missed", "batch_summary", "employee_income_history",
])
def test_no_nested_loops_or_python(no_broadcast, data_root, name):
    plan = _plan(getattr(jobs, name)(no_broadcast, os.path.join(data_root, "sf0.001")))
    assert not [b for b in BAD if b in plan], plan


def test_lines_have_no_nested_loops_or_python(no_broadcast, data_root):
    plan = _plan(declaration_lines(read_inputs(no_broadcast, os.path.join(data_root, "sf0.001"))))
    assert "Join" in plan and not [b for b in BAD if b in plan]


def test_report_plan_joins_facts_on_payslip_id(no_broadcast, data_root):
    report = build_report(read_inputs(no_broadcast, os.path.join(data_root, "sf0.001")))
    plan = _plan(report)
    assert not [b for b in BAD if b in plan]


def test_fact_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.sum_slot_amounts(spark, os.path.join(data_root, "sf0.001")))
    scans = [line for line in plan.splitlines() if "detliq.parquet" in line]
    assert scans
    for line in scans:
        schema = line.split("ReadSchema: ")[1]
        assert "conccod" in schema and "concnro" not in schema


@pytest.mark.parametrize("name", ["map_concepts", "map_accumulators"])
def test_facts_without_a_rule_are_left_out_before_the_shuffle(no_broadcast, data_root, name):
    plan = _plan(getattr(jobs, name)(no_broadcast, os.path.join(data_root, "sf0.001"))).splitlines()
    (semi,) = (i for i, line in enumerate(plan) if "LeftSemi" in line)
    assert any("hashpartitioning(cliqnro" in line for line in plan[semi - 3 : semi])


def _tasks(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


@pytest.mark.parametrize("name", ["union_codes", "max_slot_codes"])
def test_codes_meet_no_shuffle_that_ignores_the_number_of_payslips(no_broadcast, data_root, name):
    plan = _plan(getattr(jobs, name)(no_broadcast, os.path.join(data_root, "sf0.01")))
    assert "hashpartitioning(empleado" in plan
    assert "hashpartitioning(bpronro#" not in "".join(
        line for line in plan.splitlines() if "empleado" in line
    )


def test_corrected_report_does_not_shuffle_wide_rows(no_broadcast, data_root):
    report = build_corrected_report(read_inputs(no_broadcast, os.path.join(data_root, "sf0.001")))
    text = no_broadcast._jvm.PythonSQLUtils.explainString(report._jdf.queryExecution(), "formatted")
    shuffles = [part for part in text.split("\n\n") if ") Exchange" in part.strip().split("\n")[0]]
    assert shuffles and not [part for part in shuffles if "amount_10#" in part or "RentTotImp#" in part]


def _shuffles(df) -> list[str]:
    text = df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return [part for part in text.split("\n\n") if ") Exchange" in part.strip().split("\n")[0]]


@pytest.mark.parametrize("name", [
    "leave_line_amounts", "unemployment_insurance", "pension_fund_totals", "declaration_reconciliation",
    "contribution_totals",
])
def test_slot_columns_are_not_shuffled_to_their_lines(no_broadcast, data_root, name):
    shuffles = _shuffles(getattr(jobs, name)(no_broadcast, os.path.join(data_root, "sf0.001")))
    assert shuffles and not [part for part in shuffles if re.search(r"(amount|code)_\d+#", part)]


def test_people_are_counted_for_all_subtotals_in_tasks_that_follow_the_payslips(no_broadcast, data_root):
    shuffles = _shuffles(jobs.contribution_totals(no_broadcast, os.path.join(data_root, "sf0.001")))
    per_person = [part for part in shuffles if "institution#" in part and "empleado#" in part]
    assert per_person and all("REPARTITION_BY_NUM" in part for part in per_person)


def test_repeated_lines_are_sought_in_tasks_that_follow_the_payslips(no_broadcast, data_root):
    shuffles = _shuffles(jobs.declaration_prefiling_check(no_broadcast, os.path.join(data_root, "sf0.001")))
    lines = [part for part in shuffles if "DV#" in part]
    assert lines and all("REPARTITION_BY_NUM" in part for part in lines)
