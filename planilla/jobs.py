"""Runnable jobs: each reads the payroll tables under a folder and returns a DataFrame.

Every function takes ``(spark, path)`` where ``path`` holds one
``<table>.parquet`` per payroll table, and returns a lazy DataFrame (jobs
that write, such as the declaration table, write first and return what they
wrote). Jobs needing a folder of their own create a fresh one under the
session's checkpoint folder (``spark.checkpoint.dir``), which on a cluster is
shared storage every executor can reach.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.operators import identity as I
from planilla.operators import layout as LY
from planilla.operators import lines as L
from planilla.operators import requests as R
from planilla.operators import slots as SL
from planilla.operators.numbering import ensure_checkpoint_dir
from planilla.operators.numbering import order_report as sort_report
from planilla.operators.partitions import dealt_by_size
from planilla.plans import analytics as AN
from planilla.plans import audits as AU
from planilla.plans import declaration as D
from planilla.plans import filing as FI
from planilla.plans import people as PE
from planilla.plans import statements as ST
from planilla.plans import timeline as TL
from planilla.sources import inputs as IN
from planilla.sources import sinks as SK
from planilla.streaming import alerts as AL

# The instant after which a payslip counts as recalculated for the rerun list.
DEFAULT_RECALCULATED_AFTER = dt.datetime(2025, 1, 1)


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder path under the session's checkpoint folder."""
    root = ensure_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def _inputs(spark: SparkSession, path: str) -> IN.Inputs:
    return IN.read_inputs(spark, path)


def _requests(inp: IN.Inputs) -> DataFrame:
    return R.decode_requests(inp.batch_proceso)


def _payslips(inp: IN.Inputs) -> DataFrame:
    return L.select_payslips(inp.cabliq, _requests(inp))


def _amounts(inp: IN.Inputs) -> DataFrame:
    req = _requests(inp)
    rules = R.layout_rules(inp.confrep, req)
    return SL.sum_slot_amounts(SL.slot_amount_rows(_payslips(inp), inp.detliq, inp.acu_liq, rules))


def _code_rows(inp: IN.Inputs) -> DataFrame:
    req = _requests(inp)
    rules = R.layout_rules(inp.confrep, req)
    return SL.slot_code_rows(_payslips(inp), req, rules, inp.his_estructura, inp.estr_cod)


def _lines(inp: IN.Inputs) -> DataFrame:
    return L.movement_lines(_payslips(inp), inp.proceso, inp.fases, inp.emp_lic)


def _line_slots(
    inp: IN.Inputs, amounts: Iterable[int] = S.AMOUNT_SLOTS, codes: Iterable[int] = S.CODE_SLOTS
) -> DataFrame:
    """Movement lines with their batch employee's slot columns (or the given ones)."""
    pay = _payslips(inp)
    tasks = SL.employee_tasks(pay)
    slots = D.employee_slots(inp, _requests(inp), pay, amounts, codes, tasks)
    return SL.join_employee_slots(tasks.deal(_lines(inp)), slots)


# Declaration


def declaration_report(spark: SparkSession, path: str) -> DataFrame:
    """Build the 114-column declaration of every valid request, append it to a
    batch-partitioned table and return the table's rows."""
    out = work_folder(spark, "declaration")
    report = D.build_report(_inputs(spark, path))
    SK.write_report(report, out, mode="append", by_batch=True)
    return SK.read_report(spark, out, report.schema)


def declaration_report_corrected(spark: SparkSession, path: str) -> DataFrame:
    """The declaration with all five corrections on."""
    return D.build_corrected_report(_inputs(spark, path))


def declaration_lines(spark: SparkSession, path: str) -> DataFrame:
    """The numbered row set of the declaration, written by request and read back.

    The requests that give no declaration are written beside it, with the reason.
    """
    inp, out = _inputs(spark, path), work_folder(spark, "lines")
    lines = D.declaration_lines(inp)
    SK.write_report(lines, f"{out}/by-batch")
    D.failed_batches(inp).write.parquet(f"{out}/failed")
    return SK.read_report(spark, f"{out}/by-batch", lines.schema)


def failed_batches(spark: SparkSession, path: str) -> DataFrame:
    """Requests that give no declaration, with the reason: a decoding error, a national
    id without a hyphen, or a pension-fund code that is no number."""
    return D.failed_batches(_inputs(spark, path))


def declaration_files(spark: SparkSession, path: str) -> DataFrame:
    """Each request's declaration as one delimited text file; returns the files' lines."""
    inp = _inputs(spark, path)
    lines = FI.declaration_text(D.build_report(inp)).checkpoint()  # written and returned
    valid = R.valid_requests(_requests(inp)).select("bpronro").collect()  # one id per request
    SK.replace_text_files(lines, work_folder(spark, "declaration-files"), [r["bpronro"] for r in valid])
    return lines


def declaration_prefiling_check(spark: SparkSession, path: str) -> DataFrame:
    """What is wrong with each declaration line before it is filed."""
    inp = _inputs(spark, path)
    report = D.build_report(inp)
    # Repeated lines are looked for among the lines of one person.
    return FI.prefiling_problems(
        dealt_by_size(report, _payslips(inp), SL.JOINED_PER_TASK, "bpronro", "ternro")
    )


def declaration_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """What payroll holds against what the declaration adds up to, per request and money column."""
    return FI.reconciliation(_inputs(spark, path))


def rectification_changes(spark: SparkSession, path: str) -> DataFrame:
    """Lines and amounts in which a repeated declaration differs from the earlier one of the same runs."""
    return FI.rectification_changes(_inputs(spark, path))


def load_payroll_inputs(spark: SparkSession, path: str) -> DataFrame:
    """Row and rejection counts per table; rejected rows go to a quarantine folder."""
    _, counts = IN.load_payroll_inputs(spark, path, work_folder(spark, "quarantine"))
    return counts


def write_report(spark: SparkSession, path: str) -> DataFrame:
    """Append the declaration lines to an empty folder and count them back per batch."""
    out = work_folder(spark, "lines")
    SK.write_report(D.declaration_lines(_inputs(spark, path)), out, mode="append")
    return SK.read_report(spark, out).groupBy("bpronro").agg(F.count(F.lit(1)).alias("lines"))


# Requests


def decode_requests(spark: SparkSession, path: str) -> DataFrame:
    """Every request decoded into title, run tokens, company, dates, payroll type and layout, with its error."""
    return _requests(_inputs(spark, path))


def route_layout(spark: SparkSession, path: str) -> DataFrame:
    """Each valid request's payroll type and the layout it selects."""
    return R.route_layout(_requests(_inputs(spark, path)))


def period_labels(spark: SparkSession, path: str) -> DataFrame:
    """Each valid request's period labels (month without padding, then year)."""
    return R.period_labels(_requests(_inputs(spark, path)))


def layout_rules(spark: SparkSession, path: str) -> DataFrame:
    """Each valid request's layout rules, kinds normalised."""
    inp = _inputs(spark, path)
    return R.layout_rules(inp.confrep, _requests(inp))


def lookup_doc_type(spark: SparkSession, path: str) -> DataFrame:
    """The document type id of the health-contract document."""
    return R.lookup_doc_type(_inputs(spark, path).ter_doc)


# Lines


def select_payslips(spark: SparkSession, path: str) -> DataFrame:
    """Each valid request's payslips: those whose run id is listed in the request."""
    return _payslips(_inputs(spark, path))


def mark_hires(spark: SparkSession, path: str) -> DataFrame:
    """Selected payslips marked as hire lines when the employee started inside the run period."""
    inp = _inputs(spark, path)
    return L.mark_hires(_payslips(inp), inp.proceso, inp.fases)


def leave_segments(spark: SparkSession, path: str) -> DataFrame:
    """One leave line per selected payslip and leave touching its run period, clipped to it."""
    inp = _inputs(spark, path)
    return L.leave_segments(_payslips(inp), inp.proceso, inp.emp_lic)


def append_leave_lines(spark: SparkSession, path: str) -> DataFrame:
    """Payslip lines followed by leave lines: the declaration's movement lines."""
    return _lines(_inputs(spark, path))


def classify_lines(spark: SparkSession, path: str) -> DataFrame:
    """Movement lines with their line type and movement code."""
    return L.classify_lines(_lines(_inputs(spark, path)))


# Slots


def restrict_facts(spark: SparkSession, path: str) -> DataFrame:
    """Pay-item and accumulator facts of each request's selected payslips."""
    inp = _inputs(spark, path)
    return SL.restrict_facts(_payslips(inp), inp.detliq, inp.acu_liq)


def map_concepts(spark: SparkSession, path: str) -> DataFrame:
    """Pay-item facts routed to report slots by the layout's item rules."""
    inp = _inputs(spark, path)
    rules = R.layout_rules(inp.confrep, _requests(inp))
    return SL.map_concepts(_payslips(inp), inp.detliq, rules)


def map_accumulators(spark: SparkSession, path: str) -> DataFrame:
    """Accumulator facts routed to report slots by the layout's accumulator rules."""
    inp = _inputs(spark, path)
    rules = R.layout_rules(inp.confrep, _requests(inp))
    return SL.map_accumulators(_payslips(inp), inp.acu_liq, rules)


def union_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Item-routed and accumulator-routed slot values in one long table."""
    inp = _inputs(spark, path)
    rules = R.layout_rules(inp.confrep, _requests(inp))
    return SL.slot_amount_rows(_payslips(inp), inp.detliq, inp.acu_liq, rules)


def sum_slot_amounts(spark: SparkSession, path: str) -> DataFrame:
    """Absolute value of the summed slot values per request, employee and slot."""
    return _amounts(_inputs(spark, path))


def structure_codes_as_of(spark: SparkSession, path: str) -> DataFrame:
    """Institution codes valid on each request's to date, per employee and slot."""
    inp = _inputs(spark, path)
    req = _requests(inp)
    rules = R.layout_rules(inp.confrep, req)
    return SL.structure_codes_as_of(_payslips(inp), req, rules, inp.his_estructura, inp.estr_cod)


def constant_codes(spark: SparkSession, path: str) -> DataFrame:
    """The layout's constant codes for every employee of a request."""
    inp = _inputs(spark, path)
    rules = R.layout_rules(inp.confrep, _requests(inp))
    return SL.constant_codes(_payslips(inp), rules)


def union_codes(spark: SparkSession, path: str) -> DataFrame:
    """Structure codes and constant codes in one long table."""
    return _code_rows(_inputs(spark, path))


def max_slot_codes(spark: SparkSession, path: str) -> DataFrame:
    """The greatest code per request, employee and slot."""
    return SL.max_slot_codes(_code_rows(_inputs(spark, path)))


def widen_amounts(spark: SparkSession, path: str) -> DataFrame:
    """One row per request employee with a column per report amount slot."""
    inp = _inputs(spark, path)
    rules = R.layout_rules(inp.confrep, _requests(inp))
    pay = _payslips(inp)
    return SL.widen_amounts(pay, SL.slot_amount_rows(pay, inp.detliq, inp.acu_liq, rules))


def _chosen_codes(inp: IN.Inputs) -> DataFrame:
    req = _requests(inp)
    rules = R.layout_rules(inp.confrep, req)
    pay = _payslips(inp)
    structure = SL.structure_codes_as_of(
        pay, req, rules, inp.his_estructura, inp.estr_cod, distinct=False
    )
    return SL.widen_chosen_codes(pay, structure, rules)


def widen_codes(spark: SparkSession, path: str) -> DataFrame:
    """One row per request employee with a column per report code slot."""
    return _chosen_codes(_inputs(spark, path))


# Identity


def split_national_id(spark: SparkSession, path: str) -> DataFrame:
    """National ids split into body and check character as the declaration prints them."""
    return I.split_national_id(_inputs(spark, path).ter_doc)


def person_flags(spark: SparkSession, path: str) -> DataFrame:
    """Each person's declared sex letter and foreign-national flag."""
    return I.person_flags(_inputs(spark, path).tercero)


def attach_nationality(spark: SparkSession, path: str) -> DataFrame:
    """Each person's nationality and flag; unknown nationalities keep the person."""
    return I.attach_nationality(_inputs(spark, path).tercero)


def attach_health_contract(spark: SparkSession, path: str) -> DataFrame:
    """The health-contract number each person's declaration prints."""
    inp = _inputs(spark, path)
    return I.attach_health_contract(inp.tercero, inp.ter_doc)


def attach_identity(spark: SparkSession, path: str) -> DataFrame:
    """Movement lines joined to their run, person and national id."""
    inp = _inputs(spark, path)
    return I.attach_identity(_lines(inp), inp.proceso, inp.tercero, inp.ter_doc)


# Layout columns


def _wide(inp: IN.Inputs, amounts: tuple[int, ...], codes: tuple[int, ...] = ()) -> DataFrame:
    req = _requests(inp)
    return D.employee_slots(inp, req, _payslips(inp), amounts, codes)


def allowance_tranche(spark: SparkSession, path: str) -> DataFrame:
    """Each request employee's family-allowance tranche letter."""
    return _wide(_inputs(spark, path), (18,)).select(
        "bpronro", "empleado", LY.allowance_tranche_column()
    )


def pension_fund_code(spark: SparkSession, path: str) -> DataFrame:
    """Pension-fund code per batch employee; a batch with a non-numeric code fails."""
    ensure_checkpoint_dir(spark)
    wide = _wide(_inputs(spark, path), (26,), (26,)).checkpoint()  # read twice
    return D.withhold(wide, D.fund_code_failures(wide)).select(
        "bpronro", "empleado", LY.pension_fund_code_value().alias("CodAFP")
    )


def _line_cols(df: DataFrame, exprs: dict) -> DataFrame:
    return df.select(
        "bpronro", "cliqnro", "empleado", "orden", "fechadesde", "fechahasta",
        *[c.alias(n) for n, c in exprs.items()],
    )


def primary_line_amounts(spark: SparkSession, path: str) -> DataFrame:
    """The six amounts shown only on a payslip's normal line."""
    return _line_cols(_line_slots(_inputs(spark, path), LY.PRIMARY_ONLY.values(), ()), LY.primary_line_columns())


def leave_line_amounts(spark: SparkSession, path: str) -> DataFrame:
    """The six amounts leave lines read from their alternate slot."""
    leave_slots = [slot + other for slot in LY.LEAVE_ALTERNATE.values() for other in (0, 2000)]
    return _line_cols(_line_slots(_inputs(spark, path), leave_slots, ()), LY.leave_line_columns())


def unemployment_insurance(spark: SparkSession, path: str) -> DataFrame:
    """Unemployment-insurance amounts gated by pension regime and line type."""
    return _line_cols(_line_slots(_inputs(spark, path), (100, 101, 102, 2100, 2102), (11,)), LY.unemployment_insurance_columns())


def code_columns(spark: SparkSession, path: str) -> DataFrame:
    """The declaration's code columns with their defaults, per request employee."""
    wide = _chosen_codes(_inputs(spark, path))
    return wide.select(
        "bpronro", "empleado", *[c.alias(n) for n, c in LY.code_columns_exprs().items()]
    )


def plain_amount_columns(spark: SparkSession, path: str) -> DataFrame:
    """The declaration's ungated amount columns, per request employee."""
    inp = _inputs(spark, path)
    rules = R.layout_rules(inp.confrep, _requests(inp))
    pay = _payslips(inp)
    wide = SL.widen_amounts(pay, SL.slot_amount_rows(pay, inp.detliq, inp.acu_liq, rules))
    return wide.select(
        "bpronro", "empleado", *[c.alias(n) for n, c in LY.plain_amount_exprs().items()]
    )


def project_layout(spark: SparkSession, path: str) -> DataFrame:
    """The 114-column declaration of every valid request."""
    return D.build_report(_inputs(spark, path))


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every identified line numbered per batch (failed batches included)."""
    return D.plan_declaration(_inputs(spark, path)).numbered.select(
        "bpronro", "num_linea", "empleado", "pronro", "orden", "fechadesde", "fechahasta",
        "cliqnro", "nrodoc",
    )


def order_report(spark: SparkSession, path: str) -> DataFrame:
    """Declaration lines in reading order (request, then line number)."""
    lines = D.declaration_lines(_inputs(spark, path))
    return sort_report(lines.select("bpronro", "num_linea", "ternro", "CodmovPer"))


# Analytics


def taxable_pension_income(spark: SparkSession, path: str, batch_id: int | None = None) -> DataFrame:
    """Slot 27 per employee of one batch (default: the lowest valid batch id)."""
    inp = _inputs(spark, path)
    req = R.valid_requests(_requests(inp))
    if batch_id is None:
        req = req.join(F.broadcast(req.agg(F.min("bpronro").alias("bpronro"))), "bpronro", "left_semi")
    else:
        req = req.where(F.col("bpronro") == batch_id)
    return AN.taxable_pension_income(
        L.select_payslips(inp.cabliq, req), inp.detliq, inp.acu_liq, R.layout_rules(inp.confrep, req))


def declared_amount_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Each employee's slot amounts by the run, pay item or accumulator they come from."""
    inp = _inputs(spark, path)
    rules = R.layout_rules(inp.confrep, _requests(inp))
    return SL.amount_breakdown(_payslips(inp), inp.detliq, inp.acu_liq, rules)


def batch_slot_totals(spark: SparkSession, path: str) -> DataFrame:
    """Total of each slot per request, with the employees carrying it."""
    return AN.batch_slot_totals(_amounts(_inputs(spark, path)))


def top_earners_per_batch(spark: SparkSession, path: str) -> DataFrame:
    """The ten employees with the highest taxable income per request."""
    return AN.top_earners_per_batch(_amounts(_inputs(spark, path)))


def _decl_and_slots(inp: IN.Inputs, amounts, codes) -> tuple[DataFrame, DataFrame]:
    """Declaration rows and their batch employees' slot columns, in the same tasks."""
    pay = _payslips(inp)
    tasks = SL.employee_tasks(pay)
    lines = tasks.deal(D.declared_lines(inp).withColumnRenamed("ternro", "empleado"))
    return lines, D.employee_slots(inp, _requests(inp), pay, amounts, codes, tasks)


def pension_fund_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per request and pension fund: lines and declared pension amounts.

    A batch with a pension-fund code that is no number has no totals.
    """
    inp = _inputs(spark, path)
    lines, slots = _decl_and_slots(inp, AN.PENSION_FUND_AMOUNT_SLOTS, (26,))
    unreadable = D.unreadable_fund_codes(inp, _requests(inp), _payslips(inp))
    return AN.pension_fund_totals(D.withhold(lines, unreadable), slots)


def health_institution_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per request and health institution: lines and health contributions."""
    return AN.health_institution_totals(
        *_decl_and_slots(_inputs(spark, path), AN.HEALTH_AMOUNT_SLOTS, (75,))
    )


def _dropped(inp: IN.Inputs) -> DataFrame:
    return AU.dropped_payslips_audit(_payslips(inp), inp.proceso, inp.tercero, inp.ter_doc)


def batch_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per valid request: payslips, employees, lines by movement type and drops."""
    inp = _inputs(spark, path)
    return AN.batch_summary(
        _requests(inp), _payslips(inp), D.declared_lines(inp), _dropped(inp)
    )


def employee_declaration_history(spark: SparkSession, path: str) -> DataFrame:
    """Per declared person: requests, lines, leave lines, first and last request."""
    return AN.employee_declaration_history(D.declared_lines(_inputs(spark, path)))


def employee_income_history(spark: SparkSession, path: str) -> DataFrame:
    """Month by month, each employee's taxable income and its change."""
    inp = _inputs(spark, path)
    return AN.employee_income_history(inp.cabliq, inp.proceso, inp.acu_liq)


def unusual_pay_changes(spark: SparkSession, path: str) -> DataFrame:
    """Months in which an employee's income changed far more than it usually does."""
    return AN.unusual_pay_changes(employee_income_history(spark, path))


def annual_contribution_statement(spark: SparkSession, path: str) -> DataFrame:
    """Yearly taxable income and contributions per employee, each payslip counted once."""
    return ST.annual_contribution_statement(_inputs(spark, path))


def contribution_totals(spark: SparkSession, path: str) -> DataFrame:
    """What each kind of institution is owed by company and month, with all subtotals."""
    return ST.contribution_totals(_inputs(spark, path))


def undeclared_employment_months(spark: SparkSession, path: str) -> DataFrame:
    """Months in which someone was employed but no declaration has a line for them."""
    return ST.undeclared_employment_months(_inputs(spark, path))


def cost_centre_allocation(spark: SparkSession, path: str) -> DataFrame:
    """All pay spread over the cost centres in which people worked, day by day."""
    inp = _inputs(spark, path)
    return AN.cost_centre_allocation(inp.cabliq, inp.proceso, inp.detliq, inp.his_estructura, inp.estr_cod)


def layout_change_impact(spark: SparkSession, path: str) -> DataFrame:
    """Slot amounts and codes that would change if repeated layout rules were removed."""
    return AN.layout_change_impact(_inputs(spark, path))


def duplicate_person_files(spark: SparkSession, path: str) -> DataFrame:
    """Personnel files of people who have several because of a mistyped name, birth date or national id."""
    return PE.duplicate_person_files(spark.read.schema(S.FICHA).parquet(table_path(path, "ficha")))


def recalculation_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Payslips recalculated after their batch was declared, from both tables read as streams."""
    folder = work_folder(spark, "alerts")
    # A stream takes a single file only by a pattern.
    requests, payslips = (table_path(path, t) + "*" for t in ("batch_proceso", "cabliq"))
    query = AL.start_recalculation_alerts(
        spark, requests, payslips, f"{folder}/out", f"{folder}/checkpoint", until_done=True
    )
    query.awaitTermination()
    return AL.read_alerts(spark, f"{folder}/out")


def late_payslips(spark: SparkSession, path: str) -> DataFrame:
    """Per run: payslips, late recalculations and the largest lag in days."""
    inp = _inputs(spark, path)
    return AN.late_payslips(inp.cabliq, inp.proceso)


def batches_to_rerun(spark: SparkSession, path: str) -> DataFrame:
    """Valid requests selecting payslips recalculated after 2025-01-01."""
    inp = _inputs(spark, path)
    return AN.batches_to_rerun(_payslips(inp), inp.cabliq, DEFAULT_RECALCULATED_AFTER)


def approx_distinct_employees(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct employees per valid request."""
    return AN.approx_distinct_employees(_payslips(_inputs(spark, path)))


def approx_income_quantiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of taxable income per request."""
    return AN.approx_income_quantiles(_amounts(_inputs(spark, path)))


def approx_frequent_pay_items(spark: SparkSession, path: str) -> DataFrame:
    """Pay items making up at least 2% of all pay-item lines."""
    return AN.approx_frequent_pay_items(_inputs(spark, path).detliq)


def sampled_payslip_audit(spark: SparkSession, path: str) -> DataFrame:
    """A seeded random sample of up to twenty payslips per valid request."""
    return AN.sampled_payslip_audit(_payslips(_inputs(spark, path)))


# Audits


def dropped_payslips_audit(spark: SparkSession, path: str) -> DataFrame:
    """Selected payslips that give no declaration line, with the first reason."""
    return _dropped(_inputs(spark, path))


def national_id_check_digits(spark: SparkSession, path: str) -> DataFrame:
    """Every national id checked for format and modulus-11 check character."""
    return AU.national_id_check_digits(_inputs(spark, path).ter_doc)


def duplicate_national_ids(spark: SparkSession, path: str) -> DataFrame:
    """People with several national ids and numbers held by several people."""
    return AU.duplicate_national_ids(_inputs(spark, path).ter_doc)


def unmapped_pay_items(spark: SparkSession, path: str) -> DataFrame:
    """Pay items that no item rule of any layout reads."""
    inp = _inputs(spark, path)
    return AU.unmapped_pay_items(inp.detliq, inp.confrep)


def layout_rule_coverage(spark: SparkSession, path: str) -> DataFrame:
    """How many fact rows each amount rule matches."""
    inp = _inputs(spark, path)
    return AU.layout_rule_coverage(inp.confrep, inp.detliq, inp.acu_liq)


def overlapping_structure_history(spark: SparkSession, path: str) -> DataFrame:
    """People whose structure history overlaps within one structure type."""
    return AU.overlapping_structure_history(_inputs(spark, path).his_estructura)


def spanning_leaves_missed(spark: SparkSession, path: str) -> DataFrame:
    """Payslip-leave pairs covering the whole run period that get no leave line."""
    inp = _inputs(spark, path)
    return AU.spanning_leaves_missed(_payslips(inp), inp.proceso, inp.emp_lic)


def multi_payslip_employees(spark: SparkSession, path: str) -> DataFrame:
    """Request employees with several selected payslips."""
    return AU.multi_payslip_employees(_payslips(_inputs(spark, path)))


def request_run_overlap(spark: SparkSession, path: str) -> DataFrame:
    """Run ids requested by more than one valid request."""
    return AU.request_run_overlap(_requests(_inputs(spark, path)))


def company_mismatch(spark: SparkSession, path: str) -> DataFrame:
    """Selected runs whose company differs from the request's company."""
    inp = _inputs(spark, path)
    return AU.company_mismatch(_payslips(inp), _requests(inp), inp.proceso)


def duplicate_fact_rows(spark: SparkSession, path: str) -> DataFrame:
    """Fact rows loaded more than once."""
    inp = _inputs(spark, path)
    return AU.duplicate_fact_rows(inp.detliq, inp.acu_liq)


def ambiguous_structure_codes(spark: SparkSession, path: str) -> DataFrame:
    """Code slots where several codes compete, and the winner."""
    return AU.ambiguous_structure_codes(_code_rows(_inputs(spark, path)))


# Calendar


def merged_leave_intervals(spark: SparkSession, path: str) -> DataFrame:
    """Each employee's overlapping or back-to-back leaves merged into spells."""
    return TL.merged_leave_intervals(_inputs(spark, path).emp_lic)


def leave_days_per_month(spark: SparkSession, path: str) -> DataFrame:
    """Days per employee and calendar month covered by a leave."""
    inp = _inputs(spark, path)
    return TL.leave_days_per_month(inp.emp_lic, inp.proceso)


def monthly_headcount(spark: SparkSession, path: str) -> DataFrame:
    """People employed, hired and leaving in each calendar month."""
    inp = _inputs(spark, path)
    return TL.monthly_headcount(inp.fases, inp.proceso)


def structure_code_timeline(spark: SparkSession, path: str) -> DataFrame:
    """Each person's structure code per type at every month end."""
    inp = _inputs(spark, path)
    return TL.structure_code_timeline(inp.his_estructura, inp.estr_cod, inp.proceso)


def table_path(path: str, table: str) -> str:
    """Where a payroll table lives under ``path``."""
    return os.path.join(path, f"{table}.parquet")
