"""The contribution declaration as one lazy Spark plan for many requests.

Data flow (one shuffle family per grain):

* requests (catalogue) -> exploded run ids -> payslips (equi-join on run id);
* payslips -> movement lines (hires and leaves, joined on employee id);
* payslips -> pay-item and accumulator facts (joined on payslip id) -> slot
  values -> one aggregation per batch employee with a column per slot;
* lines -> identity (run, person, national id) -> gapless numbering ->
  join with the batch employee's slot row -> the 114-column projection.

Slot values are computed from payslips, never from lines, so a leave line
does not count an employee's amounts again.
"""

from __future__ import annotations

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.functions import columns as C
from planilla.operators import identity as I
from planilla.operators import lines as L
from planilla.operators import slots as SL
from planilla.operators.layout import (
    Options,
    code_as_number,
    layout_columns,
    pension_fund_code_error,
)
from planilla.operators.numbering import ensure_checkpoint_dir, number_lines
from planilla.operators.partitions import TASK, BatchTasks
from planilla.operators.requests import (
    decode_requests,
    layout_rules,
    period_labels,
    valid_requests,
)
from planilla.sources.inputs import Inputs


def selected_requests(inputs: Inputs, batch_ids: Iterable[int] | None = None) -> DataFrame:
    """Decoded requests, restricted to ``batch_ids`` when given."""
    requests = decode_requests(inputs.batch_proceso)
    if batch_ids is not None:
        ids = [int(b) for b in batch_ids]
        requests = requests.where(F.col("bpronro").isin(ids)) if ids else requests.limit(0)
    return requests


@dataclass(frozen=True)
class Declaration:
    """The pieces of a declaration build; every member is a DataFrame.

    ``numbered`` is checkpointed: the lines after the identity joins, numbered
    per batch. ``kept`` is ``numbered`` without the failed batches; since a
    failure withholds a whole batch, the numbers of the other batches stay
    gapless.
    """

    requests: DataFrame
    payslips: DataFrame
    numbered: DataFrame
    failed: DataFrame
    kept: DataFrame


def _hyphen_failures(identified: DataFrame) -> DataFrame:
    doc = F.col("nrodoc")
    return (
        identified.where(doc.isNotNull() & (F.instr(doc, "-") == 0))
        .select("bpronro", F.lit("national id without hyphen").alias("reason"))
        .distinct()
    )


def withhold(lines: DataFrame, failed: DataFrame) -> DataFrame:
    """Lines of batches not listed in ``failed`` (a list bounded by the requests)."""
    return lines.join(F.broadcast(failed.select("bpronro").distinct()), "bpronro", "left_anti")


def identified_lines(
    inputs: Inputs, payslips: DataFrame, options: Options = Options()
) -> DataFrame:
    """The payslips' movement lines that have a run, a person and a national id."""
    lines = L.movement_lines(
        payslips, inputs.proceso, inputs.fases, inputs.emp_lic, options.full_overlap_leave
    )
    return I.attach_identity(lines, inputs.proceso, inputs.tercero, inputs.ter_doc)


def plan_declaration(
    inputs: Inputs, batch_ids: Iterable[int] | None = None, options: Options = Options()
) -> Declaration:
    """Numbered declaration lines up to the identity joins, with failed batches.

    A batch fails when one of its lines carries a national id without a
    hyphen; its lines are withheld and it is listed in ``failed``.
    """
    requests = selected_requests(inputs, batch_ids)
    payslips = L.select_payslips(inputs.cabliq, requests)
    numbered = number_lines(identified_lines(inputs, payslips, options))
    failed = _hyphen_failures(numbered)
    return Declaration(requests, payslips, numbered, failed, withhold(numbered, failed))


def declaration_lines(
    inputs: Inputs, batch_ids: Iterable[int] | None = None, options: Options = Options()
) -> DataFrame:
    """The numbered row set of the declaration with its identity columns."""
    plan = plan_declaration(inputs, batch_ids, options)
    doc = F.col("nrodoc")
    primary = [0, 1] if options.hire_is_primary else [0]
    return plan.kept.select(
        "bpronro", F.col("empleado").alias("ternro"), "num_linea", "cliqnro", "pronro",
        "empnro", C.national_id_body(doc).alias("rut"), C.national_id_check(doc).alias("DV"),
        F.when(F.col("orden").isin(primary), 0).otherwise(1).cast("int").alias("TipoDeLinea"),
        F.col("orden").cast("int").alias("CodmovPer"), "fechadesde", "fechahasta",
    )


def undeclarable_ids(
    payslips: DataFrame, proceso: DataFrame, tercero: DataFrame, ter_doc: DataFrame
) -> DataFrame:
    """Batches with a declaration line whose national id lacks a hyphen.

    Every payslip has a line of its own, so payslips show what leave lines
    would. Only the people with such a document are joined to them.
    """
    doc = F.col("nrodoc")
    people = (
        I.national_ids(ter_doc).where(doc.isNotNull() & (F.instr(doc, "-") == 0))
        .select(F.col("ternro").alias("empleado"))
        .join(tercero.select(F.col("ternro").alias("empleado")), "empleado", "left_semi")
    )
    return (
        payslips.join(people, "empleado", "left_semi")
        .join(F.broadcast(proceso.select("pronro")), "pronro", "left_semi")
        .select("bpronro").distinct()
    )


def declared_lines(
    inputs: Inputs, batch_ids: Iterable[int] | None = None, options: Options = Options()
) -> DataFrame:
    """The declaration's row set without line numbers, for totals and summaries.

    Same rows as :func:`declaration_lines` minus ``num_linea``; skipping the
    numbering saves its range partitioning and checkpoint.
    """
    requests = selected_requests(inputs, batch_ids)
    payslips = L.select_payslips(inputs.cabliq, requests)
    kept = withhold(
        identified_lines(inputs, payslips, options),
        undeclarable_ids(payslips, inputs.proceso, inputs.tercero, inputs.ter_doc),
    )
    primary = [0, 1] if options.hire_is_primary else [0]
    return kept.select(
        "bpronro", F.col("empleado").alias("ternro"), "cliqnro", "pronro", "empnro",
        F.when(F.col("orden").isin(primary), 0).otherwise(1).cast("int").alias("TipoDeLinea"),
        F.col("orden").cast("int").alias("CodmovPer"), "fechadesde", "fechahasta",
    )


def unreadable_fund_codes(inputs: Inputs, requests: DataFrame, payslips: DataFrame) -> DataFrame:
    """Batches with an employee whose pension-fund code is read from a code that is no number.

    Codes are looked up first. The fact tables are read only if some employee's
    code is no number, and only for the payslips of such employees, since an
    amount in the slot would make the code irrelevant.
    """
    ensure_checkpoint_dir(payslips.sparkSession)
    rules = layout_rules(inputs.confrep, requests).where(F.col("confnrocol") == 26)
    structure = SL.structure_codes_as_of(
        payslips, requests, rules, inputs.his_estructura, inputs.estr_cod, distinct=False
    )
    code = F.col(SL.code_column(26))
    suspects = (
        SL.widen_chosen_codes(payslips, structure, rules, (26,))
        .where(code.isNotNull() & code_as_number(code).isNull())
        .checkpoint()
    )
    if suspects.isEmpty():
        return suspects.select("bpronro")
    keys = suspects.withColumnsRenamed({"bpronro": "_batch", "empleado": "_employee"})
    theirs = payslips.join(
        keys,
        (F.col("bpronro") == F.col("_batch")) & F.col("empleado").eqNullSafe(F.col("_employee")),
        "left_semi",
    )
    amounts = SL.widen_amounts(
        theirs, SL.slot_amount_rows(theirs, inputs.detliq, inputs.acu_liq, rules), (26,)
    )
    return amounts.where(F.col(SL.amount_column(26)).isNull()).select("bpronro").distinct()


def failed_batches(inputs: Inputs, batch_ids: Iterable[int] | None = None) -> DataFrame:
    """Selected batches that give no declaration, with the reason.

    Requests that do not decode are listed with their decoding error. A batch
    that fails for several reasons has a row for each.
    """
    requests = selected_requests(inputs, batch_ids)
    payslips = L.select_payslips(inputs.cabliq, requests)
    undecoded = requests.where(F.col("error").isNotNull()).select(
        "bpronro", F.col("error").alias("reason")
    )
    ids = undeclarable_ids(payslips, inputs.proceso, inputs.tercero, inputs.ter_doc)
    return undecoded.unionByName(
        ids.withColumn("reason", F.lit("national id without hyphen"))
    ).unionByName(
        unreadable_fund_codes(inputs, requests, payslips)
        .withColumn("reason", F.lit("pension-fund code is not a number"))
    )


def sound_requests(inputs: Inputs, batch_ids: Iterable[int] | None = None) -> DataFrame:
    """Decoded requests of the selected batches that give a declaration.

    Requests are a catalogue, so the checkpointed result stays small.
    """
    failed = failed_batches(inputs, batch_ids)
    return withhold(valid_requests(selected_requests(inputs, batch_ids)), failed).checkpoint()


def fund_code_failures(slots: DataFrame) -> DataFrame:
    """Batches with an employee whose pension-fund code is read from a code that is no number."""
    return slots.where(pension_fund_code_error()).select("bpronro").distinct()


def employee_slots(
    inputs: Inputs,
    requests: DataFrame,
    payslips: DataFrame,
    amount_slots: Iterable[int] = S.AMOUNT_SLOTS,
    code_slots: Iterable[int] = S.CODE_SLOTS,
    tasks: BatchTasks | None = None,
) -> DataFrame:
    """Every batch employee's amount and code slot columns (or the given slots).

    With ``tasks`` the rows lie in those and name theirs.
    """
    amount_slots, code_slots = tuple(amount_slots), tuple(code_slots)
    amount_rows, structure_rows, rules = _slot_rows(
        inputs, requests, payslips, (*amount_slots, *code_slots)
    )
    return SL.widen_slots(payslips, amount_rows, structure_rows, rules, amount_slots, code_slots, tasks)


def _slot_rows(
    inputs: Inputs, requests: DataFrame, payslips: DataFrame, slots: Iterable[int]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Amount rows, structure codes and layout rules of the given slots."""
    # Rules of other slots would only send facts into the shuffle that no column shows.
    rules = layout_rules(inputs.confrep, requests).where(F.col("confnrocol").isin(*slots))
    amount_rows = SL.slot_amount_rows(payslips, inputs.detliq, inputs.acu_liq, rules)
    structure_rows = SL.structure_codes_as_of(
        payslips, requests, rules, inputs.his_estructura, inputs.estr_cod, distinct=False
    )
    return amount_rows, structure_rows, rules


def build_report(
    inputs: Inputs, batch_ids: Iterable[int] | None = None, options: Options = Options()
) -> DataFrame:
    """The 114-column declaration of every selected valid request.

    ``batch_ids=None`` means every request; an unknown id gives no rows. A
    batch whose pension-fund code would have to be read from a non-numeric
    code fails as a whole, like one with a malformed national id.

    The rows of a batch lie together in as few tasks as can hold them, so they
    can be written by batch where they are.
    """
    requests = selected_requests(inputs, batch_ids)
    payslips = L.select_payslips(inputs.cabliq, requests)

    # The numbered lines and the check of the pension-fund codes are independent.
    # Submitting them from two threads lets Spark run their jobs at once, so one
    # job's tail stages overlap the other's.
    with ThreadPoolExecutor(max_workers=2) as pool:
        planned = pool.submit(plan_declaration, inputs, batch_ids, options)
        checked = pool.submit(unreadable_fund_codes, inputs, requests, payslips)
        plan, bad_fund = planned.result(), checked.result()
    numbered = withhold(plan.kept, bad_fund)
    # Lines go to the tasks that widen their employee's slots, so the wide rows are
    # neither stored nor shuffled. Lines without an employee have been dropped.
    amount_rows, structure_rows, rules = _slot_rows(
        inputs, requests, payslips, (*S.AMOUNT_SLOTS, *S.CODE_SLOTS)
    )
    tasks = SL.employee_tasks(payslips)
    amounts = SL.widen_amounts(payslips, amount_rows, tasks=tasks)
    codes = SL.widen_chosen_codes(payslips, structure_rows, rules, tasks=tasks)
    header = valid_requests(plan.requests).select("bpronro", "titulo", "tipo_nomina").join(
        period_labels(plan.requests, options.pad_period), "bpronro"
    )
    if options.join_fun_document:
        # People meet the narrow lines; wide rows would have to be shuffled to them.
        fun = I.attach_health_contract(inputs.tercero, inputs.ter_doc, True)
        numbered = numbered.join(fun.withColumnRenamed("ternro", "empleado"), "empleado", "left")
    else:
        # Without the correction every line prints '0' as its contract number.
        numbered = numbered.withColumn("NumFun", F.lit("0"))
    employee = [TASK, "bpronro", "empleado"]
    wide = (
        tasks.deal(numbered).join(F.broadcast(header), "bpronro")
        .join(amounts, employee, "left").join(codes, employee, "left")
    )
    return wide.select(*layout_columns(options))


def build_corrected_report(
    inputs: Inputs, batch_ids: Iterable[int] | None = None
) -> DataFrame:
    """The declaration with all five corrections on."""
    return build_report(inputs, batch_ids, Options.corrected())
