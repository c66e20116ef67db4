"""Statements over many declarations, in which each payslip counts once.

A payslip may be declared several times, when its run is requested again. Here
it belongs to the last batch that requests its run, so a rectification takes
the place of what it corrects.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.operators import layout as LY
from planilla.operators import lines as L
from planilla.operators import slots as SL
from planilla.operators.partitions import TASK, dealt_by_size
from planilla.operators.requests import layout_rules
from planilla.plans import declaration as D
from planilla.plans.timeline import calendar_range, month_starts
from planilla.sources.inputs import Inputs

# Columns of the yearly statement and the slots they add up.
STATEMENT_SLOTS: dict[str, int] = {
    "renta_imp": 10, "RentaImponibleAFP": 27, "CotizObligAFP": 28, "AporteSIS": 29,
    "CotizFonasa": 70, "CotizObligIsapre": 80, "AporTrabSeg": 101, "AporEmpSeg": 102,
}


def latest_payslips(cabliq: DataFrame, requests: DataFrame) -> DataFrame:
    """Each requested payslip once, under the greatest batch id that requests its run.

    The choice is made per run, in a table bounded by the requests, so payslips
    need no shuffle. Payslips without an employee are left out.
    """
    last = L.requested_runs(requests).groupBy("pronro").agg(F.max("bpronro").alias("bpronro"))
    return (
        cabliq.where(F.col("empleado").isNotNull()).join(F.broadcast(last), "pronro")
        .select("bpronro", "cliqnro", "pronro", "empleado")
    )


def latest_amounts(inputs: Inputs, requests: DataFrame, payslips: DataFrame, slots: list[int]) -> DataFrame:
    """The payslips' amounts per batch, employee and slot, as the declaration sums them."""
    rules = layout_rules(inputs.confrep, requests).where(F.col("confnrocol").isin(*slots))
    return SL.sum_slot_amounts(SL.slot_amount_rows(payslips, inputs.detliq, inputs.acu_liq, rules))


def annual_contribution_statement(inputs: Inputs) -> DataFrame:
    """Per employee and year: months, payslips, taxable income and contributions.

    The year is that of the end of the request's period. Batches that give no
    declaration are left out. The rules for hire and leave lines play no part.
    """
    requests = D.sound_requests(inputs)
    payslips = latest_payslips(inputs.cabliq, requests)
    amounts = latest_amounts(inputs, requests, payslips, list(STATEMENT_SLOTS.values()))
    counted = payslips.groupBy("bpronro", "empleado").agg(F.count(F.lit(1)).alias("payslips"))
    ends = F.broadcast(requests.select("bpronro", "fecha_hasta"))
    rows = counted.unionByName(amounts, allowMissingColumns=True).join(ends, "bpronro")
    return rows.groupBy("empleado", F.year("fecha_hasta").alias("year")).agg(
        # Twelve values at most.
        F.size(F.collect_set(F.month("fecha_hasta"))).cast("bigint").alias("months"),
        F.sum("payslips").alias("payslips"),
        *[
            F.coalesce(F.sum(F.when(F.col("confnrocol") == slot, F.col("valor"))), F.lit(0))
            .cast(S.MONEY_SUM).alias(name)
            for name, slot in STATEMENT_SLOTS.items()
        ],
    )


# What each kind of institution is owed, by slot.
OWED_SLOTS: dict[str, tuple[int, ...]] = {"pension": (28, 29), "health": (70, 80), "accident": (98,)}


def plain_number(value):
    """A decimal as text without trailing zeros: ``5``, ``12.5``."""
    return F.regexp_replace(F.regexp_replace(value.cast("string"), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def contribution_totals(inputs: Inputs) -> DataFrame:
    """What is owed to pension funds, health institutions and accident insurers.

    Per ``kind`` of institution, one row for each company, institution and month
    and for each subtotal over one, two or all three of them, where NULL stands
    for all. ``employees`` counts distinct people.

    All entries of a person lie in one task, which adds them up for each of the
    eight groupings. The groups then count their people without a shuffle of
    everybody's rows, and no task grows with the payroll.
    """
    requests = D.sound_requests(inputs)
    payslips = latest_payslips(inputs.cabliq, requests)
    slots = [s for several in OWED_SLOTS.values() for s in several]
    declared = L.select_payslips(inputs.cabliq, requests)
    tasks = SL.employee_tasks(declared)
    amounts = SL.widen_amounts(
        payslips,
        SL.slot_amount_rows(
            payslips, inputs.detliq, inputs.acu_liq,
            layout_rules(inputs.confrep, requests).where(F.col("confnrocol").isin(*slots)),
        ),
        slots,
        tasks,
    )
    # An employee's fund is that of the whole batch, also where a later batch takes over some payslips.
    funds = D.employee_slots(inputs, requests, declared, (26,), (26, 75, 96), tasks)
    institution = {
        "pension": plain_number(LY.pension_fund_code_value()),
        "health": F.coalesce(LY.Cd(75), F.lit("0")),
        "accident": F.coalesce(LY.Cd(96), F.lit("0")),
    }
    owed = {
        kind: sum((F.coalesce(LY.A(s), F.lit(0).cast(S.MONEY)) for s in several), F.lit(0).cast(S.MONEY))
        for kind, several in OWED_SLOTS.items()
    }
    header = requests.select("bpronro", "empresa", F.trunc(F.to_date("fecha_hasta"), "month").alias("month"))
    entries = (
        amounts.join(funds, [TASK, "bpronro", "empleado"]).join(F.broadcast(header), "bpronro")
        .select("empresa", "month", "empleado", F.explode(F.array(*[
            F.struct(F.lit(k).alias("kind"), institution[k].alias("institution"), owed[k].cast(S.MONEY_SUM).alias("amount"))
            for k in OWED_SLOTS
        ])).alias("e"))
        .select("empresa", "month", "empleado", "e.*")
    )
    over = ("empresa", "institution", "month")
    groupings = [some for n in range(4) for some in itertools.combinations(over, n)]
    shown = F.array(*[
        # The grouping's number tells a subtotal's NULL from a missing company.
        F.struct(F.lit(i).alias("grouping"), *[F.when(F.lit(c in some), F.col(c)).alias(c) for c in over])
        for i, some in enumerate(groupings)
    ])
    group = ["kind", "grouping", *over]
    return (
        dealt_by_size(entries, payslips, SL.PAYSLIPS_PER_TASK, "empleado")
        .select("kind", "empleado", "amount", F.explode(shown).alias("g"))
        .select("kind", "g.*", "empleado", "amount")
        .groupBy(*group, "empleado").agg(F.sum("amount").alias("amount"))
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("employees"), F.sum("amount").cast(S.MONEY_SUM).alias("amount"))
        .drop("grouping")
    )


def months_of_runs(proceso: DataFrame) -> DataFrame:
    """Each run with the first day of every month that its period touches."""
    return proceso.where(F.col("profecini") <= F.col("profecfin")).select(
        "pronro", F.explode(month_starts(F.to_date("profecini"), F.to_date("profecfin"))).alias("month")
    )


def undeclared_employment_months(inputs: Inputs) -> DataFrame:
    """Months in which someone was employed but no declaration has a line for them.

    ``payslips`` counts the person's payslips of that month's runs, requested or
    not; 0 means that nothing was paid. Spells are cut into months (as many as the
    run calendar has), so that no interval needs a range join.
    """
    requests = D.sound_requests(inputs)
    months = F.broadcast(months_of_runs(inputs.proceso))  # runs x months, both catalogue-bounded
    first, last = calendar_range(inputs.proceso)
    start = F.greatest(F.to_date("altfec"), first)
    end = F.least(F.to_date("bajfec"), F.last_day(last))
    employed = (
        inputs.fases.where(F.col("empleado").isNotNull() & (F.col("bajfec").isNull() | (F.col("bajfec") >= F.col("altfec"))))
        .select("empleado", F.explode(month_starts(start, end)).alias("month"))
        .distinct()
    )
    # Every payslip with a run, a person and a national id has a line.
    people = inputs.tercero.select(F.col("ternro").alias("empleado")).join(
        inputs.ter_doc.where(F.col("tidnro") == S.NATIONAL_ID_TYPE).select(F.col("ternro").alias("empleado")),
        "empleado", "left_semi",
    )
    requested = L.requested_runs(requests).select("pronro").distinct().withColumn("_requested", F.lit(True))
    paid = (
        inputs.cabliq.where(F.col("empleado").isNotNull()).select("pronro", "empleado")
        .join(months, "pronro").join(F.broadcast(requested), "pronro", "left")
        .groupBy("empleado", "month")
        .agg(F.count(F.lit(1)).alias("payslips"), F.max("_requested").alias("_requested"))
    )
    declared = paid.where("_requested").join(people, "empleado", "left_semi").select("empleado", "month")
    return (
        employed.join(declared, ["empleado", "month"], "left_anti")
        .join(paid.select("empleado", "month", "payslips"), ["empleado", "month"], "left")
        .select("empleado", "month", F.coalesce("payslips", F.lit(0)).cast("bigint").alias("payslips"))
    )
