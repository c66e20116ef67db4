"""Reports built on the declaration and on the payroll history.

Totals per batch and institution, batch summaries, top earners, income
history, recalculation lag and approximate statistics.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.operators import layout as LY
from planilla.operators import slots as SL
from planilla.operators.lines import select_payslips
from planilla.operators.requests import (
    REQUESTS_SQL_CTE,
    decode_requests,
    layout_rules,
    valid_requests,
)
from planilla.sources.inputs import Inputs


def slot_of(amounts: DataFrame, slot: int) -> DataFrame:
    """Summed amounts of one slot, NULL values left out."""
    return amounts.where((F.col("confnrocol") == slot) & F.col("valor").isNotNull())


def taxable_pension_income(
    payslips: DataFrame, detliq: DataFrame, acu_liq: DataFrame, rules: DataFrame
) -> DataFrame:
    """The slot-27 total (taxable pension income) of each employee of one batch's payslips."""
    rows = SL.slot_amount_rows(payslips, detliq, acu_liq, rules.where(F.col("confnrocol") == 27))
    return SL.sum_slot_amounts(rows).select("empleado", "valor")


def batch_slot_totals(amounts: DataFrame) -> DataFrame:
    """Total of each slot per batch, with the number of employees carrying it."""
    return amounts.groupBy("bpronro", "confnrocol").agg(
        F.sum("valor").cast(S.MONEY_SUM).alias("total"),
        F.count("valor").alias("employees"),
    )


def top_k_per_group(
    df: DataFrame, group: str, order: list[Column], k: int, salt_column: str, buckets: int = 64
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their rank.

    A group holding a large share of rows would put all of them in one window
    task, so the rows are first cut to ``k`` per (group, salt bucket), spread
    over ``buckets`` tasks, and only those survivors are ranked per group.
    The result is exact: every global top-``k`` row is in its bucket's top ``k``.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_column)), F.lit(buckets))
    local = Window.partitionBy(group, "_salt").orderBy(*order)
    survivors = (
        df.withColumn("_salt", salt)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_salt", "_local")
    )
    final = Window.partitionBy(group).orderBy(*order)
    return survivors.withColumn("rank", F.row_number().over(final)).where(F.col("rank") <= k)


def top_earners_per_batch(amounts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` employees with the highest taxable income (slot 10) per batch.

    Ties go to the smaller employee id.
    """
    ranked = top_k_per_group(
        slot_of(amounts, 10).select("bpronro", "empleado", "valor"),
        "bpronro", [F.col("valor").desc(), F.col("empleado").asc()], k, "empleado",
    )
    return ranked.select("bpronro", F.col("rank").cast("int"), "empleado", "valor")


def line_values(lines: DataFrame, slots: DataFrame) -> DataFrame:
    """Declaration rows joined with their batch employee's slot columns.

    Both sides lie in the same tasks and name theirs.
    """
    return SL.join_employee_slots(lines.withColumn("orden", F.col("CodmovPer")), slots)


# Slots the pension-fund and health totals read (normal and leave-line slots).
PENSION_FUND_AMOUNT_SLOTS = (26, 27, 28, 29, 2027, 2029)
HEALTH_AMOUNT_SLOTS = (70, 77, 80)


def pension_fund_totals(lines: DataFrame, slots: DataFrame) -> DataFrame:
    """Per batch and pension-fund code: lines and declared pension amounts."""
    leave = LY.leave_line_columns()
    prim = LY.primary_line_columns()
    rows = line_values(lines, slots).select(
        "bpronro", LY.pension_fund_code_value().alias("CodAFP"),
        leave["RentaImponibleAFP"].alias("RentaImponibleAFP"),
        prim["CotizObligAFP"].alias("CotizObligAFP"),
        leave["AporteSIS"].alias("AporteSIS"),
    )
    return rows.groupBy("bpronro", "CodAFP").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(c).cast(S.MONEY_SUM).alias(c)
          for c in ("RentaImponibleAFP", "CotizObligAFP", "AporteSIS")],
    )


def health_institution_totals(lines: DataFrame, slots: DataFrame) -> DataFrame:
    """Per batch and health-institution code: lines and health contributions."""
    prim = LY.primary_line_columns()
    plain = LY.plain_amount_exprs()
    rows = line_values(lines, slots).select(
        "bpronro", F.coalesce(LY.Cd(75), F.lit("0")).alias("CodInstSal"),
        prim["CotizFonasa"].alias("CotizFonasa"),
        plain["RentaImpIsapre"].alias("RentaImpIsapre"),
        plain["CotizObligIsapre"].alias("CotizObligIsapre"),
    )
    return rows.groupBy("bpronro", "CodInstSal").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.sum(c).cast(S.MONEY_SUM).alias(c)
          for c in ("CotizFonasa", "RentaImpIsapre", "CotizObligIsapre")],
    )


def batch_summary(
    requests: DataFrame, payslips: DataFrame, lines: DataFrame, dropped: DataFrame
) -> DataFrame:
    """Per valid batch: payslips, employees, lines by movement type and drops."""
    batches = valid_requests(requests).select("bpronro")
    pay = payslips.groupBy("bpronro").agg(
        F.count(F.lit(1)).alias("payslips"), F.countDistinct("empleado").alias("employees")
    )
    code = F.col("CodmovPer")
    lin = lines.groupBy("bpronro").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(code == S.NORMAL, 1)).alias("normal_lines"),
        F.count(F.when(code == S.HIRE, 1)).alias("hire_lines"),
        F.count(F.when(code == S.LEAVE, 1)).alias("leave_lines"),
    )
    drop = dropped.groupBy("bpronro").agg(F.count(F.lit(1)).alias("dropped"))
    out = batches.join(pay, "bpronro", "left").join(lin, "bpronro", "left").join(
        drop, "bpronro", "left"
    )
    counts = ["payslips", "employees", "lines", "normal_lines", "hire_lines", "leave_lines",
              "dropped"]
    return out.select(
        "bpronro", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts]
    )


def employee_declaration_history(lines: DataFrame) -> DataFrame:
    """Per declared person: batches, lines, leave lines, first and last batch."""
    return lines.groupBy("ternro").agg(
        F.countDistinct("bpronro").alias("batches"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("CodmovPer") == S.LEAVE, 1)).alias("leave_lines"),
        F.min("bpronro").alias("first_batch"),
        F.max("bpronro").alias("last_batch"),
    )


def employee_income_history(
    cabliq: DataFrame, proceso: DataFrame, acu_liq: DataFrame, income_acc: int = 1
) -> DataFrame:
    """Month by month, each employee's taxable income total and its change.

    The month of a payslip is that of its run's start. ``prev_income`` is the
    employee's income of the preceding calendar month, when that month has a
    row; the per-employee window holds one row per month.
    """
    payslips = (
        cabliq.where(F.col("empleado").isNotNull())
        .join(proceso.select("pronro", "profecini"), "pronro")
        .select("cliqnro", "empleado", F.trunc(F.to_date("profecini"), "month").alias("month"))
        .where(F.col("month").isNotNull())
    )
    income = (
        acu_liq.where(F.col("acunro") == income_acc)
        .groupBy("cliqnro").agg(F.sum("almonto").alias("inc"))
    )
    monthly = (
        payslips.join(income, "cliqnro", "left")
        .groupBy("empleado", "month")
        .agg(F.sum("inc").cast(S.MONEY_SUM).alias("income"))
    )
    w = Window.partitionBy("empleado").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_income = F.lag("income").over(w)
    out = monthly.select(
        "empleado", "month", "income",
        F.when(prev_month == F.add_months("month", -1), prev_income)
        .cast(S.MONEY_SUM).alias("prev_income"),
    )
    change = F.when(
        F.col("prev_income").isNotNull() & (F.col("prev_income") != 0),
        F.col("income").cast("double") / F.col("prev_income").cast("double") - 1,
    )
    return out.select("empleado", "month", "income", "prev_income", change.alias("change"))


def unusual_pay_changes(
    history: DataFrame, least_months: int = 12, spreads: float = 5
) -> DataFrame:
    """Months whose change of income lies far from the employee's usual change.

    ``history`` is :func:`employee_income_history`. ``usual`` is the median of
    an employee's changes and ``spread`` the median distance from it; a month is
    listed if its distance exceeds ``spreads`` times that. Employees with fewer
    than ``least_months`` changes are left out. Both medians are kept as sums of
    their two middle values, so that the test is exact.
    """
    changes = history.where("income IS NOT NULL AND prev_income IS NOT NULL").select(
        "empleado", "month", "income", "prev_income",
        (F.col("income") - F.col("prev_income")).cast(S.MONEY_SUM).alias("difference"),
    )

    def middle_two(values: Column) -> Column:
        values, n = F.array_sort(values), F.size(values)
        return F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))

    # One list per employee, of as many months as the run calendar has at most.
    lists = changes.groupBy("empleado").agg(
        F.collect_list(F.struct("month", "income", "prev_income", "difference")).alias("m")
    ).where(F.size("m") >= least_months)
    usual = lists.withColumn("usual2", middle_two(F.transform("m", lambda x: x["difference"])))

    def distance2(difference: Column) -> Column:
        return F.abs(difference + difference - F.col("usual2"))

    spread = usual.withColumn("spread4", middle_two(F.transform("m", lambda x: distance2(x["difference"]))))
    far = F.filter("m", lambda x: distance2(x["difference"]) * 2 > F.col("spread4") * F.lit(decimal.Decimal(str(spreads))))
    return spread.select("empleado", F.explode(far).alias("x"), "usual2", "spread4").select(
        "empleado", "x.*", (F.col("usual2").cast("double") / 2).alias("usual"),
        (F.col("spread4").cast("double") / 4).alias("spread"),
    )


def cost_centre_allocation(
    cabliq: DataFrame, proceso: DataFrame, detliq: DataFrame, his_estructura: DataFrame,
    estr_cod: DataFrame, structure_type: int = 6,
) -> DataFrame:
    """All pay spread evenly over its run's days, per company, month and cost centre.

    A day goes to the greatest code of the person's cost centres valid at its
    midnight, or to none. Days are counted inside each payslip's row, so a
    payslip gives one row per month and cost centre, not one per day.
    """
    runs = proceso.where(F.col("profecini").isNotNull() & (F.col("profecfin") >= F.col("profecini"))).select(
        "pronro", "empnro", F.to_date("profecini").alias("first"), F.to_date("profecfin").alias("last")
    )
    pay = detliq.groupBy("cliqnro").agg(F.sum("dlimonto").alias("pay"))
    slips = (
        cabliq.select("cliqnro", "pronro", "empleado").join(F.broadcast(runs), "pronro").join(pay, "cliqnro", "left")
        .select("empleado", "empnro", "first", "last", F.coalesce(F.col("pay").cast("double"), F.lit(0.0)).alias("pay"))
    )
    centres = (
        his_estructura.where(F.col("tenro") == structure_type)
        .join(F.broadcast(estr_cod.where(F.col("nrocod").isNotNull())), "estrnro")
        .groupBy(F.col("ternro").alias("empleado"))
        .agg(F.collect_set(F.struct(
            F.col("nrocod").alias("code"), F.col("htetdesde").alias("since"),
            F.coalesce("htethasta", F.lit(S.OPEN_END).cast(S.TS)).alias("until"))).alias("centres"))
    )
    known = slips.where(F.col("empleado").isNotNull()).join(centres, "empleado", "left")
    # Payslips without an employee have no cost centre and stay out of the join.
    slips = known.unionByName(slips.where(F.col("empleado").isNull()), allowMissingColumns=True)

    def on(day: Column) -> Column:
        midnight = day.cast(S.TS)
        valid = F.filter("centres", lambda c: midnight.between(c["since"], c["until"]))
        return F.struct(F.trunc(day, "month").alias("month"), F.array_max(F.transform(valid, lambda c: c["code"])).alias("cost_centre"))

    days = slips.withColumn("days", F.transform(F.sequence("first", "last"), on))
    shares = days.select(
        "empleado", "empnro", "pay", "days", F.explode(F.array_distinct("days")).alias("d")
    ).select(
        "empleado", "empnro", "d.*",
        (F.col("pay") * F.size(F.filter("days", lambda x: x.eqNullSafe(F.col("d")))) / F.size("days")).alias("share"),
    )
    return shares.groupBy("empnro", "month", "cost_centre").agg(
        F.countDistinct("empleado").alias("employees"), F.sum("share").alias("pay")
    )


def layout_change_impact(inputs: Inputs, proposed: DataFrame | None = None) -> DataFrame:
    """Slot amounts and codes that a proposed rule table would change, per batch employee.

    ``proposed`` has the form of ``confrep``; by default it is ``confrep`` with
    each fully repeated rule kept once. Only slots whose rules differ can
    change, so only their facts are read into the comparison.
    """
    proposed = inputs.confrep.distinct() if proposed is None else proposed
    rule = ("repnro", "confnrocol", "conftipo", "confval", "confval2")
    signed = inputs.confrep.select(*rule, F.lit(1).alias("n")).unionByName(proposed.select(*rule, F.lit(-1).alias("n")))
    touched = F.broadcast(
        signed.groupBy(*rule).agg(F.sum("n").alias("n")).where("n <> 0").select("repnro", "confnrocol").distinct()
    )
    requests = decode_requests(inputs.batch_proceso)
    payslips = select_payslips(inputs.cabliq, requests)
    key = ["bpronro", "empleado", "confnrocol"]
    found = []
    for side, table in (("before", inputs.confrep), ("after", proposed)):
        rules = layout_rules(table.join(touched, ["repnro", "confnrocol"], "left_semi"), requests)
        amounts = SL.sum_slot_amounts(SL.slot_amount_rows(payslips, inputs.detliq, inputs.acu_liq, rules))
        codes = SL.max_slot_codes(SL.slot_code_rows(payslips, requests, rules, inputs.his_estructura, inputs.estr_cod))
        found += [amounts.withColumnRenamed("valor", f"{side}_amount"), codes.withColumnRenamed("valor", f"{side}_code")]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more, allowMissingColumns=True)
    values = ("before_amount", "after_amount", "before_code", "after_code")
    return rows.groupBy(*key).agg(*[F.max(v).alias(v) for v in values]).where(
        ~F.col("before_amount").eqNullSafe(F.col("after_amount")) | ~F.col("before_code").eqNullSafe(F.col("after_code"))
    )


def late_payslips(cabliq: DataFrame, proceso: DataFrame, late_days: int = 30) -> DataFrame:
    """Per run: payslips, those calculated more than ``late_days`` after close, max lag."""
    joined = cabliq.select("pronro", "cliqfec").join(
        proceso.select("pronro", "profecfin"), "pronro"
    )
    lag_seconds = F.expr("timestampdiff(SECOND, profecfin, cliqfec)")
    late = F.col("cliqfec") > (F.col("profecfin") + F.expr(f"INTERVAL {late_days} DAYS"))
    return joined.groupBy("pronro").agg(
        F.count(F.lit(1)).alias("payslips"),
        F.count(F.when(late, 1)).alias("late"),
        F.floor(F.max(lag_seconds) / 86400).cast("bigint").alias("max_lag_days"),
    )


def batches_to_rerun(payslips: DataFrame, cabliq: DataFrame, after: dt.datetime) -> DataFrame:
    """Valid batches that select payslips calculated after ``after``."""
    recalculated = cabliq.where(F.col("cliqfec") > F.lit(after).cast(S.TS)).select("cliqnro")
    return (
        payslips.join(recalculated, "cliqnro", "left_semi")
        .groupBy("bpronro").agg(F.count(F.lit(1)).alias("recalculated"))
    )


def approx_distinct_employees(payslips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct employees per batch."""
    return payslips.groupBy("bpronro").agg(
        F.approx_count_distinct("empleado", rsd).cast("double").alias("employees")
    )


def approx_income_quantiles(amounts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of taxable income per batch."""
    q = F.percentile_approx(F.col("valor").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return slot_of(amounts, 10).groupBy("bpronro").agg(q.alias("q")).select(
        "bpronro", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_frequent_pay_items(detliq: DataFrame, share: float = 0.02) -> DataFrame:
    """Pay items making up at least ``share`` of all fact rows, with their counts.

    Counts are exact per item after a map-side partial count (one row per
    item per task), which is both cheaper and tighter than a sketch here.
    """
    counts = detliq.groupBy("concnro").agg(F.count(F.lit(1)).alias("rows"))
    # The item list is a catalogue; its grand total is one scalar.
    total = detliq.count()
    return counts.where(F.col("rows") >= F.lit(share * total)).select(
        "concnro", F.col("rows").cast("double").alias("rows")
    )


def sampled_payslip_audit(payslips: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """A uniform random sample of up to ``k`` payslips per batch.

    Each payslip gets a seeded hash of its id as a random key and the ``k``
    smallest keys per batch are kept: every ``k``-subset is equally likely
    and the same seed gives the same sample on any partitioning.
    """
    keyed = payslips.select(
        "bpronro", "cliqnro", "empleado",
        F.xxhash64(F.lit(seed), F.col("cliqnro")).alias("_key"),
    )
    ranked = top_k_per_group(
        keyed, "bpronro", [F.col("_key").asc(), F.col("cliqnro").asc()], k, "cliqnro"
    )
    return ranked.select("bpronro", "cliqnro", "empleado")


# Reference SQL (DuckDB): per run, payslips, late ones and the largest lag in days.
LATE_PAYSLIPS_SQL = """
SELECT c.pronro, count(*) AS payslips,
    count(*) FILTER (WHERE c.cliqfec > p.profecfin + INTERVAL 30 DAY) AS late,
    CAST(floor(max(epoch(c.cliqfec) - epoch(p.profecfin)) / 86400) AS BIGINT) AS max_lag_days
FROM cabliq c JOIN proceso p ON p.pronro = c.pronro
GROUP BY c.pronro
"""

# Reference SQL (DuckDB): valid batches selecting payslips calculated after 2025-01-01.
BATCHES_TO_RERUN_SQL = REQUESTS_SQL_CTE + """
SELECT p.bpronro, count(*) AS recalculated
FROM pay p JOIN cabliq c ON c.cliqnro = p.cliqnro
WHERE c.cliqfec > TIMESTAMP '2025-01-01 00:00:00'
GROUP BY p.bpronro
"""

# Reference SQL (DuckDB): monthly income accumulator per employee and its change.
EMPLOYEE_INCOME_HISTORY_SQL = """
WITH slips AS (
    SELECT c.cliqnro, c.empleado, CAST(date_trunc('month', p.profecini) AS DATE) AS month
    FROM cabliq c JOIN proceso p ON p.pronro = c.pronro
    WHERE c.empleado IS NOT NULL AND p.profecini IS NOT NULL
),
monthly AS (
    SELECT s.empleado, s.month,
        CAST(sum(a.almonto) AS DECIMAL(29, 4)) AS income
    FROM slips s LEFT JOIN acu_liq a ON a.cliqnro = s.cliqnro AND a.acunro = 1
    GROUP BY s.empleado, s.month
)
SELECT m.empleado, m.month, m.income, prev.income AS prev_income,
    CASE WHEN prev.income IS NOT NULL AND prev.income <> 0
         THEN CAST(m.income AS DOUBLE) / CAST(prev.income AS DOUBLE) - 1 END AS change
FROM monthly m
LEFT JOIN monthly prev ON prev.empleado = m.empleado
    AND prev.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
"""
