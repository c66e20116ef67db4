"""Filing a declaration: text files, checks before filing, and comparisons after it.

* :func:`declaration_text` and :func:`sources.sinks.replace_text_files` give the
  delimited file of each batch.
* :func:`prefiling_problems` lists what is wrong with each line.
* :func:`reconciliation` compares what payroll holds with what is declared.
* :func:`rectification_changes` compares a re-declared batch with the earlier
  declaration of the same runs, as it was filed at the time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planilla import schemas as S
from planilla.functions import columns as C
from planilla.operators import layout as LY
from planilla.operators import lines as L
from planilla.operators import slots as SL
from planilla.operators.numbering import ensure_checkpoint_dir
from planilla.operators.partitions import TASK
from planilla.plans import declaration as D
from planilla.sources.inputs import Inputs

# A batch counts as declared so many days after the end of its period.
FILING_DAYS = 30


def declared_until(requests: DataFrame, filing_days: int = FILING_DAYS) -> Column:
    """The instant by which a request's declaration was filed."""
    return requests["fecha_hasta"] + F.make_dt_interval(days=F.lit(filing_days))


# Text files


def _text_field(column: str, dtype: T.DataType) -> Column:
    value = F.col(column)
    if isinstance(dtype, T.DecimalType):
        # Plain digits; a fraction loses its trailing zeros and an empty one its point.
        text = F.regexp_replace(value.cast("string"), r"(\.[0-9]*?)0+$", "$1")
        text = F.regexp_replace(text, r"\.$", "")
    elif isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        text = F.date_format(value, "dd/MM/yyyy")
    elif isinstance(dtype, T.StringType):
        text = F.translate(value, ";\r\n", "   ")
    else:
        text = value.cast("string")
    return F.coalesce(text, F.lit(""))


def declaration_text(report: DataFrame) -> DataFrame:
    """Each declaration row as the line of a file to hand in.

    The line joins the columns from ``rut`` to ``CentroCosto`` with semicolons,
    without ``renta_imp``, so that a field's position is its slot number.
    Amounts are plain decimals, dates day-first, and NULL is empty. A semicolon
    or line break inside a text becomes a blank.
    """
    names = report.columns
    shown = names[names.index("rut") : names.index("CentroCosto") + 1]
    fields = [_text_field(c, report.schema[c].dataType) for c in shown if c != "renta_imp"]
    return report.select("bpronro", "num_linea", F.concat_ws(";", *fields).alias("line"))


# Checks before filing


def prefiling_problems(report: DataFrame) -> DataFrame:
    """One row per declaration row and problem it has; a sound row gives none.

    ``national_id`` malformed or with a wrong check character, ``no_pension_fund``
    for a member of the fund system, ``no_health_institution``, ``too_many_days``
    worked, ``reversed_dates``, and ``repeated_line`` for rows that a batch holds
    more than once.
    """
    digits = F.replace(F.col("rut"), F.lit("."), F.lit(""))
    sound_id = digits.rlike(r"^[0-9]{1,9}\z") & (F.upper("DV") == C.modulus11_check(digits))
    # Every other column follows from the batch, the person, the run's company
    # and the movement, so rows alike in these are alike in all but their number.
    same = Window.partitionBy(
        "bpronro", "ternro", "empnro", "rut", "DV", "Apellido", "Apellido2", "Nombres", "sexo",
        "nacionalidad", "CodmovPer", "fechadesde", "fechahasta", "NumFun",
    )
    found = {
        "national_id": ~F.coalesce(sound_id, F.lit(False)),
        "no_pension_fund": (F.upper(F.rtrim("reg_pre")) == "AFP") & (F.col("CodAFP") == 0),
        "no_health_institution": F.col("CodInstSal") == "0",
        "too_many_days": F.col("DiasTrab") > 31,
        "reversed_dates": F.col("fechahasta") < F.col("fechadesde"),
        "repeated_line": F.col("_copies") > 1,
    }
    problems = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in found.items()]))
    return (
        report.withColumn("_copies", F.count(F.lit(1)).over(same))
        .select("bpronro", "num_linea", F.explode(problems).alias("problem"), "ternro")
    )


# Reconciliation


def reconciliation(inputs: Inputs) -> DataFrame:
    """Per batch and money column: what payroll holds against what is declared.

    ``payroll`` sums the column's slot over the batch's employees, each once;
    ``undeclared`` is the part of those without a declaration line. ``declared``
    sums the column over all lines. ``difference`` is above 0 where amounts
    repeat on several lines and below 0 where the rules for lines blank them.

    Lines are counted per employee and movement before they meet the slot
    columns, so an employee's amounts are joined once, however many lines show
    them. They are counted in the tasks that build those columns, so the wide
    rows are neither stored nor shuffled.
    """
    requests = D.selected_requests(inputs)
    payslips = L.select_payslips(inputs.cabliq, requests)
    tasks = SL.employee_tasks(payslips)
    slots = D.employee_slots(inputs, requests, payslips, code_slots=(11, 26), tasks=tasks)
    employee = [TASK, "bpronro", "empleado"]
    lines = (
        tasks.deal(D.declared_lines(inputs).withColumnRenamed("ternro", "empleado"))
        .groupBy(*employee, "CodmovPer").agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*employee).agg(F.collect_list(F.struct("CodmovPer", "n")).alias("_lines"))
    )
    rows = (
        D.withhold(slots, D.unreadable_fund_codes(inputs, requests, payslips))
        .join(lines, employee, "left")
        .select("*", F.posexplode_outer("_lines").alias("_place", "_line"))
        .withColumn("orden", F.col("_line.CodmovPer"))
    )
    once = F.coalesce(F.col("_place"), F.lit(0)) == 0
    missing = F.col("_line").isNull()
    sums = [F.count("_line").alias("_declared")]
    columns = LY.amount_columns()
    for name, value in columns.items():
        held = C.zero_if_null(LY.A(LY.AMOUNT_COLUMN_SLOTS[name]))
        sums += [
            F.sum(F.when(once, held)).cast(S.MONEY_SUM).alias(f"{name}_payroll"),
            F.sum(F.when(missing, held)).cast(S.MONEY_SUM).alias(f"{name}_undeclared"),
            F.sum(value * F.col("_line.n")).cast(S.MONEY_SUM).alias(f"{name}_declared"),
        ]
    totals = rows.groupBy("bpronro").agg(*sums).where(F.col("_declared") > 0)
    parts = ("payroll", "undeclared", "declared")
    per_column = F.array(*[
        F.struct(
            F.lit(name).alias("column_name"),
            *[F.coalesce(F.col(f"{name}_{p}"), F.lit(0).cast(S.MONEY_SUM)).alias(p) for p in parts],
        )
        for name in columns
    ])
    return totals.select("bpronro", F.explode(per_column).alias("c")).select("bpronro", "c.*").withColumn(
        "difference",
        (F.col("declared") - (F.col("payroll") - F.col("undeclared"))).cast(S.MONEY_SUM),
    )


# Rectifications


def earlier_declarations(requests: DataFrame) -> DataFrame:
    """Per request: ``previous``, the next lower batch id with the same set of runs.

    Requests without runs, or the first of their runs, have none and are left
    out. Bounded by the request catalogue.
    """
    runs = L.requested_runs(requests).groupBy("bpronro").agg(
        F.array_sort(F.collect_set("pronro")).alias("runs")
    )
    return (
        runs.withColumn("previous", F.lag("bpronro").over(Window.partitionBy("runs").orderBy("bpronro")))
        .where(F.col("previous").isNotNull())
        .select("bpronro", "previous")
    )


def rectification_changes(inputs: Inputs, filing_days: int = FILING_DAYS) -> DataFrame:
    """Lines and amounts of re-declared batches that differ from the earlier declaration.

    The earlier declaration is rebuilt as it was first filed: from the payslips
    calculated until ``filing_days`` after its period. One row per line and
    ``item`` that differs; a line is all rows of a side with the same person,
    movement and dates. ``item`` is ``lines`` (how many rows the line has) or a
    money column. A side without the line counts as 0.

    Both sides are built in one pass, as batches of their own: each pair's later
    side has an even key and its earlier side an odd one. So the fact tables are
    read once, and both sides of a line meet in one aggregation.
    """
    spark = inputs.cabliq.sparkSession
    ensure_checkpoint_dir(spark)
    requests = D.sound_requests(inputs)
    pairs = earlier_declarations(requests).checkpoint()
    later = requests.join(pairs.select("bpronro"), "bpronro").select(
        (F.col("bpronro") * 2).alias("_side"), F.lit(None).cast(S.TS).alias("_until"), "*"
    )
    before = requests.join(pairs.toDF("_later", "bpronro"), "bpronro").select(
        (F.col("_later") * 2 + 1).alias("_side"), declared_until(requests, filing_days).alias("_until"),
        *requests.columns,
    )
    # Two rows per pair of requests.
    sides = later.unionByName(before).drop("bpronro").withColumnRenamed("_side", "bpronro").checkpoint()
    runs = L.requested_runs(sides).join(sides.select("bpronro", "_until"), "bpronro")
    payslips = inputs.cabliq.join(F.broadcast(runs), "pronro").where(
        F.col("_until").isNull() | (F.col("cliqfec") <= F.col("_until"))
    ).select("bpronro", "cliqnro", "pronro", "empleado")

    tasks = SL.employee_tasks(payslips)
    slots = D.employee_slots(inputs, sides, payslips, code_slots=(11, 26), tasks=tasks)
    failed = D.unreadable_fund_codes(inputs, sides, payslips).unionByName(
        D.undeclarable_ids(payslips, inputs.proceso, inputs.tercero, inputs.ter_doc)
    )
    employee = [TASK, "bpronro", "empleado"]
    lines = (
        tasks.deal(D.withhold(D.identified_lines(inputs, payslips), failed))
        .groupBy(*employee, "orden", "fechadesde", "fechahasta")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(slots, employee, "left")
    )
    items = {"lines": F.col("lines"), "CodAFP": LY.pension_fund_code_value()} | LY.amount_columns()
    line = ("pair", "ternro", "CodmovPer", "fechadesde", "fechahasta")
    values = lines.select(
        F.floor(F.col("bpronro") / 2).cast("bigint").alias("pair"),
        (F.col("bpronro") % 2 == 1).alias("_earlier"),
        F.col("empleado").alias("ternro"), F.col("orden").alias("CodmovPer"),
        "fechadesde", "fechahasta", *[v.cast(S.MONEY).alias(n) for n, v in items.items()],
    )
    zero = F.lit(0).cast(S.MONEY)
    both = values.groupBy(*line).agg(*[
        F.struct(
            F.lit(n).alias("item"),
            F.coalesce(F.max(F.when(F.col("_earlier"), F.col(n))), zero).alias("before"),
            F.coalesce(F.max(F.when(~F.col("_earlier"), F.col(n))), zero).alias("after"),
        ).alias(n)
        for n in items
    ])
    changed = F.filter(F.array(*items), lambda i: i["before"] != i["after"])
    return (
        both.select(*line, F.explode(changed).alias("i"))
        .join(F.broadcast(pairs.withColumnRenamed("bpronro", "pair")), "pair")
        .select(
            F.col("pair").alias("bpronro"), "previous", "ternro", "CodmovPer", "fechadesde", "fechahasta",
            "i.item", "i.before", "i.after",
        )
    )
