"""Movement lines: selected payslips, hires and leaves.

A declaration has one line per selected payslip (normal, or a hire when the
employee started inside the run's period) plus one line per leave touching
the period. All joins here carry the employee id as an equality key, so the
interval conditions run as residual filters of hash or sort-merge joins and
never as nested loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.operators.requests import REQUESTS_SQL_CTE, valid_requests

_TOKEN = r"^-?[0-9]+$"


def requested_runs(requests: DataFrame) -> DataFrame:
    """One row per valid batch and distinct run id named in its run list."""
    return named_runs(valid_requests(requests), "bpronro").distinct()


def named_runs(requests: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each request with every distinct run id that its run list names.

    Only tokens that are the plain decimal text of an integer can name a run:
    ``'1'`` names run 1, while ``'01'`` or ``' 1'`` name nothing.
    """
    tok = F.col("token")
    as_id = F.when(tok.rlike(_TOKEN), tok.try_cast("bigint"))
    return (
        requests.select(*columns, F.explode(F.array_distinct("procesos")).alias("token"))
        .select(*columns, as_id.alias("pronro"), tok)
        .where(F.col("pronro").isNotNull() & (F.col("pronro").cast("string") == tok))
        .select(*columns, "pronro")
    )


def select_payslips(cabliq: DataFrame, requests: DataFrame) -> DataFrame:
    """Each valid batch's payslips: those whose run id is listed in its request.

    The run list is exploded into (batch, run) pairs (bounded by the request
    catalogue), so the payslip table is matched by an equi-join on ``pronro``
    that the planner can broadcast and that benefits from partition pruning
    when ``cabliq`` is partitioned by run.
    """
    # (batch, run) pairs are bounded by the request catalogue.
    runs = F.broadcast(requested_runs(requests))
    return cabliq.select("cliqnro", "pronro", "empleado").join(runs, "pronro").select(
        "bpronro", "cliqnro", "pronro", "empleado"
    )


def _with_period(payslips: DataFrame, proceso: DataFrame) -> DataFrame:
    # The run table is a catalogue: one row per run, not per payslip.
    periods = F.broadcast(proceso.select("pronro", "profecini", "profecfin"))
    return payslips.join(periods, "pronro", "left")


def mark_hires(payslips: DataFrame, proceso: DataFrame, fases: DataFrame) -> DataFrame:
    """Mark payslips whose employee has a spell starting inside the run period.

    ``orden`` is 1 and ``fechadesde`` the earliest such hire date, both period
    ends included to the microsecond; otherwise ``orden`` is 0 and
    ``fechadesde`` NULL. No rows are added or removed.

    Payslips without an employee cannot match a spell; they bypass the join so
    that a large share of them never lands in a single task.
    """
    spells = fases.select("empleado", "altfec").where(F.col("empleado").isNotNull())
    p = _with_period(payslips.where(F.col("empleado").isNotNull()), proceso)
    joined = p.join(
        spells,
        (p["empleado"] == spells["empleado"])
        & spells["altfec"].between(p["profecini"], p["profecfin"]),
        "left",
    )
    first_hire = (
        joined.groupBy(p["empleado"], p["bpronro"], p["cliqnro"], p["pronro"])
        .agg(F.min(spells["altfec"]).alias("fechadesde"))
    )
    unknown = payslips.where(F.col("empleado").isNull()).select(
        "empleado", "bpronro", "cliqnro", "pronro", F.lit(None).cast(S.TS).alias("fechadesde")
    )
    return first_hire.unionByName(unknown).select(
        "bpronro", "cliqnro", "pronro", "empleado",
        F.when(F.col("fechadesde").isNotNull(), F.lit(S.HIRE))
        .otherwise(F.lit(S.NORMAL)).cast("int").alias("orden"),
        "fechadesde",
    )


def leave_segments(
    payslips: DataFrame, proceso: DataFrame, emp_lic: DataFrame, full_overlap: bool = False
) -> DataFrame:
    """One leave line per payslip and leave touching its run period, clipped.

    A leave qualifies when its start or its end lies inside the period (ends
    included). With ``full_overlap`` it also qualifies when it starts by the
    period end and ends at or after the period start, or never ends. The line
    runs from the later of the two starts to the earlier of the two ends, an
    open leave ending with the period.
    """
    leaves = emp_lic.select("emp_licnro", "empleado", "elfechadesde", "elfechahasta").where(
        F.col("empleado").isNotNull()
    )
    p = _with_period(payslips, proceso)
    ini, fin = p["profecini"], p["profecfin"]
    start, end = leaves["elfechadesde"], leaves["elfechahasta"]
    touches = start.between(ini, fin) | end.between(ini, fin)
    if full_overlap:
        touches = touches | ((start <= fin) & (end.isNull() | (end >= ini)))
    joined = p.join(leaves, (p["empleado"] == leaves["empleado"]) & touches, "inner")
    return joined.select(
        p["bpronro"], p["cliqnro"], leaves["emp_licnro"], p["pronro"], p["empleado"],
        F.lit(S.LEAVE).cast("int").alias("orden"),
        F.greatest(start, ini).alias("fechadesde"),
        F.least(end, fin).alias("fechahasta"),
    )


LINE_COLUMNS = ("bpronro", "cliqnro", "pronro", "empleado", "orden", "fechadesde", "fechahasta")


def append_leave_lines(marked: DataFrame, leaves: DataFrame) -> DataFrame:
    """Stack payslip lines (normal or hire) with leave lines, duplicates kept."""
    first = marked.select(
        *LINE_COLUMNS[:-1], F.lit(None).cast(S.TS).alias("fechahasta")
    )
    return first.unionByName(leaves.select(*LINE_COLUMNS))


def classify_lines(lines: DataFrame, hire_is_primary: bool = False) -> DataFrame:
    """Add the line type (0 primary, 1 secondary) and the movement code."""
    primary = [S.NORMAL, S.HIRE] if hire_is_primary else [S.NORMAL]
    return lines.select(
        *lines.columns,
        F.when(F.col("orden").isin(primary), F.lit(0)).otherwise(F.lit(1)).cast("int")
        .alias("TipoDeLinea"),
        F.col("orden").cast("int").alias("CodmovPer"),
    )


def movement_lines(
    payslips: DataFrame,
    proceso: DataFrame,
    fases: DataFrame,
    emp_lic: DataFrame,
    full_overlap: bool = False,
) -> DataFrame:
    """Payslip lines with hires marked, followed by their leave lines."""
    return append_leave_lines(
        mark_hires(payslips, proceso, fases),
        leave_segments(payslips, proceso, emp_lic, full_overlap),
    )


# Reference SQL (DuckDB): payslips whose run id, as text, is one of the tokens.
SELECT_PAYSLIPS_SQL = REQUESTS_SQL_CTE + """
SELECT bpronro, cliqnro, pronro, empleado FROM pay
"""

# Reference SQL (DuckDB): the earliest spell start inside the run period.
MARK_HIRES_SQL = REQUESTS_SQL_CTE + """
SELECT p.bpronro, p.cliqnro, p.pronro, p.empleado,
    CAST(CASE WHEN min(f.altfec) IS NULL THEN 0 ELSE 1 END AS INTEGER) AS orden,
    min(f.altfec) AS fechadesde
FROM pay p
LEFT JOIN proceso pr ON pr.pronro = p.pronro
LEFT JOIN fases f ON f.empleado = p.empleado
    AND f.altfec BETWEEN pr.profecini AND pr.profecfin
GROUP BY p.bpronro, p.cliqnro, p.pronro, p.empleado
"""
