"""Declaration requests: decoding, layout choice, period labels and rules.

A request is the text ``title@run,run,...@company@from@to@type`` stored in
``batch_proceso.bprcparam2``. The request table is a catalogue (one request per
month and company), so these operators stay small however large the payroll
grows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.functions import columns as C


def decode_requests(batch_proceso: DataFrame) -> DataFrame:
    """Decode every request into typed fields and flag malformed ones.

    Exactly six ``@``-separated fields are required. The run list keeps its
    tokens verbatim (an empty list is an empty array); company and payroll type
    are integers of their trimmed field, blank being 0; dates are ``d/M/yyyy``
    at midnight. ``error`` is NULL when everything decodes and names the first
    problem otherwise. A NULL request gives NULL in every other column.
    """
    text = F.col("bprcparam2")
    parts = F.split(text, "@", -1)
    n = F.size(parts)

    def field(i: int):
        return F.get(parts, i)

    runs_text = field(1)
    procesos = F.when(runs_text == "", F.array().cast("array<string>")).otherwise(
        F.split(runs_text, ",", -1)
    )
    empresa = C.int_or_blank_zero(field(2))
    desde = C.day_first_date(field(3))
    hasta = C.day_first_date(field(4))
    tipo = C.int_or_blank_zero(field(5))
    error = (
        F.when(text.isNull(), F.lit(None).cast("string"))
        .when(n != 6, F.format_string("expected 6 fields, found %d", n))
        .when(empresa.isNull(), F.lit("company is not an integer"))
        .when(desde.isNull(), F.lit("from date is not a valid d/M/yyyy date"))
        .when(hasta.isNull(), F.lit("to date is not a valid d/M/yyyy date"))
        .when(tipo.isNull(), F.lit("payroll type is not an integer"))
    )
    ok_shape = text.isNotNull() & (n == 6)
    decoded = batch_proceso.select(
        F.col("bpronro"),
        F.when(text.isNotNull(), field(0)).alias("titulo"),
        F.when(ok_shape, procesos).alias("procesos"),
        F.when(ok_shape, empresa).alias("empresa"),
        F.when(ok_shape, desde).alias("fecha_desde"),
        F.when(ok_shape, hasta).alias("fecha_hasta"),
        F.when(ok_shape, tipo).alias("tipo_nomina"),
        error.alias("error"),
    )
    return route_layout_column(decoded).select(
        "bpronro", "titulo", "procesos", "empresa", "fecha_desde", "fecha_hasta",
        "tipo_nomina", "repnro", "error",
    )


def route_layout_column(requests: DataFrame) -> DataFrame:
    """Add ``repnro``, the layout number chosen by the payroll type."""
    tipo = F.col("tipo_nomina")
    expr = F.lit(S.DEFAULT_LAYOUT)
    for t, rep in sorted(S.LAYOUT_BY_PAYROLL_TYPE.items(), reverse=True):
        expr = F.when(tipo == t, F.lit(rep)).otherwise(expr)
    return requests.withColumn("repnro", F.when(tipo.isNotNull(), expr).cast("int"))


def valid_requests(requests: DataFrame) -> DataFrame:
    """Requests that decoded without error (a NULL request is not valid)."""
    return requests.where(F.col("titulo").isNotNull() & F.col("error").isNull())


def route_layout(requests: DataFrame) -> DataFrame:
    """Each valid batch's payroll type and the layout number it selects."""
    return valid_requests(requests).select("bpronro", "tipo_nomina", "repnro")


def period_labels(requests: DataFrame, pad: bool = False) -> DataFrame:
    """Each valid batch's period labels: month without padding, then year."""
    return valid_requests(requests).select(
        "bpronro",
        C.month_year_label(F.col("fecha_desde"), pad).alias("Periodo_desde"),
        C.month_year_label(F.col("fecha_hasta"), pad).alias("Periodo_hasta"),
    )


def layout_rules(
    confrep: DataFrame, requests: DataFrame, kinds: Iterable[str] = S.ALL_KINDS
) -> DataFrame:
    """Each valid batch's layout rules of the given kinds.

    Kinds compare after trimming trailing blanks and upper-casing and are
    returned in that normal form. Repeated rules stay repeated. Both inputs are
    catalogues, so the result is bounded by requests x rules.
    """
    kinds = [k.upper() for k in kinds]
    rules = confrep.select(
        "repnro", "confnrocol", C.normal_kind(F.col("conftipo")).alias("conftipo"),
        "confval", "confval2",
    ).where(F.col("conftipo").isin(kinds))
    batches = valid_requests(requests).select("bpronro", "repnro")
    return batches.join(F.broadcast(rules), "repnro").select(
        "bpronro", "repnro", "confnrocol", "conftipo", "confval", "confval2"
    )


def lookup_doc_type(ter_doc: DataFrame, abbr: str = "FUN") -> DataFrame:
    """Distinct document type ids whose abbreviation matches ``abbr``, any case."""
    return (
        ter_doc.where(F.upper(F.col("tidsigla")) == abbr.upper())
        .select("tidnro")
        .distinct()
    )


# Reference SQL (DuckDB, tables registered as views under their names): the
# valid requests with their run list, dates and layout, then the (batch, run
# token) pairs. Shared by the reference SQL of the operators built on it.
REQUESTS_SQL_CTE = """
WITH fields AS (
    SELECT bpronro, bprcparam2 AS txt, string_split(bprcparam2, '@') AS f
    FROM batch_proceso
),
typed AS (
    SELECT bpronro, txt, f,
        CASE WHEN trim(f[3]) = '' THEN 0
             WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN try_cast(trim(f[3]) AS INTEGER)
        END AS empresa,
        CASE WHEN regexp_full_match(f[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(f[4], '%d/%m/%Y') END AS fecha_desde,
        CASE WHEN regexp_full_match(f[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(f[5], '%d/%m/%Y') END AS fecha_hasta,
        CASE WHEN trim(f[6]) = '' THEN 0
             WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN try_cast(trim(f[6]) AS INTEGER)
        END AS tipo_nomina
    FROM fields
    WHERE txt IS NOT NULL AND len(f) = 6
),
valid AS (
    SELECT bpronro, f[1] AS titulo, f[2] AS run_list, empresa, fecha_desde, fecha_hasta,
        tipo_nomina,
        CASE tipo_nomina WHEN 2 THEN 256 WHEN 3 THEN 257 ELSE 186 END AS repnro
    FROM typed
    WHERE empresa IS NOT NULL AND fecha_desde IS NOT NULL AND fecha_hasta IS NOT NULL
      AND tipo_nomina IS NOT NULL
),
tokens AS (
    SELECT DISTINCT v.bpronro, t.tok
    FROM valid v, unnest(string_split(v.run_list, ',')) AS t(tok)
),
pay AS (
    SELECT t.bpronro, c.cliqnro, c.pronro, c.empleado
    FROM cabliq c JOIN tokens t ON CAST(c.pronro AS VARCHAR) = t.tok
),
rules AS (
    SELECT v.bpronro, r.repnro, r.confnrocol, upper(rtrim(r.conftipo)) AS kind,
        r.confval, r.confval2
    FROM valid v JOIN confrep r ON r.repnro = v.repnro
)
"""

ROUTE_LAYOUT_SQL = REQUESTS_SQL_CTE + """
SELECT bpronro, tipo_nomina, repnro FROM valid
"""

PERIOD_LABELS_SQL = REQUESTS_SQL_CTE + """
SELECT bpronro,
    CAST(month(fecha_desde) AS VARCHAR) || CAST(year(fecha_desde) AS VARCHAR) AS Periodo_desde,
    CAST(month(fecha_hasta) AS VARCHAR) || CAST(year(fecha_hasta) AS VARCHAR) AS Periodo_hasta
FROM valid
"""

LAYOUT_RULES_SQL = REQUESTS_SQL_CTE + """
SELECT bpronro, repnro, confnrocol, kind AS conftipo, confval, confval2
FROM rules WHERE kind IN ('CO', 'PCO', 'CCO', 'AC', 'TE', 'CTE')
"""

# Reference SQL (DuckDB): document types abbreviated FUN in any case.
LOOKUP_DOC_TYPE_SQL = """
SELECT DISTINCT tidnro FROM ter_doc WHERE upper(tidsigla) = 'FUN'
"""

# Reference SQL (DuckDB): every request decoded, with the first problem as its error.
DECODE_REQUESTS_SQL = """
WITH fields AS (
    SELECT bpronro, bprcparam2 AS txt, string_split(bprcparam2, '@') AS f,
        len(string_split(bprcparam2, '@')) AS n
    FROM batch_proceso
),
typed AS (
    SELECT *,
        CASE WHEN trim(f[3]) = '' THEN 0
             WHEN regexp_full_match(trim(f[3]), '[+-]?[0-9]+') THEN try_cast(trim(f[3]) AS INTEGER)
        END AS emp,
        CASE WHEN regexp_full_match(f[4], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(f[4], '%d/%m/%Y') END AS d0,
        CASE WHEN regexp_full_match(f[5], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(f[5], '%d/%m/%Y') END AS d1,
        CASE WHEN trim(f[6]) = '' THEN 0
             WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+') THEN try_cast(trim(f[6]) AS INTEGER)
        END AS tipo
    FROM fields
)
SELECT bpronro,
    CASE WHEN txt IS NOT NULL THEN f[1] END AS titulo,
    CASE WHEN n = 6 THEN CASE WHEN f[2] = '' THEN CAST([] AS VARCHAR[])
                              ELSE string_split(f[2], ',') END END AS procesos,
    CASE WHEN n = 6 THEN emp END AS empresa,
    CASE WHEN n = 6 THEN d0 END AS fecha_desde,
    CASE WHEN n = 6 THEN d1 END AS fecha_hasta,
    CASE WHEN n = 6 THEN tipo END AS tipo_nomina,
    CASE WHEN n = 6 AND tipo IS NOT NULL
         THEN CASE tipo WHEN 2 THEN 256 WHEN 3 THEN 257 ELSE 186 END END AS repnro,
    CASE WHEN txt IS NULL THEN NULL
         WHEN n <> 6 THEN 'expected 6 fields, found ' || CAST(n AS VARCHAR)
         WHEN emp IS NULL THEN 'company is not an integer'
         WHEN d0 IS NULL THEN 'from date is not a valid d/M/yyyy date'
         WHEN d1 IS NULL THEN 'to date is not a valid d/M/yyyy date'
         WHEN tipo IS NULL THEN 'payroll type is not an integer'
    END AS error
FROM typed
"""
