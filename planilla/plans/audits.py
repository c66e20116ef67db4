"""Data-quality audits around the declaration.

Each audit explains rows the declaration drops, duplicates or resolves
ambiguously, so a payroll team can fix the source data before declaring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.functions import columns as C
from planilla.operators import identity as I
from planilla.operators.requests import REQUESTS_SQL_CTE, valid_requests


def dropped_payslips_audit(
    payslips: DataFrame, proceso: DataFrame, tercero: DataFrame, ter_doc: DataFrame
) -> DataFrame:
    """Selected payslips that yield no declaration line, with the first reason.

    ``no_run`` (run missing), else ``no_person`` (employee missing or NULL),
    else ``no_national_id`` (no type-1 document).
    """
    runs = proceso.select("pronro", F.lit(True).alias("_run")).distinct()
    people = tercero.select(F.col("ternro").alias("empleado"), F.lit(True).alias("_person"))
    docs = (
        I.national_ids(ter_doc).select(F.col("ternro").alias("empleado"))
        .distinct().withColumn("_doc", F.lit(True))
    )
    with_run = payslips.join(runs, "pronro", "left")
    # Payslips without an employee match no person; they skip the person joins.
    known = with_run.where(F.col("empleado").isNotNull())
    unknown = with_run.where(F.col("empleado").isNull()).select(
        "*", F.lit(None).cast("boolean").alias("_person"), F.lit(None).cast("boolean").alias("_doc")
    )
    p = (
        known.join(people.distinct(), "empleado", "left")
        .join(docs, "empleado", "left")
        .unionByName(unknown)
    )
    reason = (
        F.when(F.col("_run").isNull(), F.lit("no_run"))
        .when(F.col("_person").isNull(), F.lit("no_person"))
        .when(F.col("_doc").isNull(), F.lit("no_national_id"))
    )
    return p.select("bpronro", "cliqnro", "empleado", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def national_id_check_digits(ter_doc: DataFrame) -> DataFrame:
    """Format and modulus-11 check of every national id: valid, invalid or malformed."""
    norm = C.normalised_national_id(F.col("nrodoc"))
    parts = F.regexp_extract(norm, r"^([0-9]{1,9})-([0-9K])$", 1)
    given = F.regexp_extract(norm, r"^([0-9]{1,9})-([0-9K])$", 2)
    well_formed = F.coalesce(norm.rlike(r"^[0-9]{1,9}-[0-9K]$"), F.lit(False))
    status = (
        F.when(~well_formed, F.lit("malformed"))
        .when(given != C.modulus11_check(parts), F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )
    return I.national_ids(ter_doc).select("ternro", "nrodoc", status.alias("status"))


def duplicate_national_ids(ter_doc: DataFrame) -> DataFrame:
    """People with several national ids, and id numbers held by several people."""
    docs = I.national_ids(ter_doc).where(F.col("nrodoc").isNotNull()).select(
        "ternro", C.normalised_national_id(F.col("nrodoc")).alias("number")
    )
    people = (
        docs.groupBy("ternro").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("person").alias("kind"), F.col("ternro").cast("string").alias("value"), "n")
    )
    numbers = (
        docs.groupBy("number").agg(F.countDistinct("ternro").alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("number").alias("kind"), F.col("number").alias("value"), "n")
    )
    return people.unionByName(numbers)


def _item_rules(confrep: DataFrame) -> DataFrame:
    return confrep.where(C.normal_kind(F.col("conftipo")).isin(*S.ITEM_KINDS))


def unmapped_pay_items(detliq: DataFrame, confrep: DataFrame) -> DataFrame:
    """Pay items no item rule of any layout can pick up, with their fact count.

    Items are counted per (item id, code) first, so the rule lookup runs on
    the small distinct item list rather than on every fact row.
    """
    items = detliq.groupBy("concnro", "conccod").agg(F.count(F.lit(1)).alias("fact_rows"))
    items = items.withColumn("code", C.item_code_value(F.col("conccod")))
    codes = _item_rules(confrep).select(F.col("confval").alias("code")).distinct()
    return items.join(codes, "code", "left_anti").select(
        "concnro", "conccod", F.col("code").isNotNull().alias("numeric"), "fact_rows"
    )


def layout_rule_coverage(confrep: DataFrame, detliq: DataFrame, acu_liq: DataFrame) -> DataFrame:
    """For each amount rule, how many fact rows it matches across all payslips.

    Facts are first counted per code (items) and per accumulator number, so
    the result needs one aggregation per fact table and no per-row join.
    """
    kind = C.normal_kind(F.col("conftipo"))
    rules = (
        confrep.select("repnro", "confnrocol", kind.alias("kind"), "confval")
        .where(F.col("kind").isin(*S.ITEM_KINDS, "AC"))
        .groupBy("repnro", "confnrocol", "kind", "confval")
        .agg(F.count(F.lit(1)).alias("rules"))
    )
    item_counts = (
        detliq.select(C.item_code_value(F.col("conccod")).alias("confval"))
        .where(F.col("confval").isNotNull())
        .groupBy("confval").agg(F.count(F.lit(1)).alias("item_facts"))
    )
    acc_counts = (
        acu_liq.groupBy(F.col("acunro").alias("confval"))
        .agg(F.count(F.lit(1)).alias("acc_facts"))
    )
    joined = rules.join(item_counts, "confval", "left").join(acc_counts, "confval", "left")
    facts = F.when(F.col("kind") == "AC", F.col("acc_facts")).otherwise(F.col("item_facts"))
    return joined.select(
        "repnro", "confnrocol", "kind", "confval", "rules",
        F.coalesce(facts, F.lit(0)).cast("bigint").alias("facts"),
    )


def overlapping_structure_history(his_estructura: DataFrame) -> DataFrame:
    """People whose history has overlapping rows of one structure type.

    Rows are sorted by start within (person, type); a row overlaps an earlier
    one when it starts by the latest end seen so far, and the row holding that
    end is then overlapped too. This is a window scan, not a pairwise join.
    """
    far = F.lit("9999-12-31 00:00:00").cast(S.TS)
    h = his_estructura.select(
        "ternro", "tenro", "htetdesde", F.coalesce(F.col("htethasta"), far).alias("hasta"),
        F.monotonically_increasing_id().alias("_id"),
    )
    w = Window.partitionBy("ternro", "tenro").orderBy("htetdesde", F.col("hasta").desc(), "_id")
    prior = w.rowsBetween(Window.unboundedPreceding, -1)
    # Rows ending before they start cover no instant.
    ordered = h.where(F.col("hasta") >= F.col("htetdesde")).select(
        "*",
        F.max("hasta").over(prior).alias("_prior_end"),
        F.lead("htetdesde").over(w).alias("_next_start"),
    )
    overlaps = (F.col("_prior_end") >= F.col("htetdesde")) | (
        F.col("_next_start") <= F.col("hasta")
    )
    return (
        ordered.where(overlaps)
        .groupBy("ternro", "tenro")
        .agg(F.count(F.lit(1)).alias("overlapping_rows"))
    )


def spanning_leaves_missed(
    payslips: DataFrame, proceso: DataFrame, emp_lic: DataFrame
) -> DataFrame:
    """Payslip-leave pairs where the leave covers the whole run period yet gets no line."""
    p = payslips.join(proceso.select("pronro", "profecini", "profecfin"), "pronro")
    leaves = emp_lic.select("emp_licnro", "empleado", "elfechadesde", "elfechahasta")
    cond = (
        (p["empleado"] == leaves["empleado"])
        & (leaves["elfechadesde"] < p["profecini"])
        & (leaves["elfechahasta"].isNull() | (leaves["elfechahasta"] > p["profecfin"]))
    )
    return p.join(leaves, cond).select(p["bpronro"], p["cliqnro"], leaves["emp_licnro"])


def multi_payslip_employees(payslips: DataFrame) -> DataFrame:
    """Batch employees with several selected payslips (their amounts pool)."""
    return (
        payslips.groupBy("bpronro", "empleado")
        .agg(F.count(F.lit(1)).alias("payslips"), F.countDistinct("pronro").alias("runs"))
        .where(F.col("payslips") > 1)
    )


def request_run_overlap(requests: DataFrame) -> DataFrame:
    """Run ids requested by two or more valid batches."""
    tok = F.col("token")
    runs = (
        valid_requests(requests)
        .select("bpronro", F.explode("procesos").alias("token"))
        .where(tok.rlike(r"^-?[0-9]+$"))
        .select("bpronro", tok.try_cast("bigint").alias("pronro"), tok)
        .where(F.col("pronro").isNotNull() & (F.col("pronro").cast("string") == tok))
    )
    return (
        runs.groupBy("pronro")
        .agg(
            F.countDistinct("bpronro").alias("batches"),
            F.array_sort(F.collect_set("bpronro")).alias("batch_ids"),
        )
        .where(F.col("batches") >= 2)
    )


def company_mismatch(payslips: DataFrame, requests: DataFrame, proceso: DataFrame) -> DataFrame:
    """Runs selected by a batch whose company differs from the request's company."""
    runs = payslips.select("bpronro", "pronro").distinct()
    return (
        runs.join(proceso.select("pronro", "empnro"), "pronro")
        .join(valid_requests(requests).select("bpronro", "empresa"), "bpronro")
        .where(F.col("empnro").isNull() | (F.col("empnro") != F.col("empresa")))
        .select("bpronro", "pronro", "empresa", "empnro")
    )


def duplicate_fact_rows(detliq: DataFrame, acu_liq: DataFrame) -> DataFrame:
    """Fact rows loaded more than once, identical in every column (NULLs equal)."""
    items = detliq.select(
        F.lit("detliq").alias("source"), "cliqnro", F.col("concnro").alias("item"),
        F.col("conccod").alias("code"), F.col("dlimonto").alias("amount"),
        F.col("dlicant").alias("quantity"),
    )
    totals = acu_liq.select(
        F.lit("acu_liq").alias("source"), "cliqnro", F.col("acunro").alias("item"),
        F.lit(None).cast("string").alias("code"), F.col("almonto").alias("amount"),
        F.lit(None).cast(S.MONEY).alias("quantity"),
    )
    cols = ["source", "cliqnro", "item", "code", "amount", "quantity"]
    return (
        items.unionByName(totals)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def ambiguous_structure_codes(code_rows: DataFrame) -> DataFrame:
    """Batch-employee code slots where several codes compete, and the winner."""
    return (
        code_rows.groupBy("bpronro", "empleado", "confnrocol")
        .agg(F.countDistinct("valor").alias("candidates"), F.max("valor").alias("chosen"))
        .where(F.col("candidates") > 1)
    )


__all__ = [
    "ambiguous_structure_codes",
    "company_mismatch",
    "dropped_payslips_audit",
    "duplicate_fact_rows",
    "duplicate_national_ids",
    "layout_rule_coverage",
    "multi_payslip_employees",
    "national_id_check_digits",
    "overlapping_structure_history",
    "request_run_overlap",
    "spanning_leaves_missed",
    "unmapped_pay_items",
]


# Reference SQL (DuckDB): selected payslips without a declaration line, first reason.
DROPPED_PAYSLIPS_AUDIT_SQL = REQUESTS_SQL_CTE + """
SELECT p.bpronro, p.cliqnro, p.empleado,
    CASE WHEN NOT EXISTS (SELECT 1 FROM proceso pr WHERE pr.pronro = p.pronro) THEN 'no_run'
         WHEN NOT EXISTS (SELECT 1 FROM tercero t WHERE t.ternro = p.empleado) THEN 'no_person'
         ELSE 'no_national_id' END AS reason
FROM pay p
WHERE NOT EXISTS (SELECT 1 FROM proceso pr WHERE pr.pronro = p.pronro)
   OR NOT EXISTS (SELECT 1 FROM tercero t WHERE t.ternro = p.empleado)
   OR NOT EXISTS (SELECT 1 FROM ter_doc d WHERE d.ternro = p.empleado AND d.tidnro = 1)
"""

# Reference SQL (DuckDB): fact rows occurring more than once, NULLs equal.
DUPLICATE_FACT_ROWS_SQL = """
SELECT 'detliq' AS source, cliqnro, concnro AS item, conccod AS code, dlimonto AS amount,
    dlicant AS quantity, count(*) AS copies
FROM detliq GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT 'acu_liq', cliqnro, acunro, CAST(NULL AS VARCHAR), almonto, CAST(NULL AS DECIMAL(19, 4)),
    count(*)
FROM acu_liq GROUP BY ALL HAVING count(*) > 1
"""

# Reference SQL (DuckDB): batch employees with more than one selected payslip.
MULTI_PAYSLIP_EMPLOYEES_SQL = REQUESTS_SQL_CTE + """
SELECT bpronro, empleado, count(*) AS payslips, count(DISTINCT pronro) AS runs
FROM pay GROUP BY bpronro, empleado HAVING count(*) > 1
"""

# Reference SQL (DuckDB): run ids named by two or more valid batches.
REQUEST_RUN_OVERLAP_SQL = REQUESTS_SQL_CTE + """
, named AS (
    SELECT DISTINCT bpronro, CAST(tok AS BIGINT) AS pronro FROM tokens
    WHERE regexp_full_match(tok, '-?[0-9]+')
      AND CAST(try_cast(tok AS BIGINT) AS VARCHAR) = tok
)
SELECT pronro, count(*) AS batches, list(bpronro ORDER BY bpronro) AS batch_ids
FROM named GROUP BY pronro HAVING count(*) >= 2
"""

# Reference SQL (DuckDB): selected runs whose company differs from the request's.
COMPANY_MISMATCH_SQL = REQUESTS_SQL_CTE + """
SELECT DISTINCT p.bpronro, p.pronro, v.empresa, pr.empnro
FROM pay p JOIN proceso pr ON pr.pronro = p.pronro JOIN valid v ON v.bpronro = p.bpronro
WHERE pr.empnro IS NULL OR pr.empnro <> v.empresa
"""

# Reference SQL (DuckDB): leaves covering the whole run period from outside.
SPANNING_LEAVES_MISSED_SQL = REQUESTS_SQL_CTE + """
SELECT p.bpronro, p.cliqnro, l.emp_licnro
FROM pay p
JOIN proceso pr ON pr.pronro = p.pronro
JOIN emp_lic l ON l.empleado = p.empleado
WHERE l.elfechadesde < pr.profecini AND (l.elfechahasta IS NULL OR l.elfechahasta > pr.profecfin)
"""

# Reference SQL (DuckDB): pay items no item rule of any layout reads.
UNMAPPED_PAY_ITEMS_SQL = """
WITH items AS (
    SELECT concnro, conccod, count(*) AS fact_rows,
        CASE WHEN trim(conccod) = '' THEN 0
             WHEN regexp_full_match(trim(conccod), '[+-]?[0-9]+')
                 THEN try_cast(trim(conccod) AS INTEGER) END AS code
    FROM detliq GROUP BY concnro, conccod
)
SELECT concnro, conccod, code IS NOT NULL AS numeric, fact_rows
FROM items i
WHERE NOT EXISTS (
    SELECT 1 FROM confrep r
    WHERE upper(rtrim(r.conftipo)) IN ('CO', 'PCO', 'CCO') AND r.confval = i.code
)
"""

# Reference SQL (DuckDB): fact rows each amount rule matches.
LAYOUT_RULE_COVERAGE_SQL = """
WITH rules AS (
    SELECT repnro, confnrocol, upper(rtrim(conftipo)) AS kind, confval, count(*) AS rules
    FROM confrep WHERE upper(rtrim(conftipo)) IN ('CO', 'PCO', 'CCO', 'AC')
    GROUP BY ALL
)
SELECT r.repnro, r.confnrocol, r.kind, r.confval, r.rules,
    CASE WHEN r.kind = 'AC' THEN
        (SELECT count(*) FROM acu_liq a WHERE a.acunro = r.confval)
    ELSE
        (SELECT count(*) FROM detliq d WHERE r.confval = CASE
            WHEN trim(d.conccod) = '' THEN 0
            WHEN regexp_full_match(trim(d.conccod), '[+-]?[0-9]+')
                THEN try_cast(trim(d.conccod) AS INTEGER) END)
    END AS facts
FROM rules r
"""

# Reference SQL (DuckDB): people with several national ids, numbers held by several people.
DUPLICATE_NATIONAL_IDS_SQL = """
WITH docs AS (
    SELECT ternro, replace(upper(trim(nrodoc)), '.', '') AS number
    FROM ter_doc WHERE tidnro = 1 AND nrodoc IS NOT NULL
)
SELECT 'person' AS kind, CAST(ternro AS VARCHAR) AS value, count(*) AS n
FROM docs GROUP BY ternro HAVING count(*) > 1
UNION ALL
SELECT 'number', number, count(DISTINCT ternro)
FROM docs GROUP BY number HAVING count(DISTINCT ternro) > 1
"""

# Reference SQL (DuckDB): national ids checked by modulus 11 with list arithmetic.
NATIONAL_ID_CHECK_DIGITS_SQL = """
WITH n AS (
    SELECT ternro, nrodoc, replace(upper(trim(nrodoc)), '.', '') AS norm FROM ter_doc
    WHERE tidnro = 1
),
parts AS (
    SELECT *, coalesce(regexp_full_match(norm, '[0-9]{1,9}-[0-9K]'), false) AS ok,
        regexp_extract(norm, '^([0-9]{1,9})-([0-9K])$', 1) AS digits,
        regexp_extract(norm, '^([0-9]{1,9})-([0-9K])$', 2) AS given
    FROM n
),
checked AS (
    SELECT *, 11 - list_sum(list_transform(range(length(digits)),
        lambda i: CAST(substr(digits, length(digits) - i, 1) AS INTEGER) * (2 + i % 6))) % 11 AS r
    FROM parts WHERE ok
)
SELECT ternro, nrodoc, 'malformed' AS status FROM parts WHERE NOT ok
UNION ALL
SELECT ternro, nrodoc,
    CASE WHEN given = CASE r WHEN 11 THEN '0' WHEN 10 THEN 'K' ELSE CAST(r AS VARCHAR) END
         THEN 'valid' ELSE 'invalid' END
FROM checked
"""

# Reference SQL (DuckDB): history rows sharing an instant with another row (self-join).
OVERLAPPING_STRUCTURE_HISTORY_SQL = """
WITH h AS (
    SELECT ternro, tenro, htetdesde AS s, coalesce(htethasta, TIMESTAMP '9999-12-31') AS e,
        row_number() OVER () AS id
    FROM his_estructura
)
SELECT a.ternro, a.tenro, count(DISTINCT a.id) AS overlapping_rows
FROM h a JOIN h b ON a.ternro = b.ternro AND a.tenro = b.tenro AND a.id <> b.id
    AND a.e >= a.s AND b.e >= b.s AND a.s <= b.e AND b.s <= a.e
GROUP BY a.ternro, a.tenro
"""
