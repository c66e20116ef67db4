"""Reading the payroll tables under their fixed schema."""

from __future__ import annotations

import os
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planilla import schemas as S


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` from ``df``, cast to their types.

    Extra columns are dropped, so a scan reads only what the schema names.
    """
    schema = S.SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Scan one table stored as ``<path>/<table>.parquet`` (a file or folder)."""
    return conform(spark.read.parquet(os.path.join(path, f"{table}.parquet")), table)


@dataclass(frozen=True)
class Inputs:
    """The twelve payroll tables a declaration reads, as DataFrames.

    Any DataFrame with the declared columns may be passed in, so the same jobs
    run over parquet scans, catalogue tables or frames built in tests.
    """

    batch_proceso: DataFrame
    proceso: DataFrame
    confrep: DataFrame
    estr_cod: DataFrame
    tercero: DataFrame
    ter_doc: DataFrame
    fases: DataFrame
    emp_lic: DataFrame
    his_estructura: DataFrame
    cabliq: DataFrame
    detliq: DataFrame
    acu_liq: DataFrame

    def replace(self, **frames: DataFrame) -> "Inputs":
        """A copy with some tables swapped."""
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(frames)
        return Inputs(**current)

    def conformed(self) -> "Inputs":
        """A copy with every table cast to its declared schema."""
        return Inputs(**{f.name: conform(getattr(self, f.name), f.name) for f in fields(self)})


def read_inputs(spark: SparkSession, path: str) -> Inputs:
    """Scan all twelve payroll tables found under ``path``."""
    return Inputs(**{t: read_table(spark, path, t) for t in S.PAYROLL_TABLES})


def missing_required(table: str) -> Column:
    """True for rows of ``table`` lacking any of their identifying columns."""
    cond = F.lit(False)
    for c in S.REQUIRED[table]:
        cond = cond | F.col(c).isNull()
    return cond


def load_payroll_inputs(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> tuple[Inputs, DataFrame]:
    """Read the twelve tables, set aside rows lacking identifying columns.

    Returns the clean tables and one row per table with ``rows_read`` (all
    rows, repeats included) and ``rows_rejected``. When ``quarantine_path``
    is given, rejected rows are written unchanged to
    ``<quarantine_path>/<table>``.
    """
    clean: dict[str, DataFrame] = {}
    counts: list[DataFrame] = []
    for table in S.PAYROLL_TABLES:
        df = read_table(spark, path, table)
        bad = missing_required(table)
        clean[table] = df.where(~bad)
        if quarantine_path is not None:
            # A fresh folder is expected; existing output is never replaced.
            df.where(bad).write.mode("errorifexists").parquet(
                os.path.join(quarantine_path, table)
            )
        counts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows_read"),
                F.count(F.when(bad, 1)).alias("rows_rejected"),
            ).select(F.lit(table).alias("table_name"), "rows_read", "rows_rejected")
        )
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return Inputs(**clean), report


# Reference SQL (DuckDB): rows read and rows lacking identifying columns, per table.
LOAD_PAYROLL_INPUTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, count(*) AS rows_read, "
    f"count(*) FILTER (WHERE {' OR '.join(c + ' IS NULL' for c in cols)}) AS rows_rejected "
    f"FROM {table}"
    for table, cols in S.REQUIRED.items()
)
