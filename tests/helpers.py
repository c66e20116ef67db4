"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb

from planilla import schemas as S
from planilla.sources.inputs import Inputs, conform

PAYROLL = S.PAYROLL_TABLES


def ts(text: str) -> dt.datetime:
    """A timestamp from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM:SS'."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return dt.datetime.strptime(text, fmt)


def money(x) -> decimal.Decimal | None:
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.0001"))


def frames(spark, **rows) -> Inputs:
    """Inputs built from lists of tuples in each table's declared column order."""
    out = {}
    for table in PAYROLL:
        schema = S.SCHEMAS[table]
        out[table] = conform(spark.createDataFrame(rows.get(table, []), schema), table)
    return Inputs(**out)


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.0001"))
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())


def duck_rows(sf_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in PAYROLL:
        con.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{sf_dir}/{table}.parquet')"
        )
    return normalise(con.execute(sql).fetchall())
