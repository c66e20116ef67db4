"""Identity of declared people: national id, names, flags and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.functions import columns as C
from planilla.operators.requests import lookup_doc_type


def national_ids(ter_doc: DataFrame) -> DataFrame:
    """The national-id documents (type 1), repeats kept."""
    return ter_doc.where(F.col("tidnro") == S.NATIONAL_ID_TYPE).select("ternro", "nrodoc")


def split_national_id(ter_doc: DataFrame) -> DataFrame:
    """Split each national id into body (before the first hyphen) and check character.

    Dots stay in the body and the check character is not verified. A document
    without a hyphen has a NULL body.
    """
    doc = F.col("nrodoc")
    return national_ids(ter_doc).select(
        "ternro", "nrodoc", C.national_id_body(doc).alias("rut"),
        C.national_id_check(doc).alias("DV"),
    )


def person_flags(tercero: DataFrame) -> DataFrame:
    """Each person's declared sex letter and foreign-national flag."""
    return tercero.select(
        "ternro", C.sex_letter(F.col("tersex")).alias("sexo"),
        C.foreign_flag(F.col("nacionaldefault")).alias("nacionalidad"),
    )


def attach_nationality(tercero: DataFrame) -> DataFrame:
    """Each person's nationality and flag; unknown nationalities keep the person."""
    return tercero.select(
        "ternro", "nacionalnro",
        C.foreign_flag(F.col("nacionaldefault")).cast("int").alias("nacionalidad"),
    )


def health_contract_numbers(ter_doc: DataFrame, abbr: str = "FUN") -> DataFrame:
    """Per person, the greatest number of their health-contract documents.

    The document type is looked up by abbreviation; when several types match,
    ``raise_error`` fails the job rather than guessing. A document type equal
    to the national-id type would make every national id a contract, which is
    treated the same way.
    """
    # One row: the matching type id, or an error when the match is ambiguous.
    checked = lookup_doc_type(ter_doc, abbr).agg(
        F.min("tidnro").alias("low"), F.max("tidnro").alias("high")
    ).select(
        F.when(
            (F.col("low") != F.col("high")) | (F.col("low") == S.NATIONAL_ID_TYPE),
            F.raise_error(F.lit(f"document type '{abbr}' is ambiguous")),
        ).otherwise(F.col("low")).cast("int").alias("tidnro")
    )
    docs = ter_doc.select("ternro", "tidnro", "nrodoc").join(F.broadcast(checked), "tidnro")
    return docs.groupBy("ternro").agg(F.max("nrodoc").alias("nrodoc_fun"))


def attach_health_contract(
    tercero: DataFrame, ter_doc: DataFrame, join_fun_document: bool = False, abbr: str = "FUN"
) -> DataFrame:
    """The health-contract number each person's declaration prints.

    By default it is '0' for everyone, as the declaration layout has always
    printed it. With ``join_fun_document`` it is the person's own greatest
    health-contract document number, or '0' without one.
    """
    people = tercero.select("ternro")
    if not join_fun_document:
        return people.select("ternro", F.lit("0").alias("NumFun"))
    numbers = health_contract_numbers(ter_doc, abbr)
    return people.join(numbers, "ternro", "left").select(
        "ternro", F.coalesce(F.col("nrodoc_fun"), F.lit("0")).alias("NumFun")
    )


IDENTITY_COLUMNS = (
    "empnro", "terape", "terape2", "ternom", "tersex", "nacionaldefault", "nrodoc",
)


def attach_identity(
    lines: DataFrame, proceso: DataFrame, tercero: DataFrame, ter_doc: DataFrame
) -> DataFrame:
    """Join lines to their run, person and national-id document (inner joins).

    A line whose run, person or national id is missing is dropped; a person
    with two national ids gets each line twice. Names stay as stored.
    """
    people = tercero.select(
        F.col("ternro").alias("empleado"), "terape", "terape2", "ternom", "tersex",
        "nacionaldefault",
    )
    docs = national_ids(ter_doc).select(F.col("ternro").alias("empleado"), "nrodoc")
    return (
        lines.join(F.broadcast(proceso.select("pronro", "empnro")), "pronro")
        .join(people, "empleado")
        .join(docs, "empleado")
        .select(*lines.columns, *IDENTITY_COLUMNS)
    )


# Reference SQL (DuckDB): national ids split at the first hyphen.
SPLIT_NATIONAL_ID_SQL = """
SELECT ternro, nrodoc,
    CASE WHEN position('-' IN nrodoc) > 0
         THEN substr(nrodoc, 1, position('-' IN nrodoc) - 1) END AS rut,
    substr(nrodoc, length(nrodoc), 1) AS DV
FROM ter_doc WHERE tidnro = 1
"""

# Reference SQL (DuckDB): sex letter and foreign-national flag.
PERSON_FLAGS_SQL = """
SELECT ternro, CASE tersex WHEN -1 THEN 'M' ELSE 'F' END AS sexo,
    CAST(CASE nacionaldefault WHEN -1 THEN 0 ELSE 1 END AS INTEGER) AS nacionalidad
FROM tercero
"""

# Reference SQL (DuckDB): nationality and its flag for everyone.
ATTACH_NATIONALITY_SQL = """
SELECT ternro, nacionalnro,
    CAST(CASE nacionaldefault WHEN -1 THEN 0 ELSE 1 END AS INTEGER) AS nacionalidad
FROM tercero
"""

# Reference SQL (DuckDB): the printed health-contract number.
ATTACH_HEALTH_CONTRACT_SQL = """
SELECT ternro, '0' AS NumFun FROM tercero
"""
