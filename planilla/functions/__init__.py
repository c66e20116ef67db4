"""Column expressions used by the operators (all built-in Spark functions)."""

from planilla.functions.columns import (
    day_first_date,
    foreign_flag,
    int_or_blank_zero,
    item_code_value,
    modulus11_check,
    month_year_label,
    national_id_body,
    national_id_check,
    normal_kind,
    normalised_national_id,
    sex_letter,
    strict_int,
    tranche_letter,
    zero_if_null,
)

__all__ = [
    "day_first_date",
    "foreign_flag",
    "int_or_blank_zero",
    "item_code_value",
    "modulus11_check",
    "month_year_label",
    "national_id_body",
    "national_id_check",
    "normal_kind",
    "normalised_national_id",
    "sex_letter",
    "strict_int",
    "tranche_letter",
    "zero_if_null",
]
