"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planilla import schemas as S

_INT_TEXT = r"^[+-]?[0-9]+$"
_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def strict_int(text: Column) -> Column:
    """Integer value of a text that is only an optional sign and digits.

    Anything else, or a value out of the 32-bit range, gives NULL. Unlike a
    plain cast, ``'5.0'`` is not 5.
    """
    return F.when(text.rlike(_INT_TEXT), text.try_cast("int"))


def int_or_blank_zero(text: Column) -> Column:
    """Integer value of a trimmed field where a blank field reads 0."""
    t = F.trim(text)
    return F.when(t == F.lit(""), F.lit(0)).otherwise(strict_int(t))


def day_first_date(text: Column) -> Column:
    """A ``d/M/yyyy`` date (one or two digit day and month) at midnight.

    Impossible dates such as 31/02 give NULL.
    """
    parsed = F.try_to_date(text, "d/M/yyyy").cast(S.TS)
    return F.when(text.rlike(_DATE_TEXT), parsed)


def normal_kind(kind: Column) -> Column:
    """A layout rule kind without trailing blanks, in upper case."""
    return F.upper(F.rtrim(kind))


def item_code_value(code: Column) -> Column:
    """A pay-item code read as an integer after trimming blanks; blank is 0."""
    return int_or_blank_zero(code)


def month_year_label(ts: Column, pad: bool = False) -> Column:
    """Month number then four-digit year: ``32024``, or ``032024`` with padding."""
    return F.date_format(ts, "MMyyyy" if pad else "Myyyy")


def national_id_body(doc: Column) -> Column:
    """The national id up to, not including, its first hyphen; NULL without one."""
    return F.when(F.instr(doc, "-") > 0, F.substring_index(doc, "-", 1))


def national_id_check(doc: Column) -> Column:
    """The last character of the national id, whatever it is."""
    return F.right(doc, F.lit(1))


def normalised_national_id(doc: Column) -> Column:
    """A national id trimmed, upper-cased and without thousands dots."""
    return F.regexp_replace(F.upper(F.trim(doc)), r"\.", "")


def modulus11_check(digits: Column) -> Column:
    """Check character of a string of 1..9 digits, by modulus 11.

    Digits are weighted from the right by 2, 3, 4, 5, 6, 7, 2, 3, ...; with
    r = 11 - sum mod 11, r = 11 gives '0', r = 10 gives 'K', else r's digit.
    """
    rev = F.reverse(digits)
    total = F.lit(0)
    for i in range(9):
        d = F.substring(rev, i + 1, 1)
        weight = 2 + (i % 6)
        total = total + F.coalesce(F.when(d != "", d.cast("int")), F.lit(0)) * weight
    r = F.lit(11) - (total % 11)
    return (
        F.when(r == 11, F.lit("0"))
        .when(r == 10, F.lit("K"))
        .otherwise(r.cast("string"))
    )


def sex_letter(tersex: Column) -> Column:
    """'M' when the sex flag is -1, else 'F' (NULL included)."""
    return F.when(tersex == -1, F.lit("M")).otherwise(F.lit("F"))


def foreign_flag(nacionaldefault: Column) -> Column:
    """0 for the default nationality (flag -1), else 1 (unknown included)."""
    return F.when(nacionaldefault == -1, F.lit(0)).otherwise(F.lit(1))


def tranche_letter(amount: Column) -> Column:
    """Family-allowance tranche letter from its number; anything else is 'D'."""
    return (
        F.when(amount == 1, F.lit("A"))
        .when(amount == 2, F.lit("B"))
        .when(amount == 3, F.lit("C"))
        .otherwise(F.lit("D"))
    )


def money(value: Column) -> Column:
    """Cast to the money type."""
    return value.cast(S.MONEY)


def zero_if_null(value: Column) -> Column:
    """A money value with NULL read as 0."""
    return F.coalesce(value.cast(S.MONEY), F.lit(0).cast(S.MONEY))
