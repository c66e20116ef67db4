"""Fixed schemas of the payroll tables and the slot numbering of the layout.

Column names are the payroll system's own and form the data contract. Ids of
people, payslips, runs and requests are 64-bit; amounts are ``decimal(19,4)``;
instants are ``timestamp_ntz`` (wall-clock time without zone).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
# A sum of money keeps four decimals and gains ten integer digits.
MONEY_SUM = T.DecimalType(29, 4)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "batch_proceso": _schema(("bpronro", T.LongType()), ("bprcparam2", T.StringType())),
    "proceso": _schema(
        ("pronro", T.LongType()), ("empnro", T.IntegerType()),
        ("profecini", TS), ("profecfin", TS),
    ),
    "confrep": _schema(
        ("repnro", T.IntegerType()), ("confnrocol", T.IntegerType()),
        ("conftipo", T.StringType()), ("confval", T.IntegerType()),
        ("confval2", T.StringType()),
    ),
    "estr_cod": _schema(("estrnro", T.IntegerType()), ("nrocod", T.StringType())),
    "tercero": _schema(
        ("ternro", T.LongType()), ("terape", T.StringType()), ("terape2", T.StringType()),
        ("ternom", T.StringType()), ("tersex", T.IntegerType()),
        ("nacionalnro", T.IntegerType()), ("nacionaldefault", T.IntegerType()),
    ),
    "ter_doc": _schema(
        ("ternro", T.LongType()), ("tidnro", T.IntegerType()),
        ("tidsigla", T.StringType()), ("nrodoc", T.StringType()),
    ),
    "fases": _schema(("empleado", T.LongType()), ("altfec", TS), ("bajfec", TS)),
    "emp_lic": _schema(
        ("emp_licnro", T.LongType()), ("empleado", T.LongType()),
        ("elfechadesde", TS), ("elfechahasta", TS), ("tdnro", T.IntegerType()),
    ),
    "his_estructura": _schema(
        ("ternro", T.LongType()), ("tenro", T.IntegerType()), ("estrnro", T.IntegerType()),
        ("htetdesde", TS), ("htethasta", TS),
    ),
    "cabliq": _schema(
        ("cliqnro", T.LongType()), ("pronro", T.LongType()),
        ("empleado", T.LongType()), ("cliqfec", TS),
    ),
    "detliq": _schema(
        ("cliqnro", T.LongType()), ("concnro", T.IntegerType()), ("conccod", T.StringType()),
        ("dlimonto", MONEY), ("dlicant", MONEY),
    ),
    "acu_liq": _schema(("cliqnro", T.LongType()), ("acunro", T.IntegerType()), ("almonto", MONEY)),
}

# Personnel files as branch offices key them in. The declaration does not read them.
FICHA = _schema(
    ("fichnro", T.LongType()), ("empnro", T.IntegerType()), ("terape", T.StringType()),
    ("terape2", T.StringType()), ("ternom", T.StringType()), ("fecnac", TS),
    ("nrodoc", T.StringType()), ("fichfec", TS),
)

# Columns without which a row cannot be placed; rows missing any are quarantined.
REQUIRED: dict[str, tuple[str, ...]] = {
    "batch_proceso": ("bpronro",),
    "proceso": ("pronro",),
    "cabliq": ("cliqnro",),
    "fases": ("empleado",),
    "emp_lic": ("emp_licnro", "empleado"),
    "detliq": ("cliqnro", "concnro"),
    "acu_liq": ("cliqnro", "acunro"),
    "confrep": ("repnro", "confnrocol", "conftipo"),
    "his_estructura": ("ternro", "tenro", "estrnro", "htetdesde"),
    "estr_cod": ("estrnro",),
    "tercero": ("ternro",),
    "ter_doc": ("ternro", "tidnro"),
}

PAYROLL_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Catalogue tables hold configuration and do not grow with the number of
# employees; every other table does. Joins broadcast only catalogue-bounded
# sides.
CATALOGUES: tuple[str, ...] = ("batch_proceso", "proceso", "confrep", "estr_cod")


def _slots(*parts: int | tuple[int, int]) -> tuple[int, ...]:
    out: list[int] = []
    for p in parts:
        if isinstance(p, tuple):
            out.extend(range(p[0], p[1] + 1))
        else:
            out.append(p)
    return tuple(out)


# Amount slots the declaration reads (inclusive ranges), including the
# alternate leave-line slots numbered slot + 2000.
AMOUNT_SLOTS: tuple[int, ...] = _slots(
    10, 13, (18, 24), (26, 33), 38, 39, (63, 66), (68, 74), (77, 82), (84, 94),
    97, 98, (100, 102), 2027, 2029, 2097, 2098, 2100, 2102,
)

# Code slots the declaration reads.
CODE_SLOTS: tuple[int, ...] = (11, 12, 26, 37, 62, 67, 75, 83, 95, 96, 99, 105)

# Layout rule kinds: pay-item amount, pay-item quantity (two spellings),
# accumulator, structure type and constant.
ITEM_KINDS: tuple[str, ...] = ("CO", "PCO", "CCO")
ALL_KINDS: tuple[str, ...] = ("CO", "PCO", "CCO", "AC", "TE", "CTE")

# Layout number per payroll type; any other type uses the monthly layout.
LAYOUT_BY_PAYROLL_TYPE: dict[int, int] = {1: 186, 2: 256, 3: 257}
DEFAULT_LAYOUT = 186

# Document type of the national id.
NATIONAL_ID_TYPE = 1

# Open end of a structure-history row.
OPEN_END = "2100-12-31 00:00:00"

# Movement codes of a declaration line: normal, hire, leave.
NORMAL, HIRE, LEAVE = 0, 1, 3
