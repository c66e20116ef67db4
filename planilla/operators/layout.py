"""The declaration's columns: gated amounts, code defaults and the 114-column layout.

Each function here returns column expressions over a frame that carries the
line columns (``orden`` ...) and the widened ``amount_N`` / ``code_N`` slot
columns, so the whole layout is one projection evaluated per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planilla import schemas as S
from planilla.functions import columns as C
from planilla.operators.slots import (
    amount_column,
    code_column,
)


def A(slot: int) -> Column:
    """Amount slot ``slot`` of the row's batch employee (NULL if absent)."""
    return F.col(amount_column(slot))


def Cd(slot: int) -> Column:
    """Code slot ``slot`` of the row's batch employee (NULL if absent)."""
    return F.col(code_column(slot))


def _orden() -> Column:
    return F.col("orden")


def allowance_tranche_column() -> Column:
    """Family-allowance tranche letter from amount slot 18."""
    return C.tranche_letter(A(18)).alias("TramoAsigFam")


# An optional sign and digits with an optional decimal point; no exponent.
_NUMBER_TEXT = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def code_as_number(code: Column) -> Column:
    """A code read as a decimal number, blanks around it ignored; NULL if it is none.

    ``'05'`` is 5, while ``'1e3'`` and an empty code are no numbers. A number of
    more than 15 digits before the point has no place in the declaration's money
    type and is treated as none.
    """
    text = F.trim(code)
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast(S.MONEY))


def pension_fund_code_value() -> Column:
    """Amount slot 26, else code slot 26 read as a number, else 0.

    A zero amount wins over any code. A code that is not a number reads
    0 here; :func:`pension_fund_code_error` flags such rows, whose batches fail.
    """
    return F.coalesce(A(26), code_as_number(Cd(26)), F.lit(0).cast(S.MONEY)).cast(S.MONEY)


def pension_fund_code_error() -> Column:
    """True where the pension-fund code must be read from a non-numeric code."""
    return A(26).isNull() & Cd(26).isNotNull() & code_as_number(Cd(26)).isNull()


# Amounts shown only on a payslip's primary line.
PRIMARY_ONLY: dict[str, int] = {
    "AsigFam": 22, "CotizObligAFP": 28, "RentaImpIPS": 64,
    "CotizFonasa": 70, "RentaImponibleCCAF": 84, "CotCCAFnoIsapre": 90,
}

# Amounts read from slot + 2000 on leave lines.
LEAVE_ALTERNATE: dict[str, int] = {
    "RentaImponibleAFP": 27, "AporteSIS": 29, "RentaimpMut": 97,
    "CotizAccTrabMut": 98, "RentTotImp": 100, "AporEmpSeg": 102,
}


def primary_line_columns(hire_is_primary: bool = False) -> dict[str, Column]:
    """The six primary-line amounts: the slot on normal lines, 0 elsewhere."""
    primary = [S.NORMAL, S.HIRE] if hire_is_primary else [S.NORMAL]
    zero = F.lit(0).cast(S.MONEY)
    return {
        name: F.when(_orden().isin(primary), C.zero_if_null(A(slot))).otherwise(zero)
        for name, slot in PRIMARY_ONLY.items()
    }


def leave_line_columns() -> dict[str, Column]:
    """The six amounts that leave lines read from their alternate slot."""
    return {
        name: C.zero_if_null(F.when(_orden() == S.LEAVE, A(slot + 2000)).otherwise(A(slot)))
        for name, slot in LEAVE_ALTERNATE.items()
    }


def unemployment_insurance_columns() -> dict[str, Column]:
    """Unemployment-insurance amounts gated by pension regime and line type.

    ``g`` holds when code slot 11 (trailing blanks removed, upper case) is
    ``IPS`` and the line's total taxable income is non-zero. Total income and
    employer contribution show when ``g`` holds or on leave lines; the worker
    contribution only when ``g`` holds.
    """
    leave = leave_line_columns()
    rent, employer = leave["RentTotImp"], leave["AporEmpSeg"]
    worker = C.zero_if_null(A(101))
    g = F.coalesce((F.upper(F.rtrim(Cd(11))) == "IPS") & (rent != 0), F.lit(False))
    zero = F.lit(0).cast(S.MONEY)
    shown = g | (_orden() == S.LEAVE)
    return {
        "RentTotImp": F.when(shown, rent).otherwise(zero),
        "AporTrabSeg": F.when(g, worker).otherwise(zero),
        "AporEmpSeg": F.when(shown, employer).otherwise(zero),
    }


# Code columns: slot, and the default for NULL (None keeps NULL).
CODE_COLUMNS: dict[str, tuple[int, str | None]] = {
    "reg_pre": (11, None), "TipTrabajador": (12, None), "SucPagMut": (99, None),
    "CentroCosto": (105, None), "CodCaReg": (62, "0"), "CodCaRegDesah": (67, "0"),
    "CodInstSal": (75, "0"), "CodCCAF": (83, "0"), "CodigoSucursalCCAF": (95, "0"),
    "CodMut": (96, "0"),
}


def code_columns_exprs() -> dict[str, Column]:
    """The declaration's code columns with their defaults; values stay text."""
    out: dict[str, Column] = {}
    for name, (slot, default) in CODE_COLUMNS.items():
        out[name] = Cd(slot) if default is None else F.coalesce(Cd(slot), F.lit(default))
    out["PuesTrabPesado"] = F.coalesce(F.substring(Cd(37), 1, 40), F.lit(""))
    return out


# Ungated amount columns, each read from one slot with 0 for missing.
PLAIN_AMOUNTS: dict[str, int] = {
    "renta_imp": 10, "DiasTrab": 13, "NumCargasSim": 19, "NumCargasMat": 20,
    "NumCargasInv": 21, "AsigFamRetro": 23, "ReintCarFam": 24, "CAVoluntaAFP": 30,
    "RenImpSustAFP": 31, "TasaPact": 32, "AportIndem": 24, "PorcCotizTrabPesa": 38,
    "CotizTrabPesa": 39, "TasaCotCajPrev": 63, "CotizObligINP": 65, "RentImpoDesah": 66,
    "TasaCotDesah": 68, "CotizDesah": 69, "CotizAccTrab": 71, "BonLeyInp": 72,
    "DescCargFam": 73, "BonosGobierno": 74, "RentaImpIsapre": 77, "MonPlanIsapre": 78,
    "CotizPact": 79, "CotizObligIsapre": 80, "CotizAdicVolun": 81,
    "MontoGarantiaSaludGES": 82, "CredPerCCAF": 85, "DescDentCCAF": 86,
    "DescLeasCCAF": 87, "DescVidaCCAF": 88, "OtrosDesCCAF": 89, "DesCarFamCCAF": 91,
    "OtrosDesCCAF1": 92, "OtrosDesCCAF2": 93, "BonosGobiernoCCAF": 94,
}


def plain_amount_exprs(indemnity_from_slot_33: bool = False) -> dict[str, Column]:
    """Ungated amount columns; the indemnity column reads slot 24 unless corrected."""
    slots = dict(PLAIN_AMOUNTS)
    if indemnity_from_slot_33:
        slots["AportIndem"] = 33
    return {name: C.zero_if_null(A(slot)) for name, slot in slots.items()}


# The slot that each money column but the pension-fund code reads on a normal line.
AMOUNT_COLUMN_SLOTS: dict[str, int] = (
    PLAIN_AMOUNTS | PRIMARY_ONLY | LEAVE_ALTERNATE | {"AporTrabSeg": 101}
)


def amount_columns() -> dict[str, Column]:
    """The declaration's money columns but the pension-fund code, for a line's ``orden``."""
    return (
        plain_amount_exprs() | primary_line_columns() | leave_line_columns()
        | unemployment_insurance_columns()
    )


@dataclass(frozen=True)
class Options:
    """Optional corrections of known defects of the declaration layout, all off by default.

    * ``join_fun_document`` -- print each person's own health-contract number
      instead of '0'.
    * ``indemnity_from_slot_33`` -- read the indemnity column from slot 33
      instead of repeating slot 24.
    * ``full_overlap_leave`` -- also declare leaves covering the whole period.
    * ``hire_is_primary`` -- treat hire lines as primary lines.
    * ``pad_period`` -- two-digit months in the period labels.
    """

    join_fun_document: bool = False
    indemnity_from_slot_33: bool = False
    full_overlap_leave: bool = False
    hire_is_primary: bool = False
    pad_period: bool = False

    @classmethod
    def corrected(cls) -> "Options":
        return cls(True, True, True, True, True)


_INT, _STR, _TS = "int", "string", S.TS


def _const(value, dtype) -> Column:
    return F.lit(value).cast(dtype)


def layout_columns(options: Options = Options()) -> list[Column]:
    """The 114 declaration columns in their fixed order.

    Expects a frame with the batch and request columns (``bpronro``,
    ``titulo``, ``tipo_nomina``, ``Periodo_desde``, ``Periodo_hasta``), the
    line and identity columns, ``num_linea``, ``NumFun`` and the widened slot
    columns.
    """
    prim = primary_line_columns(options.hire_is_primary)
    leave = leave_line_columns()
    ui = unemployment_insurance_columns()
    codes = code_columns_exprs()
    plain = plain_amount_exprs(options.indemnity_from_slot_33)
    doc = F.col("nrodoc")
    primary = [S.NORMAL, S.HIRE] if options.hire_is_primary else [S.NORMAL]
    cols: list[tuple[str, Column]] = [
        ("bpronro", F.col("bpronro").cast("bigint")),
        ("ternro", F.col("empleado").cast("bigint")),
        ("num_linea", F.col("num_linea").cast("bigint")),
        ("Titulo", F.col("titulo")),
        ("pliqnro_Desde", _const(None, _INT)),
        ("pliqnro_hasta", _const(None, _INT)),
        ("empnro", F.col("empnro").cast(_INT)),
        ("rut", C.national_id_body(doc)),
        ("DV", C.national_id_check(doc)),
        ("Apellido", F.col("terape")),
        ("Apellido2", F.col("terape2")),
        ("Nombres", F.col("ternom")),
        ("sexo", C.sex_letter(F.col("tersex"))),
        ("nacionalidad", C.foreign_flag(F.col("nacionaldefault")).cast(_INT)),
        ("tipo_pago", F.col("tipo_nomina").cast(_INT)),
        ("Periodo_desde", F.col("Periodo_desde")),
        ("Periodo_hasta", F.col("Periodo_hasta")),
        ("renta_imp", plain["renta_imp"]),
        ("reg_pre", codes["reg_pre"]),
        ("TipTrabajador", codes["TipTrabajador"]),
        ("DiasTrab", plain["DiasTrab"]),
        ("TipoDeLinea", F.when(_orden().isin(primary), 0).otherwise(1).cast(_INT)),
        ("CodmovPer", _orden().cast(_INT)),
        ("fechadesde", F.col("fechadesde").cast(_TS)),
        ("fechahasta", F.col("fechahasta").cast(_TS)),
        ("TramoAsigFam", C.tranche_letter(A(18))),
        ("NumCargasSim", plain["NumCargasSim"]),
        ("NumCargasMat", plain["NumCargasMat"]),
        ("NumCargasInv", plain["NumCargasInv"]),
        ("AsigFam", prim["AsigFam"]),
        ("AsigFamRetro", plain["AsigFamRetro"]),
        ("ReintCarFam", plain["ReintCarFam"]),
        ("SolicSubsidioTrabJoven", _const("N", _STR)),
        ("CodAFP", pension_fund_code_value()),
        ("RentaImponibleAFP", leave["RentaImponibleAFP"]),
        ("CotizObligAFP", prim["CotizObligAFP"]),
        ("AporteSIS", leave["AporteSIS"]),
        ("CAVoluntaAFP", plain["CAVoluntaAFP"]),
        ("RenImpSustAFP", plain["RenImpSustAFP"]),
        ("TasaPact", plain["TasaPact"]),
        ("AportIndem", plain["AportIndem"]),
        ("NumPeriodos", _const(0, _INT)),
        ("PeriDesdeAFP", _const(None, _TS)),
        ("PeriHastaAFP", _const(None, _TS)),
        ("PuesTrabPesado", codes["PuesTrabPesado"]),
        ("PorcCotizTrabPesa", plain["PorcCotizTrabPesa"]),
        ("CotizTrabPesa", plain["CotizTrabPesa"]),
    ]
    # Voluntary-savings columns the declaration leaves at zero.
    for name in (
        "InstAutAPV", "NumContratoAPVI", "ForPagAPV", "CotizAPV", "CotizDepConv",
        "CodInstAutorizadaAPVC", "NumContratoAPVC", "FPagoAPVC", "CotizTrabajadorAPVC",
        "CotizEmpleadorAPVC",
    ):
        cols.append((name, _const(0, _INT)))
    # Voluntary-member columns, also left empty.
    for name in ("RUTAfVolunt", "DVAfVolunt", "ApePatVolunt", "ApeMatVolunt", "NombVolunt"):
        cols.append((name, _const("", _STR)))
    cols += [
        ("CodMovPersVolunt", _const(0, _INT)),
        ("FecDesdeVolunt", _const(None, _TS)),
        ("FecHastaVolunt", _const(None, _TS)),
        ("CodAFPVolunt", _const(0, _INT)),
        ("MontoCapVolunt", _const(0, _INT)),
        ("MontoAhorroVolunt", _const(0, _INT)),
        ("NumPerVolunt", _const(0, _INT)),
        ("CodCaReg", codes["CodCaReg"]),
        ("TasaCotCajPrev", plain["TasaCotCajPrev"]),
        ("RentaImpIPS", prim["RentaImpIPS"]),
        ("CotizObligINP", plain["CotizObligINP"]),
        ("RentImpoDesah", plain["RentImpoDesah"]),
        ("CodCaRegDesah", codes["CodCaRegDesah"]),
        ("TasaCotDesah", plain["TasaCotDesah"]),
        ("CotizDesah", plain["CotizDesah"]),
        ("CotizFonasa", prim["CotizFonasa"]),
        ("CotizAccTrab", plain["CotizAccTrab"]),
        ("BonLeyInp", plain["BonLeyInp"]),
        ("DescCargFam", plain["DescCargFam"]),
        ("BonosGobierno", plain["BonosGobierno"]),
        ("CodInstSal", codes["CodInstSal"]),
        ("NumFun", F.coalesce(F.col("NumFun"), F.lit("0"))),
        ("RentaImpIsapre", plain["RentaImpIsapre"]),
        ("MonPlanIsapre", plain["MonPlanIsapre"]),
        ("CotizPact", plain["CotizPact"]),
        ("CotizObligIsapre", plain["CotizObligIsapre"]),
        ("CotizAdicVolun", plain["CotizAdicVolun"]),
        ("MontoGarantiaSaludGES", plain["MontoGarantiaSaludGES"]),
        ("CodCCAF", codes["CodCCAF"]),
        ("RentaImponibleCCAF", prim["RentaImponibleCCAF"]),
        ("CredPerCCAF", plain["CredPerCCAF"]),
        ("DescDentCCAF", plain["DescDentCCAF"]),
        ("DescLeasCCAF", plain["DescLeasCCAF"]),
        ("DescVidaCCAF", plain["DescVidaCCAF"]),
        ("OtrosDesCCAF", plain["OtrosDesCCAF"]),
        ("CotCCAFnoIsapre", prim["CotCCAFnoIsapre"]),
        ("DesCarFamCCAF", plain["DesCarFamCCAF"]),
        ("OtrosDesCCAF1", plain["OtrosDesCCAF1"]),
        ("OtrosDesCCAF2", plain["OtrosDesCCAF2"]),
        ("BonosGobiernoCCAF", plain["BonosGobiernoCCAF"]),
        ("CodigoSucursalCCAF", codes["CodigoSucursalCCAF"]),
        ("CodMut", codes["CodMut"]),
        ("RentaimpMut", leave["RentaimpMut"]),
        ("CotizAccTrabMut", leave["CotizAccTrabMut"]),
        ("SucPagMut", codes["SucPagMut"]),
        ("RentTotImp", ui["RentTotImp"]),
        ("AporTrabSeg", ui["AporTrabSeg"]),
        ("AporEmpSeg", ui["AporEmpSeg"]),
        ("RutPag", _const(0, _INT)),
        ("DVPag", _const(None, _STR)),
        ("CentroCosto", codes["CentroCosto"]),
        ("auxdeci", _const(0, _INT)),
    ]
    return [c.alias(n) for n, c in cols]


def project_layout(df: DataFrame, options: Options = Options()) -> DataFrame:
    """Emit the 114 declaration columns in their fixed order."""
    return df.select(*layout_columns(options))
