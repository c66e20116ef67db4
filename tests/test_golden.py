"""A hand-worked declaration: six lines whose every value was derived by hand.

The rows are made up for the test: one request over two runs, four people,
a hire, two leaves, a person without a national id and competing codes.
"""

from __future__ import annotations

import pytest

from helpers import frames, money, ts
from planilla.operators.layout import Options
from planilla.plans.declaration import build_report

M = "2024-03-"


def golden_inputs(spark):
    d = money
    return frames(
        spark,
        batch_proceso=[(1, "Marzo@10,11@99@01/03/2024@31/03/2024@1")],
        proceso=[
            (10, 7, ts(M + "01"), ts(M + "31")),
            (11, 7, ts(M + "01"), ts(M + "31")),
            (110, 7, ts(M + "01"), ts(M + "31")),
        ],
        confrep=[
            (186, 28, "CO", 100, None), (186, 18, "CCO", 100, None),
            (186, 13, "PCO", 200, None), (186, 24, "CO", 200, None),
            (186, 33, "CO", 300, None), (186, 101, "CO", 300, None),
            (186, 27, "AC", 1, None), (186, 2027, "AC", 2, None),
            (186, 100, "AC", 1, None), (186, 2100, "AC", 2, None),
            (186, 11, "TE", 1, None), (186, 26, "TE", 2, None),
            (186, 75, "CTE", 0, "07"), (186, 96, "CTE", 2, " "),
            (256, 28, "AC", 1, None),
        ],
        estr_cod=[(10, "IPS"), (11, "AFP"), (20, "9"), (20, "10")],
        tercero=[
            (1, "A1", "B1", "N1", -1, 1, -1), (2, "A2", "B2", "N2", 0, 2, 0),
            (3, "A3", "B3", "N3", None, None, None), (4, "A4", "B4", "N4", -1, 1, -1),
        ],
        ter_doc=[
            (1, 1, "RUT", "11111111-1"), (2, 1, "RUT", "22.222.222-2"),
            (3, 1, "RUT", "3333333-K"), (1, 2, "Fun", "F77"),
        ],
        fases=[(1, ts("2020-01-01"), None), (2, ts(M + "10"), None), (2, ts(M + "20"), None)],
        emp_lic=[
            (1, 3, ts("2024-02-20"), ts(M + "05"), 1), (2, 3, ts(M + "25"), None, 1),
            (3, 1, ts("2024-02-01"), ts("2024-04-30"), 1),
        ],
        his_estructura=[
            (1, 1, 10, ts("2020-01-01"), ts(M + "30")), (1, 1, 11, ts(M + "31"), None),
            (2, 1, 11, ts(M + "10"), None), (3, 1, 10, ts("2020-01-01"), ts(M + "31")),
            (1, 2, 20, ts("2020-01-01"), None),
        ],
        cabliq=[
            (100, 10, 1, ts(M + "31")), (101, 11, 1, ts(M + "31")), (102, 10, 2, ts(M + "31")),
            (103, 10, 3, ts(M + "31")), (104, 10, 4, ts(M + "31")), (105, 110, 1, ts(M + "31")),
        ],
        detliq=[
            (100, 1, "00100", d(-100), d(1)), (101, 1, "00100", d(30), d(1)),
            (105, 1, "00100", d(999), d(1)), (102, 1, "00100", d(-50), d(3)),
            (103, 1, "00100", d(-80), None), (103, 2, "00200", d(12), d(20)),
            (103, 3, "00300", d(5), None),
        ],
        acu_liq=[
            (100, 1, d(1000)), (101, 1, d(200)), (102, 1, d(500)),
            (103, 1, d(800)), (103, 2, d(300)), (104, 1, d(400)),
        ],
    )


COLUMNS = [
    "num_linea", "ternro", "rut", "DV", "sexo", "nacionalidad", "reg_pre", "DiasTrab",
    "TipoDeLinea", "CodmovPer", "fechadesde", "fechahasta", "TramoAsigFam", "ReintCarFam",
    "CodAFP", "RentaImponibleAFP", "CotizObligAFP", "AportIndem", "RentTotImp", "AporTrabSeg",
]

EXPECTED = [
    (1, 1, "11111111", "1", "M", 0, "AFP", 0, 0, 0, None, None, "B", 0, 9, 1200, 70, 0, 0, 0),
    (2, 1, "11111111", "1", "M", 0, "AFP", 0, 0, 0, None, None, "B", 0, 9, 1200, 70, 0, 0, 0),
    (3, 2, "22.222.222", "2", "F", 1, "AFP", 0, 1, 1, ts(M + "10"), None, "C", 0, 0, 500, 0,
     0, 0, 0),
    (4, 3, "3333333", "K", "F", 1, "IPS", 20, 0, 0, None, None, "D", 12, 0, 800, 80, 12, 800,
     5),
    (5, 3, "3333333", "K", "F", 1, "IPS", 20, 1, 3, ts(M + "01"), ts(M + "05"), "D", 12, 0,
     300, 0, 12, 300, 5),
    (6, 3, "3333333", "K", "F", 1, "IPS", 20, 1, 3, ts(M + "25"), ts(M + "31"), "D", 12, 0,
     300, 0, 12, 300, 5),
]


def _rows(report, columns=COLUMNS):
    # Decimal amounts compare equal to the integers written above.
    return [tuple(r) for r in report.orderBy("num_linea").select(*columns).collect()]


@pytest.fixture(scope="module")
def golden(spark):
    return golden_inputs(spark)


def test_default_report(golden):
    report = build_report(golden)
    assert len(report.columns) == 114
    assert _rows(report) == EXPECTED
    common = report.select(
        "bpronro", "Titulo", "empnro", "tipo_pago", "Periodo_desde", "Periodo_hasta",
        "CodInstSal", "CodMut", "NumFun",
    ).distinct().collect()
    assert [tuple(r) for r in common] == [(1, "Marzo", 7, 1, "32024", "32024", "07", "2", "0")]


def test_fun_document(golden):
    report = build_report(golden, options=Options(join_fun_document=True))
    got = [tuple(r) for r in report.orderBy("num_linea").select("NumFun").collect()]
    assert got == [("F77",), ("F77",), ("0",), ("0",), ("0",), ("0",)]


def test_indemnity_from_slot_33(golden):
    report = build_report(golden, options=Options(indemnity_from_slot_33=True))
    got = [r[0] for r in report.orderBy("num_linea").select("AportIndem").collect()]
    assert got == [money(0), money(0), money(0), money(5), money(5), money(5)]


def test_full_overlap_leave(golden):
    report = build_report(golden, options=Options(full_overlap_leave=True))
    assert report.count() == 8
    spanning = report.where("ternro = 1 AND CodmovPer = 3").select(
        "fechadesde", "fechahasta"
    ).collect()
    assert [tuple(r) for r in spanning] == [(ts(M + "01"), ts(M + "31"))] * 2


def test_hire_is_primary(golden):
    report = build_report(golden, options=Options(hire_is_primary=True))
    row = report.where("num_linea = 3").select("CotizObligAFP", "TipoDeLinea").first()
    assert (row[0], row[1]) == (money(50), 0)


def test_pad_period(golden):
    report = build_report(golden, options=Options(pad_period=True))
    labels = report.select("Periodo_desde", "Periodo_hasta").distinct().collect()
    assert [tuple(r) for r in labels] == [("032024", "032024")]


def test_unknown_batch_gives_no_rows(golden):
    assert build_report(golden, batch_ids=[999]).count() == 0
