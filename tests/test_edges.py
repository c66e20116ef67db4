"""Edge cases of the declaration rules, each on a few rows built here.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import frames, money, ts
from planilla.operators import lines as L
from planilla.operators import requests as R
from planilla.operators.numbering import number_within, place_in_order
from planilla.plans import audits as AU
from planilla.plans.declaration import declaration_lines, failed_batches


def _decode(spark, texts):
    inp = frames(spark, batch_proceso=list(enumerate(texts, start=1)))
    rows = R.decode_requests(inp.batch_proceso).orderBy("bpronro").collect()
    return {r["bpronro"]: r for r in rows}


def test_decode_requests_edges(spark):
    long_title = "T" * 150
    rows = _decode(spark, [
        "Ok@1,2@1@1/3/2024@31/03/2024@2",
        "Blank type@1@1@01/03/2024@31/03/2024@",
        "Padded@1@1@01/03/2024@31/03/2024@ 7 ",
        "Short@1@1@01/03/2024@31/03/2024",
        "Long@1@1@01/03/2024@31/03/2024@1@x",
        "Bad date@1@1@31/02/2024@31/03/2024@1",
        None,
        f"{long_title}@1@1@01/03/2024@31/03/2024@3",
        "Empty@@1@01/03/2024@31/03/2024@1",
        "Decimal company@1@5.0@01/03/2024@31/03/2024@1",
    ])
    ok = rows[1]
    assert ok["error"] is None and ok["procesos"] == ["1", "2"] and ok["repnro"] == 256
    assert ok["fecha_desde"] == ts("2024-03-01") and ok["fecha_hasta"] == ts("2024-03-31")
    assert (rows[2]["tipo_nomina"], rows[2]["repnro"], rows[2]["error"]) == (0, 186, None)
    assert (rows[3]["tipo_nomina"], rows[3]["repnro"]) == (7, 186)
    assert rows[4]["error"] is not None and rows[5]["error"] is not None
    assert rows[6]["error"] is not None
    assert all(rows[7][c] is None for c in rows[7].asDict() if c != "bpronro")
    assert rows[8]["titulo"] == long_title and rows[8]["repnro"] == 257
    assert rows[9]["procesos"] == [] and rows[9]["error"] is None
    assert rows[10]["error"] is not None


def test_run_tokens_match_whole_text(spark):
    inp = frames(
        spark,
        batch_proceso=[
            (1, "A@1@1@01/03/2024@31/03/2024@1"),
            (2, "B@01, 1@1@01/03/2024@31/03/2024@1"),
            (3, "C@11,11@1@01/03/2024@31/03/2024@1"),
        ],
        cabliq=[(100, 1, 5, None), (101, 11, 6, None), (102, None, 7, None)],
    )
    got = sorted(
        tuple(r) for r in L.select_payslips(inp.cabliq, R.decode_requests(inp.batch_proceso))
        .select("bpronro", "cliqnro").collect()
    )
    assert got == [(1, 100), (3, 101)]


def test_hyphenless_national_id_fails_its_batch(spark):
    inp = frames(
        spark,
        batch_proceso=[
            (1, "A@1@1@01/03/2024@31/03/2024@1"), (2, "B@2@1@01/03/2024@31/03/2024@1"),
        ],
        proceso=[
            (1, 1, ts("2024-03-01"), ts("2024-03-31")), (2, 1, ts("2024-03-01"), ts("2024-03-31")),
        ],
        cabliq=[(100, 1, 5, None), (101, 2, 6, None)],
        tercero=[(5, "A", None, "N", -1, 1, -1), (6, "B", None, "M", 0, 1, -1)],
        ter_doc=[(5, 1, "RUT", "12345678"), (6, 1, "RUT", "12.345.678-5")],
    )
    got = [(r["bpronro"], r["rut"], r["DV"]) for r in declaration_lines(inp).collect()]
    assert got == [(2, "12.345.678", "5")]
    failed = [tuple(r) for r in failed_batches(inp).collect()]
    assert failed == [(1, "national id without hyphen")]


def test_numbering_does_not_depend_on_partitioning(spark):
    rows = [(b, e, p) for b in (1, 2) for e in range(40) for p in (3, 1, 2)]
    df = spark.createDataFrame(rows, "b bigint, e bigint, p bigint")
    base = {
        (r["b"], r["e"], r["p"]): r["n"]
        for r in number_within(df, "b", ["e", "p"], "n").collect()
    }
    again = {
        (r["b"], r["e"], r["p"]): r["n"]
        for r in number_within(df.repartition(7, "e"), "b", ["e", "p"], "n").collect()
    }
    assert base == again
    for b in (1, 2):
        assert sorted(n for (bb, _, _), n in base.items() if bb == b) == list(range(1, 121))
    assert base[(1, 0, 1)] == 1 and base[(1, 0, 3)] == 3 and base[(2, 39, 3)] == 120


def test_national_id_check_digits(spark):
    inp = frames(spark, ter_doc=[
        (1, 1, "RUT", "11.111.111-1"), (2, 1, "RUT", "12.345.678-5"),
        (3, 1, "RUT", "12345678-4"), (4, 1, "RUT", "abc"), (5, 1, "RUT", None),
        (6, 1, "RUT", " 12.345.678-5 "), (7, 2, "Fun", "F1"),
    ])
    got = {r["ternro"]: r["status"] for r in AU.national_id_check_digits(inp.ter_doc).collect()}
    assert got == {1: "valid", 2: "valid", 3: "invalid", 4: "malformed", 5: "malformed",
                   6: "valid"}


def test_one_large_batch_is_numbered_by_many_tasks(spark):
    # Every row belongs to one batch, as when one request holds most lines.
    df = spark.range(5000).select(
        F.lit(1).cast("bigint").alias("b"), (F.col("id") * 7919 % 5000).alias("e")
    ).repartition(6)
    # Adaptive execution merges small partitions; keep them apart to see the spread.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    old = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        placed = place_in_order(df, "b", ["e"])
        assert placed.select("_task").distinct().count() > 1
    finally:
        spark.conf.set(key, old)
    numbered = number_within(df, "b", ["e"], "n")
    got = sorted((r["e"], r["n"]) for r in numbered.collect())
    assert got == [(e, e + 1) for e in range(5000)]
