"""Filed declarations, compared with the declaration worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from helpers import frames, money, spark_rows, ts
from model import OTHER_ON_LEAVE, ON_EVERY_LINE, ON_NORMAL_LINES, Payroll, check_character, nulls_first, read_tables
from planilla import jobs
from planilla import schemas as S
from planilla.plans import declaration, filing, statements
from planilla.plans.people import duplicate_person_files, similar_names
from planilla.sources import inputs, sinks
from planilla.streaming import alerts

FOLDERS = ["sf0.01", "odd"]
#: Places whose columns hold money, apart from the pension-fund code.
MONEY = sorted({*ON_EVERY_LINE, 33, *ON_NORMAL_LINES, *OTHER_ON_LEAVE, 100, 101, 102})


@pytest.fixture(scope="module", params=FOLDERS)
def payroll(request, spark, data_root):
    """A folder, its tables in plain Python, and the report that Spark builds from it."""
    path = os.path.join(data_root, request.param)
    return path, Payroll(read_tables(path)), declaration.build_report(inputs.read_inputs(spark, path)).cache()


def _places(report) -> dict[int, str]:
    """The column at each place of a declaration line."""
    names = report.columns
    shown = [n for n in names[names.index("rut") : names.index("CentroCosto") + 1] if n != "renta_imp"]
    return dict(enumerate(shown, 1))


def _sound(model) -> dict[int, list[dict]]:
    reports = {batch: model.report(batch) for batch in model.requests}
    return {batch: rows for batch, rows in reports.items() if rows is not None}


def test_every_column_of_the_report(payroll):
    _, model, report = payroll
    places, want = _places(report), _sound(model)
    assert len(places) == 105 and len(report.columns) == 114
    got = report.collect()
    assert len(got) == sum(map(len, want.values())) > 0
    for r in got:
        row = want[r["bpronro"]][r["num_linea"] - 1]
        assert {p: r[name] for p, name in places.items()} == {p: row[p] for p in places}, (r["bpronro"], r["num_linea"])
        assert (r["ternro"], r["empnro"], r["renta_imp"], r["Titulo"], r["auxdeci"], r["pliqnro_Desde"], r["pliqnro_hasta"]) == (
            row["person"], row["company"], row["renta_imp"], model.requests[r["bpronro"]].title, 0, None, None)


def test_pension_fund_codes_of_all_employees(spark, payroll):
    path, model, _ = payroll
    want = {}
    for batch in _sound(model):
        slips = model.payslips(batch)
        people = {s["empleado"] for s in slips}
        amounts, codes = model.amounts(batch, slips), model.chosen_codes(batch, people)
        for who in people:
            amount = amounts.get((who, 26))
            want[batch, who] = Decimal(codes.get((who, 26)) or 0) if amount is None else amount
    got = {(r["bpronro"], r["empleado"]): r["CodAFP"] for r in jobs.pension_fund_code(spark, path).collect()}
    # Batches that fail by a document only still have fund codes.
    assert {k: v for k, v in got.items() if k in want} == want


def test_codes_that_are_no_numbers_fail_their_batches(spark, data_root):
    tables = inputs.read_inputs(spark, os.path.join(data_root, "sf0.01"))
    before = {r["bpronro"] for r in declaration.declaration_lines(tables).select("bpronro").distinct().collect()}
    # Made up: the two layouts get their fund code from constants that are no numbers, and no amounts.
    rules = tables.confrep.where("confnrocol <> 26").unionByName(spark.createDataFrame(
        [(256, 26, "CTE", None, "HAB-X"), (257, 26, "CTE", None, "1e3"), (186, 26, "CTE", None, " +05. ")], S.SCHEMAS["confrep"]))
    changed = tables.replace(confrep=rules)
    layout = {r["bpronro"]: r["repnro"] for r in declaration.selected_requests(tables).collect()}
    with_payslips = {r["bpronro"] for r in jobs.select_payslips(spark, os.path.join(data_root, "sf0.01")).select("bpronro").distinct().collect()}
    listed = {r["bpronro"] for r in declaration.failed_batches(changed).where("reason LIKE 'pension-fund%'").collect()}
    assert listed == {b for b in with_payslips if layout[b] != 186} and listed
    report = declaration.build_report(changed).select("bpronro", "CodAFP").distinct().collect()
    assert {r["bpronro"] for r in report} == before - listed
    assert {r["CodAFP"] for r in report} == {money(5)}


def _text(value) -> str:
    if value is None:
        return ""
    if isinstance(value, dt.datetime):
        return value.strftime("%d/%m/%Y")
    if isinstance(value, Decimal):
        text = f"{value:f}"
        return text.rstrip("0").rstrip(".") if "." in text else text
    return str(value).replace(";", " ").replace("\r", " ").replace("\n", " ")


def test_files_hold_every_line_in_order(spark, payroll, scratch):
    _, model, report = payroll
    lines = filing.declaration_text(report).cache()
    want = {b: [";".join(_text(row[p]) for p in range(1, 106)) for row in rows] for b, rows in _sound(model).items() if rows}
    stale = min(want)  # a batch that an earlier run filed under another id
    sinks.replace_text_files(lines.where(f"bpronro = {stale}").selectExpr("-1L AS bpronro", "num_linea", "line"), scratch, [-1])
    for _ in range(2):
        sinks.replace_text_files(lines, scratch, [*want, -1])
        files = {}
        for folder, _, names in os.walk(scratch):
            texts = [os.path.join(folder, n) for n in names if n.endswith(".txt")]
            if "bpronro=" in folder and texts:
                assert len(texts) == 1
                with open(texts[0], encoding="utf-8", newline="\n") as f:
                    files[int(folder.rsplit("=", 1)[1])] = f.read().removesuffix("\n").split("\n")
        assert files.pop(-1, [""]) == [""]
        assert files == want


def test_text_fields(spark):
    row = spark.createDataFrame(
        [(1, 1, "a;b\r\nc ", None, 5.0, dt.datetime(2024, 3, 9, 10), 7, "z")],
        "bpronro long, num_linea long, rut string, DV string, renta_imp double, f timestamp_ntz, n int, CentroCosto string")
    amounts = [("12.5000", "12.5"), ("100.0000", "100"), ("0.0000", "0"), ("-0.0500", "-0.05"), ("1000000.1000", "1000000.1")]
    for amount, text in amounts:
        line = filing.declaration_text(row.selectExpr("bpronro", "num_linea", "rut", "DV", "renta_imp", "f", "n",
                                                      f"CAST('{amount}' AS DECIMAL(19, 4)) AS m", "CentroCosto")).first()["line"]
        assert line == f"a b  c ;;09/03/2024;7;{text};z"


def test_problems_before_filing(spark, payroll):
    _, model, report = payroll
    want = set()
    for batch, rows in _sound(model).items():
        copies = Counter(tuple(v for k, v in row.items() if k != "num_linea") for row in rows)
        for row in rows:
            digits, check = (row[1] or "").replace(".", ""), row[2] or ""
            good = digits.isdigit() and digits.isascii() and len(digits) <= 9 and check.upper() == check_character(digits)
            found = {
                "national_id": not good,
                "no_pension_fund": (row[11] or "").rstrip(" ").upper() == "AFP" and row[26] == 0,
                "no_health_institution": row[75] == "0",
                "too_many_days": row[13] > 31,
                "reversed_dates": row[16] is not None and row[17] is not None and row[17] < row[16],
                "repeated_line": copies[tuple(v for k, v in row.items() if k != "num_linea")] > 1,
            }
            want |= {(batch, row["num_linea"], name, row["person"]) for name, bad in found.items() if bad}
    got = [tuple(r) for r in filing.prefiling_problems(report).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_reconciliation(spark, payroll):
    path, model, report = payroll
    places, want = _places(report), {}
    for batch, rows in _sound(model).items():
        if not rows:
            continue
        amounts, declared = model.amounts(batch, model.payslips(batch)), {row["person"] for row in rows}
        for place in [10, *MONEY]:
            slot = 24 if place == 33 else place
            held = {who: v or 0 for (who, s), v in amounts.items() if s == slot}
            missing = sum(v for who, v in held.items() if who not in declared)
            total, shown = sum(held.values()), sum(row["renta_imp" if place == 10 else place] for row in rows)
            want[batch, "renta_imp" if place == 10 else places[place]] = (total, missing, shown, shown - (total - missing))
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.declaration_reconciliation(spark, path).collect()}
    assert got == want


def _side(rows, places) -> dict:
    """Rows and amounts of each line of a declaration."""
    lines = defaultdict(Counter)
    for row in rows:
        key = (row["person"], row[15], row[16], row[17])
        lines[key]["lines"] += 1
        lines[key].update({"renta_imp": row["renta_imp"]} if lines[key]["lines"] == 1 else {})
        if lines[key]["lines"] == 1:
            lines[key].update({places[p]: row[p] for p in [26, *MONEY]})
    return lines


def test_rectification_changes(spark, payroll):
    path, model, report = payroll
    places, last, want = _places(report), {}, set()
    for batch, rows in sorted(_sound(model).items()):
        runs = model.requests[batch].runs
        previous = last.get(runs)
        if runs:
            last[runs] = batch
        if previous is None:
            continue
        filed = model.requests[previous].end + dt.timedelta(days=30)
        before, after = _side(model.report(previous, filed) or [], places), _side(rows, places)
        for key in {*before, *after}:
            a, b = before.get(key, {}), after.get(key, {})
            want |= {(batch, previous, *key, item, Decimal(a.get(item, 0)), Decimal(b.get(item, 0)))
                     for item in {*a, *b} if a.get(item, 0) != b.get(item, 0)}
    got = [tuple(r) for r in jobs.rectification_changes(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == want and want


def test_a_changed_an_added_and_a_dropped_line(spark):
    # Made up: run 7 is declared twice. Between the two, payslip 21 was added,
    # and person 3's leave line disappears with a recalculated payslip.
    month = (ts("2024-03-01"), ts("2024-03-31"))
    late = ts("2024-07-01")
    tables = frames(
        spark, batch_proceso=[(1, "A@7@1@1/3/2024@31/3/2024@1"), (2, "B@7,7@1@1/3/2024@31/3/2024@1"), (3, "C@8@1@1/3/2024@31/3/2024@1")],
        proceso=[(7, 1, *month), (8, 1, *month)], confrep=[(186, 27, "AC", 1, None)],
        tercero=[(i, "a", "b", "c", 0, 1, -1) for i in (1, 2)], ter_doc=[(i, 1, "RUT", f"{i}-9") for i in (1, 2)],
        cabliq=[(10, 7, 1, ts("2024-03-31")), (11, 7, 1, late), (21, 7, 2, late), (30, 8, 1, late)],
        acu_liq=[(10, 1, money(100)), (11, 1, money(50)), (21, 1, money(70))])
    got = {tuple(r)[2:] for r in filing.rectification_changes(tables).collect()}
    assert got == {
        (1, 0, None, None, "lines", money(1), money(2)), (1, 0, None, None, "RentaImponibleAFP", money(100), money(150)),
        (2, 0, None, None, "lines", money(0), money(1)), (2, 0, None, None, "RentaImponibleAFP", money(0), money(70))}


def _latest(model):
    """Per sound batch, the payslips that no later sound batch selects."""
    taken, out = set(), {}
    for batch in sorted(_sound(model), reverse=True):
        slips = [s for s in model.payslips(batch) if s["cliqnro"] not in taken]
        taken |= {s["cliqnro"] for s in slips}
        out[batch] = [s for s in slips if s["empleado"] is not None]
    return out


def test_yearly_statement(spark, payroll):
    path, model, _ = payroll
    sums, months, count = defaultdict(Counter), defaultdict(set), Counter()
    for batch, slips in _latest(model).items():
        end = model.requests[batch].end
        for slip in slips:
            months[slip["empleado"], end.year].add(end.month)
            count[slip["empleado"], end.year] += 1
        for (who, slot), value in model.amounts(batch, slips).items():
            sums[who, end.year][slot] += value or 0
    want = {(*key, len(months[key]), n, *[sums[key][s] for s in (10, 27, 28, 29, 70, 80, 101, 102)]) for key, n in count.items()}
    got = [tuple(r) for r in jobs.annual_contribution_statement(spark, path).collect()]
    assert len(got) == len(want) and set(got) == want


def test_repeating_a_request_changes_no_statement(spark, data_root):
    tables = inputs.read_inputs(spark, os.path.join(data_root, "sf0.001"))
    again = tables.batch_proceso.selectExpr("bpronro * 2 AS bpronro", "bprcparam2")
    again = again.unionByName(again.selectExpr("bpronro + 1 AS bpronro", "bprcparam2"))
    first = spark_rows(statements.annual_contribution_statement(tables))
    assert first and first == spark_rows(statements.annual_contribution_statement(tables.replace(batch_proceso=again)))


def test_contribution_totals(spark, payroll):
    path, model, _ = payroll
    amount, people = Counter(), defaultdict(set)
    for batch, slips in _latest(model).items():
        request, every = model.requests[batch], model.payslips(batch)
        who_all = {s["empleado"] for s in slips}
        codes, whole, part = model.chosen_codes(batch, who_all), model.amounts(batch, every), model.amounts(batch, slips)
        for who in who_all:
            fund = whole.get((who, 26))
            fund = Decimal((codes.get((who, 26)) or "0").strip()) if fund is None else fund
            entries = {
                "pension": (_text(fund.quantize(Decimal("0.0001"))), 28, 29), "health": (codes.get((who, 75)) or "0", 70, 80),
                "accident": (codes.get((who, 96)) or "0", 98)}
            for kind, (institution, *slots) in entries.items():
                owed = sum(part.get((who, s)) or 0 for s in slots)
                for company in (request.company, None):
                    for name in (institution, None):
                        for month in (request.end.date().replace(day=1), None):
                            amount[kind, company, name, month] += owed
                            people[kind, company, name, month].add(who)
    got = [tuple(r) for r in jobs.contribution_totals(spark, path).collect()]
    assert len(got) == len(people)
    assert set(got) == {(*key, len(who), amount[key]) for key, who in people.items()}


def _months(start: dt.datetime, end: dt.datetime) -> set[dt.date]:
    out, month = set(), start.date().replace(day=1)
    while month <= end.date():
        out.add(month)
        month = (month + dt.timedelta(days=32)).replace(day=1)
    return out


def test_undeclared_months(spark, payroll):
    path, model, _ = payroll
    runs = model.tables["proceso"]
    first, last = min(r["profecini"] for r in runs if r["profecini"]), max(r["profecfin"] for r in runs if r["profecfin"])
    of_run = {r["pronro"]: _months(r["profecini"], r["profecfin"]) for r in runs
              if r["profecini"] and r["profecfin"] and r["profecini"] <= r["profecfin"]}
    employed = set()
    for spell in model.tables["fases"]:
        start, end = spell["altfec"], spell["bajfec"] or dt.datetime(9000, 1, 1)
        if start <= end and spell["empleado"] is not None:
            employed |= {(spell["empleado"], m) for m in _months(max(start, first.replace(day=1)), min(end, last))}
    declared, paid = set(), Counter()
    for batch, rows in _sound(model).items():
        for line in model.lines(model.payslips(batch)) if rows else ():
            declared |= {(line["person"], m) for m in of_run.get(line["run"], ())}
    for slip in model.tables["cabliq"]:
        paid.update((slip["empleado"], m) for m in of_run.get(slip["pronro"], ()))
    got = [tuple(r) for r in jobs.undeclared_employment_months(spark, path).collect()]
    assert len(got) == len(set(got)) and set(got) == {(*key, paid[key]) for key in employed - declared}


def test_alerts_do_not_depend_on_arrival(spark, payroll, scratch):
    path, model, _ = payroll
    want = set()
    for batch, request in model.requests.items():
        filed = request.end + dt.timedelta(days=30)
        want |= {(batch, s["cliqnro"], s["pronro"], s["empleado"], s["cliqfec"], (s["cliqfec"] - filed).days)
                 for s in model.payslips(batch) if s["cliqfec"] and s["cliqfec"] > filed}
    assert {tuple(r) for r in jobs.recalculation_alerts(spark, path).collect()} == want
    tables = inputs.read_inputs(spark, path)
    # Half of each table arrives, the query stops, and the other half arrives before it goes on.
    for half in (0, 1):
        tables.batch_proceso.where(f"bpronro % 2 = {half}").write.mode("append").parquet(f"{scratch}/requests")
        tables.cabliq.where(f"cliqnro % 2 = {1 - half}").write.mode("append").parquet(f"{scratch}/payslips")
        alerts.start_recalculation_alerts(
            spark, f"{scratch}/requests", f"{scratch}/payslips", f"{scratch}/out", f"{scratch}/state", until_done=True).awaitTermination()
    got = [tuple(r) for r in alerts.read_alerts(spark, f"{scratch}/out").collect()]
    assert len(got) == len(want) and set(got) == want


def _steps(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_people_with_several_files(spark):
    # Made-up people. Each file: number, names, date of birth, national id.
    rows = [
        (1, "Pérez", "Soto", "Ana María", "1980-01-01", "11.111.111-1"),
        (2, "PEREZ", None, "ana maria soto", "1980-01-01", None),  # other order of names: too far
        (3, "Perez", "Soto", "Ana Mara", "1980-01-01", None),  # one letter less
        (4, "Peres", "Sotto", "Ana María", "1981-01-01", "11111111-1 "),  # other birth, two letters
        (5, "Muñoz", "", "Li", "1990-05-05", "2-7"), (6, "Munoz", None, "L i", "1990-05-05", ""),
        (7, "Munoz", None, "Luis", "1990-05-05", "2-7"),
        (8, None, None, None, None, None), (9, None, None, None, None, None), (10, "", " ", "..", "1970-01-01", ""),
        (11, "A", None, None, "1970-01-01", "5-5"), (12, "", None, None, "1970-01-01", "5-5"), (13, "AB", None, "C", "1970-01-01", None),
    ]
    table = spark.createDataFrame(
        [(n, 1, a, b, c, None if d is None else ts(d), e, None) for n, a, b, c, d, e in rows], S.FICHA)
    got = {tuple(r) for r in duplicate_person_files(table).collect()}
    assert got == {(1, 1, 3), (3, 1, 3), (4, 1, 3), (5, 5, 3), (6, 5, 3), (7, 5, 3), (11, 11, 3), (12, 11, 3), (13, 11, 3)}
    assert duplicate_person_files(table.limit(0)).count() == 0


def test_many_names_under_one_date_are_not_collected(spark, scratch):
    # Made-up names that share a placeholder date of birth, more than are compared each with each.
    names = ["".join("ABCDEFG"[(n * k + n // k) % 7] for k in (1, 2, 3, 5, 8, 13)) for n in range(500)]
    spark.createDataFrame(
        [("1900-01-01", name, n) for n, name in enumerate(names)], "birth string, name string, fichnro long",
    ).write.parquet(f"{scratch}/files")
    links = similar_names(spark.read.parquet(f"{scratch}/files"), "birth")
    plan = links._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortMergeJoin") == 2, plan
    first = {name: n for n, name in reversed([*enumerate(names)])}
    want = {(first[name], n) for n, name in enumerate(names)}
    want |= {(a, b) for x, a in first.items() for y, b in first.items() if a < b and _steps(x, y) <= 2}
    assert len(first) > 300 and {tuple(r) for r in links.collect()} == want


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_people_of_the_tables(spark, data_root, folder):
    import re
    import unicodedata

    path = os.path.join(data_root, folder)
    files = []
    for r in spark.read.parquet(f"{path}/ficha.parquet").collect():
        name = unicodedata.normalize("NFD", "".join(r[c] or "" for c in ("terape", "terape2", "ternom")).upper())
        files.append((r["fichnro"], r["fecnac"], re.sub(r"[.\s]", "", (r["nrodoc"] or "").upper()), "".join(c for c in name if c.isalpha())))
    group = {f[0]: f[0] for f in files}

    def find(x):
        while group[x] != x:
            x = group[x]
        return x

    for place in (1, 2):  # pairs that agree in birth or id, and in one thing more
        alike = defaultdict(list)
        for f in files:
            if f[place]:
                alike[f[place]].append(f)
        for some in alike.values():
            for i, a in enumerate(some):
                for b in some[:i]:
                    if bool(a[1] and a[1] == b[1]) + bool(a[2] and a[2] == b[2]) + bool(a[3] and b[3] and _steps(a[3], b[3]) <= 2) >= 2:
                        x, y = sorted((find(a[0]), find(b[0])))
                        group[y] = x
    size = Counter(find(f[0]) for f in files)
    want = {(f[0], find(f[0]), size[find(f[0])]) for f in files if size[find(f[0])] > 1}
    assert {tuple(r) for r in jobs.duplicate_person_files(spark, path).collect()} == want and want


def _median(values):
    values = sorted(values)
    return (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_unusual_pay_changes(spark, data_root, folder):
    path, changes, want = os.path.join(data_root, folder), defaultdict(list), set()
    for r in jobs.employee_income_history(spark, path).where("income IS NOT NULL AND prev_income IS NOT NULL").collect():
        changes[r["empleado"]].append((r["income"] - r["prev_income"], r["month"], r["income"], r["prev_income"]))
    for who, rows in changes.items():
        if len(rows) >= 12:
            usual = _median([r[0] for r in rows])
            spread = _median([abs(r[0] - usual) for r in rows])
            want |= {(who, m, a, b, d, float(usual), float(spread)) for d, m, a, b in rows if abs(d - usual) > 5 * spread}
    got = {tuple(r) for r in jobs.unusual_pay_changes(spark, path).collect()}
    assert got == want and want


@pytest.mark.parametrize("folder", FOLDERS)
def test_pay_by_cost_centre(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    model, pay, people = Payroll(read_tables(path)), Counter(), defaultdict(set)
    paid = Counter()
    for r in model.tables["detliq"]:
        paid[r["cliqnro"]] += r["dlimonto"] or 0
    for slip in model.tables["cabliq"]:
        run = model.runs.get(slip["pronro"])
        if not run or not run["profecini"] or not run["profecfin"] or run["profecfin"] < run["profecini"]:
            continue
        first = run["profecini"].replace(hour=0, minute=0, second=0)
        days = [first + dt.timedelta(days=i) for i in range((run["profecfin"].date() - first.date()).days + 1)]
        for day in days:
            codes = [c for s, a, b in model.history[slip["empleado"], 6] if a <= day <= b for c in model.codes[s] if c is not None]
            key = (run["empnro"], day.date().replace(day=1), max(codes, default=None))
            pay[key] += float(paid[slip["cliqnro"]]) / len(days)
            people[key] |= {slip["empleado"]} - {None}
    got = {tuple(r[:3]): (r[3], r[4]) for r in jobs.cost_centre_allocation(spark, path).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: len(v) for k, v in people.items()}
    assert all(abs(v[1] - pay[k]) < 1e-6 * (1 + abs(pay[k])) for k, v in got.items())


def test_impact_of_new_rules(spark, payroll):
    path, model, _ = payroll
    once = {tuple(r.values()): r for r in model.tables["confrep"]}
    proposed = Payroll(model.tables | {"confrep": list(once.values())})
    want = set()
    for batch in model.requests:
        slips = model.payslips(batch)
        people = {s["empleado"] for s in slips}
        a, b = ((m.amounts(batch, slips), m.chosen_codes(batch, people)) for m in (model, proposed))
        for key in {*a[0], *a[1], *b[0], *b[1]}:
            row = (a[0].get(key), b[0].get(key), a[1].get(key), b[1].get(key))
            want |= {(batch, *key, *row)} if row[0] != row[1] or row[2] != row[3] else set()
    got = [tuple(r) for r in jobs.layout_change_impact(spark, path).collect()]
    assert len(got) == len(want) and sorted(got, key=lambda r: nulls_first(*r)) == sorted(want, key=lambda r: nulls_first(*r))
