"""The declaration worked out row by row in plain Python, to check the Spark jobs against.

Slot numbers are written out here by hand. A column's slot is its place among
the columns from ``rut`` to ``CentroCosto`` (without ``renta_imp``, slot 10).
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal

import duckdb

ZERO = Decimal(0)
OPEN = dt.datetime(2100, 12, 31)

#: Amounts that every line shows, by place; place 33 shows slot 24.
ON_EVERY_LINE = [
    13, 19, 20, 21, 23, 24, 30, 31, 32, 38, 39, 63, 65, 66, 68, 69, 71, 72, 73, 74, 77, 78, 79, 80, 81, 82,
    85, 86, 87, 88, 89, 91, 92, 93, 94,
]
ON_NORMAL_LINES = [22, 28, 64, 70, 84, 90]
#: Leave lines read these from their slot + 2000.
OTHER_ON_LEAVE = [27, 29, 97, 98]
CODES = {11: None, 12: None, 99: None, 105: None, 62: "0", 67: "0", 75: "0", 83: "0", 95: "0", 96: "0"}
CONSTANTS = (
    {25: "N", 76: "0", 34: 0, 55: 0, 58: 0, 59: 0, 60: 0, 61: 0, 103: 0, 35: None, 36: None, 56: None, 57: None, 104: None}
    | {place: 0 for place in range(40, 50)} | {place: "" for place in range(50, 55)}
)


def integer(text: str) -> int | None:
    text = text.strip(" ")
    if text == "":
        return 0
    return int(text) if re.fullmatch("[+-]?[0-9]+", text) and abs(int(text)) < 2**31 else None


def day(text: str) -> dt.datetime | None:
    try:
        d, m, y = (int(x) for x in re.fullmatch("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text).groups())
        return dt.datetime(y, m, d)
    except (AttributeError, ValueError):
        return None


def number(text: str) -> Decimal | None:
    text = text.strip(" ")
    return Decimal(text) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text) else None


def nulls_first(*values):
    return tuple((v is not None, v if v is not None else 0) for v in values)


def check_character(digits: str) -> str:
    rest = 11 - sum(int(d) * (2 + i % 6) for i, d in enumerate(reversed(digits))) % 11
    return {11: "0", 10: "K"}.get(rest, str(rest))


def read_tables(path: str) -> dict[str, list[dict]]:
    out = {}
    for table in ("batch_proceso", "proceso", "confrep", "estr_cod", "tercero", "ter_doc", "fases", "emp_lic",
                  "his_estructura", "cabliq", "detliq", "acu_liq"):
        found = duckdb.connect().execute(f"SELECT * FROM read_parquet('{path}/{table}.parquet')")
        names = [c[0] for c in found.description]
        out[table] = [dict(zip(names, row, strict=True)) for row in found.fetchall()]
    return out


class Request:
    def __init__(self, batch: int, text: str | None):
        fields = (text or "").split("@")
        self.batch, self.valid = batch, False
        if text is None or len(fields) != 6:
            return
        self.title, self.tokens = fields[0], set(fields[1].split(","))
        self.company, self.start, self.end, self.kind = integer(fields[2]), day(fields[3]), day(fields[4]), integer(fields[5])
        self.valid = None not in (self.company, self.start, self.end, self.kind)
        self.layout = {2: 256, 3: 257}.get(self.kind, 186)

    @property
    def runs(self) -> frozenset[str]:
        return frozenset(t for t in self.tokens if re.fullmatch("-?[0-9]+", t) and str(int(t)) == t)


class Payroll:
    """All tables, with what the declaration reads from them."""

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = tables
        requests = [Request(r["bpronro"], r["bprcparam2"]) for r in tables["batch_proceso"]]
        self.requests = {r.batch: r for r in requests if r.valid}
        self.undecoded = {r["bpronro"] for r in tables["batch_proceso"] if r["bprcparam2"] is not None} - set(self.requests)
        self.runs = {r["pronro"]: r for r in tables["proceso"]}
        self.people = {r["ternro"]: r for r in tables["tercero"]}
        self.ids, self.spells, self.leaves, self.history = (defaultdict(list) for _ in range(4))
        self.facts, self.codes, self.slips_of_run = defaultdict(list), defaultdict(list), defaultdict(list)
        for r in tables["ter_doc"]:
            if r["tidnro"] == 1:
                self.ids[r["ternro"]].append(r["nrodoc"])
        for r in tables["fases"]:
            self.spells[r["empleado"]].append(r["altfec"])
        for r in tables["emp_lic"]:
            self.leaves[r["empleado"]].append((r["emp_licnro"], r["elfechadesde"], r["elfechahasta"]))
        for r in tables["his_estructura"]:
            self.history[r["ternro"], r["tenro"]].append((r["estrnro"], r["htetdesde"], r["htethasta"] or OPEN))
        for r in tables["estr_cod"]:
            self.codes[r["estrnro"]].append(r["nrocod"])
        for r in tables["detliq"]:
            if r["conccod"] is not None:
                self.facts[r["cliqnro"]].append(("item", integer(r["conccod"]), r["dlimonto"], r["dlicant"]))
        for r in tables["acu_liq"]:
            self.facts[r["cliqnro"]].append(("total", r["acunro"], r["almonto"], None))
        for r in tables["cabliq"]:
            if r["pronro"] is not None:
                self.slips_of_run[str(r["pronro"])].append(r)
        self.rules = defaultdict(list)
        for r in tables["confrep"]:
            self.rules[r["repnro"], r["conftipo"].rstrip(" ").upper()].append(r)

    def payslips(self, batch: int, until: dt.datetime | None = None) -> list[dict]:
        slips = [s for t in self.requests[batch].tokens for s in self.slips_of_run[t]]
        return [s for s in slips if until is None or (s["cliqfec"] is not None and s["cliqfec"] <= until)]

    def amount_rows(self, batch: int, slips: list[dict]) -> list[tuple]:
        """Every fact that a rule of the batch reads: payslip, source, slot, rule and value."""
        layout, by_value, out = self.requests[batch].layout, defaultdict(list), []
        for source, kind, measure in (("item", "CO", 2), ("item", "PCO", 3), ("item", "CCO", 3), ("total", "AC", 2)):
            for r in self.rules[layout, kind]:
                by_value[source, r["confval"]].append((r["confnrocol"], kind, measure))
        for slip in slips:
            for fact in self.facts[slip["cliqnro"]]:
                if fact[1] is not None:
                    out += [(slip, fact[0], slot, kind, fact[1], fact[measure]) for slot, kind, measure in by_value[fact[0], fact[1]]]
        return out

    def amounts(self, batch: int, slips: list[dict]) -> dict:
        """(employee, slot): absolute value of the sum, None where all values are null."""
        values = defaultdict(list)
        for slip, _, slot, _, _, value in self.amount_rows(batch, slips):
            values[slip["empleado"], slot].append(value)
        known = {key: [v for v in found if v is not None] for key, found in values.items()}
        return {key: abs(sum(found)) if found else None for key, found in known.items()}

    def code_rows(self, batch: int, employees: set) -> tuple[set[tuple], set[tuple]]:
        """(employee, slot, code) from the structure history and from constants."""
        request, history, constants = self.requests[batch], set(), set()
        for person in employees:
            for r in self.rules[request.layout, "TE"]:
                for structure, start, end in self.history[person, r["confval"]] if person is not None else ():
                    if start <= request.end <= end:
                        history |= {(person, r["confnrocol"], code) for code in self.codes[structure]}
            for r in self.rules[request.layout, "CTE"]:
                blank = (r["confval2"] or "").strip(" ") == ""
                number = None if r["confval"] is None else str(r["confval"])
                constants.add((person, r["confnrocol"], number if blank else r["confval2"]))
        return history, constants

    def chosen_codes(self, batch: int, employees: set) -> dict:
        """(employee, slot): the greatest code."""
        found = defaultdict(list)
        for rows in self.code_rows(batch, employees):
            for person, slot, code in rows:
                found[person, slot] += [] if code is None else [code]
        return {key: max(codes, key=lambda c: c.encode()) if codes else None for key, codes in found.items()}

    def leave_lines(self, slip: dict) -> list[tuple]:
        """Payslip, leave, run, employee and dates of each leave that starts or ends in the run's period."""
        run = self.runs.get(slip["pronro"], {})
        first, last = run.get("profecini"), run.get("profecfin")
        if first is None or last is None:
            return []
        return [
            (slip["cliqnro"], leave, slip["pronro"], slip["empleado"], max(a, first), last if b is None else min(b, last))
            for leave, a, b in self.leaves[slip["empleado"]] if first <= a <= last or (b is not None and first <= b <= last)]

    def moves(self, slip: dict) -> list[tuple]:
        """Movement and dates of the payslip's own line and of its leave lines."""
        run = self.runs.get(slip["pronro"], {})
        first, last = run.get("profecini"), run.get("profecfin")
        hires = [d for d in self.spells[slip["empleado"]] if first is not None and last is not None and first <= d <= last]
        own = (1, min(hires), None) if hires and slip["empleado"] is not None else (0, None, None)
        return [own, *[(3, *x[4:]) for x in self.leave_lines(slip) if slip["empleado"] is not None]]

    def lines(self, slips: list[dict]) -> list[dict]:
        """The payslips' movement lines that have a run, a person and a national id."""
        out = []
        for slip in slips:
            run, person = self.runs.get(slip["pronro"]), slip["empleado"]
            if run is not None and person in self.people:
                out += [
                    {"person": person, "run": slip["pronro"], "slip": slip["cliqnro"], "company": run["empnro"], "move": m,
                     "from": a, "to": b, "id": doc} for m, a, b in self.moves(slip) for doc in self.ids[person]]
        return sorted(out, key=lambda x: nulls_first(x["person"], x["run"], x["move"], x["from"], x["to"], x["slip"], x["id"]))

    def report(self, batch: int, until: dt.datetime | None = None) -> list[dict] | None:
        """The batch's declaration rows with their values by place; None if the batch fails."""
        request, slips = self.requests[batch], self.payslips(batch, until)
        lines, amounts = self.lines(slips), self.amounts(batch, slips)
        employees = {s["empleado"] for s in slips}
        codes = self.chosen_codes(batch, employees)
        if any(x["id"] is not None and "-" not in x["id"] for x in lines) or any(
            amounts.get((e, 26)) is None and codes.get((e, 26)) is not None and number(codes[e, 26]) is None for e in employees
        ):
            return None
        rows = []
        for place, x in enumerate(lines, 1):
            who, person, leave = x["person"], self.people[x["person"]], x["move"] == 3

            def amount(slot, who=who):
                return amounts.get((who, slot)) or ZERO

            def code(slot, who=who):
                return codes.get((who, slot))

            values = dict(CONSTANTS)
            values |= {s: amount(s) for s in ON_EVERY_LINE} | {33: amount(24)}
            values |= {s: amount(s) if x["move"] == 0 else ZERO for s in ON_NORMAL_LINES}
            values |= {s: amount(s + 2000 if leave else s) for s in OTHER_ON_LEAVE}
            values |= {s: default if code(s) is None else code(s) for s, default in CODES.items()}
            income = amount(2100 if leave else 100)
            insured = (code(11) or "").rstrip(" ").upper() == "IPS" and income != 0
            values |= {
                100: income if insured or leave else ZERO, 101: amount(101) if insured else ZERO,
                102: amount(2102 if leave else 102) if insured or leave else ZERO,
                1: None if x["id"] is None else x["id"].split("-")[0], 2: None if x["id"] is None else x["id"][-1:],
                3: person["terape"], 4: person["terape2"], 5: person["ternom"], 6: "M" if person["tersex"] == -1 else "F",
                7: 0 if person["nacionaldefault"] == -1 else 1, 8: request.kind,
                9: f"{request.start.month}{request.start.year}", 10: f"{request.end.month}{request.end.year}",
                14: 0 if x["move"] == 0 else 1, 15: x["move"], 16: x["from"], 17: x["to"],
                18: {1: "A", 2: "B", 3: "C"}.get(amounts.get((who, 18)), "D"),
                26: amounts[who, 26] if amounts.get((who, 26)) is not None else number(code(26) or "0"),
                37: (code(37) or "")[:40],
            }
            rows.append({"num_linea": place, "person": who, "company": x["company"], "renta_imp": amount(10), **values})
        return rows

    def failed(self) -> set[int]:
        return self.undecoded | {b for b in self.requests if self.report(b) is None}
