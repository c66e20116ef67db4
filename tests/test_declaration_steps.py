"""Each step of the declaration, compared with plain Python over the same tables.

The expected rows come from ``model``, which knows nothing of the library's
tables of slots.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from helpers import normalise, spark_rows
from model import CODES, ON_EVERY_LINE, ON_NORMAL_LINES, OTHER_ON_LEAVE, Payroll, read_tables
from planilla import jobs

AMOUNT_SLOTS = sorted({10, 18, 26, 33, *ON_EVERY_LINE, *ON_NORMAL_LINES, *OTHER_ON_LEAVE, 100, 101, 102,
                       2027, 2029, 2097, 2098, 2100, 2102})
CODE_SLOTS = sorted({*CODES, 26, 37})


class Steps:
    """Per step, the rows that it should give."""

    def __init__(self, path: str):
        self.model = model = Payroll(read_tables(path))
        self.slips = {b: model.payslips(b) for b in model.requests}
        self.people = {b: {s["empleado"] for s in slips} for b, slips in self.slips.items()}
        self.rows = {b: model.amount_rows(b, slips) for b, slips in self.slips.items()}
        self.amounts = {b: model.amounts(b, slips) for b, slips in self.slips.items()}
        self.codes = {b: model.chosen_codes(b, people) for b, people in self.people.items()}
        self.lines = {b: model.lines(slips) for b, slips in self.slips.items()}
        self.declared = {b: x for b, x in self.lines.items() if not any(r["id"] is not None and "-" not in r["id"] for r in x)}

    def _mapped(self, *sources):
        return [(b, s["empleado"], slot, v) for b, rows in self.rows.items() for s, source, slot, _, _, v in rows if source in sources]

    def map_concepts(self):
        return self._mapped("item")

    def map_accumulators(self):
        return self._mapped("total")

    def union_amounts(self):
        return self._mapped("item", "total")

    def sum_slot_amounts(self):
        return [(b, *key, v) for b, found in self.amounts.items() for key, v in found.items()]

    def declared_amount_breakdown(self):
        groups = defaultdict(list)
        for b, rows in self.rows.items():
            for s, _, slot, kind, value, v in rows:
                groups[b, s["empleado"], slot, s["pronro"], kind, value].append(v)
        return [(*key, len(vs), sum(v for v in vs if v is not None) if any(v is not None for v in vs) else None) for key, vs in groups.items()]

    def batch_slot_totals(self):
        groups = defaultdict(list)
        for b, _, slot, v in self.sum_slot_amounts():
            groups[b, slot] += [] if v is None else [v]
        return [(*key, sum(vs) if vs else None, len(vs)) for key, vs in groups.items()]

    def top_earners_per_batch(self):
        out = []
        for b, found in self.amounts.items():
            ranked = sorted(((-v, who) for (who, slot), v in found.items() if slot == 10 and v is not None), key=lambda x: (x[0], x[1] or 0))
            out += [(b, i, who, -v) for i, (v, who) in enumerate(ranked[:10], 1)]
        return out

    def taxable_pension_income(self):
        return [(who, v) for (who, slot), v in self.amounts[min(self.model.requests)].items() if slot == 27]

    def restrict_facts(self):
        found, out = defaultdict(list), []
        for r in self.model.tables["detliq"]:
            found[r["cliqnro"]].append(("detliq", r["cliqnro"], r["concnro"], r["dlimonto"], r["dlicant"]))
        for r in self.model.tables["acu_liq"]:
            found[r["cliqnro"]].append(("acu_liq", r["cliqnro"], r["acunro"], r["almonto"], None))
        for b, slips in self.slips.items():
            out += [(b, *fact) for s in slips for fact in found[s["cliqnro"]]]
        return out

    def _codes(self, which):
        return [(b, *row) for b, people in self.people.items() for row in self.model.code_rows(b, people)[which]]

    def structure_codes_as_of(self):
        return self._codes(0)

    def constant_codes(self):
        return self._codes(1)

    def union_codes(self):
        return self._codes(0) + self._codes(1)

    def max_slot_codes(self):
        return [(b, *key, code) for b, found in self.codes.items() for key, code in found.items()]

    def ambiguous_structure_codes(self):
        groups = defaultdict(set)
        for b, who, slot, code in self.union_codes():
            groups[b, who, slot] |= {code} - {None}
        return [(*key, len(codes), max(codes, key=str.encode)) for key, codes in groups.items() if len(codes) > 1]

    def _employees(self):
        return [(b, who) for b, people in self.people.items() for who in people]

    def widen_amounts(self):
        return [(b, who, *[self.amounts[b].get((who, s)) for s in AMOUNT_SLOTS]) for b, who in self._employees()]

    def widen_codes(self):
        return [(b, who, *[self.codes[b].get((who, s)) for s in CODE_SLOTS]) for b, who in self._employees()]

    def allowance_tranche(self):
        return [(b, who, {1: "A", 2: "B", 3: "C"}.get(self.amounts[b].get((who, 18)), "D")) for b, who in self._employees()]

    def code_columns(self):
        def value(b, who, slot):
            code = self.codes[b].get((who, slot))
            return CODES[slot] if code is None else code

        slots = (11, 12, 99, 105, 62, 67, 75, 83, 95, 96)
        return [(b, who, *[value(b, who, s) for s in slots], (self.codes[b].get((who, 37)) or "")[:40]) for b, who in self._employees()]

    def append_leave_lines(self):
        out = []
        for b, slips in self.slips.items():
            for s in slips:
                out += [(b, s["cliqnro"], s["pronro"], s["empleado"], *move) for move in self.model.moves(s)]
        return out

    def leave_segments(self):
        return [(b, slip, leave, run, who, 3, a, z) for b, slips in self.slips.items() for s in slips
                for slip, leave, run, who, a, z in self.model.leave_lines(s)]

    def classify_lines(self):
        return [(*row, int(row[4] != 0), row[4]) for row in self.append_leave_lines()]

    def _lines_with(self, values):
        return [(row[0], row[1], *row[3:7], *values(self.amounts[row[0]], self.codes[row[0]], row[3], row[4])) for row in self.append_leave_lines()]

    def primary_line_amounts(self):
        return self._lines_with(lambda a, c, who, move: [(a.get((who, s)) or 0) if move == 0 else 0 for s in (22, 28, 64, 70, 84, 90)])

    def leave_line_amounts(self):
        return self._lines_with(lambda a, c, who, move: [
            a.get((who, s + 2000 if move == 3 else s)) or 0 for s in (27, 29, 97, 98, 100, 102)])

    def attach_identity(self):
        people = self.model.people
        names = ("terape", "terape2", "ternom", "tersex", "nacionaldefault")
        return [(b, x["slip"], x["run"], x["person"], x["move"], x["from"], x["to"], x["company"],
                 *[people[x["person"]][n] for n in names], x["id"]) for b, lines in self.lines.items() for x in lines]

    def number_lines(self):
        return [(b, i, x["person"], x["run"], x["move"], x["from"], x["to"], x["slip"], x["id"])
                for b, lines in self.lines.items() for i, x in enumerate(lines, 1)]

    def declaration_lines(self):
        return [(b, x["person"], i, x["slip"], x["run"], x["company"], None if x["id"] is None else x["id"].split("-")[0],
                 None if x["id"] is None else x["id"][-1:], int(x["move"] != 0), x["move"], x["from"], x["to"])
                for b, lines in self.declared.items() for i, x in enumerate(lines, 1)]

    def order_report(self):
        return [(r[0], r[2], r[1], r[9]) for r in self.declaration_lines()]

    def write_report(self):
        return [(b, len(lines)) for b, lines in self.declared.items() if lines]

    def employee_declaration_history(self):
        found = defaultdict(list)
        for r in self.declaration_lines():
            found[r[1]].append((r[0], r[9]))
        return [(who, len({b for b, _ in x}), len(x), sum(m == 3 for _, m in x), min(x)[0], max(x)[0]) for who, x in found.items()]

    def batch_summary(self):
        out = []
        for b, slips in self.slips.items():
            moves = Counter(x["move"] for x in self.declared.get(b, ()))
            kept = {x["slip"] for x in self.lines[b]}
            out.append((b, len(slips), len({s["empleado"] for s in slips} - {None}), moves.total(), moves[0], moves[1], moves[3],
                        sum(s["cliqnro"] not in kept for s in slips)))
        return out

    def _totals(self, key, values):
        sums = defaultdict(lambda: [0, 0, 0, 0])
        for b, lines in self.declared.items():
            for x in lines:
                a, c = self.amounts[b], self.codes[b]
                row = [1, *values(lambda s, a=a, x=x: a.get((x["person"], s)) or 0, x["move"])]
                group = (b, key(a.get((x["person"], 26)), lambda s, c=c, x=x: c.get((x["person"], s))))
                sums[group] = [p + q for p, q in zip(sums[group], row, strict=True)]
        return [(*k, *v) for k, v in sums.items()]

    def pension_fund_totals(self):
        return self._totals(
            lambda amount, code: Decimal((code(26) or "0").strip()) if amount is None else amount,
            lambda a, move: [a(2027 if move == 3 else 27), a(28) if move == 0 else 0, a(2029 if move == 3 else 29)])

    def health_institution_totals(self):
        return self._totals(lambda _, code: "0" if code(75) is None else code(75), lambda a, move: [a(70) if move == 0 else 0, a(77), a(80)])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def steps(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, Steps(path)


def _plain(rows):
    """Amounts as decimals, so that 0 and 0.0000 are alike."""
    return normalise(rows)


@pytest.mark.parametrize("name", sorted(n for n in vars(Steps) if not n.startswith("_")))
def test_step(spark, steps, name):
    path, expected = steps
    job = getattr(jobs, name)(spark, path)
    money = [i for i, (_, kind) in enumerate(job.dtypes) if kind.startswith("decimal")]
    want = [tuple(Decimal(v) if i in money and v is not None else v for i, v in enumerate(row)) for row in getattr(expected, name)()]
    got = spark_rows(job)
    assert len(got) == len(want) > 0
    assert got == _plain(want)


def test_failed_batches(spark, steps):
    path, expected = steps
    got = jobs.failed_batches(spark, path).collect()
    assert {r["bpronro"] for r in got} == expected.model.failed() and all(r["reason"] for r in got)
