"""Calendar, window and approximate jobs against brute-force Python over the tables."""

from __future__ import annotations

import collections
import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from planilla import jobs

FOLDERS = ["sf0.01", "odd"]


def _table(path: str, name: str, cols: str = "*") -> list[tuple]:
    con = duckdb.connect()
    return con.execute(f"SELECT {cols} FROM read_parquet('{path}/{name}.parquet')").fetchall()


def _calendar(path):
    rows = _table(path, "proceso", "min(profecini), max(profecfin)")[0]
    first = rows[0].date().replace(day=1)
    last = rows[1].date().replace(day=1)
    months = []
    m = first
    while m <= last:
        months.append(m)
        m = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return months


def _month_end(m: dt.date) -> dt.date:
    return (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merged_leave_intervals(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    leaves = collections.defaultdict(list)
    for _, emp, start, end, _ in _table(path, "emp_lic"):
        if emp is not None and (end is None or end >= start):
            leaves[emp].append((start, end))
    far = dt.datetime.max
    want = []
    for emp, items in leaves.items():
        items.sort(key=lambda x: (x[0], x[1] or far))
        cur = None
        for s, e in items:
            e2 = e or far
            if cur and s - dt.timedelta(hours=24) <= cur[1]:
                cur = [cur[0], max(cur[1], e2), cur[2] + 1]
            else:
                if cur:
                    want.append((emp, cur[0], None if cur[1] == far else cur[1], cur[2]))
                cur = [s, e2, 1]
        want.append((emp, cur[0], None if cur[1] == far else cur[1], cur[2]))
    got = spark_rows(jobs.merged_leave_intervals(spark, path))
    assert got == sorted(want, key=lambda r: (r[0], r[1]))


@pytest.mark.parametrize("folder", FOLDERS)
def test_leave_days_per_month(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    months = _calendar(path)
    lo, hi = months[0], _month_end(months[-1])
    days = collections.defaultdict(set)
    for _, emp, start, end, _ in _table(path, "emp_lic"):
        if emp is None or (end and end < start):
            continue
        d0 = max(start.date(), lo)
        d1 = min(end.date() if end else hi, hi)
        while d0 <= d1:
            days[emp].add(d0)
            d0 += dt.timedelta(days=1)
    counts = collections.Counter()
    for emp, ds in days.items():
        for d in ds:
            counts[(emp, d.replace(day=1))] += 1
    want = sorted((e, m, n) for (e, m), n in counts.items())
    got = spark_rows(jobs.leave_days_per_month(spark, path))
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_monthly_headcount(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    months = _calendar(path)
    spells = [r for r in _table(path, "fases") if r[0] is not None]
    want = []
    for m in months:
        start = dt.datetime.combine(m, dt.time())
        end = dt.datetime.combine(_month_end(m), dt.time.max)
        head = {e for e, a, b in spells if (b is None or b >= a) and a <= end
                and (b is None or b >= start)}
        hires = {e for e, a, b in spells if a.date().replace(day=1) == m}
        exits = {e for e, a, b in spells if b is not None and b.date().replace(day=1) == m}
        want.append((m, len(head), len(hires), len(exits)))
    assert spark_rows(jobs.monthly_headcount(spark, path)) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_overlapping_structure_history(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    groups = collections.defaultdict(list)
    far = dt.datetime.max
    for ternro, tenro, _, start, end in _table(path, "his_estructura"):
        groups[(ternro, tenro)].append((start, end or far))
    want = []
    for key, rows in groups.items():
        n = 0
        for i, (s1, e1) in enumerate(rows):
            if e1 < s1:
                continue
            if any(j != i and e2 >= s2 and s1 <= e2 and s2 <= e1
                   for j, (s2, e2) in enumerate(rows)):
                n += 1
        if n:
            want.append((*key, n))
    assert spark_rows(jobs.overlapping_structure_history(spark, path)) == sorted(want)


def test_top_earners_match_a_full_sort(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    amounts = jobs.sum_slot_amounts(spark, path).where("confnrocol = 10 AND valor IS NOT NULL")
    per_batch = collections.defaultdict(list)
    for r in amounts.collect():
        per_batch[r["bpronro"]].append((r["valor"], r["empleado"]))
    want = []
    for b, rows in per_batch.items():
        rows.sort(key=lambda x: (-x[0], x[1]))
        want += [(b, i + 1, e, v) for i, (v, e) in enumerate(rows[:10])]
    assert spark_rows(jobs.top_earners_per_batch(spark, path)) == sorted(want)


def test_approximate_jobs_meet_their_bounds(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    pay = jobs.select_payslips(spark, path)
    exact = {r[0]: r[1] for r in pay.groupBy("bpronro").agg(
        F.countDistinct("empleado")).collect()}
    for r in jobs.approx_distinct_employees(spark, path).collect():
        assert abs(r["employees"] - exact[r["bpronro"]]) <= 0.05 * max(exact[r["bpronro"]], 1)

    values = collections.defaultdict(list)
    amounts = jobs.sum_slot_amounts(spark, path).where("confnrocol = 10 AND valor IS NOT NULL")
    for r in amounts.collect():
        values[r["bpronro"]].append(float(r["valor"]))
    for r in jobs.approx_income_quantiles(spark, path).collect():
        vs = sorted(values[r["bpronro"]])
        n = len(vs)
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1

    det = _table(path, "detliq", "concnro")
    total = len(det)
    counts = collections.Counter(r[0] for r in det)
    got = {r["concnro"]: r["rows"] for r in jobs.approx_frequent_pay_items(spark, path).collect()}
    for item, c in counts.items():
        if c >= 0.02 * total:
            assert abs(got[item] - c) <= 0.001 * total
        if c < 0.019 * total:
            assert item not in got


def test_sampled_payslip_audit(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    pay = {(r["bpronro"], r["cliqnro"]): r["empleado"]
           for r in jobs.select_payslips(spark, path).collect()}
    sizes = collections.Counter(b for b, _ in pay)
    first = spark_rows(jobs.sampled_payslip_audit(spark, path))
    second = spark_rows(jobs.sampled_payslip_audit(spark, path))
    assert first == second
    assert len(set((b, c) for b, c, _ in first)) == len(first)
    per_batch = collections.Counter(b for b, _, _ in first)
    for b, n in sizes.items():
        assert per_batch[b] == min(20, n)
    assert all(pay[(b, c)] == e for b, c, e in first)
