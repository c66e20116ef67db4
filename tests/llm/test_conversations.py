"""Repairs of made-up conversations, compared with a plain search over all edits."""

import hashlib
import random
from collections import defaultdict

import pytest
from planilla.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def expected(turns):
    """The report on one conversation from all cheapest edits, kept as strings."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    faults, seen = [], set()
    for _, role, text in turns:
        visible = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))

    def then(state, initial):  # states by what may follow: S start, s system turn, u user, a assistant
        return initial if (state, initial) in {("S", "s"), ("S", "u"), ("s", "u"), ("u", "a"), ("a", "u")} else None

    def inserted(best):
        for _ in range(4):
            for state, (cost, audit, said) in list(best.items()):
                for r in "ua":
                    if then(state, r):
                        best[r] = min(best.get(r, (9**9, "", ())), (cost + 5, audit + "I", (*said, f"{'user' if r == 'u' else 'assistant'}:")))
        return best

    best = inserted({"S": (0, "", ())})
    for (_, role, text), fault in zip(turns, faults, strict=True):
        new = {}
        for state, (cost, audit, said) in best.items():
            options = [(cost + 2, audit + "D", said, state)]
            if fault in ("", "truncated"):
                more = 5 if fault else 0
                for name, r, letter, extra in ((role, role[:1], "K", 0), ("user", "u", "R", 1), ("assistant", "a", "R", 1)):
                    if then(state, r):
                        options.append((cost + more + extra, audit + letter, (*said, f"{name}:{text}"), r))
            for *option, state_after in options:
                new[state_after] = min(new.get(state_after, (9**9,)), tuple(option))
        best = inserted(new)
    cost, audit, said = min(v for k, v in best.items() if k in "Sa")
    numbers = {t[0] for t in turns} - {None}
    initials = [t[1][:1] for t in turns]
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost, audit,
        hashlib.sha256("\n".join(said).encode()).hexdigest())


def made_up(count, longest, seed=1):
    rng = random.Random(seed)
    texts = ["Hello.", "Why?", "ok", "", " \n", "Yes!  ", "no.\x85", "a\nb.", "cut off", "é.", *[f"Answer {i}." for i in range(60)]]
    rows = []
    for c in range(count):
        for i in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant"] * 5 + ["system", "tool", None]) if rng.random() < 0.3 else ("user", "assistant")[i % 2]
            rows.append((c, None if rng.random() < 0.03 else i + rng.choice([0, 0, 0, 0, 1, 3]), role, rng.choice([*texts, None]), "x"))
    return rows + rows[:3]


def want(rows):
    turns = defaultdict(list)
    for c, turn, role, text, _ in rows:
        turns[c].append((turn, " " if role is None else role, " " if text is None else text))
    return {c: expected(t) for c, t in turns.items()}


def got(table):
    rows = conversations.repair_reports(table).collect()
    assert len(rows) == len({r[0] for r in rows})
    return {r[0]: tuple(r[1:]) for r in rows}


@pytest.fixture()
def many_tasks(spark):
    """Ranges are dealt to many tasks, however small the table is."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def test_short_conversations(spark):
    rows = made_up(400, 9)
    assert got(spark.createDataFrame(rows, SCHEMA)) == want(rows)


def test_conversations_shared_by_many_tasks(many_tasks):
    rows = made_up(3, 700, 5) + [(r[0] + 10, *r[1:]) for r in made_up(60, 8)] + [(None, *r[1:]) for r in made_up(1, 300, 3)]
    # Long stretches that leave the choice to what follows them.
    rows += [(80, i, "user", f"unfinished {i}", None) for i in range(400)] + [(80, 500, "assistant", "End.", None)]
    rows += [(81, i, "user", "" if i else "Hi.", None) for i in range(400)]
    table = many_tasks.createDataFrame(rows, SCHEMA)
    assert len(conversations.shared_parts(conversations.ordered(table))) > 20
    assert got(table) == want(rows)


def test_repaired_turns_are_sound(many_tasks):
    rows = made_up(50, 30, 9)
    out = defaultdict(list)
    for r in conversations.repaired_turns(many_tasks.createDataFrame(rows, SCHEMA)).orderBy("conv_id", "place").collect():
        out[r["conv_id"]].append(r)
    for c, report in want(rows).items():
        assert "".join(r["edit"] for r in out[c]) == report[-2]
        roles = [r["role"] for r in out[c] if r["edit"] != "D"]
        if roles[:1] == ["system"]:
            roles = roles[1:]
            assert roles
        assert roles == ["user", "assistant"] * (len(roles) // 2)
        assert hashlib.sha256("\n".join(f"{r['role']}:{r['text']}" for r in out[c] if r["edit"] != "D").encode()).hexdigest() == report[-1]


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_reports(none).count() == 0 and conversations.repaired_turns(none).count() == 0
