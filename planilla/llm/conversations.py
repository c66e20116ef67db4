"""Repairing the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn. Damaged ones are mended by edits: a turn is kept,
gets another role or is deleted, and empty turns are inserted. A Viterbi search
over the four states of such a conversation finds the cheapest edits.

Turns are ordered by conversation and dealt to tasks in ranges, so a long
conversation is spread over several. Each task runs its part of a conversation
backwards, from the costs that the turns after it leave for each state. Those are
not known at first, so it starts from speculative costs. Tasks are run again with
the costs that the next part found, until these differ only by a constant from
the ones used, which happens after a few turns as a rule. (Where a long stretch of
turns has no effect on the choice, one more run is needed per part.) Then the
edits are traced forwards; of equally cheap ones the least in ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planilla.llm.storage import saved, small
from planilla.operators.numbering import place_in_order

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLANK = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}

#: States: nothing yet, after the system turn, after a user's and after an assistant's turn.
NEXT_ROLE, NEXT_STATE = "uuau", (2, 2, 3, 2)
#: What it costs to end in each state: inserted turns complete the last pair.
END = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]


class Turn(NamedTuple):
    """A turn with its fault: ``blank``, ``duplicate``, ``truncated`` or none."""

    turn: int | None
    role: str
    text: str
    fault: str


class Part(NamedTuple):
    """A task's part of a conversation: costs after its last turn, state before its first one."""

    after: Costs = END
    state: int = 0
    first: bool = True
    last: bool = True


def level(costs: Costs) -> Costs:
    """The same differences with a least cost of 0."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=100_000)
def step(after: Costs, initial: str, fault: str) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs before a turn, and the best edit and next state from each state.

    Only the differences of ``after`` matter, so few distinct steps occur.
    """
    choices = []
    for state in range(4):
        found = [(DELETE + after[state], "D", state)]
        if fault in ("", "truncated"):
            more = TRUNCATED if fault else 0
            then = NEXT_STATE[state]
            if initial == NEXT_ROLE[state]:
                found.append((KEEP + more + after[then], "K", then))
            elif initial == "s" and state == 0:
                found.append((KEEP + more + after[1], "K", 1))
            found.append((REROLE + more + after[then], "R", then))
        choices.append(found)
    best = [min(found)[0] for found in choices]
    for _ in range(3):  # an inserted turn leads on to the next state before the same turn
        best = [min(c, INSERT + best[NEXT_STATE[q]]) for q, c in enumerate(best)]
    for state, found in enumerate(choices):
        found.append((INSERT + best[NEXT_STATE[state]], "I", NEXT_STATE[state]))
    edits = tuple(min((edit, then) for cost, edit, then in found if cost == best[q]) for q, found in enumerate(choices))
    return level(tuple(best)), edits


def backwards(turns: list[Turn], after: Costs) -> tuple[Costs, list]:
    """Costs before the first turn, and the best edits at each turn."""
    steps = []
    for t in reversed(turns):
        after, edits = step(after, t.role[:1], t.fault)
        steps.append(edits)
    return after, steps[::-1]


def trace(turns: list[Turn], steps: list, part: Part) -> Iterator[tuple[str, Turn | None, str | None]]:
    """The edits in order: letter, the turn they apply to, and the role it has afterwards."""
    state = part.state
    for t, edits in zip(turns, steps, strict=True):
        edit = "I"
        while edit == "I":
            edit, then = edits[state]
            role = None if edit == "D" else t.role if edit == "K" else ROLES[NEXT_ROLE[state]]
            yield edit, None if edit == "I" else t, role
            state = then
    while part.last and END[state]:
        yield "I", None, ROLES[NEXT_ROLE[state]]
        state = NEXT_STATE[state]


def state_after(steps: list, state: int) -> int:
    """The state in which the edits from ``state`` on leave a part."""
    for edits in steps:
        edit = "I"
        while edit == "I":
            edit, state = edits[state]
    return state


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int | None, list[Turn]]]:
    """Task, conversation and turns of each part that a task holds."""
    def rows():
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("_task", "conv_id", "turn", "role", "text", "seen")), strict=True)

    for (task, conversation), some in groupby(rows(), key=lambda r: r[:2]):
        turns, before = [], None
        for _, _, turn, role, text, seen in some:
            visible = text.rstrip(BLANK)
            fault = (
                "blank" if not visible
                else "duplicate" if seen or before == (turn, role, text)
                else "truncated" if visible[-1] not in ".!?" else "")
            turns.append(Turn(turn, role, text, fault))
            before = (turn, role, text)
        yield task, conversation, turns


_END_PART = "task int, conv_id long, before array<int>, states array<int>"


def _ends(known: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Costs before, and state after, a task's first and last conversation, which other tasks may share."""
    held = None
    for n, (task, conversation, turns) in enumerate(_conversations(batches)):
        if n == 0:
            yield _end(known, task, conversation, turns)
        held = (task, conversation, turns) if n else None
    if held:
        yield _end(known, *held)


def _end(known: dict, task: int, conversation: int | None, turns: list[Turn]) -> pa.RecordBatch:
    before, steps = backwards(turns, known.get((task, conversation), END))
    states = [state_after(steps, q) for q in range(4)]
    return pa.RecordBatch.from_arrays(
        [pa.array([task], pa.int32()), pa.array([conversation], pa.int64()), pa.array([list(before)], pa.list_(pa.int32())),
         pa.array([states], pa.list_(pa.int32()))], ["task", "conv_id", "before", "states"])


def shared_parts(placed: DataFrame) -> dict[tuple[int, int | None], Part]:
    """The parts of conversations that several tasks share, with their true costs and states.

    A task shares two conversations at most, so there are no more than twice as
    many parts as tasks.
    """
    known, shared = {}, None
    while True:
        tasks = placed if shared is None else placed.where(F.col("conv_id").eqNullSafe(F.lit(None)) | F.col("conv_id").isin(shared))
        found = {(r["task"], r["conv_id"]): r for r in tasks.mapInArrow(partial(_ends, known), _END_PART).collect()}
        parts = {}
        for task, conversation in sorted(found, key=lambda k: k[0]):
            parts.setdefault(conversation, []).append(task)
        parts = {c: tasks for c, tasks in parts.items() if len(tasks) > 1}
        true = {}
        for conversation, tasks in parts.items():
            for task, following in zip(tasks, tasks[1:], strict=False):
                true[task, conversation] = tuple(found[following, conversation]["before"])
        if all(known.get(k, END) == costs for k, costs in true.items()):
            break
        known, shared = true, [c for c in parts if c is not None]
    out = {}
    for conversation, tasks in parts.items():
        state = 0
        for task in tasks:
            out[task, conversation] = Part(true.get((task, conversation), END), state, task == tasks[0], task == tasks[-1])
            state = found[task, conversation]["states"][state]
    return out


def ordered(conversations: DataFrame) -> DataFrame:
    """Turns in order, dealt to tasks in ranges; ``seen`` marks those whose role and text came up in an earlier turn."""
    rows = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"))
    # A turn without a number comes first.
    place = F.coalesce("turn", F.lit(-(2**63)))
    keys = [F.xxhash64("conv_id", "role", "text").alias("_a"), F.xxhash64("text", "conv_id", "role").alias("_b")]
    firsts = saved(
        rows.select(*keys, place.alias("_place")).groupBy("_a", "_b")
        .agg(F.min("_place").alias("_first"), F.max("_place").alias("_last")).where("_first < _last").drop("_last"))
    marked = rows.select("*", *keys).join(small(firsts), ["_a", "_b"], "left").select(
        *rows.columns, F.coalesce(place > F.col("_first"), F.lit(False)).alias("seen"))
    return place_in_order(marked, "conv_id", ["turn", "role", "text"])


def _turns(parts: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for task, conversation, turns in _conversations(batches):
        part = parts.get((task, conversation), Part())
        edits = list(trace(turns, backwards(turns, part.after)[1], part))
        yield pa.RecordBatch.from_arrays(
            [pa.array([conversation] * len(edits), pa.int64()), pa.array([(task << 33) + i for i in range(len(edits))], pa.int64()),
             pa.array([e for e, _, _ in edits], pa.string()), pa.array([t and t.turn for _, t, _ in edits], pa.int64()),
             pa.array([t and t.fault for _, t, _ in edits], pa.string()), pa.array([r for _, _, r in edits], pa.string()),
             pa.array([t.text if t else "" for _, t, _ in edits], pa.string())],
            ["conv_id", "place", "edit", "turn", "fault", "role", "text"])


def repaired_turns(conversations: DataFrame) -> DataFrame:
    """Every edit that mends the conversations, in the order of ``place`` within ``conv_id``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns play no part.
    ``edit`` is K (kept), R (another role), D (deleted) or I (inserted); ``role``
    is the role afterwards, null for deleted turns. ``turn`` and ``fault`` are
    the original turn's: ``blank``, ``duplicate`` (role and text came up before),
    ``truncated`` (no closing mark) or empty.

    A null role or text counts as one blank. Turns without a number come first;
    turns of the same number are ordered by role and text, so repeated rows stand
    together and all but the first are duplicates. Rows without ``conv_id`` form
    one conversation. An empty table gives no rows. A task holds its part of a
    conversation in memory, which no text or conversation makes larger than the
    partition. Texts count as equal by a 128-bit hash.
    """
    placed = ordered(conversations)
    return placed.mapInArrow(
        partial(_turns, shared_parts(placed)),
        "conv_id long, place long, edit string, turn long, fault string, role string, text string")


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT = "conv_id long, " + ", ".join(f"{c} long" for c in _COUNTS) + ", audit string"
_PIECE = _REPORT + ", task int, whole boolean, least long, most long, opening string, closing string, repaired string"


def _pieces(parts: dict, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A report on each part; a whole conversation's text is replaced by its digest."""
    rows = []
    for task, conversation, turns in _conversations(batches):
        part = parts.get((task, conversation), Part())
        edits = list(trace(turns, backwards(turns, part.after)[1], part))
        numbers = {t.turn for t in turns} - {None}
        initials = [t.role[:1] for t in turns]
        faults = [t.fault for t in turns]
        cost = sum({"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}[e] + TRUNCATED * (e in "KR" and t.fault == "truncated") for e, t, _ in edits)
        text = "\n".join(f"{role}:{t.text if t else ''}" for e, t, role in edits if e != "D")
        whole = part.first and part.last
        rows.append((
            conversation, max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)), cost,
            "".join(e for e, _, _ in edits), task, whole, min(numbers, default=None), max(numbers, default=None),
            initials[0], initials[-1], hashlib.sha256(text.encode()).hexdigest() if whole else None if edits and all(e == "D" for e, _, _ in edits) else text))
        if len(rows) >= 1000 or not whole:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


_NAMES = ["conv_id", *_COUNTS, "audit", "task", "whole", "least", "most", "opening", "closing", "repaired"]
_TYPES = [pa.int64()] * 7 + [pa.string(), pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)], _NAMES)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports on conversations from their parts, which come in order; texts are only hashed."""
    def rows():
        for batch in batches:
            yield from batch.to_pylist()

    for conversation, some in groupby(rows(), key=lambda r: r["conv_id"]):
        total, digest, started, audit, last, most = dict.fromkeys(_COUNTS, 0), hashlib.sha256(), False, [], None, None
        for r in some:
            for c in _COUNTS:
                total[c] += r[c]
            if last is not None:
                total["illegal"] += last + r["opening"] not in ("su", "ua", "au")
            if r["least"] is not None:
                # Numbers missing between the parts, or -1 where both hold the same one; each part counts its own.
                total["gaps"] += 0 if most is None else r["least"] - most - 1 + (r["least"] == most)
                most = r["most"]
            if r["repaired"] is not None:
                digest.update(("\n" * started + r["repaired"]).encode())
                started = True
            last = r["closing"]
            audit.append(r["audit"])
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conversation, **total, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}],
            pa.schema([("conv_id", pa.int64()), *[(c, pa.int64()) for c in _COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())]))


def repair_reports(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what :func:`repaired_turns` does about them.

    ``gaps`` counts the numbers missing between the least and greatest turn.
    ``blank``, ``duplicate`` and ``truncated`` count turns by fault, ``illegal``
    the neighbours whose roles cannot follow each other. ``cost`` and ``audit``
    are the edits' cost and letters in order. ``repaired_sha256`` is the digest of
    the repaired turns as ``role:text`` lines. Odd rows count as they do there.

    Parts of shared conversations are put together in a second step, as a
    stream in which a text is only hashed.
    """
    placed = ordered(conversations)
    pieces = saved(placed.mapInArrow(partial(_pieces, shared_parts(placed)), _PIECE))
    names = ["conv_id", *_COUNTS, "audit"]
    return pieces.where("whole").select(*names, F.col("repaired").alias("repaired_sha256")).unionByName(
        pieces.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "task")
        .mapInArrow(_joined, _REPORT + ", repaired_sha256 string"))
