"""Repair the structure of chat conversations with a generalised LR parser.

A conversation should be an optional system turn and then pairs of a user's and an
assistant's turn, or nothing.  The parser reads the turns in order and may delete a turn,
give it another role or insert an empty one, each at a price.  All ways to go on are kept
at once in a graph-structured stack: stacks with equal tops are merged and the cheapest
stays, the one whose edits come first in the alphabet among equals.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5

# conversation: nothing | pairs | s pairs        pairs: pair | pairs pair        pair: u a
# The parser's states, by the symbol on top of the stack, and where each next turn leads.
SHIFTS = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("pairs", "u"): "user",
          ("user", "a"): "assistant"}
ACCEPTING = ("start", "pairs")


class Stack(NamedTuple):
    """A stack, linked from its top down, and the cheapest edits that lead to it.

    ``order`` compares edits of equal cost without reading them again: the rank of those up to the last
    turn read, and the ones since.
    """
    state: str
    below: Stack | None
    cost: int
    order: tuple[int, str]
    edits: tuple | None  # ((edit, role initial), earlier edits)


def _keep_least(tops: dict[str, Stack], stack: Stack) -> bool:
    known = tops.get(stack.state)
    if known and (known.cost, known.order) <= (stack.cost, stack.order):
        return False
    tops[stack.state] = stack
    return True


def _edited(stack: Stack, edit: str, cost: int, role: str = "") -> Stack:
    return stack._replace(cost=stack.cost + cost, order=(stack.order[0], stack.order[1] + edit),
                          edits=((edit, role), stack.edits))


def _shift(stack: Stack, role: str, edit: str, cost: int) -> Stack | None:
    """The stack after a turn of this role, with a finished pair reduced; None if it can't follow."""
    state = SHIFTS.get((stack.state, role))
    if state is None:
        return None
    edited = _edited(stack, edit, cost, role)
    if state != "assistant":
        return edited._replace(state=state, below=stack)
    under = stack.below  # what the pair stands on
    return edited._replace(state="pairs", below=under.below if under.state == "pairs" else under)


def _insert(tops: dict[str, Stack]) -> None:
    """Add every stack that inserted turns lead to."""
    waiting = list(tops.values())
    while waiting:
        stack = waiting.pop()
        for role in ROLES:
            after = _shift(stack, role, INSERT, COSTS[INSERT])
            if after and _keep_least(tops, after):
                waiting.append(after)


def parse(turns: str) -> tuple[int, str, str]:
    """Cost, edits and role initials of the cheapest repair.

    Each character is a turn: its role's initial (s, u, a or x for others), as a capital if the turn is cut
    off, or - if it must go.  Role initials are given for each edit, blank for a deletion.
    """
    tops = {"start": Stack("start", None, 0, (0, ""), None)}
    _insert(tops)
    for turn in turns:
        role, extra = turn.lower(), TRUNCATED_COST * turn.isupper()
        after: dict[str, Stack] = {}
        for stack in tops.values():
            _keep_least(after, _edited(stack, DELETE, COSTS[DELETE], " "))
            if turn == "-":
                continue
            ways = [(role, KEEP), *((other, REROLE) for other in ROLES if other != role)]
            for new_role, edit in ways:
                shifted = _shift(stack, new_role, edit, COSTS[edit] + extra)
                if shifted:
                    _keep_least(after, shifted)
        rank = {order: i for i, order in enumerate(sorted({stack.order for stack in after.values()}))}
        tops = {state: stack._replace(order=(rank[stack.order], "")) for state, stack in after.items()}
        _insert(tops)
    best = min((tops[state] for state in ACCEPTING if state in tops), key=lambda stack: (stack.cost, stack.order))
    edits, link = [], best.edits
    while link:
        edits.append(link[0])
        link = link[1]
    return best.cost, "".join(e for e, _ in reversed(edits)), "".join(r for _, r in reversed(edits))


_parse_known = lru_cache(maxsize=1 << 16)(parse)  # short conversations are much alike


def describe(roles: list[str], texts: list[str]) -> tuple[str, list[int]]:
    """The turns as ``parse`` reads them, and the number of blank, repeated and cut-off ones.

    A turn counts for its first fault only.
    """
    seen, marks, faults = set(), [], [0, 0, 0]
    for role, text in zip(roles, texts):
        words = text.rstrip(WHITESPACE)
        mark = role[:1] if role[:1] in ("s", "u", "a") else "x"
        fault = 0 if not words else 1 if (role, text) in seen else 2 if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault is not None:
            faults[fault] += 1
            mark = mark.upper() if fault == 2 else "-"
        marks.append(mark)
    return "".join(marks), faults


def mend(roles: list[str], texts: list[str]) -> dict:
    """The repaired turns of one conversation, what was wrong with it and what was done."""
    marks, (blank, duplicate, truncated) = describe(roles, texts)
    cost, edits, initials = (parse if len(marks) > 64 else _parse_known)(marks)
    at, turns = 0, []
    for edit, initial in zip(edits, initials):
        if edit == INSERT:
            turns.append({"role": ROLES[initial], "text": ""})
            continue
        if edit != DELETE:
            turns.append({"role": roles[at] if edit == KEEP else ROLES[initial], "text": texts[at]})
        at += 1
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return {"blank": blank, "duplicate": duplicate, "truncated": truncated, "illegal": illegal, "cost": cost,
            "edits": edits, "turns": turns}


_RESULT = pa.schema([
    ("conv_id", pa.int64()), ("gaps", pa.int64()), *((name, pa.int64()) for name in (
        "blank", "duplicate", "truncated", "illegal", "cost")),
    ("edits", pa.string()), ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
_BATCH_CHARS = 1 << 22


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 1024).columns))


def _mend_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, chars = [], 0
    for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
        _, numbers, roles, texts = map(list, zip(*rows))
        numbers = {n for n in numbers if n is not None}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        out.append({"conv_id": conv_id, "gaps": gaps, **mend(roles, texts)})
        chars += sum(map(len, texts)) + 1000
        if chars > _BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(out, _RESULT)
            out, chars = [], 0
    yield pa.RecordBatch.from_pylist(out, _RESULT)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: its repaired turns, its faults, and the edits made at what cost.

    ``turns`` has conv_id, turn, role and text.  They are read by turn number, those without one first, and
    by role and text where numbers repeat.  A blank turn, or one that repeats an earlier role and text, is
    deleted.  A null role or text counts as empty; a role other than system, user and assistant, by its
    initial, is not kept.  ``gaps`` counts missing turn numbers.  Conversations of the table
    ``conversations`` without any turn are returned as empty ones.

    A conversation is parsed by one task, in order, which holds its turns.
    """
    ordered = (turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long").alias("turn"),
                            F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text"))
    schema = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
              "edits string, turns array<struct<role: string, text: string>>")
    mended = ordered.mapInArrow(_mend_all, schema)
    if conversations is None:
        return mended
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = [F.coalesce(name, F.lit(0)).cast("long").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(mended, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("edits", F.lit("")).alias("edits"),
        F.coalesce("turns", F.array().cast("array<struct<role: string, text: string>>")).alias("turns"))
