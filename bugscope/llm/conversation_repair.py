"""Repair conversations whose turns are damaged or out of order, at the least cost.

A good conversation is empty, or an optional system turn followed by pairs of a user's and an
assistant's turn. Edits keep, re-role or delete a turn or insert an empty one. Turns read so far
and the role last written span a lattice of edits; the cheapest way through it is searched
from both ends at once (bidirectional Dijkstra).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: What was written last: nothing, a system, a user's or an assistant's turn. A conversation may end after 0 and 3.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = (NOTHING, ASSISTANT)
#: The role that a new or re-roled turn must have, after each of the above.
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
LAST = re.compile(r"[^\x20\x09-\x0D](?=[\x20\x09-\x0D]*\Z)")
RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired array<struct<role: string, text: string>>"
)

Node = tuple[int, int]


@lru_cache(maxsize=64)
def row_edits(code: str) -> tuple[tuple[int, int, int, str], ...]:
    """Edits (from, to, cost, letter) of a turn, given its role's initial and fault: ``-`` none, ``t`` truncated, ``x`` to delete."""
    initial, fault = code
    edits = [(s, s, DELETE, "D") for s in range(4)]
    if fault != "x":
        extra = TRUNCATED if fault == "t" else 0
        edits += [(s, t, extra, "K") for s, t in KEPT.get(initial, {}).items()]
        edits += [(s, t, REROLE + extra, "R") for s, t in NEXT.items()]
    return tuple(edits)


@lru_cache(maxsize=100_000)
def cheapest_edits(codes: tuple[str, ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, those first in ASCII order."""
    n = len(codes)

    def steps(node: Node) -> Iterator[tuple[int, Node, str]]:
        i, s = node
        yield INSERT, (i, NEXT[s]), "I"
        if i < n:
            yield from ((cost, (i + 1, t), letter) for begin, t, cost, letter in row_edits(codes[i]) if begin == s)

    def steps_back(node: Node) -> Iterator[tuple[int, Node, str]]:
        i, t = node
        yield from ((INSERT, (i, s), "I") for s in range(4) if NEXT[s] == t)
        if i:
            yield from ((cost, (i - 1, s), letter) for s, end, cost, letter in row_edits(codes[i - 1]) if end == t)

    # Heaps are ordered by cost and then along the conversation, so free steps leave a turn after all that lead to it.
    heaps = [[(0, 0, NOTHING)], [(0, -n, s) for s in ENDS]]
    reached = [{(0, NOTHING): 0}, {(n, s): 0 for s in ENDS}]
    settled: tuple[dict[Node, int], dict[Node, int]] = ({}, {})
    best = min((reached[0][v] for v in reached[1] if v in reached[0]), default=float("inf"))
    # Going on while a crossing could still cost the same finds all of the cheapest ones.
    while heaps[0] and heaps[1] and heaps[0][0][0] + heaps[1][0][0] <= best:
        side = int(heaps[1][0][0] < heaps[0][0][0])
        cost, place, s = heappop(heaps[side])
        node = (abs(place), s)
        if node in settled[side]:
            continue
        settled[side][node] = cost
        for more, other, _ in (steps_back if side else steps)(node):
            if cost + more < reached[side].get(other, float("inf")):
                reached[side][other] = cost + more
                heappush(heaps[side], (cost + more, -other[0] if side else other[0], other[1]))
                if other in reached[1 - side]:
                    best = min(best, cost + more + reached[1 - side][other])
    # What remains to pay from each node: known behind the crossings, and worked out backwards before them.
    rest = {(n, s): 0 for s in ENDS} | settled[1]
    for node in reversed(settled[0]):
        ways = [more + rest[other] for more, other, _ in steps(node) if other in rest]
        if node not in rest and ways:
            rest[node] = min(ways)
    node, paid, letters = (0, NOTHING), 0, []
    while node[0] < n or node[1] not in ENDS or paid < best:
        letter, more, node = min((letter, more, other) for more, other, letter in steps(node) if other in rest and paid + more + rest[other] == best)
        paid += more
        letters.append(letter)
    return int(best), "".join(letters)


def repair(turns: list[tuple[int | None, str, str]]) -> tuple:
    """Faults of one conversation's turns (number, role, text), and its repair: a row of ``RESULT`` without the id."""
    codes, seen, faults = [], set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in turns:
        last = LAST.search(text)
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last[0] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in KEPT else "-"
        codes.append(initial + {None: "-", "truncated": "t"}.get(fault, "x"))
    numbers = {n for n, _, _ in turns if n is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    cost, audit = cheapest_edits(tuple(codes))
    repaired, rows, state = [], iter(turns), NOTHING
    for letter in audit:
        _, role, text = (None, "", "") if letter == "I" else next(rows)
        if letter != "D":
            state = KEPT[role[:1]][state] if letter == "K" else NEXT[state]
            repaired.append({"role": role if letter == "K" else NAMES[state], "text": text})
    return gaps, *faults.values(), illegal, cost, audit, repaired


def repair_conversations(
    turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its repair, and the repaired turns.

    Turns are taken in order of number (NULL first), role and text; NULL roles and texts are empty. A turn without a
    visible character is ``blank``, one whose role and text stood before is a ``duplicate``, and one that does not end
    in a full stop, question or exclamation mark is ``truncated``. ``gaps`` counts missing turn numbers and ``illegal``
    neighbours whose roles may not follow each other. ``conversations`` names further ids to
    report on; those without a turn have no fault and an empty repair. Rows without an id form one conversation.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    row = F.struct(F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), row.alias("row"))
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(ids.withColumn("row", F.lit(None).cast(rows.schema["row"].dataType)))
    # Collected lists leave out the rows that only name a conversation.
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    return whole.mapInArrow(_repair_batches, RESULT)


def _repair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))]
    names = [field.split()[0] for field in RESULT.split(", ")[:8]] + ["repaired"]
    for batch in batches:
        ids, lists = batch.column(0).to_pylist(), batch.column(1)
        rows = lists.flatten()
        turns = list(zip(*(rows.field(k).to_pylist() for k in range(3)), strict=True))
        at, out = 0, []
        for conv_id, size in zip(ids, lists.value_lengths().to_pylist(), strict=True):
            out.append((conv_id, *repair(turns[at : at + size])))
            at += size
        columns = zip(*out, strict=True) if out else [[]] * len(types)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def repair_summary(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repair of every conversation, with a digest in place of the repaired turns."""
    written = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    return repair_conversations(turns, conversations).withColumn("repaired_sha256", F.sha2(written, 256)).drop("repaired")
