"""Repair conversations whose turns don't alternate, are blank, repeated or cut off.

A repaired conversation has an optional system turn, then user and assistant turns in pairs. The
edits that lead there form a lattice: a node is the number of turns read and the role written
last, and each edit is an edge with a cost. Two searches by Dijkstra's algorithm walk it, one from
the start and one from the end, until no cheaper way can join them. All equally cheap ways through
the edges where they meet are kept, and the one whose edits read first in the alphabet wins.

Spark brings each conversation's turns together in order. One task reads them as a stream: the
search keeps some numbers for each turn but no texts, and the repaired turns are written one by one.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain, groupby
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame

from homesale.functions.text import sql_literal
from homesale.llm.textsql import BLANKS
from homesale.operators import sqlframe
from homesale.sources.sinks import materialize

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for each turn cut off that stays
FAULTS = ("blank", "duplicate", "truncated")
# What may follow the role written last ("" at the start), by initials. A conversation ends at the start or after "a".
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
LEGAL_PAIRS = {last + role for last, roles in FOLLOWS.items() if last for role in roles}
OUTPUT_ROWS = 1000

Edge = tuple[str, str, int, str]  # roles before and after, cost, edit


@lru_cache
def edits_of_turn(role: str, fault: str) -> tuple[Edge, ...]:
    """All ways to deal with a turn of this role initial and fault."""
    edges = [(last, last, COSTS[DELETE], DELETE) for last in FOLLOWS]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for last, roles in FOLLOWS.items():
            edges += [(last, r, COSTS[KEEP] + extra, KEEP) for r in roles if r == role]
            edges += [(last, r, COSTS[REROLE] + extra, REROLE) for r in roles if r in "ua"]
    return tuple(edges)


INSERTS: tuple[Edge, ...] = tuple((last, r, COSTS[INSERT], INSERT) for last, roles in FOLLOWS.items()
                                  for r in roles if r in "ua")


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Least cost to repair the turns (role initial, fault), and of its edits the alphabetically first."""

    def onward(node):
        place, last = node
        for a, b, cost, edit in INSERTS:
            if a == last:
                yield (place, b), cost, edit
        if place < len(turns):
            for a, b, cost, edit in edits_of_turn(*turns[place]):
                if a == last:
                    yield (place + 1, b), cost, edit

    def back(node):
        place, last = node
        for a, b, cost, edit in INSERTS:
            if b == last:
                yield (place, a), cost, edit
        if place:
            for a, b, cost, edit in edits_of_turn(*turns[place - 1]):
                if b == last:
                    yield (place - 1, a), cost, edit

    heaps = [(0, (0, ""))], [(0, (len(turns), last)) for last in ENDS]
    settled: tuple[dict, dict] = {}, {}
    least = inf
    # Each node of a cheapest way is settled on one side at least once the two next costs exceed the least cost.
    while all(heaps) and heaps[0][0][0] + heaps[1][0][0] <= least:
        side = heaps[1][0][0] < heaps[0][0][0]
        spent, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side][node] = spent
        least = min(least, spent + settled[1 - side].get(node, inf))
        for other, cost, _ in (back if side else onward)(node):
            least = min(least, spent + cost + settled[1 - side].get(other, inf))
            if other not in settled[side]:
                heappush(heaps[side], (spent + cost, other))

    from_start, left = settled  # ``left``: cost to the end, for each node of a cheapest way
    crossing = [n for n, spent in from_start.items() if spent + left.get(n, inf) == least
                or any(spent + cost + left.get(m, inf) == least for m, cost, _ in onward(n))]
    while crossing:
        node = crossing.pop()
        left[node] = least - from_start[node]
        crossing += [m for m, cost, _ in back(node)
                     if m not in left and from_start.get(m, inf) + cost == from_start[node]]

    audit, here = [], {(0, "")}
    while not any((len(turns), last) in here for last in ENDS):
        steps = {(edit, cost, m) for n in here for m, cost, edit in onward(n) if left.get(m) == left[n] - cost}
        first = min(edit for edit, _, _ in steps)
        audit.append(first)
        here = {m for edit, _, m in steps if edit == first}
    return least, "".join(audit)


def _fault(turn_text: str) -> str:
    """SQL for the fault of one turn by itself: blank, truncated or none."""
    trimmed = f"btrim({turn_text}, {sql_literal(BLANKS)})"
    return f"CASE WHEN {trimmed} = '' THEN 'blank' WHEN right({trimmed}, 1) NOT IN ('.', '!', '?') THEN 'truncated' ELSE '' END"


def _streamed(turns: DataFrame, columns: list[str], work, schema: str) -> DataFrame:
    """Apply ``work`` to (conv_id, rows) of every conversation, its rows in order; it yields result rows."""
    ordered = sqlframe.select(turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "line", "turn", "role", "text"), ["conv_id", *columns])
    names = ["conv_id", *(c.split()[0] for c in schema.split(", "))]

    def run(batches):
        first = next(batches, None)
        if first is None:
            return
        held: list[tuple] = []
        rows = (row for batch in chain([first], batches) for row in zip(*(c.to_pylist() for c in batch.columns)))
        for conv_id, turns_of in groupby(rows, key=lambda r: r[0]):
            for row in work(r[1:] for r in turns_of):
                held.append((conv_id, *row))
                if len(held) == OUTPUT_ROWS:
                    yield as_batch(held, first)
                    held = []
        if held:
            yield as_batch(held, first)

    def as_batch(rows, like):
        ids, *values = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(ids, like.column(0).type), *map(pa.array, values)], names)

    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {schema}")


def _turns(turns: DataFrame) -> DataFrame:
    return sqlframe.select(turns, ["conv_id", "1 AS line", "turn", "coalesce(role, ' ') AS role",
                                   "coalesce(text, ' ') AS text"])


def _audit(rows: Iterable[tuple]) -> Iterator[tuple]:
    """One row of findings for a conversation's (turn, role initial, fault, digest)."""
    faults, pairs, seen, turns, last = Counter(), 0, set(), [], None
    low = high = None
    distinct = 0
    for turn, role, fault, digest in rows:
        if fault != "blank" and digest in seen:
            fault = "duplicate"
        seen.add(digest)
        faults[fault] += 1
        pairs += last is not None and last + role not in LEGAL_PAIRS
        last = role
        if turn is not None and turn != high:
            low, high, distinct = turn if low is None else low, turn, distinct + 1
        turns.append((role, fault))
    gaps = high - low + 1 - distinct if distinct else 0
    yield gaps, *(faults[f] for f in FAULTS), pairs, *cheapest_edits(turns)


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults of every conversation of ``turns`` (conv_id, turn, role, text) and its cheapest repair.

    Returns conv_id, gaps (turn numbers left out), blank, duplicate, truncated (turns by their first
    fault), illegal (neighbours whose roles can't follow each other), cost and audit: one letter for
    each edit, in order (K keep, R change the role, D delete, I insert an empty turn).

    Turns are ordered by ``turn``, nulls first, then by role and text. A null role or text counts as
    one space, rows without a ``conv_id`` form one conversation, a row that repeats another is a
    duplicate, an empty table gives an empty result and other columns are ignored.
    """
    return _streamed(_turns(turns), [
        "turn", "left(role, 1) AS role", f"{_fault('text')} AS fault",
        "unhex(md5(concat(length(role), ':', role, text))) AS digest"], _audit,
        "gaps BIGINT, blank BIGINT, duplicate BIGINT, truncated BIGINT, illegal BIGINT, cost BIGINT, audit STRING")


def _repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
    """(place, role, text) of the turns after repair; the first row holds the audit as its role."""
    audit = next(rows)[0]
    system = (len(audit) - audit.count(DELETE)) % 2  # pairs follow a system turn if the number is odd
    place = 0
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit != DELETE:
            yield place, role if edit == KEEP else ("user", "assistant")[(place - system) % 2], text
            place += 1


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, place, role, text) by the ``audit`` of ``find_repairs``.

    A conversation's turns lie in one partition, in order.
    """
    audits = sqlframe.select(repairs, ["conv_id", "0 AS line", "CAST(NULL AS BIGINT) AS turn", "audit AS role", "'' AS text"])
    return _streamed(audits.union(_turns(turns)), ["role", "text"], _repaired, "place BIGINT, role STRING, text STRING")


def text_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, from the result of ``apply_repairs``."""
    def digests(batches):
        conv_id, digest = None, None
        for batch in batches:
            done = []
            for row_id, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if digest:
                        done.append((conv_id, digest.hexdigest()))
                    conv_id, digest = row_id, hashlib.sha256()
                digest.update(("\n" * (place > 0) + f"{role}:{text}").encode())
            yield as_batch(done, batch)
        if digest:
            yield as_batch([(conv_id, digest.hexdigest())], batch)

    def as_batch(rows, like):
        ids, digests = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, like.column(0).type), pa.array(digests, pa.string())],
                                          ["conv_id", "sha256"])

    return repaired.mapInArrow(digests, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 STRING")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(repairs, repaired turns) of all conversations; see ``find_repairs`` and ``apply_repairs``."""
    repairs = materialize(find_repairs(turns), "conversation-repairs")
    return repairs, apply_repairs(turns, repairs)
