"""Mend the structure of conversations by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user's and
an assistant's turn. Every place in a damaged one is a node of a lattice: how
many turns are read, and which turn was written last. Keeping, re-labelling,
deleting and inserting a turn are its edges. Two searches with a heap each, one
from the start and one from the end, run until no cheaper or equally cheap path
can be open between them. Of all cheapest paths, the one whose edits spell the
least string is taken, so the result doesn't depend on chance.

Spark deals the turns out by conversation and sorts them; a task reads them as
a stream, one conversation after another, and keeps long ones on disk.
"""

from __future__ import annotations

import heapq
import pickle
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b, sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
SHORT = 12  # turns; the edits of shorter conversations are remembered by shape
ROWS_AT_ONCE = 1_000
IN_MEMORY = 2**22  # bytes of a conversation that a task keeps off its disk

# What was written last: nothing, a system, a user's or an assistant's turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_BEFORE = {_START: (), _SYSTEM: (_START,), _USER: (_START, _SYSTEM, _ASSISTANT), _ASSISTANT: (_USER,)}
_ROLES = {_SYSTEM: "system", _USER: "user", _ASSISTANT: "assistant"}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_WHITE = " \t\n\v\f\r"

Turn = tuple[str, bool, bool]  # role's initial, must go, truncated
Edge = tuple[str, int, tuple[int, int]]  # edit, cost, node at its other end


def _edges(turns: Sequence[Turn], node: tuple[int, int]) -> Iterator[Edge]:
    """Edits that lead on from a node."""
    at, last = node
    wanted = _NEXT[last]
    yield INSERT, INSERT_COST, (at, wanted)
    if at < len(turns):
        initial, must_go, truncated = turns[at]
        yield DELETE, DELETE_COST, (at + 1, last)
        if not must_go:
            role = _INITIALS.get(initial)
            if role == wanted or (role == _SYSTEM and last == _START):
                yield KEEP, int(truncated), (at + 1, role)
            if role != wanted:
                yield REROLE, REROLE_COST + truncated, (at + 1, wanted)


def _edges_back(turns: Sequence[Turn], node: tuple[int, int]) -> Iterator[Edge]:
    """Edits that lead to a node, with the nodes they come from."""
    at, last = node
    if last in (_USER, _ASSISTANT):
        for before in _BEFORE[last]:
            yield INSERT, INSERT_COST, (at, before)
    if at:
        initial, must_go, truncated = turns[at - 1]
        yield DELETE, DELETE_COST, (at - 1, last)
        if not must_go:
            kept = _INITIALS.get(initial) == last
            if kept or last in (_USER, _ASSISTANT):
                for before in _BEFORE[last]:
                    yield (KEEP, int(truncated), (at - 1, before)) if kept else (REROLE, REROLE_COST + truncated, (at - 1, before))


def _settle(heap: list, costs: dict, settled: dict, step: Callable[..., Iterator[Edge]], turns: Sequence[Turn], sign: int) -> tuple[int, int] | None:
    """Take the nearest node off a heap and reach out from it. Edits that cost
    nothing read a turn, so among equal costs the turns' order decides."""
    cost, _, node = heapq.heappop(heap)
    if node in settled:
        return None
    settled[node] = cost
    for _, more, end in step(turns, node):
        if cost + more < costs.get(end, cost + more + 1):
            costs[end] = cost + more
            heapq.heappush(heap, (cost + more, sign * end[0], end))
    return node


@lru_cache(2**14)
def _short_edits(turns: tuple[Turn, ...]) -> tuple[int, str]:
    """Most short conversations have the same few shapes."""
    return cheapest_edits(turns)


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """The least cost that makes the turns a sound conversation, and the edits
    in order; of equally cheap ones, those that spell the least string."""
    start, ends = (0, _START), [(len(turns), _START), (len(turns), _ASSISTANT)]
    ahead, back = {start: 0}, dict.fromkeys(ends, 0)
    ahead_heap, back_heap = [(0, 0, start)], [(0, -len(turns), end) for end in ends]
    seen_ahead, seen_back = {}, {}
    best = float("inf")
    while ahead_heap and back_heap and ahead_heap[0][0] + back_heap[0][0] <= best:
        # The smaller frontier moves, and where the two meet there is a path.
        if len(ahead_heap) <= len(back_heap):
            node = _settle(ahead_heap, ahead, seen_ahead, _edges, turns, 1)
        else:
            node = _settle(back_heap, back, seen_back, _edges_back, turns, -1)
        if node in ahead and node in back:
            best = min(best, ahead[node] + back[node])
    # Every node of a cheapest path is settled from one side at least. Carry
    # what is left to pay from the crossings back to the start.
    left = seen_back | dict.fromkeys(ends, 0)
    for node in reversed(seen_ahead):
        if any(seen_ahead[node] + cost + left.get(end, best + 1) == best for _, cost, end in _edges(turns, node)):
            left[node] = best - seen_ahead[node]
    edits, node = [], start
    while left[node] or node not in ends:
        edit, _, node = min(e for e in _edges(turns, node) if e[1] + left.get(e[2], best + 1) == left[node])
        edits.append(edit)
    return int(best), "".join(edits)


class _Conversation:
    """The turns of one conversation as they come in, with their faults."""

    def __init__(self, key: object):
        self.key = key
        self.turns: list[Turn] = []
        self.rows = tempfile.SpooledTemporaryFile(IN_MEMORY)
        self.seen: set[bytes] = set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.numbers: list[int] = []  # first, last and count of distinct turn numbers
        self.illegal = 0

    def add(self, turn: int | None, role: str, text: str) -> None:
        ending = text.rstrip(_WHITE)[-1:]
        digest = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "replace"), digest_size=16).digest()
        fault = "blank" if not ending else "duplicate" if digest in self.seen else "truncated" if ending not in ".!?" else None
        self.seen.add(digest)
        if fault:
            self.faults[fault] += 1
        if self.turns and self.turns[-1][0] + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.turns.append((role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        if turn is not None:
            first, last, count = self.numbers or (turn, None, 0)
            self.numbers = [first, turn, count + (turn != last)]
        pickle.dump((turn, role, text, fault), self.rows)

    def repaired(self) -> Iterator[tuple[str, int | None, str, str, str | None]]:
        """edit, turn, role, text and fault of every turn, deleted ones included."""
        self.cost, self.audit = _short_edits(tuple(self.turns)) if len(self.turns) <= SHORT else cheapest_edits(self.turns)
        self.rows.seek(0)
        last = _START
        for edit in self.audit:
            turn, role, text, fault = (None, "", "", None) if edit == INSERT else pickle.load(self.rows)
            if edit in (INSERT, REROLE):
                last = _NEXT[last]
                role = _ROLES[last]
            elif edit == KEEP:
                last = _INITIALS[role[:1]]
            yield edit, turn, role, text, fault
        self.rows.close()

    def report(self) -> tuple:
        digest, written = sha256(), False
        for edit, _, role, text, _ in self.repaired():
            if edit != DELETE:
                digest.update(f"{chr(10) * written}{role}:{text}".encode("utf-8", "replace"))
                written = True
        gaps = self.numbers[1] - self.numbers[0] + 1 - self.numbers[2] if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, self.audit, digest.hexdigest()


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[_Conversation]:
    """Conversations of a sorted stream of turns."""
    current = None
    for batch in batches:
        for key, turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or key != current.key:
                if current:
                    yield current
                current = _Conversation(key)
            current.add(turn, role, text)
    if current:
        yield current


def _per_conversation(source: DataFrame, columns: str, rows_of: Callable[[_Conversation], Iterable[tuple]]) -> DataFrame:
    """Apply a function to every conversation of sorted turns. Its rows follow
    the conversation's id in the result."""
    schema = T.StructType([source.schema["conv"], *T.StructType.fromDDL(columns)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(schema)
        rows = ((conversation.key, *row) for conversation in _conversations(batches) for row in rows_of(conversation))
        while part := list(islice(rows, ROWS_AT_ONCE)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), arrow, strict=True)], schema=arrow)

    return source.mapInArrow(work, schema)


def _sorted_turns(df: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    text = [F.coalesce(F.col(c), F.lit(" ")).alias(name) for c, name in ((role_col, "role"), (text_col, "text"))]
    turns = df.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), *text)
    # Role and text settle the order of turns with the same number.
    return turns.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")


def repair_turns(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Return the repaired turns: id, position (from 0), edit, turn, role, text
    and fault, one row per edit in the order of the conversation.

    edit is K (kept), R (given another role), D (deleted; such rows are
    returned too and are no part of the result) or I (inserted, with an empty
    text and no turn number). fault is blank, duplicate, truncated or null.
    Turns are taken by number, nulls first, then by role and text. A null role
    or text counts as one space; turns without an id form one conversation.
    """
    source = _sorted_turns(df, conv_col, turn_col, role_col, text_col)
    columns = "position long, edit string, turn long, role string, text string, fault string"
    return _per_conversation(source, columns, lambda c: ((i, *row) for i, row in enumerate(c.repaired()))).withColumnRenamed("conv", conv_col)


def repair_report(
    df: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Return what repair_turns() finds and does, one row per conversation.

    gaps: numbers missing between the first and last turn; blank, duplicate and
    truncated: turns by their first fault; illegal: neighbours whose roles don't
    follow each other; cost and audit: the edits; repaired_sha256: digest of the
    repaired ``role:text`` lines. ``conversations`` may name ids that have to be
    in the result even if no turn of theirs is left: zeros, an empty audit and
    the digest of nothing.
    """
    source = _sorted_turns(df, conv_col, turn_col, role_col, text_col)
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = _per_conversation(source, f"{', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string", lambda c: [c.report()])
    if conversations is not None:
        ids = conversations.select(F.col(conv_col).alias("id")).distinct()
        found = ids.join(found, F.col("id").eqNullSafe(F.col("conv")), "left").drop("conv").withColumnRenamed("id", "conv")
        found = found.fillna(0, counts).fillna({"audit": "", "repaired_sha256": sha256().hexdigest()})
    return found.select(F.col("conv").alias(conv_col), *counts, "audit", "repaired_sha256")
