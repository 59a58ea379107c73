"""Repair of conversations whose turns do not alternate as they should.

A sound conversation has an optional system turn, then user and assistant turns in
pairs. Blank, repeated, cut-off or misattributed turns break that. The cheapest set of
edits that restores it is found by dynamic programming over the turns, last to first:
for every state of the conversation, what it still costs to finish well. Only the costs
at about ``sqrt(n)`` turns are stored; walking forward, each stretch between two of them
is worked out again, and the first edit in ASCII order that keeps the total is taken.

Spark orders the turns and hands each conversation over twice in a row, first one small
number per turn, then the texts. So a task holds one byte for each turn of the current
conversation, however long it is, and no more texts than one Arrow batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylake.llm.tables import prepare_text_session

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
EDIT_COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
# Added when a truncated turn stays.
TRUNCATED_COST = 5
FAULTS = ("", "blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3

# States of a conversation by its last turn: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT_ROLE = (USER, USER, ASSISTANT, USER)
ROLE_NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = "sua"
# Turns still to be inserted after the last row, by state.
MISSING = (0, 2, 1, 0)

_SPACE = " \t\n\x0b\x0c\r"
_TURNS = "conv_id {conv}, turn long, found_role string, fault int, edit string, role string, text string"
_REPORT = (
    "conv_id {conv}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long,"
    " audit string, repaired_sha256 string"
)


def _row_edits(sign: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of one turn, in ASCII order, with their cost and the state after them.

    ``sign`` is the turn's fault times 4, plus the place of its role's initial in ``INITIALS`` or 3.
    """
    fault, initial = divmod(sign, 4)
    edits = [(DELETE, EDIT_COST[DELETE], state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        role = initial + 1
        if role == NEXT_ROLE[state] or (role == SYSTEM and state == START):
            edits.append((KEEP, extra, role))
        edits.append((REROLE, EDIT_COST[REROLE] + extra, NEXT_ROLE[state]))
    return edits


@lru_cache(maxsize=None)
def _costs(sign: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to finish from before a turn, for every state, given the costs after it."""
    row = [min(cost + after[then] for _, cost, then in _row_edits(sign, state)) for state in range(4)]
    once = [min(row[s], EDIT_COST[INSERT] + row[NEXT_ROLE[s]]) for s in range(4)]
    return tuple(min(row[s], EDIT_COST[INSERT] + once[NEXT_ROLE[s]]) for s in range(4))


@lru_cache(maxsize=None)
def _lowered(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs counted from the least of them; only differences matter, so few vectors ever occur."""
    return tuple(cost - min(costs) for cost in costs)


@lru_cache(maxsize=None)
def _best_edits(sign: int, after: tuple[int, ...], state: int) -> tuple[tuple[tuple[str, int], ...], int]:
    """The edits at one turn, inserted turns before it included, as letter and state; and the state after it."""
    before, edits = _costs(sign, after), []
    while True:
        row = {letter: then for letter, cost, then in _row_edits(sign, state) if cost + after[then] == before[state]}
        then = NEXT_ROLE[state]
        if DELETE not in row and before[state] == EDIT_COST[INSERT] + before[then]:
            edits.append((INSERT, then))
            state = then
            continue
        letter = min(row)
        return (*edits, (letter, row[letter])), row[letter]


def cheapest_edits(signs: bytes) -> Iterator[tuple[tuple[str, int], ...]]:
    """The cheapest edits turn by turn, ties by ASCII order; a last item has the turns to add at the end.

    Each edit is a letter and the state it leads to. Memory grows with the square root of the turns.
    """
    size = isqrt(len(signs)) + 1
    begins = range(0, len(signs), size)
    after = tuple(EDIT_COST[INSERT] * missing for missing in MISSING)
    marks = []
    for begin in reversed(begins):
        marks.append(after)
        for sign in reversed(signs[begin : begin + size]):
            after = _lowered(_costs(sign, after))
    state = START
    for begin in begins:
        block = signs[begin : begin + size]
        stretch = [marks.pop()]
        for sign in reversed(block[1:]):
            stretch.append(_lowered(_costs(sign, stretch[-1])))
        for sign in block:
            edits, state = _best_edits(sign, stretch.pop(), state)
            yield edits
    added = []
    while MISSING[state]:
        state = NEXT_ROLE[state]
        added.append((INSERT, state))
    yield tuple(added)


def _ordered_turns(conversations: DataFrame) -> DataFrame:
    """Every conversation in one partition, in order: all its signs, then all its turns."""
    space = F.lit(" ")
    turns = conversations.select(
        "conv_id", F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"),
    ).repartition("conv_id")
    by_turn = F.col("turn").asc_nulls_first()
    trimmed = F.rtrim("text", F.lit(_SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(by_turn))
    fault = (
        F.when(trimmed == "", BLANK).when(copy > 1, DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    )
    initial = F.position(F.left("role", F.lit(1)), F.lit(INITIALS))
    placed = turns.withColumns(
        {
            "fault": fault,
            "initial": F.when((F.col("role") == "") | (initial == 0), 3).otherwise(initial - 1),
        }
    ).withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(by_turn, "role", "text")))
    twice = placed.withColumn("sign", F.explode(F.array((F.col("fault") * 4 + F.col("initial")), F.lit(-1))))
    is_sign = F.col("sign") >= 0
    only_turn = lambda name: F.when(~is_sign, F.col(name)).alias(name)
    return twice.select(
        "conv_id", (~is_sign).alias("is_turn"), "place", "sign", "turn", only_turn("role"), "fault", only_turn("text")
    ).sortWithinPartitions("conv_id", "is_turn", "place")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    signs, edits, left = bytearray(), None, 0
    for batch in batches:
        rows = []
        conv, turn = batch.column("conv_id"), batch.column("turn")
        columns = [batch.column(c).to_pylist() for c in ("sign", "role", "fault", "text")]
        for i, (sign, role, fault, text) in enumerate(zip(*columns)):
            if sign >= 0:
                signs.append(sign)
                continue
            if not left:
                edits, left, signs = cheapest_edits(bytes(signs)), len(signs), bytearray()
            left -= 1
            steps = next(edits)
            for letter, state in steps:
                if letter == INSERT:
                    rows.append((i, None, None, letter, ROLE_NAMES[state], ""))
                else:
                    new = {KEEP: role, DELETE: None}.get(letter, ROLE_NAMES.get(state))
                    rows.append((i, role, fault, letter, new, text))
            if not left:
                rows += [(i, None, None, letter, ROLE_NAMES[state], "") for letter, state in next(edits)]
        if rows:
            at, found, fault, letter, role, text = zip(*rows)
            at = pa.array(at, pa.int32())
            own = pa.array([letter != INSERT for letter in letter])
            turns = pa.compute.if_else(own, turn.take(at), pa.scalar(None, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [conv.take(at), turns, pa.array(found, pa.string()), pa.array(fault, pa.int32()),
                 pa.array(letter, pa.string()), pa.array(role, pa.string()), pa.array(text, pa.string())],
                ["conv_id", "turn", "found_role", "fault", "edit", "role", "text"],
            )


def _with_edits(conversations: DataFrame) -> DataFrame:
    prepare_text_session(conversations.sparkSession)
    conv = conversations.schema["conv_id"].dataType.simpleString()
    return _ordered_turns(conversations).mapInArrow(_edit, _TURNS.format(conv=conv))


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every turn with the edit that it gets, and the turns inserted between them.

    ``conversations`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored. NULL roles and texts count as a space, NULL turns come first, and equal
    turns go by role and text. ``edit`` is K (kept), R (given another ``role``), D
    (deleted, ``role`` is NULL) or I (inserted, with an empty text and no ``turn``).
    ``fault`` is ``blank``, ``duplicate``, ``truncated`` or empty. The rows of a
    conversation are in order within one partition. An empty table gives no rows.
    """
    names = F.array(*map(F.lit, FAULTS))
    return _with_edits(conversations).withColumn("fault", F.coalesce(F.get(names, F.col("fault")), F.lit("")))


class _Report:
    """Figures of one conversation, gathered turn by turn."""

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.faults = [0] * len(FAULTS)
        self.first = self.last = self.before = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.written = bytearray(), hashlib.sha256(), False

    def add(self, turn: int | None, found: str | None, fault: int | None, edit: str, role: str | None, text: str) -> None:
        self.audit += edit.encode()
        self.cost += EDIT_COST[edit]
        if edit != INSERT:
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST * (fault == TRUNCATED and edit != DELETE)
            self.illegal += self.before is not None and self.before + found[:1] not in ("su", "ua", "au")
            self.before = found[:1]
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
            self.written = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults[1:], self.illegal, self.cost, self.audit.decode(), self.digest.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current = kind = None
    names = ["conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit", "repaired_sha256"]

    def packed(reports: list[_Report]) -> pa.RecordBatch:
        columns = zip(*(report.row() for report in reports))
        types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if current is None or current.conv_id != conv_id:
                if current:
                    done.append(current)
                current = _Report(conv_id)
            current.add(*turn)
        if done:
            yield packed(done)
    if current:
        yield packed([current])


def report_repairs(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and letters of its cheapest edits, and a digest.

    Input and order are those of ``repair_conversations``. ``gaps`` counts turn numbers
    missing between the first and the last, ``illegal`` the neighbours whose roles do
    not follow one another. The digest is of the repaired turns as ``role:text`` lines.
    It needs a conversation's turns one after the other, so they pass through one task,
    which holds a letter for each.
    """
    conv = conversations.schema["conv_id"].dataType.simpleString()
    return _with_edits(conversations).mapInArrow(_reports, _REPORT.format(conv=conv))
