"""Repairs who speaks in conversations, with the cheapest edits.

A repaired conversation is empty, or an optional system turn and then pairs of a user's
and an assistant's turn.  What a turn may cost depends only on its role and its fault, so
equal turns in a row are one run, and a run of any length is crossed by a few cached
powers of one small table of costs (in min-plus algebra: add costs, keep the least).
First every run learns, from the end of its conversation, what the rest costs after it;
then the edits are read off from the start.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What was said last: nothing, or a turn of the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
MAY_FOLLOW = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Who has to speak next, if it isn't the system.
NEXT = MAY_FOLLOW["u"] | MAY_FOLLOW["a"]
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, KEEP, CHANGE_ROLE = "DIKR"
COSTS = {DELETE: 2, INSERT: 5, KEEP: 0, CHANGE_ROLE: 1}
TRUNCATED_COST = 5
# What is left to pay at the end, by state: a conversation can't end on the system or the user.
AT_END = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
HAS_TO_GO = "-"

EDITS = "conv_id long, turn long, given_role string, fault string, edit string, role string, text string"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)

Costs = tuple[int, ...]


@cache
def _choices(turn: str) -> list[tuple[str, int, dict[int, int]]]:
    """Edits of a turn in the order of their letters: (letter, cost, what was said last before and after)."""
    found = [(DELETE, COSTS[DELETE], {state: state for state in STATES})]
    if turn != HAS_TO_GO:
        more = TRUNCATED_COST if turn.endswith("!") else 0
        found += [(KEEP, more, MAY_FOLLOW.get(turn[0], {})), (CHANGE_ROLE, COSTS[CHANGE_ROLE] + more, NEXT)]
    return found


@cache
def _power(turn: str, k: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2**k equal turns."""
    if k:
        half = _power(turn, k - 1)
        return tuple(tuple(min(half[a][x] + half[x][b] for x in STATES) for b in STATES) for a in STATES)
    costs = [[1 << 40] * len(STATES) for _ in STATES]
    for start in STATES:
        at = start
        # After two insertions, more of them lead nowhere new.
        for inserted in range(3):
            for _, cost, moves in _choices(turn):
                if at in moves:
                    costs[start][moves[at]] = min(costs[start][moves[at]], inserted * COSTS[INSERT] + cost)
            at = NEXT[at]
    return tuple(map(tuple, costs))


@lru_cache(4096)
def costs_before(turn: str, n: int, rest: Costs) -> Costs:
    """What the rest costs before ``n`` equal turns, by state, if it is ``rest`` after them."""
    for k in range(n.bit_length()):
        if n >> k & 1:
            table = _power(turn, k)
            rest = tuple(min(table[a][b] + rest[b] for b in STATES) for a in STATES)
    return rest


@lru_cache(512)
def edits_of_run(turn: str, n: int, rest: Costs, state: int) -> tuple[list[str], int]:
    """The cheapest edits of each of ``n`` equal turns, insertions before it included, and
    the state after them.  Of equally cheap ones, the first in the order of letters."""
    after = [rest]
    for _ in range(n):
        after.append(costs_before(turn, 1, after[-1]))
    found = []
    for i in range(n, 0, -1):
        letters = ""
        while not letters or letters[-1] == INSERT:
            options = [(letter, moves[state], cost + after[i - 1][moves[state]]) for letter, cost, moves in _choices(turn) if state in moves]
            options.append((INSERT, NEXT[state], COSTS[INSERT] + after[i][NEXT[state]]))
            letter, state, _ = min(x for x in options if x[2] == after[i][state])
            letters += letter
        found.append(letters)
    return found, state


def _runs(batch: pa.RecordBatch, *columns: str) -> np.ndarray:
    """Where the rows of a batch change in one of the columns, the end included."""
    n = batch.num_rows
    new = np.ones(n + 1, bool)
    new[1:n] = False
    for name in columns:
        codes = batch.column(name).dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:n] |= codes[1:] != codes[:-1]
    return np.flatnonzero(new)


def _from_the_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For turns from last to first: how many equal ones follow in their run, what the rest
    costs after the run (a byte for each state), and whether the turn is the last one."""
    conversation, rest = object(), AT_END
    for batch in batches:
        n = batch.num_rows
        left, costs, last = np.zeros(n, np.int32), np.zeros(n, np.int32), np.zeros(n, bool)
        bounds = _runs(batch, "conv_id", "_turn")
        for start, end in zip(bounds[:-1], bounds[1:]):
            found, turn = batch.column("conv_id")[start].as_py(), batch.column("_turn")[start].as_py()
            if found != conversation:
                conversation, rest, last[start] = found, AT_END, True
            left[start:end] = np.arange(end - start)
            # Only differences count, and those are small: any state is two insertions and an edit from any other.
            least = min(rest)
            rest = tuple(x - least for x in rest)
            costs[start:end] = int.from_bytes(rest, "little", signed=True)
            rest = costs_before(turn, int(end - start), rest)
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, (left, costs, last))], names=[*batch.schema.names, "_left", "_rest", "_last"])


def _from_the_start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each edit."""
    state = NOTHING
    for batch in batches:
        turns, left, rest, last = (batch.column(x) for x in ("_turn", "_left", "_rest", "_last"))
        left, rest, last = (x.to_numpy(zero_copy_only=False) for x in (left, rest, last))
        # A run ends where none are left, or with the batch.
        ends = np.unique(np.append(np.flatnonzero(left == 0), batch.num_rows - 1)) + 1 if batch.num_rows else np.zeros(0, int)
        at, letters, roles = [], [], []
        for start, end in zip(np.concatenate(([0], ends[:-1])), ends):
            turn = turns[start].as_py()
            after = costs_before(turn, int(left[end - 1]), tuple(int(rest[start]).to_bytes(4, "little", signed=True)))
            begin = state
            edits, state = edits_of_run(turn, int(end - start), after, begin)
            for i, edit in enumerate(edits, int(start)):
                for letter in edit:
                    moves = NEXT if letter in (INSERT, CHANGE_ROLE) else next(x[2] for x in _choices(turn) if x[0] == letter)
                    begin = moves[begin]
                    at.append(i)
                    letters.append(letter)
                    roles.append(NAMES[begin] if moves is NEXT else None)
            if last[end - 1]:
                while AT_END[state]:
                    state = NEXT[state]
                    at.append(int(end - 1))
                    letters.append(INSERT)
                    roles.append(NAMES[state])
                state = NOTHING
        rows = batch.take(pa.array(at, pa.int64()))
        edit, role = pa.array(letters, pa.string()), pa.array(roles, pa.string())
        inserted, given = pc.equal(edit, INSERT), rows.column("role")
        role = pc.if_else(pc.equal(edit, KEEP), given, role)
        own = lambda x: pc.if_else(inserted, pa.scalar(None, x.type), x)
        text = pc.if_else(inserted, pa.scalar("", rows.column("text").type), rows.column("text"))
        yield pa.RecordBatch.from_arrays(
            [rows.column("conv_id"), own(rows.column("turn")), own(given), own(rows.column("fault")), edit, role, text],
            names=["conv_id", "turn", "given_role", "fault", "edit", "role", "text"],
        )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row for each edit that repairs ``turns`` (conv_id, turn, role, text): conv_id, turn,
    given_role, fault, edit, role and text.  Rows of a conversation come together, in order.

    Edits are K(eep), R (another role), D(elete) and I(nsert an empty turn).  Deleted rows have
    a null role; inserted ones a null turn, given_role and fault.  A turn's fault is the first
    of: blank, duplicate (role and text came earlier in the conversation), truncated (no
    ``.``, ``!`` or ``?`` at the end).  Blank and duplicate turns are always deleted.

    Turns are taken in the order of ``turn``, nulls first, then role and text.  A null role or
    text is a space; a null conv_id is a conversation like any other.  A conversation is put in
    order by one task, but only a batch of it is in memory at a time, however long it is."""
    initial = F.substring("role", 1, 1)
    said = r"[^\x20\x09-\x0D]"
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.col("text"), F.col("_copy")]
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (
        F.when(~F.col("text").rlike(said), "blank")
        .when(F.col("_copy") > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    kind = F.concat(F.when(initial.isin(*MAY_FOLLOW), initial).otherwise("?"), F.when(F.col("fault") == "truncated", "!").otherwise(""))
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    given = (
        turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), blank("role"), blank("text"))
        .repartition("conv_id")
        .withColumn("_copy", F.row_number().over(copies))
        .withColumn("fault", fault)
        .withColumn("_turn", F.when(F.col("fault").isin("blank", "duplicate"), HAS_TO_GO).otherwise(kind))
    )
    columns = "conv_id long, turn long, role string, text string, _copy int, fault string, _turn string, _left int, _rest int, _last boolean"
    priced = given.sortWithinPartitions(*(x.desc_nulls_last() for x in order)).mapInArrow(_from_the_end, columns)
    return priced.sortWithinPartitions(*(x.asc_nulls_first() for x in order)).mapInArrow(_from_the_start, EDITS)


class _Report:
    """What is known of a conversation after some of its edits."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = None
        self.turns = self.illegal = self.cost = 0
        self.before = None
        self.audit = bytearray()
        self.text = hashlib.sha256()
        self.kept = False

    def add(self, turn, given_role, fault, edit, role, text) -> None:
        self.audit += edit.encode()
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
        if edit != INSERT:
            self.illegal += self.before is not None and self.before + given_role[:1] not in ("su", "ua", "au")
            self.before = given_role[:1]
            if fault:
                self.faults[fault] += 1
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last = turn
                self.turns += 1
        if edit != DELETE:
            self.text.update((("\n" if self.kept else "") + f"{role}:{text}").encode())
            self.kept = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.text.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split()[0] for x in REPORT.split(", ")]
    kinds = [pa.string() if x.endswith("string") else pa.int64() for x in REPORT.split(", ")]
    made = lambda rows: pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], names=names)
    report = None
    for batch in batches:
        done = []
        for conv_id, *edit in zip(*(x.to_pylist() for x in batch.columns)):
            if report is None or conv_id != report.conv_id:
                done += [report.row()] if report else []
                report = _Report(conv_id)
            report.add(*edit)
        if done:
            yield made(done)
    if report:
        yield made([report.row()])


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair_conversations``: turn numbers missing between
    the first and the last (gaps), turns by fault, neighbours that may not follow each other
    (illegal), the cost and letters of all edits (audit), and the SHA-256 of the repaired
    turns, as ``role:text`` lines."""
    return edits.mapInArrow(_reports, REPORT)
