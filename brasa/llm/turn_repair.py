"""Repairs the order of turns in conversations at the least cost, with an audit of the edits.

A conversation is in order if its roles are an optional system turn and then pairs of user and assistant,
or if it is empty.  Four edits lead there: Keep a turn (0), Rerole it to user or assistant (2), Delete it
(3, the only choice for a blank or repeated turn) and Insert an empty turn of user or assistant (2).
A truncated turn that stays adds 1.

The cheapest edits come from a dynamic program over runs: equal consecutive symbols of role and
fault are one run, and a run of n turns is passed by the binary powers of its min-plus
transition, which are cached.  The choices are then unrolled from the front, so that of several cheapest
audits the least in ASCII order is found.

Turns are sorted over the whole cluster.  A conversation that lies within one task is solved there.  Longer
ones are cut into pieces, whose transitions are joined from the back; then the pieces are unrolled in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.corpus import Scratch

#: Turns and characters of a piece at most, but for a longer single turn.
PIECE_TURNS, PIECE_CHARS = 20_000, 4_000_000

#: States: nothing yet, after the system turn, after a user's, after an assistant's.
STATES = 4
_NEVER = 1 << 50
#: Where an inserted or reroled turn leads, and its role.
_NEXT = (2, 2, 3, 2)
_ROLE = ("user", "user", "assistant", "user")
#: Where a kept turn leads, by state and first letter of its role.
_KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Cost to end in order: an open pair needs its missing turns.
END = np.array([0, 4, 2, 0])
_LEGAL = {"su", "ua", "au"}

#: Faults of a turn.
FINE, TRUNCATED, BLANK, REPEATED = range(4)

_RESULT = [("conv_id", "long"), ("gaps", "long"), ("blank", "long"), ("duplicate", "long"), ("truncated", "long"),
           ("illegal", "long"), ("cost", "long"), ("audit", "string"), ("repaired_sha256", "string")]
_PIECE = [("at", "long"), ("transition", "array<long>"), ("turns", "array<long>"), ("roles", "array<string>"),
          ("texts", "array<string>"), ("faults", "array<int>"), ("copies", "array<long>")]
_TYPES = {"long": pa.int64(), "string": pa.string(), "array<long>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
          "array<int>": pa.list_(pa.int32())}


def _ddl(fields: list[tuple[str, str]]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in fields)


def _batch(rows: list[dict], fields: list[tuple[str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=pa.schema([(name, _TYPES[kind]) for name, kind in fields]))


def symbol_of(role: str, fault: int) -> str:
    """A turn as the program sees it: ``-`` must go; else the role's first letter, in capitals if truncated."""
    if fault in (BLANK, REPEATED):
        return "-"
    letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return letter.upper() if fault == TRUNCATED else letter


def choices(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edit, cost and next state of each way to treat a turn, in ASCII order of the edits but for Insert."""
    yield "D", 3, state
    if symbol != "-":
        extra = int(symbol.isupper())
        if (kept := _KEPT[state].get(symbol.lower())) is not None:
            yield "K", extra, kept
        yield "R", 2 + extra, _NEXT[state]


def joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Min-plus product: the cheapest way through both."""
    return np.minimum((first[:, :, None] + second[None, :, :]).min(1), _NEVER)


@cache
def power(symbol: str, exponent: int) -> np.ndarray:
    """Transition over 2 ** exponent turns of ``symbol``, insertions before each included."""
    if exponent:
        half = power(symbol, exponent - 1)
        return joined(half, half)
    made = np.full((STATES, STATES), _NEVER)
    for start in range(STATES):
        state = start
        for inserted in range(3):
            for _, cost, end in choices(symbol, state):
                made[start, end] = min(made[start, end], cost + 2 * inserted)
            state = _NEXT[state]
    return made


def before(symbol: str, n: int, after: np.ndarray) -> np.ndarray:
    """Least costs to the end from each state before ``n`` turns of ``symbol``, given those after them."""
    for exponent in range(n.bit_length()):
        if n >> exponent & 1:
            after = (power(symbol, exponent) + after).min(1)
    return after


def runs_of(symbols: Iterator[tuple[str, int]]) -> list[tuple[str, int]]:
    """Equal consecutive symbols as one run."""
    runs: list[tuple[str, int]] = []
    for symbol, n in symbols:
        if runs and runs[-1][0] == symbol:
            n += runs.pop()[1]
        runs.append((symbol, n))
    return runs


def transition_of(runs: list[tuple[str, int]]) -> np.ndarray:
    """Transition over all runs: its columns are the costs to reach each single state."""
    whole = np.where(np.eye(STATES, dtype=bool), 0, _NEVER)
    for symbol, n in reversed(runs):
        whole = np.stack([before(symbol, n, column) for column in whole.T], axis=1)
    return np.minimum(whole, _NEVER)


def _unroll_run(symbol: str, n: int, state: int, after: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """Edits through a run, each with the states before and behind it; its halves are unrolled in turn, so few costs are held."""
    if n > 1:
        half = 1 << (n - 1).bit_length() - 1
        for edit in _unroll_run(symbol, n - half, state, before(symbol, half, after)):
            yield edit
            state = edit[2]
        yield from _unroll_run(symbol, half, state, after)
        return
    costs = (power(symbol, 0) + after).min(1)
    while True:
        found = {edit: end for edit, cost, end in choices(symbol, state) if cost + after[end] == costs[state]}
        if "D" not in found and costs[_NEXT[state]] + 2 == costs[state]:
            yield "I", state, _NEXT[state]
            state = _NEXT[state]
            continue
        edit = min(found)
        yield edit, state, found[edit]
        return


def unroll(runs: list[tuple[str, int]], state: int, after: np.ndarray) -> Iterator[tuple[str, int, int]]:
    """The least of the cheapest audits through ``runs``, edit by edit."""
    costs = [after]
    for symbol, n in reversed(runs):
        costs.append(before(symbol, n, costs[-1]))
    for i, (symbol, n) in enumerate(runs):
        for edit in _unroll_run(symbol, n, state, costs[len(runs) - 1 - i]):
            yield edit
            state = edit[2]


class _Repair:
    """Repairs one conversation, piece by piece."""

    def __init__(self, conv_id: int):
        self.conv_id, self.state, self.cost = conv_id, 0, 0
        self.faults, self.illegal, self.audit = [0] * 4, 0, []
        self.low = self.high = self.turn = None
        self.n_turns, self.initial, self.hash, self.lines = 0, None, hashlib.sha256(), 0

    def line(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.lines else "") + f"{role}:{text}").encode("utf-8", "surrogatepass"))
        self.lines += 1

    def feed(self, piece: dict, after: np.ndarray) -> None:
        rows = list(zip(piece["turns"], piece["roles"], piece["texts"], piece["faults"], piece["copies"]))
        for turn, role, _, fault, n in rows:
            self.faults[fault] += n
            if turn is not None and turn != self.turn:
                self.low, self.high, self.turn = turn if self.low is None else self.low, turn, turn
                self.n_turns += 1
            if self.initial is not None:
                self.illegal += self.initial + role[:1] not in _LEGAL
            self.illegal += n - 1  # the same role twice is never right
            self.initial = role[:1]
        edits = unroll(runs_of((symbol_of(role, fault), n) for _, role, _, fault, n in rows), self.state, after)
        for _, role, text, fault, n in rows:
            while n:
                edit, start, self.state = next(edits)
                self.audit.append(edit)
                self.cost += {"K": 0, "D": 3}.get(edit, 2) + (edit in "KR" and fault == TRUNCATED)
                if edit == "I":
                    self.line(_ROLE[start], "")
                    continue
                if edit != "D":
                    self.line(role if edit == "K" else _ROLE[start], text)
                n -= 1

    def result(self) -> dict:
        while END[self.state]:
            self.audit.append("I")
            self.cost += 2
            self.line(_ROLE[self.state], "")
            self.state = _NEXT[self.state]
        gaps = 0 if self.low is None else self.high - self.low + 1 - self.n_turns
        return {"conv_id": self.conv_id, "gaps": gaps, "blank": self.faults[BLANK], "duplicate": self.faults[REPEATED],
                "truncated": self.faults[TRUNCATED], "illegal": self.illegal, "cost": self.cost, "audit": "".join(self.audit),
                "repaired_sha256": self.hash.hexdigest()}


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted turns to results; the first and last conversation of a task, and very long ones, to pieces."""
    made, piece, conv_id, opened = [], None, None, True

    def close(last: bool) -> None:
        if piece is None:
            return
        if opened or last:
            runs = runs_of((symbol_of(r, f), n) for r, f, n in zip(piece["roles"], piece["faults"], piece["copies"]))
            made.append(piece | {"conv_id": conv_id, "transition": transition_of(runs).ravel().tolist()})
        else:
            repair = _Repair(conv_id)
            repair.feed(piece, END)
            made.append(repair.result())

    chars = 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in range(batch.num_columns))):
            key, turn, role, text, fault, copies, at = row
            full = piece is not None and (len(piece["turns"]) >= PIECE_TURNS or chars + len(text) > PIECE_CHARS)
            if piece is None or key != conv_id or full:
                same = piece is not None and key == conv_id
                close(last=same)
                opened = piece is None or same
                piece, chars, conv_id = {"at": at, **{c: [] for c in ("turns", "roles", "texts", "faults", "copies")}}, 0, key
            chars += len(text)
            for column, value in zip(("turns", "roles", "texts", "faults", "copies"), (turn, role, text, fault, copies)):
                piece[column].append(value)
        if made:
            yield _batch(made, _RESULT + _PIECE)
            made.clear()
    close(last=True)
    if made:
        yield _batch(made, _RESULT + _PIECE)


def _costs_behind(pieces: pa.Table) -> pa.Table:
    """For each piece of a conversation, the least costs from each state behind it to the end."""
    rows = pieces.select(["conv_id", "at", "transition"]).sort_by([("at", "descending")]).to_pylist()
    after = END
    for row in rows:
        row["after"] = after.tolist()
        after = (np.array(row.pop("transition")).reshape(STATES, STATES) + after).min(1)
    return pa.Table.from_pylist(rows, schema=pa.schema([("conv_id", pa.int64()), ("at", pa.int64()), ("after", pa.list_(pa.int64()))]))


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces in order, with the costs behind them, to one result for each conversation."""
    repair = None
    for batch in batches:
        for at in range(batch.num_rows):
            piece = batch.slice(at, 1).to_pylist()[0]
            if repair is None or repair.conv_id != piece["conv_id"]:
                if repair is not None:
                    yield _batch([repair.result()], _RESULT)
                repair = _Repair(piece["conv_id"])
            repair.feed(piece, np.array(piece["after"]))
    if repair is not None:
        yield _batch([repair.result()], _RESULT)


def repair_turns(conversations: DataFrame) -> DataFrame:
    """One row for each conversation with its faults, the cheapest edits and what they leave.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns are taken
    in order of ``turn``, nulls first, ties by role and text.  A turn is ``blank`` without a visible
    character, else ``duplicate`` if role and text came before, else ``truncated`` if its last visible
    character is none of ``.!?``.  Null roles and texts count as one space, so such a text is blank and such a role never fits.
    ``gaps`` counts missing numbers between the least and greatest turn, ``illegal`` the neighbours whose roles can't follow each other.
    ``audit`` has the first letter of each edit, and ``repaired_sha256`` is the hash of the repaired ``role:text`` lines.  Rows without a
    conv_id belong to no conversation and are left out; an empty table gives no rows.
    """
    scratch = Scratch(conversations.sparkSession, "turn-repair")
    visible = r"[^\x20\x09-\x0D]"
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")))
    # Equal turns are one row with their number: all but the first are repeats.
    turns = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies")).withColumn("same", F.md5("text"))
    turns = scratch.store(turns, "turns")
    first = turns.groupBy("conv_id", "role", "same").agg(F.min(F.struct("turn")).alias("first")).select(
        F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("same").alias("s"), F.col("first.turn").alias("t"), F.lit(True).alias("is_first"))
    turns = turns.join(first, (F.col("conv_id") == F.col("c")) & (F.col("role") == F.col("r")) & (F.col("same") == F.col("s"))
                       & F.col("turn").eqNullSafe(F.col("t")), "left")
    fault = (F.when(~F.col("text").rlike(visible), BLANK).when(F.col("is_first").isNull(), REPEATED)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), TRUNCATED).otherwise(FINE))
    turns = turns.withColumn("fault", fault)
    # Of equal turns that may stay, one does; the others follow it as repeats.
    rest = F.when((F.col("copies") > 1) & (F.col("fault") != BLANK) & (F.col("fault") != REPEATED),
                  F.array(F.struct("fault", F.lit(1).cast("long").alias("copies"), F.lit(0).alias("place")),
                          F.struct(F.lit(REPEATED).alias("fault"), (F.col("copies") - 1).alias("copies"), F.lit(1).alias("place"))))
    parts = F.coalesce(rest, F.array(F.struct("fault", "copies", F.lit(0).alias("place"))))
    order = ["conv_id", "turn", "role", "text", "place"]
    turns = turns.select("conv_id", "turn", "role", "text", F.explode(parts).alias("part")).select("conv_id", "turn", "role", "text", "part.*")
    turns = scratch.store(turns, "faults").repartitionByRange(*order).sortWithinPartitions(*order)
    turns = turns.select("conv_id", "turn", "role", "text", "fault", "copies", F.monotonically_increasing_id().alias("at"))
    solved = scratch.store(turns.mapInArrow(_solve, _ddl(_RESULT + _PIECE)), "solved")

    results = [name for name, _ in _RESULT]
    pieces = solved.where("at is not null")
    behind = pieces.select("conv_id", "at", "transition").groupBy("conv_id").applyInArrow(_costs_behind, "conv_id long, at long, after array<long>")
    pieces = pieces.select("conv_id", *(name for name, _ in _PIECE if name != "transition")).join(behind, ["conv_id", "at"])
    split = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(_assemble, _ddl(_RESULT))
    return solved.where("at is null").select(*results).unionAll(split)
