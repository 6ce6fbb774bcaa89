"""Repair and rendering of chat conversations.

A legal conversation is an optional system turn, then user and assistant in turn,
the assistant last.  A shortest path through this automaton decides for each turn
whether it keeps its role, gets another, joins the turn before, or follows an empty
turn put in between, at the least total cost.

Conversations are cut into segments of neighbouring turns.  What a segment costs
from each state to each other is a small matrix, so a very long conversation is
solved in parallel: matrices first, then the states between segments, and last the
text of each segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.llm.tables import read_text_table, stored

#: Turn numbers that one segment spans.
SEGMENT = 256
#: Costs of a repair: join a turn of the same or of another role, change a role, put in an empty turn.
JOIN_SAME, JOIN_OTHER, RELABEL, INSERT = 1, 5, 3, 2
ROLES = ("system", "user", "assistant")
#: Which roles may follow each state; "" is the start.
NEXT = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
STATES, NEVER = tuple(NEXT), 1 << 40


def moves(state: str, role: str | None) -> Iterator[tuple[int, str, str]]:
    """``(cost, new state, empty role before)`` of each way to take in a turn; an empty
    role of "+" joins it to the turn before."""
    if state:
        yield (JOIN_SAME if role == state else JOIN_OTHER), state, "+"
    for new in NEXT[state]:
        yield (0 if role == new else RELABEL), new, ""
        for after in NEXT[new]:
            yield INSERT + (0 if role == after else RELABEL), after, new


def best_paths(state: str, roles: list[str | None]) -> list[dict[str, tuple[int, str, str]]]:
    """For each turn: by state after it, the least cost, the state before and the empty role."""
    costs, steps = {state: 0}, []
    for role in roles:
        step: dict[str, tuple[int, str, str]] = {}
        for before, spent in costs.items():
            for cost, after, empty in moves(before, role):
                if after not in step or spent + cost < step[after][0]:
                    step[after] = (spent + cost, before, empty)
        steps.append(step)
        costs = {s: step[s][0] for s in step}
    return steps


def ending(state: str) -> int:
    """Cost of ending in a state: after a user turn an empty assistant turn is added."""
    return {"": 0, "assistant": 0, "user": INSERT, "system": 2 * INSERT}[state]


def _by_key(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[tuple[tuple, list[dict]]]:
    """Groups of rows that follow each other with equal first ``n`` columns."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, group in groupby(rows, key=lambda row: tuple(row.values())[:n]):
        yield key, list(group)


def _made(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array([r[i] for r in rows], field.type) for i, field in enumerate(schema)], schema=schema)


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield _made(waiting, schema)
            waiting = []
    yield _made(waiting, schema)


_COSTS = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("costs", pa.list_(pa.int64()))])
_STATES = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("entry", pa.string()), ("leave", pa.string()), ("last", pa.bool_())])
_TEXTS = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("text", pa.string()), ("n_turns", pa.int64()), ("cost", pa.int64()),
                    ("joined", pa.int64()), ("relabelled", pa.int64()), ("inserted", pa.int64())])


def _segment_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for (conv_id, segment), turns in _by_key(batches, 2):
            ends = [best_paths(s, [t["role"] for t in turns])[-1] for s in STATES]
            yield conv_id, segment, [end[s][0] if s in end else NEVER for end in ends for s in STATES]
    return _batched(rows(), _COSTS)


def _segment_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states in which each segment of the cheapest repair begins and ends."""
    def rows() -> Iterator[tuple]:
        for (conv_id,), segments in _by_key(batches, 1):
            costs, back = {"": 0}, []
            for part in segments:
                step = {}
                for before, spent in costs.items():
                    for after, cost in zip(STATES, part["costs"][4 * STATES.index(before):]):
                        if cost < NEVER and (after not in step or spent + cost < step[after][0]):
                            step[after] = (spent + cost, before)
                back.append(step)
                costs = {s: c for s, (c, _) in step.items()}
            state, found = min(costs, key=lambda s: (costs[s] + ending(s), STATES.index(s))), []
            for part, step in zip(reversed(segments), reversed(back)):
                found.append((conv_id, part["segment"], step[state][1], state, not found))
                state = step[state][1]
            yield from reversed(found)
    return _batched(rows(), _STATES)


def render(turns: list[dict], entry: str, leave: str, last: bool) -> tuple[str, int, int, int, int]:
    """Text of a segment, its cost, and how many turns were joined, relabelled and put in."""
    steps, path, state = best_paths(entry, [t["role"] for t in turns]), [], leave
    for step in reversed(steps):
        _, before, empty = step[state]
        path.append((before, empty, state))
        state = before
    text, joined, relabelled, inserted = [], 0, 0, 0
    close = lambda state: "<|im_end|>\n" if state else ""
    for turn, (before, empty, role) in zip(turns, reversed(path)):
        content = (turn["text"] or "").replace("<|im_", "< |im_")  # markup inside a text is only text
        if empty == "+":
            text.append("\n" + content)
            joined += 1
            relabelled += turn["role"] != role
            continue
        text.append(close(before))
        if empty:
            text.append(f"<|im_start|>{empty}\n<|im_end|>\n")
            inserted += 1
        text.append(f"<|im_start|>{role}\n{content}")
        relabelled += turn["role"] != role
    cost = steps[-1][leave][0]
    if last:
        text.append(close(leave))
        missing = {"user": ("assistant",), "system": ("user", "assistant")}.get(leave, ())
        text += [f"<|im_start|>{role}\n<|im_end|>\n" for role in missing]
        inserted += len(missing)
        cost += ending(leave)
    return "".join(text), cost, joined, relabelled, inserted


def _render_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for (conv_id, segment), turns in _by_key(batches, 2):
            first = turns[0]
            text, *counts = render(turns, first["entry"], first["leave"], first["last"])
            yield conv_id, segment, text, len(turns), *counts
    return _batched(rows(), _TEXTS)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repaired and rendered conversations of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    One row per conversation and stretch of 256 turn numbers: ``conv_id``, ``part``,
    ``text``, ``n_turns``, ``cost``, and the turns ``joined``, ``relabelled`` and
    ``inserted``.  The texts of a conversation's parts, joined in order, are the whole.

    Turns are in order of number, role and text; those without a number come last.
    Roles are read without case and outer spaces; a null or unknown role can become
    any.  Null texts are empty.  Turns without ``conv_id`` are one conversation.
    Repeated rows are turns of their own.  Other columns are ignored.
    """
    role = F.lower(F.trim(F.col("role").cast("string")))
    turns = turns.select(F.col("conv_id").cast("long"), F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit((1 << 62))).cast("long").alias("segment"),
                         F.col("turn").cast("long"), F.when(role.isin(*ROLES), role).alias("role"), F.col("text").cast("string"))
    order = ["turn", "role", "text"]
    costs = (turns.repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", *order)
             .select("conv_id", "segment", "role").mapInArrow(_segment_costs, "conv_id long, segment long, costs array<long>"))
    states = stored(costs.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
                    .mapInArrow(_segment_states, "conv_id long, segment long, entry string, leave string, last boolean"), "chat-states")
    known = states.select(F.col("conv_id").alias("of"), F.col("segment").alias("at"), "entry", "leave", "last")
    return (turns.join(known, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("segment") == F.col("at")))
            .repartition("conv_id", "segment").sortWithinPartitions("conv_id", "segment", *order)
            .select("conv_id", "segment", "role", "text", "entry", "leave", "last")
            .mapInArrow(_render_segments, "conv_id long, part long, text string, n_turns long, cost long, joined long, relabelled long, inserted long"))


def format_conversations_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored conversations, repaired and rendered."""
    return format_conversations(read_text_table(spark, tables_dir, "conversations"))
