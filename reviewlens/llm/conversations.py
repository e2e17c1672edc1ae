"""Repairing the order of speakers in conversations with the cheapest edits.

A sound conversation is empty, or opens with at most one system turn and then alternates
between user and assistant, user first. Turns may be kept, given another role or deleted, and
empty turns may be inserted. Blank and repeated turns must go; cut-off turns may stay at a price.

Iterative-deepening A* finds the edits: a depth-first search tries edits in ASCII order under a
cost bound that rises until a path is accepted, so the first accepted path is the answer. A table
of failed states keeps it from searching one twice. Long conversations are searched in segments,
from every state that the turns before may end in, and the cheapest chain of segments wins.

A conversation is read as a stream of sorted turns: tasks hold one letter for each of its turns,
never its texts. Turns come in the order of their number, null first; turns that share a number
are ordered by role and a hash of their text, which puts copies side by side. A null role or text
counts as one space. Rows without a conv_id form a conversation of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.workspace import cut_lineage

# States of a conversation, by the turn it ends with.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
COMPLETE = (EMPTY, ASSISTANT)
# Which state a kept turn leads to, by the state before and the first letter of its role.
KEPT = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
REROLE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 3, 4, 3, 3
# A turn's letter is that of its role, or OTHER, in upper case if it is cut off. DOOMED must go.
OTHER, DOOMED = "x", "-"
SEGMENT_TURNS = 6

# The order of turns; Spark sorts nulls first.
ORDER = ("turn", "role", "text_key")
PLAN_SCHEMA = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
               "cost long, audit string")
REPAIRED_SCHEMA = "conv_id long, position long, role string, text string, edit string"


def _spoken_next(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _edits(turn: str | None, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits in ASCII order: letter, cost, turns used up and the state after."""
    if turn is not None:
        yield "D", DELETE_COST, 1, state
    yield "I", INSERT_COST, 0, _spoken_next(state)
    if turn is not None and turn != DOOMED:
        extra = CUT_OFF_COST * turn.isupper()
        kept = KEPT.get((state, turn.lower()))
        if kept is not None:
            yield "K", extra, 1, kept
        yield "R", REROLE_COST + extra, 1, _spoken_next(state)


@lru_cache(maxsize=1 << 16)
def cheapest_edits(turns: str, start: int = EMPTY, ends: tuple[int, ...] = COMPLETE) -> tuple[int, str] | None:
    """The cost and letters of the cheapest edits that lead from ``start`` to one of ``ends``,
    the first in ASCII order if several cost the same; None if there are none."""
    if not (USER in ends or ASSISTANT in ends or start in ends or start == EMPTY and "s" in turns.lower()):
        return None
    # No turn costs less than this, whatever comes before it.
    least = [0]
    for turn in reversed(turns):
        least.append(least[-1] + (DELETE_COST if turn == DOOMED else CUT_OFF_COST * turn.isupper()))
    least.reverse()
    bound = least[0]
    while True:
        failed: dict[tuple[int, int], int] = {}
        excess = []

        def search(at: int, state: int, budget: int) -> str | None:
            if at == len(turns) and state in ends:
                return ""
            if failed.get((at, state), -1) >= budget:
                return None
            for letter, cost, used, after in _edits(turns[at] if at < len(turns) else None, state):
                over = cost + least[at + used] - budget
                if over > 0:
                    excess.append(over)
                    continue
                rest = search(at + used, after, budget - cost)
                if rest is not None:
                    return letter + rest
            failed[at, state] = budget
            return None

        found = search(0, start, bound)
        if found is not None:
            return bound, found
        bound += min(excess)


def plan_edits(turns: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for a conversation of any length. Of paths that
    reach a state at equal cost none begins another, so the smaller one stays the smaller."""
    paths = {EMPTY: (0, "")}
    for at in range(0, max(1, len(turns)), SEGMENT_TURNS):
        segment = turns[at:at + SEGMENT_TURNS]
        goals = [COMPLETE] if at + SEGMENT_TURNS >= len(turns) else [(state,) for state in range(4)]
        reached = {}
        for goal in goals:
            tails = ((path, cheapest_edits(segment, state, goal)) for state, path in paths.items())
            found = [(path[0] + tail[0], path[1] + tail[1]) for path, tail in tails if tail]
            if found:
                reached[goal[0]] = min(found)
        paths = reached
    return min(paths.values())


def _with_keys(turns: DataFrame) -> DataFrame:
    space = F.lit(" ")
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text")
                        ).withColumn("text_key", F.unhex(F.md5("text")))


def _letter() -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    return (F.when(F.col("blank") | F.col("duplicate"), DOOMED)
            .when(F.col("truncated"), F.upper(role)).otherwise(role))


def find_faults(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its letter, its first fault, whether its speaker may not follow
    the one before, and how many numbers are missing before it. Equal turns are found by counting,
    so a text that one conversation repeats very often is no large group."""
    last = F.expr(r"right(regexp_replace(text, '[\\x20\\x09-\\x0D]+$', ''), 1)")
    rows = _with_keys(turns).select("conv_id", "turn", "role", "text_key", last.alias("last"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = cut_lineage(rows.groupBy("conv_id", "role", "text_key")
                           .agg(F.min(place).alias("first_place"), F.count(F.lit(1)).alias("copies"))
                           .where("copies > 1").drop("copies"))
    rows, repeated = rows.alias("r"), repeated.alias("f")
    same = F.lit(True)
    for name in ("conv_id", "role", "text_key"):
        same = same & F.col(f"r.{name}").eqNullSafe(F.col(f"f.{name}"))
    rows = rows.join(repeated, same, "left").select("r.*", "first_place")
    before = Window.partitionBy("conv_id").orderBy(*ORDER)
    previous = lambda name: F.lag(name).over(before)
    is_copy = (previous("turn").eqNullSafe(F.col("turn")) & (previous("role") == F.col("role"))
               & (previous("text_key") == F.col("text_key")))
    blank = F.col("last") == ""
    duplicate = F.col("first_place").isNotNull() & ((place > F.col("first_place")) | F.coalesce(is_copy, F.lit(False)))
    speakers = F.concat(F.substring(previous("role"), 1, 1), F.substring("role", 1, 1))
    return rows.select(
        "conv_id", "turn", "role", "text_key", blank.alias("blank"), (~blank & duplicate).alias("duplicate"),
        (~blank & ~duplicate & ~F.col("last").isin(".", "!", "?")).alias("truncated"),
        F.coalesce(~speakers.isin("su", "ua", "au"), F.lit(False)).alias("illegal"),
        F.greatest(F.col("turn") - previous("turn") - 1, F.lit(0)).alias("gaps")).withColumn("letter", _letter())


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: missing turn numbers, faults, speakers out of order, and the cost
    and letters (Delete, Insert, Keep, Rerole) of its cheapest edits."""
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal"]

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, letters, totals = None, [], np.zeros(len(counts), np.int64)

        def planned() -> tuple:
            return (conversation[0], *totals.tolist(), *plan_edits("".join(letters)))

        for batch in batches:
            done = []
            ids = batch["conv_id"].to_pylist()
            codes = "".join(batch["letter"].to_pylist())
            values = np.stack([batch[name].to_numpy() for name in counts])
            starts = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
            for start, end in zip(starts, [*starts[1:], len(ids)]):
                if conversation != (ids[start],):
                    if conversation:
                        done.append(planned())
                    conversation, letters, totals = (ids[start],), [], np.zeros(len(counts), np.int64)
                letters.append(codes[start:end])
                totals += values[:, start:end].sum(axis=1)
            yield _batch(done, PLAN_SCHEMA)
        if conversation:
            yield _batch([planned()], PLAN_SCHEMA)

    faults = find_faults(turns).select("conv_id", "turn", "role", "text_key", "letter",
                                       *(F.coalesce(F.col(name).cast("long"), F.lit(0)).alias(name) for name in counts))
    sorted_turns = faults.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return sorted_turns.select("conv_id", "letter", *counts).mapInArrow(plan, PLAN_SCHEMA)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64() if kind == "long" else pa.string()) for column, (_, kind) in zip(columns, fields)],
        names=[name for name, _ in fields])


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all repaired conversations with their new positions and roles. ``plans`` holds
    each conversation's ``audit``. Rows come conversation by conversation, in order."""
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, audit, at, state, position = None, "", 0, EMPTY, 0
        names = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
        for batch in batches:
            done = []
            for conv_id, planned, role, text in zip(*(batch[name].to_pylist()
                                                      for name in ("conv_id", "audit", "role", "text"))):
                if planned is not None:
                    conversation, audit, at, state, position = conv_id, planned, 0, EMPTY, 0
                else:
                    edit, at = audit[at], at + 1
                    if edit != "D":
                        state = KEPT[state, role[0]] if edit == "K" else _spoken_next(state)
                        done.append((conversation, position, role if edit == "K" else names[state], text, edit))
                        position += 1
                # Insertions stand before the next turn, or at the end.
                while at < len(audit) and audit[at] == "I":
                    state, at = _spoken_next(state), at + 1
                    done.append((conversation, position, names[state], "", "I"))
                    position += 1
            yield _batch(done, REPAIRED_SCHEMA)

    rows = _with_keys(turns).withColumn("audit", F.lit(None).cast("string"))
    # A conversation's plan goes before its turns.
    rows = rows.unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
            .select("conv_id", "audit", "role", "text").mapInArrow(apply, REPAIRED_SCHEMA))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): the hash of ``role:text`` lines of each conversation, from rows
    in the order in which ``repair_conversations`` gives them."""
    schema = "conv_id long, repaired_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state = None, None
        for batch in batches:
            done = []
            for conv_id, position, role, text in zip(*(batch[name].to_pylist()
                                                       for name in ("conv_id", "position", "role", "text"))):
                if position == 0:
                    if state:
                        done.append((conversation, state.hexdigest()))
                    conversation, state = conv_id, sha256()
                state.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield _batch(done, schema)
        if state:
            yield _batch([(conversation, state.hexdigest())], schema)

    return repaired.mapInArrow(digest, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: the faults of its ``turns``, its cheapest
    edits and a hash of the result. A conversation without turns has no faults and needs no edits."""
    plans = cut_lineage(plan_repairs(turns))
    digests = conversation_digests(repair_conversations(turns, plans))
    ids = conversations.select(F.col("conv_id").cast("long")).distinct()
    found = (ids.alias("i").join(plans.alias("p"), F.col("i.conv_id").eqNullSafe(F.col("p.conv_id")), "left")
             .join(digests.alias("d"), F.col("i.conv_id").eqNullSafe(F.col("d.conv_id")), "left"))
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return found.select("i.conv_id", *(F.coalesce(name, F.lit(0)).alias(name) for name in numbers),
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
