"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn. Blank turns and turns said before must go. The
edits are: keep a turn (K), give it the role of a user or assistant (R, 2),
delete it (D, 3), insert an empty user or assistant turn (I, 2). A turn that
stays although its text breaks off costs 1 more. Of equally cheap edit lists, the first in
ASCII order is taken.

The cheapest edits are a shortest path through four states (what the last turn
was) and all turns, found by a Viterbi search that runs in parallel:

1. *Chunks.* Turns are dealt in order into ranges; a range's part of one
   conversation, at most ``CHUNK_TURNS`` turns, is a chunk. One byte a turn is
   all that the search reads.
2. *Speculation.* Every chunk computes its costs backwards at once, as if the
   conversation ended after it, and traces the edits as if it began there.
3. *Fix-up.* A chunk whose neighbours say otherwise runs again, until none
   does. Costs to go that differ by a constant lead to the same edits, so they
   count as equal; after a few turns they no longer depend on what follows, and
   few passes are needed however long a conversation is.

Defined results: turns are taken by ``turn``, nulls first, equal ones by role
and text. A null role or text is one space. Rows without ``conv_id`` form one
conversation. No turns, no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamtables.llm.rows import row_batches, row_tuples
from streamtables.llm.workspace import new_run_dir
from streamtables.sinks.tables import read_table, write_table

CHUNK_TURNS = 1 << 16

# What a turn's byte says: its role's initial, and above that what is wrong with it.
INITIALS = "sua"
_OTHER = len(INITIALS)
SOUND, TRUNCATED, BLANK, DUPLICATE = 0, 4, 8, 12
_LEGAL = {(0, 1), (1, 2), (2, 1)}

# States: nothing yet, after a system, a user and an assistant turn. From each, the
# next turn of a user or assistant leads to one state.
NEXT = (2, 2, 3, 2)
ROLE_AFTER = {2: "user", 3: "assistant"}
_ENDING = ("", "II", "I", "")
END_COSTS = (0, 4, 2, 0)

_ORDER = "turn bigint, role string, h1 bigint, h2 bigint"
_RESULT = "costs string, state int, edits string, cost bigint"
CHUNKS = (
    f"conv_id bigint, chunk bigint, {_ORDER}, codes string, blank bigint, duplicate bigint, truncated bigint, "
    f"illegal bigint, first int, last int, distinct bigint, first_turn bigint, last_turn bigint, after string, before int, ends boolean, {_RESULT}"
)
REPAIRED = "conv_id bigint, position bigint, edit string, role string, text string"


def _lowered(costs: list[int]) -> tuple[int, ...]:
    least = min(costs)
    return tuple(cost - least for cost in costs)


def _kept_state(state: int, code: int) -> int | None:
    """The state after keeping a turn, if its role fits."""
    initial = code & 3
    if state == 0 and initial == 0:
        return 1
    return NEXT[state] if initial == NEXT[state] - 1 else None


def _extra(code: int) -> int:
    """What a turn costs for staying."""
    return int(code & ~3 == TRUNCATED)


@cache
def _costs_before(after: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Least cost to go from each state before a turn, from those after it."""
    extra, costs = _extra(code), []
    for state in range(4):
        options = [3 + after[state]]
        if code < BLANK:
            options.append(2 + extra + after[NEXT[state]])
            kept = _kept_state(state, code)
            if kept is not None:
                options.append(extra + after[kept])
        costs.append(min(options))
    for _ in range(3):  # insertions before the turn
        costs = [min(cost, 2 + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@cache
def _step(after: tuple[int, ...], code: int, state: int) -> tuple[str, int, int]:
    """The first cheapest edits at a turn in ASCII order, the state after it and their cost."""
    before, extra = _costs_before(after, code), _extra(code)
    edits, cost = "", 0
    while True:
        left = before[state]
        if 3 + after[state] == left:
            return edits + "D", state, cost + 3
        if 2 + before[NEXT[state]] == left:
            edits, state, cost = edits + "I", NEXT[state], cost + 2
            continue
        kept = _kept_state(state, code)
        if kept is not None and extra + after[kept] == left:
            return edits + "K", kept, cost + extra
        return edits + "R", NEXT[state], cost + 2 + extra


def solve_chunk(codes: bytes, after: tuple[int, ...], state: int, ends: bool) -> tuple[str, int, str, int]:
    """Costs to go before a chunk, less the least one, the state after it, its edits and their cost."""
    costs = [after]
    for code in reversed(codes):
        costs.append(_lowered(_costs_before(costs[-1], code)))
    edits, cost = [], 0
    for place, code in enumerate(codes, 2):
        letters, state, paid = _step(costs[-place], code, state)
        edits.append(letters)
        cost += paid
    if ends:
        edits.append(_ENDING[state])
        cost += END_COSTS[state]
    return _text(costs[-1]), state, "".join(edits), cost


def _text(costs: tuple[int, ...]) -> str:
    return ",".join(map(str, costs))


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with the columns that order them; two hashes stand for the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(" "))
    return turns.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").cast("bigint"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        text.alias("text"),
    ).select("conv_id", "turn", "role", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(1), "text").alias("h2"), "text")


def _coded(ordered: DataFrame) -> DataFrame:
    """The order of turns and a byte for each, not yet marking turns said before."""
    initial = F.position(F.substring("role", 1, 1), F.lit(INITIALS)) - 1
    known = F.length("role") > 0
    last = F.regexp_extract("text", r"([^ \t-\r])[ \t-\r]*\z", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    code = F.when(known & (initial >= 0), initial).otherwise(_OTHER) + fault
    return ordered.select("conv_id", "turn", "role", "h1", "h2", code.cast("int").alias("code"))


def _build(chunk_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deals turns in order into chunks and solves each as if it were a whole conversation."""

    def chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
        number = TaskContext.get().partitionId() << 40
        for conv_id, turns in groupby(rows, itemgetter(0)):
            previous, codes = None, bytearray()
            for _, turn, role, h1, h2, code, again in turns:
                place = turn, role, h1, h2
                if len(codes) == chunk_turns:
                    yield chunk(conv_id, number, start, codes, numbers)
                    number, codes = number + 1, bytearray()
                if not codes:
                    start, numbers = place, (0, None, None)
                if turn is not None and turn != numbers[2]:
                    numbers = numbers[0] + 1, turn if numbers[1] is None else numbers[1], turn
                if code < BLANK and (again or place == previous):
                    code = DUPLICATE + (code & 3)
                codes.append(code)
                previous = place
            yield chunk(conv_id, number, start, codes, numbers)
            number += 1

    def chunk(conv_id: int, number: int, start: tuple, codes: bytearray, numbers: tuple) -> tuple:
        initials = [code & 3 for code in codes]
        illegal = sum(pair not in _LEGAL for pair in zip(initials, initials[1:]))
        faults = [sum(code & 12 == fault for code in codes) for fault in (BLANK, DUPLICATE, TRUNCATED)]
        solved = solve_chunk(bytes(codes), END_COSTS, 0, True)
        text = codes.decode("latin-1")
        return (
            *(conv_id, number, *start, text, *faults, illegal, initials[0], initials[-1], *numbers),
            *(_text(END_COSTS), 0, True, *solved),
        )

    return lambda batches: row_batches(chunks(row_tuples(batches)), CHUNKS)


def _solve_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks solved with what their neighbours now say, given in the last three columns."""
    names = [column.split()[0] for column in CHUNKS.split(", ")]
    codes, after = names.index("codes"), names.index("after")

    def solved(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *row, costs, state, ends in rows:
            if (costs, state, ends) != tuple(row[after : after + 3]):
                result = solve_chunk(row[codes].encode("latin-1"), tuple(map(int, costs.split(","))), state, ends)
                row[after:] = costs, state, ends, *result
            yield tuple(row)

    yield from row_batches(solved(row_tuples(batches)), CHUNKS)


def plan_repairs(turns: DataFrame, chunk_turns: int = CHUNK_TURNS) -> DataFrame:
    """The cheapest edits of ``turns`` (conv_id, turn, role, text), a row per chunk.

    ``repair_report`` and ``repaired_turns`` read this table."""
    spark = turns.sparkSession
    run = new_run_dir(spark, "turn_repair")
    coded = read_table(spark, write_table(_coded(_turns(turns)), f"{run}/coded"))

    # turns said before: all but the first of those with equal role and text
    same = ["conv_id", "role", "h1", "h2"]
    said = coded.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).where("n > 1")
    said = said.select(*[F.col(name).alias(f"said_{name}") for name in same], "first")
    match = [coded[name].eqNullSafe(said[f"said_{name}"]) for name in same]
    again = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("again")
    marked = coded.join(said, match, "left").select(*coded.columns, again)

    order = ["conv_id", "turn", "role", "h1", "h2"]
    dealt = marked.repartitionByRange(*order).sortWithinPartitions(*order)
    plans = read_table(spark, write_table(dealt.mapInArrow(_build(chunk_turns), CHUNKS), f"{run}/chunks"))

    several = plans.groupBy("conv_id").agg(F.count("*").alias("n")).where("n > 1").select(F.col("conv_id").alias("long_id"))
    if several.isEmpty():
        return plans
    whole = plans.join(several, plans["conv_id"].eqNullSafe(several["long_id"]), "left_anti")
    parts = plans.join(several, plans["conv_id"].eqNullSafe(several["long_id"]), "left_semi")
    following = Window.partitionBy("conv_id").orderBy("chunk")
    passes = 0
    while True:
        parts = read_table(spark, write_table(parts, f"{run}/pass-{passes}"))
        said = parts.select(
            F.col("chunk").alias("at"),
            F.coalesce(F.lead("costs").over(following), F.lit(_text(END_COSTS))).alias("new_after"),
            F.coalesce(F.lag("state").over(following), F.lit(0)).alias("new_before"),
            F.lead("chunk").over(following).isNull().alias("new_ends"),
        )
        told = parts.join(said, parts["chunk"] == said["at"]).drop("at")
        if told.where("after != new_after or before != new_before or ends != new_ends").isEmpty():
            return whole.unionByName(_joined_counts(parts))
        parts, passes = told.mapInArrow(_solve_again, CHUNKS), passes + 1


def _joined_counts(parts: DataFrame) -> DataFrame:
    """Counts of a long conversation's chunks, corrected for the turns on both sides of a cut."""
    following = Window.partitionBy("conv_id").orderBy("chunk")
    cuts = parts.select(
        F.col("chunk").alias("at"),
        F.lag("last").over(following).alias("last_before"),
        F.lag("last_turn").over(following).alias("turn_before"),
    )
    pair = F.struct(F.col("last_before").alias("a"), F.col("first").alias("b"))
    legal = pair.isin(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in sorted(_LEGAL)])
    illegal = F.when(F.col("last_before").isNotNull() & ~legal, 1).otherwise(0)
    shared = F.when(F.col("turn_before") == F.col("first_turn"), 1).otherwise(0)
    joined = parts.join(cuts, parts["chunk"] == cuts["at"])
    joined = joined.withColumns({"illegal": F.col("illegal") + illegal, "distinct": F.col("distinct") - shared})
    return joined.select(*parts.columns)


def repair_report(plans: DataFrame) -> DataFrame:
    """Per conversation what was wrong and the cheapest repair: ``conv_id, gaps,
    blank, duplicate, truncated, illegal, cost, audit``.

    A turn counts under its first fault. ``gaps`` are the numbers missing between
    the least and the greatest turn, ``illegal`` the neighbours whose roles may not
    follow each other, ``audit`` the edits' letters in order."""
    counts = [F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated", "illegal", "cost")]
    gaps = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("distinct")
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("chunk", "edits"))), lambda c: c["edits"]), "")
    return plans.groupBy("conv_id").agg(F.coalesce(gaps, F.lit(0)).alias("gaps"), *counts, audit.alias("audit"))


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The conversations after repair: ``conv_id, position, edit, role, text``.

    A conversation's rows come together and in order, one turn at a time."""

    def repaired(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            state, position, edits, at = 0, 0, "", 0
            for _, role, text, more in own:
                if more is not None:
                    edits, at = edits[at:] + more, 0
                    continue
                while edits[at] == "I":
                    state, at = NEXT[state], at + 1
                    yield conv_id, position, "I", ROLE_AFTER[state], ""
                    position += 1
                edit, at = edits[at], at + 1
                if edit == "D":
                    continue
                if edit == "K":
                    state = 1 if role[0] == INITIALS[0] else NEXT[state]
                else:
                    state = NEXT[state]
                    role = ROLE_AFTER[state]
                yield conv_id, position, edit, role, text
                position += 1
            for _ in edits[at:]:
                state = NEXT[state]
                yield conv_id, position, "I", ROLE_AFTER[state], ""
                position += 1

    none = F.lit(None)
    said = _turns(turns).select("*", none.cast("string").alias("edits"), none.cast("bigint").alias("chunk"))
    edits = plans.select("conv_id", "turn", "role", "h1", "h2", none.cast("string").alias("text"), "edits", "chunk")
    together = edits.union(said).repartition("conv_id")
    ordered = together.sortWithinPartitions("conv_id", "turn", "role", "h1", "h2", F.col("chunk").asc_nulls_last())
    return ordered.select("conv_id", "role", "text", "edits").mapInArrow(
        lambda batches: row_batches(repaired(row_tuples(batches)), REPAIRED), REPAIRED
    )


def repaired_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256`` of repaired turns in order: the digest of all
    ``role:text``, joined by line feeds. Conversations without a turn left have none."""
    columns = "conv_id bigint, repaired_sha256 string"

    def digests(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, turns in groupby(rows, itemgetter(0)):
            digest = sha256()
            for _, position, role, text in turns:
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    turns = repaired.select("conv_id", "position", "role", "text")
    return turns.mapInArrow(lambda batches: row_batches(digests(row_tuples(batches)), columns), columns)
