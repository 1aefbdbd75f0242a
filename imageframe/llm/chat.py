"""Minimum-cost repair of the order of roles in conversations, and their rendering as chat text.

A legal conversation is an optional system turn followed by user and assistant turns that alternate and
end with the assistant. Each turn may be kept, merged into the one before, given another role, or have
empty turns put ahead of it, each at a cost. Dynamic programming over the automaton of legal turns finds
the cheapest repair.

Turns are range-sorted, so a conversation of any length may span many tasks. Each task first sums up the
conversations at its two ends as tables of the cheapest cost between any two states. From these few
numbers follow the states at the cuts, and every task then settles its own turns.

The result has a row for each turn with its piece of the rendered text. Pieces joined in order of
``position`` give the whole conversation, however long it is.

Defined results: turns are ordered by number, nulls first, then by role and text, so repeated rows are
repeated turns. Null texts are empty. Unknown and null roles become whatever fits best. Rows with a null
conversation form one conversation. Text that looks like a turn's tag gets a blank after its ``<``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from imageframe.session import scratch_path, ship_package

ROLES = ("system", "user", "assistant")
START = 3  # the state before the first turn; other states are the role of the last turn
MERGE, RELABEL, INSERT, UNKNOWN = 1.0, 2.0, 3.0, 0.5
NEVER = float("inf")

#: (cost, roles of the empty turns put ahead) of a turn of the second role after the first.
STEPS = {
    (START, 0): (0.0, ()), (START, 1): (0.0, ()), (START, 2): (INSERT, (1,)),
    (0, 0): (MERGE, ()), (0, 1): (0.0, ()), (0, 2): (INSERT, (1,)),
    (1, 1): (MERGE, ()), (1, 2): (0.0, ()),
    (2, 2): (MERGE, ()), (2, 1): (0.0, ()),
}
#: Empty turns that complete a conversation after each role.
ENDINGS = {0: (1, 2), 1: (2,), 2: ()}


def _turn_cost(role: str | None, to: int) -> float:
    return 0.0 if role == ROLES[to] else RELABEL if role in ROLES else UNKNOWN


def _forward(costs: list[float], roles: list[str | None]) -> tuple[list[float], list[list[int]]]:
    """Cheapest cost of each state after the turns, and for each turn the best state before it."""
    back = []
    for role in roles:
        best, came = [NEVER] * 4, [START] * 4
        for (a, b), (step, _) in STEPS.items():
            cost = costs[a] + step + _turn_cost(role, b)
            if cost < best[b]:
                best[b], came[b] = cost, a
        costs = best
        back.append(came)
    return costs, back


def _only(state: int) -> list[float]:
    return [0.0 if s == state else NEVER for s in range(4)]


def _ending(state: int) -> float:
    return NEVER if state == START else INSERT * len(ENDINGS[state])


def repair(roles: list[str | None], start: int = START, end: int | None = None) -> list[int]:
    """The new role of each turn. ``end`` fixes the last one; else the conversation ends here."""
    costs, back = _forward(_only(start), roles)
    state = end if end is not None else min(range(3), key=lambda s: costs[s] + _ending(s))
    out = []
    for came in reversed(back):
        out.append(state)
        state = came[state]
    return out[::-1]


def _conversations(batches: Iterator[pa.RecordBatch], columns: int) -> Iterator[tuple]:
    """(partition, conversation, rows) of the turns of one task, which are sorted."""
    at, rows = None, []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in range(columns))):
            if row[:2] != at:
                if rows:
                    yield *at, rows
                at, rows = row[:2], []
            rows.append(row[2:])
    if rows:
        yield *at, rows


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest costs between states over each part of a conversation that is cut by partitions."""
    for part, conversation, rows in _conversations(batches, 3):
        costs = [_forward(_only(s), [r[0] for r in rows])[0] for s in range(4)]
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([sum(costs, [])], pa.list_(pa.float64())),
                                          pa.array([conversation], pa.string())], names=["part", "costs", "conversation"])


def _cut_states(parts: list[tuple[int, list[float]]]) -> dict[int, tuple[int, int | None]]:
    """The (start, end) state of each part of one conversation, given their cost tables in order."""
    costs, back = _only(START), []
    for _, table in parts:
        came = [min(range(4), key=lambda a: costs[a] + table[4 * a + b]) for b in range(4)]
        costs = [costs[a] + table[4 * a + b] for b, a in enumerate(came)]
        back.append(came)
    state = min(range(3), key=lambda s: costs[s] + _ending(s))
    out: dict[int, tuple[int, int | None]] = {}
    for (part, _), came in zip(reversed(parts), reversed(back)):
        out[part] = (came[state], state)
        state = came[state]
    return out


def _tag(role: int) -> str:
    return f"<|{ROLES[role]}|>\n"


def _escaped(text: str | None) -> str:
    return (text or "").replace("<|", "< |")


def repair_roles(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """(conversation, position, turn, role, new_role, action, rendered) of each turn.

    ``action`` is ``keep``, ``merge`` or ``relabel``, with ``+insert`` if empty turns come before or after.
    """
    spark = turns.sparkSession
    ship_package(spark)
    kinds = turns.schema[conversation].dataType.simpleString(), turns.schema[turn].dataType.simpleString()
    plain = turns.select(F.col(conversation).cast("string").alias("name"), F.col(conversation).alias("id"),
                         F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    order = ["name", "turn", "role", F.xxhash64("text"), F.monotonically_increasing_id()]  # the last splits equal rows
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = scratch_path(spark, "turns")
    plain.withColumns({"hash": order[3], "row": order[4]}).repartitionByRange(parts, "name", "turn", "role", "hash", "row").sortWithinPartitions(
        "name", "turn", "role", "hash", "row").select(
        F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("position"), "name", "id", "turn", "role", "text",
    ).write.parquet(path)
    sorted_turns = spark.read.parquet(path)
    # Ranges follow each other, so a conversation is cut only if it is the last of one part and the first of another.
    ends = sorted_turns.groupBy("part").agg(F.min_by("name", "position").alias("first"), F.max_by("name", "position").alias("last")).orderBy("part").collect()
    cut = {a.part for a, b in zip(ends, ends[1:]) if a.last == b.first} | {b.part for a, b in zip(ends, ends[1:]) if a.last == b.first}
    borders = {(e.part, n) for e in ends if e.part in cut for n in (e.first, e.last)}
    states: dict[tuple[int, str | None], tuple[int, int | None, bool]] = {}
    if borders:
        wanted = spark.createDataFrame(sorted(borders, key=str), "part int, name string").withColumnRenamed("part", "p").withColumnRenamed("name", "n")
        own = sorted_turns.join(F.broadcast(wanted), (F.col("part") == F.col("p")) & F.col("name").eqNullSafe(F.col("n")), "left_semi")
        tables = own.select("part", "name", "role", "position").repartition(parts, "part").sortWithinPartitions("part", "position").select(
            "part", "name", "role").mapInArrow(_tables, "part int, costs array<double>, conversation string").collect()  # two a partition at most
        by_name: dict[str | None, list[tuple[int, list[float]]]] = {}
        for t in sorted(tables, key=lambda t: t.part):
            by_name.setdefault(t.conversation, []).append((t.part, t.costs))
        for name, pieces in by_name.items():
            for part, (start, end) in _cut_states(pieces).items():
                states[part, name] = (start, end, part == pieces[-1][0])

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for part, name, rows in _conversations(batches, 7):
            start, end, last = states.get((part, name), (START, None, True))
            before = start
            new_roles = repair([r[1] for r in rows], start, end)
            for i, (new, (position, old, id, turn, words)) in enumerate(zip(new_roles, rows)):
                merged = new == before
                ahead = STEPS[before, new][1]
                behind = ENDINGS[new] if last and i == len(rows) - 1 else ()
                piece = "\n" + _escaped(words) if merged else ("\n" if before != START else "") + "".join(
                    _tag(r) + "\n" for r in ahead) + _tag(new) + _escaped(words)
                piece += "".join("\n" + _tag(r) for r in behind)
                action = ("merge" if merged else "keep" if old == ROLES[new] else "relabel") + ("+insert" if ahead or behind else "")
                out.append((id, position, turn, old, ROLES[new], action, piece))
                before = new
            if len(out) > 5000:
                yield _settled(out, schema)
                out = []
        if out:
            yield _settled(out, schema)

    result = f"conversation {kinds[0]}, position long, turn {kinds[1]}, role string, new_role string, action string, rendered string"
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    schema = to_arrow_schema(_parse_datatype_string(result))
    return sorted_turns.repartition(parts, "part").sortWithinPartitions("part", "position").select(
        "part", "name", "position", "role", "id", "turn", "text").mapInArrow(settle, result)


def _settled(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
