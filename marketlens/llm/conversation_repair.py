"""The cheapest edits that turn damaged conversations into well-formed ones.

A well-formed conversation is empty, or an optional system turn followed by user and
assistant turns in strict alternation, ending with the assistant. Turns are kept, deleted,
given another role or inserted, each at a price, and the cheapest edits follow from dynamic
programming over the role of the turn before.

The costs of all ways to go on are computed backwards. They are stored only at checkpoints,
about as many as the square root of the number of turns. Walking forward, the costs of one
stretch between checkpoints are computed again and the edits are read off. A long
conversation thus needs one byte for each turn and little else. Texts are streamed past the
edits and never gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as t

#: Prices: another role, a deletion, an insertion, and a turn left in place though its text breaks off.
REROLE, DELETE, INSERT, BROKEN = 1, 2, 5, 5

# What came before: nothing, a system, a user or an assistant turn. A conversation may end at the first and the last.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
# The state after a user or assistant turn that fits; exactly one of the two does.
_FITTING = (_USER, _USER, _ASSISTANT, _USER)
# The states before which a turn of a role fits as it is, by the initial of the role.
_FITS = {"s": (_NOTHING,), "u": (_NOTHING, _SYSTEM, _ASSISTANT), "a": (_USER,)}
_AFTER = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
# What may follow each other, by initials.
_LEGAL = {"su", "ua", "au"}
# Costs at the end of a conversation.
_END = (0, 2 * INSERT, INSERT, 0)

# A turn is a byte: its role's place in this string, plus 4 for broken and 8 for unusable texts.
_ROLES = "sua?"
_BROKEN, _UNUSABLE = 4, 8


def _row_options(after: tuple[int, ...], turn: int, state: int) -> list[tuple[int, str, int]]:
    """Cost, initial and next state of what can be done with a turn, by initial."""
    options = [(DELETE + after[state], "D", state)]
    if turn < _UNUSABLE:
        extra, role = BROKEN if turn & _BROKEN else 0, _ROLES[turn & 3]
        if state in _FITS.get(role, ()):
            options.append((extra + after[_AFTER[role]], "K", _AFTER[role]))
        options.append((REROLE + extra + after[_FITTING[state]], "R", _FITTING[state]))
    return options


@cache
def _before(after: tuple[int, ...], turn: int) -> tuple[tuple[int, ...], int]:
    """Costs before a turn from those after it, less their minimum, and this minimum."""
    costs = [min(_row_options(after, turn, state))[0] for state in range(4)]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_FITTING[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@cache
def _edits(after: tuple[int, ...], turn: int, state: int) -> tuple[str, int]:
    """The least initials among the cheapest edits up to and with this turn, and the state they lead to."""
    costs, least = _before(after, turn)
    edits = ""
    while True:
        options = [*_row_options(after, turn, state), (INSERT + costs[_FITTING[state]] + least, "I", _FITTING[state])]
        _, initial, state = min((o for o in options if o[0] == costs[state] + least), key=itemgetter(1))
        edits += initial
        if initial != "I":
            return edits, state


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """The cost and the initials of the cheapest edits of a conversation; of equal ones, the least in ASCII order."""
    stretch = isqrt(len(turns)) + 1
    costs, total, checkpoints = _END, 0, []
    for place in range(len(turns) - 1, -1, -1):
        if (place + 1) % stretch == 0 or place == len(turns) - 1:
            checkpoints.append((place + 1, costs))
        costs, least = _before(costs, turns[place])
        total += least
    total += costs[_NOTHING]
    state, found, start = _NOTHING, [], 0
    for end, costs in reversed(checkpoints):
        after = [costs]
        for place in range(end - 1, start, -1):
            after.append(_before(after[-1], turns[place])[0])
        for place in range(start, end):
            edits, state = _edits(after.pop(), turns[place], state)
            found.append(edits)
        start = end
    return total, "".join(found) + "I" * (_END[state] // INSERT)


def _order(text: Column) -> list[Column]:
    """Turns by number; those with the same number by role, beginning of the text, and hash."""
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.left(text, F.lit(16)), F.xxhash64("role", text)]


def _plain(turns: DataFrame, key: str) -> DataFrame:
    role, text = (F.coalesce(F.col(name), F.lit("")).alias(name) for name in ("role", "text"))
    return turns.select(F.col(key).alias("key"), "turn", role, text)


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each conversation; those of one conversation lie next to each other."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
    return groupby(rows, itemgetter(0))


def find_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """The faults of every conversation in `turns` and the cheapest edits that mend it.

    `turns` has `key`, `turn`, `role` and `text`; other columns are ignored. Returns one row per key:
    `gaps` (missing turn numbers), `blank`, `duplicate` (role and text as in an earlier turn) and
    `truncated` (no closing mark) turns, each counted by its first fault, `illegal` pairs of
    neighbouring roles, the `cost` of the edits, and their initials in order as `edits`: Keep,
    Delete, Rerole and Insert. Blank and duplicate turns are always deleted. Null roles and texts
    count as empty, null turns come first and have no number. Repeated rows are duplicates. A table
    without rows gives none.
    """
    text = F.col("text")
    again = F.row_number().over(Window.partitionBy("key", F.xxhash64("role", "text")).orderBy(*_order(text))) > 1
    blank = ~text.rlike(r"[^ \t-\r]")
    broken = ~text.rlike(r"[.!?][ \t-\r]*\z")
    fault = F.when(blank, 3).when(again, 2).when(broken, 1).otherwise(0)
    narrow = _plain(turns, key).select("key", "turn", F.left("role", F.lit(1)).alias("initial"), fault.alias("fault"), *[c.alias(f"o{i}") for i, c in enumerate(_order(text)[1:])])
    ordered = narrow.repartition("key").sortWithinPartitions("key", F.asc_nulls_first("turn"), "o0", "o1", "o2")
    schema = t.StructType([
        t.StructField(key, turns.schema[key].dataType), *[t.StructField(name, t.LongType()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
        t.StructField("edits", t.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, rows in _conversations(batches):
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (name, *_report(rows)), strict=True))], _arrow_schema(batch_type, schema))

    batch_type = turns.select(key).limit(0).toArrow().schema.field(0).type
    return ordered.select("key", "turn", "initial", "fault").mapInArrow(run, schema)


def _arrow_schema(key_type: pa.DataType, schema: t.StructType) -> pa.Schema:
    kinds = [key_type, *[pa.string() if field.dataType == t.StringType() else pa.int64() for field in schema.fields[1:]]]
    return pa.schema(list(zip(schema.names, kinds, strict=True)))


def _report(rows: Iterator[tuple]) -> tuple:
    """Counts of faults, cost and edits of one conversation."""
    codes, faults, illegal = bytearray(), [0, 0, 0, 0], 0
    first = last = previous = None
    numbers = 0
    for _, turn, initial, fault in rows:
        if turn is not None and turn != last:
            first, last, numbers = turn if first is None else first, turn, numbers + 1
        illegal += previous is not None and previous + initial not in _LEGAL
        previous = initial
        faults[fault] += 1
        role = _ROLES.find(initial) if initial in ("s", "u", "a") else 3
        codes.append(role + (0, _BROKEN, _UNUSABLE, _UNUSABLE)[fault])
    gaps = last - first + 1 - numbers if numbers else 0
    return gaps, faults[3], faults[2], faults[1], illegal, *cheapest_edits(bytes(codes))


def repaired_turns(turns: DataFrame, repairs: DataFrame, key: str = "conv_id") -> DataFrame:
    """The turns of all conversations after the edits in `repairs`: `key`, `place`, `role` and `text`.

    Turns of a conversation lie in one partition, in order, and are numbered from 0. Inserted turns
    have an empty text. Conversations of which nothing is left have no row.
    """
    none = F.lit(None)
    edits = repairs.select(F.col(key).alias("key"), none.cast(turns.schema["turn"].dataType).alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"), "edits")
    rows = edits.union(_plain(turns, key).withColumn("edits", none.cast("string")))
    ordered = rows.repartition("key").sortWithinPartitions("key", F.col("edits").isNull(), *_order(F.col("text")))
    schema = t.StructType([t.StructField(key, turns.schema[key].dataType), t.StructField("place", t.LongType()), t.StructField("role", t.StringType()), t.StructField("text", t.StringType())])
    key_type = turns.select(key).limit(0).toArrow().schema.field(0).type

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for name, rows in _conversations(batches):
            for place, (role, text) in enumerate(_edited(rows)):
                out.append((name, place, role, text))
                size += len(text) + 50
                if size > 1_000_000:
                    yield _turn_batch(out, key_type, schema.names)
                    out, size = [], 0
        yield _turn_batch(out, key_type, schema.names)

    return ordered.select("key", "role", "text", "edits").mapInArrow(run, schema)


def _turn_batch(rows: list[tuple], key_type: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (key_type, pa.int64(), pa.string(), pa.string()), strict=True)], names=names)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple[str, str]]:
    """Role and text of each turn that the edits leave or insert; the first row holds the edits."""
    state = _NOTHING
    for edit in next(rows)[3]:
        role, text = ("", "") if edit == "I" else next(rows)[1:3]
        if edit == "D":
            continue
        state = _AFTER[role[0]] if edit == "K" else _FITTING[state]
        yield (role if edit == "K" else _NAMES[state]), text
