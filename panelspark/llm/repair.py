"""Repair the turn structure of conversations with the fewest edits.

A sound conversation is an optional system row and then pairs of a user and an assistant row.
Rows are read as symbols, a role and a fault, and every symbol is a small matrix of costs:
from the structure written so far to the structure after the row, min-plus. Equal neighbours
are collapsed into runs, and a run's matrix comes from cached binary powers of the symbol's,
however long it is. Going back from the end gives the least cost of what is left, and the edits
are then unrolled from the start, the first letter of the alphabet on a tie.

A long conversation is cut into chunks. Each chunk tells its cost between any two structures and
which of them it can write in the least letters; those few numbers decide where every chunk begins
and ends, and the chunks are unrolled in parallel.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import accumulate, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelspark.llm.shared import on_workers
from panelspark.session import checkpoint_dir, stored_step

#: Rows of a conversation that are read as one, as a power of two.
CHUNK_BITS = 14
#: Costs of edits; a truncated row that stays costs more.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: Structures written so far: nothing, a system row, ... a user row last, an assistant row last.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
_NEVER = 1 << 60
#: Roles and faults of a row; a symbol is 4 * role + fault.
ROLES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
SOUND, BLANK, DUPLICATE, CUT = range(4)
#: The structure that a new user or assistant row leads to, and its role.
_NEXT = (USER, USER, ASSISTANT, USER)
_NAME = {USER: "user", ASSISTANT: "assistant"}
_FITTING = {(EMPTY, SYSTEM), (EMPTY, USER), (SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}

Costs = tuple[int, ...]


def _options(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits of one row in the order of their letters: letter, cost, structure afterwards."""
    role, fault = divmod(symbol, 4)
    found = [("D", DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT else 0
        if (state, role) in _FITTING:
            found.append(("K", extra, role))
        found.append(("R", REROLE + extra, _NEXT[state]))
    return found


@cache
def _inserted(state: int) -> tuple[tuple[int, int], ...]:
    """Structures that inserted rows lead to, with the cost; more than three never pay off."""
    found, cost = [], 0
    for _ in range(4):
        found.append((state, cost))
        state, cost = _NEXT[state], cost + INSERT
    return tuple(found)


def multiply(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    """Least cost of one matrix followed by another."""
    return tuple(tuple(min(min(a[i][k] + b[k][j] for k in STATES), _NEVER) for j in STATES) for i in STATES)


@cache
def power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """Costs of 2 ** ``exponent`` rows of a symbol, with rows inserted before any of them."""
    if exponent:
        half = power(symbol, exponent - 1)
        return multiply(half, half)
    rows = [[_NEVER] * 4 for _ in STATES]
    for state in STATES:
        for before, cost in _inserted(state):
            for _, own, after in _options(symbol, before):
                rows[state][after] = min(rows[state][after], cost + own)
    return tuple(map(tuple, rows))


def _back(symbol: int, length: int, left: Costs) -> Costs:
    """Least cost from before a run to the end, given that from after it."""
    exponent = 0
    while length:
        if length & 1:
            step = power(symbol, exponent)
            left = tuple(min(min(step[i][j] + left[j] for j in STATES), _NEVER) for i in STATES)
        length, exponent = length >> 1, exponent + 1
    return left


@lru_cache(1 << 16)
def _unroll(symbol: int, length: int, state: int, left: Costs) -> tuple[str, int]:
    """Edits of a run begun at ``state``, and the structure afterwards."""
    if length > 1:
        half = length // 2
        first, state = _unroll(symbol, half, state, _from_zero(_back(symbol, length - half, left)))
        second, state = _unroll(symbol, length - half, state, left)
        return first + second, state
    letters, best = "", _back(symbol, 1, left)[state]
    while True:
        # an insertion is chosen before keeping a row, but after deleting it
        options = [("I", INSERT, _NEXT[state]), *_options(symbol, state)]
        for letter, cost, after in sorted(options):
            rest = _back(symbol, 1, left)[after] if letter == "I" else left[after]
            if cost + rest == best:
                break
        letters, state, best = letters + letter, after, best - cost
        if letter != "I":
            return letters, state


def _from_zero(left: Costs) -> Costs:
    """The same preferences with a least cost of 0, so that equal runs are looked up."""
    least = min(left)
    return tuple(c - least if c < _NEVER else _NEVER for c in left)


#: Cost of what must be added after the last row.
_END = (0, 2 * INSERT, INSERT, 0)


def unroll(runs: list[tuple[int, int]], begin: int = EMPTY, end: int | None = None) -> tuple[str, int]:
    """Cheapest edits of ``runs`` (symbol, length), ties to the first in the alphabet, and their cost.

    A chunk goes from the structure ``begin`` to ``end``; without ``end`` the conversation ends here.
    """
    left = _END if end is None else tuple(0 if s == end else _NEVER for s in STATES)
    behind = [left]
    for symbol, length in reversed(runs):
        behind.append(_back(symbol, length, behind[-1]))
    cost, state, letters = behind.pop()[begin], begin, []
    if cost >= _NEVER:
        return "", _NEVER
    for symbol, length in runs:
        part, state = _unroll(symbol, length, state, _from_zero(behind.pop()))
        letters.append(part)
    return "".join(letters) + "I" * (_END[state] // INSERT if end is None else 0), cost


def summary(runs: list[tuple[int, int]]) -> tuple[list[int], list[int]]:
    """Costs of a chunk between all structures, and the rank of its edits among those of the same beginning.

    All edits of a chunk end with its last row, so none is the beginning of another and the rank decides ties.
    """
    costs, ranks = [], []
    for begin in STATES:
        found = [unroll(runs, begin, end) for end in STATES]
        letters = sorted(edits for edits, _ in found)
        costs += [cost for _, cost in found]
        ranks += [letters.index(edits) for edits, _ in found]
    return costs, ranks


def join_chunks(chunks: list[tuple[list[int], list[int]]]) -> list[tuple[int, int | None]]:
    """The structures at which each chunk of a conversation begins and ends, from their summaries."""
    behind = [_END]
    for costs, _ in reversed(chunks):
        behind.append(tuple(min(costs[4 * i + j] + behind[-1][j] for j in STATES) for i in STATES))
    behind.pop()
    state, found = EMPTY, []
    for costs, ranks in chunks:
        left = behind.pop()
        end = min(STATES, key=lambda j: (costs[4 * state + j] + left[j], ranks[4 * state + j]))
        found.append((state, end))
        state = end
    return [*found[:-1], (found[-1][0], None)]


def edited(rows: list[dict], letters: str, begin: int = EMPTY) -> Iterator[tuple[int | None, str | None]]:
    """Rows of the repaired conversation: ``place`` of the row (None: inserted) and its new role (None: as it was)."""
    before = list(accumulate((r["copies"] for r in rows), initial=0))
    inserted, state = 0, begin
    for found in re.finditer("[IKR]", letters):
        row = rows[min(bisect_right(before, found.start() - inserted), len(rows)) - 1]
        state = row["symbol"] // 4 if found[0] == "K" else _NEXT[state]
        inserted += found[0] == "I"
        yield (None if found[0] == "I" else row["place"]), (None if found[0] == "K" else _NAME[state])


class Repaired(NamedTuple):
    """``conversations``: one row each, with faults and edits. ``turns``: what the edits leave, in order."""

    conversations: DataFrame
    turns: DataFrame


def _fault(text: Column, first: Column) -> Column:
    last = F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", BLANK).when(~first, DUPLICATE).when(~last.isin(".", "!", "?"), CUT).otherwise(SOUND)


def repair(turns: DataFrame, chunk_bits: int = CHUNK_BITS) -> Repaired:
    """Find the faults of conversations and the cheapest edits that give them a sound structure.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Rows come in the order of
    ``turn``, nulls first, then of role and text. A null role or text counts as one blank, and a null ``conv_id`` is a
    conversation too. Only the first letter of a role counts.

    A row's first fault counts: ``blank`` text, ``duplicate`` of an earlier row's role and text, or ``truncated``, not
    ending with ``.``, ``!`` or ``?``. Edits are K (keep), R (give the role user or assistant), D (delete, which blank
    and duplicate rows need) and I (insert an empty user or assistant row); ``audit`` has their letters and ``cost``
    their sum. ``gaps`` are turn numbers missing between the first and last, ``illegal`` neighbours whose roles can't follow each other.

    The repaired rows have ``position``, which orders them within their conversation, ``role`` and ``text``.
    """
    spark = turns.sparkSession
    on_workers(spark)
    checkpoint_dir(spark)
    blank = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    distinct = turns.select("conv_id", "turn", blank("role"), blank("text")).groupBy("conv_id", "turn", "role", "text").agg(
        F.count(F.lit(1)).alias("copies")
    )
    # equal rows stand side by side, so only the first of them can be new
    digest = F.sha2(F.concat("role", F.lit("\n"), "text"), 256)
    firsts = distinct.groupBy(F.col("conv_id").alias("_conv"), digest.alias("_digest")).agg(
        F.min(F.struct("turn")).alias("_first")
    )
    marked = distinct.join(firsts, F.col("conv_id").eqNullSafe(F.col("_conv")) & (digest == F.col("_digest")))
    role = F.coalesce(*[F.when(F.col("role").startswith(k), v) for k, v in ROLES.items()], F.lit(0))
    fault = _fault(F.col("text"), F.struct("turn").eqNullSafe(F.col("_first")))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role")]
    rows = stored_step(
        marked.select("conv_id", "turn", "role", "text", "copies", (role * 4 + fault).alias("symbol"))
        .repartitionByRange(*order, F.substring("text", 1, 40))
        .sortWithinPartitions(*order, "text").withColumn("place", F.monotonically_increasing_id()),
        "turns",
    )
    chunk = F.shiftright("place", chunk_bits)
    chunks = stored_step(
        rows.groupBy("conv_id", chunk.alias("chunk")).agg(F.sort_array(F.collect_list(F.struct("place", "symbol", "copies"))).alias("rows")),
        "chunks",
    )
    several = chunks.groupBy("conv_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("conv_id").alias("_conv"))
    joined = chunks.join(several, F.col("conv_id").eqNullSafe(F.col("_conv")), "left_semi").mapInArrow(
        _per_row(_summaries), "conv_id long, chunk long, costs array<long>, ranks array<int>, first int, last int"
    ).groupBy("conv_id").applyInArrow(_joined, "_conv long, _chunk long, begin int, end int, illegal_before int")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("chunk") == F.col("_chunk"))
    plans = stored_step(
        chunks.join(joined, same, "left").select("conv_id", "chunk", "rows", "begin", "end", "illegal_before").mapInArrow(
            _per_row(_plan),
            "conv_id long, chunk long, audit string, cost long, blank long, duplicate long, truncated long, illegal long, "
            "turns array<struct<step:long,place:long,role:string>>",
        ), "plans",
    )
    gaps = rows.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    whole = plans.groupBy(F.col("conv_id").alias("_conv")).agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "audit"))), lambda c: c["audit"]), "").alias("audit"),
    )
    kept = plans.select("conv_id", "chunk", F.explode("turns").alias("t")).select(
        "conv_id", F.struct("chunk", "t.step").alias("position"), "t.place", F.col("t.role").alias("_role")
    )
    texts = kept.where("place IS NOT NULL").join(rows.select("place", "role", "text"), "place").select(
        "conv_id", "position", F.coalesce("_role", "role").alias("role"), "text"
    )
    inserted = kept.where("place IS NULL").select("conv_id", "position", F.col("_role").alias("role"), F.lit("").alias("text"))
    return Repaired(gaps.join(whole, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv"), texts.unionByName(inserted))


def _runs(rows: list[dict]) -> list[tuple[int, int]]:
    """Equal neighbours collapsed; further copies of a row are duplicates unless they are blank."""
    pairs = []
    for row in rows:
        symbol, copies = row["symbol"], row["copies"]
        pairs.append((symbol, 1))
        if copies > 1:
            pairs.append((symbol if symbol % 4 == BLANK else symbol // 4 * 4 + DUPLICATE, copies - 1))
    return [(symbol, sum(n for _, n in own)) for symbol, own in groupby(pairs, key=lambda p: p[0])]


def _per_row(make: Callable[[dict], dict]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 8):
                yield pa.RecordBatch.from_pylist([make(r) for r in batch.slice(first, 8).to_pylist()], schema=_SCHEMAS[make.__name__])

    return run


def _summaries(row: dict) -> dict:
    runs = _runs(row["rows"])
    costs, ranks = summary(runs)
    return {"conv_id": row["conv_id"], "chunk": row["chunk"], "costs": costs, "ranks": ranks,
            "first": runs[0][0] // 4, "last": runs[-1][0] // 4}


def _joined(table: pa.Table) -> pa.Table:
    rows = table.sort_by("chunk").to_pylist()
    states = join_chunks([(r["costs"], r["ranks"]) for r in rows])
    before = [None, *(r["last"] for r in rows)]
    return pa.Table.from_pylist([
        {"_conv": r["conv_id"], "_chunk": r["chunk"], "begin": b, "end": e, "illegal_before": int(last is not None and not _legal(last, r["first"]))}
        for r, (b, e), last in zip(rows, states, before)
    ], schema=_SCHEMAS["_joined"])


def _legal(role: int, following: int) -> bool:
    return role != EMPTY and (role, following) in _FITTING


def _plan(row: dict) -> dict:
    runs = _runs(row["rows"])
    begin = row["begin"] or EMPTY
    audit, cost = unroll(runs, begin, row["end"])
    count = {fault: sum(n for symbol, n in runs if symbol % 4 == fault) for fault in (BLANK, DUPLICATE, CUT)}
    roles = [symbol // 4 for symbol, _ in runs]
    illegal = sum(n - 1 for _, n in runs) + sum(not _legal(a, b) for a, b in zip(roles, roles[1:]))
    turns = [{"step": i, "place": place, "role": role} for i, (place, role) in enumerate(edited(row["rows"], audit, begin))]
    return {"conv_id": row["conv_id"], "chunk": row["chunk"], "audit": audit, "cost": cost, "blank": count[BLANK],
            "duplicate": count[DUPLICATE], "truncated": count[CUT], "illegal": illegal + (row["illegal_before"] or 0), "turns": turns}


_LONG = pa.int64()
_KEY = [("conv_id", _LONG), ("chunk", _LONG)]
_SCHEMAS = {
    "_summaries": pa.schema([*_KEY, ("costs", pa.list_(_LONG)), ("ranks", pa.list_(pa.int32())), ("first", pa.int32()), ("last", pa.int32())]),
    "_joined": pa.schema([("_conv", _LONG), ("_chunk", _LONG), ("begin", pa.int32()), ("end", pa.int32()), ("illegal_before", pa.int32())]),
    "_plan": pa.schema([
        *_KEY, ("audit", pa.string()), *((c, _LONG) for c in ("cost", "blank", "duplicate", "truncated", "illegal")),
        ("turns", pa.list_(pa.struct([("step", _LONG), ("place", _LONG), ("role", pa.string())]))),
    ]),
}


def text_digests(turns: DataFrame) -> DataFrame:
    """``repaired_sha256`` of every conversation: its rows as ``role:text``, joined by line breaks.

    A checksum needs its text in order, so a task reads each conversation's rows one after the other and keeps none.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conv, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is None or conv != current:
                    if state is not None:
                        ids.append(current)
                        digests.append(state.hexdigest())
                    current, state = conv, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield pa.RecordBatch.from_arrays([pa.array(ids, _LONG), pa.array(digests, pa.string())], names=["conv_id", "repaired_sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], _LONG), pa.array([state.hexdigest()])], names=["conv_id", "repaired_sha256"])

    lines = turns.select(F.col("conv_id").cast("long"), "position", F.concat_ws(":", "role", "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "line").mapInArrow(
        run, "conv_id long, repaired_sha256 string"
    )


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, edits and a checksum of the repaired text of every ``conv_id`` in ``conversations``.

    One without rows in ``turns`` has no faults, an empty ``audit`` and the checksum of no text.
    """
    found = repair(turns)
    keys = [c for c in found.conversations.columns if c != "conv_id"]
    digests = text_digests(found.turns).withColumnRenamed("conv_id", "_conv")
    same = lambda other: F.col("conv_id").eqNullSafe(F.col(other))
    table = conversations.select("conv_id").distinct().join(found.conversations.withColumnRenamed("conv_id", "_found"), same("_found"), "left")
    nothing = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit(""), 256)}
    return table.join(digests, same("_conv"), "left").select(
        "conv_id", *[F.coalesce(c, nothing.get(c, F.lit(0))).alias(c) for c in [*keys, "repaired_sha256"]]
    )
