"""Conversation repair: the cheapest edits that make the roles of a conversation alternate.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Every turn may be kept, given another role or deleted, and empty turns may
be inserted; blank and repeated turns must go. The cheapest edits are found by dynamic
programming over four states: nothing said yet, and the last speaker.

A conversation of any length is cut into chunks of bounded size, and all chunks are solved
at the same time, from the last turn to the first. A chunk doesn't know what the rest of its
conversation costs from each state, so it starts from a guess. Passes follow in which a
chunk is solved again if the one after it turned out to cost something else, by more than a
constant for all states. The choices of a few turns make most guesses equal, so passes are few.
Then the edits are read off from the first turn to the last; of equally cheap ones,
those whose initials come first in the alphabet are taken.

Defined results for unusual rows: null roles and texts count as empty; turns without a
number come first; turns with equal numbers are ordered by role and text; rows with a null
``conv_id`` form one conversation; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkprep.llm.storage import stored
from linkprep.llm.text import SPACES
from linkprep.operators.joins import bounded_broadcast

ROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # what an edit costs, and leaving a truncated turn in
# Turns of a chunk, as a power of two.
CHUNK_BITS = 12
# Turns that are solved at once, at most (in whole chunks).
TURNS_AT_ONCE = 1 << 20

# States: nothing said yet, or the last speaker. Who may speak next follows from the state.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = [USER, USER, ASSISTANT, USER]
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_OTHER = 0  # the kind of a role with another initial
_TRUNCATED_BIT, _DELETED_BIT = 4, 8  # in a turn's code, beside its kind
_NEVER = 1 << 30


def _inserted(state: int, n: int) -> tuple[int, list[tuple[str, str | None]]]:
    edits = []
    for _ in range(n):
        state = NEXT[state]
        edits.append(("I", NAMES[state]))
    return state, edits


def _choices() -> tuple[np.ndarray, np.ndarray, list[list[tuple[str, str | None]]]]:
    """``cost[code, a, b]`` of getting from state ``a`` to ``b`` with a turn, which edits that takes, and all edits.

    Edits are numbered in the order of their initials, so lower numbers are preferred.
    """
    best: dict[tuple[int, int, int], tuple] = {}
    for code in range(16):
        kind, truncated = code & 3, TRUNCATED if code & _TRUNCATED_BIT else 0
        for state in range(4):
            for n in range(3):
                at, before = _inserted(state, n)
                options = [(DELETE, at, ("D", None))]
                if not code & _DELETED_BIT:
                    options.append((ROLE + truncated, NEXT[at], ("R", NAMES[NEXT[at]])))
                    if kind == NEXT[at] or (kind, at) == (SYSTEM, START):
                        options.append((truncated, kind, ("K", None)))
                for cost, to, edit in options:
                    found = (cost + INSERT * n, [*before, edit])
                    key = (code, state, to)
                    best[key] = min(best.get(key, found), found, key=lambda x: (x[0], [e for e, _ in x[1]]))
    paths = sorted({tuple(p) for _, p in best.values()}, key=lambda p: ([e for e, _ in p], [r or "" for _, r in p]))
    cost, path = np.full((16, 4, 4), _NEVER, np.int64), np.zeros((16, 4, 4), np.int64)
    for key, (c, p) in best.items():
        cost[key], path[key] = c, paths.index(tuple(p))
    return cost, path, [list(p) for p in paths]


COST, PATH, PATHS = _choices()
# What is inserted after the last turn, and its cost, by state.
CLOSING = [_inserted(state, n)[1] for state, n in enumerate((0, 2, 1, 0))]
CLOSING_COST = [INSERT * len(edits) for edits in CLOSING]


def _steps(sizes: np.ndarray) -> Iterator[np.ndarray]:
    """For each step the chunks that have so many turns."""
    order = np.argsort(-sizes, kind="stable")
    for active in np.searchsorted(-sizes[order], -np.arange(1, sizes.max(initial=0) + 1), "right"):
        yield order[:active]


def costs_to_go(codes: np.ndarray, starts: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The least cost from each state before every turn on, given the costs ``after`` each chunk.

    Chunk ``i`` has the turns from ``starts[i]`` to ``starts[i + 1]``; its rows in the result
    begin at ``starts[i] + i``, and the last of them is ``after[i]``.
    """
    n = len(starts) - 1
    to_go = np.empty((len(codes) + n, 4), np.int64)
    to_go[starts[1:] + np.arange(n)] = after
    for step, active in enumerate(_steps(np.diff(starts))):
        turn = starts[active + 1] - 1 - step
        at = turn + active
        to_go[at] = (COST[codes[turn]] + to_go[at + 1][:, None, :]).min(axis=2)
    return to_go


def traced(codes: np.ndarray, starts: np.ndarray, to_go: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The edits of every turn (numbers in ``PATHS``) and the state after each chunk that begins in ``state``."""
    state, paths = state.copy(), np.empty(len(codes), np.int64)
    for step, active in enumerate(_steps(np.diff(starts))):
        turn = starts[active] + step
        code, now = codes[turn], state[active]
        total = COST[code, now] + to_go[turn + active + 1]
        to = np.argmin(total * len(PATHS) + PATH[code, now], axis=1)
        paths[turn], state[active] = PATH[code, now, to], to
    return paths, state


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of the batches with the codes of their chunks and where each chunk starts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        offsets = batch["codes"].offsets.to_numpy().astype(np.int64)
        codes = batch["codes"].values.to_numpy(zero_copy_only=False)
        first = 0
        while first < batch.num_rows:
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + TURNS_AT_ONCE, "right")) - 1)
            own = offsets[first : last + 1]
            yield batch.slice(first, last - first), codes[own[0] : own[-1]], own - own[0]
            first = last


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4)


def _array(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * 4), pa.array(values.ravel()))


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in a common order, the ``fault`` of each, and a ``code`` for both and the role."""
    text, role = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("text", "role"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    # Equal rows may go to different tasks, so a turn that is repeated very often fills none.
    key = ["conv_id", "turn", "role", "head", "digest", "copy"]
    rows = rows.withColumns({"head": F.left("text", F.lit(64)), "digest": F.sha2("text", 256), "copy": F.monotonically_increasing_id()})
    rows = rows.repartitionByRange(*key).sortWithinPartitions(*key).drop("head", "copy")
    rows = stored(rows.withColumn("place", F.monotonically_increasing_id()), "turns")

    same = ["conv_id", "role", "digest"]
    repeated = rows.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeated = bounded_broadcast(repeated.select(*(F.col(c).alias(f"_{c}") for c in same), "first"))
    is_same = F.lit(True)
    for c in same:
        is_same &= rows[c].eqNullSafe(F.col(f"_{c}"))
    ending = F.right(F.rtrim("text", F.lit(SPACES.decode())), F.lit(1))
    fault = (
        F.when(ending == "", "blank")
        .when(F.col("place") > F.col("first"), "duplicate")
        .when(~ending.isin(".", "!", "?"), "truncated")
    )
    kind = F.lit(_OTHER)
    for initial, number in INITIALS.items():
        kind = F.when(F.startswith("role", F.lit(initial)), number).otherwise(kind)
    bits = F.when(F.col("fault") == "truncated", _TRUNCATED_BIT).when(F.col("fault").isNotNull(), _DELETED_BIT).otherwise(0)
    rows = rows.join(repeated, is_same, "left").withColumn("fault", fault)
    return rows.select("conv_id", "turn", "place", "role", "text", "fault", (kind + bits).cast("int").alias("code"))


def _solved(chunks: DataFrame) -> DataFrame:
    """The chunks with ``costs`` wherever it was null: from each state at their first turn on, above the cheapest."""

    def solved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, codes, starts in _slices(batches):
            to_go = costs_to_go(codes, starts, _vectors(batch["after"]))
            costs = to_go[starts[:-1] + np.arange(len(starts) - 1)]
            yield batch.drop_columns(["costs"]).append_column("costs", _array(costs - costs.min(axis=1, keepdims=True)))

    columns = [c for c in chunks.columns if c != "costs"] + ["costs"]
    chunks = chunks.select(*columns)
    return chunks.where("costs is null").mapInArrow(solved, chunks.schema).unionByName(chunks.where("costs is not null"))


def _stitched(chunks: DataFrame) -> DataFrame:
    """``conv_id``, ``chunk`` and the ``state`` in which each chunk of the longer conversations begins."""

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, codes, starts in _slices(batches):
            to_go = costs_to_go(codes, starts, _vectors(batch["after"]))
            ends = [traced(codes, starts, to_go, np.full(len(starts) - 1, state))[1] for state in range(4)]
            yield batch.select(["conv_id", "chunk"]).append_column("ends", _array(np.stack(ends, axis=1)))

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = (), START
        for batch in batches:
            states = []
            for conv_id, ends in zip(batch["conv_id"].to_pylist(), batch["ends"].to_pylist()):
                if (conv_id,) != last:
                    last, state = (conv_id,), START
                states.append(state)
                state = ends[state]
            yield batch.drop_columns(["ends"]).append_column("state", pa.array(states, pa.int64()))

    kind = dict(chunks.dtypes)["conv_id"]
    ends = chunks.select("conv_id", "chunk", "codes", "after").mapInArrow(mapped, f"conv_id {kind}, chunk long, ends array<long>")
    # A few bytes for each chunk, in order: one task can follow even the longest conversation.
    in_order = ends.repartition("conv_id").sortWithinPartitions("conv_id", "chunk")
    return in_order.mapInArrow(followed, f"conv_id {kind}, chunk long, state long")


def _edits(chunks: DataFrame) -> DataFrame:
    """``place``, ``edits`` and ``illegal`` of every turn, from chunks that know their ``state`` and what comes ``after``."""

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, codes, starts in _slices(batches):
            to_go = costs_to_go(codes, starts, _vectors(batch["after"]))
            paths, ends = traced(codes, starts, to_go, batch["state"].to_numpy())
            # The last turn of a conversation also carries what is inserted after it.
            closes = batch["next"].is_null().to_numpy(zero_copy_only=False)
            paths[starts[1:][closes] - 1] += len(PATHS) * ends[closes]
            kinds = codes & 3
            before = np.concatenate([[0], kinds[:-1]])
            before[starts[:-1]] = batch["previous"].fill_null(-1).to_numpy()
            illegal = (before >= 0) & ~((np.array(NEXT)[before] == kinds) & (before != _OTHER))
            places = np.repeat(batch["first"].to_numpy() - starts[:-1], np.diff(starts)) + np.arange(len(codes))
            yield pa.RecordBatch.from_arrays([pa.array(places), table.take(pa.array(paths)), pa.array(illegal)], names)

    names = ["place", "edits", "illegal"]
    item = pa.struct([("edit", pa.string()), ("as_role", pa.string())])
    rows = [[dict(zip(("edit", "as_role"), e)) for e in path + closing] for closing in CLOSING for path in PATHS]
    table = pa.array(rows, pa.list_(item))
    return chunks.mapInArrow(edited, "place long, edits array<struct<edit string, as_role string>>, illegal boolean")


def _chunks(turns: DataFrame) -> DataFrame:
    """The codes of up to 2**CHUNK_BITS neighbouring turns in a row, with the chunk that follows in the conversation."""
    codes = F.transform(F.array_sort(F.collect_list(F.struct("place", "code"))), lambda x: x["code"])
    chunk = F.shiftright("place", CHUNK_BITS).alias("chunk")
    chunks = turns.groupBy("conv_id", chunk).agg(codes.alias("codes"), F.min("place").alias("first"))
    chunks = stored(chunks, "chunks")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    last = F.element_at("codes", -1).bitwiseAND(F.lit(3))
    slim = chunks.select("conv_id", "chunk", last.alias("last"))
    links = slim.select("chunk", "conv_id", F.lead("chunk").over(order).alias("next"), F.lag("last").over(order).alias("previous"))
    links = links.withColumnRenamed("conv_id", "_conv_id")
    same = chunks["conv_id"].eqNullSafe(links["_conv_id"]) & (chunks["chunk"] == links["chunk"])
    return stored(chunks.join(links, same).select(chunks["*"], "next", "previous"), "linked-chunks")


def _settled(chunks: DataFrame) -> DataFrame:
    """The chunks with the true costs ``after`` each of them, up to a constant."""
    guess, closing = (F.array(*(F.lit(c).cast("long") for c in costs)) for costs in ([0] * 4, CLOSING_COST))
    after = F.when(F.col("next").isNull(), closing).otherwise(guess)
    chunks = stored(_solved(chunks.withColumns({"after": after, "costs": F.lit(None).cast("array<long>")})), "solved-chunks")
    while True:
        told = chunks.select(F.col("conv_id").alias("_conv_id"), F.col("chunk").alias("_next"), F.col("costs").alias("told"))
        same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("next") == F.col("_next"))
        checked = chunks.join(told, same, "left")
        stale = F.coalesce(F.col("told") != F.col("after"), F.lit(False))
        if checked.where(stale).isEmpty():
            return chunks
        again = checked.withColumns({"costs": F.when(~stale, F.col("costs")), "after": F.coalesce("told", "after")})
        chunks = stored(_solved(again.select(*chunks.columns)), "solved-chunks")


def repair(turns: DataFrame) -> DataFrame:
    """One row per edit, in the order of ``conv_id``, ``place`` and ``step``.

    ``edit`` is K (keep), R (new role), D (delete) or I (insert); without the deleted rows,
    ``role`` and ``text`` are the repaired conversation. ``cost`` is that of the edit. Rows that
    were not inserted carry the ``turn``'s own ``fault`` (blank, duplicate, truncated or null) and
    ``illegal``: whether its role can't follow the one before.
    """
    rows = stored(ordered_turns(turns), "judged-turns")
    chunks = _chunks(rows)
    alone = F.col("next").isNull() & F.col("previous").isNull()
    closing = F.array(*(F.lit(c).cast("long") for c in CLOSING_COST))
    short = chunks.where(alone).withColumns({"after": closing, "state": F.lit(START).cast("long")})
    long = _settled(chunks.where(~alone))
    states = _stitched(long).select(F.col("conv_id").alias("_conv_id"), F.col("chunk").alias("_chunk"), "state")
    same = F.col("conv_id").eqNullSafe(F.col("_conv_id")) & (F.col("chunk") == F.col("_chunk"))
    known = short.unionByName(long.join(states, same).select(*short.columns))

    edited = rows.join(_edits(known), "place").select(*rows.columns, "illegal", F.posexplode("edits").alias("step", "done"))
    edit, own = F.col("done.edit"), F.col("done.edit") != "I"
    left_in = F.when(edit.isin("K", "R") & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)
    cost = F.when(edit == "I", INSERT).when(edit == "D", DELETE).when(edit == "R", ROLE).otherwise(0) + left_in
    return edited.select(
        "conv_id",
        "place",
        "step",
        F.when(own, F.col("turn")).alias("turn"),
        edit.alias("edit"),
        F.coalesce("done.as_role", "role").alias("role"),
        F.when(own, F.col("text")).otherwise("").alias("text"),
        F.when(own, F.col("fault")).alias("fault"),
        (own & F.col("illegal")).alias("illegal"),
        cost.cast("long").alias("cost"),
    )
