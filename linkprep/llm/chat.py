"""Chat formatting: conversations as one marked-up text each, with a loss mask.

Each turn becomes ``<|im_start|>role``, a new line, its text and ``<|im_end|>``.
Control strings inside roles and texts are escaped, so a message can never forge
a turn, and ``read_back`` restores every turn exactly.

The text is assembled column by column: segment lengths give cumulative offsets,
the offsets give the place of every byte, and numpy copies headers and contents
of a whole batch into one preallocated Arrow buffer.

Defined results for unusual rows: null roles and texts count as empty; turns with
equal numbers are ordered by role and text, and repeated rows are repeated turns;
rows with a null ``conv_id`` form one conversation. A conversation is one string
and is built in one task, so it must fit in Arrow's 2 GB limit for a value.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.text import byte_column, pieces

OPEN, CLOSE, NEW_LINE = b"<|im_start|>", b"<|im_end|>\n", "<|nl|>"
# Every text under the loss mask is what this role says.
LEARNED_ROLE = "assistant"

_TURN = re.compile(rb"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
_NO_ID = np.iinfo(np.int64).min

SCHEMA = "conv_id long, formatted string, loss_starts array<long>, loss_ends array<long>"


def escaped(texts: pa.Array) -> pa.Array:
    r"""Put one more backslash into every ``<|``, ``<\|``, ``<\\|`` ..., so that no control string is left."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _scatter(out: np.ndarray, places: np.ndarray, data: np.ndarray, rows: np.ndarray) -> None:
    """Copy row ``i`` of ``data`` to ``out`` from ``places[i]`` on, for all rows at once."""
    out[np.arange(len(data)) + np.repeat(places - rows[:-1], np.diff(rows))] = data


def _assemble(turns: pa.Table) -> pa.RecordBatch:
    """Format complete conversations whose turns stand together and in order."""
    ids = pc.fill_null(turns["conv_id"], _NO_ID).to_numpy()
    roles, texts = (turns[c].combine_chunks() for c in ("role", "text"))
    learned = pc.fill_null(pc.equal(roles, LEARNED_ROLE), False).to_numpy(zero_copy_only=False)
    role_bytes, role_rows = byte_column(pc.replace_substring(escaped(roles), "\n", NEW_LINE))
    text_bytes, text_rows = byte_column(escaped(texts))

    n = len(ids)
    lengths = np.empty((n, 5), np.int64)  # opening, role, new line, text, closing
    lengths[:, 0], lengths[:, 2], lengths[:, 4] = len(OPEN), 1, len(CLOSE)
    lengths[:, 1], lengths[:, 3] = np.diff(role_rows), np.diff(text_rows)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    at = offsets[:-1].reshape(n, 5)
    out = np.empty(offsets[-1], np.uint8)
    for column, mark in ((0, OPEN), (2, b"\n"), (4, CLOSE)):
        out[at[:, column, None] + np.arange(len(mark))] = np.frombuffer(mark, np.uint8)
    _scatter(out, at[:, 1], role_bytes, role_rows)
    _scatter(out, at[:, 3], text_bytes, text_rows)

    first = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]]))
    begins = np.append(at[first, 0], offsets[-1])
    formatted = pa.Array.from_buffers(
        pa.string(), len(first), [None, pa.py_buffer(begins.astype(np.int32)), pa.py_buffer(out)]
    )
    own_begin = np.repeat(begins[:-1], np.diff(np.append(first, n)))
    spans = np.concatenate([[0], np.cumsum(learned)])[np.append(first, n)].astype(np.int32)
    starts, ends = ((at[:, c] - own_begin)[learned] for c in (3, 4))
    lists = (pa.ListArray.from_arrays(pa.array(spans), pa.array(x)) for x in (starts, ends))
    return pa.RecordBatch.from_arrays(
        [turns["conv_id"].combine_chunks().take(pa.array(first)), formatted, *lists],
        ["conv_id", "formatted", "loss_starts", "loss_ends"],
    )


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: its formatted text and the byte spans under the loss mask."""

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # turns of conversations that may go on in the next slice
        for batch in pieces(batches):
            ids = pc.fill_null(batch["conv_id"], _NO_ID).to_numpy()
            start = len(ids) - int(np.argmax(ids[::-1] != ids[-1])) if (ids != ids[-1]).any() else 0
            before = waiting and pc.fill_null(waiting[-1]["conv_id"], _NO_ID)[-1].as_py() != ids[0]
            if start:
                yield _assemble(pa.Table.from_batches([*waiting, batch.slice(0, start)]))
                waiting = []
            elif before:
                yield _assemble(pa.Table.from_batches(waiting))
                waiting = []
            waiting.append(batch.slice(start))
        if waiting:
            yield _assemble(pa.Table.from_batches(waiting))

    narrow = turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    grouped = narrow.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return grouped.mapInArrow(formatted, SCHEMA)


def read_back(formatted: bytes) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [
        (unescaped(role.decode().replace(NEW_LINE, "\n")), unescaped(text.decode()))
        for role, text in _TURN.findall(formatted)
    ]


def learned_text(formatted: bytes, starts: list[int], ends: list[int]) -> str:
    """All text under the loss mask, unescaped."""
    return "".join(unescaped(formatted[a:b].decode()) for a, b in zip(starts, ends))
