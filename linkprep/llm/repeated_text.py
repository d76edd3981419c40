"""Removal of passages that an earlier document already holds, by anchors and hashes of windows.

A window is ``LENGTH`` bytes from any place of a text. Repeated windows are found in
two steps:

1. Windows are grouped by their anchor, the ``GRAM``-byte string with the lowest
   hash in the window. Equal windows have equal anchors at equal places, and
   neighbouring windows share theirs, so one anchor stands for about 18 windows. A
   table of fixed size tells which anchors occur more than once.
2. The windows around those anchors are sorted by a 64-bit hash of all their bytes.
   Equal hashes are the repeated windows, and the smallest document of each group
   keeps its copy.

Documents whose whole text an earlier document has are found first and take no
part. In step 2 each slice of text sends equal surroundings of an anchor once, so a
line that a third of all documents share stays small. An anchor with more than
``MAX_SURROUNDINGS`` rows is sorted by whole windows over all tasks, not in one.

Defined results for unusual rows: null counts as empty text, and texts below
``LENGTH`` bytes lose nothing; within one document, repeats stay; texts that share
a ``doc_id`` lose only what smaller documents have, each its own passages; a null
``doc_id`` counts as the largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.selection import text_key
from linkprep.llm.storage import stored
from linkprep.llm.text import Text, byte_column, mixed, pieces
from linkprep.operators.joins import bounded_broadcast
from linkprep.operators.ordering import ordered_index

LENGTH = 50
GRAM = 16
# Entries of the table of anchors, as a power of two. Different anchors on one entry cost time, not correctness.
TABLE_BITS = 27
# Text bytes whose anchors are compared at once to fill a part of the table, and the limits of the number of parts.
PART_BYTES = 4 << 20
MIN_PART_BITS, MAX_PART_BITS = 8, 16
MAX_SURROUNDINGS = 1_000_000
# Rows that are sorted at once within a task; an anchor's rows always stay together.
ROWS_AT_ONCE = 50_000

_POSITION = np.uint64((1 << 32) - 1)


class Anchors:
    """The anchors of a slice of texts.

    For each anchor: its ``key``, its ``row``, the windows from ``first`` to ``last`` that
    it stands for, and ``around``, a hash of all bytes that these windows cover.
    """

    def __init__(self, texts: pa.Array, length: int):
        self.text = text = Text(texts, separators=b"")
        n = len(text.data)
        if n < length:
            self.at = self.row = self.first = self.last = np.zeros(0, np.int64)
            self.key = self.around = np.zeros(0, np.uint64)
            return
        keys = text.grams(GRAM)
        # Lowest hash of each window, with its place in the lower half.
        lowest = (keys & ~_POSITION) | np.arange(len(keys), dtype=np.uint64)
        width, span = 1, length - GRAM + 1
        while width < span:
            step = min(width, span - width)
            lowest = np.minimum(lowest[: len(lowest) - step], lowest[step:])
            width += step
        at = (lowest & _POSITION).astype(np.uint32)
        inside = np.ones(len(at), bool)  # does the window end within its row?
        for end in text.rows[1:]:
            inside[max(end - length + 1, 0) : end] = False
        new = inside.copy()
        new[1:] &= (at[1:] != at[:-1]) | ~inside[:-1]
        ends = inside.copy()
        ends[:-1] &= (at[1:] != at[:-1]) | ~inside[1:]
        self.first, self.last = np.flatnonzero(new), np.flatnonzero(ends)
        self.at = at[self.first].astype(np.int64)
        self.key = mixed(keys[self.at])  # the lowest of many hashes is small, so it is stirred again
        self.row = np.searchsorted(text.rows, self.first, "right") - 1
        self.around = text.hashes(self.first, self.last + length)


def anchor_table(docs: DataFrame, length: int) -> np.ndarray:
    """Two bits for each table entry: does an anchor on it occur again, and does it with different surroundings?

    Anchors are compared by 40 bits of their key or more, so an entry is only set by real repeats.
    Surroundings are compared by 16 bits; ``told_apart`` finds the different ones that agree in them.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    part_bits = min(max((size // PART_BYTES).bit_length(), MIN_PART_BITS), MAX_PART_BITS)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """32 bits of the key and 16 bits of the surroundings' hash of every anchor, packed by part of the table."""
        for batch in pieces(batches):
            anchors = Anchors(batch["text"], length)
            order = np.argsort(anchors.key)
            key, around = anchors.key[order], anchors.around[order].astype(np.uint16)
            parts, cuts = np.unique(key >> np.uint64(64 - part_bits), return_index=True)
            cuts = np.append(cuts, len(key))
            tags = (key >> np.uint64(32 - part_bits)).astype(np.uint32)
            packed = ([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for x in (tags, around))
            columns = [pa.array(parts.astype(np.int32)), *(pa.array(x, pa.binary()) for x in packed)]
            yield pa.RecordBatch.from_arrays(columns, ["part", "tags", "around"])

    def repeated(part: int, tags: list[bytes], around: list[bytes]) -> pa.RecordBatch:
        # Tag and surroundings in one number, so that a sort brings equal anchors together.
        seen = np.frombuffer(b"".join(tags), np.uint32).astype(np.uint64) << np.uint64(16)
        seen = np.sort(seen | np.frombuffer(b"".join(around), np.uint16))
        tag = seen >> np.uint64(16)
        again = tag[1:] == tag[:-1]
        bits = np.zeros((2, 1 << (TABLE_BITS - part_bits)), bool)
        for row, which in enumerate((again, again & (seen[1:] != seen[:-1]))):
            bits[row, tag[1:][which] >> np.uint64(32 - TABLE_BITS + part_bits)] = True
        return pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([np.packbits(bits).tobytes()], pa.binary())], ["part", "bits"]
        )

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The table's parts one after the other; the rows of a part stand together."""
        part, tags, around = None, [], []
        for batch in batches:
            for of, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                if of != part and tags:
                    yield repeated(part, tags, around)
                    tags, around = [], []
                part = of
                tags.append(packed[0])
                around.append(packed[1])
        if tags:
            yield repeated(part, tags, around)

    table = np.zeros((2, 1 << part_bits, (1 << (TABLE_BITS - part_bits)) // 8), np.uint8)
    parts = docs.select("text").mapInArrow(listed, "part int, tags binary, around binary")
    parts = parts.repartition("part").sortWithinPartitions("part").mapInArrow(merged, "part int, bits binary")
    for part, bits in parts.collect():  # two bits for each entry in all
        table[:, part] = np.frombuffer(bits, np.uint8).reshape(2, -1)
    return table.reshape(2, -1)


def surroundings(docs: DataFrame, length: int) -> DataFrame:
    """The anchors that occur again: ``doc_id``, ``begin`` (their first window), ``windows``, ``key`` and ``around``.

    ``role`` is 0 for a row that only repeats what another row of the same slice
    with a smaller document says. The others have 1, and 2 when the anchor also has
    different surroundings; then ``covered`` holds the bytes of all their windows.
    ``copies`` counts the rows of the slice that such a row speaks for.
    """
    table = docs.sparkSession.sparkContext.broadcast(anchor_table(docs, length))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            anchors = Anchors(batch["text"], length)
            entries = (anchors.key >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
            again, differs = (bits[entries >> 3] >> (7 - (entries & 7)) & 1 for bits in table.value)
            chosen = np.flatnonzero(again)
            row, around, key = anchors.row[chosen], anchors.around[chosen], anchors.key[chosen]
            doc_ids = batch["doc_id"].take(pa.array(row))
            order = np.lexsort((pc.fill_null(doc_ids, 0).to_numpy(), around))
            role = np.zeros(len(chosen), np.int32)
            new = np.flatnonzero(np.concatenate([[True], around[order][1:] != around[order][:-1]])[: len(order)])
            leads, copies = order[new], np.zeros(len(chosen), np.int32)
            role[leads] = 1 + differs[chosen][leads]
            copies[leads] = np.diff(np.append(new, len(order)))
            first, last = anchors.first[chosen], anchors.last[chosen]
            sizes = np.where(role == 2, last - first + length, 0)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            data = anchors.text.data[np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], sizes)]
            covered = pa.Array.from_buffers(pa.binary(), len(chosen), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])
            columns = [
                doc_ids,
                pa.array((first - anchors.text.rows[row]).astype(np.int32)),
                pa.array((last - first + 1).astype(np.int32)),
                pa.array(key.view(np.int64)),
                pa.array(around.view(np.int64)),
                pa.array(role),
                pa.array(copies),
                covered,
            ]
            yield pa.RecordBatch.from_arrays(columns, columns_of)

    columns_of = ["doc_id", "begin", "windows", "key", "around", "role", "copies", "covered"]
    schema = "doc_id long, begin int, windows int, key long, around long, role int, copies int, covered binary"
    return docs.mapInArrow(cut, schema)


def _window_hashes(covered: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every window in the covered bytes."""
    text = Text(covered, separators=b"")
    counts = np.maximum(np.diff(text.rows) - length + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(row)) + np.repeat(text.rows[:-1] - np.concatenate([[0], np.cumsum(counts)])[:-1], counts)
    return row, text.hashes(starts, starts + length)


def _holders(table: pa.Table, length: int) -> pa.RecordBatch:
    """The smallest document with each window of each surrounding, from all rows of some anchors.

    Surroundings without ``covered`` bytes are the only ones of their anchor: one document holds all windows.
    Surroundings of one row that holds all its windows first are left out.
    """
    around, docs = table["around"].to_numpy(), table["doc_id"].to_numpy()
    order = np.lexsort((docs, around))
    begins = np.flatnonzero(np.concatenate([[True], around[order][1:] != around[order][:-1]]))
    leads, copies = order[begins], np.add.reduceat(table["copies"].to_numpy()[order], begins)
    covered = table["covered"].combine_chunks().take(pa.array(leads))
    row, windows = _window_hashes(covered, length)
    smallest = docs[leads][row]
    by_window = np.lexsort((smallest, windows))
    new = np.concatenate([[True], windows[by_window][1:] != windows[by_window][:-1]])[: len(row)]
    smallest[by_window] = smallest[by_window][np.flatnonzero(new)[np.cumsum(new) - 1]]
    counts = np.bincount(row, minlength=len(leads))
    whole = counts == 0
    offsets = np.concatenate([[0], np.cumsum(np.maximum(counts, 1))])
    holders = np.empty(offsets[-1], np.int64)
    holders[offsets[:-1][whole]] = docs[leads][whole]
    holders[np.repeat(~whole, np.maximum(counts, 1))] = smallest
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(holders))
    needed = pa.array((copies > 1) | (np.minimum.reduceat(holders, offsets[:-1]) < docs[leads]))
    return pa.RecordBatch.from_arrays([pa.array(around[leads]).filter(needed), lists.filter(needed)], ["around", "holders"])


def told_apart(found: DataFrame, docs: DataFrame, length: int) -> DataFrame:
    """The rows of ``found`` that speak for a surrounding, with ``covered`` bytes wherever their anchor has several.

    An anchor whose different surroundings agree in the 16 bits that the table of
    anchors compares has role 1. Its bytes are read from the texts here.
    """
    alike = found.where("role = 1")
    several = alike.groupBy("key").agg(F.min("around").alias("low"), F.max("around").alias("high")).where("low < high").select("key")
    places = (
        alike.join(bounded_broadcast(several), "key")
        .groupBy("around")
        .agg(F.min(F.struct("doc_id", "begin", "windows")).alias("place"))
        .select("around", "place.*")
    )
    covered = F.substring(F.col("text").cast("binary"), F.col("begin") + 1, F.col("windows") + F.lit(length - 1))

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Leaves out what another text with the same ``doc_id`` has at that place."""
        for batch in pieces(batches, "covered"):
            text = Text(batch["covered"], separators=b"")
            same = text.hashes(text.rows[:-1], text.rows[1:]).view(np.int64) == batch["around"].to_numpy()
            yield batch.filter(pa.array(same))

    read = docs.join(bounded_broadcast(places), "doc_id").select("around", covered.alias("covered"))
    read = read.mapInArrow(verified, "around long, covered binary").groupBy("around").agg(F.first("covered").alias("read"))
    rows = found.where("role > 0").join(bounded_broadcast(read), "around", "left")
    return rows.select("key", "around", "doc_id", "copies", F.coalesce("read", "covered").alias("covered"))


def first_holders(found: DataFrame, docs: DataFrame, length: int, most: int) -> DataFrame:
    """For each surrounding the smallest document that has each of its windows: ``around`` and ``holders``."""
    rows = told_apart(found, docs, length)
    # Only anchors with different surroundings can have many rows: of equal ones each slice sends one.
    crowded = bounded_broadcast(found.where("role = 2").groupBy("key").count().where(F.col("count") > most).select("key"))

    def sorted_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hands on complete anchors, whose rows stand together."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            keys = batch["key"].to_numpy()
            if not len(keys):
                continue
            if waiting and sum(b.num_rows for b in waiting) >= ROWS_AT_ONCE:
                same = keys == waiting[-1]["key"][-1].as_py()
                cut = len(keys) if same.all() else int(np.argmin(same))
                if cut < len(keys):
                    yield _holders(pa.Table.from_batches([*waiting, batch.slice(0, cut)]), length)
                    waiting, batch = [], batch.slice(cut)
            waiting.append(batch)
        if waiting:
            yield _holders(pa.Table.from_batches(waiting), length)

    usual = rows.join(crowded, "key", "left_anti").repartition("key").sortWithinPartitions("key")
    usual = usual.mapInArrow(sorted_through, "around long, holders array<long>")

    def windows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "covered"):
            row, windows = _window_hashes(batch["covered"], length)
            place = np.arange(len(row)) - np.searchsorted(row, row)
            ids = [batch[c].take(pa.array(row)) for c in ("around", "doc_id")]
            yield pa.RecordBatch.from_arrays(
                [ids[0], pa.array(place, pa.int64()), pa.array(windows.view(np.int64)), ids[1]], ["around", "place", "window", "doc_id"]
            )

    busy = rows.join(crowded, "key", "left_semi")
    distinct = busy.groupBy("around", "covered").agg(F.min("doc_id").alias("doc_id"))
    alone = distinct.where(F.octet_length("covered") == 0).select("around", F.array("doc_id").alias("holders"))
    spread = distinct.mapInArrow(windows_of, "around long, place long, window long, doc_id long")
    smallest = spread.groupBy("window").agg(F.min("doc_id").alias("holder"))
    places = spread.join(smallest, "window").groupBy("around").agg(F.sort_array(F.collect_list(F.struct("place", "holder"))).alias("held"))
    return usual.unionByName(alone).unionByName(places.select("around", F.col("held.holder").alias("holders")))


def repeated_spans(
    docs: DataFrame, length: int = LENGTH, max_surroundings: int = MAX_SURROUNDINGS, per_document: int = 1
) -> DataFrame:
    """The bytes to remove from each text, as ``doc_id`` and ``spans`` of first byte and end.

    Up to ``per_document`` successive values of ``doc_id`` are texts of one document.
    """
    found = stored(surroundings(docs, length), "surroundings")
    holders = first_holders(found, docs, length, max_surroundings)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.list_value_length(batch["holders"]).to_numpy()
            windows, begin = batch["windows"].to_numpy(), batch["begin"].to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), counts)
            given = batch["holders"].flatten().to_numpy() // per_document < batch["doc_id"].to_numpy()[row] // per_document
            # Runs of neighbouring windows become one span; a single holder speaks for all windows.
            edge = np.ones(len(row) + 1, bool)
            edge[1:-1] = row[1:] != row[:-1]
            starts = np.flatnonzero(given & (edge[:-1] | ~np.concatenate([[False], given[:-1]])))
            ends = np.flatnonzero(given & (edge[1:] | ~np.concatenate([given[1:], [False]])))
            place = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            of = row[starts]
            last = np.where(counts[of] == 1, windows[of] - 1, place[ends])
            columns = [batch["doc_id"].take(pa.array(of)), pa.array(begin[of] + place[starts]), pa.array(begin[of] + last + length)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "first", "end"])

    rows = found.select("doc_id", "begin", "windows", "around").join(holders, "around")
    given_up = rows.where(F.array_min("holders") < F.col("doc_id")).select("doc_id", "begin", "windows", "holders")
    cuts = given_up.mapInArrow(spans, "doc_id long, first long, end long")
    by_doc = cuts.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("spans"))
    return by_doc.mapInArrow(_joined_spans, "doc_id long, spans array<struct<first: long, end: long>>")


def _joined_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sorted spans of each document with overlapping and touching ones joined."""
    for batch in batches:
        spans = batch["spans"].flatten()
        first, end = spans.field("first").to_numpy(), spans.field("end").to_numpy()
        row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["spans"]).to_numpy())
        # Rows are set apart by more than any text is long, so that one running maximum serves all of them.
        apart = row.astype(np.int64) << 32
        reached = np.maximum.accumulate(end + apart)
        new = np.concatenate([[True], first[1:] + apart[1:] > reached[:-1]])[: len(row)]
        begins = np.flatnonzero(new)
        ends = reached[np.append(begins[1:], len(row)) - 1] - apart[begins] if len(row) else end
        offsets = np.searchsorted(row[begins], np.arange(batch.num_rows + 1)).astype(np.int32)
        joined = pa.StructArray.from_arrays([pa.array(first[begins]), pa.array(ends)], ["first", "end"])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.ListArray.from_arrays(pa.array(offsets), joined)], ["doc_id", "spans"])


def later_copies(docs: DataFrame, length: int, per_document: int = 1) -> DataFrame:
    """Texts of at least ``length`` bytes that a smaller document has as a whole: ``doc_id`` and ``spans``."""
    size = F.octet_length("text")
    texts = docs.where(size >= length).select("doc_id", size.cast("long").alias("end"), F.sha2("text", 256).alias("digest")).checkpoint()
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("first"), "end"))
    document = lambda c: F.floor(F.col(c) / per_document) if per_document > 1 else F.col(c)
    return texts.join(first, "digest").where(document("doc_id") > document("holder")).select("doc_id", whole.alias("spans")).checkpoint()


def numbered_texts(docs: DataFrame) -> tuple[DataFrame, int]:
    """The documents with an ``id`` for each text, and how many successive ids a document has.

    Where every ``doc_id`` has one row it is the id itself. Otherwise the texts are numbered in the order of
    ``doc_id``, the ids of a document starting at a multiple of the most texts that any has.
    """
    rows = docs.groupBy("doc_id").agg(F.count("*").alias("n"))
    if rows.where("n > 1 or doc_id is null").isEmpty():
        return docs.withColumn("id", F.col("doc_id")), 1
    keyed = docs.withColumn("text_key", text_key())
    texts = ordered_index(keyed.select("doc_id", "text_key").distinct(), [F.col("doc_id").asc_nulls_last(), "text_key"], name="place")
    first = texts.groupBy("doc_id").agg(F.min("place").alias("first"), F.count("*").alias("n")).checkpoint()
    most = first.agg(F.max("n")).first()[0]
    first = first.select(F.col("doc_id").alias("_doc_id"), "first")
    ids = texts.join(first, F.col("doc_id").eqNullSafe(F.col("_doc_id"))).select(
        "_doc_id", F.col("text_key").alias("_text_key"), (F.col("first") * (most - 1) + F.col("place")).alias("id")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key"))
    return keyed.join(bounded_broadcast(ids), same).select(*docs.columns, "id"), most


def remove_repeats(docs: DataFrame, length: int = LENGTH, max_surroundings: int = MAX_SURROUNDINGS) -> DataFrame:
    """One row per document: ``kept`` (the remaining bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs)."""
    docs, per_document = numbered_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")))
    texts = docs.select(F.col("id").alias("doc_id"), "text")
    copies = later_copies(texts, length, per_document)
    others = texts.join(bounded_broadcast(copies.select("doc_id").distinct()), "doc_id", "left_anti")
    spans = repeated_spans(others, length, max_surroundings, per_document).unionByName(copies.distinct())
    spans = spans.withColumnRenamed("doc_id", "id")
    spans = bounded_broadcast(stored(spans, "repeated-spans"), materialize=False)

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            data, rows = byte_column(batch["text"])
            cuts = batch["spans"]
            row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(cuts), 0).to_numpy(zero_copy_only=False))
            steps = np.zeros(len(data) + 1, np.int64)
            spans = cuts.flatten()
            np.add.at(steps, spans.field("first").to_numpy() + rows[row], 1)
            np.add.at(steps, spans.field("end").to_numpy() + rows[row], -1)
            gone = np.cumsum(steps[:-1]) > 0
            before = np.concatenate([[0], np.cumsum(gone)])
            starts = gone.copy()
            starts[1:] &= ~gone[:-1]
            first = rows[:-1][np.diff(rows) > 0]
            starts[first] = gone[first]
            runs = np.concatenate([[0], np.cumsum(starts)])
            offsets = (rows - before[rows]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(offsets), pa.py_buffer(data[~gone])])
            counts = [pa.array(np.diff(x), pa.int64()) for x in (rows, before[rows], runs[rows])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], kept, *counts], ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    return docs.join(spans, "id", "left").select("doc_id", "text", "spans").mapInArrow(removed, schema)
