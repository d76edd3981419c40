"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

A document is the set of its word shingles. Two permutations give all coordinates
of its MinHash signature: the first places the shingles on a circle, the second
gives each place a rank, and coordinate ``k`` is the lowest rank after turning the
circle by ``k``. The ranks of one shingle for all coordinates are neighbours in
memory, so a signature is the minimum over rows of one small table.

Documents that agree on a band of the signature are candidates. Candidates are
gathered into clusters, each text once, and all sets of a cluster are compared
exactly. With 40 bands of 5 coordinates, a pair of similarity 0.8 shares no band
with probability 1e-7; every reported link is exact.

Groups of copies stay cheap: equal sets are one candidate, and buckets become stars
around one member instead of all their pairs. A cluster with more than
``BLOCK_SHINGLES`` shingles is cut into blocks. Each block is compared by a task of its
own, together with one text that all blocks get; what is linked to it is one group.
Only texts outside that group are then compared with the other blocks, so in a
cluster of near copies each text is read twice, however many there are.

Defined results for unusual rows: null texts and texts without words have no
shingles and no links; a text with fewer words than a shingle is one shingle;
texts that share a ``doc_id`` are compared like others; a null ``doc_id`` counts as the
largest; repeated rows share their result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.graph import components
from linkprep.llm.selection import text_key, without
from linkprep.llm.storage import stored
from linkprep.llm.text import SMALL_SLICE_BYTES, Text, mixed, pieces

WORDS = 5
# Pairs are linked when 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 80
BANDS, BAND_WIDTH = 40, 5
# Places on the circle, as a power of two.
CIRCLE_BITS = 20
# Shingles of a cluster that one task holds for each of its two blocks.
BLOCK_SHINGLES = 1_000_000

_ROWS_AT_ONCE = 2048
_NO_ID = (1 << 63) - 1


class Circle:
    """The ranks of all places, so that ``rows[p]`` holds the ranks of place ``p`` for every coordinate."""

    _rows = None

    @classmethod
    def rows(cls) -> np.ndarray:
        if cls._rows is None:
            coordinates = BANDS * BAND_WIDTH
            ranks = np.random.default_rng(11).permutation(1 << CIRCLE_BITS).astype(np.int32)
            cls._rows = np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:coordinates]]), coordinates)
        return cls._rows


def signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a set of shingle hashes."""
    rows = Circle.rows()
    places = (shingles >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    parts = [rows[places[i : i + _ROWS_AT_ONCE]].min(axis=0) for i in range(0, len(places), _ROWS_AT_ONCE)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; equal bands at the same position have equal keys."""
    keys = np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.zeros((len(signatures), 1), np.uint64)
    for column in range(BAND_WIDTH):
        keys = mixed(keys * np.uint64(31) + signatures[:, column::BAND_WIDTH].astype(np.uint64))
    return keys.view(np.int64)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text, after lower-casing A-Z."""
    text = Text(texts, lower=True)
    hashes = text.hashes(text.starts, text.ends)
    first, keys = text.windows(hashes, words)
    cuts = np.searchsorted(text.word_row[first], np.arange(text.n_rows + 1))
    n_words = text.words_per_row()
    ends = np.cumsum(n_words)
    sets = []
    for row in range(text.n_rows):
        if 0 < n_words[row] < words:
            own = hashes[ends[row] - n_words[row] : ends[row]]
            weights = np.arange(1, 2 * len(own), 2, dtype=np.uint64)
            sets.append(mixed(np.array([(mixed(own) * weights).sum(dtype=np.uint64)])))
        else:
            sets.append(np.unique(keys[cuts[row] : cuts[row + 1]]))
    return sets


def sketches(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, the band keys and a 128-bit digest (``d1``, ``d2``) of every document's set."""

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=SMALL_SLICE_BYTES):
            sets = shingle_sets(batch["text"], words)
            sizes = np.array([len(s) for s in sets])
            signatures = np.array([signature(s) for s in sets if len(s)], np.int32).reshape(-1, BANDS * BAND_WIDTH)
            offsets = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
            digests = ([s.sum(dtype=np.uint64), (mixed(s) | np.uint64(1)).sum(dtype=np.uint64)] for s in sets)
            d1, d2 = np.array(list(digests), np.uint64).reshape(-1, 2).view(np.int64).T
            bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(band_keys(signatures).ravel()))
            columns = [batch["doc_id"], batch["text_key"], pa.array(sizes, pa.int64()), pa.array(d1), pa.array(d2), bands]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "d1", "d2", "bands"])

    return _texts(docs).mapInArrow(sketched, "doc_id long, text_key long, n_shingles long, d1 long, d2 long, bands array<long>")


def _texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` (never null), ``text_key`` and ``text``."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), text_key().alias("text_key"), F.col("text").cast("string")
    )


def linked(sets: list[np.ndarray], min_percent: int = MIN_PERCENT) -> list[int]:
    """For each set the first set that it is connected to by links, itself included.

    The sets are compared in order of size, each with all larger ones that could be
    similar enough, by marking its shingles and counting the marks in the others.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    kinds, places = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    marks = np.zeros(len(kinds), bool)
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    for i, size in enumerate(sizes):
        last = np.searchsorted(sizes, 100 * size // min_percent, "right")
        if last <= i + 1:
            continue
        own = places[offsets[i] : offsets[i + 1]]
        marks[own] = True
        shared = np.add.reduceat(marks[places[offsets[i + 1] : offsets[last]]], offsets[i + 1 : last] - offsets[i + 1], dtype=np.int64)
        marks[own] = False
        union = size + sizes[i + 1 : last] - shared
        for j in np.flatnonzero(100 * shared >= min_percent * union) + i + 1:
            a, b = find(order[i]), find(order[j])
            root[max(a, b)] = min(a, b)
    return [find(i) for i in range(len(sets))]


def verified_links(members: DataFrame, words: int, min_percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect the members (``task``, ``id``, ``text``) of each task as exact comparison does."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets = None, [], []

        def links() -> Iterator[pa.RecordBatch]:
            if len(sets) > 1:
                first = linked(sets, min_percent)
                found = [(ids[i], ids[f]) for i, f in enumerate(first) if i != f]
                a, b = zip(*found) if found else ((), ())
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in pieces(batches, most=SMALL_SLICE_BYTES):
            rows = zip(batch["task"].to_pylist(), batch["id"].to_pylist(), shingle_sets(batch["text"], words))
            for of, member, shingles in rows:
                if of != task:
                    yield from links()
                    task, ids, sets = of, [], []
                ids.append(member)
                sets.append(shingles)
        yield from links()

    return members.repartition("task").sortWithinPartitions("task").mapInArrow(compared, "a long, b long")


def _with_centers(groups: DataFrame) -> DataFrame:
    """The rows of ``components`` with a row for the smallest node of each component."""
    return groups.unionByName(groups.select(F.col("component").alias("id"), "component").distinct())


def cluster_links(clusters: DataFrame, texts: DataFrame, words: int, min_percent: int) -> DataFrame:
    """Links that connect the members of each cluster as comparing all of its pairs does.

    ``clusters`` has a row per member: ``id``, ``component``, ``n_shingles`` and the ``doc_id`` and
    ``text_key`` of its text.
    """

    def compared(tasks: DataFrame) -> DataFrame:
        # Most texts are in a cluster, so they are sorted to their tasks, whatever the size of the list.
        members = texts.join(tasks.hint("merge"), ["doc_id", "text_key"]).select("task", "id", "text")
        return verified_links(members, words, min_percent)

    blocks = clusters.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = clusters.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    placed = stored(placed, "cluster-blocks")
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    # The component's own node is the text that all blocks get.
    in_blocks = F.explode(F.when(F.col("id") == F.col("component"), everywhere).otherwise(F.array("block")))
    first = placed.select("id", "doc_id", "text_key", "component", in_blocks.alias("own"))
    links = stored(compared(first.select("id", "doc_id", "text_key", F.xxhash64("component", "own").alias("task"))), "block-links")

    large = placed.where("blocks > 1")
    if large.isEmpty():
        return links
    groups = _with_centers(components(links)).select("id", F.col("component").alias("group"))
    grouped = large.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    main = grouped.where("id = component").select("component", F.col("group").alias("main"))
    rest = stored(grouped.join(main, "component").where("group != main").select(*placed.columns), "unlinked-members")
    if rest.isEmpty():
        return links
    parts = rest.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("id", F.lit(1)), F.col("parts")).cast("int")
    to_rest = large.join(parts, "component").select("*", F.col("block").alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    to_all = rest.join(parts, "component").select("*", F.explode(everywhere).alias("own"), part.alias("part"))
    tasks = to_rest.unionByName(to_all).select("id", "doc_id", "text_key", F.xxhash64("component", "own", "part").alias("task")).distinct()
    return links.unionByName(compared(tasks))


def find_near_copies(docs: DataFrame, words: int = WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: ``n_shingles``, ``component_id`` (smallest linked ``doc_id``) and ``kept`` (is it that one).

    Of linked texts with the same ``doc_id``, one is kept; ``text_key`` tells them apart.
    """
    sketched = stored(sketches(docs, words), "sketches")
    # Equal sets are one node, represented by their smallest document.
    same, own = ["n_shingles", "d1", "d2"], ["doc_id", "text_key"]
    distinct = sketched.where("n_shingles > 0").groupBy(*same).agg(F.min(F.struct(*own)).alias("first"))
    distinct = stored(distinct.select(*same, "first.*", F.monotonically_increasing_id().alias("id")), "distinct-sets")
    firsts = sketched.join(distinct, [*own, *same])

    # Every bucket becomes a star: its first node and the others.
    buckets = firsts.select("id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("center"), F.max("id").alias("last")).where("center < last")
    stars = buckets.join(shared, "band").where("id != center").select(F.col("id").alias("a"), F.col("center").alias("b"))
    clusters = _with_centers(components(stars)).join(distinct.select("id", "n_shingles", *own), "id")

    groups = _with_centers(components(cluster_links(clusters, _texts(docs), words, min_percent)))
    members = groups.join(distinct.select("id", *own), "id")
    smallest = members.groupBy("component").agg(F.min(F.struct(*own)).alias("smallest"))
    linked_to = groups.join(smallest, "component").select("id", "smallest")
    to_smallest = distinct.join(linked_to, "id", "left").select(*same, F.coalesce("smallest", F.struct(*own)).alias("smallest"))
    known = lambda c: F.nullif(F.col(c), F.lit(_NO_ID))
    return (
        sketched.join(to_smallest, same, "left")
        .withColumn("smallest", F.coalesce("smallest", F.struct(*own)))
        .withColumn("component_id", F.col("smallest.doc_id"))
        .select(
            known("doc_id").alias("doc_id"),
            "n_shingles",
            known("component_id").alias("component_id"),
            (F.struct(*own) == F.col("smallest")).alias("kept"),
            "text_key",
        )
    )


def deduplicated(docs: DataFrame, words: int = WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """The documents without near copies: one of each linked group stays, with all columns."""
    return without(docs, find_near_copies(docs, words, min_percent).where("not kept"))
