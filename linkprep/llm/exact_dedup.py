"""Exact deduplication with an extendible-hash index in shared files.

Texts count as equal when they are identical after lower-casing A-Z. Each
distinct text is one index entry, found by a 64-bit key. The directory starts
with one bucket and doubles until no bucket holds more than ``BUCKET_ENTRIES``
entries: only overfull buckets are split, by the next bit of the key. Each bucket
is written by the one task that owns its key range. Every text goes through the
directory to its bucket, is counted there and looked up there. Entries with the
same key and different texts are chained: a lookup compares length and SHA-256 of
the bytes, never the key alone.

Copies are counted before they are shuffled, so a text that makes up a third of
all rows is one entry for each task that reads it.

Defined results for unusual rows: null counts as empty text, and empty texts are
copies of each other; rows that repeat a ``doc_id`` with the same text share its
result; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.selection import normalised
from linkprep.llm.storage import stored
from linkprep.operators.joins import bounded_broadcast

# A bucket with more entries is split ...
BUCKET_ENTRIES = 100_000
# ... as long as the directory has at most 2**MAX_DEPTH buckets.
MAX_DEPTH = 16


def directory(entries_per_prefix: dict[int, int], capacity: int = BUCKET_ENTRIES, max_depth: int = MAX_DEPTH) -> dict[int, int]:
    """The bucket of each ``max_depth``-bit key prefix, as the first prefix that the bucket covers.

    >>> directory({0: 5, 1: 5, 2: 1, 3: 1}, capacity=6, max_depth=2)
    {0: 0, 1: 1, 2: 2, 3: 2}
    """
    buckets = [(0, 0, sorted(entries_per_prefix.items()))]
    found: dict[int, int] = {}
    while buckets:
        depth, start, inside = buckets.pop()
        if depth == max_depth or sum(n for _, n in inside) <= capacity:
            found |= {prefix: start for prefix, _ in inside}
            continue
        middle = start + (1 << (max_depth - depth - 1))
        buckets.append((depth + 1, middle, [x for x in inside if x[0] >= middle]))
        buckets.append((depth + 1, start, [x for x in inside if x[0] < middle]))
    return found


def routed(fingerprints: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """The fingerprints with the ``bucket`` to which the directory sends their key."""
    prefix = F.shiftrightunsigned("key", 64 - MAX_DEPTH).cast("int")
    # At most 2**MAX_DEPTH counts.
    counts = {r.prefix: r["count"] for r in fingerprints.groupBy(prefix.alias("prefix")).agg(F.approx_count_distinct("key").alias("count")).collect()}
    buckets = directory(counts, capacity)
    spark = fingerprints.sparkSession
    lookup = spark.createDataFrame([(p, b) for p, b in buckets.items()], "prefix int, bucket int")
    return fingerprints.withColumn("prefix", prefix).join(F.broadcast(lookup), "prefix").drop("prefix")


def build_index(fingerprints: DataFrame) -> DataFrame:
    """The stored index over routed fingerprints: one entry per distinct text of a bucket.

    An entry holds the document that stays and the number of copies.
    """
    entries = fingerprints.groupBy("bucket", "key", "n_bytes", "text_sha256").agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    return stored(entries.repartition("bucket").sortWithinPartitions("bucket", "key"), "exact-index")


def look_up(fingerprints: DataFrame, index: DataFrame) -> DataFrame:
    """Each routed fingerprint with its entry, found in its bucket by key and then along the chain."""
    return fingerprints.join(index, ["bucket", "key", "n_bytes", "text_sha256"])


def find_copies(docs: DataFrame, capacity: int = BUCKET_ENTRIES) -> DataFrame:
    """One row per document: ``keep_id`` (largest ``doc_id`` of its group), ``group_size``, ``kept``, ``text_sha256``."""
    text = docs.select(F.col("doc_id").cast("long"), normalised().alias("text"))
    fingerprints = stored(
        text.select(
            "doc_id", F.xxhash64("text").alias("key"), F.octet_length("text").alias("n_bytes"), F.sha2("text", 256).alias("text_sha256")
        ),
        "exact-fingerprints",
    )
    fingerprints = routed(fingerprints, capacity)
    return look_up(fingerprints, build_index(fingerprints)).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def deduplicated(docs: DataFrame) -> DataFrame:
    """One document of each group of copies, all columns kept.

    Decisions apply to a text under its ID, so a row stays when another text with
    the same ``doc_id`` is a copy. Of a repeated row one stays.
    """
    same = ["doc_id", "text_sha256"]
    marked = (
        find_copies(docs)
        .groupBy(*same)
        .agg(F.bool_and("kept").alias("__kept"), F.count("*").alias("__rows"))
        .where("not __kept or __rows > 1")
        .withColumnsRenamed({"doc_id": "__id", "text_sha256": "__digest"})
    )
    marked = bounded_broadcast(marked)
    digest = F.sha2(normalised(), 256)
    same_text = docs["doc_id"].eqNullSafe(F.col("__id")) & (digest == F.col("__digest"))
    single = docs.join(marked, same_text, "left_anti")
    repeated = marked.where("__kept")
    if repeated.isEmpty():
        return single
    one_each = docs.join(repeated, same_text, "left_semi").withColumn("__digest", digest).dropDuplicates(["doc_id", "__digest"])
    return single.unionByName(one_each.drop("__digest"))
