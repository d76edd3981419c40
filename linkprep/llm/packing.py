"""Packing of documents into padded batches with as little padding as possible.

Sequences are padded to the upper bound of their length bucket. Dynamic
programming over the histogram of all lengths chooses the bucket bounds with the
least padding in total, and batches of a fixed token budget are filled within each
bucket, in random order. Only the last batch of a bucket can be part empty. Each
appearance of a repeated document has a random place of its own, so that its
appearances spread over the batches.

A document's length is its words and one end mark. Documents longer than
``MAX_LENGTH`` are cut into consecutive pieces, so no token is lost.

Defined results for unusual rows: null and empty texts are sequences of the end
mark alone; repeated rows are packed each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.selection import word_count
from linkprep.llm.storage import stored
from linkprep.operators.ordering import ordered_index

MAX_LENGTH = 2_048
BUCKETS = 12
BATCH_TOKENS = 65_536


def bucket_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most ``buckets`` buckets that minimise the total padding.

    ``lengths`` are the distinct lengths in rising order and ``counts`` how many sequences have them.

    >>> bucket_bounds(np.array([1, 2, 9, 10]), np.array([5, 5, 1, 1]), 2)
    [2, 10]
    """
    n = len(lengths)
    rows = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths)])
    # least[j]: padding of the j shortest lengths in the buckets so far; none of them without a bucket.
    least = np.where(np.arange(n + 1) == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, n)):
        cut, better = np.zeros(n + 1, int), least.copy()
        for j in range(1, n + 1):
            padding = least[:j] + lengths[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j])
            cut[j] = np.argmin(padding)
            better[j] = padding[cut[j]]
        least = better
        cuts.append(cut)
    bounds, j = [], n
    for cut in reversed(cuts):
        if j:
            bounds.append(int(lengths[j - 1]))
            j = cut[j]
    return bounds[::-1]


def pack(
    docs: DataFrame, max_length: int = MAX_LENGTH, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS
) -> DataFrame:
    """One row per sequence: ``doc_id``, ``piece``, its first token and length, and its place in a batch.

    ``bucket`` is the length that the sequence is padded to; ``batch`` numbers the
    batches within the bucket and ``batch_row`` the sequences within the batch.
    """
    words = docs.select(F.col("doc_id").cast("long"), (word_count() + 1).alias("n_tokens"))
    last_piece = F.floor((F.col("n_tokens") - 1) / max_length).cast("int")
    first = F.col("piece") * F.lit(max_length).cast("long")
    # The random numbers are stored with the sequences, so that a repeated task finds the same order.
    sequences = stored(
        words.withColumn("piece", F.explode(F.sequence(F.lit(0), last_piece))).select(
            "doc_id", "piece", first.alias("first_token"),
            F.least(F.col("n_tokens") - first, F.lit(max_length)).cast("int").alias("length"), F.rand(seed=0).alias("shuffled"),
        ),
        "sequences",
    )
    histogram = sorted(sequences.groupBy("length").count().collect())  # at most max_length rows
    if not histogram:
        histogram = [(1, 0)]
    lengths, counts = np.array(histogram).T
    bounds = bucket_bounds(lengths, counts, buckets)
    bucket = F.coalesce(*(F.when(F.col("length") <= b, F.lit(b)) for b in bounds))
    numbered = ordered_index(sequences.withColumn("bucket", bucket), ["shuffled", "doc_id", "piece"], ["bucket"])
    per_batch = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket")), F.lit(1))
    return numbered.select(
        "doc_id", "piece", "first_token", "length", "bucket",
        F.floor(F.col("index") / per_batch).alias("batch"),
        (F.col("index") % per_batch).cast("int").alias("batch_row"),
    )
