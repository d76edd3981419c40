"""Mixing of sources to target weights.

A source's weight is its share of all tokens raised to an exponent between 0
(every source alike) and 1 (as delivered), normalised. The exponent is found by
bisection: the largest that reaches a target entropy, or the smallest that keeps
every source's repetition within a limit.

The weights are then realised as a stream of blocks with a fixed token budget.
Each source is laid out in a random order, once per repetition, and stretched over
the whole stream, so every block holds each source at its weight; the order
within a block is random again. A row's place follows from its hash and from the
token counts of ``SLICES`` slices of each source, so no source is ever sorted as a
whole and the texts are not shuffled.

Defined results for unusual rows: rows with a null source form a source of their
own; documents without tokens appear once; repeated rows are placed alike; extra
columns travel along; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkprep.llm.selection import word_count
from linkprep.operators.joins import bounded_broadcast

# Parts of a source whose tokens are counted to find a row's place in it; a power of two.
SLICES = 1024
BLOCK_TOKENS = 1_000_000
MAX_REPEATS = 4.0
BISECTION_STEPS = 16


def _uniform(*columns: Column) -> Column:
    """A number in [0, 1) that follows from the columns."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 40)) / float(1 << 40)


def entropy(sources: DataFrame, exponent: float) -> float:
    """Entropy (in nats) of the weights that ``exponent`` gives."""
    power = F.pow("share", F.lit(exponent))
    total, weighted = sources.where("share > 0").agg(F.sum(power), F.sum(power * F.ln("share"))).first()
    return math.log(total) - exponent * weighted / total if total else 0.0


def find_exponent(sources: DataFrame, max_repeats: float = MAX_REPEATS, min_entropy: float | None = None) -> float:
    """The exponent by bisection: for ``min_entropy`` if given, else for ``max_repeats``.

    More entropy than equal weights have cannot be reached; then the exponent is 0.
    """
    smallest, largest = sources.where("share > 0").agg(F.min("share"), F.max("share")).first()
    ratio = largest / smallest if smallest else 1.0
    low, high = 0.0, 1.0
    for _ in range(BISECTION_STEPS):
        middle = (low + high) / 2
        if min_entropy is not None:
            rising = entropy(sources, middle) >= min_entropy
        else:
            # How often the smallest source is repeated when the largest appears once.
            rising = ratio ** (1 - middle) > max_repeats
        low, high = (middle, high) if rising else (low, middle)
    return low if min_entropy is not None else high


def mix(
    docs: DataFrame,
    source: str = "source",
    max_repeats: float = MAX_REPEATS,
    min_entropy: float | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """The mixed stream: one row per appearance of a document, which every document has at least once.

    ``doc`` holds the document's columns, ``source`` and ``weight`` its source and that
    source's share of the stream, ``repeat`` counts its earlier appearances, and
    ``block`` and ``place`` (a random number within the block) order the stream.
    """
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.col(source).cast("string").alias("source"),
        (_uniform(F.lit(seed), F.col("doc_id")) * SLICES).cast("int").alias("slice"),
    )
    slices = (
        rows.withColumn("tokens", word_count("doc.text")).groupBy("source", "slice").agg(F.sum("tokens").alias("tokens")).checkpoint()
    )
    totals = slices.groupBy("source").agg(F.sum("tokens").alias("total"))
    all_tokens = slices.agg(F.sum("tokens")).first()[0] or 1
    sources = totals.withColumn("share", F.col("total") / all_tokens).checkpoint()
    exponent = find_exponent(sources, max_repeats, min_entropy)
    largest = sources.agg(F.max("share")).first()[0] or 1.0

    # The largest source appears once; a smaller one is repeated by the ratio of weight to share.
    repeats = F.when(F.col("share") > 0, F.pow(F.col("share") / largest, F.lit(exponent - 1))).otherwise(1.0)
    sources = sources.withColumn("repeats", repeats).withColumn("quota", F.col("repeats") * F.col("total"))
    stream_tokens = sources.agg(F.sum("quota")).first()[0] or 1.0
    n_blocks = math.ceil(stream_tokens / block_tokens)

    # Where each slice begins in its source's order; every repetition deals the slices anew.
    plan = slices.join(sources, slices["source"].eqNullSafe(sources["source"])).select(
        slices["source"].alias("from_source"), F.col("slice").alias("from_slice"), "tokens", "total", "quota",
        F.explode(F.sequence(F.lit(0), (F.ceil("repeats") - 1).cast("int"))).alias("repeat"),
    )
    dealt = Window.partitionBy("from_source", "repeat").orderBy(F.xxhash64(F.lit(seed), "repeat", "from_slice"), "from_slice")
    before = F.coalesce(F.sum("tokens").over(dealt.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    plan = bounded_broadcast(plan.withColumn("begin", before + F.col("repeat") * F.col("total")))

    position = F.col("begin") + F.col("tokens") * _uniform(F.lit(seed + 1), F.col("repeat"), F.col("doc.doc_id"))
    # Copies of a document without tokens would add nothing to its source's weight.
    repeated = (F.col("position") < F.col("quota")) & F.coalesce(F.col("doc.text").cast("string").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    same_slice = rows["source"].eqNullSafe(plan["from_source"]) & (rows["slice"] == plan["from_slice"])
    return (
        rows.join(plan, same_slice)
        .withColumn("position", position)
        .where((F.col("repeat") == 0) | repeated)
        .select(
            "doc", "source", (F.col("quota") / stream_tokens).alias("weight"), "repeat",
            F.least(F.floor(F.col("position") / F.greatest("quota", F.lit(1)) * n_blocks), F.lit(n_blocks - 1)).alias("block"),
            _uniform(F.lit(seed + 2), F.col("repeat"), F.col("doc.doc_id")).alias("place"),
        )
    )
