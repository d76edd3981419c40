"""Join helpers: broadcasts behind a size check, and pair joins that survive hot keys.

A pair join (one row per left row and right row with equal keys) turns a key
with ``a`` rows on the left and ``b`` on the right into ``a * b`` rows. Adaptive
execution splits large *input* partitions, but a hot key with small inputs and
a huge product still lands in one task. ``pair_join`` counts rows per key on
both sides first (cheap partial aggregates), and for every key whose product
exceeds ``max_pairs_per_task`` it splits the larger side of that key into
``s`` salted slices and copies the smaller side ``s`` times, so the key's pairs
are spread over ``s`` tasks. Keys below the bound join as usual.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast when a side's size is only known at run time.
BROADCAST_ROWS = 1_000_000
# Largest estimated size (bytes) of a lookup table that is broadcast.
BROADCAST_BYTES = 64 << 20
# Pairs one task should produce for a single key before the key is split.
MAX_PAIRS_PER_TASK = 5_000_000


def bounded_broadcast(
    df: DataFrame, max_rows: int = BROADCAST_ROWS, materialize: bool = True, max_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Mark ``df`` for broadcast when it is small in rows and in bytes, else leave it to a shuffle join.

    ``df`` is usually a small result of a large computation (busy IPs from all
    observations, frequent-item candidates), so it is checkpointed first:
    the size check and the join then read the stored rows instead of running
    the computation twice. Pass ``materialize=False`` for a DataFrame that is
    already stored.
    """
    if materialize:
        df = df.checkpoint(eager=True)
    fixed = {"tinyint", "smallint", "int", "bigint", "float", "double", "boolean", "date", "timestamp"}
    texts = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)) for c, kind in df.dtypes if kind not in fixed]
    row_bytes = sum(texts, F.lit(8 * (len(df.columns) + 1))).cast("long")
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(row_bytes)).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def salt_hot_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_split: Sequence[str],
    right_split: Sequence[str],
    max_pairs_per_task: int = MAX_PAIRS_PER_TASK,
    hot_key_rows: int = 100_000,
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with a ``_salt`` column, and the columns to join them on.

    Joining the returned sides on ``on + ['_salt']`` gives exactly the rows of
    ``left.join(right, on)``. When no key is hot the inputs come back unchanged
    and the join columns are just ``on``.

    ``left_split`` and ``right_split`` are columns that tell rows of one key
    apart (entity IDs); their hash decides which salted slice a row of a split
    side joins, so a retried task puts every row in the same slice again.

    ``counted`` names cheaper tables to count the keys in, with at least as many
    rows per key as the two sides: the tables before copies were dropped, say.
    Too high a count only means more slices.
    """
    on = list(on)
    left_rows, right_rows = counted or (left, right)
    nl = left_rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_nl"))
    nr = right_rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_nr"))
    pairs = F.col("_nl") * F.col("_nr")
    hot = (
        nl.join(nr, on)
        .where(pairs > F.lit(max_pairs_per_task))
        .select(
            *on,
            F.least(F.greatest("_nl", "_nr"), F.ceil(pairs / F.lit(max_pairs_per_task))).cast("int").alias("_salts"),
            (F.col("_nl") >= F.col("_nr")).alias("_split_left"),
        )
        .checkpoint(eager=True)
    )
    if hot.isEmpty():
        return left, right, on
    hot = bounded_broadcast(hot, hot_key_rows, materialize=False)

    def salted(df: DataFrame, split_cols: Sequence[str], split_flag: bool) -> DataFrame:
        salts = F.coalesce(F.col("_salts"), F.lit(1))
        split = F.coalesce(F.col("_split_left") == F.lit(split_flag), F.lit(False))
        slice_of_row = F.pmod(F.xxhash64(*[F.col(c) for c in split_cols]), salts).cast("int")
        slices = F.when(split, F.array(slice_of_row)).otherwise(F.sequence(F.lit(0), salts - 1))
        return df.join(hot, on, "left").withColumn("_salt", F.explode(slices)).drop("_salts", "_split_left")

    return salted(left, left_split, True), salted(right, right_split, False), [*on, "_salt"]


def pair_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_split: Sequence[str],
    right_split: Sequence[str],
    max_pairs_per_task: int = MAX_PAIRS_PER_TASK,
    hot_key_rows: int = 100_000,
    counted: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Inner equi-join on ``on`` that spreads hot keys over several tasks (see ``salt_hot_keys``)."""
    l, r, keys = salt_hot_keys(left, right, on, left_split, right_split, max_pairs_per_task, hot_key_rows, counted)
    joined = l.join(r, keys)
    return joined.drop("_salt") if "_salt" in keys else joined
