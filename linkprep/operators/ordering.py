"""Global order numbers computed without putting a whole table into one task.

A window ordered over a whole table (or over one large group) runs in a single
task, and ``StringIndexer`` gathers every label on the driver. Both break when
a vocabulary or a table is larger than one machine. ``ordered_index`` instead
range-partitions the rows on the sort key, checkpoints them so the partition
boundaries stay fixed, sums each partition's weight (one small row per
partition and group), and adds those partition offsets to a window that only
spans one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkprep.operators.joins import bounded_broadcast


def ordered_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    weight: Column | None = None,
    name: str = "index",
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: the total weight of the rows before each row in ``order_by``.

    With no ``weight`` every row weighs 1, so ``name`` is the 0-based row
    number within each ``partition_by`` group. Rows should be unique on
    ``partition_by + order_by`` (ties get an arbitrary order), and
    ``partition_by`` values must not be NULL.
    """
    spark = df.sparkSession
    parts = [F.col(p) for p in partition_by]
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")

    ranged = (
        df.withColumn("_w", w)
        .repartitionByRange(n_buckets, *parts, *keys)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_bucket", *partition_by).agg(F.sum("_w").alias("_total"))
    before_bucket = Window.partitionBy(*partition_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket", *partition_by, F.coalesce(F.sum("_total").over(before_bucket), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy("_bucket", *partition_by).orderBy(*keys)
    if weight is None:
        local = F.row_number().over(within) - 1
    else:
        local = F.coalesce(F.sum("_w").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        ranged.join(bounded_broadcast(offsets, materialize=False), ["_bucket", *partition_by])
        .withColumn(name, (F.col("_offset") + local).cast("long"))
        .drop("_w", "_bucket", "_offset")
    )
