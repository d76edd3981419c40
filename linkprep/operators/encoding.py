"""Category dictionaries and encoders.

A dictionary is a table ``(feature, value, code)``. Codes are dense per feature
and come from ``ordered_index``, so a vocabulary larger than one machine is
numbered without a single-task window or a driver-side label list. Encoding
joins each column to its feature's slice of the dictionary, broadcast when the
slice is small enough; of a larger one only the codes of frequent values are.

Three code orders are used: value order (``fit_dictionary``), most frequent
first (``frequency_index``) and first appearance (``extend_dictionary`` with
an ``order_by`` column, used by the streaming encoder).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.functions.columns import blank_if_null
from linkprep.operators.joins import BROADCAST_BYTES, bounded_broadcast
from linkprep.operators.ordering import ordered_index

# Values whose codes are broadcast when their dictionary is too large for it.
FREQUENT_VALUES = 10_000


def stack_columns(df: DataFrame, columns: Sequence[str], null_as_blank: bool = False) -> DataFrame:
    """One ``(feature, value)`` row per row and listed column, from a single scan."""
    cols = [blank_if_null(c).alias(c) if null_as_blank else F.col(c).cast("string") for c in columns]
    return df.select(*cols).unpivot([], list(columns), "feature", "value")


def fit_dictionary(stacked: DataFrame) -> DataFrame:
    """Codes ``0..k-1`` per feature for the distinct non-NULL values, in code-point order."""
    values = stacked.where(F.col("value").isNotNull()).select("feature", "value").distinct()
    return ordered_index(values, ["value"], partition_by=["feature"], name="code").select("feature", "value", "code")


def value_counts(stacked: DataFrame) -> DataFrame:
    """Rows per ``(feature, value)``; partial aggregation runs before the shuffle."""
    return stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))


def frequency_index(stacked: DataFrame) -> DataFrame:
    """``(feature, value, n, index)``: index 0 is the most frequent value, ties by value."""
    return ordered_index(
        value_counts(stacked), [F.col("n").desc(), F.col("value").asc()], partition_by=["feature"], name="index"
    )


def extend_dictionary(
    base: DataFrame, candidates: DataFrame, order_by: Sequence[Column | str] = ("value",)
) -> DataFrame:
    """Add the ``(feature, value)`` rows of ``candidates`` that ``base`` lacks.

    New values get codes ``k, k+1, ...`` after the ``k`` codes already in their
    feature, numbered in ``order_by`` order; existing codes never change. The
    result has ``is_new`` set on the added rows.
    """
    sizes = base.groupBy("feature").agg(F.count(F.lit(1)).alias("_k"))
    fresh = candidates.where(F.col("value").isNotNull()).join(base.select("feature", "value"), ["feature", "value"], "left_anti")
    numbered = ordered_index(fresh, list(order_by), partition_by=["feature"], name="_r")
    added = numbered.join(F.broadcast(sizes), "feature", "left").select(
        "feature", "value", (F.coalesce("_k", F.lit(0)) + F.col("_r")).cast("long").alias("code"), F.lit(True).alias("is_new")
    )
    return base.select("feature", "value", "code", F.lit(False).alias("is_new")).unionByName(added)


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Codes per feature; one small row per feature reaches the driver."""
    return {f: k for f, (k, _) in dictionary_stats(dictionary).items()}


def dictionary_stats(dictionary: DataFrame) -> dict[str, tuple[int, int]]:
    """Per feature: number of codes and an estimate of the slice's size in bytes."""
    stats = dictionary.groupBy("feature").agg(
        F.count(F.lit(1)).alias("k"), F.sum(F.octet_length("value") + F.lit(24)).alias("bytes")
    )
    return {r["feature"]: (int(r["k"]), int(r["bytes"] or 0)) for r in stats.collect()}


def lookup_codes(dictionary: DataFrame, feature: str, values: Sequence[str] | None = None) -> DataFrame:
    """``(value, code)`` of ``feature``: the listed values only, or the whole slice when ``values`` is None.

    The size of a feature's dictionary is ``lookup_codes(d, f).count()``, or
    ``dictionary_sizes(d)[f]`` for every feature at once.
    """
    slice_ = dictionary.where(F.col("feature") == F.lit(feature))
    if values is not None:
        slice_ = slice_.where(F.col("value").isin(list(values)))
    return slice_.select("value", "code")


def _join_large(df: DataFrame, codes: DataFrame, source: Column, value: str, code: str) -> DataFrame:
    """Left join of ``df`` to ``codes`` (columns ``value`` and ``code``) where both are large.

    A value that fills a large part of the rows would land in one task, so the
    most frequent values get their codes from a broadcast. Their rows, and those
    with NULL, take part in the shuffle under a hash of the row, which spreads them.
    """
    top = df.groupBy(source.alias("_top")).count().orderBy(F.desc("count"), "_top").limit(FREQUENT_VALUES)
    top_codes = bounded_broadcast(top.join(codes, F.col("_top") == F.col(value)).select("_top", F.col(code).alias("_top_code")))
    spread = F.xxhash64(*[F.col(c) for c in df.columns]).cast("string")
    settled = F.col("_top_code").isNotNull() | source.isNull()
    keyed = df.join(top_codes, source == F.col("_top"), "left").withColumn("_key", F.when(settled, spread).otherwise(source))
    joined = keyed.join(codes, F.col("_key") == F.col(value), "left")
    found = F.coalesce("_top_code", F.when(source.isNotNull(), F.col(code)))
    return joined.withColumn(code, found).drop("_top", "_top_code", "_key")


def encode_columns(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Mapping[str, str],
    code_col: str = "code",
    null_code: str = "size",
    on_unseen: str = "error",
    null_as_blank: bool = False,
    suffix: str = "",
) -> DataFrame:
    """Replace each column in ``columns`` (column -> feature) by its code.

    A feature's dictionary slice is broadcast when its estimated size is
    within ``BROADCAST_BYTES``; larger slices (long user agents, referrers)
    are joined with a shuffle that frequent values do not skew.

    ``null_code='size'`` gives NULL the code ``k`` (the feature's dictionary
    size); with ``null_as_blank`` NULL is looked up as ''. A non-NULL value
    missing from the dictionary raises (``on_unseen='error'``), gets ``k``
    (``'keep'``) or stays NULL (``'null'``). Each column is encoded on its own.
    With ``suffix`` the code goes to ``<column><suffix>`` and the column stays.
    """
    stats = dictionary_stats(dictionary)
    out = df
    for column, feature in columns.items():
        k, size = stats.get(feature, (0, 0))
        slice_ = dictionary.where(F.col("feature") == F.lit(feature)).select(
            F.col("value").alias(f"_v_{column}"), F.col(code_col).alias(f"_c_{column}")
        )
        src = blank_if_null(column) if null_as_blank else F.col(column)
        if size <= BROADCAST_BYTES:
            out = out.join(F.broadcast(slice_), src == F.col(f"_v_{column}"), "left")
        else:
            out = _join_large(out, slice_, src, f"_v_{column}", f"_c_{column}")
        code = F.col(f"_c_{column}")
        unseen = {
            "error": F.raise_error(F.concat(F.lit(f"value not in dictionary {feature}: "), F.col(column))),
            "keep": F.lit(k),
            "null": F.lit(None),
        }[on_unseen]
        if null_as_blank:
            encoded = F.when(code.isNull(), unseen).otherwise(code)
        else:
            null_value = F.lit(k) if null_code == "size" else F.lit(None)
            encoded = F.when(F.col(column).isNull(), null_value).when(code.isNull(), unseen).otherwise(code)
        target = f"{column}{suffix}"
        out = out.withColumn(target, encoded.cast(dictionary.schema[code_col].dataType)).drop(
            f"_v_{column}", f"_c_{column}"
        )
    return out


def one_hot(code: Column, size: int) -> Column:
    """A length-``size`` list of 0/1 with 1 at ``code``; NULL when ``code`` is NULL. No category dropped."""
    if size == 0:
        return F.when(code.isNotNull(), F.array().cast("array<int>"))
    return F.when(
        code.isNotNull(),
        F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(i == code, 1).otherwise(0)),
    )
