"""Profiles and counts: one aggregate query per report.

Distinct counts over several columns run as one aggregate (Spark expands the
rows once per distinct column and aggregates partially before the shuffle)
instead of one job per metric. Counts that would need a distinct inside a
group are computed in two levels, so no group's values are gathered in one
place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkprep.functions.columns import is_known, is_missing
from linkprep.operators.joins import bounded_broadcast
from linkprep.operators.ordering import ordered_index


def owner_profile(df: DataFrame, id_col: str, distinct_cols: dict[str, str]) -> DataFrame:
    """Rows, known-owner rows, distinct IDs and categories, and the missing-owner count and share."""
    n_rows = F.count(F.lit(1))
    n_missing = F.count_if(is_missing("handle"))
    metrics: list[Column] = [
        n_rows.alias("n_rows"),
        F.count_if(is_known("handle")).alias("n_known_rows"),
        F.countDistinct(id_col).alias(f"n_{id_col}s"),
        *[F.countDistinct(c).alias(name) for name, c in distinct_cols.items()],
        n_missing.alias("n_missing"),
        F.try_divide(F.lit(100.0) * n_missing, n_rows).alias("pct_missing"),
    ]
    return df.agg(*metrics)


def id_ip_profile(id_ips: DataFrame) -> DataFrame:
    ind = F.col("device_or_cookie_indicator")
    return id_ips.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.when(ind == 0, F.col("device_or_cookie_id"))).alias("n_devices"),
        F.countDistinct(F.when(ind == 1, F.col("device_or_cookie_id"))).alias("n_cookies"),
        F.countDistinct("ip").alias("n_ips"),
        F.min("ip_freq_count").alias("min_freq"),
        F.max("ip_freq_count").alias("max_freq"),
    )


def frequency_positions(df: DataFrame, column: str) -> DataFrame:
    """Rows per value (NULL is a value), numbered from rarest to most common, ties by value with NULL first."""
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    ranked = ordered_index(counts, [F.col("n").asc(), F.col("value").asc_nulls_first()], name="position")
    return ranked.select(F.col("position").cast("int"), "value", "n")


def sorted_positions(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values in code-point order with a 0-based position."""
    values = df.where(F.col(column).isNotNull()).select(F.col(column).alias("value")).distinct()
    return ordered_index(values, ["value"], name="position").select(F.col("position").cast("int"), "value")


def counts_by_kind(id_ips: DataFrame) -> DataFrame:
    """Per indicator: rows, distinct whole rows (NULL equal to NULL) and distinct IDs."""
    whole = id_ips.groupBy(*id_ips.columns).agg(F.count(F.lit(1)).alias("_n"))
    return whole.groupBy("device_or_cookie_indicator").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.countDistinct("device_or_cookie_id").alias("n_distinct_ids"),
    )


def ip_entity_counts(id_ips: DataFrame) -> DataFrame:
    """Per IP: rows, distinct entities, devices and cookies, and the summed frequency.

    First one row per (ip, entity), then one per IP: the busy gateway IP is
    reduced by partial aggregation before it is shuffled.
    """
    ind = F.col("device_or_cookie_indicator")
    per_entity = (
        id_ips.where(F.col("ip").isNotNull())
        .groupBy("ip", "device_or_cookie_id")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("ip_freq_count").alias("_f"),
            F.max((ind == 0).cast("int")).alias("_dev"),
            F.max((ind == 1).cast("int")).alias("_ck"),
        )
    )
    return per_entity.groupBy("ip").agg(
        F.sum("_n").cast("long").alias("n_rows"),
        F.count("device_or_cookie_id").alias("n_entities"),
        F.count(F.when((F.col("_dev") == 1) & F.col("device_or_cookie_id").isNotNull(), 1)).alias("n_devices"),
        F.count(F.when((F.col("_ck") == 1) & F.col("device_or_cookie_id").isNotNull(), 1)).alias("n_cookies"),
        F.coalesce(F.sum("_f"), F.lit(0)).cast("long").alias("total_freq"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, blanks (text only), distinct non-NULL values and longest text."""
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    metrics = [F.count(F.lit(1)).alias("_rows")]
    for c in df.columns:
        metrics += [
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
            (F.count_if(F.col(c) == "") if c in text else F.lit(0).cast("long")).alias(f"{c}__blank"),
            F.countDistinct(c).alias(f"{c}__distinct"),
            (F.max(F.length(c)) if c in text else F.lit(None).cast("int")).alias(f"{c}__len"),
        ]
    wide = df.agg(*metrics)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("n_rows"),
                F.col(f"{c}__null").alias("n_null"),
                F.col(f"{c}__blank").alias("n_blank"),
                F.col(f"{c}__distinct").alias("n_distinct"),
                F.col(f"{c}__len").alias("max_length"),
            )
            for c in df.columns
        ]
    )
    return wide.select(F.inline(rows))


def approx_distinct(df: DataFrame, table: str, columns: Sequence[str], log_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimates of distinct non-NULL values, one row per column.

    ``2**log_buckets`` buckets give a standard error of about ``0.83 / sqrt(2**log_buckets)``: 0.65% for 14.
    """
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(c, log_buckets)).alias(c) for c in columns])
    rows = F.array(
        *[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("double").alias("approx_distinct"))
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def approx_quantiles(df: DataFrame, column: str, qs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna quantiles with rank error about ``1 / accuracy``."""
    pct = F.percentile_approx(column, list(qs), accuracy)
    return df.where(F.col(column).isNotNull()).agg(pct.alias("_v")).select(
        F.inline(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("value")))
    )


def heavy_hitters(df: DataFrame, column: str, share: float, support: float | None = None) -> DataFrame:
    """Values carrying at least ``share`` of the non-NULL rows, with their row counts.

    A frequent-items summary (Misra-Gries, one pass, bounded memory per task)
    proposes every value above ``support``; only those few candidates are then
    counted exactly, so no per-value count of the whole column is shuffled.
    """
    support = support if support is not None else share / 5
    rows = df.where(F.col(column).isNotNull()).select(column)
    candidates = rows.freqItems([column], support).select(F.explode(f"{column}_freqItems").alias(column))
    total = rows.count()
    counted = rows.join(bounded_broadcast(candidates, int(2 / support) + 1), column).groupBy(column).agg(
        F.count(F.lit(1)).alias("_n")
    )
    return counted.where(F.col("_n") >= F.lit(share * total)).select(column, F.col("_n").cast("double").alias("approx_rows"))
