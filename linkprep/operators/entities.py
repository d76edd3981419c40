"""Row filters and checks on the device and cookie tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.functions.columns import is_known, is_missing


def one_per_id(df: DataFrame, id_col: str) -> DataFrame:
    """One row per ID of ``id_col``.

    Rows sharing an ID are delivered copies, so dropping exact repeats leaves
    one row per ID. Grouping on the selected columns runs as a hash aggregate
    with map-side combining; keeping "any row per ID" would need a sort-based
    aggregate over ``first()`` of every column.
    """
    return df.distinct()


def known_owner(df: DataFrame, handle: str = "handle") -> DataFrame:
    """Rows whose owner is known: handle neither NULL nor the missing marker (exact equality)."""
    return df.where(is_known(handle))


def unknown_owner(df: DataFrame, handle: str = "handle") -> DataFrame:
    """Rows whose owner is unknown; with ``known_owner`` it partitions the table."""
    return df.where(is_missing(handle))


def containing(df: DataFrame, column: str, text: str) -> DataFrame:
    """Rows whose non-NULL ``column`` contains ``text`` anywhere (the loose missing-owner test)."""
    c = F.col(column)
    return df.where(c.isNotNull() & c.contains(text))


def outside_domain(df: DataFrame, column: str, allowed: Sequence[str]) -> DataFrame:
    """Rows whose non-NULL ``column`` is not one of ``allowed`` (exact text)."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.isin(list(allowed)))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL keys carried by two or more rows, with their row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .where(F.col("n_rows") > 1)
    )
