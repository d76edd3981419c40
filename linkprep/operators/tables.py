"""Table changes expressed as DataFrame transforms.

Stored Parquet tables are never changed in place: an insert, update or delete
produces a new DataFrame, which a job writes as a new version of the table
(see ``linkprep.sources.store``). Overwriting a path while reading it would
destroy the data it reads.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows that name only some of the target's columns; the others are NULL."""
    missing = [f for f in target.schema.fields if f.name not in rows.columns]
    filled = rows.select(*rows.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in missing])
    return target.unionByName(filled.select(*target.columns))


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """A new column that is NULL in every existing row."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_where(df: DataFrame, assignments: dict[str, Column], where: Column | None = None) -> DataFrame:
    """Set columns where ``where`` is true (all rows when it is None).

    All assignments see the old row, as in SQL's UPDATE; types are kept.
    """
    types = dict(df.dtypes)
    changed = {}
    for name, value in assignments.items():
        new = value if where is None else F.when(where, value).otherwise(F.col(name))
        changed[name] = new.cast(types[name])
    return df.withColumns(changed)


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Drop rows where ``where`` is true; rows where it is NULL stay, as in SQL's DELETE."""
    return df.where(~F.coalesce(where, F.lit(False)))


def insert_by_position(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows matched to the target's columns by position, cast to the target's types."""
    if len(rows.columns) != len(target.columns):
        raise ValueError(f"{len(rows.columns)} values for {len(target.columns)} columns")
    cast = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(rows.columns, target.schema.fields)]
    return target.unionByName(rows.select(*cast))


def update_from_lookup(
    df: DataFrame,
    donor: DataFrame,
    columns: dict[str, str],
    where: Column,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Where ``where`` holds, set ``columns`` (target -> donor column) from the first donor row in
    ``order_by`` order; with an empty donor they become NULL.

    The donor row is a scalar subquery (``min_by`` of a struct): one aggregate
    over the donor table, computed once, without ordering it and without a join.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in order_by]
    donated = F.struct(*[F.col(c).alias(t) for t, c in columns.items()])
    picked = donor.agg(F.min_by(donated, F.struct(*keys))).scalar()
    return update_where(df, {t: picked[t] for t in columns}, where)
