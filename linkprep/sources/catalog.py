"""Stored tables of Spark's catalogue: declared once, filled by position, replaced partition by partition.

A table's files lie below the shared storage folder, so they outlive the session: creating
the table again after a restart finds all of its partitions. Dropping a table takes it out
of the catalogue and marks its folder as dropped; its files stay until they are cleaned up,
and creating it again starts an empty table in a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from linkprep.sources.store import list_children, path_exists, storage_root, touch

_DROPPED = "_DROPPED"
_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def _folder(spark: SparkSession, name: str) -> str:
    """The folder of the table's newest version that has not been dropped."""
    base = f"{storage_root(spark)}/tables/{name}"
    dropped = [v for v in list_children(spark, base) if path_exists(spark, f"{base}/{v}/{_DROPPED}")]
    return f"{base}/v{len(dropped)}"


def create_table(spark: SparkSession, name: str, schema: T.StructType, partition_by: Sequence[str]) -> None:
    """Declare a partitioned Parquet table unless it exists; partitions stored before a restart are found again."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    location = _folder(spark, name)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{name}` ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)}) LOCATION '{location}'"
    )
    if path_exists(spark, location):
        spark.catalog.recoverPartitions(f"`{name}`")


def insert_partitions(rows: DataFrame, name: str) -> None:
    """Insert rows by position; each partition they belong to is replaced, all others stay.

    The new files of a partition become visible when the whole insert has succeeded, so it
    can be repeated after a failure and never leaves rows twice.
    """
    conf = rows.sparkSession.conf
    before = conf.get(_OVERWRITE_MODE)
    conf.set(_OVERWRITE_MODE, "dynamic")
    try:
        rows.write.insertInto(name, overwrite=True)
    finally:
        conf.set(_OVERWRITE_MODE, before)


def drop_table(spark: SparkSession, name: str) -> None:
    """Take the table out of the catalogue, also for later sessions."""
    folder = _folder(spark, name)
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    if path_exists(spark, folder):
        touch(spark, f"{folder}/{_DROPPED}")
