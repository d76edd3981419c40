"""Shared pieces of the job modules: table loading and the per-job stage stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkprep.sources.store import Stages
from linkprep.sources.tables import read_table, table_path


def load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def stages(spark: SparkSession, job: str, data_dir: str, tables: list[str], **params) -> Stages:
    """The stage store of ``job`` over the named tables of ``data_dir``."""
    return Stages(spark, job, [table_path(data_dir, t) for t in tables], params)
