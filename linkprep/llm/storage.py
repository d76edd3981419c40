"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from linkprep.sources.store import storage_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table below the shared folder and read back.

    What builds on it neither repeats its work nor depends on the executors that
    did it. The table stays there; old ones can be removed when no job runs.
    """
    path = f"{storage_root(df.sparkSession)}/text/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
