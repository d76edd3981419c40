"""Streaming ingest of IP observation files.

Arriving files are read with the declared schema; exact repeated rows are
dropped across the whole stream (state keyed by the whole row, NULL equal to
NULL); rows with an indicator other than 0/1, or a missing ID, go to a
quarantine table and the rest to the observations table. Each micro-batch is
written once, so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.sources.tables import SCHEMAS
from linkprep.streaming.common import (
    disk_backed_state,
    file_stream,
    read_batches,
    run_until_caught_up,
    stream_stages,
    write_batch_once,
)

ID_IPS = "id_ips.parquet"


STREAM_INGEST_ID_IPS_SQL = """
SELECT DISTINCT * FROM id_ips
WHERE device_or_cookie_indicator IN (0, 1) AND device_or_cookie_id IS NOT NULL AND device_or_cookie_id <> '-1'
"""


def valid_observation() -> F.Column:
    ind, oid = F.col("device_or_cookie_indicator"), F.col("device_or_cookie_id")
    return F.coalesce(ind.isin(0, 1) & oid.isNotNull() & (oid != F.lit("-1")), F.lit(False))


def ingest_id_ips(spark: SparkSession, source_dir: str, pattern: str = ID_IPS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Deduplicated, validated IP observations from files arriving in ``source_dir``; returns the table."""
    st = stream_stages(spark, "stream_ingest_id_ips", source_dir, pattern)
    rows = file_stream(spark, source_dir, SCHEMAS["id_ips"], pattern, max_files_per_trigger=max_files_per_trigger)
    columns = rows.columns

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(st, "observations", batch_id, lambda: batch.where(valid_observation()))
        write_batch_once(st, "quarantine", batch_id, lambda: batch.where(~valid_observation()))

    with disk_backed_state(spark):
        query = (
            rows.dropDuplicates(columns)
            .writeStream.foreachBatch(store)
            .option("checkpointLocation", st.folder("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)
    return read_batches(st, "observations", SCHEMAS["id_ips"])


def stream_ingest_id_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The IP observations of ``data_dir`` ingested as a stream of arriving files."""
    return ingest_id_ips(spark, data_dir)
