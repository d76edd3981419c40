"""Bursts in the click stream: one address clicking one publisher again and again.

Each batch stores its clicks as runs: first and last click and how many there are. Runs of different
batches that lie close enough are one run, in whatever order they came, so a late click
extends or joins bursts without the earlier clicks being read again. The table of bursts is
the stored runs, joined when read: it is current after every batch, and no batch rewrites it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkprep.sources.store import Stages
from linkprep.sources.tables import SCHEMAS
from linkprep.streaming.clicks import CLICKS
from linkprep.streaming.common import (
    disk_backed_state,
    file_stream,
    last_batch,
    merge_batches,
    read_merged,
    run_until_caught_up,
    stream_stages,
    write_batch_once,
)

# Clicks of one burst lie at most so many microseconds apart.
GAP = 3_600_000_000
RUN_SCHEMA = "publisher_id string, ip_num long, first_click timestamp, last_click timestamp, n_clicks long"

STREAM_CLICK_BURSTS_SQL = f"""
WITH c AS (SELECT DISTINCT click_id, publisher_id, ip_num, click_time FROM ad_clicks WHERE click_time IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch_us(click_time) - lag(epoch_us(click_time)) OVER w <= {GAP} THEN 0 ELSE 1 END AS starts
      FROM c WINDOW w AS (PARTITION BY publisher_id, ip_num ORDER BY click_time, click_id)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY publisher_id, ip_num ORDER BY click_time, click_id ROWS UNBOUNDED PRECEDING) AS run FROM g)
SELECT publisher_id, ip_num, min(click_time) AS first_click, max(click_time) AS last_click, count(*) AS n_clicks
FROM r GROUP BY publisher_id, ip_num, run HAVING count(*) > 1
"""


def runs_of(clicks: DataFrame) -> DataFrame:
    """Runs of distinct clicks, single clicks included.

    Clicks of one clock hour always belong together, so a bot's millions of clicks are
    first counted by the hour and only the hours are put in order.
    """
    time = F.unix_micros("click_time")
    hours = (
        clicks.where(F.col("click_time").isNotNull())
        .groupBy("publisher_id", "ip_num", F.floor(time / F.lit(GAP)).alias("_hour"))
        .agg(F.min("click_time").alias("first_click"), F.max("click_time").alias("last_click"), F.count(F.lit(1)).alias("n_clicks"))
    )
    return joined_runs(hours.drop("_hour"))


def joined_runs(runs: DataFrame) -> DataFrame:
    """The runs after joining those that overlap or lie within the gap of each other."""
    key = ["publisher_id", "ip_num"]
    in_order = Window.partitionBy(*key).orderBy("first_click", "last_click")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end_before = F.max(F.unix_micros("last_click")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce((F.unix_micros("first_click") - end_before > GAP).cast("int"), F.lit(1))
    numbered = runs.withColumn("_starts", starts).withColumn("_run", F.sum("_starts").over(so_far))
    extent = F.min("first_click").alias("first_click"), F.max("last_click").alias("last_click"), F.sum("n_clicks").alias("n_clicks")
    return numbered.groupBy(*key, "_run").agg(*extent).drop("_run")


def current_bursts(stages: Stages) -> DataFrame:
    """The bursts of at least two clicks after the newest stored batch; can be read while the stream runs."""
    runs = read_merged(stages, "runs", RUN_SCHEMA, last_batch(stages, "runs"))
    return joined_runs(runs).where(F.col("n_clicks") > 1)


def click_bursts(spark: SparkSession, source_dir: str, pattern: str = CLICKS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the clicks that have arrived in ``source_dir`` and return the bursts of the whole stream.

    A replay may arrive at any time, so the IDs of all clicks stay in the (disk-backed) state.
    """
    st = stream_stages(spark, "stream_click_bursts", source_dir, pattern)
    clicks = file_stream(spark, source_dir, SCHEMAS["ad_clicks"], pattern, max_files_per_trigger=max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(st, "runs", batch_id, lambda: runs_of(batch))
        merge_batches(st, "runs", batch_id, RUN_SCHEMA, joined_runs)

    with disk_backed_state(spark):
        query = (
            clicks.select("click_id", "publisher_id", "ip_num", "click_time")
            .dropDuplicates(["click_id"])
            .writeStream.foreachBatch(store)
            .option("checkpointLocation", st.folder("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)
    return current_bursts(st)


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of clicks from one address on one publisher, at most an hour apart, from the click log as a stream."""
    return click_bursts(spark, data_dir)
