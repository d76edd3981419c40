"""Streaming jobs over the click log.

* ``dedupe_clicks`` keeps each click once, however late or often it is
  replayed. No watermark is used, because a replay may arrive at any time;
  the seen click IDs live in the (disk-backed) state store instead.
* ``click_value_counts`` keeps running row counts per value of the six
  categorical columns, the input of frequency indexing.
* ``encode_clicks_growing`` codes each value by first appearance and grows the
  dictionaries batch by batch without renumbering earlier codes.

Each job runs with ``trigger(availableNow=True)``: it processes what has
arrived and stops; the next run resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.functions.columns import blank_if_null
from linkprep.operators import encoding
from linkprep.sources.tables import SCHEMAS
from linkprep.streaming.common import (
    disk_backed_state,
    file_stream,
    last_batch,
    merge_batches,
    read_batches,
    read_merged,
    run_until_caught_up,
    stream_stages,
    write_batch_once,
)

CATEGORICAL = ["user_agent", "publisher_id", "campaign_id", "country", "channel", "referrer"]
CLICKS = "ad_clicks.parquet"


STREAM_DEDUPE_CLICKS_SQL = "SELECT DISTINCT * FROM ad_clicks"


def dedupe_clicks(spark: SparkSession, source_dir: str, pattern: str = CLICKS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct click (by ``click_id``) once to a Parquet table; return the table.

    The file sink and the checkpoint together give exactly-once output, so a
    stop and restart neither loses nor repeats clicks.
    """
    st = stream_stages(spark, "stream_dedupe_clicks", source_dir, pattern)
    clicks = file_stream(spark, source_dir, SCHEMAS["ad_clicks"], pattern, max_files_per_trigger=max_files_per_trigger)
    with disk_backed_state(spark):
        query = (
            clicks.dropDuplicates(["click_id"])
            .writeStream.format("parquet")
            .option("checkpointLocation", st.folder("checkpoint"))
            .trigger(availableNow=True)
            .start(st.folder("clicks"))
        )
    run_until_caught_up(query)
    return spark.read.schema(SCHEMAS["ad_clicks"]).parquet(st.folder("clicks"))


def stream_dedupe_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The click log of ``data_dir`` consumed as a stream, each click kept once."""
    return dedupe_clicks(spark, data_dir)


def _stacked(df: DataFrame) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), blank_if_null(c).alias("value")) for c in CATEGORICAL])
    return df.select("click_id", F.inline(pairs))


COUNT_SCHEMA = "column_name string, value string, n long"

_STACKED_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce({c}, '') AS value, click_id FROM {{source}}" for c in CATEGORICAL
)

STREAM_CLICK_VALUE_COUNTS_SQL = f"""
SELECT column_name, value, count(*) AS n FROM ({_STACKED_SQL.format(source="ad_clicks")}) GROUP BY column_name, value
"""


def click_value_counts(spark: SparkSession, source_dir: str, pattern: str = CLICKS, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running row counts per (column, value) of the categorical click columns, replays counted.

    The aggregate emits changed counts each batch (update mode); every batch
    is stored once, and since counts only grow, the newest count of a value is
    its largest. The state holds one row per distinct value, not per click.
    """
    st = stream_stages(spark, "stream_click_value_counts", source_dir, pattern)
    clicks = file_stream(spark, source_dir, SCHEMAS["ad_clicks"], pattern, max_files_per_trigger=max_files_per_trigger)
    counts = _stacked(clicks).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))

    def newest(updates: DataFrame) -> DataFrame:
        return updates.groupBy("column_name", "value").agg(F.max("n").alias("n"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(st, "updates", batch_id, lambda: batch)
        merge_batches(st, "updates", batch_id, COUNT_SCHEMA, newest)

    with disk_backed_state(spark):
        query = (
            counts.writeStream.outputMode("update")
            .foreachBatch(store)
            .option("checkpointLocation", st.folder("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)
    return newest(read_merged(st, "updates", COUNT_SCHEMA, last_batch(st, "updates")))


def stream_click_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return click_value_counts(spark, data_dir)


DICTIONARY_SCHEMA = "feature string, value string, code long, first_click long"
ENCODED_SCHEMA = (
    "click_id long, ip_num long, click_time timestamp, user_agent_code long, publisher_id_code long, "
    "campaign_id_code long, country_code long, channel_code long, referrer_code long"
)


STREAM_ENCODE_CLICKS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ad_clicks),
firsts AS (SELECT column_name, value, min(click_id) AS first_click
           FROM ({_STACKED_SQL.format(source="c")}) GROUP BY column_name, value),
codes AS (SELECT column_name, value, row_number() OVER (PARTITION BY column_name ORDER BY first_click) - 1 AS code
          FROM firsts)
SELECT c.click_id, c.ip_num, c.click_time, {", ".join(f"k{i}.code AS {col}_code" for i, col in enumerate(CATEGORICAL))}
FROM c {" ".join(f"LEFT JOIN codes k{i} ON k{i}.column_name = '{col}' AND k{i}.value = coalesce(c.{col}, '')"
                 for i, col in enumerate(CATEGORICAL))}
"""


def encode_clicks_growing(
    spark: SparkSession, source_dir: str, pattern: str = CLICKS, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Encode each distinct click with per-column dictionaries that grow as values appear.

    A value's code is the number of values of its column first seen at a
    smaller click ID. Click IDs rise with arrival and replays are dropped
    before encoding, so each batch's new values are numbered after all earlier
    ones, in order of their first click; stored codes never change. Each
    batch stores its new dictionary rows, then its encoded clicks; a replayed
    batch reuses what it already stored.
    """
    st = stream_stages(spark, "stream_encode_clicks", source_dir, pattern)
    clicks = file_stream(spark, source_dir, SCHEMAS["ad_clicks"], pattern, max_files_per_trigger=max_files_per_trigger)

    def encode_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            encode_rows(batch, batch_id)
        finally:
            batch.unpersist()

    def encode_rows(batch: DataFrame, batch_id: int) -> None:
        known = read_merged(st, "dictionary", DICTIONARY_SCHEMA, batch_id - 1)

        def new_entries() -> DataFrame:
            firsts = (
                _stacked(batch)
                .withColumnRenamed("column_name", "feature")
                .groupBy("feature", "value")
                .agg(F.min("click_id").alias("first_click"))
            )
            grown = encoding.extend_dictionary(known.select("feature", "value", "code"), firsts, order_by=["first_click", "value"])
            added = grown.where("is_new").join(firsts, ["feature", "value"])
            return added.select("feature", "value", "code", "first_click")

        write_batch_once(st, "dictionary", batch_id, new_entries)
        merge_batches(st, "dictionary", batch_id, DICTIONARY_SCHEMA)
        dictionary = read_merged(st, "dictionary", DICTIONARY_SCHEMA, batch_id)

        def encoded() -> DataFrame:
            coded = encoding.encode_columns(
                batch, dictionary, {c: c for c in CATEGORICAL}, null_as_blank=True, suffix="_code"
            )
            return coded.select("click_id", "ip_num", "click_time", *[f"{c}_code" for c in CATEGORICAL])

        write_batch_once(st, "encoded", batch_id, encoded)

    with disk_backed_state(spark):
        query = (
            clicks.dropDuplicates(["click_id"])
            .writeStream.foreachBatch(encode_batch)
            .option("checkpointLocation", st.folder("checkpoint"))
            .trigger(availableNow=True)
            .start()
        )
    run_until_caught_up(query)
    return read_batches(st, "encoded", ENCODED_SCHEMA)


def stream_encode_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return encode_clicks_growing(spark, data_dir)
