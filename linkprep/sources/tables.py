"""The seven input tables: their declared schemas and how to load them.

Every table is stored as ``<data_dir>/<name>.parquet``. Delimited copies of the
same tables are read with the schemas below, so a CSV file and a Parquet file
of one table give the same DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ANONYMOUS = ["anonymous_c0", "anonymous_c1", "anonymous_c2", "anonymous_5", "anonymous_6", "anonymous_7"]
IP_ANONYMOUS = [f"idxip_anonymous_c{i}" for i in range(1, 6)]


def _strings(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.StringType(), True) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "devices": T.StructType(
        _strings(["handle", "device_id", "device_type", "device_os", "country", *ANONYMOUS])
    ),
    "cookies": T.StructType(
        _strings(["handle", "cookie_id", "computer_os_type", "browser_version", "country", *ANONYMOUS])
    ),
    "id_ips": T.StructType(
        [
            T.StructField("device_or_cookie_id", T.StringType(), True),
            T.StructField("device_or_cookie_indicator", T.IntegerType(), True),
            T.StructField("ip", T.StringType(), True),
            T.StructField("ip_freq_count", T.LongType(), True),
            *_strings(IP_ANONYMOUS),
        ]
    ),
    "id_properties": T.StructType(
        [
            T.StructField("device_or_cookie_id", T.StringType(), True),
            T.StructField("device_or_cookie_indicator", T.IntegerType(), True),
            T.StructField("property_id", T.StringType(), True),
            T.StructField("property_freq_count", T.LongType(), True),
        ]
    ),
    "property_categories": T.StructType(_strings(["property_id", "category_id"])),
    "ad_clicks": T.StructType(
        [
            T.StructField("click_id", T.LongType(), True),
            T.StructField("ip_num", T.LongType(), True),
            *_strings(["user_agent", "publisher_id", "campaign_id", "country"]),
            T.StructField("click_time", T.TimestampType(), True),
            *_strings(["channel", "referrer"]),
        ]
    ),
    "publishers": T.StructType(_strings(["publisher_id", "bank_account", "address", "status"])),
}

# The ID column of each entity table: rows without it are rejected on ingest.
ID_COLUMNS = {
    "devices": "device_id",
    "cookies": "cookie_id",
    "id_ips": "device_or_cookie_id",
    "id_properties": "device_or_cookie_id",
    "property_categories": "property_id",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one stored table by name."""
    return spark.read.parquet(table_path(data_dir, name))
