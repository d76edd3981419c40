"""Stored tables: inserts by position, replaced partitions, restarts and drops, on small made-up rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkprep.plans import  matching
from linkprep.sources.catalog import create_table, drop_table, insert_partitions
from table_checks import rows_of

PAIRS = T.StructType().add("cookie_id", "string").add("score", "double").add("device_id", "string")


def test_inserts_replace_only_their_partitions(spark):
    create_table(spark, "test_pairs", PAIRS, ["device_id"])
    insert_partitions(spark.sql("SELECT 'c1' AS x, 1 AS y, 'd1' AS z UNION ALL SELECT 'c2', 2, 'd2'"), "test_pairs")
    insert_partitions(spark.sql("SELECT 'c3' AS a, 3 AS b, 'd2' AS c"), "test_pairs")
    assert rows_of(spark.table("test_pairs")) == [("c1", 1.0, "d1"), ("c3", 3.0, "d2")]
    assert spark.table("test_pairs").schema == PAIRS

    spark.sql("DROP TABLE test_pairs")  # what a new session's catalogue looks like
    create_table(spark, "test_pairs", PAIRS, ["device_id"])
    assert spark.table("test_pairs").count() == 2

    drop_table(spark, "test_pairs")
    assert not spark.catalog.tableExists("test_pairs")
    create_table(spark, "test_pairs", PAIRS, ["device_id"])
    assert spark.table("test_pairs").isEmpty()
    drop_table(spark, "test_pairs")


def test_insert_needs_as_many_columns_as_the_table(spark):
    create_table(spark, "test_narrow", PAIRS, ["device_id"])
    with pytest.raises(Exception, match="INSERT_COLUMN_ARITY_MISMATCH"):
        insert_partitions(spark.sql("SELECT 'c1' AS x, 'd1' AS z"), "test_narrow")
    drop_table(spark, "test_narrow")


def write(folder: str, date: str, text: str) -> None:
    os.makedirs(f"{folder}/click_date={date}")
    with open(f"{folder}/click_date={date}/part.csv", "w", newline="") as f:
        f.write(text)


def test_scoring_table_of_two_devices(spark, odd_dir):
    name = "test_scoring"
    default = matching.fill_scoring_table(spark, odd_dir, name)
    query = default.first().device_id
    n = default.count()
    other = matching.ownerless_devices(spark, odd_dir).where(F.col("device_id") != query).first().device_id
    assert matching.fill_scoring_table(spark, odd_dir, name, other).count() == n
    assert matching.fill_scoring_table(spark, odd_dir, name, other).count() == n  # filling again adds nothing
    assert spark.table(name).groupBy("device_id").count().count() == 2
    missing = matching.fill_scoring_table(spark, odd_dir, name, "nobody")
    assert missing.count() == n
    assert rows_of(missing.select("device_id", "device_type", "device_os").distinct()) == [(None, None, None)]
    drop_table(spark, name)
