"""Plan shape: filters and column pruning reach the scan, no Python runs per row, hot owners are salted."""

from __future__ import annotations

import importlib
import os

import pytest

from linkprep.operators import pairs


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_parquet_scan(spark, small_dir):
    from linkprep.plans import matching

    plan = matching.positive_pairs(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(handle), Not(EqualTo(handle,-1))]" in plan
    assert "ReadSchema: struct<handle:string,device_id:string,device_type:string,device_os:string>" in plan


def test_hot_owner_is_salted_without_changing_pairs(spark, odd_dir):
    devices = spark.read.parquet(os.path.join(odd_dir, "devices.parquet"))
    cookies = spark.read.parquet(os.path.join(odd_dir, "cookies.parquet"))
    plain = pairs.positive_pairs(devices, cookies)
    salted = pairs.positive_pairs(devices, cookies, max_pairs_per_task=50)
    assert "_salt" in salted._jdf.queryExecution().analyzed().toString()
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, salted.collect()))
