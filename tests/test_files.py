"""File sources, sinks and the stage store, on small made-up files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkprep.operators import pairs
from linkprep.sources.store import Stages

# Made-up values that are hard to write as text: commas, quotes, edge spaces, NULL and ''.
AWKWARD = [("a,b", None, ""), ('x"y', "", None), (" lead", "trail ", "\\N?"), ("", "z", "q")]


def _devices(spark):
    # Made-up device rows: a repeated row, a missing ID, a '-1' ID and a NULL handle.
    rows = [
        ("h1", "id_1", "devtype_1", "devos_1", "c1"),
        ("h1", "id_1", "devtype_1", "devos_1", "c1"),
        ("h2", None, "devtype_2", "devos_2", "c2"),
        ("h3", "-1", "devtype_2", "devos_2", "c2"),
        (None, "id_2", "", None, " c3"),
    ]
    df = spark.createDataFrame(rows, "handle string, device_id string, device_type string, device_os string, country string")
    return df.select("*", *[F.lit("0").alias(a) for a in ["anonymous_c0", "anonymous_c1", "anonymous_c2", "anonymous_5", "anonymous_6", "anonymous_7"]])


def test_unfinished_attempts_are_ignored(spark, scratch):
    st = Stages(spark, "store_test", [], {"case": scratch})
    unfinished = st.new_attempt("t")
    os.makedirs(unfinished.replace("file:", ""), exist_ok=True)
    assert st.completed("t") is None
    calls = []

    def build():
        calls.append(1)
        return spark.range(3)

    assert st.table("t", build).count() == 3
    assert st.table("t", build).count() == 3
    assert calls == [1]


def test_versions_take_the_newest_finished_one(spark, scratch):
    st = Stages(spark, "store_test", [], {"case": scratch, "v": 1})
    st.write(spark.range(1), st.version_name("tbl", 1, "a"))
    st.write(spark.range(2), st.version_name("tbl", 2, "b"))
    os.makedirs(st.new_attempt(st.version_name("tbl", 3, "c")).replace("file:", ""), exist_ok=True)
    assert st.versions("tbl") == [(1, "a"), (2, "b")]
