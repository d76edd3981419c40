"""Missing countries are voted from one pass over the observations, on made-up entities."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkprep.plans.countries import likely_countries


def test_observations_are_read_once_whatever_the_ids(spark):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(value):
        read.add(1)
        return value

    # "a" is a device without and a cookie with a country, "f" shares no IP with a country, and "g" is unlisted.
    entities = [(0, "a", None), (1, "a", "x"), (0, "b", "y"), (0, "c", "y"), (1, "d", None), (0, "f", None), (0, None, "y")]
    seen = {"p": [(0, "a"), (1, "a"), (0, "b"), (0, "c"), (0, None)], "q": [(1, "d"), (1, "a"), (0, "b"), (0, "g")], "r": [(0, "f")], None: [(1, "d"), (0, "b")]}
    rows = [(*entity, ip) for ip, there in seen.items() for entity in there]
    on_ips = spark.createDataFrame(rows, "kind int, id string, ip string").withColumn("ip", counted.asNondeterministic()("ip"))
    got = likely_countries(spark.createDataFrame(entities, "kind int, id string, country string"), on_ips)
    # On "q" both countries have one entity, so "d" gets the smaller text.
    assert sorted(map(tuple, got.collect())) == [(0, "a", "y"), (1, "d", "x")]
    assert read.value == len(rows)
