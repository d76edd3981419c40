"""How jobs write their tables: rows go out as they come, and only once."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter
from linkprep.sources.store import Stages

WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def test_partitioned_tables_are_written_without_sorting_each_task(spark, scratch, monkeypatch):
    used, save = [], DataFrameWriter.save

    def recorded(self, *args, **kwargs):
        used.append(int(spark.conf.get(WRITERS, "0")))
        return save(self, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", recorded)
    before = spark.conf.get(WRITERS, "0")
    rows = spark.range(1000).selectExpr("id", "id % 7 as kind")
    stored = Stages(spark, "written_once", [scratch]).table("rows", lambda: rows, partition_by=["kind"])
    assert sorted(stored.select("id", "kind").collect()) == sorted(rows.collect())
    assert used == [4] and spark.conf.get(WRITERS, "0") == before
