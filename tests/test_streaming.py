"""Streaming jobs on files that arrive in several steps, with a stop and restart in between."""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from table_checks import duck
from linkprep.sources.tables import SCHEMAS
from linkprep.streaming import bursts
from linkprep.streaming import clicks as sc
from linkprep.streaming import common
from linkprep.streaming import id_ips as si

UTC = datetime.timezone.utc


def click(i, agent, pub, country, hours_late=0.0, referrer=""):
    t = datetime.datetime(2024, 5, 6, tzinfo=UTC) + datetime.timedelta(hours=i - hours_late)
    return (i, 1000 + i % 3, agent, pub, "cmp_1", country, t, "ch_1", referrer)


# A made-up click log in arrival order: replays (copies of earlier clicks), a late click,
# NULL and '' categories.
BATCHES = [
    [click(1, "ua_a", "p1", "US"), click(2, "ua_b", "p2", None), click(3, "ua_a", "p1", "")],
    [click(4, None, "p1", "DE", referrer="r1"), click(2, "ua_b", "p2", None), click(5, "ua_c", "p3", "US", hours_late=30)],
    [click(6, "ua_b", "", "FR"), click(1, "ua_a", "p1", "US"), click(7, "ua_d", "p9", "US")],
    [click(8, "ua_e", "p1", "DE"), click(5, "ua_c", "p3", "US", hours_late=30)],
]


ARRIVAL = int(datetime.datetime.now().timestamp()) - 3600


def write_files(spark, folder, name, batches, schema, start=0):
    """Write each batch as one arriving Parquet file ``<name>-<n>.parquet``."""
    arrow_schema = to_arrow_schema(schema)
    for i, rows in enumerate(batches, start):
        table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=arrow_schema)
        path = os.path.join(folder, f"{name}-{i:03d}.parquet")
        pq.write_table(table, path)
        # Streams read files by age: each is a second younger than the one before.
        os.utime(path, (ARRIVAL + i, ARRIVAL + i))


def all_rows(batches):
    return [r for b in batches for r in b]


def table_dir(spark, scratch, name, rows, schema):
    d = os.path.join(scratch, "table")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


@pytest.mark.parametrize("merge_every", [2, 20])
def test_click_streams_resume_without_loss_or_repeats(spark, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(common, "MERGE_EVERY", merge_every)
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    schema = SCHEMAS["ad_clicks"]
    write_files(spark, source, "clicks", BATCHES[:2], schema)
    first = sc.dedupe_clicks(spark, source, "clicks-*.parquet", max_files_per_trigger=1).count()
    first_codes = {r.click_id: tuple(r) for r in sc.encode_clicks_growing(spark, source, "clicks-*.parquet", 1).collect()}
    sc.click_value_counts(spark, source, "clicks-*.parquet", 1)
    assert first == 5

    write_files(spark, source, "clicks", BATCHES[2:], schema, start=2)
    deduped = sc.dedupe_clicks(spark, source, "clicks-*.parquet", max_files_per_trigger=1)
    encoded = sc.encode_clicks_growing(spark, source, "clicks-*.parquet", 1)
    counts = sc.click_value_counts(spark, source, "clicks-*.parquet", 1)

    # The same results as the batch definitions over all rows that arrived.
    expected_dir = table_dir(spark, scratch, "ad_clicks", all_rows(BATCHES), schema)
    con = duck(expected_dir)
    assert sorted(map(tuple, deduped.collect())) == sorted(
        tuple(r) for r in spark.createDataFrame(all_rows(BATCHES), schema).distinct().collect()
    )
    want_codes = {r[0]: r for r in con.execute(sc.STREAM_ENCODE_CLICKS_SQL).fetchall()}
    got_codes = {r.click_id: r for r in encoded.collect()}
    assert set(got_codes) == set(want_codes)
    for k, r in got_codes.items():
        assert tuple(r)[3:] == tuple(want_codes[k])[3:]
    # Codes given before the restart did not change.
    for k, r in first_codes.items():
        assert tuple(got_codes[k]) == r
    want_counts = sorted(con.execute(sc.STREAM_CLICK_VALUE_COUNTS_SQL).fetchall())
    assert sorted(map(tuple, counts.collect())) == want_counts
    # Small batches are merged, and what they held is read from the merged table.
    st = common.stream_stages(spark, "stream_encode_clicks", source, "clicks-*.parquet")
    assert (st.completed("dictionary/merged-000000000003") is not None) == (merge_every == 2)
    folders = {os.path.dirname(f) for f in common.read_merged(st, "dictionary", sc.DICTIONARY_SCHEMA, 3).inputFiles()}
    assert len(folders) <= (1 if merge_every == 2 else 4)


def test_stream_result_does_not_depend_on_batch_size(spark, scratch):
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    write_files(spark, source, "clicks", BATCHES, SCHEMAS["ad_clicks"])
    one = sc.encode_clicks_growing(spark, source, "clicks-*.parquet", 1)
    other = os.path.join(scratch, "source2")
    os.makedirs(other)
    write_files(spark, other, "clicks", BATCHES, SCHEMAS["ad_clicks"])
    many = sc.encode_clicks_growing(spark, other, "clicks-*.parquet", 3)
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_ip_observation_ingest_dedupes_and_quarantines(spark, scratch):
    source = os.path.join(scratch, "ips")
    os.makedirs(source)
    # Made-up observations: repeats across files, a bad indicator, a missing ID,
    # and two rows that differ only in their count.
    rows = [
        [("id_1", 0, "ip1", 3, "1", "1", "1", "1", "1"), ("id_2", 1, "ip1", None, None, "1", "1", "1", "1")],
        [("id_1", 0, "ip1", 3, "1", "1", "1", "1", "1"), ("id_1", 0, "ip1", 4, "1", "1", "1", "1", "1"),
         ("id_3", 2, "ip2", 1, "1", "1", "1", "1", "1"), ("-1", 0, "ip2", 1, "1", "1", "1", "1", "1")],
        [("id_2", 1, "ip1", None, None, "1", "1", "1", "1"), ("id_4", None, "ip3", 1, "1", "1", "1", "1", "1")],
    ]
    write_files(spark, source, "id_ips", rows[:2], SCHEMAS["id_ips"])
    si.ingest_id_ips(spark, source, "id_ips-*.parquet", max_files_per_trigger=1)
    write_files(spark, source, "id_ips", rows[2:], SCHEMAS["id_ips"], start=2)
    got = si.ingest_id_ips(spark, source, "id_ips-*.parquet", max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        [("id_1", 0, "ip1", 3, "1", "1", "1", "1", "1"), ("id_1", 0, "ip1", 4, "1", "1", "1", "1", "1"),
         ("id_2", 1, "ip1", None, None, "1", "1", "1", "1")],
        key=repr,
    )
    st = si.stream_stages(spark, "stream_ingest_id_ips", source, "id_ips-*.parquet")
    from linkprep.streaming.common import read_batches

    assert read_batches(st, "quarantine", SCHEMAS["id_ips"]).where(F.col("ip") != "ip1").count() == 3


@pytest.mark.parametrize("job, table", [("stream_dedupe_clicks", "ad_clicks"), ("stream_ingest_id_ips", "id_ips")])
def test_a_folder_of_parts_streams_like_one_file(spark, small_dir, scratch, job, table):
    from linkprep.streaming import clicks, id_ips

    run = getattr(clicks, job, None) or getattr(id_ips, job)
    spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    one, parts = run(spark, small_dir), run(spark, scratch)
    assert one.count() > 0 and one.exceptAll(parts).isEmpty() and parts.exceptAll(one).isEmpty()


def test_a_missing_stream_source_is_an_error(spark, scratch):
    from linkprep.streaming.clicks import stream_dedupe_clicks

    with pytest.raises(FileNotFoundError):
        stream_dedupe_clicks(spark, scratch)


@pytest.mark.parametrize("merge_every", [2, 20])
def test_bursts_join_however_late_a_click_arrives(spark, scratch, monkeypatch, merge_every):
    monkeypatch.setattr(common, "MERGE_EVERY", merge_every)

    def at(i, minute, pub="p1"):
        time = datetime.datetime(2024, 5, 6, 12, tzinfo=UTC) + datetime.timedelta(minutes=minute)
        return (i, 7, "ua", pub, "cmp_1", "US", time, "ch_1", "")

    # Made-up clicks: two bursts that a late click joins, a replay, a pair exactly an hour apart and one a bit more.
    arrivals = [
        [at(1, 0), at(2, 50), at(3, 170), at(4, 200)],
        [at(5, 0, "p2"), at(6, 60, "p2"), at(2, 50), at(7, 0, ""), at(8, 60.001, "")],
        [at(9, 110)],
        [at(10, 110), at(9, 110)],
    ]
    source = os.path.join(scratch, "bursts")
    os.makedirs(source)

    def run():
        got = bursts.click_bursts(spark, source, "clicks-*.parquet", 1).collect()
        start = datetime.datetime(2024, 5, 6, 12)
        return sorted((r.publisher_id, *((t - start).total_seconds() / 60 for t in (r.first_click, r.last_click)), r.n_clicks) for r in got)

    write_files(spark, source, "clicks", arrivals[:2], SCHEMAS["ad_clicks"])
    assert run() == [("p1", 0, 50, 2), ("p1", 170, 200, 2), ("p2", 0, 60, 2)]
    write_files(spark, source, "clicks", arrivals[2:], SCHEMAS["ad_clicks"], start=2)
    assert run() == [("p1", 0, 200, 6), ("p2", 0, 60, 2)]
    assert run() == [("p1", 0, 200, 6), ("p2", 0, 60, 2)]
