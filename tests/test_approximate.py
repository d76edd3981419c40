"""Approximate reports stay within their stated errors; the schema report lists every column."""

from __future__ import annotations

import pytest

from linkprep.plans import exploration
from linkprep.sources.tables import SCHEMAS
from table_checks import duck


@pytest.fixture(params=["mid", "odd"])
def data_dir(request, mid_dir, odd_dir):
    return mid_dir if request.param == "mid" else odd_dir


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    con = duck(data_dir)
    rows = exploration.approx_distinct_counts(spark, data_dir).collect()
    assert {(r.table_name, r.column_name) for r in rows} == {
        (t, c) for t, columns in exploration.APPROX_DISTINCT_COLUMNS.items() for c in columns
    }
    for r in rows:
        exact = con.execute(f"SELECT count(DISTINCT {r.column_name}) FROM {r.table_name}").fetchone()[0]
        assert abs(r.approx_distinct - exact) <= 0.05 * exact, r


def test_quantiles_are_within_one_percent_of_their_rank(spark, data_dir):
    con = duck(data_dir)
    rows = exploration.approx_ip_freq_quantiles(spark, data_dir).collect()
    assert [r.q for r in rows] == exploration.QUANTILES
    for r in rows:
        n, below, above, same = con.execute(
            "SELECT count(ip_freq_count), count(*) FILTER (ip_freq_count <= $v), count(*) FILTER (ip_freq_count >= $v), "
            "count(*) FILTER (ip_freq_count = $v) FROM id_ips",
            {"v": r.value},
        ).fetchone()
        assert same > 0 and below >= (r.q - 0.01) * n and above >= (1 - r.q - 0.01) * n, r


def test_heavy_ips_are_all_reported(spark, data_dir):
    exact = dict(duck(data_dir).execute("SELECT ip, count(*) FROM id_ips WHERE ip IS NOT NULL GROUP BY ip").fetchall())
    total = sum(exact.values())
    got = {r.ip: r.approx_rows for r in exploration.approx_top_ips(spark, data_dir).collect()}
    assert {ip for ip, n in exact.items() if n >= 0.01 * total} <= set(got)
    for ip, n in got.items():
        assert exact[ip] >= 0.005 * total and abs(n - exact[ip]) <= 0.02 * exact[ip]


def test_schema_report_names_every_column(spark, small_dir):
    rows = exploration.describe_schema(spark, small_dir).collect()
    types = {"string": "string", "integer": "int", "long": "bigint", "timestamp": "timestamp"}
    want = {(t, i, f.name, types[f.dataType.typeName()]) for t, s in SCHEMAS.items() for i, f in enumerate(s.fields)}
    got = {tuple(r) for r in rows}
    assert {r[0] for r in got} <= set(SCHEMAS) and got == {w for w in want if w[0] in {r[0] for r in got}}
