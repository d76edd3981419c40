"""The command line runs a job and writes its result as Parquet."""

from __future__ import annotations

import os

import pytest

from linkprep import cli


def test_jobs_are_found():
    found = cli.jobs()
    assert {"positive_pairs", "match_end_to_end", "stream_dedupe_clicks", "profile_devices"} <= set(found)
    assert "matching_stages" not in found


def test_run_writes_parquet(spark, small_dir, scratch):
    out = os.path.join(scratch, "profile")
    cli.main(["profile_devices", small_dir, out])
    back = spark.read.parquet(out)
    assert back.columns[:2] == ["n_rows", "n_known_rows"] and back.count() == 1


def test_unknown_job_is_refused(small_dir, scratch):
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", small_dir, os.path.join(scratch, "x")])
