"""Reruns after a stop: unfinished attempts are ignored, finished stages and versions are reused."""

from __future__ import annotations

import os

from linkprep.plans import matching
from linkprep.plans import model as jobs


def test_refresh_twice_leaves_one_newest_version(spark, odd_dir):
    first = matching.refresh_negatives(spark, odd_dir)
    st = matching.matching_stages(spark, odd_dir)
    versions = st.versions(matching.LABELLED)
    again = matching.refresh_negatives(spark, odd_dir)
    assert st.versions(matching.LABELLED) == versions
    assert [tag for _, tag in versions] == ["seed42", "refresh-seed43"]
    current = matching.current_training_pairs(spark, odd_dir)
    rows = sorted(map(tuple, first.collect()), key=repr)
    assert rows == sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, current.collect()), key=repr)
    # The stored version 1 is untouched by the refresh.
    assert sorted(map(tuple, matching.training_pairs(spark, odd_dir).collect()), key=repr) != rows


def test_flow_rebuilds_a_stage_left_unfinished(spark, small_dir):
    st = matching.matching_stages(spark, small_dir)
    # A stopped run left an attempt without _SUCCESS for the scored candidates.
    unfinished = st.new_attempt("scored/candidates").replace("file:", "")
    os.makedirs(unfinished)
    with open(os.path.join(unfinished, "part-00000.csv"), "w") as f:
        f.write("partial\n")
    scored = jobs.match_end_to_end(spark, small_dir)
    done = st.completed("scored/candidates")
    assert done is not None and done.replace("file:", "") != unfinished
    assert scored.count() == matching.candidate_pairs_sampled(spark, small_dir).count()
