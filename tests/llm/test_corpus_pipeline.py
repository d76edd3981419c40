"""The corpus pipeline on made-up documents: what each stage drops, and odd tables."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n_words: int = 120) -> str:
    """Made-up text without repeats."""
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words))


def rows():
    clean = [(i, prose(i), "en", f"site{i % 3}", 1) for i in range(30)]
    words = prose(3).split()
    words[60] = "changed"
    return [
        *clean,
        (100, prose(1).upper(), "en", "site1", 1),  # exact copies; the newest stays
        (101, prose(1), None, None, None),
        (102, " ".join(words), "en", "site0", 1),  # near copy of 3
        (103, "too short", "en", "site0", 1),
        (104, None, None, None, None),
        (105, "", "en", "site2", 1),
        (106, "same words over and over " * 50, "en", "site2", 1),
    ]


def staged(spark, docs, until):
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        if name == until:
            return docs


def test_stages_drop_copies_and_junk_only(spark):
    docs = spark.createDataFrame(rows(), COLUMNS)
    ids = lambda stage: sorted(r.doc_id for r in staged(spark, docs, stage).collect())
    assert ids("quality rules") == [*range(30), 100, 101, 102]
    unique = [i for i in range(30) if i != 1] + [101, 102]
    assert ids("exact dedup") == unique
    assert ids("near dedup") == [i for i in unique if i != 102]


def test_whole_run_packs_every_kept_document(spark, scratch):
    # Extra columns carry names that the stages might use themselves.
    clashing = ["tokens", "slice", "key", "component", "kept", "host", "doc", "repeat", "bucket", "a", "position", "text_sha256"]
    docs = spark.createDataFrame(rows(), COLUMNS).selectExpr("*", *[f"'x' AS {c}" for c in clashing])
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.collect()} == {i for i in range(30) if i != 1} | {101}


def test_repeated_rows_stay_once(spark):
    docs = spark.createDataFrame([*rows()[:5], *rows()[:5], rows()[0]], COLUMNS)
    left = staged(spark, docs, "exact dedup")
    assert sorted(r.doc_id for r in left.collect()) == [0, 1, 2, 3, 4]


def test_one_id_with_two_texts_loses_only_the_copy(spark):
    docs = spark.createDataFrame([(1, prose(1), "en", "s", 1), (1, prose(2), "en", "s", 1), (2, prose(1), "en", "s", 1)], COLUMNS)
    left = staged(spark, docs, "exact dedup")
    assert sorted((r.doc_id, r.text) for r in left.collect()) == sorted([(1, prose(2)), (2, prose(1))])


@pytest.mark.parametrize("last", [name for name, _ in corpus_pipeline.STAGES])
def test_empty_table(spark, last):
    docs = spark.createDataFrame([], COLUMNS)
    left = staged(spark, docs, last)
    assert left.count() == 0
    if last != "packing":
        assert left.columns == docs.columns
