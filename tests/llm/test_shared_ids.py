"""Texts that share a ``doc_id``, rows without one, repeated rows and texts made to collide, all made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from linkprep.llm import lattice_lm, near_dedup, quality, repeated_text
from linkprep.llm.text import Text

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(seed: int, n_words: int = 120) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(n_words))


def changed(text: str, word: int) -> str:
    words = text.split()
    words[word] = "changed"
    return " ".join(words)


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], COLUMNS).repartition(3)


def thue_morse(length: int) -> tuple[str, str]:
    """Two strings that every polynomial hash modulo 2**64 takes for equal."""
    ones = [i.bit_count() % 2 for i in range(length)]
    return "".join("ab"[x] for x in ones), "".join("ba"[x] for x in ones)


SHARED = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (2, "x"), (None, prose(1) + " more"), (None, prose(3)), (3, prose(4)), (3, prose(4)), (4, prose(2) + " " + prose(5))]


def test_passages_are_removed_from_their_own_text(spark):
    got = repeated_text.remove_repeats(frame(spark, SHARED)).select("doc_id", "n_bytes", F.col("kept").cast("string"), "n_spans")
    want = []
    for doc_id, text in SHARED:
        order = lambda i: float("inf") if i is None else i
        earlier = {t[i : i + 50] for d, t in SHARED if order(d) < order(doc_id) for i in range(len(t) - 49)}
        gone = [False] * len(text)
        for i in range(len(text) - 49):
            if text[i : i + 50] in earlier:
                gone[i : i + 50] = [True] * 50
        spans = sum(g and not before for before, g in zip([False, *gone], gone))
        want.append((doc_id, len(text), "".join(c for c, g in zip(text, gone) if not g), spans))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)


def test_every_row_has_its_likelihood(spark):
    rows = [(None, "a b"), (None, "c"), (1, "a b"), (1, "a b"), (1, "a b"), (1, "a c c"), (2, None)]
    scored = lattice_lm.score(frame(spark, rows), F.col("doc_id") % 5 == 4, frequent_words=2).collect()
    tokens = Counter((i, len((t or "").split()) + 1) for i, t in rows)
    assert Counter((r.doc_id, r.n_tokens) for r in scored) == tokens
    assert all(r.n_known == r.n_tokens and r.train_tokens == sum(n * k for (_, n), k in tokens.items()) for r in scored)
    assert len({(r.n_tokens, round(r.score, 9)) for r in scored if r.n_tokens == 3}) == 1


def test_near_copies_are_found_by_text(spark):
    rows = [(5, prose(1)), (5, prose(2)), (7, changed(prose(2), 60)), (None, changed(prose(1), 3)), (None, prose(6)), (8, prose(7)), (8, changed(prose(7), 9))]
    got = near_dedup.find_near_copies(frame(spark, rows)).select("doc_id", "component_id", "kept").collect()
    assert Counter(map(tuple, got)) in [
        Counter([(5, 5, True), (5, 5, True), (7, 5, False), (None, 5, False), (None, None, True), (8, 8, True), (8, 8, False)])
    ]
    left = near_dedup.deduplicated(frame(spark, rows)).collect()
    assert sorted((r.doc_id or 0) for r in left) == [0, 5, 5, 8]


def test_stages_judge_texts_and_not_ids(spark):
    docs = frame(spark, [(1, prose(1)), (1, "too short"), (2, prose(2)), (None, prose(3)), (None, "")])
    left = corpus_pipeline.reject_poor_documents(spark, docs, "")
    assert {(r.doc_id, r.text) for r in left.collect()} == {(1, prose(1)), (2, prose(2)), (None, prose(3))}


@pytest.mark.parametrize("length", [64, 128, 2048, 1 << 14])
def test_crafted_texts_stay_apart(spark, length):
    one, other = thue_morse(length)
    text = Text(pa.array([one, other]))
    first, second = text.hashes(text.starts, text.ends)
    assert first != second
    counts = quality.measure(frame(spark, [(1, f"{one}\n{other}\n{one}")])).first()
    assert counts.n_dup_lines == 1
    assert near_dedup.find_near_copies(frame(spark, [(1, one), (2, other)])).where("kept").count() == 2
