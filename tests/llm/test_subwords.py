"""Subword ids against the sentencepiece library, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from linkprep.llm import subwords
from linkprep.llm.lattice_lm import vocabulary_path


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=vocabulary_path())


@pytest.fixture(scope="module")
def table():
    return subwords.Subwords(vocabulary_path())


def invented_texts(library) -> list[str | None]:
    rng = random.Random(3)
    texts = [None, "", " ", "   a", "x" * 50_000, " " * 100 + "b" + " " * 33 + "\n" + " " * 31, "▁ ▁▁ x", "\n\n", "<s> </s> <0x41>"]
    texts += ["日本語😀\0", "a b", "a b", "the" * 5000, "tete" * 2000 + "x", "aaab" * 99]
    texts += ["".join(rng.choices("ththeandinge  ▁\n\tABCéßñ日😀0123.,", k=rng.randint(0, 80))) for _ in range(1500)]
    for _ in range(400):  # pieces side by side, and one piece many times
        texts.append("".join(library.id_to_piece(rng.randrange(259, 32000)) for _ in range(30)))
        texts.append(library.id_to_piece(rng.randrange(259, 32000)) * rng.randint(1, 60))
    return texts


def test_ids_and_texts_equal_those_of_the_library(spark, library):
    texts = invented_texts(library)
    docs = spark.createDataFrame([(i if i % 9 else None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    encoded = subwords.encode(docs.repartition(3))
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    got = {r.n_tokens: r for r in subwords.decode(encoded).collect()}
    want = library.encode([t or "" for t in texts])
    assert [got[i].ids for i in range(len(texts))] == want
    assert [got[i].text for i in range(len(texts))] == [library.decode(ids) for ids in want]
    assert subwords.decode(subwords.encode(docs.where("false"))).count() == 0


def test_any_ids_are_decoded_as_the_library_does(table, library):
    rng = random.Random(4)
    rows = [[rng.randrange(rng.choice([262, 32000])) for _ in range(rng.randint(0, 6))] for _ in range(5000)]
    offsets = np.cumsum([0, *map(len, rows)])
    texts = table.decode(np.array([i for row in rows for i in row], np.int32), offsets)
    assert texts == [library.decode(row) for row in rows]


def test_rows_of_a_slice_keep_their_own_ids(table, library):
    texts = pa.array(["skipped", "one two", None, "  three"]).slice(1)
    assert table.encode(texts).to_pylist() == library.encode(["one two", "", "  three"])
