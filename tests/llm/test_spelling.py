"""Spelling variants against comparing all pairs of words, on texts made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from linkprep.llm import spelling


def edits(a: str, b: str) -> bool:
    """Whether exactly one edit turns ``a`` into ``b``."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(texts: list[str | None], min_length: int) -> set[tuple]:
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= 5}
    near = {w: [v for v in counts if edits(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    return rows


def invented_texts() -> list[str | None]:
    rng = random.Random(8)
    words = ["".join(rng.choices("abé", k=rng.randint(3, 9))) for _ in range(250)] + ["ab" * 60, "ab" * 59 + "b", "ab" * 59 + "abb", "aaaaaaa", "aaaaaaaa"]
    words += ["seperate", "separate", "separates", "Übergröße", "übergröße", "übergrösse"]
    texts = [" ".join(rng.choices(words, weights=[5 ** rng.randint(0, 4) for _ in words], k=3000)) for _ in range(8)]
    return [None, "", "!" * 50, "É1É" * 20, *texts, texts[0], " ".join(words * 5)]


@pytest.mark.parametrize("group_words", [spelling.GROUP_WORDS, 3])
def test_forms_equal_those_of_all_pairs(spark, monkeypatch, group_words):
    monkeypatch.setattr(spelling, "GROUP_WORDS", group_words)
    texts = invented_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    for min_length in (4, 6):
        got = [tuple(r) for r in spelling.variants(spelling.words_of(docs), min_length).collect()]
        assert len(got) == len(set(got)) > 100
        assert set(got) == expected(texts, min_length)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.variants(spelling.words_of(docs)).count() == 0
