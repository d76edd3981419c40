"""Repaired conversations against a shortest-path search, on conversations made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from linkprep.llm import turn_repair
from linkprep.llm.queries import repair_digests

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def expected(turns: list[tuple]) -> tuple:
    """Everything ``repair_digests`` returns, by trying edits in the order of their cost and initials."""
    seen, faults = set(), []
    for _, role, text in turns:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        repeated = (role, text) in seen
        faults.append("blank" if not end else "duplicate" if repeated else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    numbers = [n for n, _, _ in turns if n is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [role[:1] for _, role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    paths, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, state, said = heapq.heappop(paths)
        if i == len(turns) and state in ("", "a"):
            counts = (faults.count(f) for f in ("blank", "duplicate", "truncated"))
            return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest()
        if (i, state) in done:
            continue
        done.add((i, state))
        role = "assistant" if state == "u" else "user"
        heapq.heappush(paths, (cost + 5, audit + "I", i, role[0], (*said, f"{role}:")))
        if i < len(turns):
            _, own, text = turns[i]
            heapq.heappush(paths, (cost + 2, audit + "D", i + 1, state, said))
            if faults[i] not in ("blank", "duplicate"):
                left_in = 5 * (faults[i] == "truncated")
                heapq.heappush(paths, (cost + 1 + left_in, audit + "R", i + 1, role[0], (*said, f"{role}:{text}")))
                if own[:1] == role[0] or (own[:1] == "s" and not state):
                    heapq.heappush(paths, (cost + left_in, audit + "K", i + 1, own[:1], (*said, f"{own}:{text}")))


def invented_turns() -> list[tuple]:
    rng = random.Random(6)
    texts = ["Hi.", "Why?", "No!", "Cut off", "", " \n", None, "é. ", "Again."]
    rows = []
    for conv_id in [None, *range(60)]:
        for turn in range(rng.choice([1, 3, 8, 20])):
            role = rng.choice([None, "system", "tool", ""]) if rng.random() < 0.2 else ("user", "assistant")[turn % 2]
            text = rng.choice(texts) if rng.random() < 0.4 else f"Turn {rng.random()}."
            rows += [(conv_id, None if rng.random() < 0.05 else turn + rng.randint(0, 1), role, text, 1)] * rng.choice([1, 1, 1, 2])
    # One conversation holds a third of all turns, and one of its turns is repeated very often.
    for turn in range(len(rows) // 3):
        rows.append((99, turn, ("user", "assistant")[turn % 2], f"Turn {turn}" + "." * (turn % 7 > 0), 1))
    return rows + [(99, 5, "user", "Same.", 1)] * 60 + [(100, 1, "user", "x" * 300_000 + ".", 1)]


@pytest.mark.parametrize("chunk_bits", [turn_repair.CHUNK_BITS, 2])
def test_edits_are_the_cheapest(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    rows = invented_turns()
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        by_conversation[conv_id].append((turn, role or "", text or ""))
    want = {k: expected(sorted(v, key=lambda r: (r[0] is not None, r))) for k, v in by_conversation.items()}
    want[101] = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    turns = spark.createDataFrame(rows, SCHEMA).repartition(5)
    conversations = turns.select("conv_id").union(spark.createDataFrame([(101,)], "conv_id long"))
    got = repair_digests(turns, conversations).collect()
    assert len(got) == len(want)
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_repaired_rows(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi."), (1, 1, "user", "Hello."), (1, 2, "user", " ")], "conv_id long, turn int, role string, text string")
    repaired = turn_repair.repair(turns).where("edit != 'D'").orderBy("place", "step")
    assert [tuple(r) for r in repaired.select("role", "text", "edit").collect()] == [("user", "Hi.", "K"), ("assistant", "Hello.", "R")]
    assert turn_repair.repair(turns.where(F.lit(False))).count() == 0
