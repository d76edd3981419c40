"""Quality rules judged per document and per host.

Every document is measured against rules (too few words, repeated passages,
repeated lines, too many symbols). The failures are added up per host, each
host's failure rate is shrunk towards the rate of all hosts with a beta prior
that is itself estimated from the hosts, and the host's verdict goes back to its
documents. A host with few documents thus needs much stronger evidence to be
rejected than one with many.

Defined results for unusual rows: a null text has no words and fails the length
rule; documents with a null host form one host of their own; repeated rows are
judged like any other; columns other than the named ones are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkprep.llm.selection import text_key
from linkprep.llm.text import NEWLINE, SMALL_SLICE_BYTES, Text, mixed, pieces
from linkprep.operators.joins import bounded_broadcast

# Characters that prose rarely holds.
SYMBOLS = b"#*$%&|<>"
# Words in a window; a window that a document holds twice is a repeated passage.
WINDOW = 8
# A document needs so many words, and at most so many percent of them in repeated passages.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# Rules that only count against the host: percent of lines that repeat an earlier one, symbols per 100 words.
MAX_DUPLICATE_LINE_PERCENT = 30
MAX_SYMBOLS_PER_100_WORDS = 10
# A host is rejected when its shrunk failure rate is above this.
MAX_HOST_FAILURE_RATE = 0.6

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def _counts(text: Text) -> dict[str, np.ndarray]:
    is_symbol = np.zeros(256, bool)
    is_symbol[list(SYMBOLS)] = True
    first_bytes = (text.data & 0xC0) != 0x80  # one for each code point
    row_key = mixed(np.arange(text.n_rows, dtype=np.uint64) + np.uint64(1))

    # Lines that hold a word; one that equals an earlier line of its row is a duplicate.
    line_starts, line_ends = text.runs(text.data != NEWLINE)
    has_word = np.searchsorted(text.starts, line_ends) > np.searchsorted(text.starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    line_row = np.searchsorted(text.rows, line_starts, "right") - 1
    lines = np.bincount(line_row, minlength=text.n_rows)
    _, first = np.unique(text.hashes(line_starts, line_ends) ^ row_key[line_row], return_index=True)
    distinct_lines = np.bincount(line_row[first], minlength=text.n_rows)

    # Words covered by a window that occurs again in the same row.
    first_word, keys = text.windows(text.hashes(text.starts, text.ends), WINDOW)
    keys ^= row_key[text.word_row[first_word]]
    in_order = np.sort(keys)
    again = in_order[1:][in_order[1:] == in_order[:-1]]
    repeated = first_word[np.isin(keys, again)] if len(again) else first_word[:0]
    steps = np.zeros(len(text.starts) + 1, np.int64)
    np.add.at(steps, repeated, 1)
    np.add.at(steps, repeated + WINDOW, -1)
    covered = np.cumsum(steps)[:-1] > 0
    return {
        "n_words": text.words_per_row(),
        "word_chars": text.per_row(text.in_word & first_bytes),
        "n_symbols": text.per_row(is_symbol[text.data]),
        "n_lines": lines,
        "n_dup_lines": lines - distinct_lines,
        "n_repeat_words": np.bincount(text.word_row[covered], minlength=text.n_rows),
    }


def measure(docs: DataFrame, host: str = "source") -> DataFrame:
    """Word, symbol, line and repetition counts of every document, with its ``doc_id``, ``text_key`` and ``host``."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most=SMALL_SLICE_BYTES):
            counts = _counts(Text(batch["text"]))
            arrays = [*(batch[c] for c in own), *(pa.array(counts[c], pa.int64()) for c in _COUNTS)]
            yield pa.RecordBatch.from_arrays(arrays, [*own, *_COUNTS])

    own = ["doc_id", "text_key", "host"]
    schema = "doc_id long, text_key long, host string, " + ", ".join(f"{c} long" for c in _COUNTS)
    narrow = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col(host).cast("string").alias("host"), "text")
    return narrow.mapInArrow(measured, schema)


def host_rates(measured: DataFrame) -> DataFrame:
    """Documents, failures and shrunk failure rate of every host.

    With failure shares ``f/n`` that spread around the overall rate ``m`` with
    variance ``v`` beyond what chance explains, the prior is the beta
    distribution of mean ``m`` and variance ``v``: it counts like ``m(1-m)/v - 1``
    further documents that fail at the overall rate.
    """
    hosts = measured.groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures"))
    share = F.col("failures") / F.col("n")
    docs, failures, squares, n_hosts = hosts.agg(
        F.sum("n"), F.sum("failures"), F.sum(F.col("n") * share * share), F.count("*")
    ).first()
    docs = docs or 1
    mean = (failures or 0) / docs
    chance = mean * (1 - mean)
    beyond_chance = max((squares or 0) / docs - mean * mean - chance * n_hosts / docs, 1e-6)
    weight = max(chance / beyond_chance - 1, 2.0)
    return hosts.withColumn("rate", (F.col("failures") + mean * weight) / (F.col("n") + weight))


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """One row per document: its counts, ``base_failed``, its host's failure rate and ``kept``.

    A document is kept when it passes the length and repetition rules itself and
    its host's shrunk failure rate is at most ``max_host_rate``. An empty table
    gives an empty result.
    """
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    failed = (
        base_failed
        | (100 * F.col("n_dup_lines") > MAX_DUPLICATE_LINE_PERCENT * F.col("n_lines"))
        | (100 * F.col("n_symbols") > MAX_SYMBOLS_PER_100_WORDS * F.col("n_words"))
    )
    measured = measure(docs, host).withColumns({"base_failed": base_failed, "failed": failed}).checkpoint()
    rates = bounded_broadcast(host_rates(measured).select(F.col("host").alias("rated"), F.col("rate").alias("host_rate")))
    return measured.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left").select(
        "doc_id", "host", *_COUNTS, "base_failed", "failed", "host_rate",
        (~F.col("base_failed") & (F.col("host_rate") <= max_host_rate)).alias("kept"), "text_key",
    )
