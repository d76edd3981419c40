"""Columns and row selections that several text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkprep.llm.text import LOWER, UPPER
from linkprep.operators.joins import bounded_broadcast


def normalised(text: str = "text") -> Column:
    """The text with A-Z lower-cased; null becomes empty."""
    return F.coalesce(F.translate(F.col(text).cast("string"), UPPER.decode(), LOWER.decode()), F.lit(""))


def word_count(text: str = "text") -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def text_key(text: str = "text") -> Column:
    """A hash that tells texts with the same ``doc_id`` apart."""
    return F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents that are not in ``rejected``, told by ``doc_id`` and ``text_key``.

    So a text stays when another one with its ``doc_id`` is rejected. A short list
    of rejected documents is broadcast, so the texts are not shuffled.
    """
    keys = rejected.select(F.col("doc_id").alias("__rejected_id"), F.col("text_key").alias("__rejected_text")).distinct()
    same = docs["doc_id"].eqNullSafe(F.col("__rejected_id")) & (text_key() == F.col("__rejected_text"))
    return docs.join(bounded_broadcast(keys), same, "left_anti")
