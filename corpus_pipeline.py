"""From raw documents to packed training batches.

Each stage takes all that the stage before it kept and returns documents again;
the last one returns the packed sequences. Every stage's result is stored, so a
stopped run loses at most one stage's work and no stage repeats another's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkprep.llm import exact_dedup, mixing, near_dedup, packing, quality
from linkprep.llm.selection import without
from linkprep.llm.storage import stored
from linkprep.sources.tables import read_table

# Small sources appear up to this many times as often as the largest.
MAX_REPEATS = 1.5


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules themselves or through their source."""
    return without(docs, quality.judge(docs).where("not kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the newest of all documents with the same text."""
    return exact_dedup.deduplicated(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return near_dedup.deduplicated(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources until the sources have their target weights."""
    return mixing.mix(docs, max_repeats=MAX_REPEATS).select("doc.*")


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign all documents to padded batches."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", reject_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
