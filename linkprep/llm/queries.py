"""Jobs over the text tables: each applies one operator to a whole table with production settings.

Every job is a function of ``(spark, data_dir)``. Texts themselves stay in the
tables; the jobs return decisions, counts and digests by ID.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkprep.llm import chat, exact_dedup, lattice_lm, licenses, mixing, near_dedup, packing, quality, repeated_text, subwords, turn_repair, url_filter
from linkprep.llm.storage import stored
from linkprep.sources.tables import read_table

# Site rules of the crawl: host and start of the path, subdomains included.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into a training stream in which small sources weigh more than their size."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc.doc_id", "source", "weight", "repeat", "block", "place")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to padded batches of similar length."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return url_filter.judge(read_table(spark, data_dir, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with the same text and keep the newest of each group."""
    return exact_dedup.find_copies(read_table(spark, data_dir, "documents"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licence notices and identifiers in every document."""
    return licenses.scan(read_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model; one document in ten is held out of its training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return lattice_lm.score(read_table(spark, data_dir, "documents"), held_out)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep or reject every document by its own quality and that of its source."""
    return quality.judge(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share four fifths of their four-word shingles."""
    return near_dedup.find_near_copies(read_table(spark, data_dir, "documents"), words=4)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove what earlier documents already say from every document, and describe what is left."""
    cleaned = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def subword_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into subword ids, decode them again, and describe both."""
    encoded = subwords.encode(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return subwords.decode(encoded).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe each by what is read back from the formatted text."""

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, starts, ends in zip(*(batch[c].to_pylist() for c in batch.schema.names)):
                encoded = text.encode()
                said = chat.read_back(encoded)
                learned = chat.learned_text(encoded, starts, ends)
                turns_digest = hashlib.sha256("".join(f"{role}\n{content}\n" for role, content in said).encode()).hexdigest()
                learned_digest = hashlib.sha256(learned.encode()).hexdigest()
                rows.append((conv_id, len(said), turns_digest, len(learned), learned_digest, len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chat.format_chats(turns).mapInArrow(digested, schema)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair the turns and describe what was wrong and done in each of the ``conversations`` (``conv_id``).

    The edits of a conversation and the hash of its text follow its turns in order, so one task
    reads them one after the other, however long it is; it holds one turn at a time.
    """

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, edits, text, started = (), [], hashlib.sha256(), False

        def finished() -> Iterator[pa.RecordBatch]:
            if last:
                columns = [[last[0]], ["".join(edits)], [text.hexdigest()]]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for conv_id, edit, role, said in zip(*(batch[c] for c in ("conv_id", "edit", "role", "text"))):
                if (conv_id.as_py(),) != last:
                    yield from finished()
                    last, edits, text, started = (conv_id.as_py(),), [], hashlib.sha256(), False
                edits.append(edit.as_py())
                if edits[-1] != "D":
                    text.update(f"{chr(10) * started}{role}:{said}".encode())
                    started = True
        yield from finished()

    names, types = ["conv_id", "audit", "repaired_sha256"], [pa.int64(), pa.string(), pa.string()]
    repaired = stored(turn_repair.repair(turns.withColumn("conv_id", F.col("conv_id").cast("long"))), "repaired-turns")
    in_order = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    digests = in_order.mapInArrow(digested, "conv_id long, audit string, repaired_sha256 string")
    faults = [F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")]
    counts = repaired.groupBy("conv_id").agg(*faults, F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    numbers = turns.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
    gaps = numbers.agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).cast("long").alias("gaps"))

    described = conversations.select("conv_id").distinct()
    for part in (gaps, counts, digests):
        part = part.withColumnRenamed("conv_id", "_conv_id")
        described = described.join(part, F.col("conv_id").eqNullSafe(F.col("_conv_id")), "left").drop("_conv_id")
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    return described.select("conv_id", *(F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in columns))
