"""Pieces shared by the streaming jobs: sources, per-batch sinks and run control.

Streaming jobs keep their checkpoint and output folders in the stage store,
keyed by the source path (not by the source's current files, which keep
changing), so a restart finds its checkpoint and continues from it.

``foreachBatch`` sinks write each micro-batch into its own folder and skip a
batch that is already written, so a batch replayed after a failure is not
written twice (exactly-once together with the checkpoint).
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkprep.sources.store import Stages, finished_attempts, is_folder, list_children, path_exists

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Version of the streams' state and output. It is apart from that of other tables, so that a
# new release goes on from the checkpoint; raise it only when old state can't be continued.
STREAMS_VERSION = 1
PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# After so many batches, those that later batches read again are merged into one table.
MERGE_EVERY = 20


def file_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    pattern: str = "*.parquet",
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Files arriving in ``source_dir`` (matching ``pattern``), read with a declared schema.

    A ``pattern`` without wildcards names a table: either one file, or a folder
    whose part files are streamed. A missing table is an error.
    """
    if "*" not in pattern:
        if is_folder(spark, f"{source_dir}/{pattern}"):
            source_dir, pattern = f"{source_dir}/{pattern}", "*.parquet"
        elif not path_exists(spark, f"{source_dir}/{pattern}"):
            raise FileNotFoundError(f"{source_dir} has no {pattern}")
    reader = spark.readStream.format(fmt).schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source_dir)


def stream_stages(spark: SparkSession, job: str, source_dir: str, pattern: str, **params) -> Stages:
    return Stages(spark, job, (), {"source": source_dir, "pattern": pattern, **params}, STREAMS_VERSION)


@contextlib.contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Start queries with the RocksDB state store, which keeps large state on local disk
    instead of the JVM heap. The query keeps it for its lifetime (it is recorded in the
    checkpoint); the session setting is restored once the query has started."""
    before = spark.conf.get(PROVIDER, None)
    spark.conf.set(PROVIDER, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(PROVIDER)
        else:
            spark.conf.set(PROVIDER, before)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything that had arrived, and surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def write_batch_once(stages: Stages, name: str, batch_id: int, build: Callable[[], DataFrame]) -> None:
    """Write one micro-batch's rows as stage ``<name>/batch-<id>`` unless it is already there."""
    stage = f"{name}/batch-{batch_id:012d}"
    if stages.completed(stage) is None:
        stages.write(build(), stage)


def merge_batches(
    stages: Stages, name: str, batch_id: int, schema, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
) -> None:
    """After every ``MERGE_EVERY``-th batch, store ``merge`` of all rows of ``name`` so far as one table.

    Call it once the batch itself is written. The batches stay, so a merge that
    was stopped half way loses nothing.
    """
    stage = f"{name}/merged-{batch_id:012d}"
    if (batch_id + 1) % MERGE_EVERY == 0 and stages.completed(stage) is None:
        stages.write(merge(read_merged(stages, name, schema, batch_id)), stage)


def read_merged(stages: Stages, name: str, schema, upto: int) -> DataFrame:
    """The rows of all batches with id <= ``upto``: the newest merged table and the batches after it.

    However long the stream has run, this looks at about ``MERGE_EVERY`` folders.
    """
    merged, paths = (upto + 1) // MERGE_EVERY * MERGE_EVERY - 1, []
    while merged >= 0 and not paths:
        path = stages.completed(f"{name}/merged-{merged:012d}")
        if path:
            paths.append(path)
        else:
            merged -= MERGE_EVERY
    later = (stages.completed(f"{name}/batch-{batch:012d}") for batch in range(merged + 1, upto + 1))
    paths += [path for path in later if path]
    if not paths:
        return stages.spark.createDataFrame([], schema)
    return stages.spark.read.schema(schema).parquet(*paths)


def last_batch(stages: Stages, name: str) -> int:
    """The highest id of the written batches of ``name``, or -1."""
    batches = (child for child in list_children(stages.spark, stages.folder(name)) if child.startswith("batch-"))
    return max((int(batch.removeprefix("batch-")) for batch in batches), default=-1)


def read_batches(stages: Stages, name: str, schema) -> DataFrame:
    """All written batches of ``name`` as one DataFrame.

    One glob over the finished attempts finds them, however many batches the
    stream has written.
    """
    paths = {}
    for attempt in finished_attempts(stages.spark, f"{stages.folder(name)}/batch-*"):
        paths.setdefault(attempt.rstrip("/").split("/")[-2], attempt)
    if not paths:
        return stages.spark.createDataFrame([], schema)
    return stages.spark.read.schema(schema).parquet(*[paths[b] for b in sorted(paths)])
