"""Where jobs keep their tables, and how a rerun resumes from them.

Every job writes its intermediate and final tables below the cluster's shared
folder, the one named by ``spark.checkpoint.dir``. A stage is written into a
fresh ``attempt-*`` folder; Spark's committer drops ``_SUCCESS`` into it only
when the whole write has committed. A stage counts as done when one of its
attempts holds ``_SUCCESS``, so a job that is stopped half way leaves an
unfinished attempt that is ignored, and the rerun writes a new attempt next to
it. Nothing is ever overwritten or deleted, so a reader never sees half a table.

Stage folders are keyed by the job name, a fingerprint of the input files
(path, size and modification time), the job's parameters and a declared version:
the same job over the same inputs resumes, while changed inputs get new folders.
Raise ``TABLES_VERSION`` with every change that alters what a job stores. The optional
session setting ``spark.linkprep.storage.namespace`` adds a folder level, to keep
separate environments (or test sessions) apart under one checkpoint folder.
"""

from __future__ import annotations

import hashlib
import json
import tempfile
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

_SUCCESS = "_SUCCESS"
# Version of what the jobs store; tables of another version are not reused.
TABLES_VERSION = 4
# A task that writes a partitioned table keeps this many folders open. Only rows of further folders are
# sorted; with none open, every task would hold and sort all of its rows.
OPEN_FOLDERS = 4
_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


def storage_root(spark: SparkSession) -> str:
    """The shared folder for this library's tables.

    It is ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder)
    followed by ``/linkprep``. Only a local-mode session without either setting
    gets a fresh temporary folder; on a cluster that would not be shared, so
    the call fails instead.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="linkprep-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    namespace = spark.conf.get("spark.linkprep.storage.namespace", None)
    return root.rstrip("/") + "/linkprep" + (f"/{namespace}" if namespace else "")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def finished_attempts(spark: SparkSession, stage_glob: str) -> list[str]:
    """Finished attempt folders of the stages matching ``stage_glob``, earliest first per stage."""
    fs, jpath = _fs(spark, f"{stage_glob}/attempt-*/{_SUCCESS}")
    statuses = fs.globStatus(jpath) or []
    return sorted(str(st.getPath().getParent().toString()) for st in statuses)


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """A short hash of the paths with the size and modification time of every file below them.

    The listing is the same one Spark's file index makes when it reads the
    path, and it catches a file added at any depth of a partitioned layout.
    """
    parts = []
    for path in paths:
        fs, jpath = _fs(spark, path)
        if fs.exists(jpath):
            it = fs.listFiles(jpath, True)
            files = []
            while it.hasNext():
                st = it.next()
                files.append((str(st.getPath()), int(st.getLen()), int(st.getModificationTime())))
            parts.append([path, sorted(files)])
        else:
            parts.append([path, None])
    return hashlib.sha1(json.dumps(parts).encode()).hexdigest()[:16]


class Stages:
    """The stored tables of one run of one job.

    ``job`` names the job, ``inputs`` are the paths it reads (fingerprinted) and
    ``params`` its settings. ``table(name, build)`` returns the stored stage,
    building and writing it first when no finished attempt exists.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        inputs: Iterable[str] = (),
        params: dict | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        key = hashlib.sha1(
            json.dumps([version or TABLES_VERSION, fingerprint(spark, inputs), params or {}], sort_keys=True, default=str).encode()
        ).hexdigest()[:16]
        self.base = f"{storage_root(spark)}/{job}/{key}"

    def folder(self, name: str) -> str:
        return f"{self.base}/{name}"

    def completed(self, name: str) -> str | None:
        """Path of the earliest finished attempt of a stage, or None."""
        folder = self.folder(name)
        for child in list_children(self.spark, folder):
            if child.startswith("attempt-") and path_exists(self.spark, f"{folder}/{child}/{_SUCCESS}"):
                return f"{folder}/{child}"
        return None

    def new_attempt(self, name: str) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
        return f"{self.folder(name)}/attempt-{stamp}-{uuid.uuid4().hex[:8]}"

    def write(
        self,
        df: DataFrame,
        name: str,
        fmt: str = "parquet",
        partition_by: list[str] | None = None,
        options: dict | None = None,
    ) -> str:
        """Write ``df`` as stage ``name`` unless it is already done; return its path."""
        done = self.completed(name)
        if done:
            return done
        path = self.new_attempt(name)
        writer = df.write.format(fmt).mode("errorifexists").options(**(options or {}))
        if not partition_by:
            writer.save(path)
            return path
        before = self.spark.conf.get(_WRITERS, None)
        self.spark.conf.set(_WRITERS, str(OPEN_FOLDERS))
        try:
            writer.partitionBy(*partition_by).save(path)
        finally:
            if before is None:
                self.spark.conf.unset(_WRITERS)
            else:
                self.spark.conf.set(_WRITERS, before)
        return path

    def read(self, name: str, fmt: str = "parquet", schema=None, options: dict | None = None) -> DataFrame:
        path = self.completed(name)
        if path is None:
            raise FileNotFoundError(f"stage {name} has no finished attempt under {self.base}")
        reader = self.spark.read.format(fmt).options(**(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        fmt: str = "parquet",
        schema=None,
        options: dict | None = None,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """The stored stage ``name``; ``build()`` runs only when it is not stored yet."""
        if self.completed(name) is None:
            self.write(build(), name, fmt=fmt, partition_by=partition_by, options=options)
        return self.read(name, fmt=fmt, schema=schema, options=options)

    # Versioned tables: folders ``<name>/v<seq>-<tag>``, each a stage of its own.
    def versions(self, name: str) -> list[tuple[int, str]]:
        """Finished versions of a table as ``(seq, tag)``, oldest first."""
        out = []
        for child in list_children(self.spark, self.folder(name)):
            if child.startswith("v") and "-" in child:
                seq, tag = child[1:].split("-", 1)
                if seq.isdigit() and self.completed(f"{name}/{child}"):
                    out.append((int(seq), tag))
        return sorted(out)

    def version_name(self, name: str, seq: int, tag: str) -> str:
        return f"{name}/v{seq:08d}-{tag}"
