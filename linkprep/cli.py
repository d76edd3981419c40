"""Run one job from the command line and write its result as Parquet.

    python -m linkprep --list
    spark-submit --py-files linkprep.zip --conf spark.checkpoint.dir=hdfs:///tmp/linkprep \
        linkprep/__main__.py JOB DATA_DIR OUTPUT

``DATA_DIR`` holds the input tables as ``<name>.parquet``; ``OUTPUT`` must be
a new folder. Jobs that read delimited files or arriving files are called
from Python with their paths instead (see the README).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkprep.plans import click_fraud, clicks, countries, encoding, exploration, files, ip_classes, ip_matching, matching, model, observations, pair_features, people, shortlists
from linkprep.streaming import bursts
from linkprep.streaming import clicks as stream_clicks
from linkprep.streaming import id_ips as stream_id_ips

MODULES = [
    exploration, matching, observations, encoding, model, pair_features, ip_classes, ip_matching, people, shortlists, countries, clicks, click_fraud, files,
    stream_clicks, bursts, stream_id_ips,
]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the form ``job(spark, data_dir) -> DataFrame``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            rest = [p for p in sig.parameters.values() if p.name not in ("spark", "data_dir")]
            if (
                list(sig.parameters)[:2] == ["spark", "data_dir"]
                and sig.return_annotation in ("DataFrame", DataFrame)
                and all(p.default is not inspect.Parameter.empty for p in rest)
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="linkprep", description="Run a linkprep job and write its result as Parquet.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="new folder for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name:34} {doc[0] if doc else ''}")
        return
    if args.job not in available or not args.data_dir or not args.output:
        parser.error("give a job from --list, the data folder and a new output folder")
    spark = SparkSession.builder.appName(f"linkprep-{args.job}").getOrCreate()
    available[args.job](spark, args.data_dir).write.mode("errorifexists").parquet(args.output)
