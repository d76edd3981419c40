"""linkprep: cross-device identity matching and ad-click preparation on Spark.

The library is a set of functions over Spark DataFrames:

* ``linkprep.sources``   – table schemas, readers and writers, and the stage store
  that keeps each job's intermediate tables in the cluster's shared folder.
* ``linkprep.functions`` – column expressions (owner tests, sampling hash, ID
  prefix stripping, logistic function, UTC day).
* ``linkprep.operators`` – the data work: entity filters, profiles, pair
  generation, dictionaries and encoders, logistic-regression training.
* ``linkprep.plans``     – the jobs a data team runs, each taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``linkprep.streaming`` – Structured Streaming jobs for the click log and the
  IP observation feed.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
