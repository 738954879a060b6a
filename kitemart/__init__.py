"""kitemart: marketing-warehouse, web-table ingest and shape-area jobs on Spark.

The package is organised by role:

* ``kitemart.sources``   -- declared schemas, table readers and writers, HTTP and HTML readers
* ``kitemart.functions`` -- column expressions whose semantics differ from a plain built-in
* ``kitemart.operators`` -- reusable DataFrame operators (surrogate keys, key checks, skew-safe joins)
* ``kitemart.plans``     -- the batch jobs, each a function of DataFrames returning a DataFrame
* ``kitemart.streaming`` -- Structured Streaming versions of the incremental jobs

Every job also has a ``*_job(spark, root)`` entry point that reads the source tables
stored as ``<root>/<table>.parquet`` and returns the result DataFrame.
"""

__version__ = "0.1.0"
