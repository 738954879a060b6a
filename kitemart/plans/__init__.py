"""Batch jobs. Each subpackage holds DataFrame builders and ``*_job(spark, root)`` entry points."""
