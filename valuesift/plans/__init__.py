"""Batch jobs. Each takes a SparkSession and the input table directory and returns a DataFrame.

A job with an ``output`` argument writes a store to that path and returns the data read back. If it
is omitted, the job writes to a new, application-scoped directory under ``spark.checkpoint.dir``.
"""
