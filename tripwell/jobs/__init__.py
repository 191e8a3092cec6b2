"""Predefined jobs that run on an archive of raw tables (see `tripwell.sources.archive`).

Each job takes a SparkSession and the archive directory and returns a DataFrame. Jobs that write
output use a new directory under `spark.checkpoint.dir` and return the data read back from it.
"""
