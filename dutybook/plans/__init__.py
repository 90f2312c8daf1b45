"""Batch jobs. Each takes a SparkSession and the raw data directory and returns a DataFrame.

Jobs that write tables also take ``out_dir``. Reruns with the same directory are idempotent: they
resume an interrupted run without rewriting completed outputs. If ``out_dir`` is omitted, a new
directory under ``spark.checkpoint.dir`` is used.
"""
