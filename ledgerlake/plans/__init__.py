"""Whole jobs: read input tables, run operators, write results.

Each job named after a report or dataset takes ``(spark, source_dir)``, where
``source_dir`` holds the input tables as ``<name>.parquet``; outputs go under the
session's ``spark.checkpoint.dir`` (see :mod:`ledgerlake.session`).
"""
