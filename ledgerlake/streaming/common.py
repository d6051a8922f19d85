"""Small helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def apply_trigger(writer, trigger: dict | None):
    """``trigger`` is passed to ``DataStreamWriter.trigger``; default: process what is available, then stop."""
    return writer.trigger(**(trigger or {"availableNow": True}))


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
