"""Input tables stored as one Parquet dataset per name under a source folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    """Location of table ``name`` under ``source_dir``."""
    return posixpath.join(source_dir.rstrip("/"), f"{name}.parquet")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read table ``name``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(source_dir, name))


def stream_table(spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream, whether it is one file or a folder of part files.

    The last letter stands in brackets to make the location a pattern: a stream reads
    folders or patterns, and a pattern may match a single file.
    """
    schema = read_table(spark, source_dir, name).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(source_dir, name)[:-1] + "[t]")
