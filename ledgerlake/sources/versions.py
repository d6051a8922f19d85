"""Tables stored in versions, so that readers always find a complete one.

Every version is written to a folder of its own.  Once it is complete, one row is added to
the table's list of published versions, and only then do readers see it.  A write that
fails halfway leaves the last version as it was, and earlier versions stay readable.

A table has one writer at a time; any number of readers may be active.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class NoVersion(LookupError):
    """Nothing was published at this place yet."""


def published(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of every published version, oldest first."""
    try:
        rows = spark.read.schema("version int, folder string").parquet(posixpath.join(path, "published")).collect()
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return {}
        raise
    return {r.version: posixpath.join(path, r.folder) for r in sorted(rows)}


def publish(table: DataFrame, path: str, partition_by: list[str] | None = None) -> int:
    """Store ``table`` as the next version at ``path`` and return its number (from 1)."""
    spark = table.sparkSession
    version = max(published(spark, path), default=0) + 1
    folder = posixpath.join("data", f"version={version}", uuid.uuid4().hex)
    writer = table.write.partitionBy(*partition_by) if partition_by else table.write
    writer.parquet(posixpath.join(path, folder))
    row = spark.range(1).select(F.lit(version).alias("version"), F.lit(folder).alias("folder"))
    row.coalesce(1).write.mode("append").parquet(posixpath.join(path, "published"))
    return version


def current_path(spark: SparkSession, path: str) -> str:
    """Folder of the version published last."""
    versions = published(spark, path)
    if not versions:
        raise NoVersion(path)
    return versions[max(versions)]


def read_version(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the table at ``path``: the current one unless ``version`` names another."""
    return spark.read.parquet(current_path(spark, path) if version is None else published(spark, path)[version])


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    """All published versions together, each row with its ``version``."""
    folders = published(spark, path)
    if not folders:
        raise NoVersion(path)
    parts = [spark.read.parquet(folder).select(F.lit(number).alias("version"), "*") for number, folder in folders.items()]
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part, allowMissingColumns=True)
    return whole
