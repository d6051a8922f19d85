"""Named, queryable tables over the lake and the reports.

The lake is registered as an external partitioned JSON table with the declared
schema; ``recoverPartitions`` discovers its ``year=/month=/day=`` folders, including
folders added later (call :func:`refresh_partitions` again).  Dropping and
re-registering a table never deletes data: the tables are external.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlake.schemas import LAKE_PARTITIONS, LAKE_RECORD
from ledgerlake.sources.versions import current_path


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create ``database`` (at ``location`` when given) unless it exists."""
    where = f" LOCATION '{_quote(location)}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def register_lake(spark: SparkSession, lake_path: str, database: str, table: str = "lake", schema: T.StructType = LAKE_RECORD) -> str:
    """Register the JSON lake at ``lake_path`` as ``database.table`` and discover its partitions."""
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} ({_ddl(schema)}) USING json "
        f"PARTITIONED BY ({', '.join(LAKE_PARTITIONS)}) LOCATION '{_quote(lake_path)}'"
    )
    refresh_partitions(spark, f"{database}.{table}")
    return f"{database}.{table}"


def register_report(spark: SparkSession, report_path: str, database: str, table: str = "category_report") -> str:
    """Register the current version of the report at ``report_path`` as ``database.table``."""
    name = f"`{database}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{_quote(current_path(spark, report_path))}'")
    return f"{database}.{table}"


def refresh_partitions(spark: SparkSession, table: str) -> None:
    """Make partition folders added since registration visible to SQL."""
    spark.catalog.recoverPartitions(table)


def lake_register(
    spark: SparkSession,
    lake_path: str,
    report_path: str | None,
    database: str = "ledgerlake",
    warehouse: str | None = None,
) -> dict[str, str]:
    """Register the lake (and the category report when given); returns the table names."""
    ensure_database(spark, database, posixpath.join(warehouse, f"{database}.db") if warehouse else None)
    names = {"lake": register_lake(spark, lake_path, database)}
    if report_path:
        names["category_report"] = register_report(spark, report_path, database)
    return names


def lake_query(spark: SparkSession, sql: str, args: dict | None = None, out: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Run ad-hoc SQL over the registered tables; with ``out``, save the result there and return it."""
    result = spark.sql(sql, args=args) if args else spark.sql(sql)
    if out is None:
        return result
    result.write.mode("overwrite").format(fmt).save(out)
    return spark.read.format(fmt).load(out)
