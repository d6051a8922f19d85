"""Audits of the lake against the keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import audits
from ledgerlake.sources.lake import lake_scan
from ledgerlake.sources.tables import read_table, table_path


def lake_staleness_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current documents missing from the lake or stale there."""
    lines = lake_scan(spark, table_path(source_dir, "lake_records"), fmt="parquet")
    return audits.lake_staleness_audit(read_table(spark, source_dir, "document_writes"), lines)


def lake_redelivery_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents repeated in the lake."""
    return audits.lake_redelivery_audit(lake_scan(spark, table_path(source_dir, "lake_records"), fmt="parquet"))


# DuckDB statements of the same results, over the input tables registered as views.
LAKE_STALENESS_AUDIT_SQL = """
WITH cur AS (
  SELECT document_id, category AS current_category, seq AS current_seq FROM document_writes
  WHERE document_id <> '' QUALIFY ROW_NUMBER() OVER (PARTITION BY document_id ORDER BY seq DESC) = 1
), flags AS (
  SELECT c.document_id, bool_or(l.category IS DISTINCT FROM c.current_category) AS differs
  FROM lake_records l JOIN cur c USING (document_id) GROUP BY c.document_id
)
SELECT c.document_id, CASE WHEN f.differs IS NULL THEN 'missing' ELSE 'stale' END AS status,
       c.current_category, c.current_seq
FROM cur c LEFT JOIN flags f USING (document_id)
WHERE f.differs IS NULL OR f.differs
"""

LAKE_REDELIVERY_AUDIT_SQL = """
SELECT document_id, COUNT(*) AS lines, COUNT(DISTINCT (year, month, day)) AS partitions,
       COUNT(DISTINCT (bucket, category, processed_at, entities)) = 1 AS identical
FROM lake_records GROUP BY document_id HAVING COUNT(*) >= 2
"""
