"""Jobs that write to the lake, and reports over what they wrote."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import keyed
from ledgerlake.operators.changes import changes_since, export_batch_log as batch_log
from ledgerlake.plans.keyed import CURRENT_DOCUMENTS_SQL
from ledgerlake.plans.reports import SPEND_AMOUNT_SQL_EXPR, run_category_report
from ledgerlake.schemas import LAKE_RECORD
from ledgerlake.session import work_dir
from ledgerlake.sources import lake
from ledgerlake.sources.tables import read_table
from ledgerlake.streaming.change_export import change_export_backfill

#: Where an export without a backfill begins.
EXPORT_START = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
WRITE_CLOCK = dt.datetime(2025, 7, 1, 8, 30, tzinfo=dt.timezone.utc)


def lake_write(spark: SparkSession, source_dir: str, now: dt.datetime = WRITE_CLOCK) -> DataFrame:
    """Append the lake's records to a new lake under the day of ``now``; return the lake read back."""
    path = posixpath.join(work_dir(spark, "lake/appended", source_dir, fresh=True), "lake")
    lake.lake_write(read_table(spark, source_dir, "lake_records"), path, now)
    return lake.lake_scan(spark, path, schema=LAKE_RECORD)


def exported_lake_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export all inserts of the change stream, then report on the exported files alone."""
    path = posixpath.join(work_dir(spark, "lake/exported_report", source_dir, fresh=True), "lake")
    change_export_backfill(read_table(spark, source_dir, "change_records"), path)
    return run_category_report(spark, path, work_dir(spark, "reports/exported_lake", source_dir))


def export_batch_log(spark: SparkSession, source_dir: str, start: dt.datetime = EXPORT_START) -> DataFrame:
    """Export the inserts that arrived since ``start``; return how many records each batch saved."""
    since = changes_since(read_table(spark, source_dir, "change_records"), start).checkpoint()
    change_export_backfill(since, posixpath.join(work_dir(spark, "lake/exported_since", source_dir, fresh=True), "lake"))
    return batch_log(since)


def lake_resync(spark: SparkSession, source_dir: str, today: dt.date = WRITE_CLOCK.date()) -> DataFrame:
    """Write a new lake that holds the current record of every document once; return it read back."""
    path = posixpath.join(work_dir(spark, "lake/resync", source_dir, fresh=True), "lake")
    current = keyed.current_documents(read_table(spark, source_dir, "document_writes"))
    lake.lake_resync(current, read_table(spark, source_dir, "lake_records"), path, today)
    return lake.lake_scan(spark, path, schema=LAKE_RECORD, parse_times=True)


# DuckDB statements of the same results, over the input tables registered as views.
LAKE_WRITE_SQL = """
SELECT document_id, bucket, entities, category, processed_at, 2025 AS year, 7 AS month, 1 AS day FROM lake_records
"""

_EXPORTED = "COALESCE(new_image['{0}'].S, new_image['{0}'].N, new_image['{0}'].M) AS {0}"
EXPORTED_LAKE_REPORT_SQL = f"""
SELECT category, COUNT(document_id) AS transaction_count, AVG({SPEND_AMOUNT_SQL_EXPR.replace("entities['total'].L[1].S", "total")}) AS average_spend
FROM (
  SELECT {_EXPORTED.format("document_id")}, {_EXPORTED.format("category")}, json_extract_string(new_image['entities'].M, '$.total.L[0].S') AS total
  FROM (SELECT DISTINCT ON (seq) * FROM change_records) WHERE event_name = 'INSERT')
GROUP BY category
"""

EXPORT_BATCH_LOG_SQL = """
SELECT batch, MIN(seq) AS first_seq, MAX(seq) AS last_seq, COUNT(*) FILTER (WHERE event_name = 'INSERT') AS records
FROM (
  SELECT seq, event_name, (row_number() OVER (ORDER BY seq) - 1) // 100 + 1 AS batch
  FROM (SELECT DISTINCT ON (seq) * FROM change_records WHERE arrived_at >= TIMESTAMPTZ '2025-04-01 00:00:00+00'))
GROUP BY batch HAVING records > 0
"""

LAKE_RESYNC_SQL = f"""
WITH first AS (SELECT document_id, MIN(make_date(year, month, day)) AS saved FROM lake_records GROUP BY document_id)
SELECT document_id, bucket, entities, category, processed_at, CAST(year(saved) AS INTEGER) AS year, CAST(month(saved) AS INTEGER) AS month, CAST(day(saved) AS INTEGER) AS day
FROM (SELECT c.*, COALESCE(saved, DATE '2025-07-01') AS saved FROM ({CURRENT_DOCUMENTS_SQL}) c LEFT JOIN first USING (document_id))
"""
