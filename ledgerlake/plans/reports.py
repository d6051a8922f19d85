"""Category spend reports over the lake and the keyed table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import analytics
from ledgerlake.schemas import LAKE_RECORD
from ledgerlake.session import work_dir
from ledgerlake.sources.lake import lake_scan
from ledgerlake.sources.tables import read_table, table_path
from ledgerlake.sources.versions import publish, read_version, read_versions


def report_write(summary: DataFrame, path: str) -> None:
    """Store the report as the new version at ``path`` (one small, ordered file)."""
    publish(analytics.order_by_spend(summary).coalesce(1), path)


def run_category_report(spark: SparkSession, lake_path: str, report_path: str, fmt: str = "json", schema=LAKE_RECORD) -> DataFrame:
    """Read the whole lake, compute the category report, publish it as the current one, return it.

    The aggregation runs once; the result handed back is the stored report.
    """
    lines = lake_scan(spark, lake_path, schema=schema, fmt=fmt)
    report_write(analytics.category_summary(analytics.spend_amount(lines)), report_path)
    return analytics.order_by_spend(read_version(spark, report_path))


def _lake(spark: SparkSession, source_dir: str) -> DataFrame:
    return lake_scan(spark, table_path(source_dir, "lake_records"), fmt="parquet")


def category_spend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts and average spend per category over the whole lake; replaces the stored report."""
    return run_category_report(
        spark,
        table_path(source_dir, "lake_records"),
        work_dir(spark, "reports/category_summary", source_dir),
        fmt="parquet",
    )


def result_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 categories with the highest average spend, highest first."""
    lines = analytics.spend_amount(_lake(spark, source_dir))
    order = [F.col("average_spend").desc(), F.col("category").asc_nulls_first()]
    return analytics.result_preview(analytics.category_summary(lines), 20, order)


def publish_monthly_reports(lines: DataFrame, path: str) -> None:
    """Publish one version of the category report per partition month, each over all lines up to then.

    The lake is aggregated once, to one row per month and category; every version adds up
    those rows.
    """
    spark = lines.sparkSession
    months = analytics.spend_amount(lines).groupBy("year", "month", "category").agg(
        F.count("document_id").alias("transactions"), F.count("*").alias("lines"),
        F.sum(F.col("total_amount_float").cast("double")).alias("spend"),
    ).checkpoint()
    for year, month in sorted(tuple(r) for r in months.select("year", "month").distinct().collect()):
        until = months.where((F.col("year") < year) | ((F.col("year") == year) & (F.col("month") <= month)))
        report = until.groupBy("category").agg(
            F.sum("transactions").alias("transaction_count"), (F.sum("spend") / F.sum("lines")).alias("average_spend"))
        report_write(report.select(F.lit(year).alias("year"), F.lit(month).alias("month"), "*"), path)


def report_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The category report as published after each month, all versions together."""
    path = work_dir(spark, "reports/monthly_versions", source_dir, fresh=True)
    publish_monthly_reports(_lake(spark, source_dir), path)
    return read_versions(spark, path)


def spend_amount(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lake line's spend as read by the report."""
    return analytics.spend_amount(_lake(spark, source_dir)).select("document_id", "total_amount_float")


def spend_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories ranked by average spend."""
    lines = analytics.spend_amount(_lake(spark, source_dir))
    return analytics.spend_ranking(analytics.category_summary(lines))


def category_spend_report_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category report counting redelivered copies of a lake line once."""
    lines = analytics.distinct_lines(_lake(spark, source_dir))
    return analytics.order_by_spend(analytics.category_summary(lines))


def daily_category_summary(
    spark: SparkSession,
    source_dir: str,
    first_day: dt.date = dt.date(2025, 2, 1),
    last_day: dt.date = dt.date(2025, 2, 28),
) -> DataFrame:
    """Category report per partition day for one date range (February 2025 by default)."""
    return analytics.daily_category_summary(_lake(spark, source_dir), first_day, last_day)


def categorizer_error_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifier failures and uncategorised lines per lake partition day."""
    return analytics.categorizer_error_rate(_lake(spark, source_dir))


def vendor_spend_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend per category and vendor, with each vendor's rank in its category."""
    return analytics.vendor_spend_report(_lake(spark, source_dir))


def monthly_category_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Receipts and average spend per category and month of processing."""
    return analytics.monthly_category_trend(_lake(spark, source_dir))


def export_day_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change records per UTC arrival day by kind."""
    return analytics.export_day_counts(read_table(spark, source_dir, "change_records"))


def failed_extraction_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Saves under the shared fallback key of failed extractions, per day."""
    return analytics.failed_extraction_daily(read_table(spark, source_dir, "document_writes"))


# DuckDB statements of the same results, over the input tables registered as views.
# The amount is the first total item, stripped, read as a 32-bit float when it is a
# plain decimal number, else 0.
SPEND_AMOUNT_SQL_EXPR = (
    "COALESCE(CASE WHEN regexp_matches(regexp_replace(entities['total'].L[1].S, '^\\s+|\\s+$', '', 'g'), "
    "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN CAST(CAST(regexp_replace(entities['total'].L[1].S, '^\\s+|\\s+$', '', 'g') AS FLOAT) AS DOUBLE) END, 0.0)"
)

CATEGORY_SPEND_REPORT_SQL = f"""
SELECT category, COUNT(document_id) AS transaction_count, AVG({SPEND_AMOUNT_SQL_EXPR}) AS average_spend
FROM lake_records GROUP BY category
"""

SPEND_AMOUNT_SQL = f"""
SELECT document_id, CAST({SPEND_AMOUNT_SQL_EXPR} AS FLOAT) AS total_amount_float FROM lake_records
"""

SPEND_RANKING_SQL = f"""
SELECT category, average_spend,
       CAST(ROW_NUMBER() OVER (ORDER BY average_spend DESC, category ASC NULLS FIRST) AS INTEGER) AS rank
FROM ({CATEGORY_SPEND_REPORT_SQL})
"""

CATEGORY_SPEND_REPORT_DEDUP_SQL = f"""
SELECT category, COUNT(document_id) AS transaction_count, AVG({SPEND_AMOUNT_SQL_EXPR}) AS average_spend
FROM (SELECT DISTINCT document_id, bucket, entities, category, processed_at FROM lake_records)
GROUP BY category
"""

DAILY_CATEGORY_SUMMARY_SQL = f"""
SELECT year, month, day, category, COUNT(document_id) AS transaction_count,
       AVG({SPEND_AMOUNT_SQL_EXPR}) AS average_spend
FROM lake_records
WHERE make_date(year, month, day) BETWEEN DATE '2025-02-01' AND DATE '2025-02-28'
GROUP BY year, month, day, category
"""

CATEGORIZER_ERROR_RATE_SQL = """
SELECT year, month, day, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE category = 'Uncategorized (Model Error)') AS model_errors,
       COUNT(*) FILTER (WHERE category = 'Uncategorized') AS uncategorized,
       COUNT(*) FILTER (WHERE category IS NULL) AS missing,
       COUNT(*) FILTER (WHERE category = 'Uncategorized (Model Error)') / COUNT(*) AS error_share
FROM lake_records GROUP BY year, month, day
"""

EXPORT_DAY_COUNTS_SQL = """
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS export_date,
       COUNT(*) FILTER (WHERE event_name = 'INSERT') AS inserts,
       COUNT(*) FILTER (WHERE event_name = 'MODIFY') AS modifies,
       COUNT(*) FILTER (WHERE event_name = 'REMOVE') AS removes,
       COUNT(*) FILTER (WHERE event_name IS NULL OR event_name NOT IN ('INSERT', 'MODIFY', 'REMOVE')) AS others
FROM (SELECT DISTINCT ON (seq) seq, event_name, arrived_at FROM change_records)
GROUP BY 1
"""

FAILED_EXTRACTION_DAILY_SQL = """
SELECT CAST(processed_at AT TIME ZONE 'UTC' AS DATE) AS write_date, COUNT(*) AS writes,
       COUNT(*) FILTER (WHERE document_id = 'unknown') AS unknown_writes,
       COUNT(*) FILTER (WHERE document_id = 'unknown') / COUNT(*) AS unknown_share
FROM document_writes WHERE processed_at IS NOT NULL GROUP BY 1
"""

_VENDOR_SQL_EXPR = (
    "CASE WHEN COALESCE(array_to_string(list_transform(entities['company'].L, lambda x: x.S), ' '), "
    "entities['company'].S, '') = '' THEN NULL "
    "ELSE COALESCE(array_to_string(list_transform(entities['company'].L, lambda x: x.S), ' '), entities['company'].S) END"
)

VENDOR_SPEND_REPORT_SQL = f"""
SELECT category, vendor, receipts, total_spend, average_spend,
       CAST(ROW_NUMBER() OVER (PARTITION BY category ORDER BY total_spend DESC, vendor ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT category, {_VENDOR_SQL_EXPR} AS vendor, COUNT(document_id) AS receipts,
             SUM({SPEND_AMOUNT_SQL_EXPR}) AS total_spend, AVG({SPEND_AMOUNT_SQL_EXPR}) AS average_spend
      FROM lake_records GROUP BY 1, 2)
"""

MONTHLY_CATEGORY_TREND_SQL = f"""
SELECT CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month, category,
       COUNT(document_id) AS transaction_count, AVG({SPEND_AMOUNT_SQL_EXPR}) AS average_spend
FROM (SELECT *, TRY_CAST(processed_at AS TIMESTAMP) AS t FROM lake_records)
WHERE t IS NOT NULL GROUP BY 1, 2, 3
"""

RESULT_PREVIEW_SQL = f"SELECT * FROM ({CATEGORY_SPEND_REPORT_SQL}) ORDER BY average_spend DESC, category NULLS FIRST LIMIT 20"

REPORT_VERSIONS_SQL = f"""
WITH months AS (
  SELECT year, month, row_number() OVER (ORDER BY year, month) AS version FROM (SELECT DISTINCT year, month FROM lake_records)
), spend AS (
  SELECT r.*, s.total_amount_float AS amount
  FROM (SELECT *, row_number() OVER () AS n FROM lake_records) r
  POSITIONAL JOIN ({SPEND_AMOUNT_SQL}) s
)
SELECT CAST(m.version AS INTEGER) AS version, m.year, m.month, s.category, COUNT(s.document_id) AS transaction_count, AVG(CAST(s.amount AS DOUBLE)) AS average_spend
FROM months m JOIN spend s ON (s.year, s.month) <= (m.year, m.month)
GROUP BY ALL
"""
