"""Jobs over the keyed document table and its write log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import analytics, changes, duplicates, keyed
from ledgerlake.plans.reports import SPEND_AMOUNT_SQL_EXPR
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versions import publish, read_version


def _writes(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "document_writes")


def document_validate(spark: SparkSession, source_dir: str, now: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Validity and save stamp of every write (``now`` stands for the save clock)."""
    return keyed.document_validate(_writes(spark, source_dir), now)


def current_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current record per document, published as the current table and read back."""
    path = work_dir(spark, "tables/current_documents", source_dir)
    publish(keyed.current_documents(_writes(spark, source_dir)), path)
    return read_version(spark, path)


def duplicate_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents with the same company, total and date as another one."""
    return duplicates.duplicate_receipts(_writes(spark, source_dir))


def documents_as_of(spark: SparkSession, source_dir: str, as_of: dt.datetime = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)) -> DataFrame:
    """The keyed table as it stood at ``as_of``."""
    return keyed.documents_as_of(_writes(spark, source_dir), as_of)


def change_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert or modification label of every valid write."""
    return keyed.change_feed(_writes(spark, source_dir))


def document_write_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write counts, first and last category and category changes per document."""
    return keyed.document_write_history(_writes(spark, source_dir))


def stored_category_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category report over the current keyed table instead of the lake."""
    current = keyed.current_documents(_writes(spark, source_dir))
    return analytics.order_by_spend(analytics.category_summary(analytics.spend_amount(current)))


def change_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change images as plain columns."""
    return changes.change_flatten(read_table(spark, source_dir, "change_records"))


# DuckDB statements of the same results, over the input tables registered as views.
DOCUMENT_VALIDATE_SQL = """
SELECT seq, document_id, COALESCE(document_id <> '', FALSE) AS valid,
       CASE WHEN document_id <> '' THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS stamped_at
FROM document_writes
"""

CURRENT_DOCUMENTS_SQL = """
SELECT document_id, seq, bucket, entities, category, processed_at
FROM document_writes WHERE document_id <> ''
QUALIFY ROW_NUMBER() OVER (PARTITION BY document_id ORDER BY seq DESC) = 1
"""

DOCUMENTS_AS_OF_SQL = """
SELECT document_id, seq, category, processed_at
FROM document_writes
WHERE document_id <> '' AND processed_at < TIMESTAMPTZ '2025-04-01 00:00:00+00'
QUALIFY ROW_NUMBER() OVER (PARTITION BY document_id ORDER BY seq DESC) = 1
"""

CHANGE_FEED_SQL = """
SELECT seq, document_id,
       CASE WHEN seq = MIN(seq) OVER (PARTITION BY document_id) THEN 'INSERT' ELSE 'MODIFY' END AS event_name,
       category
FROM document_writes WHERE document_id <> ''
"""

DOCUMENT_WRITE_HISTORY_SQL = """
SELECT document_id, COUNT(*) AS writes, MIN(seq) AS first_seq, MAX(seq) AS last_seq,
       (array_agg(category ORDER BY seq))[1] AS first_category,
       (array_agg(category ORDER BY seq DESC))[1] AS last_category,
       COUNT(*) FILTER (WHERE rn > 1 AND prev IS DISTINCT FROM category) AS category_changes
FROM (
  SELECT document_id, seq, category,
         LAG(category) OVER (PARTITION BY document_id ORDER BY seq) AS prev,
         ROW_NUMBER() OVER (PARTITION BY document_id ORDER BY seq) AS rn
  FROM document_writes WHERE document_id <> ''
) GROUP BY document_id
"""

STORED_CATEGORY_SUMMARY_SQL = f"""
SELECT category, COUNT(*) AS transaction_count, AVG({SPEND_AMOUNT_SQL_EXPR}) AS average_spend
FROM ({CURRENT_DOCUMENTS_SQL}) GROUP BY category
"""

CHANGE_FLATTEN_SQL = """
SELECT seq, event_name,
       COALESCE(new_image['document_id'].S, new_image['document_id'].N, new_image['document_id'].M) AS document_id,
       COALESCE(new_image['bucket'].S, new_image['bucket'].N, new_image['bucket'].M) AS bucket,
       COALESCE(new_image['category'].S, new_image['category'].N, new_image['category'].M) AS category,
       COALESCE(new_image['processed_at'].S, new_image['processed_at'].N, new_image['processed_at'].M) AS processed_at,
       COALESCE(new_image['entities'].S, new_image['entities'].N, new_image['entities'].M) AS entities,
       COALESCE(new_image['confidence'].S, new_image['confidence'].N, new_image['confidence'].M) AS confidence,
       new_image['reviewed'].BOOL AS reviewed
FROM change_records
"""

_RECEIPT_TEXT = (
    "regexp_replace(lower(COALESCE(list_aggregate(list_transform(entities['{0}'].L, lambda x: x.S), 'string_agg', ''), entities['{0}'].S, '')), "
    "'[\\s\\p{{Z}}\\x0B\\x85]+', '', 'g') AS {0}"
)
DUPLICATE_RECEIPTS_SQL = f"""
WITH r AS (
  SELECT document_id, {", ".join(_RECEIPT_TEXT.format(c) for c in ("company", "total", "date"))} FROM ({CURRENT_DOCUMENTS_SQL})
)
SELECT document_id, MIN(document_id) OVER g AS group_id, COUNT(*) OVER g AS documents
FROM r WHERE company <> '' AND date <> '' AND regexp_matches(total, '[0-9]')
WINDOW g AS (PARTITION BY company, total, date)
QUALIFY documents > 1
"""
