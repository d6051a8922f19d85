"""Streaming jobs run over the input tables as file streams (process what is there, then stop).

Each job keeps its checkpoint and output under the work folder of its source, so a
second run resumes from the checkpoint: it adds nothing and returns the same result.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.analytics import order_by_spend
from ledgerlake.operators.keyed import current_documents
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import read_table, stream_table
from ledgerlake.sources.versions import publish, read_version
from ledgerlake.operators.processing import OUTCOME_COLUMNS
from ledgerlake.plans.documents import INTAKE_BUCKET, UPLOAD_EVENT_FILTER_SQL
from ledgerlake.plans.processing import DOCUMENT_PROCESSING_BATCH_SQL, FAILURE_QUARANTINE_SQL, PROCESSING_CLOCK
from ledgerlake.streaming import change_capture, change_export, document_processing, late_replies, summary_refresh
from ledgerlake.plans.reports import CATEGORY_SPEND_REPORT_SQL


def change_export_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream inserted changes into the lake; return the lake's lines."""
    root = work_dir(spark, "streams/change_export", source_dir)
    lake = posixpath.join(root, "lake")
    query = change_export.start_change_export(
        stream_table(spark, source_dir, "change_records"), lake, posixpath.join(root, "checkpoint")
    )
    query.awaitTermination()
    return change_export.read_exported(spark, lake)


def change_export_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Batch export of every insert; return the lake's lines."""
    lake = posixpath.join(work_dir(spark, "lake/backfill", source_dir), "lake")
    change_export.change_export_backfill(read_table(spark, source_dir, "change_records"), lake)
    return change_export.read_exported(spark, lake)


def change_capture_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream change capture over the write log; return the resolved change table."""
    root = work_dir(spark, "streams/change_capture", source_dir)
    query = change_capture.start_change_capture(
        stream_table(spark, source_dir, "document_writes"), posixpath.join(root, "out"), posixpath.join(root, "checkpoint")
    )
    query.awaitTermination()
    return change_capture.resolved_changes(spark, posixpath.join(root, "out"))


def summary_refresh_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream lake lines into the served summary; return the served summary."""
    root = work_dir(spark, "streams/summary_refresh", source_dir)
    summary = posixpath.join(root, "summary")
    query = summary_refresh.start_summary_refresh(
        stream_table(spark, source_dir, "lake_records"), summary, posixpath.join(root, "checkpoint")
    )
    query.awaitTermination()
    return order_by_spend(read_version(spark, summary))


# DuckDB statements of the same results, over the input tables registered as views.
_UNWRAP = "COALESCE(new_image['{0}'].S, new_image['{0}'].N, new_image['{0}'].M) AS {0}"
CHANGE_EXPORT_STREAM_SQL = (
    "SELECT "
    + ", ".join(_UNWRAP.format(c) for c in ["document_id", "bucket", "category", "processed_at", "entities", "confidence"])
    + """, new_image['reviewed'].BOOL AS reviewed,
       CAST(year(arrived_at AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(arrived_at AT TIME ZONE 'UTC') AS INTEGER) AS month,
       CAST(day(arrived_at AT TIME ZONE 'UTC') AS INTEGER) AS day
FROM (SELECT DISTINCT ON (seq) * FROM change_records) WHERE event_name = 'INSERT'
"""
)
CHANGE_EXPORT_BACKFILL_SQL = CHANGE_EXPORT_STREAM_SQL

CHANGE_CAPTURE_STREAM_SQL = """
SELECT seq, document_id,
       CASE WHEN seq = MIN(seq) OVER (PARTITION BY document_id) THEN 'INSERT' ELSE 'MODIFY' END AS event_name,
       category
FROM document_writes WHERE document_id <> ''
"""

SUMMARY_REFRESH_STREAM_SQL = CATEGORY_SPEND_REPORT_SQL


def document_processing_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process the notification stream into the keyed table; return every event's outcome."""
    root = work_dir(spark, "streams/document_processing", source_dir)
    out = posixpath.join(root, "out")
    writes = read_table(spark, source_dir, "document_writes")
    processor = document_processing.DocumentProcessing(
        out,
        read_table(spark, source_dir, "ocr_responses"),
        read_table(spark, source_dir, "extractor_responses"),
        read_table(spark, source_dir, "classifier_responses"),
        writes,
        INTAKE_BUCKET,
        clock=lambda: PROCESSING_CLOCK,
    )
    query = document_processing.start_document_processing(
        stream_table(spark, source_dir, "object_events"), processor, posixpath.join(root, "checkpoint")
    )
    query.awaitTermination()
    document_processing.save_current_table(spark, out, writes)
    return document_processing.processed_outcomes(spark, out).select(*OUTCOME_COLUMNS)

# Over one table file the stream runs one micro-batch, so its numbering equals the batch job's.
DOCUMENT_PROCESSING_STREAM_SQL = DOCUMENT_PROCESSING_BATCH_SQL


def late_reply_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Let every upload wait for its extractor reply; return the outcomes as of the latest time in both tables.

    The records of stored documents are published as ``current``, rejected and timed-out
    uploads as ``quarantine``, beside the stream's log.
    """
    root = work_dir(spark, "streams/late_replies", source_dir)
    log = posixpath.join(root, "log")
    names = ("object_events", "extractor_responses")
    query = late_replies.start_late_replies(*(stream_table(spark, source_dir, n) for n in names), log, posixpath.join(root, "checkpoint"), INTAKE_BUCKET)
    query.awaitTermination()
    events, replies = (read_table(spark, source_dir, n) for n in names)
    times = events.select(F.col("event_time").alias("time")).union(replies.select("responded_at"))
    now = times.agg(F.max("time")).first()[0] or PROCESSING_CLOCK
    outcomes = late_replies.upload_outcomes(spark, log, now).checkpoint()
    stored = outcomes.where("outcome = 'stored'").select(
        F.col("key").alias("document_id"), F.col("event_id").alias("seq"), "bucket", "entities",
        F.lit(None).cast("string").alias("category"), F.col("responded_at").alias("processed_at"))
    publish(current_documents(stored), posixpath.join(root, "current"))
    publish(outcomes.where("outcome in ('quarantined', 'timed_out')").drop("entities"), posixpath.join(root, "quarantine"))
    return outcomes.select("event_id", "key", "event_time", "responded_at", "outcome")


LATE_REPLY_STREAM_SQL = f"""
WITH latest AS (SELECT greatest((SELECT MAX(event_time) FROM object_events), (SELECT MAX(responded_at) FROM extractor_responses)) AS now)
SELECT event_id, key, event_time, r.responded_at,
       CASE WHEN q.accepted THEN 'stored' WHEN r.s3_key IS NOT NULL THEN 'quarantined'
            WHEN event_time + INTERVAL 720 HOURS < now THEN 'timed_out' ELSE 'waiting' END AS outcome
FROM ({UPLOAD_EVENT_FILTER_SQL}) e CROSS JOIN latest
LEFT JOIN extractor_responses r ON r.s3_key = e.key AND r.responded_at BETWEEN event_time AND event_time + INTERVAL 720 HOURS
LEFT JOIN ({FAILURE_QUARANTINE_SQL}) q ON q.s3_key = r.s3_key
"""
