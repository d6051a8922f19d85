"""Uploads that wait for the reply of the entity extractor.

Notifications and replies are both read as streams and joined by object key.  A reply
counts when it comes no earlier than the upload and no later than the waiting time after
it.  Either side may come first: the stream keeps both in its state, so a notification
waits there instead of going to quarantine at once, and no micro-batch reads a table of
replies.  Every upload is logged when it arrives and again when its reply does.

:func:`upload_outcomes` reads that log.  Whether an upload without a reply still waits or has
timed out depends only on the time that it is asked for, never on the order of arrival, the
limits of micro-batches or restarts.

The state grows with the history, so that a row counts however late it is delivered.  With
``lateness`` it is bounded: rows delivered later than that are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.entities import resolve_entities
from ledgerlake.operators.quarantine import rejection_reason
from ledgerlake.operators.uploads import upload_event_filter
from ledgerlake.schemas import ENTITIES
from ledgerlake.streaming.common import apply_trigger

WAIT = dt.timedelta(days=30)


def upload_log(events: DataFrame, replies: DataFrame, bucket: str, wait: dt.timedelta = WAIT, lateness: str | None = None) -> DataFrame:
    """One row per upload without a reply (null ``responded_at``), and one per upload and reply."""
    if lateness:
        events, replies = events.withWatermark("event_time", lateness), replies.withWatermark("responded_at", lateness)
    uploads = upload_event_filter(events, bucket)
    _, entities = resolve_entities(F.col("response"))
    reason = rejection_reason(F.col("response"), F.col("status_code"))
    answers = replies.select("s3_key", "responded_at", reason.alias("reason"), entities.alias("entities"))
    until = F.col("event_time") + F.make_dt_interval(secs=F.lit(wait.total_seconds()))
    answered = uploads.join(answers, (F.col("key") == F.col("s3_key")) & (F.col("responded_at") >= F.col("event_time")) & (F.col("responded_at") <= until))
    waiting = uploads.select(
        "*", F.lit(None).cast("timestamp").alias("responded_at"), F.lit(None).cast("string").alias("reason"), F.lit(None).cast(ENTITIES).alias("entities"))
    return waiting.unionByName(answered.drop("s3_key"))


def start_late_replies(
    events: DataFrame, replies: DataFrame, log_path: str, checkpoint: str, bucket: str,
    wait: dt.timedelta = WAIT, lateness: str | None = None, trigger: dict | None = None,
) -> StreamingQuery:
    """Start logging the uploads and replies of two streams at ``log_path``, each once across restarts."""
    writer = upload_log(events, replies, bucket, wait, lateness).writeStream.format("parquet").option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start(log_path)


def upload_outcomes(spark: SparkSession, log_path: str, now: dt.datetime, wait: dt.timedelta = WAIT) -> DataFrame:
    """Every upload once, with its first reply and its ``outcome`` as of ``now``.

    ``stored`` or ``quarantined`` by its reply; without one ``timed_out`` once the waiting
    time is over, else ``waiting``.
    """
    answer = F.struct("responded_at", "reason", "entities")
    uploads = spark.read.parquet(log_path).groupBy("event_id").agg(
        F.any_value("bucket").alias("bucket"), F.any_value("key").alias("key"), F.any_value("event_time").alias("event_time"),
        F.min_by(answer, "responded_at").alias("answer"),  # rows without a reply don't count
    ).select("event_id", "bucket", "key", "event_time", "answer.*")
    over = F.col("event_time") + F.make_dt_interval(secs=F.lit(wait.total_seconds())) < F.lit(now)
    outcome = (
        F.when(F.col("responded_at").isNotNull(), F.when(F.col("reason").isNull(), "stored").otherwise("quarantined"))
        .when(over, "timed_out").otherwise("waiting")
    )
    return uploads.withColumn("outcome", outcome)
