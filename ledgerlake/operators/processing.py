"""Upload to stored record: the whole per-document flow as one DataFrame plan.

Admitted storage notifications are joined with their text-detection response,
assembled into token documents, extracted, categorised, validated and assessed;
accepted documents become keyed writes with fresh sequence numbers.  Every
per-document step is a narrow expression or a join on the unique object key, so
documents never wait for each other and one failure never affects another.

Model replies can come from tables of recorded replies (as here) or from user
models (:mod:`ledgerlake.operators.extraction`, :mod:`ledgerlake.operators.models`);
both give the same reply columns.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import json_shapes as J
from ledgerlake.operators import ocr, uploads
from ledgerlake.operators.categorize import FALLBACK_ID, categorize, response_label
from ledgerlake.operators.entities import resolve_entities
from ledgerlake.operators.keyed import has_id
from ledgerlake.operators.quarantine import rejection_reason
from ledgerlake.schemas import ENTITIES

OUTCOME_COLUMNS = [
    "event_id",
    "key",
    "seq",
    "document_id",
    "bucket",
    "entities",
    "category",
    "processed_at",
    "n_words",
    "accepted",
    "reason",
]


def process_documents(
    events: DataFrame,
    ocr_responses: DataFrame,
    extractor_replies: DataFrame,
    classifier_replies: DataFrame,
    bucket: str,
    now: dt.datetime | Column,
    seq_base: Column | int,
    on_error: str = "quarantine",
    first_event: int = 0,
) -> DataFrame:
    """Outcome of every admitted upload event (see ``OUTCOME_COLUMNS``).

    ``accepted`` rows carry a new ``seq``: ``seq_base`` plus the event's distance
    from ``first_event`` (the smallest event id of the run), so sequence numbers
    are unique, follow event order (a later event for the same document wins the
    keyed save) and do not depend on partitioning.  They are the writes to save; rejected rows carry the ``reason``.
    ``on_error="unknown"`` instead saves failed extractions under the shared id
    ``unknown``, as the service originally recorded them.
    """
    admitted = uploads.upload_event_filter(events, bucket)
    tokens = ocr.ocr_assemble(ocr_responses).select("s3_key", "n_words")
    replies = extractor_replies.select(
        F.col("s3_key").alias("_xkey"), F.col("response").alias("_xresponse"), F.col("status_code").alias("_xstatus")
    )
    labels = classifier_replies.select(
        F.col("document_id").alias("_ckey"), response_label(F.col("response")).alias("_label"), F.lit(True).alias("_has_label")
    )
    _, resolved = resolve_entities(F.col("_xresponse"))
    v = J.parse(F.col("_xresponse"))
    replies = replies.select(
        "*",
        resolved.alias("_entities"),
        F.try_variant_get(v, "$.s3_key", "string").alias("_reply_id"),
        F.try_variant_get(v, "$.s3_bucket", "string").alias("_reply_bucket"),
    )
    docs = (
        admitted.join(tokens, admitted.key == tokens.s3_key, "left")
        .join(replies, F.col("key") == F.col("_xkey"), "left")
        .join(labels, F.col("key") == F.col("_ckey"), "left")
    )
    entities = F.col("_entities")
    reply_id = F.col("_reply_id")
    reply_bucket = F.col("_reply_bucket")
    words = F.coalesce(F.col("n_words"), F.lit(0))
    extraction_failed = rejection_reason(F.col("_xresponse"), F.col("_xstatus"))
    reason = (
        F.when(F.col("s3_key").isNull(), F.lit("no text-detection response"))
        .when(words == 0, F.lit("no words detected"))
        .otherwise(extraction_failed)
    )
    if on_error == "unknown":
        document_id = F.when(words == 0, F.lit(None)).otherwise(F.coalesce(reply_id, F.lit(FALLBACK_ID)))
        reason = F.when(words == 0, reason)
    else:
        document_id = F.coalesce(reply_id, F.col("key"))
    stamp = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    staged = docs.select(
        "event_id",
        "key",
        document_id.alias("document_id"),
        F.coalesce(reply_bucket, F.col("bucket")).alias("bucket"),
        F.coalesce(entities, F.create_map().cast(ENTITIES)).alias("entities"),
        categorize(entities, F.col("_label"), F.coalesce(F.col("_has_label"), F.lit(False))).alias("category"),
        words.cast("int").alias("n_words"),
        reason.alias("reason"),
    )
    staged = staged.withColumn(
        "reason", F.when(F.col("reason").isNull() & ~has_id(F.col("document_id")), F.lit("missing document id")).otherwise(F.col("reason"))
    )
    accepted = F.col("reason").isNull()
    base = seq_base if isinstance(seq_base, Column) else F.lit(seq_base)
    return staged.select(
        "event_id",
        "key",
        F.when(accepted, base + (F.col("event_id") - F.lit(first_event))).alias("seq"),
        "document_id",
        "bucket",
        "entities",
        "category",
        F.when(accepted, stamp).alias("processed_at"),
        "n_words",
        accepted.alias("accepted"),
        "reason",
    )


def new_writes(outcomes: DataFrame) -> DataFrame:
    """The keyed writes of accepted outcomes."""
    return outcomes.filter(F.col("accepted")).select("seq", "document_id", "bucket", "entities", "category", "processed_at")
