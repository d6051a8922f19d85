"""How far every upload got on its way from the object store to the keyed table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.quarantine import rejection_reason
from ledgerlake.operators.uploads import upload_event_filter

FLAGS = ["stored", "extracted", "rejected", "read", "unreadable"]


def upload_trace(events: DataFrame, ocr_responses: DataFrame, extractor_replies: DataFrame, writes: DataFrame, bucket: str) -> DataFrame:
    """``(object_key, uploaded_at, stage, failed)`` of every uploaded object.

    ``stage`` is the furthest of ``stored``, ``extracted``, ``read`` and ``uploaded``.
    ``failed`` tells uploads that can't go on (rejected reply, no words) from those that wait.

    Each table is reduced to flags per key; all flags meet in one aggregation, which combines
    them before the shuffle.  So a key with very many rows, such as the one that failed
    extractions share, costs one row per task.
    """

    def flagged(rows: DataFrame, key: str, uploaded_at: Column | None = None, **flags: Column) -> DataFrame:
        never = F.lit(None).cast("timestamp")
        return rows.select(
            F.col(key).alias("object_key"), (never if uploaded_at is None else uploaded_at).alias("uploaded_at"),
            *(flags.get(name, F.lit(False)).alias(name) for name in FLAGS),
        )

    has_words = F.coalesce(F.exists("blocks", lambda b: b["BlockType"] == "WORD"), F.lit(False))
    accepted = rejection_reason(F.col("response"), F.col("status_code")).isNull()
    replies = extractor_replies.select("s3_key", accepted.alias("accepted"))
    marks = [
        flagged(upload_event_filter(events, bucket), "key", F.col("event_time")),
        flagged(writes, "document_id", stored=F.lit(True)),
        flagged(replies, "s3_key", extracted=F.col("accepted"), rejected=~F.col("accepted")),
        flagged(ocr_responses.select("s3_key", has_words.alias("has_words")), "s3_key", read=F.col("has_words"), unreadable=~F.col("has_words")),
    ]
    per_key = reduce(DataFrame.unionByName, marks).groupBy("object_key").agg(
        F.min("uploaded_at").alias("uploaded_at"), *(F.max(name).alias(name) for name in FLAGS)
    )
    stage = F.when(F.col("stored"), "stored").when(F.col("extracted"), "extracted").when(F.col("read"), "read").otherwise("uploaded")
    failed = stage.isin("read", "uploaded") & (F.col("rejected") | F.col("unreadable"))
    return per_key.where("uploaded_at is not null").select("object_key", "uploaded_at", stage.alias("stage"), failed.alias("failed"))
