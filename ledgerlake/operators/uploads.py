"""Upload intake: manifests, storage notifications and bulk base64 bodies.

Clients retry, so manifests and notifications repeat rows; the copies are
identical and collapse by their id.  Object keys derive from the upload id through
a hash, so a rerun gives every upload the same key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPLOAD_PREFIX = "uploads/"
PDF_TYPE = "application/pdf"
#: Base64 text: alphabet characters, then at most two ``=`` of padding.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"


def has_content_type(content_type: Column) -> Column:
    return content_type.isNotNull() & (content_type != "")


def upload_key(upload_id: Column) -> Column:
    """``uploads/<uuid-shaped hash of the upload id>``: stable across reruns, distinct per id."""
    h = F.sha2(upload_id, 256)
    return F.concat(
        F.lit(UPLOAD_PREFIX),
        F.concat_ws("-", h.substr(1, 8), h.substr(9, 4), h.substr(13, 4), h.substr(17, 4), h.substr(21, 12)),
    )


def upload_admit(requests: DataFrame, allowed_types: tuple[str, ...] | None = None) -> DataFrame:
    """One row per upload id: status 200 with an object key, or 400 without a content type.

    Any non-empty type is accepted by default (image and PDF types are only a hint to
    the file picker); ``allowed_types`` (for example ``("image/", "application/pdf")``)
    additionally restricts admission to types starting with one of the prefixes.
    """
    ok = has_content_type(F.col("content_type"))
    if allowed_types:
        typed = F.lit(False)
        for prefix in allowed_types:
            typed = typed | F.lower(F.col("content_type")).startswith(prefix.lower())
        ok = ok & typed
    return requests.dropDuplicates(["upload_id"]).select(
        "upload_id",
        "batch_id",
        "file_name",
        "content_type",
        F.when(ok, F.lit(200)).otherwise(F.lit(400)).alias("status"),
        F.when(ok, upload_key(F.col("upload_id"))).alias("object_key"),
    )


def ingest_tally(requests: DataFrame) -> DataFrame:
    """Files, successes and failures per bulk upload batch; retries count once."""
    ok = has_content_type(F.col("content_type"))
    return (
        requests.dropDuplicates(["upload_id"])
        .groupBy("batch_id")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(ok).alias("succeeded"),
            F.count_if(~F.coalesce(ok, F.lit(False))).alias("failed"),
        )
    )


def event_address(detail: Column, records: Column) -> tuple[Column, Column]:
    """``(bucket, key)`` from the ``detail`` envelope, else from the first of ``records``."""
    first = F.get(records, 0).getField("s3")
    bucket = F.when(detail.isNotNull(), detail.getField("bucket").getField("name")).otherwise(first.getField("bucket").getField("name"))
    key = F.when(detail.isNotNull(), detail.getField("object").getField("key")).otherwise(first.getField("object").getField("key"))
    return bucket, key


def upload_event_project(events: DataFrame) -> DataFrame:
    """Object address of every distinct notification."""
    bucket, key = event_address(F.col("detail"), F.col("records"))
    return events.dropDuplicates(["event_id"]).select("event_id", bucket.alias("bucket"), key.alias("key"))


def upload_event_filter(events: DataFrame, bucket: str, prefix: str = UPLOAD_PREFIX) -> DataFrame:
    """Notifications that start processing: new objects under ``prefix`` in ``bucket``."""
    b, k = event_address(F.col("detail"), F.col("records"))
    return (
        events.filter((F.col("source") == "aws.s3") & (F.col("detail_type") == "Object Created"))
        .select("event_id", b.alias("bucket"), k.alias("key"), "event_time")
        .filter((F.col("bucket") == bucket) & F.col("key").startswith(prefix))
        .dropDuplicates(["event_id"])
    )


def clean_base64(body: Column) -> Column:
    """Body without CR and LF characters."""
    return F.regexp_replace(body, r"[\r\n]", "")


def valid_base64(body: Column) -> Column:
    """Non-empty base64 text; missing padding is accepted, any other character is not."""
    text = clean_base64(body)
    return F.coalesce(
        (F.length(body) > 0) & text.rlike(BASE64_PATTERN) & (F.length(text) % 4 != 1),
        F.lit(False),
    )


def decode_base64(body: Column) -> Column:
    """Decoded bytes of a valid body (padding restored first).

    A single character left over after whole groups of four holds less than a byte and is dropped.
    """
    bare = F.regexp_replace(clean_base64(body), "=+$", "")
    whole = F.length(bare) - (F.length(bare) % 4 == 1).cast("int")
    padded = F.rpad(F.substring(bare, F.lit(1), whole), F.ceil(whole / 4).cast("int") * 4, "=")
    return F.try_to_binary(padded, F.lit("base64"))


def payload_ingest(payloads: DataFrame) -> DataFrame:
    """Accept valid base64 bodies as ``invoice-<request_id>.pdf`` objects (202); reject the rest (400)."""
    ok = valid_base64(F.col("body"))
    return payloads.select(
        "request_id",
        F.when(ok, F.lit(202)).otherwise(F.lit(400)).alias("status"),
        F.when(ok, F.concat(F.lit("invoice-"), F.col("request_id"), F.lit(".pdf"))).alias("object_key"),
        F.when(ok, F.lit(PDF_TYPE)).alias("content_type"),
        F.when(ok, decode_base64(F.col("body"))).alias("content"),
    )
