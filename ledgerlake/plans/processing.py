"""Document processing, text detection, extraction and quarantine jobs."""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import extraction, ocr, processing, quarantine, tracing, uploads
from ledgerlake.operators.keyed import current_documents, document_upsert
from ledgerlake.plans.documents import (
    ENTITIES_RESOLVE_SQL,
    INTAKE_BUCKET,
    RESPONSE_LABELS_SQL,
    UPLOAD_EVENT_FILTER_SQL,
)
from ledgerlake.session import work_dir
from ledgerlake.sources.objects import write_objects
from ledgerlake.sources.tables import read_table

PROCESSING_CLOCK = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)
PROCESSING_INPUTS = ["object_events", "ocr_responses", "extractor_responses", "classifier_responses", "document_writes"]


def next_seq(writes: DataFrame) -> int:
    """First free sequence number after ``writes`` (one aggregate, returned to the driver)."""
    top = writes.agg(F.max("seq")).first()[0]
    return 0 if top is None else int(top) + 1


def first_event_id(events: DataFrame) -> int:
    """Smallest event id of a run (one aggregate, returned to the driver)."""
    low = events.agg(F.min("event_id")).first()[0]
    return 0 if low is None else int(low)


def run_document_processing(
    spark: SparkSession,
    events: DataFrame,
    ocr_responses: DataFrame,
    extractor_replies: DataFrame,
    classifier_replies: DataFrame,
    writes: DataFrame,
    out: str,
    bucket: str = INTAKE_BUCKET,
    now: dt.datetime | None = None,
    on_error: str = "quarantine",
    current: DataFrame | None = None,
) -> DataFrame:
    """Process admitted events into stored records under ``out``.

    Writes ``out/outcomes`` once, partitioned by ``accepted`` (the ``accepted=false``
    part is the quarantine), appends the accepted writes to the write log as
    ``out/new_writes``, and writes the new current table ``out/current``: the
    previous ``current`` table with the new writes applied when one is given (cost
    grows with the table and the batch, not with the log's history), else the
    current table derived from the whole write log.  Returns the outcomes.
    """
    now = now or dt.datetime.now(dt.timezone.utc)
    outcomes = processing.process_documents(
        events,
        ocr_responses,
        extractor_replies,
        classifier_replies,
        bucket,
        now,
        next_seq(writes),
        on_error,
        first_event_id(events),
    )
    outcomes_path = posixpath.join(out, "outcomes")
    quarantine.write_outcomes(outcomes, outcomes_path)
    stored = quarantine.read_outcomes(spark, outcomes_path)
    new_path = posixpath.join(out, "new_writes")
    processing.new_writes(stored).write.mode("overwrite").parquet(new_path)
    new = spark.read.parquet(new_path)
    updated = document_upsert(current, new) if current is not None else current_documents(writes.unionByName(new))
    updated.write.mode("overwrite").parquet(posixpath.join(out, "current"))
    return stored


def document_processing_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Process every admitted upload event; returns one outcome per event."""
    tables = {name: read_table(spark, source_dir, name) for name in PROCESSING_INPUTS}
    return run_document_processing(
        spark,
        *[tables[name] for name in PROCESSING_INPUTS],
        work_dir(spark, "processing/batch", source_dir),
        now=PROCESSING_CLOCK,
    ).select(*processing.OUTCOME_COLUMNS)


def failure_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept or quarantine every extractor result; the rejected ones form the quarantine table."""
    assessed = quarantine.assess(read_table(spark, source_dir, "extractor_responses"))
    path = work_dir(spark, "processing/extractor_outcomes", source_dir)
    quarantine.write_outcomes(assessed, path)
    return quarantine.read_outcomes(spark, path).select("s3_key", "accepted", "reason")


def upload_trace(spark: SparkSession, source_dir: str) -> DataFrame:
    """The furthest stage that each uploaded object reached."""
    tables = ("object_events", "ocr_responses", "extractor_responses", "document_writes")
    return tracing.upload_trace(*(read_table(spark, source_dir, t) for t in tables), INTAKE_BUCKET)


def extraction_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which words of the extracted company, total and address stand on the page."""
    return extraction.extraction_check(read_table(spark, source_dir, "extractor_responses"), read_table(spark, source_dir, "ocr_responses"))


def entity_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entities of every text-detection response by the built-in layout model."""
    return extraction.layout_extract(ocr.ocr_assemble(read_table(spark, source_dir, "ocr_responses")))


def payload_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check every bulk upload body, store accepted ones as objects, return the ingest log."""
    root = work_dir(spark, "ingest/payloads", source_dir)
    log_path = posixpath.join(root, "log")
    uploads.payload_ingest(read_table(spark, source_dir, "upload_payloads")).write.mode("overwrite").parquet(log_path)
    logged = spark.read.parquet(log_path)
    write_objects(logged.filter(F.col("status") == 202), posixpath.join(root, "objects")).write.mode("overwrite").parquet(
        posixpath.join(root, "manifest")
    )
    return logged


def ocr_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text detection over every accepted bulk upload body (text-layer recognizer)."""
    docs = uploads.payload_ingest(read_table(spark, source_dir, "upload_payloads")).filter(F.col("status") == 202)
    return ocr.ocr_batch(docs, key="object_key")


# DuckDB statement of the same result, over the input tables registered as views.
PAYLOAD_INGEST_SQL = """
WITH p AS (
  SELECT request_id, body, regexp_replace(body, '[\\r\\n]', '', 'g') AS clean FROM upload_payloads
), v AS (
  SELECT request_id, clean,
         COALESCE(length(body) > 0 AND regexp_full_match(clean, '[A-Za-z0-9+/]*={0,2}') AND length(clean) % 4 <> 1, FALSE) AS ok
  FROM p
)
SELECT request_id, CASE WHEN ok THEN 202 ELSE 400 END AS status,
       CASE WHEN ok THEN 'invoice-' || request_id || '.pdf' END AS object_key,
       CASE WHEN ok THEN 'application/pdf' END AS content_type,
       CASE WHEN ok THEN from_base64(rpad(rtrim(clean, '='), CAST(ceil(length(rtrim(clean, '=')) / 4) * 4 AS INTEGER), '=')) END AS content
FROM v
"""

FAILURE_QUARANTINE_SQL = """
SELECT s3_key, reason IS NULL AS accepted, reason FROM (
  SELECT s3_key,
         CASE WHEN response IS NULL THEN 'missing reply'
              WHEN NOT json_valid(response) THEN 'invalid JSON'
              WHEN json_type(response) <> 'OBJECT' THEN 'reply is not a JSON object'
              WHEN json_exists(response, '$.statusCode')
                   AND NOT COALESCE(TRY_CAST(json_extract(response, '$.statusCode') AS INTEGER) = 200, FALSE)
                THEN 'error reply, statusCode ' || COALESCE(CAST(TRY_CAST(json_extract(response, '$.statusCode') AS INTEGER) AS VARCHAR), 'not a number')
              WHEN status_code IS DISTINCT FROM 200 THEN 'status code ' || COALESCE(CAST(status_code AS VARCHAR), 'missing')
         END AS reason
  FROM extractor_responses)
"""

# The layout rules over each response's words: lines by vertical position, the
# first line (after a RECEIPT heading) the company, the next the address, and the
# tokens after TOTAL on the last line that has one (not SUB TOTAL) the total.
ENTITY_EXTRACT_SQL = """
WITH w AS (
  SELECT s3_key, s3_bucket, list_filter(COALESCE(blocks, []), lambda x: x.BlockType = 'WORD') AS wb FROM ocr_responses
), d AS (
  SELECT s3_key, s3_bucket,
         list_transform(wb, lambda b: b.Text) AS words,
         list_transform(wb, lambda b: [CAST(trunc(b.Geometry.BoundingBox.Left * 1000) AS INTEGER),
                                       CAST(trunc(b.Geometry.BoundingBox.Top * 1000) AS INTEGER),
                                       CAST(trunc((b.Geometry.BoundingBox.Left + b.Geometry.BoundingBox.Width) * 1000) AS INTEGER),
                                       CAST(trunc((b.Geometry.BoundingBox.Top + b.Geometry.BoundingBox.Height) * 1000) AS INTEGER)]) AS bboxes
  FROM w
), c AS (
  SELECT *, list_transform(bboxes, lambda b: (b[2] + b[4]) / 2.0) AS cy, list_transform(bboxes, lambda b: b[4] - b[2]) AS hh FROM d
), br AS (
  SELECT *, list_transform(cy, lambda v, i: i = 1 OR abs(v - cy[i - 1]) > 0.5 * greatest(hh[i], hh[i - 1], 1)) AS brk FROM c
), ln AS (
  SELECT *, list_transform(brk, lambda x, i: len(list_filter(brk[1:i], lambda y: y)) - 1) AS line FROM br
), ls AS (
  SELECT *, CASE WHEN len(words) = 0 THEN [] ELSE
            list_transform(range(0, list_max(line) + 1),
              lambda k: list_filter(list_transform(words, lambda t, i: CASE WHEN line[i] = k THEN t END), lambda x: x IS NOT NULL)) END AS lines
  FROM ln
), up AS (
  SELECT *, list_transform(lines, lambda l: list_transform(l, lambda t: upper(t))) AS ul FROM ls
), pick AS (
  SELECT *,
         CASE WHEN len(lines) > 0 AND array_to_string(ul[1], ' ') = 'RECEIPT' THEN 1 ELSE 0 END AS skip,
         list_max(list_transform(ul, lambda l, k: CASE WHEN list_position(l, 'TOTAL') > 0
                                                      AND NOT COALESCE(l[list_position(l, 'TOTAL') - 1] = 'SUB', FALSE)
                                                 THEN k - 1 ELSE -1 END)) AS tl
  FROM up
), parts AS (
  SELECT *, lines[skip + 1] AS company, lines[skip + 2] AS address,
         CASE WHEN tl >= 0 THEN list_slice(lines[tl + 1], list_position(ul[tl + 1], 'TOTAL') + 1, len(lines[tl + 1])) END AS total
  FROM pick
)
SELECT s3_key, s3_bucket, CASE WHEN len(words) = 0 THEN 400 ELSE 200 END AS status,
       CASE WHEN len(words) > 0 THEN CAST(map_from_entries(list_filter([
           {'key': 'company', 'value': {'S': CAST(NULL AS VARCHAR), 'L': list_transform(company, lambda s: {'S': s})}},
           {'key': 'total', 'value': {'S': CAST(NULL AS VARCHAR), 'L': list_transform(total, lambda s: {'S': s})}},
           {'key': 'address', 'value': {'S': CAST(NULL AS VARCHAR), 'L': list_transform(address, lambda s: {'S': s})}}],
         lambda e: e.value.L IS NOT NULL AND len(e.value.L) > 0)) AS MAP(VARCHAR, STRUCT(S VARCHAR, L STRUCT(S VARCHAR)[]))) END AS entities
FROM parts
"""

# Outcome of every admitted event: missing text detection, no words, or a failed
# extractor reply quarantine it; accepted events get seq = the first free seq plus
# the event's distance from the smallest event id, and the save clock 2025-07-01.
DOCUMENT_PROCESSING_BATCH_SQL = f"""
WITH ev AS ({UPLOAD_EVENT_FILTER_SQL}),
tok AS (
  SELECT s3_key, CAST(len(list_filter(COALESCE(blocks, []), lambda x: x.BlockType = 'WORD')) AS INTEGER) AS n_words
  FROM ocr_responses
),
ent AS ({ENTITIES_RESOLVE_SQL}),
rep AS (
  SELECT x.s3_key AS xkey, x.response AS xresponse, x.status_code AS xstatus,
         CASE WHEN json_type(x.vr) = 'OBJECT' THEN json_extract_string(x.vr, '$.s3_key') END AS reply_id,
         CASE WHEN json_type(x.vr) = 'OBJECT' THEN json_extract_string(x.vr, '$.s3_bucket') END AS reply_bucket,
         ent.entities AS xentities
  FROM (SELECT *, CASE WHEN json_valid(response) THEN response END AS vr FROM extractor_responses) x
  JOIN ent ON ent.s3_key = x.s3_key
),
lab AS ({RESPONSE_LABELS_SQL}),
docs AS (
  SELECT ev.event_id, ev.key, ev.bucket AS event_bucket, tok.s3_key AS tok_key, COALESCE(tok.n_words, 0) AS n_words,
         rep.*, lab.category AS label, lab.document_id IS NOT NULL AS has_label,
         CASE WHEN json_valid(rep.xresponse) THEN rep.xresponse END AS vresp
  FROM ev LEFT JOIN tok ON tok.s3_key = ev.key LEFT JOIN rep ON rep.xkey = ev.key LEFT JOIN lab ON lab.document_id = ev.key
),
judged AS (
  SELECT *, COALESCE(reply_id, key) AS document_id,
         CASE WHEN tok_key IS NULL THEN 'no text-detection response'
              WHEN n_words = 0 THEN 'no words detected'
              WHEN xresponse IS NULL THEN 'missing reply'
              WHEN vresp IS NULL THEN 'invalid JSON'
              WHEN json_type(vresp) <> 'OBJECT' THEN 'reply is not a JSON object'
              WHEN json_exists(vresp, '$.statusCode')
                   AND NOT COALESCE(TRY_CAST(json_extract(vresp, '$.statusCode') AS INTEGER) = 200, FALSE)
                THEN 'error reply, statusCode ' || COALESCE(CAST(TRY_CAST(json_extract(vresp, '$.statusCode') AS INTEGER) AS VARCHAR), 'not a number')
              WHEN xstatus IS DISTINCT FROM 200 THEN 'status code ' || COALESCE(CAST(xstatus AS VARCHAR), 'missing')
         END AS reason0
  FROM docs
),
final AS (
  SELECT *, CASE WHEN reason0 IS NULL AND (document_id IS NULL OR document_id = '') THEN 'missing document id' ELSE reason0 END AS reason
  FROM judged
)
SELECT event_id, key,
       CASE WHEN reason IS NULL THEN (SELECT MAX(seq) + 1 FROM document_writes) + (event_id - (SELECT MIN(event_id) FROM object_events)) END AS seq,
       document_id,
       COALESCE(reply_bucket, event_bucket) AS bucket,
       COALESCE(xentities, CAST(MAP {{}} AS MAP(VARCHAR, STRUCT(S VARCHAR, L STRUCT(S VARCHAR)[])))) AS entities,
       CASE WHEN xentities IS NULL OR cardinality(xentities) = 0 THEN 'Uncategorized'
            WHEN NOT has_label THEN 'Uncategorized'
            ELSE label END AS category,
       CASE WHEN reason IS NULL THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' END AS processed_at,
       n_words,
       reason IS NULL AS accepted,
       reason
FROM final
"""

UPLOAD_TRACE_SQL = f"""
WITH e AS (
  SELECT key, MIN(event_time) AS uploaded_at FROM ({UPLOAD_EVENT_FILTER_SQL}) GROUP BY key
), f AS (
  SELECT key AS object_key, uploaded_at,
         key IN (SELECT document_id FROM document_writes WHERE document_id IS NOT NULL) AS stored,
         (SELECT accepted FROM ({FAILURE_QUARANTINE_SQL}) q WHERE q.s3_key = key) AS accepted,
         (SELECT COALESCE(len(list_filter(blocks, lambda b: b.BlockType = 'WORD')), 0) > 0 FROM ocr_responses o WHERE o.s3_key = key) AS words
  FROM e
), s AS (
  SELECT *, CASE WHEN stored THEN 'stored' WHEN accepted THEN 'extracted' WHEN words THEN 'read' ELSE 'uploaded' END AS stage FROM f
)
SELECT object_key, uploaded_at, stage, stage IN ('read', 'uploaded') AND (COALESCE(NOT accepted, FALSE) OR COALESCE(NOT words, FALSE)) AS failed
FROM s
"""

EXTRACTION_CHECK_SQL = f"""
WITH v AS (
  SELECT s3_key, unnest(['company', 'total', 'address']) AS entity, entities FROM ({ENTITIES_RESOLVE_SQL}) WHERE entities IS NOT NULL
), w AS (
  SELECT v.s3_key, entity,
         list_filter(regexp_split_to_array(lower(COALESCE(list_aggregate(list_transform(entities[entity].L, lambda x: x.S), 'string_agg', ' '), entities[entity].S, '')),
                     '[\\s\\p{{Z}}\\x0B\\x85]+'), lambda x: x <> '') AS words,
         o.s3_key IS NOT NULL AS was_read,
         list_transform(list_filter(COALESCE(o.blocks, []), lambda b: b.BlockType = 'WORD'), lambda b: lower(b.Text)) AS page
  FROM v LEFT JOIN ocr_responses o ON o.s3_key = v.s3_key WHERE list_contains(map_keys(entities), entity)
), c AS (
  SELECT s3_key, entity, CAST(len(words) AS INTEGER) AS words,
         CASE WHEN was_read THEN CAST(len(list_filter(words, lambda x: list_contains(page, x))) AS INTEGER) END AS found
  FROM w
)
SELECT *, CASE WHEN found IS NOT NULL THEN words > 0 AND words = found END AS supported FROM c
"""
