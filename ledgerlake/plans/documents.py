"""Jobs over uploads, text detection and model replies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import categorize, entities, ocr, uploads
from ledgerlake.sources.tables import read_table

INTAKE_BUCKET = "receipts-intake-7f3a"


def upload_admit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Admit requested uploads and give each accepted one its object key."""
    return uploads.upload_admit(read_table(spark, source_dir, "upload_requests"))


def ingest_tally(spark: SparkSession, source_dir: str) -> DataFrame:
    """Succeeded and failed files per bulk upload batch."""
    return uploads.ingest_tally(read_table(spark, source_dir, "upload_requests"))


def upload_event_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Object address of each storage notification."""
    return uploads.upload_event_project(read_table(spark, source_dir, "object_events"))


def upload_event_filter(spark: SparkSession, source_dir: str, bucket: str = INTAKE_BUCKET) -> DataFrame:
    """Notifications of new uploads in the intake bucket."""
    return uploads.upload_event_filter(read_table(spark, source_dir, "object_events"), bucket)


def ocr_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per recognised word."""
    return ocr.ocr_words(read_table(spark, source_dir, "ocr_responses"))


def bbox_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer grid box of each recognised word."""
    words = ocr.ocr_words(read_table(spark, source_dir, "ocr_responses"))
    return ocr.bbox_normalize(words).select("s3_key", "pos", "bbox")


def ocr_assemble(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token document per text-detection response."""
    return ocr.ocr_assemble(read_table(spark, source_dir, "ocr_responses"))


def ocr_empty_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Client-error status for documents without words."""
    return ocr.ocr_empty_gate(read_table(spark, source_dir, "ocr_responses"))


def entities_resolve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entity map of each extractor reply."""
    return entities.entities_resolve(read_table(spark, source_dir, "extractor_responses"))


def classifier_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classifier input text of each extractor reply."""
    resolved = entities.entities_resolve(read_table(spark, source_dir, "extractor_responses"))
    return resolved.select("s3_key", entities.classifier_text(F.col("entities")).alias("text"))


def response_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category named by each classifier reply."""
    return categorize.response_labels(read_table(spark, source_dir, "classifier_responses"))


def expense_categorize(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category of each extracted document."""
    return categorize.expense_categorize(
        read_table(spark, source_dir, "extractor_responses"), read_table(spark, source_dir, "classifier_responses")
    )


def document_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored record of each extractor reply."""
    return categorize.document_record(
        read_table(spark, source_dir, "extractor_responses"), read_table(spark, source_dir, "classifier_responses")
    )


# DuckDB statements of the same results, over the input tables registered as views.
UPLOAD_ADMIT_SQL = """
SELECT upload_id, batch_id, file_name, content_type,
       CASE WHEN content_type <> '' THEN 200 ELSE 400 END AS status,
       CASE WHEN content_type <> '' THEN 'uploads/' || substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-' ||
            substr(h, 13, 4) || '-' || substr(h, 17, 4) || '-' || substr(h, 21, 12) END AS object_key
FROM (SELECT DISTINCT *, sha256(upload_id) AS h FROM upload_requests)
"""

INGEST_TALLY_SQL = """
SELECT batch_id, COUNT(*) AS files,
       COUNT(*) FILTER (WHERE content_type <> '') AS succeeded,
       COUNT(*) FILTER (WHERE content_type IS NULL OR content_type = '') AS failed
FROM (SELECT DISTINCT upload_id, batch_id, content_type FROM upload_requests) GROUP BY batch_id
"""

UPLOAD_EVENT_PROJECT_SQL = """
SELECT DISTINCT event_id,
       CASE WHEN detail IS NOT NULL THEN detail.bucket.name ELSE records[1].s3.bucket.name END AS bucket,
       CASE WHEN detail IS NOT NULL THEN detail.object.key ELSE records[1].s3.object.key END AS key
FROM object_events
"""

UPLOAD_EVENT_FILTER_SQL = """
SELECT DISTINCT event_id, bucket, key, event_time FROM (
  SELECT event_id, source, detail_type, event_time,
         CASE WHEN detail IS NOT NULL THEN detail.bucket.name ELSE records[1].s3.bucket.name END AS bucket,
         CASE WHEN detail IS NOT NULL THEN detail.object.key ELSE records[1].s3.object.key END AS key
  FROM object_events)
WHERE source = 'aws.s3' AND detail_type = 'Object Created' AND bucket = 'receipts-intake-7f3a'
  AND starts_with(key, 'uploads/')
"""

OCR_WORDS_SQL = """
SELECT s3_key, CAST(pos - 1 AS INTEGER) AS pos, b.Text AS word, b.Geometry.BoundingBox.Left AS "left",
       b.Geometry.BoundingBox.Top AS top, b.Geometry.BoundingBox.Width AS width, b.Geometry.BoundingBox.Height AS height
FROM (SELECT s3_key, UNNEST(list_filter(blocks, lambda x: x.BlockType = 'WORD')) AS b,
             generate_subscripts(list_filter(blocks, lambda x: x.BlockType = 'WORD'), 1) AS pos
      FROM ocr_responses)
"""

BBOX_NORMALIZE_SQL = """
SELECT s3_key, CAST(pos - 1 AS INTEGER) AS pos,
       [CAST(trunc(b.Geometry.BoundingBox.Left * 1000) AS INTEGER),
        CAST(trunc(b.Geometry.BoundingBox.Top * 1000) AS INTEGER),
        CAST(trunc((b.Geometry.BoundingBox.Left + b.Geometry.BoundingBox.Width) * 1000) AS INTEGER),
        CAST(trunc((b.Geometry.BoundingBox.Top + b.Geometry.BoundingBox.Height) * 1000) AS INTEGER)] AS bbox
FROM (SELECT s3_key, UNNEST(list_filter(blocks, lambda x: x.BlockType = 'WORD')) AS b,
             generate_subscripts(list_filter(blocks, lambda x: x.BlockType = 'WORD'), 1) AS pos
      FROM ocr_responses)
"""

OCR_ASSEMBLE_SQL = """
SELECT s3_key, s3_bucket,
       list_transform(w, lambda b: b.Text) AS words,
       list_transform(w, lambda b: [CAST(trunc(b.Geometry.BoundingBox.Left * 1000) AS INTEGER),
                               CAST(trunc(b.Geometry.BoundingBox.Top * 1000) AS INTEGER),
                               CAST(trunc((b.Geometry.BoundingBox.Left + b.Geometry.BoundingBox.Width) * 1000) AS INTEGER),
                               CAST(trunc((b.Geometry.BoundingBox.Top + b.Geometry.BoundingBox.Height) * 1000) AS INTEGER)]) AS bboxes,
       CAST(len(w) AS INTEGER) AS n_words
FROM (SELECT s3_key, s3_bucket, list_filter(COALESCE(blocks, []), lambda x: x.BlockType = 'WORD') AS w FROM ocr_responses)
"""

OCR_EMPTY_GATE_SQL = """
SELECT s3_key, CAST(n AS INTEGER) AS n_words, CASE WHEN n = 0 THEN 400 ELSE 200 END AS status
FROM (SELECT s3_key, len(list_filter(COALESCE(blocks, []), lambda x: x.BlockType = 'WORD')) AS n FROM ocr_responses)
"""

# A classifier reply's label: invalid JSON is a model error; the first element
# (one list level unwrapped) or a top-level object names it; a label-less object
# gives its compact JSON text.
RESPONSE_LABELS_SQL = """
WITH r AS (
  SELECT document_id, response, json_type(response) AS top
  FROM (SELECT document_id, CASE WHEN json_valid(response) THEN response END AS response FROM classifier_responses)
), f AS (
  SELECT *,
         CASE WHEN top = 'ARRAY' THEN json_type(response, '$[0]') END AS k0,
         CASE WHEN top = 'ARRAY' AND json_type(response, '$[0]') = 'ARRAY' THEN json_type(response, '$[0][0]') END AS k1
  FROM r
), t AS (
  SELECT *,
         CASE WHEN top = 'OBJECT' THEN json(response)
              WHEN k0 = 'ARRAY' THEN json_extract(response, '$[0][0]')
              ELSE json_extract(response, '$[0]') END AS taken,
         CASE WHEN top = 'OBJECT' THEN 'OBJECT' WHEN k0 = 'ARRAY' THEN k1 ELSE k0 END AS kind
  FROM f
)
SELECT document_id,
       CASE WHEN top IS NULL THEN 'Uncategorized (Model Error)'
            WHEN top NOT IN ('ARRAY', 'OBJECT') THEN 'Uncategorized'
            WHEN top = 'ARRAY' AND k0 IS NULL THEN 'Uncategorized'
            WHEN k0 = 'ARRAY' AND k1 IS NULL THEN 'Uncategorized (Model Error)'
            WHEN kind = 'OBJECT' THEN
                 CASE WHEN NOT json_exists(taken, '$.label') THEN CAST(taken AS VARCHAR)
                      WHEN json_type(taken, '$.label') = 'NULL' THEN NULL
                      WHEN json_type(taken, '$.label') = 'VARCHAR' THEN json_extract_string(taken, '$.label')
                      ELSE CAST(json_extract(taken, '$.label') AS VARCHAR) END
            WHEN kind = 'NULL' THEN NULL
            WHEN kind = 'VARCHAR' THEN json_extract_string(taken, '$')
            ELSE CAST(taken AS VARCHAR) END AS category
FROM t
"""

EXPENSE_CATEGORIZE_SQL = f"""
WITH labels AS ({RESPONSE_LABELS_SQL}),
x AS (
  SELECT s3_key, CASE WHEN json_valid(response) THEN response END AS resp FROM extractor_responses
),
e AS (
  SELECT s3_key,
         COALESCE(json_type(resp) = 'OBJECT' AND (
           CASE WHEN json_exists(resp, '$.entities')
                THEN json_type(resp, '$.entities') = 'OBJECT' AND len(json_keys(resp, '$.entities')) > 0
                ELSE json_exists(resp, '$.company') OR json_exists(resp, '$.total') END), FALSE) AS has_entities
  FROM x
)
SELECT e.s3_key,
       CASE WHEN NOT e.has_entities THEN 'Uncategorized'
            WHEN l.document_id IS NULL THEN 'Uncategorized'
            ELSE l.category END AS category
FROM e LEFT JOIN labels l ON l.document_id = e.s3_key
"""

CLASSIFIER_TEXT_SQL = r"""
WITH x AS (
  SELECT s3_key, CASE WHEN json_valid(response) THEN response END AS resp FROM extractor_responses
), e AS (
  SELECT s3_key,
         CASE WHEN json_type(resp) <> 'OBJECT' OR resp IS NULL THEN NULL
              WHEN json_exists(resp, '$.entities') THEN
                   CASE WHEN json_type(resp, '$.entities') = 'OBJECT' AND len(json_keys(resp, '$.entities')) > 0
                        THEN json_extract(resp, '$.entities') END
              WHEN json_exists(resp, '$.company') OR json_exists(resp, '$.total') THEN json(resp)
         END AS ents
  FROM x
), t AS (
  SELECT s3_key, ents,
         regexp_replace((CASE WHEN ents IS NULL OR NOT json_exists(ents, '$.company') THEN ''
     WHEN json_type(ents, '$.company') = 'ARRAY'
          AND COALESCE(list_bool_and(list_transform(json_extract(ents, '$.company[*]'), lambda x: json_type(x) = 'VARCHAR')), TRUE)
       THEN COALESCE(array_to_string(list_filter(json_extract_string(ents, '$.company[*]'), lambda x: x IS NOT NULL), ' '), '')
     WHEN json_type(ents, '$.company') = 'VARCHAR' THEN json_extract_string(ents, '$.company')
     WHEN json_type(ents, '$.company') = 'NULL' THEN 'null'
     ELSE CAST(json_extract(ents, '$.company') AS VARCHAR) END) || ' ' || (CASE WHEN ents IS NULL OR NOT json_exists(ents, '$.total') THEN ''
     WHEN json_type(ents, '$.total') = 'ARRAY'
          AND COALESCE(list_bool_and(list_transform(json_extract(ents, '$.total[*]'), lambda x: json_type(x) = 'VARCHAR')), TRUE)
       THEN COALESCE(array_to_string(list_filter(json_extract_string(ents, '$.total[*]'), lambda x: x IS NOT NULL), ' '), '')
     WHEN json_type(ents, '$.total') = 'VARCHAR' THEN json_extract_string(ents, '$.total')
     WHEN json_type(ents, '$.total') = 'NULL' THEN 'null'
     ELSE CAST(json_extract(ents, '$.total') AS VARCHAR) END) || ' ' || (CASE WHEN ents IS NULL OR NOT json_exists(ents, '$.address') THEN ''
     WHEN json_type(ents, '$.address') = 'ARRAY'
          AND COALESCE(list_bool_and(list_transform(json_extract(ents, '$.address[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), TRUE)
       THEN COALESCE(array_to_string(list_filter(json_extract_string(ents, '$.address[*]'), lambda x: x IS NOT NULL), ' '), '')
     WHEN json_type(ents, '$.address') = 'VARCHAR' THEN json_extract_string(ents, '$.address')
     WHEN json_type(ents, '$.address') = 'NULL' THEN 'null'
     ELSE CAST(json_extract(ents, '$.address') AS VARCHAR) END),
                        '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g') AS text
  FROM e
)
SELECT s3_key, CASE WHEN ents IS NULL THEN NULL WHEN text = '' THEN 'Unknown Transaction' ELSE text END AS text FROM t
"""

# Entity map of an extractor reply: the entities member, or the flat reply when it
# names a company or total; strings are S, lists of strings L, anything else S as
# compact JSON text.
ENTITIES_RESOLVE_SQL = """
WITH x AS (
  SELECT s3_key, CASE WHEN json_valid(response) THEN response END AS resp FROM extractor_responses
), e AS (
  SELECT s3_key,
         COALESCE(json_type(resp) = 'OBJECT', FALSE) AS parsed,
         CASE WHEN json_type(resp) <> 'OBJECT' OR resp IS NULL THEN NULL
              WHEN json_exists(resp, '$.entities') THEN
                   CASE WHEN json_type(resp, '$.entities') = 'OBJECT' THEN json_extract(resp, '$.entities') ELSE json('{}') END
              WHEN json_exists(resp, '$.company') OR json_exists(resp, '$.total') THEN json(resp)
              ELSE json('{}')
         END AS ents
  FROM x
)
SELECT s3_key, parsed,
       CASE WHEN ents IS NULL THEN NULL ELSE
       map_from_entries(list_transform(json_keys(ents), lambda k: struct_pack(
           key := k,
           value := struct_pack(
               S := CASE WHEN json_type(ents, '$."' || k || '"') = 'VARCHAR' THEN json_extract_string(ents, '$."' || k || '"')
                         WHEN json_type(ents, '$."' || k || '"') = 'NULL' THEN 'null'
                         WHEN json_type(ents, '$."' || k || '"') = 'ARRAY'
                              AND COALESCE(list_bool_and(list_transform(json_extract(json_extract(ents, '$."' || k || '"'), '$[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), TRUE)
                           THEN NULL
                         ELSE CAST(json_extract(ents, '$."' || k || '"') AS VARCHAR) END,
               L := CASE WHEN json_type(ents, '$."' || k || '"') = 'ARRAY'
                              AND COALESCE(list_bool_and(list_transform(json_extract(json_extract(ents, '$."' || k || '"'), '$[*]'), lambda x: json_type(x) IN ('VARCHAR', 'NULL'))), TRUE)
                         THEN list_transform(json_extract_string(json_extract(ents, '$."' || k || '"'), '$[*]'), lambda s: struct_pack(S := s)) END))))
       END AS entities
FROM e
"""

DOCUMENT_RECORD_SQL = f"""
WITH ent AS ({ENTITIES_RESOLVE_SQL}),
cat AS ({EXPENSE_CATEGORIZE_SQL}),
x AS (SELECT s3_key, CASE WHEN json_valid(response) THEN response END AS resp FROM extractor_responses)
SELECT x.s3_key,
       COALESCE(CASE WHEN json_type(x.resp) = 'OBJECT' THEN json_extract_string(x.resp, '$.s3_key') END, 'unknown') AS document_id,
       COALESCE(CASE WHEN json_type(x.resp) = 'OBJECT' THEN json_extract_string(x.resp, '$.s3_bucket') END, 'unknown') AS bucket,
       COALESCE(ent.entities, CAST(MAP {{}} AS MAP(VARCHAR, STRUCT(S VARCHAR, L STRUCT(S VARCHAR)[])))) AS entities,
       cat.category
FROM x JOIN ent ON ent.s3_key = x.s3_key JOIN cat ON cat.s3_key = x.s3_key
"""
