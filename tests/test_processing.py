"""Document processing: every event ends accepted or quarantined, stream equals batch."""

import os
import posixpath

from pyspark.sql import functions as F

from ledgerlake.operators.keyed import current_documents
from ledgerlake.plans.processing import PROCESSING_CLOCK, run_document_processing
from ledgerlake.sources.tables import read_table, stream_table
from ledgerlake.streaming import document_processing

INPUTS = ["object_events", "ocr_responses", "extractor_responses", "classifier_responses", "document_writes"]


def tables(spark, folder):
    return [read_table(spark, folder, name) for name in INPUTS]


def test_batch_accounts_for_every_event(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    events, ocr, ext, cls, writes = tables(spark, folder)
    out = run_document_processing(spark, events, ocr, ext, cls, writes, scratch, now=PROCESSING_CLOCK)
    admitted = events.filter(
        (F.col("source") == "aws.s3") & (F.col("detail_type") == "Object Created")
    ).select("event_id").distinct()
    rows = out.collect()
    assert len(rows) == len({r.event_id for r in rows})
    assert {r.event_id for r in rows} <= {r.event_id for r in admitted.collect()}
    accepted = [r for r in rows if r.accepted]
    top = writes.agg(F.max("seq")).first()[0]
    assert all(r.seq > top and r.reason is None for r in accepted)
    assert len({r.seq for r in accepted}) == len(accepted)
    assert all(r.seq is None and r.reason for r in rows if not r.accepted)
    current = spark.read.parquet(posixpath.join(scratch, "current"))
    assert current.count() == current.select("document_id").distinct().count()
    # Applying the same run to the previous current table gives the same table.
    again = posixpath.join(scratch, "again")
    run_document_processing(spark, events, ocr, ext, cls, writes, again, now=PROCESSING_CLOCK, current=current_documents(writes))
    a = sorted((r.document_id, r.category) for r in current.collect())
    b = sorted((r.document_id, r.category) for r in spark.read.parquet(posixpath.join(again, "current")).collect())
    assert a == b


def test_stream_equals_batch(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    events, ocr, ext, cls, writes = tables(spark, folder)
    batch = run_document_processing(spark, events, ocr, ext, cls, writes, posixpath.join(scratch, "batch"), now=PROCESSING_CLOCK)
    root = posixpath.join(scratch, "stream")
    processor = document_processing.DocumentProcessing(root, ocr, ext, cls, writes, "receipts-intake-7f3a", clock=lambda: PROCESSING_CLOCK)
    stream = stream_table(spark, folder, "object_events")
    document_processing.start_document_processing(stream, processor, posixpath.join(scratch, "cp")).awaitTermination()
    cols = ["event_id", "key", "document_id", "category", "accepted", "reason"]
    got = sorted(tuple(r) for r in document_processing.processed_outcomes(spark, root).select(*cols).collect())
    want = sorted(tuple(r) for r in batch.select(*cols).collect())
    assert got == want


def test_events_delivered_again_in_later_batches(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    events, ocr, ext, cls, writes = tables(spark, folder)
    batch = run_document_processing(spark, events, ocr, ext, cls, writes, posixpath.join(scratch, "batch"), now=PROCESSING_CLOCK)
    # Three deliveries in event order; each repeats everything delivered before it.
    bounds = [r[0] for r in events.select(F.percentile("event_id", F.array(F.lit(0.33), F.lit(0.66), F.lit(1.0)))).collect()][0]
    source, root = posixpath.join(scratch, "source"), posixpath.join(scratch, "stream")
    for bound in bounds:
        events.where(F.col("event_id") <= bound).coalesce(1).write.mode("append").parquet(source)
        # The job starts anew for every delivery and goes on from its checkpoint.
        processor = document_processing.DocumentProcessing(root, ocr, ext, cls, writes, "receipts-intake-7f3a", clock=lambda: PROCESSING_CLOCK)
        stream = spark.readStream.schema(events.schema).parquet(source)
        document_processing.start_document_processing(stream, processor, posixpath.join(scratch, "cp")).awaitTermination()
    cols = ["event_id", "key", "document_id", "category", "accepted", "reason"]
    outcomes = document_processing.processed_outcomes(spark, root)
    assert outcomes.select("seq").where("seq IS NOT NULL").distinct().count() == outcomes.where("accepted").count()
    assert sorted(map(tuple, outcomes.select(*cols).collect()), key=repr) == sorted(map(tuple, batch.select(*cols).collect()), key=repr)
    saved = document_processing.save_current_table(spark, root, writes).select("document_id", "category", "bucket")
    current = spark.read.parquet(posixpath.join(scratch, "batch", "current")).select("document_id", "category", "bucket")
    assert sorted(map(tuple, saved.collect()), key=repr) == sorted(map(tuple, current.collect()), key=repr)


def test_later_event_wins_the_keyed_save(spark, scratch):
    import datetime as dt

    from ledgerlake.schemas import DOCUMENT_WRITE, OBJECT_EVENT, OCR_RESPONSE

    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    addr = {"bucket": {"name": "in"}, "object": {"key": "uploads/a", "size": 1}}
    # Made-up notifications: the same object uploaded twice.
    events = spark.createDataFrame(
        [(20, "aws.s3", "Object Created", addr, None, t0), (10, "aws.s3", "Object Created", addr, None, t0)], OBJECT_EVENT
    )
    word = {"BlockType": "WORD", "Text": "ACME", "Confidence": 1.0,
            "Geometry": {"BoundingBox": {"Width": 0.1, "Height": 0.1, "Left": 0.1, "Top": 0.1}}}
    ocr = spark.createDataFrame([("uploads/a", "in", [word])], OCR_RESPONSE)
    ext = spark.createDataFrame(
        [("uploads/a", "in", 200, '{"entities": {"company": ["ACME"]}, "s3_key": "uploads/a", "s3_bucket": "in"}', t0)],
        "s3_key string, s3_bucket string, status_code int, response string, responded_at timestamp",
    )
    cls = spark.createDataFrame([("uploads/a", '[{"label": "Meals"}]', t0)], "document_id string, response string, responded_at timestamp")
    writes = spark.createDataFrame([(100, "uploads/a", "in", None, "Fuel", t0)], DOCUMENT_WRITE)
    out = {r.event_id: r.seq for r in run_document_processing(spark, events, ocr, ext, cls, writes, scratch, bucket="in", now=t0).collect()}
    assert out == {10: 101, 20: 111}
    current = spark.read.parquet(posixpath.join(scratch, "current")).collect()
    assert [(r.document_id, r.seq, r.category) for r in current] == [("uploads/a", 111, "Meals")]
