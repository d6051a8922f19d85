"""Streaming change capture and summary refresh: stream equals batch, restarts add nothing."""

import datetime as dt
import posixpath
import random

from rows import ENTITIES_DDL, lst
from ledgerlake.operators import analytics, keyed
from ledgerlake.schemas import DOCUMENT_WRITE, LAKE_RECORD
from ledgerlake.operators.models import RetryPolicy
from ledgerlake.sources import versions
from ledgerlake.streaming import change_capture, summary_refresh

UTC = dt.timezone.utc


def writes(n=120, seed=3):
    rng = random.Random(seed)
    keys = ["unknown"] * 4 + [f"k{i}" for i in range(12)] + ["k1 ", "", None]
    seqs = rng.sample(range(1, 10_000), n)
    return [(s, rng.choice(keys), "b", None, rng.choice(["A", "B", None]), None) for s in seqs]


def write_files(spark, rows, folder, parts):
    # Arrival order is shuffled, so a key's first write may arrive in a later file.
    size = (len(rows) + parts - 1) // parts
    for i in range(parts):
        spark.createDataFrame(rows[i * size : (i + 1) * size], DOCUMENT_WRITE).coalesce(1).write.parquet(
            posixpath.join(folder, f"part{i}")
        )


def test_capture_stream_equals_batch(spark, scratch):
    rows = writes()
    source = posixpath.join(scratch, "source")
    write_files(spark, rows, source, 4)
    root, checkpoint = posixpath.join(scratch, "out"), posixpath.join(scratch, "cp")
    for _ in range(2):
        stream = spark.readStream.schema(DOCUMENT_WRITE).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
        q = change_capture.start_change_capture(stream, root, checkpoint, trigger={"once": True})
        q.awaitTermination()
    stream = spark.readStream.schema(DOCUMENT_WRITE).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    change_capture.start_change_capture(stream, root, checkpoint).awaitTermination()
    got = sorted(tuple(r) for r in change_capture.resolved_changes(spark, root).collect())
    want = sorted(tuple(r) for r in keyed.change_feed(spark.createDataFrame(rows, DOCUMENT_WRITE)).collect())
    assert got == want
    inserts = [r for r in got if r[2] == "INSERT"]
    assert len(inserts) == len({r[1] for r in got})


def test_compacted_ledger_gives_same_changes(spark, scratch):
    rows = writes(90, seed=9)
    capture = change_capture.ChangeCapture(posixpath.join(scratch, "out"), compact_every=2)
    for b in range(6):
        capture.process(spark.createDataFrame(rows[b * 15 : (b + 1) * 15], DOCUMENT_WRITE), b)
    capture.process(spark.createDataFrame(rows[75:90], DOCUMENT_WRITE), 5)  # a replay of the last batch
    got = sorted(tuple(r) for r in change_capture.resolved_changes(spark, posixpath.join(scratch, "out")).collect())
    want = sorted(tuple(r) for r in keyed.change_feed(spark.createDataFrame(rows, DOCUMENT_WRITE)).collect())
    assert got == want


def test_replayed_batch_does_not_repeat(spark, scratch):
    rows = writes(40, seed=5)
    batch = spark.createDataFrame(rows, DOCUMENT_WRITE)
    capture = change_capture.ChangeCapture(posixpath.join(scratch, "out"))
    capture.process(batch, 0)
    capture.process(batch, 0)
    got = sorted(tuple(r) for r in change_capture.resolved_changes(spark, posixpath.join(scratch, "out")).collect())
    want = sorted(tuple(r) for r in keyed.change_feed(batch).collect())
    assert got == want


LAKE_DDL = f"document_id string, bucket string, entities {ENTITIES_DDL}, category string, processed_at string, year int, month int, day int"


def lake_rows(n=60, seed=11):
    rng = random.Random(seed)
    return [
        (None if i % 17 == 0 else f"d{i}", "b", {"total": lst(rng.choice(["1.5", "$2", "3e1", " 4 "]))}, rng.choice(["A", "B", None]), "t", 2025, 1, 1 + i % 3)
        for i in range(n)
    ]


def test_summary_refresh_equals_batch_report(spark, scratch):
    rows = lake_rows()
    source = posixpath.join(scratch, "source")
    for i in range(3):
        spark.createDataFrame(rows[i * 20 : (i + 1) * 20], LAKE_DDL).coalesce(1).write.parquet(posixpath.join(source, f"p{i}"))
    summary = posixpath.join(scratch, "summary")
    stream = spark.readStream.schema(LAKE_RECORD).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    summary_refresh.start_summary_refresh(stream, summary, posixpath.join(scratch, "cp")).awaitTermination()
    got = sorted(((r.category, r.transaction_count, round(r.average_spend, 9)) for r in versions.read_version(spark, summary).collect()), key=repr)
    batch = analytics.category_summary(analytics.spend_amount(spark.createDataFrame(rows, LAKE_DDL)))
    want = sorted(((r.category, r.transaction_count, round(r.average_spend, 9)) for r in batch.collect()), key=repr)
    assert got == want


def test_failed_refresh_does_not_stop_stream(spark, scratch):
    rows = lake_rows(30)
    source = posixpath.join(scratch, "source")
    for i in range(3):
        spark.createDataFrame(rows[i * 10 : (i + 1) * 10], LAKE_DDL).coalesce(1).write.parquet(posixpath.join(source, f"p{i}"))
    calls = []

    def flaky_writer(summary, path):
        calls.append(1)
        if len(calls) == 1:
            raise OSError("served store unavailable")
        summary.write.mode("overwrite").parquet(path)

    summary = posixpath.join(scratch, "summary")
    stream = spark.readStream.schema(LAKE_RECORD).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    no_retry = RetryPolicy(retries=0)
    q = summary_refresh.start_summary_refresh(stream, summary, posixpath.join(scratch, "cp"), writer=flaky_writer, retry=no_retry)
    q.awaitTermination()
    assert len(calls) == 3
    total = sum(r.transaction_count for r in spark.read.parquet(summary).collect())
    assert total == sum(1 for r in rows if r[0] is not None)


def test_failed_refresh_is_retried(spark, scratch):
    rows = lake_rows(10)
    source = posixpath.join(scratch, "source")
    spark.createDataFrame(rows, LAKE_DDL).coalesce(1).write.parquet(posixpath.join(source, "p0"))
    calls = []

    def flaky_writer(summary, path):
        calls.append(1)
        if len(calls) < 3:
            raise OSError("served store unavailable")
        summary.write.mode("overwrite").parquet(path)

    summary = posixpath.join(scratch, "summary")
    stream = spark.readStream.schema(LAKE_RECORD).option("recursiveFileLookup", "true").parquet(source)
    fast = RetryPolicy(retries=3, first_wait=0.0)
    summary_refresh.start_summary_refresh(stream, summary, posixpath.join(scratch, "cp"), writer=flaky_writer, retry=fast).awaitTermination()
    assert len(calls) == 3
    assert sum(r.transaction_count for r in spark.read.parquet(summary).collect()) == sum(1 for r in rows if r[0] is not None)
