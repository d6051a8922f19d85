"""Change images to lake lines: batch export, stream export, restarts and redeliveries."""

import datetime as dt
import glob
import json
import os
import posixpath


from ledgerlake.operators import changes
from ledgerlake.schemas import CHANGE_RECORD
from ledgerlake.streaming import change_export

UTC = dt.timezone.utc


def tag(**kw):
    base = {"S": None, "N": None, "BOOL": None, "M": None, "L": None, "NULL": None}
    base.update(kw)
    return base


def change(seq, event, key, day, minute=0, **extra):
    image = None
    if event != "REMOVE":
        image = {"document_id": tag(S=key), "category": tag(S="Meals"), **extra}
    return (seq, event, image, dt.datetime(2025, 3, day, 1, minute, tzinfo=UTC))


ROWS = [
    change(1, "INSERT", "a", 7, n=tag(N="1.5"), reviewed=tag(BOOL=False), entities=tag(M='{"total": {"L": [{"S": "5"}]}}')),
    change(2, "INSERT", "b", 7, tags=tag(L='[{"S": "x"}]'), note=tag(NULL=True)),
    change(3, "MODIFY", "a", 8),
    change(4, "REMOVE", "b", 8),
    change(5, "insert", "c", 8),
    change(6, "INSERT", "d", 9, confidence=tag(N="0.97")),
    change(6, "INSERT", "d", 9, confidence=tag(N="0.97")),
    change(7, "INSERT", "e", 8, minute=30),
]


def frame(spark, rows):
    return spark.createDataFrame(rows, CHANGE_RECORD)


def test_flatten_tags(spark):
    out = {r.seq: r for r in changes.change_flatten(frame(spark, ROWS)).collect()}
    assert out[1].reviewed is False and out[1].entities == '{"total": {"L": [{"S": "5"}]}}'
    assert out[4].document_id is None and out[4].event_name == "REMOVE"
    assert out[6].confidence == "0.97"
    assert "tags" not in changes.change_flatten(frame(spark, ROWS)).columns


def expected_lines():
    return sorted(
        [
            ("a", None, "Meals", None, '{"total": {"L": [{"S": "5"}]}}', None, False, 2025, 3, 7),
            ("b", None, "Meals", None, None, None, None, 2025, 3, 7),
            ("d", None, "Meals", None, None, "0.97", None, 2025, 3, 9),
            ("e", None, "Meals", None, None, None, None, 2025, 3, 8),
        ]
    )


def read_lines(spark, path):
    return sorted(tuple(r) for r in change_export.read_exported(spark, path).collect())


def test_backfill_is_idempotent(spark, scratch):
    lake = posixpath.join(scratch, "lake")
    change_export.change_export_backfill(frame(spark, ROWS), lake)
    change_export.change_export_backfill(frame(spark, ROWS), lake)
    assert read_lines(spark, lake) == expected_lines()
    assert [d for d in sorted(os.listdir(lake)) if not d.startswith("_")] == ["year=2025"]
    assert sorted(os.listdir(posixpath.join(lake, "year=2025"))) == ["month=3"]


def test_stream_equals_backfill_across_restarts(spark, scratch):
    # Three input files, one per trigger; the stream stops after each run and restarts.
    source = posixpath.join(scratch, "source")
    for part, rows in enumerate([ROWS[:3], ROWS[3:6], ROWS[6:]]):
        frame(spark, rows).coalesce(1).write.parquet(posixpath.join(source, f"part{part}"))
    lake = posixpath.join(scratch, "lake")
    checkpoint = posixpath.join(scratch, "checkpoint")
    for _ in range(3):
        stream = spark.readStream.schema(CHANGE_RECORD).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
        q = change_export.start_change_export(stream, lake, checkpoint, trigger={"once": True})
        q.awaitTermination()
    assert read_lines(spark, lake) == expected_lines()
    # A rerun over the same files adds nothing.
    stream = spark.readStream.schema(CHANGE_RECORD).option("recursiveFileLookup", "true").parquet(source)
    change_export.start_change_export(stream, lake, checkpoint).awaitTermination()
    assert read_lines(spark, lake) == expected_lines()


def test_batch_without_inserts_writes_no_file(spark, scratch):
    source = posixpath.join(scratch, "source")
    frame(spark, [change(3, "MODIFY", "a", 8), change(4, "REMOVE", "b", 8)]).write.parquet(source)
    lake = posixpath.join(scratch, "lake")
    stream = spark.readStream.schema(CHANGE_RECORD).parquet(source)
    change_export.start_change_export(stream, lake, posixpath.join(scratch, "cp")).awaitTermination()
    data_files = [p for p in glob.glob(lake + "/**/*", recursive=True) if os.path.isfile(p) and "_spark_metadata" not in p]
    assert data_files == []


def test_export_day_is_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = changes.export_lines(frame(spark, [change(9, "INSERT", "z", 7)])).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.year, row.month, row.day) == (2025, 3, 7)


def test_exact_mode_equals_backfill(spark, scratch):
    source = posixpath.join(scratch, "source")
    for part, rows in enumerate([ROWS[:4], ROWS[4:]]):
        frame(spark, rows).coalesce(1).write.parquet(posixpath.join(source, f"part{part}"))
    lake = posixpath.join(scratch, "lake")
    stream = spark.readStream.schema(CHANGE_RECORD).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(source)
    change_export.start_change_export(stream, lake, posixpath.join(scratch, "cp"), redelivery_window=None).awaitTermination()
    assert read_lines(spark, lake) == expected_lines()


def test_line_breaks_in_entities_stay_in_the_line(spark, scratch):
    # Made-up entities, printed over several lines.
    text = '{\r\n  "total": {"L": [\n{"S": "5\\n6"}]}\n}'
    lake = posixpath.join(scratch, "lake")
    change_export.change_export_backfill(frame(spark, [change(1, "INSERT", "a", 7, entities=tag(M=text))]), lake)
    (line,) = change_export.read_exported(spark, lake).collect()
    assert line.document_id == "a" and json.loads(line.entities) == json.loads(text)
