"""Upload manifests, storage notifications and base64 bodies."""

import base64
import datetime as dt
import posixpath

from ledgerlake.operators import uploads
from ledgerlake.schemas import OBJECT_EVENT
from ledgerlake.sources import objects

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 1, 1, tzinfo=UTC)


def test_admit_and_tally(spark):
    rows = [
        ("u1", 1, "a.pdf", "application/pdf", T0),
        ("u1", 1, "a.pdf", "application/pdf", T0),
        ("u2", 1, " b.png ", "", T0),
        ("u3", 1, "c.txt", None, T0),
        ("u4", 2, "d.txt", "TEXT/PLAIN", T0),
    ]
    df = spark.createDataFrame(rows, "upload_id string, batch_id bigint, file_name string, content_type string, requested_at timestamp")
    admitted = {r.upload_id: r for r in uploads.upload_admit(df).collect()}
    assert len(admitted) == 4
    assert admitted["u1"].status == 200 and admitted["u1"].object_key.startswith("uploads/")
    assert admitted["u4"].status == 200
    assert admitted["u2"].status == 400 and admitted["u2"].object_key is None
    assert admitted["u3"].status == 400
    again = {r.upload_id: r.object_key for r in uploads.upload_admit(df).collect()}
    assert again["u1"] == admitted["u1"].object_key != again["u4"]
    picky = {r.upload_id: r.status for r in uploads.upload_admit(df, ("application/pdf", "image/")).collect()}
    assert picky == {"u1": 200, "u2": 400, "u3": 400, "u4": 400}
    tally = {r.batch_id: (r.files, r.succeeded, r.failed) for r in uploads.ingest_tally(df).collect()}
    assert tally == {1: (3, 1, 2), 2: (1, 1, 0)}


def address(bucket, key):
    return {"bucket": {"name": bucket}, "object": {"key": key, "size": 1}}


def test_event_project_and_filter(spark):
    rows = [
        (1, "aws.s3", "Object Created", address("in", "uploads/a"), None, T0),
        (1, "aws.s3", "Object Created", address("in", "uploads/a"), None, T0),
        (2, "aws.s3", "Object Created", None, [{"s3": address("in", "uploads/b")}, {"s3": address("x", "y")}], T0),
        (3, "aws.s3", "Object Created", None, [], T0),
        (4, "aws.s3", "Object Created", address("in", "Uploads/c"), None, T0),
        (5, "aws.s3", "Object Deleted", address("in", "uploads/d"), None, T0),
        (6, "other", "Object Created", address("in", "uploads/e"), None, T0),
        (7, "aws.s3", "Object Created", address("other", "uploads/f"), None, T0),
        (8, "aws.s3", "Object Created", None, None, T0),
    ]
    df = spark.createDataFrame(rows, OBJECT_EVENT)
    projected = {r.event_id: (r.bucket, r.key) for r in uploads.upload_event_project(df).collect()}
    assert projected[1] == ("in", "uploads/a") and projected[2] == ("in", "uploads/b")
    assert projected[3] == (None, None) and projected[8] == (None, None)
    assert len(projected) == 8
    kept = sorted(r.event_id for r in uploads.upload_event_filter(df, "in").collect())
    assert kept == [1, 2]


def test_payload_rules_and_round_trip(spark, scratch):
    body = bytes(range(256)) * 3
    good = base64.b64encode(body).decode()
    wrapped = "\r\n".join(good[i : i + 76] for i in range(0, len(good), 76))
    # Made-up bodies: valid base64, wrapped, unpadded, and deliberately corrupted ones.
    rows = [
        ("r1", good),
        ("r2", wrapped),
        ("r3", good.rstrip("=")),
        ("r4", good[:10] + "*" + good[10:]),
        ("r5", good[:10] + " " + good[10:]),
        ("r6", ""),
        ("r7", None),
        ("r8", "QUJDRA="),
        ("r9", "QUJDR"),
        ("r10", "QUJDR=="),
        ("r11", "a=="),
    ]
    df = spark.createDataFrame(rows, "request_id string, body string")
    out = {r.request_id: r for r in uploads.payload_ingest(df).collect()}
    for rid in ("r1", "r2", "r3"):
        assert out[rid].status == 202 and bytes(out[rid].content) == body
        assert out[rid].object_key == f"invoice-{rid}.pdf" and out[rid].content_type == "application/pdf"
    for rid in ("r4", "r5", "r6", "r7", "r9"):
        assert out[rid].status == 400 and out[rid].object_key is None and out[rid].content is None
    assert out["r8"].status == 202 and bytes(out["r8"].content) == b"ABCD"
    assert out["r10"].status == 202 and bytes(out["r10"].content) == b"ABC"
    assert out["r11"].status == 202 and bytes(out["r11"].content) == b""
    folder = posixpath.join(scratch, "bucket")
    accepted = uploads.payload_ingest(df).filter("status = 202")
    manifest = {r.key: r.length for r in objects.write_objects(accepted, folder).collect()}
    assert manifest["invoice-r1.pdf"] == len(body)
    scanned = {r.key: bytes(r.content) for r in objects.document_scan(spark, folder, "bucket").collect()}
    assert scanned["invoice-r2.pdf"] == body and len(scanned) == 5  # the empty object is left out
