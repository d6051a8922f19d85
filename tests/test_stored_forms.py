"""Tables stored as folders, late changes, exported entities, broken lines and stored objects."""

import datetime as dt
import posixpath

import pytest
from ledgerlake.operators import keyed
from ledgerlake.operators.recognizers import TextLayerRecognizer
from ledgerlake.sources import lake, objects
from ledgerlake.sources.tables import stream_table
from ledgerlake.streaming import change_export

CHANGE = "seq long, event_name string, new_image map<string,struct<S:string,N:string,BOOL:boolean,M:string,L:string,`NULL`:boolean>>, arrived_at timestamp"
TOTAL = '{"total": {"L": [{"S": "12.50"}]}, "company": {"S": "Caf\\u00e9 \\"A\\""}}'


def inserts(spark, *rows):
    def tag(**value):
        return {k: value.get(k) for k in ("S", "N", "BOOL", "M", "L", "NULL")}

    return spark.createDataFrame(
        [(seq, "INSERT", {"document_id": tag(S=f"d{seq}"), "category": tag(S="Meals"), "entities": tag(M=TOTAL)}, at) for seq, at in rows], CHANGE
    )


def test_late_changes_are_exported_once_from_a_folder_table(spark, scratch):
    table, out = f"{scratch}/change_records.parquet", f"{scratch}/lake"
    day = dt.datetime(2025, 6, 1)
    for rows in ([(1, day), (2, day)], [(3, day - dt.timedelta(days=90)), (1, day)]):
        inserts(spark, *rows).repartition(2).write.mode("append").parquet(table)
        change_export.start_change_export(stream_table(spark, scratch, "change_records"), out, f"{scratch}/cp").awaitTermination()
    got = change_export.read_exported(spark, out).collect()
    assert sorted((r.document_id, r.month, r.entities) for r in got) == [("d1", 6, TOTAL), ("d2", 6, TOTAL), ("d3", 3, TOTAL)]
    report = lake.lake_scan(spark, out).selectExpr("entities.total.L[0].S as total", "entities.company.S as company").distinct().collect()
    assert [tuple(r) for r in report] == [("12.50", 'Café "A"')]


def test_rows_of_a_lake_do_not_depend_on_the_columns(spark, scratch):
    lines = ['{"document_id":"a","category":"Meals","entities":"text"}', '{"document_id":"b","cat', '{"document_id":"c"}']
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(f"{scratch}/lake/year=2025/month=1/day=2")
    rows = lake.lake_scan(spark, f"{scratch}/lake")
    assert rows.count() == len(rows.collect()) == len(rows.select("category").collect()) == 2
    assert [tuple(r) for r in lake.lake_rejects(spark, f"{scratch}/lake").collect()] == [(lines[1], 2025, 1, 2)]


def test_applying_writes_again_changes_nothing(spark):
    kind = "seq long, document_id string, bucket string, entities map<string,struct<S:string,L:array<struct<S:string>>>>, category string, processed_at timestamp"
    first = spark.createDataFrame([(1, "a", "b", None, "x", None), (2, "c", "b", None, "x", None)], kind)
    new = spark.createDataFrame([(3, "a", "b", None, "y", None), (3, "a", "b", None, "y", None)], kind)
    once = keyed.document_upsert(keyed.current_documents(first), new)
    twice = keyed.document_upsert(once, new)
    assert sorted(r.seq for r in once.collect()) == sorted(r.seq for r in twice.collect()) == [2, 3]


def test_addresses_of_stored_objects(spark, scratch):
    assert objects.arrow_uri("s3a://bucket/x") == "s3://bucket/x"
    assert {objects.arrow_uri(p) for p in ("/a/b", "file:/a/b", "file:///a/b")} == {"file:///a/b"}
    docs = spark.createDataFrame([("uploads/x", bytearray(b"1"))], "object_key string, content binary")
    assert objects.write_objects(docs, f"file:{scratch}").count() == 1
    for root in (scratch, f"file:{scratch}", f"file://{posixpath.join(scratch, '')}"):
        assert [r.key for r in objects.document_scan(spark, root, "b").collect()] == ["uploads/x"]


def test_single_lines_of_text_are_read():
    read = TextLayerRecognizer().lines
    assert read(b"ACME TOTAL 5") == ["ACME TOTAL 5"]
    assert read(b"\x80\xff\n% 10 discount\n\xfe\n") == ["% 10 discount"]
    assert read(b"%PDF-1.4\n% a comment\nTOTAL 10.05 EUR\n%%EOF") == ["TOTAL 10.05 EUR"]
