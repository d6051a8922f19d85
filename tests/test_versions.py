import os
import posixpath

import pytest

from ledgerlake.sources import compaction, lake, versions


def test_a_failed_write_leaves_the_last_version(spark, scratch):
    path = posixpath.join(scratch, "report")
    with pytest.raises(versions.NoVersion):
        versions.read_version(spark, path)
    assert versions.publish(spark.range(3), path) == 1
    fails = spark.range(100).selectExpr("IF(id = 99, raise_error('stopped halfway'), id) AS id")
    with pytest.raises(Exception, match="stopped halfway"):
        versions.publish(fails, path)
    assert versions.read_version(spark, path).count() == 3
    assert versions.publish(spark.range(5), path) == 2
    assert versions.read_version(spark, path).count() == 5
    assert versions.read_version(spark, path, 1).count() == 3
    assert {(r.version, r["count"]) for r in versions.read_versions(spark, path).groupBy("version").count().collect()} == {(1, 3), (2, 5)}


LINES = "document_id string, entities map<string,struct<S:string,L:array<struct<S:string>>>>, processed_at string, year int, month int, day int"


def files(path, day):
    folder = posixpath.join(path, f"year=2025/month=1/day={day}")
    return [f for f in os.listdir(folder) if f.startswith("part-")]


def test_compaction_keeps_all_lines_in_fewer_files(spark, scratch):
    small, packed = posixpath.join(scratch, "small"), posixpath.join(scratch, "packed")
    rows = [(f"d{i % 50}", [None, {}, {"total": (None, [("5",)])}, {"total": ("5", None)}][i % 4], "2025-01-01T10:00:00.000001", 2025, 1, 1 + i % 2) for i in range(200)]
    spark.createDataFrame(rows, LINES).repartition(6).write.partitionBy("year", "month", "day").json(small)
    before = lake.lake_scan(spark, small, parse_times=True)
    after = compaction.lake_compact(spark, small, packed, file_bytes=4000)
    assert after.schema == before.schema
    assert sorted(map(repr, after.collect())) == sorted(map(repr, before.collect()))
    for day in (1, 2):
        size = sum(os.path.getsize(posixpath.join(small, f"year=2025/month=1/day={day}", f)) for f in files(small, day))
        found = len(files(versions.current_path(spark, packed), day))
        assert 1 < found <= min(-(-size // 4000), len(files(small, day)))
