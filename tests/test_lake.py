"""The JSON Lines lake: writing, reading, pruning, catalog registration and schema merging."""

import datetime as dt
import os
import posixpath

import pytest
from pyspark.sql import functions as F

from rows import ENTITIES_DDL, lst, scalar
from ledgerlake.operators.schema_merge import schema_merge
from ledgerlake.schemas import LAKE_RECORD
from ledgerlake.sources import catalog, lake

LINE_DDL = f"document_id string, bucket string, entities {ENTITIES_DDL}, category string, processed_at string"
UTC = dt.timezone.utc

LINES = [
    ("uploads/7", "docs", {"company": lst("Corner", "Cafe"), "total": lst("12.50")}, "Meals", "2025-03-07T01:02:03.123456"),
    ("uploads/8", "docs", {"total": scalar("3")}, None, "2025-03-07T01:02:03"),
    ("uploads/8", "docs", {}, "Fuel", "2025-03-07T01:02:03"),
    ("uploads/9", None, None, "Meals ", "2025-03-08T00:00:00.000001"),
]


def test_write_appends_under_utc_day(spark, scratch):
    path = posixpath.join(scratch, "lake")
    records = spark.createDataFrame(LINES, LINE_DDL)
    assert lake.lake_write(records, path, dt.datetime(2025, 7, 1, 8, 30, tzinfo=UTC)) == 4
    assert lake.lake_write(records.limit(1), path, dt.datetime(2025, 7, 2, 1, 0, tzinfo=dt.timezone(dt.timedelta(hours=5)))) == 1
    assert os.path.isdir(posixpath.join(path, "year=2025", "month=7", "day=1"))
    assert os.path.isdir(posixpath.join(path, "year=2025", "month=7", "day=1"))
    back = lake.lake_scan(spark, path)
    got = sorted(((r.document_id, r.category, r.year, r.month, r.day) for r in back.collect()), key=repr)
    assert len(got) == 5
    assert ("uploads/7", "Meals", 2025, 7, 1) in got
    # 01:00 at UTC+5 is still the 1st in UTC.
    assert sum(1 for g in got if g[4] == 1) == 5
    kept = {r.document_id: r.entities for r in back.filter(F.col("category") == "Fuel").collect()}
    assert kept == {"uploads/8": {}}
    scalar_kept = back.filter(F.col("category").isNull()).first().entities["total"]
    assert scalar_kept.S == "3" and scalar_kept.L is None


def test_empty_input_writes_nothing(spark, scratch):
    path = posixpath.join(scratch, "lake")
    assert lake.lake_write(spark.createDataFrame([], LINE_DDL), path) == 0
    assert not os.path.exists(path)


def test_scan_skips_malformed_lines_and_reads_both_time_forms(spark, scratch):
    folder = posixpath.join(scratch, "lake", "year=2025", "month=3", "day=7")
    os.makedirs(folder)
    # Made-up lake lines; the second is deliberately cut off.
    with open(posixpath.join(folder, "part.json"), "w") as out:
        out.write('{"document_id": "a", "category": "Meals", "processed_at": "2025-03-07T01:02:03.123456"}\n')
        out.write('{"document_id": "b", "category": \n')
        out.write('{"document_id": "c", "category": "Fuel", "processed_at": "2025-03-07T01:02:03"}\n')
    back = lake.lake_scan(spark, posixpath.join(scratch, "lake"), parse_times=True).orderBy("document_id").collect()
    assert [r.document_id for r in back] == ["a", "c"]
    assert back[0].processed_at == dt.datetime(2025, 3, 7, 1, 2, 3, 123456)
    assert back[1].processed_at == dt.datetime(2025, 3, 7, 1, 2, 3)
    assert (back[0].year, back[0].month, back[0].day) == (2025, 3, 7)


def test_day_range_reads_only_partitions_in_range(spark, scratch):
    path = posixpath.join(scratch, "lake")
    rows = [(f"d{m}{d}", "b", None, "A", "t", 2025, m, d) for m in (1, 2, 3) for d in (1, 15, 28)]
    spark.createDataFrame(rows, LAKE_RECORD).write.partitionBy("year", "month", "day").json(path)
    df = lake.lake_scan(spark, path, first_day=dt.date(2025, 1, 15), last_day=dt.date(2025, 2, 28))
    assert sorted(r.document_id for r in df.collect()) == ["d115", "d128", "d21", "d215", "d228"]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "month" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_register_sees_partitions_added_later(spark, scratch):
    path = posixpath.join(scratch, "lake")
    rows = [("a", "b", None, "A", "t", 2025, 1, 1), ("b", "b", None, "A", "t", 2025, 1, 2), ("c", "b", None, "A", "t", 2025, 1, 2)]
    spark.createDataFrame(rows, LAKE_RECORD).write.partitionBy("year", "month", "day").json(path)
    names = catalog.lake_register(spark, path, None, database="ledgerlake_test", warehouse=posixpath.join(scratch, "wh"))
    def count():
        return sorted(tuple(r) for r in spark.sql(f"SELECT day, COUNT(*) FROM {names['lake']} GROUP BY day").collect())

    assert count() == [(1, 1), (2, 2)]
    spark.createDataFrame([("d", "b", None, "A", "t", 2025, 1, 3)], LAKE_RECORD).write.mode("append").partitionBy(
        "year", "month", "day"
    ).json(path)
    catalog.refresh_partitions(spark, names["lake"])
    assert count() == [(1, 1), (2, 2), (3, 1)]
    out = catalog.lake_query(spark, f"SELECT COUNT(*) AS n FROM {names['lake']} WHERE day >= :d", {"d": 2}, posixpath.join(scratch, "q"))
    assert out.first().n == 3


def test_schema_merge_keeps_every_row(spark):
    a = spark.createDataFrame([("a", 1), ("a", 1)], "document_id string, month int")
    b = spark.createDataFrame([("b", 4, "bulk")], "document_id string, month int, source_channel string")
    got = sorted(tuple(r) for r in schema_merge(a, b).collect())
    assert got == [("a", 1, None), ("a", 1, None), ("b", 4, "bulk")]
    with pytest.raises(ValueError):
        schema_merge()
