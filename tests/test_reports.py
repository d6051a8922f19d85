"""Reports and monitoring counts against rows worked out by hand."""

import datetime as dt

from rows import ENTITIES_DDL, lst, scalar
from ledgerlake.operators import analytics, keyed
from pyspark.sql import functions as F

UTC = dt.timezone.utc
LAKE_DDL = f"document_id string, bucket string, entities {ENTITIES_DDL}, category string, processed_at string, year int, month int, day int"


def lake(spark):
    cafe, hotel = lst("Corner", "Cafe"), scalar("HOTEL")
    rows = [
        ("a", "b", {"company": cafe, "total": lst("10.50")}, "Meals", "2025-01-31T23:59:59", 2025, 1, 31),
        ("a", "b", {"total": lst("10.50"), "company": cafe}, "Meals", "2025-01-31T23:59:59", 2025, 2, 1),  # delivered again
        ("b", "b", {"company": cafe, "total": lst("2")}, "Meals", "2025-02-01T00:00:00.500000", 2025, 2, 1),
        ("c", "b", {"company": hotel, "total": lst("$7")}, "Meals", None, 2025, 2, 1),
        (None, "b", {"company": hotel, "total": lst("4")}, None, "2025-02-01T10:00:00", 2025, 2, 1),
        ("d", "b", None, "Uncategorized", "soon", 2025, 2, 2),
        ("e", "b", {}, "Uncategorized (Model Error)", "2025-03-01T00:00:00", 2025, 2, 2),
    ]
    return spark.createDataFrame(rows, LAKE_DDL)


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected(*rows):
    return sorted(rows, key=repr)


def test_deduplicated_report(spark):
    report = analytics.category_summary(analytics.distinct_lines(lake(spark)))
    assert found(report) == expected(
        ("Meals", 3, 12.5 / 3), (None, 0, 4.0), ("Uncategorized", 1, 0.0), ("Uncategorized (Model Error)", 1, 0.0)
    )


def test_daily_summary_of_a_range(spark):
    report = analytics.daily_category_summary(lake(spark), dt.date(2025, 1, 31), dt.date(2025, 2, 1))
    assert found(report) == expected((2025, 1, 31, "Meals", 1, 10.5), (2025, 2, 1, "Meals", 3, 12.5 / 3), (2025, 2, 1, None, 0, 4.0))


def test_categorizer_error_rate(spark):
    assert found(analytics.categorizer_error_rate(lake(spark))) == expected(
        (2025, 1, 31, 1, 0, 0, 0, 0.0), (2025, 2, 1, 4, 0, 0, 1, 0.0), (2025, 2, 2, 2, 1, 1, 0, 0.5)
    )


def test_vendor_spend(spark):
    assert found(analytics.vendor_spend_report(lake(spark))) == expected(
        ("Meals", "Corner Cafe", 3, 23.0, 23.0 / 3, 1),
        ("Meals", "HOTEL", 1, 0.0, 0.0, 2),
        (None, "HOTEL", 0, 4.0, 4.0, 1),
        ("Uncategorized", None, 1, 0.0, 0.0, 1),
        ("Uncategorized (Model Error)", None, 1, 0.0, 0.0, 1),
    )


def test_ranks_of_a_group_over_many_ranges(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.lit("hot")).alias("g"), (F.col("id") * 7919 % 3000).alias("v"))
    ranked = analytics.rank_within(rows, "g", [F.col("v").desc()])
    got = {}
    for r in ranked.collect():
        got.setdefault(r.g, []).append((r["rank"], r.v))
    assert {g: len(v) for g, v in got.items()} == {"hot": 2000, None: 1000}
    for pairs in got.values():
        pairs.sort()
        assert [p[0] for p in pairs] == list(range(1, len(pairs) + 1))
        assert [p[1] for p in pairs] == sorted((p[1] for p in pairs), reverse=True)


def test_monthly_trend(spark):
    assert found(analytics.monthly_category_trend(lake(spark))) == expected(
        (2025, 1, "Meals", 2, 10.5), (2025, 2, "Meals", 1, 2.0), (2025, 2, None, 0, 4.0), (2025, 3, "Uncategorized (Model Error)", 1, 0.0)
    )


def test_export_day_counts(spark):
    late, early = dt.datetime(2025, 1, 1, 23, 59, tzinfo=UTC), dt.datetime(2025, 1, 2, tzinfo=UTC)
    rows = [(1, "INSERT", late), (1, "INSERT", late), (2, "MODIFY", late), (3, "REMOVE", early), (4, "insert", early), (5, None, early)]
    changes = spark.createDataFrame(rows, "seq bigint, event_name string, arrived_at timestamp")
    assert found(analytics.export_day_counts(changes)) == [(dt.date(2025, 1, 1), 1, 1, 0, 0), (dt.date(2025, 1, 2), 0, 0, 1, 2)]


def test_failed_extraction_daily(spark):
    day = dt.datetime(2025, 1, 1, 12, tzinfo=UTC)
    rows = [("unknown", day), ("a", day), (None, day), ("unknown ", day), ("unknown", None)]
    writes = spark.createDataFrame(rows, "document_id string, processed_at timestamp")
    assert found(analytics.failed_extraction_daily(writes)) == [(dt.date(2025, 1, 1), 4, 1, 0.25)]


def test_summary_of_the_stored_records(spark):
    ddl = f"seq bigint, document_id string, bucket string, entities {ENTITIES_DDL}, category string, processed_at timestamp"
    rows = [
        (1, "a", "b", {"total": lst("100")}, "Fuel", None),  # replaced by the next write
        (2, "a", "b", {"total": lst("5")}, "Meals", None),
        (3, "c", "b", {"total": lst("7")}, "Meals", None),
        (4, "", "b", {"total": lst("9")}, "Meals", None),  # no usable id
    ]
    current = keyed.current_documents(spark.createDataFrame(rows, ddl))
    assert found(analytics.category_summary(analytics.spend_amount(current))) == [("Meals", 2, 6.0)]
