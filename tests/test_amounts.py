"""Spend amounts as the report and the training job read them."""

import pytest

from rows import ENTITIES_DDL, lst, scalar
from ledgerlake.operators import analytics

LAKE_DDL = f"document_id string, bucket string, entities {ENTITIES_DDL}, category string, processed_at string, year int, month int, day int"

# (total entity, report amount, training amount); None entity means no total key.
CASES = [
    (lst("12.50"), 12.5, 12.5),
    (lst(" 12.50 "), 12.5, 12.5),
    (lst("12.50", "99"), 12.5, 12.5),
    (lst("1e3"), 1000.0, 1000.0),
    (lst("4.5e+01"), 45.0, 45.0),
    (lst("473274.17"), 473274.15625, 473274.15625),
    (lst("$12.50"), 0.0, None),
    (lst("1,234.50"), 0.0, None),
    (lst("12,50"), 0.0, None),
    (lst("12.50 USD"), 0.0, None),
    (lst("RM", "9.00"), 0.0, None),
    (lst(""), 0.0, None),
    (lst("12f"), 0.0, None),
    (lst("Infinity"), 0.0, None),
    (lst("NaN"), 0.0, "nan"),
    (None, 0.0, 0.0),
    ({"S": None, "L": []}, 0.0, 0.0),
    (scalar("12.50"), 0.0, 0.0),
]


def lake_rows(spark, cases):
    rows = []
    for i, (total, _, _) in enumerate(cases):
        ents = {"company": lst("Corner", "Cafe")}
        if total is not None:
            ents["total"] = total
        rows.append((f"uploads/{i}", "docs", ents, "Meals", "2025-03-07T01:02:03", 2025, 3, 7))
    return spark.createDataFrame(rows, LAKE_DDL)


def test_report_amounts(spark):
    got = {r.document_id: r.total_amount_float for r in analytics.spend_amount(lake_rows(spark, CASES)).collect()}
    for i, (_, report, _) in enumerate(CASES):
        assert got[f"uploads/{i}"] == pytest.approx(report), CASES[i]


def test_report_groups_exact_categories(spark):
    rows = [
        ("a", "b", {"total": lst("10")}, "Meals", "t", 2025, 1, 1),
        ("b", "b", {"total": lst("20")}, "Meals", "t", 2025, 1, 1),
        ("c", "b", {"total": lst("5")}, "Meals ", "t", 2025, 1, 1),
        ("d", "b", {"total": lst("5")}, "meals", "t", 2025, 1, 1),
        (None, "b", {"total": lst("6")}, None, "t", 2025, 1, 1),
        ("e", "b", {"total": lst("$6")}, None, "t", 2025, 1, 1),
    ]
    df = spark.createDataFrame(rows, LAKE_DDL)
    out = analytics.order_by_spend(analytics.category_summary(analytics.spend_amount(df))).collect()
    assert [(r.category, r.transaction_count, r.average_spend) for r in out] == [
        ("Meals", 2, 15.0),
        ("Meals ", 1, 5.0),
        ("meals", 1, 5.0),
        (None, 1, 3.0),
    ]
    ranked = analytics.spend_ranking(analytics.category_summary(analytics.spend_amount(df))).collect()
    assert [(r.category, r.rank) for r in ranked] == [("Meals", 1), ("Meals ", 2), ("meals", 3), (None, 4)]


def test_result_preview_keeps_top_rows(spark):
    rows = [(f"d{i}", "b", {"total": lst(str(i))}, f"c{i % 4}", "t", 2025, 1, 1) for i in range(40)]
    summary = analytics.category_summary(analytics.spend_amount(spark.createDataFrame(rows, LAKE_DDL)))
    from pyspark.sql import functions as F

    top = analytics.result_preview(summary, 2, [F.col("average_spend").desc()]).collect()
    assert [r.category for r in top] == ["c3", "c2"]
    assert analytics.result_preview(summary, 10).count() == 4
