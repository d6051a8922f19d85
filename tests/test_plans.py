"""Plan shape: pruning and pushdown reach the scan, reports stay free of Python stages."""

import os

from ledgerlake.plans import reports


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_only_needed_columns(spark, data_dir):
    plan = physical(reports.spend_amount(spark, os.path.join(data_dir, "sf0.001")))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "document_id" in schema and "entities" in schema
    assert "bucket" not in schema and "processed_at" not in schema and "category" not in schema


def test_day_range_pushes_to_parquet(spark, data_dir):
    plan = physical(reports.daily_category_summary(spark, os.path.join(data_dir, "sf0.001")))
    pushed = plan.split("PushedFilters: ")[1].split("\n")[0]
    assert "month" in pushed and "year" in pushed


def test_report_aggregates_before_shuffle(spark, data_dir):
    plan = physical(reports.category_spend_report_dedup(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_avg" in plan and "partial_count" in plan
