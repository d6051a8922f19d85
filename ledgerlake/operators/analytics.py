"""Spend reports and monitoring counts over the lake, the keyed table and the change stream.

All of them are one grouped aggregation each.  Spark aggregates partially inside
every map task before the shuffle, so a hot category or day costs one row per task
in the shuffle, not one row per line.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.amounts import report_amount
from ledgerlake.functions.dates import parse_utc_text, utc_date
from ledgerlake.functions.entities import canonical_entities, entity_text, first_token, has_list_path
from ledgerlake.schemas import LAKE_PARTITIONS
from ledgerlake.sources.lake import day_range_filter

MODEL_ERROR = "Uncategorized (Model Error)"
UNCATEGORIZED = "Uncategorized"


def spend_amount(lines: DataFrame, column: str = "total_amount_float") -> DataFrame:
    """Add the line's spend as a 32-bit float.

    The amount is the first item of the ``total`` list, stripped and read as a plain
    decimal number; anything else counts as 0.0, including a lake whose schema has
    no list-valued ``total`` at all (then every line gets 0.0).
    """
    if has_list_path(lines, "total"):
        amount = report_amount(first_token(lines, "total"))
    else:
        amount = F.lit(0.0)
    return lines.withColumn(column, amount.cast("float"))


def category_summary(lines: DataFrame, amount: str = "total_amount_float") -> DataFrame:
    """Count and average spend per exact ``category`` (null is its own group).

    ``transaction_count`` counts lines with a document id; ``average_spend`` averages
    the amount over all lines of the group.  Nothing is deduplicated.
    """
    return lines.groupBy("category").agg(
        F.count("document_id").alias("transaction_count"),
        F.avg(F.col(amount).cast("double")).alias("average_spend"),
    )


def order_by_spend(summary: DataFrame) -> DataFrame:
    """Highest average first; ties by category, null first."""
    return summary.orderBy(F.col("average_spend").desc(), F.col("category").asc_nulls_first())


def result_preview(df: DataFrame, n: int = 20, order: list | None = None) -> DataFrame:
    """The first ``n`` rows in ``order`` (a top-n report); unordered when no order is given."""
    return (df.orderBy(*order) if order else df).limit(n)


def spend_ranking(summary: DataFrame) -> DataFrame:
    """Rank categories 1..n by average spend (the bar chart's series).

    The summary has one row per category, so the single ordered window is small.
    """
    order = Window.orderBy(F.col("average_spend").desc(), F.col("category").asc_nulls_first())
    return summary.select("category", "average_spend", F.row_number().over(order).alias("rank"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lake lines equal in every column but the partition day, counted once, with their spend.

    Redelivered export batches repeat lines, sometimes in the next day's folder.
    The spend is computed first and the entity map is replaced by its key-sorted
    JSON text (maps have no equality in Spark), so the distinct runs as a hash
    aggregation over plain columns instead of sorting rows that carry maps.
    """
    data_cols = [c for c in lines.columns if c not in LAKE_PARTITIONS and c != "entities"]
    keyed = spend_amount(lines).select(*data_cols, canonical_entities(F.col("entities")).alias("_entities_key"), "total_amount_float")
    return keyed.distinct().drop("_entities_key")


def daily_category_summary(lines: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Count and average spend per partition day and category within ``[first_day, last_day]``.

    The range is applied to the partition columns, so only folders in range are read.
    """
    in_range = lines.filter(day_range_filter(first_day, last_day))
    return spend_amount(in_range).groupBy("year", "month", "day", "category").agg(
        F.count("document_id").alias("transaction_count"),
        F.avg(F.col("total_amount_float").cast("double")).alias("average_spend"),
    )


def categorizer_error_rate(lines: DataFrame) -> DataFrame:
    """Per partition day: lines, classifier failures, uncategorised and missing labels."""
    cat = F.col("category")
    return (
        lines.groupBy("year", "month", "day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(cat == MODEL_ERROR).alias("model_errors"),
            F.count_if(cat == UNCATEGORIZED).alias("uncategorized"),
            F.count_if(cat.isNull()).alias("missing"),
        )
        .withColumn("error_share", F.col("model_errors") / F.col("lines"))
    )


def export_day_counts(changes: DataFrame) -> DataFrame:
    """Distinct change sequence numbers per UTC arrival day, by exact event name.

    Redelivered copies share their ``seq`` and are identical, so deduplicating on
    ``seq`` first makes every count a count of distinct changes.
    """
    kind = F.col("event_name")
    return (
        changes.select("seq", "event_name", utc_date(F.col("arrived_at")).alias("export_date"))
        .dropDuplicates(["seq"])
        .groupBy("export_date")
        .agg(
            F.count_if(kind == "INSERT").alias("inserts"),
            F.count_if(kind == "MODIFY").alias("modifies"),
            F.count_if(kind == "REMOVE").alias("removes"),
            F.count_if(~kind.isin("INSERT", "MODIFY", "REMOVE") | kind.isNull()).alias("others"),
        )
    )


def failed_extraction_daily(writes: DataFrame, fallback_key: str = "unknown") -> DataFrame:
    """Per UTC save day: writes, writes under the shared fallback key, and their share."""
    return (
        writes.filter(F.col("processed_at").isNotNull())
        .groupBy(utc_date(F.col("processed_at")).alias("write_date"))
        .agg(
            F.count(F.lit(1)).alias("writes"),
            F.count_if(F.col("document_id") == fallback_key).alias("unknown_writes"),
        )
        .withColumn("unknown_share", F.col("unknown_writes") / F.col("writes"))
    )


def vendor_name(lines: DataFrame) -> Column:
    """The vendor as written: all items of the company list joined by spaces, else the scalar."""
    name = entity_text(F.col("entities"), "company") if "entities" in lines.columns else F.lit("")
    return F.when(name == "", F.lit(None)).otherwise(name)


def rank_within(rows: DataFrame, group: str, order: list[Column], name: str = "rank", dtype: str = "int") -> DataFrame:
    """``rows`` with their place (from 1) in ``order`` within each ``group``; null is a group too.

    A group of any size is ranked by many tasks: the rows are dealt into ranges of
    (group, order), ranked within each range, and the sizes of the group's earlier
    ranges are added.  The dealt rows are checkpointed, so both steps see the same ranges.
    """
    dealt = rows.repartitionByRange(F.col(group), *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (
        dealt.groupBy(group, "_range")
        .agg(F.count(F.lit(1)).alias("_size"))
        .select(F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_ahead"))
    )
    placed = dealt.withColumn(name, F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)))
    return (
        placed.join(ahead, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
        .withColumn(name, (F.col(name) + F.col("_ahead")).cast(dtype))
        .select(*rows.columns, name)
    )


def vendor_spend_report(lines: DataFrame) -> DataFrame:
    """Per category and vendor: receipts, total and average spend, and the vendor's rank
    by total spend within its category (ties by vendor name, null last).

    Lines are first reduced to one row per (category, vendor) by a partial
    aggregation, then ranked by :func:`rank_within`, so neither a hot vendor nor a
    category with very many vendors lands in one task.
    """
    per_vendor = (
        spend_amount(lines)
        .withColumn("vendor", vendor_name(lines))
        .groupBy("category", "vendor")
        .agg(
            F.count("document_id").alias("receipts"),
            F.sum(F.col("total_amount_float").cast("double")).alias("total_spend"),
            F.avg(F.col("total_amount_float").cast("double")).alias("average_spend"),
        )
    )
    return rank_within(per_vendor, "category", [F.col("total_spend").desc(), F.col("vendor").asc_nulls_last()])


def monthly_category_trend(lines: DataFrame) -> DataFrame:
    """Receipts and average spend per category and calendar month of ``processed_at`` (UTC)."""
    stamped = spend_amount(lines).withColumn("_day", utc_date(parse_utc_text(F.col("processed_at"))))
    return (
        stamped.filter(F.col("_day").isNotNull())
        .groupBy(F.year("_day").alias("year"), F.month("_day").alias("month"), "category")
        .agg(
            F.count("document_id").alias("transaction_count"),
            F.avg(F.col("total_amount_float").cast("double")).alias("average_spend"),
        )
    )
