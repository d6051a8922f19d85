"""The date-partitioned JSON Lines lake of exported document records.

Lines live under ``year=Y/month=M/day=D/`` folders (numbers not zero-padded), one
JSON object per line.  Reading uses a declared schema, so no inference pass runs
over the lake, a scalar entity stays apart from a list entity, and the partition
folders come back as integer columns.  A day range becomes a filter on the
partition columns only, so Spark lists and reads just the folders in range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.dates import parse_utc_text, utc_text
from ledgerlake.schemas import LAKE_PARTITIONS, LAKE_RECORD


def day_range_filter(first: dt.date | None, last: dt.date | None) -> Column:
    """Predicate on ``year``/``month``/``day`` selecting partition days in ``[first, last]``.

    Written with plain comparisons of the partition columns, so it prunes partition
    folders of a JSON lake and pushes down to Parquet row-group statistics.
    """

    def not_before(d: dt.date) -> Column:
        y, m, dd = F.col("year"), F.col("month"), F.col("day")
        return (y > d.year) | ((y == d.year) & ((m > d.month) | ((m == d.month) & (dd >= d.day))))

    def not_after(d: dt.date) -> Column:
        y, m, dd = F.col("year"), F.col("month"), F.col("day")
        return (y < d.year) | ((y == d.year) & ((m < d.month) | ((m == d.month) & (dd <= d.day))))

    cond = F.lit(True)
    if first is not None:
        cond = cond & not_before(first)
    if last is not None:
        cond = cond & not_after(last)
    return cond


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of the lake as text ``value``, with the partition columns and whether each is a JSON object."""
    return spark.read.text(path).withColumn(
        "readable", F.get_json_object("value", "$").isNotNull() & F.col("value").rlike(r"^\s*\{")
    )


def lake_rejects(spark: SparkSession, path: str) -> DataFrame:
    """``(line, year, month, day)`` of the lines that :func:`lake_scan` cannot read, to store and look into."""
    rows = _lines(spark, path).filter(~F.col("readable") & (F.trim("value") != ""))
    return rows.select(F.col("value").alias("line"), *LAKE_PARTITIONS)


def lake_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = LAKE_RECORD,
    fmt: str = "json",
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    parse_times: bool = False,
) -> DataFrame:
    """Read the whole lake (or the partition days in a range).

    ``schema=None`` infers the schema instead, as an ad-hoc reader would; the
    report and training jobs then check that the paths they need exist.
    Every line that is a JSON object is one row, whatever columns are read; a value of
    another type than declared is null.  Other lines are left to :func:`lake_rejects`.
    ``parse_times`` turns ``processed_at`` text into a UTC timestamp.
    """
    if fmt == "json":
        lines = _lines(spark, path).filter("readable")
        schema = schema or spark.read.option("mode", "DROPMALFORMED").json(path).schema
        record = F.from_json("value", T.StructType([f for f in schema if f.name not in lines.columns]))
        df = lines.withColumn("record", record).select(
            *(F.col(f.name).cast(f.dataType) if f.name in lines.columns else F.col("record")[f.name].alias(f.name) for f in schema)
        )
    else:
        df = (spark.read if schema is None else spark.read.schema(schema)).format(fmt).load(path)
    if first_day is not None or last_day is not None:
        df = df.filter(day_range_filter(first_day, last_day))
    if parse_times and "processed_at" in df.columns:
        df = df.withColumn("processed_at", parse_utc_text(F.col("processed_at")))
    return df


def lake_write(records: DataFrame, path: str, now: dt.datetime | None = None) -> int:
    """Append ``records`` to the lake under the UTC day of ``now`` (default: the current time).

    Returns the number of lines written, counted while writing (no extra pass);
    an empty input writes no file at all and returns 0.
    """

    if now is None:
        now = dt.datetime.now(dt.timezone.utc)
    elif now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc)
    data = records.drop(*[c for c in LAKE_PARTITIONS if c in records.columns])
    if data.isEmpty():
        return 0
    saved = Observation("lake_write")
    (
        data.observe(saved, F.count(F.lit(1)).alias("lines"))
        .withColumn("year", F.lit(now.year))
        .withColumn("month", F.lit(now.month))
        .withColumn("day", F.lit(now.day))
        .write.mode("append")
        .partitionBy(*LAKE_PARTITIONS)
        .json(path)
    )
    return int(saved.get["lines"])


def lake_resync(current: DataFrame, lines: DataFrame, path: str, today: dt.date) -> None:
    """Write a lake with one line per document of the keyed table ``current`` to the new folder ``path``.

    A document stays in the earliest partition day of its ``lines`` in the old lake; one
    without lines goes to ``today``.  Corrections and later writes so reach all that reads
    the lake.  The old lake isn't changed.
    """
    days = lines.groupBy("document_id").agg(F.min(F.make_date("year", "month", "day")).alias("_day"))
    day = F.coalesce("_day", F.lit(today))
    dated = current.join(days, "document_id", "left").select(
        "document_id", "bucket", "entities", "category", utc_text(F.col("processed_at")).alias("processed_at"),
        F.year(day).alias("year"), F.month(day).alias("month"), F.dayofmonth(day).alias("day"),
    )
    dated.hint("rebalance", *LAKE_PARTITIONS).write.partitionBy(*LAKE_PARTITIONS).json(path)
