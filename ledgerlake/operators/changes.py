"""The keyed store's change stream: type-tagged images to plain lake columns.

Each attribute of a change image is wrapped in one type tag.  Export unwraps the
top level only: ``S`` and ``N`` give their string, ``BOOL`` its boolean, ``M`` its
tagged JSON text unchanged (inner tags kept); ``L`` and ``NULL`` attributes are
dropped.  Only exact ``INSERT`` changes reach the lake, so later corrections never do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.dates import utc_parts
from ledgerlake.operators.analytics import rank_within

#: Attributes exported to the lake, with the tag each one is read from.
STRING_ATTRIBUTES = ["document_id", "bucket", "category", "processed_at", "entities", "confidence"]
BOOLEAN_ATTRIBUTES = ["reviewed"]
EXPORT_COLUMNS = STRING_ATTRIBUTES + BOOLEAN_ATTRIBUTES


def _unwrap_string(value: Column) -> Column:
    """First of ``S``, ``N``, ``M`` that is set; other tags give null."""
    return F.coalesce(value.getField("S"), value.getField("N"), value.getField("M"))


def image_columns(image: Column) -> list[Column]:
    """The exported attributes of a tagged image as plain columns."""
    cols = []
    for name in STRING_ATTRIBUTES:
        cols.append(_unwrap_string(F.try_element_at(image, F.lit(name))).alias(name))
    for name in BOOLEAN_ATTRIBUTES:
        cols.append(F.try_element_at(image, F.lit(name)).getField("BOOL").alias(name))
    return cols


def change_flatten(changes: DataFrame) -> DataFrame:
    """One row per change, attributes unwrapped; a removal's null image gives nulls."""
    return changes.select("seq", "event_name", *image_columns(F.col("new_image")))


def inserts_only(changes: DataFrame) -> DataFrame:
    """Changes whose event name is exactly ``INSERT``."""
    return changes.filter(F.col("event_name") == "INSERT")


def export_lines(changes: DataFrame, *keep: str) -> DataFrame:
    """Lake lines of inserted changes, with the UTC arrival day as the partition, after the columns to ``keep``."""
    return inserts_only(changes).select(*keep, *image_columns(F.col("new_image")), *utc_parts(F.col("arrived_at")))


def changes_since(changes: DataFrame, start: dt.datetime) -> DataFrame:
    """Distinct changes that arrived at ``start`` or later: where an export begins without a backfill."""
    return changes.where(F.col("arrived_at") >= F.lit(start)).dropDuplicates(["seq"])


def export_batch_log(changes: DataFrame, batch_size: int = 100) -> DataFrame:
    """``(batch, first_seq, last_seq, records)`` of the batches that save anything.

    All distinct changes are cut into batches of ``batch_size`` by ``seq``; ``records`` counts
    the inserts of a batch.  The changes are numbered range by range in many tasks.
    """
    numbered = rank_within(changes.select(F.lit(0).alias("all"), "seq", "event_name"), "all", [F.col("seq").asc()], "place", "long")
    return (
        numbered.groupBy((F.floor((F.col("place") - 1) / batch_size) + 1).alias("batch"))
        .agg(F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count_if(F.col("event_name") == "INSERT").alias("records"))
        .where("records > 0")
    )
