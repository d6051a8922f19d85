"""Consistency audits between the keyed table and the lake.

The lake keeps only a document's first write (only inserts are exported), while
the keyed table keeps its latest; redelivered export batches repeat lines.  These
audits find both effects.  Every per-document step is a partially aggregated
``groupBy`` or a join of one-row-per-document tables, so a hot document id never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.entities import canonical_entities
from ledgerlake.operators.keyed import current_documents


def lake_staleness_audit(writes: DataFrame, lines: DataFrame) -> DataFrame:
    """Current documents whose lake copy is missing or carries another category.

    Lake lines are reduced to distinct (document, category) pairs, so every key
    holds few rows on both sides; the current table (one row per key) is joined to
    them once, and the result is aggregated on the join key without a further
    shuffle: no line is ``missing``, any differing category (null equals only
    null) is ``stale``.
    """
    current = current_documents(writes).select(
        "document_id", F.col("category").alias("current_category"), F.col("seq").alias("current_seq")
    )
    lake = lines.select("document_id", F.col("category").alias("lake_category"), F.lit(True).alias("_present")).distinct()
    joined = current.join(lake, "document_id", "left")
    flags = joined.groupBy("document_id", "current_category", "current_seq").agg(
        F.max(F.coalesce(F.col("_present"), F.lit(False))).alias("_present"),
        F.max(F.col("_present") & ~F.col("lake_category").eqNullSafe(F.col("current_category"))).alias("_differs"),
    )
    status = F.when(~F.col("_present"), F.lit("missing")).when(F.col("_differs"), F.lit("stale"))
    return flags.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "document_id", "status", "current_category", "current_seq"
    )


def lake_redelivery_audit(lines: DataFrame) -> DataFrame:
    """Documents with two or more lake lines: line count, partition days, and whether
    the lines are identical apart from their partition day.

    Lines are identical if the smallest equals the largest.  They are compared by their
    columns, the entity map as the SHA-256 digest of its key-sorted JSON text, so one row
    per document and map task is shuffled.  The partition days of a document are gathered
    as a set, which has at most as many items as the lake has days.
    """
    line = F.struct(
        F.col("bucket"),
        F.col("category"),
        F.col("processed_at"),
        F.unhex(F.sha2(canonical_entities(F.col("entities")), 256)).alias("entities"),
    )
    dated = F.col("year").isNotNull() & F.col("month").isNotNull() & F.col("day").isNotNull()
    return (
        lines.groupBy("document_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.size(F.collect_set(F.when(dated, F.struct("year", "month", "day")))).cast("bigint").alias("partitions"),
            (F.min(line) == F.max(line)).alias("identical"),
        )
        .filter(F.col("lines") >= 2)
    )
