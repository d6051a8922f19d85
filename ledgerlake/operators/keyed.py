"""The keyed document table, rebuilt from its write log.

The store keeps one current record per ``document_id``; the latest write replaces
the whole row.  Plain Parquet has no in-place upsert, so writes are appended with a
rising ``seq`` and the current table is a query over them.

Skew: failed extractions all save under one key (``unknown``), which can hold a
large share of all writes.  Per-key work therefore runs as grouped aggregations
over narrow columns (``min``/``max`` of ``seq``), which Spark reduces inside each map
task before the shuffle, and full rows are picked by joining on ``seq``, which is
unique; ordered per-key work runs over bounded blocks of the sequence.  No task
ever receives a whole hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets that keys are counted in, and the rows from which the keys of one are summarised in blocks.
BUCKETS, LARGE_BUCKET = 1 << 16, 1 << 16
WRITE_COLUMNS = ["document_id", "seq", "bucket", "entities", "category", "processed_at"]


def has_id(key: Column) -> Column:
    """A usable document id: non-null and not empty (spaces count as an id)."""
    return key.isNotNull() & (key != "")


def valid_writes(writes: DataFrame) -> DataFrame:
    """Writes that the store accepts: those with a document id."""
    return writes.filter(has_id(F.col("document_id")))


def document_validate(writes: DataFrame, now: dt.datetime | Column | None = None) -> DataFrame:
    """Mark writes without an id invalid; stamp valid ones with the save time ``now``.

    ``now`` defaults to the current timestamp of the query; the stamp replaces any
    earlier ``processed_at``.
    """
    if now is None:
        stamp = F.current_timestamp()
    elif isinstance(now, Column):
        stamp = now
    else:
        stamp = F.lit(now).cast("timestamp")
    ok = has_id(F.col("document_id"))
    return writes.select(
        "seq",
        "document_id",
        F.coalesce(ok, F.lit(False)).alias("valid"),
        F.when(ok, stamp).alias("stamped_at"),
    )


def latest_per_key(writes: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The write with the highest ``seq`` per document id, all its columns kept.

    The highest ``seq`` per key comes from a hash aggregation over two narrow
    columns (reduced in every map task, so a hot key reaches the shuffle as one
    row per task); the full rows, entity maps included, are then picked by a
    semi-join on ``seq``, which is unique, so they are shuffled once, evenly, and
    never sorted or grouped by key.
    """
    columns = columns or [c for c in writes.columns if c != "document_id"]
    latest = writes.groupBy("document_id").agg(F.max("seq").alias("seq")).select("seq")
    return writes.join(latest, "seq", "left_semi").select("document_id", *columns)


def current_documents(writes: DataFrame) -> DataFrame:
    """Current record per document id: the whole row of its latest valid write."""
    return latest_per_key(valid_writes(writes)).select(*WRITE_COLUMNS)


def document_upsert(current: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply new writes to a current table: per key, the row with the highest ``seq`` wins whole.

    ``current`` is a previous result of :func:`current_documents` (it carries ``seq``),
    so applying a batch costs one pass over the current table and the batch.  Writes
    are told apart by ``seq``: applying a batch again, or one with copies, changes nothing.
    Write the result to a new location; never overwrite the table being read.
    """
    new = writes.select(*WRITE_COLUMNS).dropDuplicates(["seq"]).join(current.select("seq"), "seq", "left_anti")
    return current_documents(current.select(*WRITE_COLUMNS).unionByName(new))


def documents_as_of(writes: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The keyed table as it stood at ``as_of``: latest counted write per id.

    A write counts when it has an id and a save time earlier than ``as_of``.
    """
    counted = valid_writes(writes).filter(
        F.col("processed_at").isNotNull() & (F.col("processed_at") < F.lit(as_of).cast("timestamp"))
    )
    return latest_per_key(counted, ["seq", "category", "processed_at"])


def first_writes(writes: DataFrame) -> DataFrame:
    """``seq`` of each key's first write (a partial ``min`` per key)."""
    return writes.groupBy("document_id").agg(F.min("seq").alias("seq"))


def change_feed(writes: DataFrame) -> DataFrame:
    """Label each valid write ``INSERT`` (lowest ``seq`` of its key) or ``MODIFY``.

    The first writes are found per key with a partial ``min`` and joined back on the
    unique ``seq``; a key's size never decides a task's size.
    """
    valid = valid_writes(writes).select("seq", "document_id", "category")
    inserts = first_writes(valid).select("seq", F.lit(True).alias("_first"))
    return valid.join(inserts, "seq", "left").select(
        "seq",
        "document_id",
        F.when(F.col("_first"), F.lit("INSERT")).otherwise(F.lit("MODIFY")).alias("event_name"),
        "category",
    )


def sequence_summary(
    rows: DataFrame, key: str, order: str, value: str, block_size: int = 1 << 24, large: int = LARGE_BUCKET
) -> DataFrame:
    """Per ``key``, over its rows in ``order``: ``n``, ``first_order``, ``last_order``,
    ``first_value``, ``last_value`` and ``changes`` (neighbours whose ``value`` differs,
    null equal only to null).

    Keys are counted together in ``BUCKETS`` buckets by their hash, a table that never
    grows.  The keys of a bucket with up to ``large`` rows are each summarised whole, with
    one shuffle of their rows; the others, among them every hot key, in blocks.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(BUCKETS))
    sizes = rows.groupBy(bucket.alias("_bucket")).agg((F.count(F.lit(1)) > large).alias("_large")).filter("_large")
    rows = rows.select(key, order, value, bucket.alias("_bucket"))
    small = rows.join(F.broadcast(sizes), "_bucket", "left_anti")
    hot = rows.join(F.broadcast(sizes), "_bucket", "left_semi")
    return _whole_summary(small, key, order, value).unionByName(_block_summary(hot, key, order, value, block_size))


def _whole_summary(rows: DataFrame, key: str, order: str, value: str) -> DataFrame:
    """:func:`sequence_summary` with all rows of a key in one task."""
    in_key = Window.partitionBy(key).orderBy(order)
    return (
        rows.select(key, order, value)
        .withColumn("_prev", F.lag(F.struct(F.col(value).alias("v"))).over(in_key))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min(order).alias("first_order"),
            F.max(order).alias("last_order"),
            F.min_by(F.struct(F.col(value).alias("v")), F.col(order)).getField("v").alias("first_value"),
            F.max_by(F.struct(F.col(value).alias("v")), F.col(order)).getField("v").alias("last_value"),
            F.count_if(F.col("_prev").isNotNull() & ~F.col("_prev").getField("v").eqNullSafe(F.col(value))).alias("changes"),
        )
    )


def _block_summary(rows: DataFrame, key: str, order: str, value: str, block_size: int) -> DataFrame:
    """:func:`sequence_summary` with the rows of a key spread over tasks.

    A window over a whole key would send a hot key to one task.  The order column
    is cut into blocks of ``block_size`` consecutive values instead: each
    (key, block) group holds at most ``block_size`` rows and is summarised with a
    window in its own task; the per-block summaries (one row each) are then chained
    per key, comparing each block's first value with the previous block's last.
    Two shuffles in all, neither of which can hold more than one block of raw rows
    per group.
    """
    blocked = rows.select(key, order, value, F.floor(F.col(order) / F.lit(block_size)).alias("_block"))
    in_block = Window.partitionBy(key, "_block").orderBy(order)
    per_block = (
        blocked.withColumn("_prev", F.lag(value).over(in_block))
        .withColumn("_n", F.row_number().over(in_block))
        .groupBy(key, "_block")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(order).alias("_lo"),
            F.max(order).alias("_hi"),
            F.count_if((F.col("_n") > 1) & ~F.col("_prev").eqNullSafe(F.col(value))).alias("_inner"),
            F.min_by(F.struct(F.col(value).alias("v")), F.col(order)).alias("_first"),
            F.max_by(F.struct(F.col(value).alias("v")), F.col(order)).alias("_last"),
        )
    )
    across = Window.partitionBy(key).orderBy("_block")
    chained = per_block.withColumn("_prev_last", F.lag("_last").over(across)).withColumn(
        "_edge",
        (F.col("_prev_last").isNotNull() & ~F.col("_prev_last").getField("v").eqNullSafe(F.col("_first").getField("v"))).cast("int"),
    )
    return chained.groupBy(key).agg(
        F.sum("_rows").cast("bigint").alias("n"),
        F.min("_lo").alias("first_order"),
        F.max("_hi").alias("last_order"),
        F.min_by(F.col("_first"), F.col("_block")).getField("v").alias("first_value"),
        F.max_by(F.col("_last"), F.col("_block")).getField("v").alias("last_value"),
        (F.sum("_inner") + F.sum("_edge")).cast("bigint").alias("changes"),
    )


def document_write_history(writes: DataFrame, block_size: int = 1 << 24, large: int = LARGE_BUCKET) -> DataFrame:
    """Per document id: write count, first and last ``seq`` and category, category changes."""
    valid = valid_writes(writes).select("document_id", "seq", "category")
    summary = sequence_summary(valid, "document_id", "seq", "category", block_size, large)
    return summary.select(
        "document_id",
        F.col("n").alias("writes"),
        F.col("first_order").alias("first_seq"),
        F.col("last_order").alias("last_seq"),
        F.col("first_value").alias("first_category"),
        F.col("last_value").alias("last_category"),
        F.col("changes").alias("category_changes"),
    )
