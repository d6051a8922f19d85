"""Change capture from the keyed store's write log read as a stream.

The first write of a key (lowest ``seq``) is its ``INSERT``; later writes are
``MODIFY``.  Writes may arrive out of ``seq`` order, so a key's insert can turn out
to be a later arrival; the earlier-emitted row is then corrected to ``MODIFY``.

Each micro-batch runs as batch DataFrame jobs inside ``foreachBatch``:

* the batch's first write per key comes from a partial ``min_by`` aggregation
  (a hot key costs one row per task),
* the keys' earlier first writes come from a key ledger written by earlier
  batches (only keys present in the batch are read, through a semi-join),
* labels are joined back on the unique ``seq``.

Batch ``b`` writes its changes and its ledger updates to folders named by ``b`` in
overwrite mode and reads only folders of earlier batches, so a replayed batch
after a failure rewrites the same output: restarts neither repeat nor lose
changes.  :func:`resolved_changes` is the current change table: per ``seq``, a
correction to ``MODIFY`` wins.

Every ``compact_every`` batches the ledger is compacted: that batch also writes a
snapshot of every key's first write, and later batches read the latest snapshot
plus the few ledgers after it, not the whole history of small folders.  Snapshot
positions follow from the batch id alone, so a replay finds the same inputs.
"""

from __future__ import annotations

import posixpath

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators.keyed import valid_writes
from ledgerlake.streaming.common import apply_trigger, read_parquet_if_exists


class ChangeCapture:
    """Per-batch processing of the write log; ``root`` holds ``changes/`` and ``keys/``."""

    def __init__(self, root: str, compact_every: int = 50):
        self.changes_path = posixpath.join(root, "changes")
        self.keys_path = posixpath.join(root, "keys")
        self.snapshots_path = posixpath.join(root, "snapshots")
        self.compact_every = compact_every

    def _snapshot_through(self, batch_id: int) -> int | None:
        """Id of the last snapshot written at or before ``batch_id`` (every K-th batch ends one)."""
        last = ((batch_id + 1) // self.compact_every) * self.compact_every - 1
        return last if last >= 0 else None

    def _ledger(self, spark: SparkSession, through: int, snap: int | None) -> DataFrame | None:
        """First-write entries known after batch ``through``: snapshot ``snap`` plus the
        ledgers written after it, up to ``through``."""
        lower = -1 if snap is None else snap
        parts = []
        ledger = read_parquet_if_exists(spark, self.keys_path)
        if ledger is not None:
            parts.append(ledger.filter((F.col("batch_id") > lower) & (F.col("batch_id") <= through)).drop("batch_id"))
        if snap is not None:
            parts.append(spark.read.parquet(posixpath.join(self.snapshots_path, f"batch_id={snap}")))
        if not parts:
            return None
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _ledger_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """First write per key as known before ``batch_id``."""
        if batch_id <= 0:
            return None
        return self._ledger(spark, batch_id - 1, self._snapshot_through(batch_id - 1))

    def _earlier_firsts(self, spark: SparkSession, batch_id: int, keys: DataFrame) -> DataFrame | None:
        ledger = self._ledger_before(spark, batch_id)
        if ledger is None:
            return None
        return (
            ledger.join(keys, "document_id", "left_semi")
            .groupBy("document_id")
            .agg(F.min_by(F.struct("seq", "category"), F.col("seq")).alias("p"))
        )

    def _compact(self, spark: SparkSession, batch_id: int) -> None:
        """Write the snapshot ending at ``batch_id``: every key's first write so far."""
        ledger = self._ledger(spark, batch_id, self._snapshot_through(batch_id - 1))
        target = posixpath.join(self.snapshots_path, f"batch_id={batch_id}")
        if ledger is None:
            spark.createDataFrame([], "document_id string, seq bigint, category string").write.mode("overwrite").parquet(target)
            return
        snapshot = ledger.groupBy("document_id").agg(F.min_by(F.struct("seq", "category"), F.col("seq")).alias("p"))
        snapshot.select("document_id", F.col("p.seq").alias("seq"), F.col("p.category").alias("category")).write.mode(
            "overwrite"
        ).parquet(target)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        writes = valid_writes(batch).select("seq", "document_id", "category").dropDuplicates(["seq"])
        writes = writes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            firsts = writes.groupBy("document_id").agg(F.min_by(F.struct("seq", "category"), F.col("seq")).alias("b"))
            earlier = self._earlier_firsts(spark, batch_id, firsts.select("document_id"))
            if earlier is None:
                joined = firsts.withColumn("p", F.lit(None).cast("struct<seq:bigint,category:string>"))
            else:
                joined = firsts.join(earlier, "document_id", "left")
            joined = joined.persist(StorageLevel.MEMORY_AND_DISK)
            moved = F.col("p").isNull() | (F.col("b.seq") < F.col("p.seq"))
            first_seq = F.when(moved, F.col("b.seq")).otherwise(F.col("p.seq"))
            inserts = joined.select(first_seq.alias("seq"), F.lit(True).alias("_insert"))
            labelled = writes.join(inserts, "seq", "left").select(
                "seq",
                "document_id",
                F.when(F.col("_insert"), F.lit("INSERT")).otherwise(F.lit("MODIFY")).alias("event_name"),
                "category",
            )
            corrections = joined.filter(F.col("p").isNotNull() & (F.col("b.seq") < F.col("p.seq"))).select(
                F.col("p.seq").alias("seq"), "document_id", F.lit("MODIFY").alias("event_name"), F.col("p.category").alias("category")
            )
            labelled.unionByName(corrections).write.mode("overwrite").parquet(
                posixpath.join(self.changes_path, f"batch_id={batch_id}")
            )
            joined.filter(moved).select("document_id", F.col("b.seq").alias("seq"), F.col("b.category").alias("category")).write.mode(
                "overwrite"
            ).parquet(posixpath.join(self.keys_path, f"batch_id={batch_id}"))
            joined.unpersist()
        finally:
            writes.unpersist()
        if (batch_id + 1) % self.compact_every == 0:
            self._compact(spark, batch_id)


def start_change_capture(
    writes: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, compact_every: int = 50
) -> StreamingQuery:
    """Start change capture over a streaming DataFrame of document writes."""
    capture = ChangeCapture(root, compact_every)
    writer = writes.writeStream.foreachBatch(capture.process).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def resolved_changes(spark: SparkSession, root: str) -> DataFrame:
    """Current change table: one row per ``seq``; a later correction to ``MODIFY`` wins."""
    changes = spark.read.parquet(posixpath.join(root, "changes"))
    return changes.groupBy("seq").agg(
        F.any_value("document_id").alias("document_id"),
        F.when(F.max(F.col("event_name") == "MODIFY"), F.lit("MODIFY")).otherwise(F.lit("INSERT")).alias("event_name"),
        F.any_value("category").alias("category"),
    )
