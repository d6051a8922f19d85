"""Document processing over a stream of storage notifications.

Each micro-batch of events runs the batch flow
(:func:`ledgerlake.operators.processing.process_documents`) against the reply
tables, inside ``foreachBatch``.  Batch ``b`` writes its outcomes (partitioned by
``accepted``; the rejected part is the quarantine) to a folder named by ``b`` in
overwrite mode, and a one-row ledger of the highest sequence number it used.
New sequence numbers start after the earlier writes and the ledgers of batches
before ``b`` only, so a replayed batch after a failure produces the same
numbering and overwrites its own output: restarts neither lose nor repeat work.
A notification delivered again in a later batch is not processed again: the stream
remembers every event id, in state that grows with the history.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlake.operators import processing
from ledgerlake.operators.keyed import current_documents
from ledgerlake.streaming.common import apply_trigger, read_parquet_if_exists


class DocumentProcessing:
    """Per-batch processing; outputs live under ``root``."""

    def __init__(
        self,
        root: str,
        ocr_responses: DataFrame,
        extractor_replies: DataFrame,
        classifier_replies: DataFrame,
        writes: DataFrame,
        bucket: str,
        clock=None,
        on_error: str = "quarantine",
    ):
        self.outcomes_path = posixpath.join(root, "outcomes")
        self.ledger_path = posixpath.join(root, "seq_ledger")
        self.ocr_responses = ocr_responses
        self.extractor_replies = extractor_replies
        self.classifier_replies = classifier_replies
        self.writes = writes
        self.bucket = bucket
        self.clock = clock or (lambda: dt.datetime.now(dt.timezone.utc))
        self.on_error = on_error
        self._base = None

    def _seq_base(self, spark: SparkSession, batch_id: int) -> int:
        if self._base is None:
            top = self.writes.agg(F.max("seq")).first()[0]
            self._base = 0 if top is None else int(top) + 1
        ledger = read_parquet_if_exists(spark, self.ledger_path)
        if ledger is None:
            return self._base
        top = ledger.filter(F.col("batch_id") < batch_id).agg(F.max("max_seq")).first()[0]
        return self._base if top is None else max(self._base, int(top) + 1)

    def process(self, events: DataFrame, batch_id: int) -> None:
        events = events.persist()  # read twice; the stream's duplicates are looked up once
        try:
            self._process(events, batch_id)
        finally:
            events.unpersist()

    def _process(self, events: DataFrame, batch_id: int) -> None:
        spark = events.sparkSession
        base = self._seq_base(spark, batch_id)
        low = events.agg(F.min("event_id")).first()[0]
        outcomes = processing.process_documents(
            events,
            self.ocr_responses,
            self.extractor_replies,
            self.classifier_replies,
            self.bucket,
            self.clock(),
            base,
            self.on_error,
            0 if low is None else int(low),
        )
        target = posixpath.join(self.outcomes_path, f"batch_id={batch_id}")
        outcomes.write.mode("overwrite").partitionBy("accepted").parquet(target)
        written = spark.read.parquet(target)
        written.agg(F.max("seq").alias("max_seq")).write.mode("overwrite").parquet(
            posixpath.join(self.ledger_path, f"batch_id={batch_id}")
        )


def start_document_processing(events: DataFrame, processor: DocumentProcessing, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start processing a streaming DataFrame of storage notifications, each event id once."""
    writer = events.dropDuplicates(["event_id"]).writeStream.foreachBatch(processor.process).option("checkpointLocation", checkpoint)
    return apply_trigger(writer, trigger).start()


def processed_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcomes of all processed batches."""
    outcomes = spark.read.parquet(posixpath.join(root, "outcomes"))
    return outcomes.withColumn("accepted", F.col("accepted").cast("boolean"))


def current_table(spark: SparkSession, root: str, writes: DataFrame) -> DataFrame:
    """The keyed table after the stream's writes: earlier writes plus accepted outcomes."""
    return current_documents(writes.unionByName(processing.new_writes(processed_outcomes(spark, root))))


def save_current_table(spark: SparkSession, root: str, writes: DataFrame) -> DataFrame:
    """Write :func:`current_table` to ``root/current`` and return it as stored.

    Run it after a stream has stopped, or as often as readers need a fresh table: saving
    the whole table in every micro-batch would cost a pass over it each time.
    """
    path = posixpath.join(root, "current")
    current_table(spark, root, writes).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
