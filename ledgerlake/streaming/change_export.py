"""Export inserted documents from the change stream into the JSON Lines lake.

Only exact ``INSERT`` changes are exported, each as one lake line with its
attributes unwrapped, under the UTC day of its arrival.  The file sink commits
every micro-batch through its metadata log, so a restart from the checkpoint
neither skips nor repeats a batch, and a micro-batch without inserts writes no
file.  A redelivered change (same ``seq``) is exported once, however late any change
arrives.

The entities of a line are a nested object, so the lake reads back both as the text
that was exported and as the entity map that the reports use.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState

from ledgerlake.operators.changes import EXPORT_COLUMNS, export_lines, inserts_only
from ledgerlake.operators.models import ship_with_tasks
from ledgerlake.schemas import EXPORTED_LINE, LAKE_PARTITIONS
from ledgerlake.streaming.common import apply_trigger

#: Sequence numbers that share one bitmap of the stream's state.
SEQ_BITS = 14
SEQ_BLOCK = 1 << SEQ_BITS


def _unseen(block: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The rows of a block of sequence numbers that were not exported yet; ``state`` is a bitmap of those that were."""
    seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(SEQ_BLOCK, np.uint8)
    for rows in batches:
        place = rows["seq"].to_numpy() % SEQ_BLOCK
        new = (seen[place] == 0) & ~rows["seq"].duplicated().to_numpy()
        seen[place] = 1
        yield rows[new].drop(columns="block")
    state.update((np.packbits(seen).tobytes(),))


def exported_lines(changes: DataFrame, redelivery_window: str | None = None) -> DataFrame:
    """Lake lines of a change stream as JSON text, each ``seq`` once.

    The stream remembers every ``seq`` it exported, about one bit for each.  With a
    ``redelivery_window`` it remembers each for that long after its arrival time instead, which
    bounds the state but loses changes that arrive later than that.
    """
    inserts = inserts_only(changes)
    if redelivery_window is not None:
        return json_lines(export_lines(inserts.withWatermark("arrived_at", redelivery_window).dropDuplicatesWithinWatermark(["seq"])))
    ship_with_tasks(__name__)
    lines = json_lines(export_lines(inserts, "seq"))
    new = lines.withColumn("block", F.shiftright("seq", SEQ_BITS)).groupBy("block").applyInPandasWithState(
        _unseen, lines.schema, "seen binary", "append", "NoTimeout"
    )
    # One file per day and million changes, however many tasks hold the state.
    dealt = new.select("value", *LAKE_PARTITIONS, F.shiftright("seq", 20).alias("slice")).repartition(*LAKE_PARTITIONS, "slice")
    return dealt.drop("slice")


def json_lines(lines: DataFrame) -> DataFrame:
    """Lake lines as JSON text in ``value``, with the entities as a nested object, and the partition columns.

    Line breaks in the entities' text can only stand between JSON members, and become spaces.
    """
    passed = [c for c in lines.columns if c in ("seq", *LAKE_PARTITIONS)]
    rest = [c for c in lines.columns if c != "entities" and c not in passed]
    text = F.to_json(F.struct(*rest))
    valid = F.get_json_object("entities", "$").isNotNull()
    entities = F.when(valid, F.regexp_replace("entities", r"[\r\n]", " ")).otherwise(F.to_json(F.array("entities")).substr(F.lit(2), F.length(F.to_json(F.array("entities"))) - 2))
    comma = F.when(text == "{}", "").otherwise(",")
    whole = F.concat(F.expr("substr(line, 1, length(line) - 1)"), comma, F.lit('"entities":'), entities, F.lit("}"))
    return lines.withColumn("line", text).select(
        F.when(F.col("entities").isNull(), F.col("line")).otherwise(whole).alias("value"), *passed
    )


def start_change_export(
    changes: DataFrame,
    lake_path: str,
    checkpoint: str,
    redelivery_window: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the export of ``changes`` (a streaming DataFrame) into ``lake_path``."""
    writer = (
        exported_lines(changes, redelivery_window)
        .writeStream.format("text")
        .partitionBy(*LAKE_PARTITIONS)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return apply_trigger(writer, trigger).start(lake_path)


def change_export_backfill(changes: DataFrame, lake_path: str) -> None:
    """Batch export of every insert of a change table (the stream never backfills).

    Partitions are overwritten dynamically, so rerunning leaves the same lines and
    days without exported inserts are untouched.
    """
    # Rebalanced by day: adaptive execution sizes the files of each day folder
    # (splitting a big day, merging small ones) instead of one file per task and day.
    lines = json_lines(export_lines(inserts_only(changes).dropDuplicates(["seq"]))).hint("rebalance", *LAKE_PARTITIONS)
    (
        lines.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LAKE_PARTITIONS)
        .text(lake_path)
    )


def read_exported(spark, lake_path: str) -> DataFrame:
    """Read an exported lake back with its declared schema (committed files only)."""
    from pyspark.sql import types as T

    schema = T.StructType(EXPORTED_LINE.fields + [T.StructField(c, T.IntegerType()) for c in LAKE_PARTITIONS])
    return spark.read.schema(schema).json(lake_path).select(*EXPORT_COLUMNS, *[F.col(c) for c in LAKE_PARTITIONS])
