"""Packing a lake's many small JSON Lines files into few Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schemas import LAKE_PARTITIONS
from ledgerlake.sources.lake import lake_scan
from ledgerlake.sources.versions import publish, read_version

#: Bytes of JSON text that go to one Parquet file.
FILE_BYTES = 1 << 28


def day_files(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """``(year, month, day, files)``: the files each day is packed into, by its size and never more than it has.

    Only names and sizes of the files are read.
    """
    files = spark.read.format("binaryFile").load(path).select(*LAKE_PARTITIONS, "length")
    wanted = F.greatest(F.least(F.ceil(F.sum("length") / file_bytes), F.count("*")), F.lit(1))
    return files.groupBy(*LAKE_PARTITIONS).agg(wanted.cast("int").alias("files"))


def lake_compact(spark: SparkSession, lake_path: str, compacted_path: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Publish the JSON lake at ``lake_path`` as Parquet at ``compacted_path`` and return it.

    Every readable line stays one row in its partition day, copies included; lines that
    aren't JSON objects stay in the source, where :func:`~ledgerlake.sources.lake.lake_rejects`
    lists them.  The lines of a day are dealt evenly to its files.  The source isn't changed,
    and readers see the new version once it is complete.
    """
    days = day_files(spark, lake_path, file_bytes).checkpoint()
    total = days.agg(F.sum("files")).first()[0] or 1
    lines = lake_scan(spark, lake_path, parse_times=True)
    dealt = lines.withColumn("_row", F.monotonically_increasing_id()).join(F.broadcast(days), LAKE_PARTITIONS)
    packed = dealt.withColumn("_file", F.pmod("_row", "files")).repartition(int(total), *LAKE_PARTITIONS, "_file")
    publish(packed.select(*lines.columns), compacted_path, LAKE_PARTITIONS)
    return read_version(spark, compacted_path).select(*lines.columns)
