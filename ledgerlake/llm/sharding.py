"""Sharding by rendezvous hashing.

Every shard draws a pseudo-random score for every key, and a record goes to the shard
with the best one.  The key and the list of shards alone decide, so a record keeps its
shard from run to run, and when a shard is added only the records that prefer it move,
all of them into it.  A shard of weight 2 gets twice the records of one of weight 1
(weighted rendezvous hashing: the score is ``-ln(u) / weight``, the smallest wins).

All of it is built-in expressions: no Python runs on the executors.

Defined results: records with a null key share one shard, records that repeat a key
share theirs; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import free_name

#: Parts into which each shard's records are dealt to be numbered side by side; there
#: are at most shards x PARTS offsets.
PARTS = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of ``key`` among shards of these weights."""
    if not weights or min(weights) <= 0:
        raise ValueError("shards need positive weights")

    def score(shard: int) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(u) / float(weights[shard])).alias("score"), F.lit(shard).alias("shard"))

    if len(weights) == 1:
        return F.lit(0)
    return F.least(*(score(i) for i in range(len(weights))))["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], name: str = "shard") -> DataFrame:
    """``rows`` with the column ``name``, the shard of each row's ``key``."""
    return rows.withColumn(name, rendezvous_shard(F.col(key), weights))


def number_within(rows: DataFrame, group: str, order: list[str], name: str = "slot") -> DataFrame:
    """``rows`` with a gapless number from 0 within each ``group``.

    A group of any size is numbered by many tasks: its rows are dealt into ``PARTS``
    by a hash of ``order``, each part is numbered by itself, and the sizes of the parts
    before it are added.  Rows that agree in all of ``order`` are numbered in any order.
    """
    part, ahead, size = (free_name(rows, n) for n in ("part", "ahead", "size_of_part"))
    dealt = rows.withColumn(part, F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy(group, part).agg(F.count("*").alias(size))
        .select(group, part, F.coalesce(F.sum(size).over(earlier), F.lit(0)).alias(ahead))
    )
    place = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return dealt.withColumn(name, place.cast("long")).join(offsets, [group, part]).withColumn(
        name, F.col(name) + F.col(ahead)
    ).drop(part, ahead)
