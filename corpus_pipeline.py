"""From raw documents to training shards.

Five stages, each an operator of :mod:`ledgerlake.llm`: documents without a language go,
near duplicates go but for one of each group, documents that contain benchmark passages
go, the sources are mixed to their target weights, and the result is dealt into shards.
Every stage is written as Parquet in the shared work folder before the next one reads it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import decontamination, language_id, mixing, sharding, simhash
from ledgerlake.llm.common import free_name
from ledgerlake.llm.jobs import SHARDS
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that have a language, as learned from those with a ``lang``; without any, all that have letters."""
    return language_id.in_known_language(docs, language_id.train_profiles(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each_group(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the benchmark items do not contaminate."""
    return decontamination.remove_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents repeated so that the sources have their target weights."""
    names = {n: free_name(docs, n) for n in ("pass_no", "block", "weight")}
    return mixing.mix_sources(docs, **names).drop(*names.values())


def deal_into_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with their shard."""
    return sharding.assign_shards(docs, "doc_id", [1.0] * SHARDS, free_name(docs, "shard"))


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("source mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_dir(spark, "corpus_pipeline", sf_dir, fresh=True)
    for number, (_, stage) in enumerate(STAGES):
        path = posixpath.join(folder, f"stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
