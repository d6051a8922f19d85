"""Ready jobs of ``(spark, source_dir)`` over the tables of a text corpus.

``source_dir`` holds ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id,
text), ``embeddings`` (vec_id, embedding, label) and ``labels`` (doc_id, quality) as
Parquet.  Each job reads the columns it needs, applies one operator to every row and
returns a digest of the result that can be checked or joined back by ``doc_id``.
"""

from __future__ import annotations

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import (
    context_tree, credentials, decontamination, language_id, mixing, periodic_runs, personal_data, quality,
    sharding, simhash, token_store, vector_dedup, whitening, word_model,
)
from ledgerlake.llm.common import fold
from ledgerlake.session import work_dir
from ledgerlake.sources.tables import read_table

#: Shards of equal weight that the sharding job fills.
SHARDS = 8


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    trained = language_id.train_profiles(docs.where(~held_out))
    return language_id.identify_language(docs.select("doc_id", "text"), trained).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint (hexadecimal) and group of near duplicates of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_overlap(docs, read_table(spark, source_dir, "benchmark"))
    items = F.col("overlap.items")
    return found.select(
        "doc_id", "overlap.n_words", "overlap.n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        "overlap.contaminated", F.col("overlap.longest").alias("longest_match"),
    )


def mixed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents in the order and number in which the mixed corpus reads them."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(docs).select("doc_id", "source", "pass_no", "block", "weight")


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and place in it of every document, and its shard if there were one more."""
    rows = read_table(spark, source_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    rows = sharding.assign_shards(rows, "doc_id", [1.0] * SHARDS)
    rows = sharding.assign_shards(rows, "doc_id", [1.0] * (SHARDS + 1), "grown_shard")
    return sharding.number_within(rows, "shard", ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def tokenized_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every document in a token store written from all texts.

    The tokenizer is ``word_bpe_49k.json`` in ``tokenizer_dir`` (default: the environment
    variable TOKENIZER_DIR); token 1 ends each document.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = work_dir(spark, "token_store", source_dir, fresh=True)
    token_store.write_tokens(read_table(spark, source_dir, "documents"), path, tokenizer, end_id=1)
    return token_store.stored_documents(spark, path)


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Direct links and group of near duplicates of every embedding."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def _span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts of the spans of ``kinds`` in ``base``, a digest of them, and all ``spans`` as text."""
    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds), F.sha2(joined("base").cast("binary"), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the strict kinds and all spans of personal data of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return _span_digest(personal_data.find_personal_data(docs), ["email", "ip", "card", "phone"])


def credential_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the strong kinds and all spans of leaked credentials of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return _span_digest(credentials.find_credentials(docs), credentials.STRONG)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first principal components of every embedding, scaled to unit variance."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "embedding")
    return whitening.whiten_vectors(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))


def run_digest(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of every document, its longest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs.collapse_runs(docs.select("doc_id", "text"))
    # The longest run; of equally long ones the first, then the one with the shorter period.
    rank = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", rank).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
        F.floor(-1000 * F.col("longest.length") / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log10 probability of every text by the context tree and, to compare, by its single words.

    Both learn from the same nine tenths of the documents.
    """
    train = fold("doc_id", 10) != 0
    texts = read_table(spark, source_dir, "documents").select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    base, train_tokens = word_model.word_scores(texts, train)
    return context_tree.score_texts(texts, train).join(base, "key").select(
        "doc_id", (~train).alias("held_out"), (F.col("n_words") + 1).alias("n_tokens"), "n_known",
        F.lit(train_tokens).cast("long").alias("train_tokens"), "base_score", "score",
        (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled as good, and whether it is kept."""
    return quality.classify_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
