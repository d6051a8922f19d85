"""Log probabilities of texts by single words, the base that language models are held against.

Words lie between ASCII white space, A-Z count as a-z, and every text has an end mark that
counts as a word.  Words are shuffled as 64-bit hashes.  The counts of frequent words, of
which there are few in any amount of text, are sent to all tasks, where each text sums
them up; so only rare words are joined with their counts, at one row a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import word_pieces
from ledgerlake.operators.models import ship_with_tasks

#: Added to each word's count; unknown words get this alone.
ADDED = 0.1
#: A word is frequent if it makes up this part of the training words, so there are at most as many frequent words.
FREQUENT = 1 << 20
#: Words that are counted at a time.
COUNTED = 1 << 17

ship_with_tasks(__name__, "ledgerlake.llm.common")


def _hashed_words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(words, owner)``: the hash and the text of every word, those of some texts at a time."""
    words, owners, size = [], [], 0
    for i, text in enumerate(texts):
        for piece in word_pieces((text.as_py() or b"").lower()):
            words.append(np.fromiter(map(xxhash.xxh64_intdigest, piece), np.uint64, len(piece)).view(np.int64))
            owners.append(i)
            size += len(piece)
            if size >= COUNTED:
                yield np.concatenate(words), np.repeat(owners, [*map(len, words)])
                words, owners, size = [], [], 0
    if words:
        yield np.concatenate(words), np.repeat(owners, [*map(len, words)])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words, _ in _hashed_words(batch.column(0)):
            yield pa.RecordBatch.from_arrays([*map(pa.array, np.unique(words, return_counts=True))], names=["word", "n"])


def _score_words(batches: Iterator[pa.RecordBatch], frequent: np.ndarray, log_frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A row for each text with the sums over its ``frequent`` words, which are sorted, and one for each of its other words."""
    names = ["key", "word", "n", "texts", "n_known", "score"]
    for batch in batches:
        keys, size = batch.column(0).to_numpy(), batch.num_rows
        n_known, sums = np.zeros(size, np.int64), np.zeros(size)
        for words, owner in _hashed_words(batch.column(1)):
            place = np.searchsorted(frequent, words)
            found = place < len(frequent)
            found[found] = frequent[place[found]] == words[found]
            n_known += np.bincount(owner[found], minlength=size)
            sums += np.bincount(owner[found], log_frequent[place[found]], size)
            rare, which = np.unique(words[~found], return_inverse=True)
            pairs, n = np.unique(owner[~found] * len(rare) + which, return_counts=True)
            none = np.zeros(len(pairs), np.int64)
            columns = [keys[pairs // max(1, len(rare))], rare[pairs % max(1, len(rare))], n, none, none, none.astype(float)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
        # These rows hold no word (n is 0): the numbers in its place only spread them over the tasks of a join.
        columns = [keys, np.arange(size), np.zeros(size, np.int64), np.ones(size, np.int64), n_known, sums]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)


def word_scores(texts: DataFrame, train: Column, frequent: int = FREQUENT) -> tuple[DataFrame, int]:
    """``(key, n_known, base_score)`` for the rows of ``texts(key, text)``, and the number of training words.

    ``key`` is a number that only equal texts share; they are learned from as often as
    they occur, and scored once.
    """
    counts = (
        texts.where(train).select(F.col("text").cast("binary")).mapInArrow(_count_words, "word long, n long")
        .groupBy("word").agg(F.sum("n").alias("c")).checkpoint()
    )
    ends = texts.where(train).count()
    words, different = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    total, vocabulary = words + ends, different + (ends > 0)

    def log_p(count: Column) -> Column:
        return F.log10((count + ADDED) / (total + ADDED * (vocabulary + 1)))

    is_frequent = F.col("c") * frequent >= words
    table = counts.where(is_frequent).select("word", log_p(F.col("c"))).orderBy("word").toArrow()
    shared = texts.sparkSession.sparkContext.broadcast([c.to_numpy() for c in table.columns])

    rows = texts.select("key", F.col("text").cast("binary")).mapInArrow(
        lambda batches: _score_words(batches, *shared.value), "key long, word long, n long, texts long, n_known long, score double"
    )
    scores = (
        rows.join(counts.where(~is_frequent), "word", "left")
        .groupBy("key")
        .agg(F.sum("texts").alias("texts"),
             F.sum(F.col("n_known") + F.when(F.col("c") > 0, F.col("n")).otherwise(0)).alias("n_known"),
             F.sum(F.col("score") + F.col("n") * log_p(F.coalesce("c", F.lit(0)))).alias("score"))
    )
    return scores.select(
        "key", (F.col("n_known") / F.col("texts") + int(ends > 0)).cast("long").alias("n_known"),
        (F.col("score") / F.col("texts") + log_p(F.lit(ends))).alias("base_score"),
    ), total
