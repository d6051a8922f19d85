"""Text quality as perplexity under a Kneser-Ney model of trusted text.

The model predicts each byte from the five before it: an interpolated modified Kneser-Ney
model of order 6 (Chen and Goodman, 1999), trained on trusted texts.  Text that reads unlike
them, such as markup debris, tables or shouting, has a high perplexity.  The limit differs by
language and length: it is the median of the trusted texts in that language and a margin
that shrinks with the square root of a text's bytes, as chance does.  The margin is wide
enough for nearly all trusted texts.  So very short ones, whose perplexity may be anything,
don't set the limit for long texts.  A fifth of the trusted texts is kept from training and
shows what is typical, since a model finds the texts it has learned too easy.

Counts live in tables that Spark splits by sequence.  Each order joins the counts of its
sequences with the totals of their contexts and with the estimates of the order below, so
every sequence that any document holds gets its probability, also one never seen in trusted
text.  Documents then look up their sequences: in a broadcast table when that is small, else
in blocks of text that are joined with just the sequences they hold.

Defined results: null and empty texts have no perplexity and are not kept; a language without
trusted text gets the limit of all trusted text; without any trusted text nothing is kept;
a document that is labelled more than once is trusted if all its labels say so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import fold
from ledgerlake.operators.models import ship_with_tasks

ORDER = 6
QUANTILE = 0.995
#: One trusted text in so many shows what is typical instead of training the model.
HELD_OUT = 5
#: Labels that are sent to all tasks; more are joined.
BROADCAST_LABELS = 2_000_000
#: Sequences whose probabilities are sent to all tasks (12 bytes each); more are joined.
BROADCAST_SEQUENCES = 6_000_000
#: Bytes of text that are split into sequences at a time, and that are joined with their probabilities at a time.
BLOCK, JOINED = 1 << 20, 1 << 25

ship_with_tasks(__name__)


def sequences(texts: pa.Array | pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(code, text)``: every byte with those before it as one number (the byte lowest), and the number of its text.

    Each text begins after ``ORDER - 1`` line ends.
    """
    head, parts, owners, size = b"\n" * (ORDER - 1), [], [], 0

    def block() -> tuple[np.ndarray, np.ndarray]:
        data, lengths = np.frombuffer(b"".join(parts), np.uint8).astype(np.int64), np.array([len(p) for p in parts])
        code = np.zeros(len(data), np.int64)
        for back in range(ORDER):
            code[back:] |= data[: len(data) - back] << 8 * back
        keep = np.ones(len(code), bool)
        keep[((np.cumsum(lengths) - lengths)[:, None] + np.arange(ORDER - 1)).ravel()] = False
        return code[keep], np.repeat(owners, lengths - ORDER + 1)

    for i, value in enumerate(texts):
        text = value.as_py() or b""
        for start in range(0, len(text), BLOCK):
            parts.append((text[start - ORDER + 1 : start] if start else head) + text[start : start + BLOCK])
            owners.append(i)
            size += len(parts[-1])
            if size > BLOCK:
                yield block()
                parts, owners, size = [], [], 0
    if parts:
        yield block()


def count_sequences(texts: DataFrame) -> DataFrame:
    """``(code, n)``: every sequence in ``texts(text, trained)``, and how often it occurs in the trained ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            trained = batch.column(1)
            for times, rows in ((1, trained), (0, pc.invert(trained))):
                for code, _ in sequences(batch.column(0).filter(rows)):
                    new, n = np.unique(code, return_counts=True)
                    codes, place = np.unique(np.r_[codes, new], return_inverse=True)
                    counts = np.bincount(place, np.r_[counts, n * times]).astype(np.int64)
            if len(codes) > BLOCK:
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "n"])
                codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], names=["code", "n"])

    rows = texts.select(F.col("text").cast("binary"), "trained").mapInArrow(count, "code long, n long")
    return rows.groupBy("code").agg(F.sum("n").alias("n"))


def last_bytes(code: str, size: int) -> Column:
    """A sequence without all but its last ``size`` bytes."""
    return F.col(code).bitwiseAND((1 << 8 * size) - 1)


def discounts(times: dict[int, int]) -> list[float]:
    """What is taken from counts of one, two and more, by how many sequences occur one to four times."""
    n = [max(times.get(i, 0), 1) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i) for i in (1, 2, 3)]


def sequence_probabilities(counts: DataFrame) -> DataFrame:
    """``(code, logp)``: the log probability of the last byte of each sequence in ``counts(code, n)``, given the others.

    Shorter sequences count how many different bytes come before them.
    """
    levels = {ORDER: counts.checkpoint()}
    for size in range(ORDER - 1, 0, -1):
        levels[size] = levels[size + 1].groupBy(last_bytes("code", size).alias("code")).agg(F.count_if(F.col("n") > 0).alias("n")).checkpoint()
    times: dict[int, dict[int, int]] = {size: {} for size in levels}
    for size, level in levels.items():
        for row in level.where("n between 1 and 4").groupBy("n").count().collect():
            times[size][row.n] = row["count"]

    below = None
    for size in range(1, ORDER + 1):
        one, two, more = discounts(times[size])
        n = F.col("n")
        taken = F.when(n == 1, one).when(n == 2, two).when(n > 2, more).otherwise(0.0)
        level = levels[size].select("code", F.shiftright("code", 8).alias("context"), n, taken.alias("taken"))
        contexts = level.where(n > 0).groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("spare"))
        level = level.join(contexts, "context", "left")
        if below is None:
            level = level.withColumn("shorter", F.lit(1 / 256))
        else:
            level = level.withColumn("suffix", last_bytes("code", size - 1)).join(below.toDF("suffix", "shorter"), "suffix")
        own = (n - F.col("taken") + F.col("spare") * F.col("shorter")) / F.col("total")
        below = level.select("code", F.coalesce(own, "shorter").alias("p"))
    return below.select("code", F.log("p").alias("logp"))


def _perplexities(texts: pa.Array | pa.ChunkedArray, codes: np.ndarray, logp: np.ndarray) -> pa.Array:
    """The perplexity per byte of each text, from the sorted ``codes`` and their log probabilities."""
    total, size = np.zeros(len(texts)), np.zeros(len(texts))
    for code, owner in sequences(texts):
        different, which = np.unique(code, return_inverse=True)  # most of them repeat
        total += np.bincount(owner, logp[np.searchsorted(codes, different)][which], len(texts))
        size += np.bincount(owner, minlength=len(texts))
    return pa.array(np.exp(-total / np.maximum(size, 1)), mask=size == 0)


def with_perplexity(texts: DataFrame, model: DataFrame, broadcast: int = BROADCAST_SEQUENCES) -> DataFrame:
    """``texts`` with its ``perplexity`` in place of ``text``; ``model`` has all sequences of the texts."""
    others = [c for c in texts.columns if c != "text"]
    texts, model = texts.withColumn("text", F.col("text").cast("binary")), model.checkpoint()
    if model.count() <= broadcast:
        table = model.select("code", F.col("logp").cast("float")).orderBy("code").toArrow()
        shared = texts.sparkSession.sparkContext.broadcast([c.to_numpy() for c in table.columns])
        value = F.arrow_udf(lambda t: _perplexities(t, *shared.value), "double").asNondeterministic()
        return texts.select(*others, value("text").alias("perplexity"))

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = texts.withColumn("block", F.pmod(F.xxhash64(*texts.columns), F.lit(size // JOINED + 1)))

    def held(block: pa.Table) -> pa.Table:
        codes = np.zeros(0, np.int64)
        for code, _ in sequences(block["text"]):
            codes = np.union1d(codes, code)
        return pa.table({"block": pa.repeat(block["block"][0], len(codes)), "code": codes})

    def joined(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("code")
        values = _perplexities(block["text"], found["code"].to_numpy(), found["logp"].to_numpy())
        return pa.table([*(block[c] for c in others), values], names=[*others, "perplexity"])

    wanted = dealt.select("block", "text").groupBy("block").applyInArrow(held, "block long, code long").join(model, "code")
    schema = texts.select(*others, F.lit(0.0).alias("perplexity")).schema
    for field in schema:
        field.nullable = True
    return dealt.groupBy("block").cogroup(wanted.groupBy("block")).applyInArrow(joined, schema)


def classify_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                     quality: str = "quality", quantile: float = QUANTILE) -> DataFrame:
    """``(doc_id, lang, trusted, perplexity, threshold, kept)`` for every row of ``docs``.

    ``labels`` has ``quality`` 1 for trusted documents.
    """
    good = labels.groupBy(F.col(doc_id).alias("doc_id")).agg(F.min(quality).alias("quality")).where("quality = 1 and doc_id is not null")
    good = good.select("doc_id", F.lit(True).alias("trusted")).checkpoint()
    if good.count() <= BROADCAST_LABELS:
        good = F.broadcast(good)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(text).alias("text")).join(good, "doc_id", "left")
    trusted_, sets_limit = F.coalesce("trusted", F.lit(False)), fold("doc_id", HELD_OUT) == 0
    rows = rows.select("doc_id", "lang", trusted_.alias("trusted"), F.octet_length("text").alias("size"), "text")
    counts = count_sequences(rows.select("text", (F.col("trusted") & ~sets_limit).alias("trained"))).checkpoint()
    if counts.where("n > 0").isEmpty():
        scored = rows.withColumn("perplexity", F.lit(None).cast("double")).drop("text")
    else:
        scored = with_perplexity(rows, sequence_probabilities(counts)).checkpoint()

    def at(share: float, value: Column) -> Column:
        return F.percentile_approx(value, share, 10_000)

    # Unlearned texts show what is typical; the margin also leaves room for the learned ones.
    level, root = F.log("perplexity"), F.sqrt("size")
    trusted = scored.where("trusted and perplexity is not null").withColumn("unlearned", sets_limit)
    median = F.coalesce(at(0.5, F.when(F.col("unlearned"), level)), at(0.5, level)).alias("typical")

    def margin_of(typical: Column) -> Column:
        excess = (level - typical) * root
        return F.greatest(at(quantile, F.when(F.col("unlearned"), excess)), at(quantile, excess)).alias("margin")

    typical = trusted.groupBy(F.col("lang").alias("of_lang")).agg(median)
    by_lang = trusted.join(typical, F.col("lang").eqNullSafe(F.col("of_lang"))).groupBy("of_lang", "typical").agg(margin_of(F.col("typical")))
    middle = trusted.agg(median).first()[0]
    margin = trusted.agg(margin_of(F.lit(middle).cast("double"))).first()[0]
    own = F.coalesce("typical", F.lit(middle).cast("double")) + F.coalesce("margin", F.lit(margin).cast("double")) / root
    threshold = F.when(F.col("size") > 0, F.exp(own))
    return scored.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang")), "left").select(
        "doc_id", "lang", "trusted", "perplexity", threshold.alias("threshold"),
        F.coalesce(F.col("perplexity") <= threshold * (1 + 1e-9), F.lit(False)).alias("kept"),
    )
