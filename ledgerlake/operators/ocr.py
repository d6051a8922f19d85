"""Text-detection output: words, boxes and token documents.

A response is an ordered list of blocks (a page, then per line a ``LINE`` block
followed by its ``WORD`` blocks).  Only ``WORD`` blocks count.  Boxes are fractions
of the page; they become integer corners on a 0-1000 grid, summed first, then
scaled, then truncated toward zero, with no clamping.

Everything stays nested per response (``filter`` and ``transform`` on the block
array), so assembling token documents needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.models import RetryPolicy, run_model
from ledgerlake.operators.recognizers import BLOCKS, text_layer_recognizer

GRID = 1000


def word_blocks(blocks: Column) -> Column:
    """The ``WORD`` blocks of a response, in order; empty for null blocks."""
    return F.filter(F.coalesce(blocks, F.array()), lambda b: b.getField("BlockType") == "WORD")


def grid_box(left: Column, top: Column, width: Column, height: Column, scale: int = GRID) -> Column:
    """``[x0, y0, x1, y1]`` on the integer grid, truncated toward zero.

    A corrupt fraction far outside the page gives a null corner instead of failing
    the job (the cast is a ``try_cast``).
    """
    s = F.lit(float(scale))
    return F.array(
        (left * s).try_cast("int"),
        (top * s).try_cast("int"),
        ((left + width) * s).try_cast("int"),
        ((top + height) * s).try_cast("int"),
    )


def _block_box(block: Column) -> Column:
    box = block.getField("Geometry").getField("BoundingBox")
    return grid_box(box.getField("Left"), box.getField("Top"), box.getField("Width"), box.getField("Height"))


def ocr_words(responses: DataFrame) -> DataFrame:
    """One row per recognised word: position among the words, text and fractional box."""
    exploded = responses.select("s3_key", F.posexplode(word_blocks(F.col("blocks"))).alias("pos", "b"))
    box = F.col("b").getField("Geometry").getField("BoundingBox")
    return exploded.select(
        "s3_key",
        F.col("pos").cast("int").alias("pos"),
        F.col("b").getField("Text").alias("word"),
        box.getField("Left").alias("left"),
        box.getField("Top").alias("top"),
        box.getField("Width").alias("width"),
        box.getField("Height").alias("height"),
    )


def bbox_normalize(words: DataFrame) -> DataFrame:
    """Add ``bbox``, the word's box on the 0-1000 grid."""
    return words.withColumn("bbox", grid_box(F.col("left"), F.col("top"), F.col("width"), F.col("height")))


def ocr_assemble(responses: DataFrame) -> DataFrame:
    """One token document per response: ordered words, aligned boxes and the word count."""
    words = word_blocks(F.col("blocks"))
    return responses.select(
        "s3_key",
        "s3_bucket",
        F.transform(words, lambda b: b.getField("Text")).alias("words"),
        F.transform(words, _block_box).alias("bboxes"),
        F.size(words).cast("int").alias("n_words"),
    )


def assemble_words(words: DataFrame, responses: DataFrame | None = None) -> DataFrame:
    """Token documents from the long form (one row per word with ``pos`` and ``bbox``).

    Words are grouped per response and put back in ``pos`` order; a group is one
    document's words, bounded by the size of a page.  With ``responses`` given,
    documents without words keep a row with empty lists.
    """
    grouped = words.groupBy("s3_key").agg(
        F.array_sort(F.collect_list(F.struct("pos", "word", "bbox"))).alias("_w")
    )
    docs = grouped.select(
        "s3_key",
        F.transform("_w", lambda w: w.getField("word")).alias("words"),
        F.transform("_w", lambda w: w.getField("bbox")).alias("bboxes"),
    )
    if responses is not None:
        docs = responses.select("s3_key", "s3_bucket").join(docs, "s3_key", "left").select(
            "s3_key",
            "s3_bucket",
            F.coalesce("words", F.array().cast("array<string>")).alias("words"),
            F.coalesce("bboxes", F.array().cast("array<array<int>>")).alias("bboxes"),
        )
    return docs.withColumn("n_words", F.size("words").cast("int"))


def ocr_empty_gate(docs: DataFrame) -> DataFrame:
    """Status 400 for documents without words (they skip extraction), else 200."""
    n = F.coalesce(F.size(word_blocks(F.col("blocks"))), F.lit(0)).cast("int")
    return docs.select("s3_key", n.alias("n_words"), F.when(n == 0, F.lit(400)).otherwise(F.lit(200)).alias("status"))


def ocr_batch(documents: DataFrame, factory=None, policy: RetryPolicy | None = None, key: str = "key", content: str = "content") -> DataFrame:
    """Run a recognizer over a table of documents: one block response per document.

    ``factory()`` returns ``recognizer(content_bytes) -> blocks`` and is called once per
    task (default: :func:`ledgerlake.operators.recognizers.text_layer_recognizer`).
    A document whose recognition fails after the retries keeps its row with null
    ``blocks`` and the ``error``.
    """
    scored = run_model(
        documents.select(key, content),
        factory or text_layer_recognizer,
        [content],
        "blocks",
        BLOCKS,
        policy or RetryPolicy(),
    )
    return scored.select(
        F.col(key).alias("s3_key"),
        "blocks",
        F.size(word_blocks(F.col("blocks"))).cast("int").alias("n_words"),
        "attempts",
        "error",
    )
