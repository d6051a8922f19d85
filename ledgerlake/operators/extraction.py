"""Entity extraction from token documents (words and their grid boxes) with a model.

:func:`model_extract` runs a user model through :func:`ledgerlake.operators.models.run_model`;
its JSON reply is read like any extractor reply and gives an entity map.

:func:`layout_model` is the built-in model: words are grouped into lines by vertical
position, the first line is the company (a leading ``RECEIPT`` heading is skipped), the
next line the address, and the total is the tokens after ``TOTAL`` on the last line that
has one (a ``SUB TOTAL`` line does not count).  These are simple layout heuristics, not a
trained model.

Documents without words get status 400 and are not extracted.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.entities import entity_text
from ledgerlake.operators.entities import resolve_entities
from ledgerlake.operators.models import RetryPolicy, adapt, run_model


def _lines(words: list, bboxes: list) -> list[list[str]]:
    """The words by line: a new line starts where the middle of a box moves by over half a box height."""
    lines: list[list[str]] = []
    middle = height = None
    for word, (_, top, _, bottom) in zip(words, bboxes):
        known = top is not None and bottom is not None
        last, middle = middle, (top + bottom) / 2 if known else None
        last_height, height = height, bottom - top if known else None
        moved = None not in (last, middle) and abs(middle - last) > 0.5 * max(height, last_height, 1)
        if not lines or moved:
            lines.append([])
        if word is not None:
            lines[-1].append(word)
    return lines


def layout_entities(words: list, bboxes: list) -> dict:
    """The reply of the layout rules: the entities that were found, each a list of tokens."""
    lines = _lines(words, bboxes)
    total = []
    for line in lines:
        upper = [token.upper() for token in line]
        at = upper.index("TOTAL") if "TOTAL" in upper else -1
        if at == 0 or at > 0 and upper[at - 1] != "SUB":
            total = line[at + 1 :]
    if lines and " ".join(lines[0]).upper() == "RECEIPT":
        lines = lines[1:]
    company, address = (lines + [[], []])[:2]
    found = {"company": company, "total": total, "address": address}
    return {"entities": {name: tokens for name, tokens in found.items() if tokens}}


def layout_model() -> Callable:
    """Factory of the built-in layout model."""
    return layout_entities


class _JsonReplies:
    """Wraps a model so that its reply is JSON text; input arrays become lists, missing words and corners None."""

    def __init__(self, factory: Callable[[], Callable]):
        self.factory = factory

    def __call__(self):
        def plain(words, bboxes):
            boxes = [[None if v is None or v != v else int(v) for v in box] for box in bboxes]
            return [None if w is None else str(w) for w in words], boxes

        return adapt(self.factory(), plain, lambda out: out if isinstance(out, str) else json.dumps(out))


def model_extract(token_docs: DataFrame, factory: Callable[[], Callable], policy: RetryPolicy = RetryPolicy()) -> DataFrame:
    """Extract with a user model ``model(words, bboxes) -> reply``; documents without words are skipped.

    Adds ``response`` (the reply as JSON text), ``attempts``, ``error``, ``status``
    (400 without words, 500 when the model failed, else 200) and ``entities``.
    """
    n = F.coalesce(F.size("words"), F.lit(0))
    staged = token_docs.withColumn("_empty", n == 0)
    scored = run_model(staged, _JsonReplies(factory), ["words", "bboxes"], "response", T.StringType(), policy, skip="_empty")
    _, entities = resolve_entities(F.col("response"))
    return scored.select(
        *[c for c in token_docs.columns],
        "response",
        "attempts",
        "error",
        F.when(F.col("_empty"), F.lit(400)).when(F.col("error").isNotNull(), F.lit(500)).otherwise(F.lit(200)).alias("status"),
        entities.alias("entities"),
    )


def layout_extract(token_docs: DataFrame) -> DataFrame:
    """``(s3_key, s3_bucket, status, entities)`` per token document, by the built-in layout model."""
    # The rules fail on the same input every time, so a retry would only wait.
    extracted = model_extract(token_docs, layout_model, RetryPolicy(retries=0))
    return extracted.select("s3_key", "s3_bucket", "status", "entities")


def extraction_check(replies: DataFrame, ocr_responses: DataFrame, names: tuple[str, ...] = ("company", "total", "address")) -> DataFrame:
    """``(s3_key, entity, words, found, supported)`` for each of ``names`` that a reply holds.

    ``words`` counts the words of the value, ``found`` those that stand on the page as whole
    words, whatever their case.  ``supported`` is true when all of them do, and null, as
    ``found``, when the page was never read.  The words of a page are looked up within its
    row; they are never exploded.
    """
    _, entities = resolve_entities(F.col("response"))
    values = F.array(*(F.when(F.map_contains_key("entities", F.lit(n)), F.struct(F.lit(n).alias("entity"), entity_text(F.col("entities"), n).alias("text"))) for n in names))
    held = replies.select("s3_key", entities.alias("entities")).select("s3_key", F.filter(values, lambda v: v.isNotNull()).alias("held"))
    on_page = F.transform(F.filter(F.coalesce("blocks", F.array()), lambda b: (b["BlockType"] == "WORD") & b["Text"].isNotNull()), lambda b: F.lower(b["Text"]))
    pages = ocr_responses.select("s3_key", F.array_distinct(on_page).alias("page"))
    wanted = F.filter(F.split(F.lower("text"), r"(?U)\s+"), lambda w: w != "")
    known = F.array_intersect("wanted", "page")  # hashed, and at most as long as the value
    rows = held.where(F.size("held") > 0).join(pages, "s3_key", "left").select("s3_key", "page", F.inline("held"))
    counted = rows.select("s3_key", "entity", "page", wanted.alias("wanted")).withColumn("known", known).select(
        "s3_key", "entity", F.size("wanted").alias("words"),
        F.when(F.col("page").isNotNull(), F.size(F.filter("wanted", lambda w: F.array_contains("known", w)))).alias("found"),
    )
    return counted.withColumn("supported", F.when(F.col("found").isNotNull(), (F.col("words") > 0) & (F.col("words") == F.col("found"))))
