"""Receipts that were submitted more than once under different document ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.entities import entity_text
from ledgerlake.operators.keyed import current_documents

#: Entities whose texts must all be equal.
RECEIPT_KEY = ["company", "total", "date"]
#: Groups that hold more than this share of all rows are few enough to be broadcast.
LARGE_SHARE = 1e-3


def plain_text(entities: Column, name: str) -> Column:
    """An entity as one text, in lower case and without any white space."""
    return F.regexp_replace(F.lower(entity_text(entities, name)), r"(?U)\s+", "")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` joined with ``groups``, which has one row per ``keys`` and the ``size`` of each group.

    A join sends all rows of a group to one task.  Groups with more than ``LARGE_SHARE`` of
    all grouped rows, of which there can't be more than ``1 / LARGE_SHARE``, are broadcast
    instead, so their rows stay where they are.  Both tables are read more than once.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) > total * LARGE_SHARE
    large = F.broadcast(groups.where(is_large))
    others = rows.join(large.select(*keys), keys, "left_anti")
    return rows.join(large, keys).unionByName(others.join(groups.where(~is_large), keys))


def duplicate_receipts(writes: DataFrame) -> DataFrame:
    """``(document_id, group_id, documents)`` of all current documents that share a receipt.

    Documents belong together when company, total and date are equal as text; case, white
    space and the choice of list or scalar don't matter.  Documents that lack one of them, or
    have no digit in the total, are left out.  ``group_id`` is the smallest document id.
    """
    keyed = current_documents(writes).select("document_id", *(plain_text(F.col("entities"), name).alias(name) for name in RECEIPT_KEY))
    usable = F.col("total").rlike("[0-9]") & (F.col("company") != "") & (F.col("date") != "")
    # Read three times below, so the narrow rows are stored once.
    receipts = keyed.where(usable).checkpoint()
    groups = (
        receipts.groupBy(*RECEIPT_KEY)
        .agg(F.min("document_id").alias("group_id"), F.count("*").alias("documents"))
        .where(F.col("documents") > 1)
        .checkpoint()
    )
    return join_groups(receipts, groups, RECEIPT_KEY, "documents").select("document_id", "group_id", "documents")
