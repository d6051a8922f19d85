"""Combining file sets written with different but compatible schemas."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def schema_merge(*frames: DataFrame) -> DataFrame:
    """Union by column name; a column missing from one set is null there.

    Every row of every set is kept once per occurrence (a union, not a distinct).
    """
    if not frames:
        raise ValueError("schema_merge needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
