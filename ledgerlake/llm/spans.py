"""Matches of patterns in text as lists of spans, in built-in expressions.

A span is ``(kind, start, end, value)``, in characters, the end exclusive.  The matches of
one pattern never overlap and come in order, so other spans are looked up among them by
binary search, and a text with many spans takes little more than time in proportion.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:long,end:long,value:string>>"
#: Matches whose lengths are added up at a time.
_RUN = 256
#: Characters of a text that are searched for a short part of it.
_PIECE = 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches of ``pattern`` as spans."""
    zero = F.lit(0).cast("long")

    def size(steps: Column) -> Column:
        return F.aggregate(steps, zero, lambda total, s: total + s["gap"] + s["size"])

    def steps(found: Column) -> Column:
        """Each match with the length of the text between it and the one before."""
        between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        return F.zip_with(between, found, lambda gap, value: F.struct(
            F.length(gap).cast("long").alias("gap"), F.length(value).cast("long").alias("size"), value.alias("value")))

    def runs(steps: Column) -> Column:
        """The text before every ``_RUN``-th match, so that a match only adds up its own run."""
        sizes = F.transform(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / _RUN).cast("int")),
                            lambda i: size(F.slice(steps, i * _RUN + 1, F.lit(_RUN))))
        return let(sizes, lambda all_: F.transform(all_, lambda _, i: F.aggregate(
            F.slice(all_, F.lit(1), i), zero, lambda a, b: a + b)))

    def placed(steps: Column) -> Column:
        def span(before: Column, step: Column, i: Column) -> Column:
            run = F.floor(i / _RUN).cast("int")
            start = F.get(before, run) + size(F.slice(steps, run * _RUN + 1, i % _RUN)) + step["gap"]
            return let(start, lambda at: F.struct(
                F.lit(kind).alias("kind"), at.alias("start"), (at + step["size"]).alias("end"), step["value"].alias("value")))

        return let(runs(steps), lambda before: F.transform(steps, lambda step, i: span(before, step, i)))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return let(found, lambda all_: F.when(F.size(all_) > 0, let(steps(all_), placed)).otherwise(F.array().cast(SPANS)))


def count_before(spans: Column, at: Column) -> Column:
    """How many of ``spans``, which are in order, start before ``at``."""
    steps = F.transform(F.sequence(F.lit(30), F.lit(0)), lambda n: F.pow(F.lit(2), n).cast("int"))  # a text has fewer than 2^31 spans
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(F.get(spans, n + step - 1)["start"] < at, n + step).otherwise(n))


def pieces(text: Column) -> Column:
    """``text`` cut into parts of equal length, for :func:`before`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_PIECE}}}"), F.lit(0))


def before(parts: Column, at: Column, size: int) -> Column:
    """The ``size`` characters before place ``at`` of a text, given as its pieces; fewer at its start.

    Taken from the whole text, each such part would cost time in proportion to its place.
    """
    piece = F.floor(at / _PIECE).cast("int")
    near = F.concat_ws("", F.get(parts, piece - 1), F.get(parts, piece))
    end = at - F.greatest(piece - 1, F.lit(0)) * _PIECE
    start = F.greatest(end - size, F.lit(0))
    return F.substring(near, (start + 1).cast("int"), (end - start).cast("int"))


def overlaps(spans: Column, span: Column) -> Column:
    """Does any of ``spans``, which are in order and apart, share a character with ``span``?"""
    last = F.get(spans, count_before(spans, span["end"]) - 1)
    return F.coalesce(last["end"] > span["start"], F.lit(False))


def in_order(spans: Column, kinds: list[str]) -> Column:
    """``(kind, start, end)`` of the spans by start, then as ``kinds`` lists them, then end."""
    ranks = F.array(*map(F.lit, kinds))
    ranked = F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.array_position(ranks, s["kind"]).alias("rank"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.array_sort(ranked), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
