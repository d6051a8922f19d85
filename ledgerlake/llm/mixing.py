"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 1 (natural
shares) and 0 (equal shares), normalised.  Bisection finds the exponent: the smallest
at which no source is read more than ``max_repeats`` times, or, if that is larger, the
largest at which the weights have the target entropy.

The token budget is the smallest that shows every document: the largest source is read
once and the others more often.  Each pass over a source is a new permutation of its
documents, and the last one ends where the source's budget does.  The result is cut into
``BLOCKS`` blocks that each hold a source's documents by its weight, so that any run of
blocks has the target mix.

All of it is built-in expressions: no Python runs on the executors.  The documents do
not move.  A permutation is the order of a hash; the tokens before a document come from
exact totals over ``PARTS`` ranges of that hash and its place within its range.

Defined results: a null source is a source of its own; a text without words has no
tokens but appears like any other; repeated rows are each mixed; an empty table gives
an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import free_name

MAX_REPEATS = 2.0
BLOCKS = 1000
PARTS = 64
#: Exponents tried in one aggregation, and aggregations: the answer is exact to 32^-8.
TRIED, ROUNDS = 33, 8
#: With more sources than this their layout is joined, not broadcast (it takes about 3 KB a source).
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def fit_exponent(totals: DataFrame, max_repeats: float = MAX_REPEATS, target_entropy: float | None = None) -> float:
    """The exponent for ``totals(tokens)``, one row per source; ``target_entropy`` is in bits.

    Both conditions change once between 0 and 1.  Each round evaluates a grid of
    exponents in one aggregation and goes on between the two that enclose the change.
    """
    most, least = totals.where("tokens > 0").agg(F.max("tokens"), F.min("tokens")).first()
    if most is None:
        return 1.0
    log_share = F.log(F.col("tokens") / float(most))

    def entropies(exponents: list[float]) -> list[float]:
        powers = [(F.exp(log_share * e), log_share * e) for e in exponents]
        sums = totals.where("tokens > 0").agg(*(s for p, x in powers for s in (F.sum(p), F.sum(p * x)))).first()
        return [(math.log(z) - zx / z) / math.log(2) for z, zx in zip(sums[::2], sums[1::2], strict=True)]

    def change(holds) -> float:
        """The smallest exponent from which on ``holds``, or 1."""
        low, high = 0.0, 1.0
        for _ in range(ROUNDS):
            grid = [low + (high - low) * i / (TRIED - 1) for i in range(TRIED)]
            first = next((i for i, yes in enumerate(holds(grid)) if yes), TRIED - 1)
            if first == 0:
                return grid[0]
            low, high = grid[first - 1], grid[first]
        return high

    exponent = change(lambda grid: [(most / least) ** (1 - e) <= max_repeats for e in grid])
    if target_entropy is not None:
        exponent = max(exponent, change(lambda grid: [h <= target_entropy for h in entropies(grid)]))
    return exponent


def mix_sources(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id",
                max_repeats: float = MAX_REPEATS, target_entropy: float | None = None,
                pass_no: str = "pass_no", block: str = "block", weight: str = "weight") -> DataFrame:
    """``docs`` repeated to the target weights, with each row's pass, block and its source's weight."""
    if max_repeats < 1:
        raise ValueError("every document is read at least once, so max_repeats is 1 or more")
    passes = math.ceil(max_repeats)

    def place(number: Column) -> Column:
        """A document's place (0 to 1) in the permutation of a pass."""
        return F.shiftrightunsigned(F.xxhash64(F.col(key), F.col(text), number), 11) / float(1 << 53)

    def part(number: Column) -> Column:
        return (number * PARTS + F.floor(place(number) * PARTS)).cast("int")

    parts = (
        docs.select(F.col(source).alias("source"), word_count(F.col(text)).alias("tokens"),
                    F.array(*(part(F.lit(i)) for i in range(passes))).alias("parts"))
        .select("source", "tokens", F.explode("parts").alias("part"))
        .groupBy("source", "part").agg(F.sum("tokens").alias("tokens"))
        .checkpoint()
    )
    totals = parts.where(F.col("part") < PARTS).groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = fit_exponent(totals, max_repeats, target_entropy)
    most, power, sources = totals.agg(
        F.max("tokens"), F.sum(F.pow("tokens", F.lit(exponent))), F.count("*")
    ).first()
    total = F.col("total")
    earlier = Window.partitionBy("source", F.floor(F.col("part") / PARTS)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    layout = (
        parts.withColumn("before", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)))
        .groupBy("source")
        .agg(F.map_from_entries(F.collect_list(F.struct("part", F.struct("before", "tokens")))).alias("parts"),
             F.sum(F.when(F.col("part") < PARTS, F.col("tokens"))).alias("total"))
        .select(F.struct(
            F.col("source"), "parts", "total",
            F.when(total > 0, F.pow((most or 1) / total, F.lit(1 - exponent))).otherwise(1.0).alias("repeats"),
            F.when(total > 0, F.pow(total, F.lit(exponent)) / (power or 1)).otherwise(0.0).alias("weight"),
        ).alias("of_source"))
    )
    if sources <= BROADCAST_SOURCES:
        layout = F.broadcast(layout)
    own, number, at = (free_name(docs, n) for n in ("of_source", "number_of_pass", "place_in_pass"))
    layout = layout.withColumnRenamed("of_source", own)
    rows = docs.join(layout, docs[source].eqNullSafe(layout[own]["source"])).withColumn(
        number, F.explode(F.sequence(F.lit(0), F.ceil(F.col(f"{own}.repeats")).cast("int") - 1))
    )
    n = F.col(number)
    range_ = F.element_at(F.col(f"{own}.parts"), part(n))
    within = place(n) * PARTS - F.floor(place(n) * PARTS)
    exact = (range_["before"] + within * range_["tokens"]) / F.col(f"{own}.total")
    position = n + F.when(F.col(f"{own}.total") > 0, F.least(exact, F.lit(1 - 1e-9))).otherwise(place(n))
    return (
        rows.withColumn(at, position / F.col(f"{own}.repeats"))
        .where(F.col(at) < 1)
        .select(*(F.col(f"`{c}`") for c in docs.columns), n.alias(pass_no),
                F.floor(F.col(at) * BLOCKS).cast("int").alias(block), F.col(f"{own}.weight").alias(weight))
    )
