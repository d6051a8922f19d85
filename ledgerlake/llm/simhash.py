"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the XXH64
hashes of the text's word shingles.  Texts whose fingerprints differ in few bits are
linked, and linked texts form groups.

Pairs are found by covering hashing (Pagh, "CoveringLSH", 2016).  Each bit position
gets a vector of ``radius + 1`` bits, and each of the ``2^(radius+1) - 1`` tables keeps
the positions whose vector has an odd overlap with the table's own.  The positions in
which a pair within the radius differs span at most ``radius`` dimensions, so some
table keeps none of them: every such pair shares a bucket there, without exception.

Equal fingerprints are one node from the start.  A bucket with more fingerprints than
``BUCKET`` is dealt out again by a covering of the positions that its table dropped;
after three such levels at most 2^7 different fingerprints can share a bucket.  So
no bucket is ever compared in full when it is large, and no pair is lost.  A bucket
yields the links of a spanning forest, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import free_name, word_pieces
from ledgerlake.llm.components import connected_components
from ledgerlake.operators.duplicates import join_groups
from ledgerlake.operators.models import ship_with_tasks

#: Words in a shingle, and bits in which the fingerprints of near duplicates may differ.
SHINGLE_WORDS, RADIUS = 3, 3
HASH_SEED = 42
#: Fingerprints compared with each other in one bucket; larger buckets are dealt out again.
BUCKET = 256
LEVELS = 3
#: Rows whose keys are sent to all tasks (about 150 bytes each); more are joined.
BROADCAST_ROWS = 1_000_000

ship_with_tasks(__name__, "ledgerlake.llm.common")


def simhash(text: bytes | None, words_in_shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number.

    A-Z count as a-z; words lie between ASCII white space.  A text with fewer words
    than a shingle is one shingle; one without words, or null, has fingerprint 0.
    """
    set_bits, total, tail = np.zeros(64, np.int64), 0, []
    for piece in word_pieces((text or b"").lower()):
        words = tail + piece
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_in_shingle)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, HASH_SEED) for s in shingles), "<u8")
        for start in range(0, len(hashes), 1 << 16):
            bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8), bitorder="little")
            set_bits += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
        total += len(hashes)
        tail = words[-(words_in_shingle - 1) :] if words_in_shingle > 1 else []
    if not total:
        if not tail:
            return 0
        total, whole = 1, np.array([xxhash.xxh64_intdigest(b" ".join(tail), HASH_SEED)], "<u8")
        set_bits = np.unpackbits(whole.view(np.uint8), bitorder="little")
    return int(np.packbits(2 * set_bits > total, bitorder="little").view("<i8")[0])


def fingerprint(text: str = "text", words_in_shingle: int = SHINGLE_WORDS):
    """Column with the fingerprint of the text column ``text``."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array((simhash(t.as_py(), words_in_shingle) for t in texts), pa.int64())

    return F.arrow_udf(of_batch, "long")(F.col(text).cast("binary"))


def covering_masks(positions: list[int], radius: int) -> list[int]:
    """The bit masks of a covering of ``positions``: any ``radius`` of them are all outside some mask."""
    vectors = range(1, 2 ** (radius + 1))
    own = {p: vectors[i % len(vectors)] for i, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (own[p] & v).bit_count() % 2) for v in vectors]


def _masks(level: int, radius: int) -> list[int]:
    """The masks of all tables of a level, those of one table's successors side by side."""
    if level == 0:
        return [0]
    return [
        before | mask
        for before in _masks(level - 1, radius)
        for mask in covering_masks([p for p in range(64) if not before >> p & 1], radius)
    ]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _forest(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the radius that connect what all such links of these fingerprints connect."""
    bits = prints.view(np.uint64)  # bits of a signed number are counted without its sign
    near = np.bitwise_count(bits[:, None] ^ bits[None, :]) <= radius
    fresh, a, b = np.ones(len(prints), bool), [], []
    for root in range(len(prints)):
        waiting = [root] if fresh[root] else []
        fresh[root] = False
        while waiting:
            at = waiting.pop()
            found = np.flatnonzero(near[at] & fresh)
            fresh[found] = False
            waiting += found.tolist()
            a += [at] * len(found)
            b += found.tolist()
    return prints[a], prints[b]


def _compare_buckets(batches: Iterator[pa.RecordBatch], radius: int, limit: int) -> Iterator[pa.RecordBatch]:
    """Links of each bucket, from rows sorted by bucket; the rows of large buckets are passed on.

    In the output ``table_id`` is -1 for a link ``(a, b)``; else ``a`` waits in that table.
    """

    def rows(table, a, b) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.asarray(x, t)) for x, t in ((table, np.int32), (a, np.int64), (b, np.int64))],
            names=["table_id", "a", "b"],
        )

    kept = [np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)]
    large = None  # the bucket that is being passed on
    for batch in _with_end(batches):
        if batch is not None:
            kept = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns, strict=True)]
        table, key, prints = kept
        if not len(table):
            continue
        edge = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1])) + 1
        starts, ends = np.r_[0, edge], np.r_[edge, len(table)]
        if large is not None and large == (table[0], key[0]):  # goes on from the last batch
            yield rows(table[: ends[0]], prints[: ends[0]], prints[: ends[0]])
            starts, ends = starts[1:], ends[1:]
        if batch is not None and len(starts):  # the last bucket may go on in the next batch
            lo, hi = starts[-1], ends[-1]
            if hi - lo > limit:
                large = (table[lo], key[lo])
                yield rows(table[lo:hi], prints[lo:hi], prints[lo:hi])
                lo = hi
            kept = [k[lo:] for k in kept]
            starts, ends = starts[:-1], ends[:-1]
        else:
            kept = [k[len(k) :] for k in kept]
        found = []
        for lo, hi in zip(starts, ends, strict=True):
            if hi - lo > limit:
                yield rows(table[lo:hi], prints[lo:hi], prints[lo:hi])
            elif hi - lo > 1:
                found.append(_forest(prints[lo:hi], radius))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found, strict=True))
            yield rows(np.full(len(a), -1), a, b)


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_links(prints: DataFrame, radius: int = RADIUS, bucket: int = BUCKET) -> DataFrame:
    """Links ``(a, b)`` that connect all of the distinct ``prints(fp)`` within ``radius`` bits."""
    waiting, links = prints.select(F.lit(0).alias("table_id"), F.col("fp").alias("a")), None
    fan = 2 ** (radius + 1) - 1
    for level in range(1, LEVELS + 1):
        masks = F.array(*(F.lit(_signed(m)) for m in _masks(level, radius)))
        table = F.explode(F.sequence(F.col("table_id") * fan, F.col("table_id") * fan + fan - 1))
        limit = bucket if level < LEVELS else 1 << 62  # few different fingerprints can be left by now
        rows = (
            waiting.select("a", table.alias("table_id"))
            .select("table_id", F.col("a").bitwiseAND(F.get(masks, F.col("table_id"))).alias("key"), "a")
            .repartition("table_id", "key")
            .sortWithinPartitions("table_id", "key", "a")
            .mapInArrow(lambda it, limit=limit: _compare_buckets(it, radius, limit), "table_id int, a long, b long")
            .checkpoint()
        )
        found = rows.where("table_id < 0").select("a", "b")
        links = found if links is None else links.union(found)
        waiting = rows.where("table_id >= 0").select("table_id", "a")
        if level == LEVELS or waiting.isEmpty():
            return links
    raise AssertionError("unreachable")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          words_in_shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row: the fingerprint and the smallest ``doc_id`` reachable by links.

    Null and empty texts have fingerprint 0 and are linked like any other.  A row with a
    null ``doc_id`` takes part; a group with no other rows has a null ``component_id``.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, words_in_shingle).alias("fp")).checkpoint()
    classes = rows.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")).checkpoint()
    groups = connected_components(near_links(classes.select("fp"), radius))
    linked = classes.join(groups.withColumnRenamed("node", "fp"), "fp")
    least = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    moved = linked.select("fp", "component").join(least, "component").select("fp", "component_id")
    named = classes.join(moved, "fp", "left").select("fp", "copies", F.coalesce("component_id", "least").alias("component_id")).checkpoint()
    return join_groups(rows, named, ["fp"], "copies").select("doc_id", "fp", "component_id")


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without near duplicates: of each group the row with the smallest ``doc_id`` stays.

    Rows that repeat that ``doc_id`` are copies too and one of them stays; among several
    texts under one ``doc_id`` the one with the smallest hash.  Rows without a ``doc_id``
    come after all others.
    """
    order = free_name(docs, "order")
    ordered = docs.withColumn(order, F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.xxhash64(text)))
    groups = near_duplicate_groups(ordered, order, text).select("doc_id", "component_id").checkpoint()
    first = groups.where("doc_id = component_id").groupBy(F.col("doc_id").alias(order)).count().checkpoint()
    size, repeated = first.agg(F.count("*"), F.coalesce(F.max("count"), F.lit(0)) > 1).first()
    first = first.select(order)
    # With few enough rows to keep, and none of them repeated, no text has to move.
    kept = ordered.join(F.broadcast(first) if size <= BROADCAST_ROWS else first, order, "left_semi")
    return (kept.dropDuplicates([order]) if repeated else kept).drop(order)
