"""Benchmark decontamination with suffix arrays over the training text.

Every task builds suffix arrays over its own shard of the documents: the positions of
all words, sorted by the words that follow.  Each suffix of each benchmark item is
looked up in every shard by binary search; the suffixes that begin with the same
window of words lie side by side there, and so give all places where the window
occurs.  Windows that follow each other in both texts make up the longest verbatim
matches.

Words are runs of a-z, digits and characters beyond ASCII; A-Z count as a-z.  A window
is ``WINDOW`` consecutive words of an item; an item with fewer words is one window, an
item without words has none.  Document words that no item contains cannot be part of
a match, so the arrays only hold runs of known words that are as long as a window.

The documents never move: the benchmark, which is the stated set of searches, goes to
them in blocks of at most ``BLOCK_BYTES`` of text, one after the other.

Defined results: null and empty texts have no words and are clean; repeated rows are
each judged; a repeated item counts once by its ``item_id``; an item without an
``item_id`` is searched but not named; an empty benchmark leaves all documents clean.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import free_name, word_pieces
from ledgerlake.operators.models import ship_with_tasks

WINDOW = 13
BLOCK_BYTES = 64 << 20
#: A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20

#: Upper case to lower case, and all ASCII but letters and digits to a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_RESULT = "n_words long, hits array<long>, items array<string>, longest long"

ship_with_tasks(__name__, "ledgerlake.llm.common")


@dataclass
class Windows:
    """The windows of a block of benchmark items, as numbers of words (0 pads the short ones)."""

    vocabulary: dict[bytes, int]
    words: np.ndarray  # one row per window
    length: np.ndarray
    item: np.ndarray
    offset: np.ndarray
    names: list[str | None]


def benchmark_windows(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> Windows:
    """All windows of ``(item_id, text)`` rows."""
    vocabulary: dict[bytes, int] = {}
    rows, length, item, offset = [np.zeros((0, window), np.int32)], [], [], []
    for number, (_, text) in enumerate(items):
        ids = np.array(
            [vocabulary.setdefault(w, len(vocabulary) + 1) for w in (text or "").encode().translate(_FOLD).split()], np.int32
        )
        if not len(ids):
            continue
        size = min(window, len(ids))
        found = np.lib.stride_tricks.sliding_window_view(ids, size)
        rows.append(np.pad(found, ((0, 0), (0, window - size))))
        length += [size] * len(found)
        item += [number] * len(found)
        offset += range(len(found))
    return Windows(vocabulary, np.concatenate(rows), *(np.array(x, np.int64) for x in (length, item, offset)), [i for i, _ in items])


def suffix_array(words: np.ndarray, depth: int) -> np.ndarray:
    """The positions of ``words`` sorted by the ``depth`` words from there on, by prefix doubling."""
    rank, known = np.unique(words, return_inverse=True)[1], 1
    while known < depth and len(words):
        later = np.zeros(len(rank), np.int64)
        later[: max(0, len(rank) - known)] = rank[known:] + 1
        rank = np.unique(rank * (len(rank) + 2) + later, return_inverse=True)[1]
        known *= 2
    return np.argsort(rank, kind="stable")


def _search(words: np.ndarray, suffixes: np.ndarray, windows: Windows, after: bool) -> np.ndarray:
    """For each window, how many suffixes come before those that begin with it (``after``: before or among them)."""
    width = windows.words.shape[1]
    padded, column = np.r_[words, np.zeros(width, words.dtype)], np.arange(width)
    lo, hi = np.zeros(len(windows.words), np.int64), np.full(len(windows.words), len(suffixes))
    while (open_ := lo < hi).any():
        middle = (lo + hi) // 2
        text = padded[suffixes[np.minimum(middle, len(suffixes) - 1)][:, None] + column]
        differs = (text != windows.words) & (column < windows.length[:, None])
        first = differs.argmax(axis=1)[:, None]
        equal = ~differs.any(axis=1)
        smaller = np.take_along_axis(text, first, 1)[:, 0] < np.take_along_axis(windows.words, first, 1)[:, 0]
        right = np.where(equal, after, smaller) & open_
        lo, hi = np.where(right, middle + 1, lo), np.where(open_ & ~right, middle, hi)
    return lo


def _occurrences(words: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``words`` where windows occur, and the number of the window; 0 is an unknown word."""
    if not len(windows.words):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    gaps = np.flatnonzero(np.r_[0, words, 0] == 0)  # runs of known words lie between these
    sizes = np.diff(gaps) - 1
    long_ones = sizes >= windows.length.min()
    keep = np.zeros(len(words) + 2, np.int64)
    np.add.at(keep, gaps[:-1][long_ones] + 1, 1)
    np.add.at(keep, gaps[1:][long_ones] + 1, -1)
    place = np.flatnonzero(np.r_[np.cumsum(keep)[1:-1] > 0, False])  # each run with the gap after it
    if not len(place):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    text = words[place]
    suffixes = suffix_array(text, windows.words.shape[1])
    lo, hi = (_search(text, suffixes, windows, after) for after in (False, True))
    window = np.repeat(np.arange(len(lo)), hi - lo)
    at = np.arange(len(window)) - np.repeat(np.cumsum(hi - lo) - (hi - lo), hi - lo) + lo[window]
    return place[suffixes[at]], window


def scan(texts: list[bytes | None], before: list[list[int] | None], windows: Windows) -> list[tuple]:
    """``(n_words, hits, items, longest)`` of each text.

    ``hits`` are the hit word ranges as start, end, start, end ...; those of ``before``
    are taken in.  ``longest`` is the length in words of the longest verbatim match.
    """
    find = windows.vocabulary.get
    parts, size = [np.zeros(1, np.int32)], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        for words in word_pieces((text or b"").translate(_FOLD)):
            parts.append(np.fromiter((find(w, 0) for w in words), np.int32, len(words)))
            size[i] += len(words)
        parts.append(np.zeros(1, np.int32))
    words = np.concatenate(parts)
    start = np.cumsum(size + 1) - size  # a text's first word; an unknown word lies between texts
    at, window = _occurrences(words, windows)
    mark = np.zeros(len(words) + 1, np.int64)
    np.add.at(mark, at, 1)
    np.add.at(mark, at + windows.length[window], -1)
    for i, ranges in enumerate(before):
        if ranges is not None and len(ranges):
            np.add.at(mark, start[i] + np.array(ranges[::2]), 1)
            np.add.at(mark, start[i] + np.array(ranges[1::2]), -1)
    edges = np.flatnonzero(np.diff(np.r_[0, np.cumsum(mark) > 0]))
    hits: list[list[int]] = [[] for _ in texts]
    for edge, owner in zip(edges.tolist(), (np.searchsorted(start, edges, "right") - 1).tolist(), strict=True):
        hits[owner].append(edge - int(start[owner]))

    owner = np.searchsorted(start, at, "right") - 1
    items: list[list[str]] = [[] for _ in texts]
    for pair in np.unique(owner * len(windows.names) + windows.item[window]).tolist():
        text, item = divmod(pair, len(windows.names))
        if windows.names[item] is not None:
            items[text].append(windows.names[item])

    longest = np.zeros(len(texts), np.int64)
    if len(at):
        item, shift = windows.item[window], at - windows.offset[window]
        order = np.lexsort((at, shift, item))
        at, item, shift, length = at[order], item[order], shift[order], windows.length[window][order]
        new = np.r_[True, (np.diff(at) != 1) | (np.diff(item) != 0) | (np.diff(shift) != 0)]
        first = np.flatnonzero(new)
        last = np.r_[first[1:], len(at)] - 1
        np.maximum.at(longest, owner[order][first], at[last] + length[last] - at[first])
    return [(int(n), h, sorted(set(i)), int(x)) for n, h, i, x in zip(size, hits, items, longest, strict=True)]


def _scan_column(spark, windows: Windows, text: Column, hits: Column) -> Column:
    shared = spark.sparkContext.broadcast(windows)
    kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.int64())), ("items", pa.list_(pa.string())), ("longest", pa.int64())])

    def of_batch(texts: pa.Array, before: pa.Array) -> pa.Array:
        found = scan(texts.to_pylist(), before.to_pylist(), shared.value)
        return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), kind, strict=True)], fields=list(kind))

    return F.arrow_udf(of_batch, _RESULT).asNondeterministic()(text.cast("binary"), hits)


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                      item_text: str = "text", name: str = "overlap", window: int = WINDOW) -> DataFrame:
    """``docs`` with a struct ``name``: ``n_words, n_hit, items`` (sorted ids), ``longest, contaminated``."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = free_name(docs, "found")
    out = docs.withColumn(found, F.expr("struct(0L n_words, cast(array() as array<long>) hits, cast(array() as array<string>) items, 0L longest)"))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = benchmark_windows([(r.item, r.text) for r in sorted(rows, key=str)], window)
        now = free_name(out, "now")
        seen = F.col(found)
        out = out.withColumn(now, _scan_column(spark, windows, F.col(text), seen["hits"]))
        out = out.withColumn(found, F.struct(
            F.col(now)["n_words"].alias("n_words"), F.col(now)["hits"].alias("hits"),
            F.array_union(seen["items"], F.col(now)["items"]).alias("items"),
            F.greatest(seen["longest"], F.col(now)["longest"]).alias("longest"),
        )).drop(now)
    n_words = F.col(found)["n_words"]
    n_hit = F.aggregate(
        F.transform(F.col(found)["hits"], lambda x, i: F.when(i % 2 == 1, x).otherwise(-x)), F.lit(0).cast("long"), lambda a, b: a + b
    )
    return out.withColumn(name, F.struct(
        n_words.alias("n_words"), n_hit.alias("n_hit"), F.array_sort(F.col(found)["items"]).alias("items"),
        F.col(found)["longest"].alias("longest"), ((n_hit > 0) & (HIT_SHARE * n_hit >= n_words)).alias("contaminated"),
    )).drop(found)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                        item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that are not contaminated by ``benchmark``."""
    overlap = free_name(docs, "overlap")
    return benchmark_overlap(docs, benchmark, text, item_id, item_text, overlap).where(f"not {overlap}.contaminated").drop(overlap)
