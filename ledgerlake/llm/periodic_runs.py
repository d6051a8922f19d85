"""Stretches of text in which the same words come again and again.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal) that
is at least ``max(6, 4 * q)`` words long and that no neighbouring word extends.  Every word
of a run therefore occurs ``REPEATS`` times in it.  That gives a cheap sieve: in a segment
of text, words that occur fewer times can't lie in a run, so they split the segment; the
parts are counted again until nothing changes.  Little ordinary text is left after that.

The surviving segments are scanned at every lag below ``SHORT`` words.  Longer lags are only
tried where a block of words comes back: a run with a period from ``b`` to ``2 * b - 1``
holds a block of ``b`` words that starts at a multiple of ``b`` and returns one period
later.  Comparing the blocks' hashes for b = 32, 64, ... finds all such lags in time
proportional to n log n, and each one is then checked word by word.

Texts are handled in groups of bounded size, with all steps on whole arrays of word
numbers.  Defined results: null and empty texts have no words and no runs, and their
collapsed text is empty; repeated rows are each searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.common import free_name
from ledgerlake.operators.models import ship_with_tasks

ship_with_tasks(__name__)

REPEATS = 4
LEAST_WORDS = 6
#: Lags below this one are compared at every word.
SHORT = 32
#: Bytes of text handled at a time; a longer text is handled alone.
GROUP_BYTES = 1 << 22

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def frequent_segments(words: np.ndarray, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that may lie in a run, and the segment of each.

    ``segment`` numbers the text of each word, rising.  Segments that a round leaves as they
    are aren't counted again.
    """
    places, n_kinds = np.arange(len(words)), int(words.max(initial=0)) + 1
    done = [places[:0]]
    while len(places):
        kinds, at = np.unique(segment * n_kinds + words[places], return_inverse=True)
        stays = np.bincount(at, minlength=len(kinds))[at] >= REPEATS
        first = np.flatnonzero(np.diff(segment, prepend=-1))
        whole = np.repeat(np.logical_and.reduceat(stays, first), np.diff(first, append=len(places)))
        done.append(places[whole])
        keep = stays & ~whole
        split = np.cumsum(~stays)[keep] + segment[keep]  # rises with every word that splits and every old segment
        places = places[keep]
        segment = np.cumsum(np.diff(split, prepend=-1) != 0) if len(places) else split
        lengths = np.bincount(segment)[segment] if len(places) else segment
        places, segment = places[lengths >= LEAST_WORDS], segment[lengths >= LEAST_WORDS]
    return np.sort(np.concatenate(done))


def _stretches(equal: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the stretches of true values that have ``least`` or more."""
    edges = np.flatnonzero(np.diff(equal.astype(np.int8), prepend=0, append=0))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    return starts[lengths >= least], lengths[lengths >= least]


def _equal_ahead(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal."""
    size, at, step = min(len(a), len(b)), 0, 64
    while at < size:
        differ = a[at : min(at + step, size)] != b[at : min(at + step, size)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, step * 2
    return size


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs in an array of word numbers, by start, then period."""
    runs: dict[tuple[int, int], int] = {}  # (start, length): smallest period
    n = len(words)
    for lag in range(1, min(SHORT, n // REPEATS + 1)):
        for start, length in zip(*_stretches(words[lag:] == words[:-lag], max(LEAST_WORDS, REPEATS * lag) - lag), strict=True):
            runs.setdefault((int(start), int(length) + lag), lag)
    if n >= REPEATS * SHORT:
        _find_long_periods(words, runs)
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def _find_long_periods(words: np.ndarray, runs: dict[tuple[int, int], int]) -> None:
    """Add the runs with periods from ``SHORT`` on."""
    n, block = len(words), 1
    ends = np.zeros(n, np.int64)  # for every word, where the furthest run that holds it ends; only runs with shorter periods
    new = list(runs)
    # hashes[i] stands for the block of words from i on; doubling the block joins two hashes.
    hashes = words.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    while REPEATS * block <= n:
        if block >= SHORT:
            for start, length in new:
                np.maximum(ends[start : start + length], start + length, out=ends[start : start + length])
            new = []
            table = np.pad(hashes, (0, -len(hashes) % block)).reshape(-1, block)
            anchor, ahead = np.nonzero(table[1:] == table[:-1, :1])
            anchor, lag = anchor * block, ahead + block
            until = anchor + lag + block
            open_ = (until <= n) & (ends[anchor] < until)  # else both blocks lie in a run with a shorter period
            reached: dict[int, int] = {}
            for at, q in zip(anchor[open_].tolist(), lag[open_].tolist(), strict=True):
                if at < reached.get(q, 0):
                    continue
                after = _equal_ahead(words[at:], words[at + q :])
                before = _equal_ahead(words[:at][::-1], words[: at + q][::-1])
                reached[q] = at + after
                found = (at - before, before + after + q)
                if found[1] >= REPEATS * q and found not in runs:
                    runs[found] = q
                    new.append(found)
        size = len(hashes) - block
        hashes = (hashes[:size] ^ (hashes[:size] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + hashes[block:] * np.uint64(0x94D049BB133111EB)
        block *= 2


def _search(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the text without their repetitions."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    owner, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    full = pc.not_equal(words, "")
    owner, words = owner[full.to_numpy(zero_copy_only=False)], words.filter(full)
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)

    places = frequent_segments(numbers, owner.astype(np.int64)) if len(numbers) else np.zeros(0, np.int64)
    # Segments follow each other with one number of its own between them, which no run can cross.
    gaps = np.flatnonzero((np.diff(places) != 1) | (np.diff(owner[places]) != 0)) + 1
    joined = np.insert(numbers[places], gaps, -1 - np.arange(len(gaps)))
    origin = np.insert(places, gaps, -1)
    runs = [(int(origin[start]), length, period) for start, length, period in find_runs(joined)]

    repeats = np.zeros(len(numbers) + 1, np.int64)
    for start, length, period in runs:
        repeats[start + period] += 1
        repeats[start + length] -= 1
    kept = np.cumsum(repeats[:-1]) == 0
    offsets = np.concatenate([[0], np.cumsum(kept)])[first]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(offsets.astype(np.int32), words.filter(pa.array(kept))), " ")

    table = np.array(runs, np.int64).reshape(-1, 3)
    of = owner[table[:, 0]] if len(runs) else np.zeros(0, np.int64)
    columns = [table[:, 0] - first[of], table[:, 1], table[:, 2]]
    lists = pa.ListArray.from_arrays(
        np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32), pa.StructArray.from_arrays(list(map(pa.array, columns)), fields=list(_RUN)))
    return lists, collapsed


def _groups(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Bounds of neighbouring texts with up to ``GROUP_BYTES`` together."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + GROUP_BYTES, "right")))
        yield start, end
        start = end


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` without its text, with its periodic runs and the text without their repetitions.

    ``runs`` is a list of ``(start, length, period)`` in words, sorted by start and period.
    ``collapsed`` joins the words that are left by single spaces: of each run the first
    period stays.  A name that ``docs`` has already gets underscores.
    """
    rest = [c for c in docs.columns if c != text]
    runs, collapsed = free_name(docs, runs), free_name(docs, collapsed)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for start, end in _groups(texts):
                part = batch.slice(start, end - start)
                found = _search(texts.slice(start, end - start))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found[0], found[1]], names=[*rest, runs, collapsed])

    run = T.StructType([T.StructField(f, T.LongType()) for f in ("start", "length", "period")])
    schema = T.StructType([*(docs.schema[c] for c in rest), T.StructField(runs, T.ArrayType(run)), T.StructField(collapsed, T.StringType())])
    return docs.select(*(F.col(f"`{c}`") for c in rest), F.col(f"`{text}`").cast("string").alias(text)).mapInArrow(search, schema)
