"""Language-model scores by context-tree weighting over bytes.

A text's bytes are predicted one bit at a time from up to ``DEPTH`` bytes before them.
Each context keeps how often each bit was 0 or 1 and estimates it by Krichevsky and
Trofimov; contexts of all depths are mixed by the weights that context-tree weighting
(Willems, Shtarkov, Tjalkens, 1995) gives them on the training text.  The score of a text
is its log10 probability; divided by its bytes it is the code length per byte.

A text is read as its words, A-Z as a-z, each followed by a space, and an end mark.  So
the score is a probability of the same words that a word model would score.

Every context that occurs in the training text is kept, however many there are.  The tree
is a table of byte sequences, split over tasks by the ``SPLIT`` bytes before the last one;
each task weighs the subtrees of its contexts.  Only the sums for contexts shorter than
that, of which there are few in any amount of text, meet on the driver.  The sequences of
the texts to score are counted along, 0 times, so each finds its longest known context in
its own task.  The scores of up to ``BROADCAST_SEQUENCES`` sequences are sent to all tasks;
more are joined with the different sequences of each block of texts.

Defined results: null and empty texts consist of the end mark; without training text
every byte is equally likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import word_pieces
from ledgerlake.operators.models import ship_with_tasks

DEPTH = 5
SPLIT = 3
#: Bytes of text that are counted and that are scored at a time.
COUNTED, SCORED = 1 << 21, 1 << 19
END = 10
#: Sequences that are weighed at a time, unless one subtree has more.
WEIGHED = 1 << 18
BROADCAST_SEQUENCES = 4_000_000
#: Bytes of text that are joined with their scores at a time.
JOINED = 1 << 25

ship_with_tasks(__name__, "ledgerlake.llm.common")


def text_blocks(texts: pa.Array, block_bytes: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(sequences, owner, words)``: for every byte it and the ``DEPTH`` bytes before it as one
    number (the byte lowest), and its text; and the number of words of each text in the block."""
    parts, owners, size, words = [], [], 0, np.zeros(len(texts), np.int64)

    def block():
        data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint64)
        codes = np.zeros(len(data), np.uint64)
        for back in range(DEPTH + 1):
            codes[back:] |= data[: len(data) - back] << np.uint64(8 * back)
        lengths = np.array([len(p) for p in parts])
        keep = np.ones(len(data), bool)
        starts = np.cumsum(lengths) - lengths
        keep[(starts[:, None] + np.arange(DEPTH)).ravel()] = False  # the context that each part begins with
        return codes[keep], np.repeat(owners, lengths - DEPTH), words

    for i, text in enumerate(texts):
        before = bytes([END]) * DEPTH
        for piece in word_pieces((text.as_py() or b"").lower(), block_bytes):
            words[i] += len(piece)
            part = before + b" ".join([*piece, b""])
            if len(part) > DEPTH:
                parts.append(part)
                owners.append(i)
                size += len(part)
                before = part[-DEPTH:]
            if size > block_bytes:
                yield block()
                parts, owners, size, words = [], [], 0, np.zeros(len(texts), np.int64)
        parts.append(before + bytes([END]))
        owners.append(i)
    if parts:
        yield block()


def count_sequences(texts: DataFrame, train: Column) -> DataFrame:
    """``(code, n)``: every sequence of ``DEPTH + 1`` bytes in ``texts(text)``, and how often it occurs in the ``train`` rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
            trained = batch.column(1)
            for times, rows in ((1, trained), (0, pc.invert(trained))):
                for sequences, _, _ in text_blocks(batch.column(0).filter(rows), COUNTED):
                    new, n = np.unique(sequences, return_counts=True)
                    codes, place = np.unique(np.r_[codes, new], return_inverse=True)
                    counts = np.bincount(place, np.r_[counts, n * times]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(codes.astype(np.int64)), pa.array(counts)], names=["code", "n"])

    rows = texts.select(F.col("text").cast("binary"), F.coalesce(train, F.lit(False))).mapInArrow(count, "code long, n long")
    return rows.groupBy("code").agg(F.sum("n").alias("n"))


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log(gamma(n + 1/2) / gamma(1/2)) by Stirling's series, exact below 16."""
    exact = np.array([math.lgamma(i + 0.5) - math.lgamma(0.5) for i in range(16)])
    x = np.maximum(n, 16) + 0.5
    series = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3) - math.lgamma(0.5)
    return np.where(n < 16, exact[np.minimum(n, 15).astype(int)], series)


def _log_factorial(n: np.ndarray) -> np.ndarray:
    exact = np.array([math.lgamma(i + 1) for i in range(16)])
    x = np.maximum(n, 16) + 1.0
    series = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n < 16, exact[np.minimum(n, 15).astype(int)], series)


def _shorten(nodes: np.ndarray, depth: int) -> np.ndarray:
    """The same nodes under the last ``depth`` bytes of their contexts."""
    return nodes & np.int64((1 << 8 * depth + 16) - 1)


def _climb(nodes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, longer: np.ndarray, depths: range):
    """``(nodes, zeros, ones, total, steps)`` at the last of ``depths``, from the entries below the first.

    A node is a context and, in its lowest 16 bits, a place in the binary tree of symbols.
    ``longer`` is the log weight of each entry's text under longer contexts.  A step has each
    entry's place at that depth, and there the counts of both bits and the weight of the
    context's own estimate against those of its longer contexts.
    """
    steps = []
    for depth in depths:
        nodes, place = np.unique(_shorten(nodes, depth), return_inverse=True)
        zeros, ones, longer = (np.bincount(place, x, len(nodes)) for x in (zeros, ones, longer))
        own = _log_gamma_half(zeros) + _log_gamma_half(ones) - _log_factorial(zeros + ones)
        if depth == DEPTH:
            weight, longer = np.ones(len(nodes)), own
        else:
            weight = 1 / (1 + np.exp(np.clip(longer - own, -80, 80)))
            longer = np.logaddexp(own, longer) - math.log(2)
        steps.append((place, zeros, ones, weight))
    return nodes, zeros, ones, longer, steps


def _descend(steps: list, mixed: np.ndarray, left: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The mix of estimates, the weight left and the last estimate for each entry that :func:`_climb` began with."""
    for place, zeros, ones, weight in reversed(steps):
        visited = zeros + ones > 0  # a node that was never reached has nothing to say
        last = np.where(visited, (ones + 0.5) / (zeros + ones + 1), last)
        weight = np.where(visited, weight, 0)
        mixed, left = mixed + left * weight * last, left * (1 - weight)
        mixed, left, last = mixed[place], left[place], last[place]
    return mixed, left, last


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequences and counts of a task, some whole subtrees at a time."""
    parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
    if not parts:
        return
    code, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    root = code >> 8 & (1 << 8 * SPLIT) - 1
    order = np.argsort(root, kind="stable")
    first = np.flatnonzero(np.diff(root[order], prepend=-1))
    cuts = first[np.flatnonzero(np.diff(first // WEIGHED, prepend=-1))]
    for rows in np.split(order, cuts[1:]):
        yield code[rows], n[rows]


def sequence_scores(counts: DataFrame) -> DataFrame:
    """``(code, score)``: the log10 probability of the last byte of each sequence of :func:`count_sequences`, given the others.

    A byte's symbol is its place in the alphabet, and its bits are the path to it in a
    binary tree, whose nodes are numbered level by level.
    """
    counts = counts.repartition(F.col("code").bitwiseAND(((1 << 8 * SPLIT) - 1) << 8)).checkpoint()
    seen = sorted(r[0] for r in counts.where("n > 0").select(F.col("code").bitwiseAND(255)).distinct().collect())  # at most 256
    bits = len(seen).bit_length()  # room for one more: the bytes that never occurred
    symbol, share = np.full(256, len(seen)), np.full(256, -math.log10(max(1, 256 - len(seen))))
    symbol[seen], share[seen] = np.arange(len(seen)), 0
    depths = range(DEPTH, SPLIT - 1, -1)

    def climb(code: np.ndarray, n: np.ndarray):
        level, path = np.arange(bits)[:, None], symbol[code & 255]
        bit = path >> bits - 1 - level & 1
        nodes = (code >> 8 << 16) + (1 << level) - 1 + (path >> bits - level)
        ones = bit * n
        return bit, _climb(nodes.ravel(), (n - ones).ravel(), ones.ravel(), np.zeros(nodes.size), depths)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code, n in _subtrees(batches):
            _, (nodes, zeros, ones, longer, _) = climb(code, n)
            nodes, place = np.unique(_shorten(nodes, SPLIT - 1), return_inverse=True)
            columns = [nodes, *(np.bincount(place, x, len(nodes)) for x in (zeros, ones, longer))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "zeros", "ones", "longer"])

    short = counts.mapInArrow(sums, "node long, zeros double, ones double, longer double").groupBy("node")
    short = short.agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "longer"))).orderBy("node").toArrow()
    known, *values = (c.to_numpy() for c in short.columns)
    top, *_, steps = _climb(known, *values, range(SPLIT - 1, -1, -1))
    state = _descend(steps, np.zeros(len(top)), np.ones(len(top)), np.full(len(top), 0.5))
    shared = counts.sparkSession.sparkContext.broadcast((known, state))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, state = shared.value
        for code, n in _subtrees(batches):
            bit, (nodes, *_, steps) = climb(code, n)
            above = np.searchsorted(known, _shorten(nodes, SPLIT - 1))
            mixed, left, last = _descend(steps, *(x[above] for x in state))
            one = np.clip(mixed + left * last, 1e-9, 1 - 1e-9).reshape(bit.shape)
            found = np.log10(np.where(bit, one, 1 - one)).sum(axis=0) + share[code & 255]
            yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(found.astype(np.float32))], names=["code", "score"])

    return counts.mapInArrow(score, "code long, score float")


def _score(texts: pa.Array, codes: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
    """The words, the bytes read and the log10 probability of each text, from the sorted ``codes`` and their scores."""
    words, size, found = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64), np.zeros(len(texts))
    for sequences, owner, counted in text_blocks(texts, SCORED):
        different, which = np.unique(sequences.astype(np.int64), return_inverse=True)  # most of them repeat
        found += np.bincount(owner, scores[np.searchsorted(codes, different)][which], len(texts))
        size += np.bincount(owner, minlength=len(texts))
        words += counted
    return [words, size, found]


def score_texts(texts: DataFrame, train: Column, broadcast: int = BROADCAST_SEQUENCES) -> DataFrame:
    """``texts`` with ``(n_words, n_bytes, score)`` in place of ``text``, as learned from the ``train`` rows.

    These are the words, the bytes read, and the log10 probability of each text.
    """
    scores = sequence_scores(count_sequences(texts, train)).checkpoint()
    others, added = [c for c in texts.columns if c != "text"], ["n_words", "n_bytes", "score"]
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    if scores.count() <= broadcast:
        table = scores.orderBy("code").toArrow()
        shared = texts.sparkSession.sparkContext.broadcast([c.to_numpy() for c in table.columns])
        score = F.arrow_udf(lambda t: pa.StructArray.from_arrays([pa.array(x) for x in _score(t, *shared.value)], added),
                            "n_words long, n_bytes long, score double").asNondeterministic()
        return texts.select(*others, score("text").alias("model")).select(*others, "model.*")

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    dealt = texts.withColumn("block", F.pmod(F.xxhash64(*texts.columns), F.lit(size // JOINED + 1)))

    def different(block: pa.Table) -> pa.Table:
        codes = np.zeros(0, np.uint64)
        for sequences, _, _ in text_blocks(block["text"], COUNTED):
            codes = np.union1d(codes, sequences)
        return pa.table({"block": pa.repeat(block["block"][0], len(codes)), "code": codes.astype(np.int64)})

    def joined(block: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("code")
        values = _score(block["text"], found["code"].to_numpy(), found["score"].to_numpy())
        return pa.table([*(block[c] for c in others), *map(pa.array, values)], names=[*others, *added])

    wanted = dealt.select("block", "text").groupBy("block").applyInArrow(different, "block long, code long")
    schema = texts.select(*others, *(F.lit(0).cast(t).alias(c) for c, t in zip(added, ("long", "long", "double"), strict=True))).schema
    return dealt.groupBy("block").cogroup(wanted.join(scores, "code").groupBy("block")).applyInArrow(joined, schema)
