"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms, three times over; its
hash is the axis it is then closest to, with the sign (Andoni et al., "Practical and
Optimal LSH for Angular Distance", 2015).  A table joins ``ROTATIONS`` such hashes.
Besides its own bucket, a vector also goes to those that take the second-closest axis in
one rotation (multiprobe).  Vectors that share a bucket are compared exactly, in double
precision, and linked from a cosine of ``COSINE`` on.

Equal vectors are one node with a count.  A pair that shares several buckets is counted
in the first of them.  A bucket with more than ``BLOCK`` vectors is compared block by
block in many tasks, so no pair is left out and no task gets a whole large bucket.  Tasks
return counts and the links of a spanning forest, not pairs.

Only vectors of the same label and length are compared.  Vectors that are null, zero or
hold null or non-finite numbers link with nothing, nor do those with a null label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.operators.models import ship_with_tasks

COSINE = 0.93
TABLES, ROTATIONS = 8, 2
PROBES = 1 + ROTATIONS
BLOCK = 1024
#: Pairs compared at a time.
PAIRS = 1 << 17

ship_with_tasks(__name__)


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Hadamard transform of each row; the row length is a power of two."""
    step, n = 1, x.shape[1]
    while step < n:
        pairs = x.reshape(len(x), -1, 2, step)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), n)
        step *= 2
    return x


def bucket_keys(vectors: np.ndarray) -> np.ndarray:
    """The ``TABLES * PROBES`` buckets of each row, numbered across all tables."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    padded = np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))
    signs, out = np.random.default_rng(width), []
    for table in range(TABLES):
        ranked = []
        for _ in range(ROTATIONS):
            turned = padded
            for _ in range(3):
                turned = _hadamard(turned * signs.choice([-1.0, 1.0], width)) / width**0.5
            both = np.concatenate([turned, -turned], axis=1)
            ranked.append(np.argsort(-both, axis=1, kind="stable")[:, :2])
        for probe in range(PROBES):
            key = np.full(len(vectors), table)
            for i, axes in enumerate(ranked):
                key = key * 2 * width + axes[:, int(probe == i + 1)]
            out.append(key)
    return np.stack(out, axis=1)


def _keys_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = batch.column("vector")
        sizes = np.diff(vectors.offsets.to_numpy())
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        starts = np.cumsum(sizes) - sizes
        keys = np.zeros((len(sizes), TABLES * PROBES), np.int64)
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            keys[rows] = bucket_keys(values[starts[rows][:, None] + np.arange(size)])
        lists = pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * keys.shape[1], pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=[*batch.schema.names, "keys"])


def _components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row reaches over the links ``a``-``b``."""
    least = np.arange(size)
    while True:
        new = least.copy()
        low = np.minimum(least[a], least[b])
        for end in (a, b, least[a], least[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _compare(rows: dict[str, np.ndarray], ends: np.ndarray, cosine: float) -> Iterator[pa.RecordBatch]:
    """Counts and links of complete buckets; ``ends`` is where the bucket of each row ends."""
    n = len(ends)
    links, degree = [], np.zeros(n, np.int64)
    ahead = ends - np.arange(n) - 1  # a row is compared with those after it
    total = np.cumsum(ahead)
    row = 0
    while row < n:
        last = max(row + 1, int(np.searchsorted(total, (total[row - 1] if row else 0) + PAIRS, "right")))
        a = np.repeat(np.arange(row, last), ahead[row:last])
        b = a + 1 + np.arange(len(a)) - np.repeat(total[row:last] - ahead[row:last] - (total[row - 1] if row else 0), ahead[row:last])
        row = last
        # Between two blocks only pairs across them; those within have a group of their own.
        fits = (rows["low"][a] == rows["high"][a]) | (rows["own"][a] != rows["own"][b])
        a, b = a[fits], b[fits]
        near = np.einsum("ij,ij->i", rows["vector"][a], rows["vector"][b]) >= cosine
        a, b = a[near], b[near]
        links.append((a, b))
        keys_a, keys_b = (rows["keys"][x].reshape(-1, TABLES, PROBES) for x in (a, b))
        shared = (keys_a[..., None] == keys_b[:, :, None, :]).any(axis=3)
        first = np.where(shared, keys_a, np.iinfo(np.int64).max).min(axis=(1, 2)) == rows["key"][a]
        np.add.at(degree, a[first], rows["copies"][b[first]])
        np.add.at(degree, b[first], rows["copies"][a[first]])
    a, b = (np.concatenate(x) for x in zip(*links, strict=True)) if links else (np.zeros(0, int),) * 2
    least = _components(n, a, b)
    moved, counted = np.flatnonzero(least != np.arange(n)), np.flatnonzero(degree)
    node = rows["node"]
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.r_[node[moved], node[counted]]), pa.array(np.r_[node[least[moved]], node[counted]]),
         pa.array(np.r_[np.zeros(len(moved), np.int64), degree[counted]])], names=["a", "b", "n_links"])


def _compare_batches(cosine: float):
    """Reads rows sorted by bucket and compares each bucket once it is complete."""
    group = ["label", "size", "key", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def table(parts: list[pa.RecordBatch]) -> tuple[dict[str, np.ndarray], np.ndarray]:
            whole = pa.Table.from_batches(parts).combine_chunks()
            rows = {c: whole[c].to_numpy() for c in ("node", "copies", "own", *group)}
            new = np.zeros(len(whole), bool)
            for c in group:
                new[1:] |= rows[c][1:] != rows[c][:-1]
            return rows | {"lists": whole}, np.flatnonzero(new)

        def compared(rows, edges, stop: int) -> Iterator[pa.RecordBatch]:
            ends = np.r_[edges[edges < stop], stop]
            ends = np.repeat(ends, np.diff(np.r_[0, ends]))
            whole = rows["lists"].slice(0, stop)
            for size in np.unique(rows["size"][:stop]):  # buckets hold vectors of one length
                at = np.flatnonzero(rows["size"][:stop] == size)
                vectors = whole["vector"].take(at).combine_chunks().flatten().to_numpy().reshape(-1, size).astype(np.float64)
                part = {c: rows[c][at] for c in ("node", "copies", "own", "key", "low", "high")}
                part["vector"] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
                part["keys"] = whole["keys"].take(at).combine_chunks().flatten().to_numpy().reshape(len(at), -1)
                yield from _compare(part, np.searchsorted(at, ends[at]), cosine)

        for batch in batches:
            waiting.append(batch)
            rows, edges = table(waiting)
            if len(edges):  # the last bucket may go on in the next batch
                yield from compared(rows, edges, edges[-1])
                waiting = rows["lists"].slice(edges[-1]).to_batches()
        if waiting:
            rows, edges = table(waiting)
            yield from compared(rows, edges, len(rows["node"]))

    return run


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                           cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` reachable, and ``kept`` marks the row that stands for its group.
    """
    number = F.col("vector")
    usable = F.col("label").isNotNull() & F.exists(number, lambda x: x != 0) & F.forall(
        number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))
    rows = rows.withColumn("node", F.when(usable, F.xxhash64("label", "vector")))
    nodes = (
        rows.where("node is not null").groupBy("node")
        .agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
    )
    hashed = nodes.select("node", "least", "copies", F.xxhash64("label").alias("label"), F.size("vector").alias("size"), "vector").mapInArrow(
        _keys_of_batches, f"node long, least long, copies long, label long, size int, {rows.select('vector').schema.simpleString()[7:-1].replace(':', ' ')}, keys array<long>"
    ).checkpoint()
    place = ["label", "size", "key"]
    members = hashed.withColumn("key", F.explode("keys"))
    large = members.groupBy(*place).count().where(F.col("count") > BLOCK).select(*place, F.ceil(F.col("count") / BLOCK).alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    pairs = (
        members.join(large, place, "left")
        .withColumn("own", F.pmod(F.xxhash64("node"), blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
        .select("node", "copies", "vector", "keys", *place, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    )
    group = [*place, "low", "high"]
    found = pairs.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        _compare_batches(cosine), "a long, b long, n_links long"
    ).checkpoint()
    degree = found.where("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    group_of = connected_components(found.where("a != b").select("a", "b"))
    named = hashed.select("node", "least", "copies").join(group_of, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    result = named.join(least, "component").join(degree, "node", "left").select(
        "node", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "node").join(result, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(False)).alias("kept"),
    )
