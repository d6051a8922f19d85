"""Whitening of embeddings: principal components with unit variance.

Entries are rounded down to multiples of 1/64 and stored as whole numbers, so vectors that
differ by noise alone become equal.  Equal vectors are grouped with their multiplicity and
from then on handled once: they enter the mean and the covariance with weight one, or with
their count, are whitened once, and the result is joined back to all rows.

The covariance comes from partial matrix products of centred vectors, one per task, which
Spark adds up.  Only the means and one matrix of (dimensions x dimensions) reach the driver.
Vectors that make up a noticeable part of all rows are few; their results are broadcast, so
no task gets all copies of one vector.

Defined results: rows without a vector, or with a null or non-finite entry, are left out;
shorter vectors are filled up with zeros; directions without variance give no component, so
equal vectors alone give no rows; entries beyond 2^55 count as 2^55, and a deviation of more
than 38 digits is null.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import free_name
from ledgerlake.operators.models import ship_with_tasks
from ledgerlake.session import work_dir

ship_with_tasks(__name__)

SCALE = 64
OFFSET = 1_000_000
COMPONENTS = 16
#: A vector with more than this share of all rows has its result broadcast: at most 1,000 vectors.
COMMON_SHARE = 1e-3
#: Largest entry, so that whole numbers never overflow.
LARGEST = float(2**55)
#: Components whose variance is a smaller part of the total than this are rounding errors.
LEAST_SHARE = 1e-12


def whole_numbers(vector: Column) -> Column:
    """``floor(64 * entry) + 1000000`` of every entry; null unless all entries are finite numbers."""
    def finite(entry: Column) -> Column:
        return F.coalesce(F.abs(entry.cast("double")) < float("inf"), F.lit(False))

    entries = F.transform(vector, lambda c: F.floor(F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST)) * SCALE) + OFFSET)
    return F.when(F.forall(vector, finite), entries)


def _matrix(column: pa.ChunkedArray | pa.Array, width: int, fill: float) -> np.ndarray:
    """A list column as a matrix, with short lists filled up."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.full((len(sizes), width), fill, values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _summed(table: DataFrame, partial: Callable[[pa.RecordBatch], np.ndarray], width: int) -> np.ndarray:
    """The sum over all batches of ``partial``, a matrix with ``width`` columns."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = partial(batch) if total is None else total + partial(batch)
        if total is not None:
            rows = [list(map(float, row)) for row in total]
            yield pa.RecordBatch.from_pydict({"row": pa.array(range(len(rows)), pa.int32()), "entries": pa.array(rows, pa.list_(pa.float64()))})

    parts = table.mapInArrow(add_up, "row int, entries array<double>").select("row", F.posexplode("entries").alias("at", "entry"))
    sums = parts.groupBy("row", "at").agg(F.sum("entry").alias("entry")).toPandas()
    out = np.zeros((int(sums["row"].max()) + 1 if len(sums) else 1, width))
    out[sums["row"], sums["at"]] = sums["entry"]
    return out


def covariance(table: DataFrame, vector: str, weight: str, mean: np.ndarray, total: float, fill: float = 0.0) -> np.ndarray:
    """Weighted covariance of a list column, centred before it is multiplied, with divisor ``total``."""
    width = len(mean)

    def product(batch: pa.RecordBatch) -> np.ndarray:
        centred = _matrix(batch.column(0), width, fill) - mean
        return centred.T @ (centred * batch.column(1).to_numpy()[:, None])

    return _summed(table.select(vector, weight), product, width) / total


def exact_sums(table: DataFrame, vector: str, weight: str, width: int) -> list[int]:
    """Weighted sums of every dimension of a column of whole numbers, without rounding."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = [0] * width
        for batch in batches:
            values = _matrix(batch.column(0), width, OFFSET)
            weights = batch.column(1).to_numpy()
            if batch.num_rows and float(np.abs(values).max()) * float(weights.sum()) > 2**62:
                values, weights = values.astype(object), weights.astype(object)
            total = [a + int(b) for a, b in zip(total, (values * weights[:, None]).sum(axis=0), strict=True)]
        yield pa.RecordBatch.from_pydict({"at": pa.array(range(width), pa.int32()), "part": pa.array(map(str, total), pa.string())})

    parts = table.select(vector, weight).mapInArrow(add_up, "at int, part string")
    sums = parts.groupBy("at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("s")).collect()
    return [int(r.s) for r in sorted(sums, key=lambda r: r["at"])]


def components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, and their unit eigenvectors as columns."""
    values, vectors = np.linalg.eigh(matrix)
    order = np.argsort(-values, kind="stable")[:most]
    order = order[values[order] > LEAST_SHARE * max(np.trace(matrix), 0.0)]
    return values[order], vectors[:, order]


def _whitened(vectors: DataFrame, total: int, sums: list[int], variances: np.ndarray, axes: np.ndarray) -> DataFrame:
    """Each distinct vector with its whitened coordinates and its exact deviation from the mean."""
    mean, width = np.array([s / total for s in sums]), len(sums)
    exact = np.array(sums, dtype=object)
    turned = axes / np.sqrt(variances)

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("vector"), width, OFFSET)
            spread = float(np.abs(values - mean).max(initial=0)) * total
            if spread**2 * width < 2**62 and float(np.abs(values).max(initial=0)) * total < 2**62:
                deviation = ((values * total - exact.astype(np.int64)) ** 2).sum(axis=1)
            else:
                deviation = ((values.astype(object) * total - exact) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                "key": batch.column("key"), "copies": batch.column("copies"), "weight": batch.column("weight"),
                "deviation": pa.array(map(str, deviation), pa.string()),
                "whitened": pa.array(list((values - mean) @ turned), pa.list_(pa.float64())),
            })

    done = vectors.mapInArrow(whiten, "key binary, copies long, weight long, deviation string, whitened array<double>")
    return done.withColumn("deviation", F.col("deviation").try_cast("decimal(38,0)"))


def whiten_vectors(rows: DataFrame, vector: str = "embedding", most: int = COMPONENTS, by_count: bool = False) -> DataFrame:
    """``rows`` without its vector, one row for each component.

    Adds ``component`` (from 1, by falling variance), ``n`` (the weight that was fitted),
    ``deviation`` (sum over the dimensions of ``(n * x - sum)^2``, exact), ``whitened``,
    ``explained`` (the component's part of the total variance) and ``identity_error``, the
    largest difference between the covariance of the whitened vectors and the identity.
    A name that ``rows`` has already gets underscores.  ``by_count`` weighs each distinct
    vector by its number of rows instead of one.
    """
    spark = rows.sparkSession
    x, key, result = (free_name(rows, n) for n in ("x", "key", "result"))
    rest = [F.col(f"`{c}`") for c in rows.columns if c != vector]
    numbers = rows.withColumn(x, whole_numbers(F.col(vector))).where(F.col(x).isNotNull())
    # A digest stands for the vector when rows and vectors are joined, which keeps that shuffle small.
    numbers = numbers.withColumn(key, F.unhex(F.sha2(F.array_join(x, ",").cast("binary"), 256)))

    folder = work_dir(spark, "whitening", fresh=True)
    grouped = numbers.groupBy(F.col(x).alias("vector"), F.col(key).alias("key")).agg(F.count("*").alias("copies"))
    grouped.withColumn("weight", F.col("copies") if by_count else F.lit(1).cast("long")).write.parquet(posixpath.join(folder, "distinct"))
    distinct = spark.read.parquet(posixpath.join(folder, "distinct"))
    size = distinct.agg(F.sum("weight").alias("total"), F.sum("copies").alias("rows"), F.max(F.size("vector")).alias("width")).first()

    names = {n: free_name(rows, n) for n in ("component", "n", "deviation", "whitened", "explained", "identity_error")}
    types = dict(zip(names, ("int", "long", "decimal(38,0)", "double", "double", "double"), strict=True))
    if size.width:
        sums = exact_sums(distinct, "vector", "weight", size.width)
        spread = covariance(distinct, "vector", "weight", np.array([s / size.total for s in sums]), size.total, OFFSET)
        variances, axes = components(spread, most)
    if not size.width or not len(variances):
        return rows.limit(0).select(*rest, *(F.lit(None).cast(types[n]).alias(names[n]) for n in names))

    _whitened(distinct, size.total, sums, variances, axes).write.parquet(posixpath.join(folder, "whitened"))
    done = spark.read.parquet(posixpath.join(folder, "whitened"))
    k = len(variances)
    middle = _summed(done.select("whitened", "weight"), lambda b: b.column(1).to_numpy()[None].astype(float) @ _matrix(b.column(0), k, 0.0), k)
    error = np.abs(covariance(done, "whitened", "weight", middle[0] / size.total, size.total) - np.eye(k)).max()

    result_of = done.select(F.col("key").alias(key), "copies", F.struct("deviation", "whitened").alias(result))
    is_common = F.col("copies") > size.rows * COMMON_SHARE
    common = F.broadcast(result_of.where(is_common).drop("copies"))
    mine = numbers.select(*rest, key)
    joined = mine.join(common, key).unionByName(
        mine.join(common.select(key), key, "left_anti").join(result_of.where(~is_common).drop("copies"), key)
    )
    explained = F.array(*(F.lit(float(v)) for v in variances / np.trace(spread)))
    at, value = free_name(joined, "at"), free_name(joined, "value")
    return joined.select(*rest, result, F.posexplode(F.col(result)["whitened"]).alias(at, value)).select(
        *rest, (F.col(at) + 1).alias(names["component"]), F.lit(size.total).cast("long").alias(names["n"]),
        F.col(result)["deviation"].alias(names["deviation"]), F.col(value).alias(names["whitened"]),
        F.get(explained, F.col(at)).alias(names["explained"]), F.lit(float(error)).alias(names["identity_error"]),
    )
