"""Token ids in directly addressable codes.

An id is split into chunks of 8 bits.  Level 0 holds the lowest chunk of every id, level
1 the next chunk of those ids that have one, and so on; a bitmap per level says which ids
go on, and a rank directory counts its set bits before every 64th id.  Any token is read
by following its bits down the levels, without decoding what lies before it
(:func:`token_at`).  (Brisaboa, Ladra, Navarro: "DACs", 2013.)

A store is a folder of Parquet files with one row per segment of about ``SEGMENT``
tokens, so every storage that Spark reaches can hold it and lost tasks are written again.
Documents are stored in ascending order of their id, each ended by an end token:

* ``part``, ``first``: the range of documents, and the tokens before the segment in it;
* ``doc_ids``, ``ends``: its documents, and where each one ends in the segment;
* ``codes``: the tokens (layout: number of levels and of ids in each, as 64-bit numbers,
  then chunks, bitmap and rank directory level by level).

Defined results: a null text is empty, so only its end token is stored; rows that repeat
an id are stored next to each other; a null id comes first; an empty table gives an empty
store.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tokens import shared_encoder
from ledgerlake.operators.models import ship_with_tasks

SEGMENT = 1 << 20
SCHEMA = "part int, first long, doc_ids array<long>, ends array<long>, codes binary"

ship_with_tasks(__name__)


def encode_ids(ids: np.ndarray) -> bytes:
    """Directly addressable codes of unsigned ids."""
    levels, sizes, rest = [], [], ids.astype(np.uint64)
    while len(rest) or not sizes:
        more = rest > 255
        bits = np.packbits(np.pad(more, (0, -len(more) % 64)), bitorder="little")
        before = np.cumsum(np.bitwise_count(bits.view("<u8")), dtype="<u8") - np.bitwise_count(bits.view("<u8"))
        levels += [(rest & 255).astype(np.uint8).tobytes(), bits.tobytes(), before.astype("<u8").tobytes()]
        sizes.append(len(rest))
        rest = rest[more] >> 8
    return np.array([len(sizes), *sizes], "<u8").tobytes() + b"".join(levels)


def _levels(codes: bytes) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks, bitmap words and rank directory of each level, without copying them."""
    n = int(np.frombuffer(codes, "<u8", 1)[0])
    at, out = 8 * (n + 1), []
    for size in np.frombuffer(codes, "<u8", n, 8).tolist():
        words = -(-size // 64)
        out.append((np.frombuffer(codes, np.uint8, size, at), np.frombuffer(codes, "<u8", words, at + size),
                    np.frombuffer(codes, "<u8", words, at + size + 8 * words)))
        at += size + 16 * words
    return out


def decode_ids(codes: bytes) -> np.ndarray:
    """All ids of a segment."""
    out, place = None, None
    for level, (chunks, bits, _) in enumerate(_levels(codes)):
        if out is None:
            out, place = chunks.astype("<u4"), np.arange(len(chunks))
        else:
            out[place] |= chunks.astype("<u4") << np.uint32(8 * level)
        more = np.unpackbits(bits.view(np.uint8), bitorder="little")[: len(chunks)].astype(bool)
        place = place[more]
    return out


def token_at(codes: bytes, place: int) -> int:
    """The id at ``place``: one chunk, one bit and one rank for each level it reaches."""
    token = 0
    for level, (chunks, bits, before) in enumerate(_levels(codes)):
        token |= int(chunks[place]) << 8 * level
        word, bit = divmod(place, 64)
        if not int(bits[word]) >> bit & 1:
            break
        place = int(before[word]) + (int(bits[word]) & (1 << bit) - 1).bit_count()
    return token


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode all texts and write the store ``path``; ``tokenizer`` is the content of a tokenizer's JSON file."""

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = shared_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0

        def segment() -> pa.RecordBatch:
            codes = encode_ids(np.concatenate(tokens))
            row = [part], [first], [ids], [np.cumsum([len(t) for t in tokens])], [codes]
            kinds = pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(row, kinds, strict=True)],
                                              names=["part", "first", "doc_ids", "ends", "codes"])

        for batch in batches:
            for number, words in zip(*batch.columns, strict=True):
                ids.append(number.as_py())
                tokens.append(np.append(encode(words.as_py() or ""), np.uint32(end_id)))
                size += len(tokens[-1])
                if size >= SEGMENT:
                    yield segment()
                    first, ids, tokens, size = first + size, [], [], 0
        if ids:
            yield segment()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(segments, SCHEMA).write.parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a store with ``start``, the number of tokens in the store before each."""
    store = spark.read.schema(SCHEMA).parquet(path)
    sizes = store.groupBy("part").agg(F.max(F.col("first") + F.element_at("ends", -1)).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per task that wrote the store: few enough to be numbered and sent to all tasks.
    parts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    return store.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def stored_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document, from the decoded ids."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, numbers, ends, codes in zip(*(batch.column(c) for c in ("start", "doc_ids", "ends", "codes")), strict=True):
                ids, ends = decode_ids(codes.as_py()).astype("<u4"), np.array(ends.as_py())
                begins = np.r_[0, ends[:-1]]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [numbers.values, *(pa.array(x, pa.int64()) for x in (begins + start.as_py(), ends - begins, sums))],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return read_segments(spark, path).select("start", "doc_ids", "ends", "codes").mapInArrow(
        digests, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
