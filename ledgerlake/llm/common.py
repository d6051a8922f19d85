"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a text that are split into words at a time, so a very long text never
#: becomes one list of Python objects.
PIECE_BYTES = 1 << 22


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``df`` has no such column (in any letter case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(key: str, parts: int) -> Column:
    """``crc32(key as text) mod parts``: the fold of a row, which only its key decides (null: fold of the empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts


def word_pieces(data: bytes, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The words between ASCII white space in ``data``, in order, a bounded piece of the text at a time."""
    if len(data) <= size:
        yield data.split()
        return
    start = 0
    while start < len(data):
        end = start + size
        if end < len(data):  # never cut a word: go on to the next white space
            ahead = [at for at in (data.find(mark, end) for mark in (b" ", b"\n", b"\t", b"\r", b"\x0b", b"\x0c")) if at >= 0]
            end = min(ahead, default=len(data))
        yield data[start:end].split()
        start = end
