"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1.  The vector of three
neighbouring letters binds (multiplies) the first letter's vector permuted twice,
the second's permuted once and the third's as it is.  A text's profile bundles (adds)
the vectors of all its letter triples; a language's profile bundles those of all its
training texts.  A text gets the language whose profile has the largest cosine with
its own.

Anything that is not a letter is a word boundary, which takes part in the triples as
a letter of its own but never as their middle.  Upper and lower case are the same.

Defined results: null text, or text without letters, is ``und`` with score 0; equal
cosines go to the language first in alphabetical order; without any training text all
documents are ``und``; other columns are passed through untouched.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import free_name
from ledgerlake.operators.models import ship_with_tasks

DIMENSIONS = 1024
UNDETERMINED = "und"
#: Languages whose vectors are kept on the driver and in every task at a time.  More of them,
#: as a column with other values than languages may have, are compared in several passes.
LANGUAGES_AT_ONCE = 10_000
#: Characters and texts counted at a time; a longer text is read in several blocks.
BLOCK_CHARS, BLOCK_TEXTS = 1 << 20, 512
#: Different letter triples turned into vectors at a time.
TRIPLES_AT_ONCE = 4096

ship_with_tasks(__name__)


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@lru_cache(1 << 14)
def letter_vector(code: int) -> np.ndarray:
    """The random +1/-1 vector of a letter (0: the word boundary), the same everywhere."""
    return np.random.default_rng(code).choice(np.array([-1, 1], np.int8), DIMENSIONS)


def _blocks(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of the texts in lower case, with the number of each one's text, in blocks of bounded size.

    The first and last character of a piece are its neighbours in the text, or a line break.
    """
    owners, pieces, size = [], [], 0
    for i, text in enumerate(texts):
        whole = f"\n{(text or '').lower()}\n"
        for start in range(0, len(whole) - 2, BLOCK_CHARS):
            piece = whole[start : start + BLOCK_CHARS + 2]
            if size + len(piece) > BLOCK_CHARS or len(pieces) == BLOCK_TEXTS:
                if pieces:
                    yield owners, pieces
                owners, pieces, size = [], [], 0
            owners.append(i)
            pieces.append(piece)
            size += len(piece)
    if pieces:
        yield owners, pieces


def profiles(texts: list[str | None], groups: list[int] | None = None, n_groups: int = 0) -> np.ndarray:
    """One profile per text, or per group when ``groups`` gives each text's group number."""
    rows = n_groups if groups is not None else len(texts)
    out = np.zeros((rows, DIMENSIONS))
    for owners, pieces in _blocks(texts):
        target = np.array([groups[i] for i in owners] if groups is not None else owners)
        rows_here, row_of_piece = np.unique(target, return_inverse=True)
        codes = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
        lengths = np.array([len(p) for p in pieces])
        row = np.repeat(row_of_piece, lengths)
        inner = np.ones(len(codes), bool)
        inner[np.cumsum(lengths) - 1] = inner[np.cumsum(lengths) - lengths] = False
        seen = np.zeros(0x110000, bool)
        seen[codes] = True
        alphabet = np.flatnonzero(seen & _letters())
        number = np.zeros(0x110000, np.int64)
        number[alphabet] = np.arange(1, len(alphabet) + 1)
        letter, base = number[codes], len(alphabet) + 1
        middle = np.flatnonzero((letter > 0) & inner)
        triple = (letter[middle - 1] * base + letter[middle]) * base + letter[middle + 1]
        pair, count = np.unique(triple * len(rows_here) + row[middle], return_counts=True)
        triple, row = np.divmod(pair, len(rows_here))
        distinct, which = np.unique(triple, return_inverse=True)
        vectors = np.stack([letter_vector(int(c)) for c in [0, *alphabet]]).astype(np.float32)
        once, twice = np.roll(vectors, 1, axis=1), np.roll(vectors, 2, axis=1)
        for start in range(0, len(distinct), TRIPLES_AT_ONCE):
            t = distinct[start : start + TRIPLES_AT_ONCE]
            bound = twice[t // (base * base)] * once[t // base % base] * vectors[t % base]
            lo, hi = np.searchsorted(which, [start, start + len(t)])
            times = np.zeros((len(rows_here), len(t)), np.float32)
            times[row[lo:hi], which[lo:hi] - start] = count[lo:hi]
            out[rows_here] += times @ bound
    return out


Profiles = dict[str, np.ndarray]


def _read_profiles(table: DataFrame) -> Profiles:
    out = {}
    for row in table.collect():
        vector = np.zeros(DIMENSIONS)
        for place, value in row.profile:
            vector[place] = value
        out[row.lang] = vector
    return out


def _parts(trained: Profiles | DataFrame) -> Iterator[Profiles]:
    """The profiles in parts that fit into memory."""
    if isinstance(trained, dict):
        yield trained
        return
    n = trained.count() // LANGUAGES_AT_ONCE + 1
    for part in range(n):
        yield _read_profiles(trained.where(F.pmod(F.xxhash64("lang"), F.lit(n)) == part))


def train_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang") -> Profiles | DataFrame:
    """The profile of every language in ``labelled``, from all its rows with a text and a language.

    Each task adds up its own texts by language; only these sums (one vector per
    language and task) are shuffled.  Up to ``LANGUAGES_AT_ONCE`` profiles are returned as
    vectors, more as a table.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            names = sorted(set(langs))
            place = {n: i for i, n in enumerate(names)}
            found = profiles(batch.column(1).to_pylist(), [place[x] for x in langs], len(names))
            for name, vector in zip(names, found, strict=True):
                sums[name] = sums.get(name, 0) + vector
        for name, vector in sums.items():
            where = np.flatnonzero(vector)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(where), pa.string()), pa.array(where, pa.int32()), pa.array(vector[where])],
                names=["lang", "place", "value"],
            )

    table = (
        labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"))
        .where("lang is not null and text is not null")
        .mapInArrow(partial, "lang string, place int, value double")
        .groupBy("lang", "place")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(F.collect_list(F.struct("place", "value")).alias("profile"))  # at most DIMENSIONS entries
        .checkpoint()
    )
    return _read_profiles(table) if table.count() <= LANGUAGES_AT_ONCE else table


def identify_language(docs: DataFrame, trained: Profiles | DataFrame, text: str = "text",
                      lang_pred: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` with the predicted language and its cosine (0 to 1) added."""
    found = free_name(docs, "found")
    kept = [F.col(f"`{c}`") for c in docs.columns]
    result = None
    for part in _parts(trained):
        if result is None:
            result = docs.withColumn(found, _guess(part)(F.col(text)))
            continue
        other = free_name(result, "other")
        result = result.withColumn(other, _guess(part)(F.col(text))).checkpoint()
        better = F.struct(-F.col(other)["score"], F.col(other)["lang"]) < F.struct(-F.col(found)["score"], F.col(found)["lang"])
        result = result.withColumn(found, F.when(better, F.col(other)).otherwise(F.col(found))).drop(other)
    return result.select(*kept, F.col(f"{found}.lang").alias(lang_pred), F.col(f"{found}.score").alias(score))


def _guess(trained: Profiles):
    """A function from a text to its ``lang`` among ``trained`` and the ``score``."""
    names = sorted(trained)
    matrix = np.array([trained[n] for n in names]).reshape(len(names), DIMENSIONS)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)

    def predict(texts: pa.Array) -> pa.Array:
        found = profiles(texts.to_pylist())
        length = np.linalg.norm(found, axis=1)
        langs = np.full(len(found), UNDETERMINED, object)
        best = np.zeros(len(found))
        if names:
            cosine = (found @ matrix.T) / np.maximum(length, 1e-300)[:, None]
            known = length > 0
            langs[known] = np.array(names, object)[cosine.argmax(axis=1)][known]
            best[known] = np.clip(cosine.max(axis=1), 0, 1)[known]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(best)], ["lang", "score"])

    # Marked as not deterministic so that a later filter on the language doesn't run it twice.
    return F.arrow_udf(predict, "lang string, score double").asNondeterministic()


def in_known_language(docs: DataFrame, trained: Profiles | DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that have a language, with their own columns only.

    Rejected are null texts and texts without letters.  A low score alone rejects
    nothing: it also marks short texts, which have few letter triples to compare.  If no
    language was learned, all texts with letters count as one unnamed language.
    """
    trained = {"": np.ones(DIMENSIONS)} if trained == {} else trained
    lang_pred, score = free_name(docs, "lang_pred"), free_name(docs, "lang_score")
    found = identify_language(docs, trained, text, lang_pred, score)
    return found.where(F.col(lang_pred) != UNDETERMINED).drop(lang_pred, score)
