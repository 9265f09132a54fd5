"""Vectors compressed to a few bytes: each part of a vector is replaced by the nearest entry of a codebook.

Components are taken as whole numbers of 1/``SCALE``, so that every sum and
distance is exact and a run gives the same codebooks however the rows are
spread.  Codebooks start from the vectors with the smallest ids and are
improved in rounds; a round is one pass over the vectors, of which each task
returns one sum per entry.

The nearest entry is found with bit masks.  In every dimension the entries are
sorted by their coordinate, and each place in that order holds a mask of the
entries up to it.  The entries within a radius of a point are then two masks a
dimension, and those of all dimensions together are the only candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from trailhead.llm.frames import stored
from trailhead.session import read_table

PARTS = 4
#: Entries in a codebook; codes are written as two hexadecimal digits.
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
#: Vectors whose parts are looked up together.
TOGETHER = 512


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``column`` that hold a usable vector, and their components as whole numbers.

    Null vectors and those with a null or non-finite component are left out.
    Components too large for distances in 64 bits are held at the largest that fits.
    """
    rows = np.flatnonzero(column.is_valid().to_numpy(zero_copy_only=False))
    held = column.drop_null()
    if not len(held):
        return rows, np.zeros((0, 0), np.int64)
    lengths = np.unique(held.value_lengths().to_numpy())
    if len(lengths) > 1 or lengths[0] % PARTS:
        raise ValueError(f"vectors must have one length that {PARTS} divides, found {lengths.tolist()}")
    values = held.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(held), -1)
    usable = np.isfinite(values).all(axis=1)
    most = np.floor(np.sqrt(2.0 ** 62 / max(1, values.shape[1])) / 2)
    return rows[usable], np.clip(np.floor(SCALE * values[usable]), -most, most).astype(np.int64)


class Codebook:
    """Entries for one part, with the masks that find those near a point."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, width = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self.coordinates = np.ascontiguousarray(np.take_along_axis(entries, order, axis=0).T)
        own = np.zeros((count, -(-count // 64)), np.uint64)
        own[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        #: upto[d, k]: the first k entries in the order of dimension d
        self.upto = np.zeros((width, count + 1, own.shape[1]), np.uint64)
        self.upto[:, 1:] = np.bitwise_or.accumulate(own[order], axis=0).transpose(1, 0, 2)
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        np.fill_diagonal(apart, np.iinfo(np.int64).max)
        #: where a search starts: half of the entries have another one within this distance
        self.radius = int(np.sqrt(np.median(apart.min(axis=1)))) + 1 if count > 1 else 1

    def _within(self, points: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of point and entry that are at most ``radius`` apart in every dimension."""
        near = np.full((len(points), self.upto.shape[2]), ~np.uint64(0))
        for coordinates, upto, own in zip(self.coordinates, self.upto, points.T, strict=True):
            near &= (upto[np.searchsorted(coordinates, own + radius, "right")]
                     ^ upto[np.searchsorted(coordinates, own - radius, "left")])
        return np.nonzero(np.unpackbits(near.view(np.uint8), axis=1, bitorder="little"))

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each point, ties to the smaller number, and its squared distance."""
        best = np.zeros(len(points), np.int64)
        distance = np.full(len(points), np.iinfo(np.int64).max)
        radius = np.full(len(points), self.radius)
        open_ = np.arange(len(points))
        while len(open_):
            at, entry = self._within(points[open_], radius[open_])
            gap = points[open_[at]] - self.entries[entry]
            squared = np.full((len(open_), len(self.entries)), np.iinfo(np.int64).max)
            squared[at, entry] = np.einsum("ij,ij->i", gap, gap)
            best[open_] = squared.argmin(axis=1)
            distance[open_] = squared[np.arange(len(open_)), best[open_]]
            # An entry outside the box is farther than the radius.  The distance found bounds the next box.
            reached = distance[open_] < np.iinfo(np.int64).max
            done = reached & (distance[open_] <= radius[open_] ** 2)
            radius[open_] = np.where(reached, np.ceil(np.sqrt(distance[open_].astype(float))).astype(np.int64) + 1,
                                     4 * radius[open_])
            open_ = open_[~done]
        return best, distance


def _assigned(books: list[Codebook], vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entry numbers (vectors by parts) and summed squared distances."""
    codes, error = np.zeros((len(vectors), PARTS), np.int64), np.zeros(len(vectors), np.int64)
    for start in range(0, len(vectors), TOGETHER):
        rows = slice(start, start + TOGETHER)
        for part, (book, own) in enumerate(zip(books, np.split(vectors[rows], PARTS, axis=1), strict=True)):
            codes[rows, part], distance = book.nearest(own)
            error[rows] += distance
    return codes, error


def _first_entries(vectors: DataFrame, id_col: str, vector_col: str) -> np.ndarray:
    def whole(column: pa.Array) -> pa.Array:
        out = np.full(len(column), None, object)
        rows, values = whole_vectors(column)
        for row, value in zip(rows, values, strict=True):
            out[row] = value
        return pa.array(out, pa.list_(pa.int64()))

    whole.__annotations__ = {"column": pa.Array, "return": pa.Array}
    held = vectors.select(F.col(id_col).alias("id"), arrow_udf(whole, "array<long>")(vector_col).alias("vector"))
    first = held.where("vector is not null").orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).collect()
    return np.array([r["vector"] for r in first], np.int64)


def fit_codebooks(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> list[np.ndarray]:
    """One array of entries (entries by components) for each part; none for a table without usable vectors.

    In each round every part goes to its nearest entry, and an entry becomes
    the mean of its parts, rounded down.  Entries without parts stay.
    """
    first = _first_entries(vectors, id_col, vector_col)
    if not len(first):
        return []
    entries = np.split(first, PARTS, axis=1)
    width = entries[0].shape[1]
    only = vectors.select(F.col(vector_col).alias("vector"))
    for _ in range(ROUNDS):
        sums = only.mapInArrow(_summed(entries), "part int, entry int, parts long, total array<long>")
        means = sums.groupBy("part", "entry").agg(F.sum("parts").alias("parts"),
                                                  *[F.sum(F.col("total")[k]).alias(f"t{k}") for k in range(width)])
        entries = [e.copy() for e in entries]
        for part, entry, parts, *total in means.collect():  # PARTS * ENTRIES rows at most
            entries[part][entry] = np.array(total) // parts
    return entries


def _summed(entries: list[np.ndarray]):
    """A task's number of parts and their sum for each entry."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(e) for e in entries]
        total = np.zeros((PARTS, *entries[0].shape), np.int64)
        parts = np.zeros((PARTS, len(entries[0])), np.int64)
        for batch in batches:
            _, vectors = whole_vectors(batch[0])
            if len(vectors):
                codes, _ = _assigned(books, vectors)
                for part, own in enumerate(np.split(vectors, PARTS, axis=1)):
                    np.add.at(total[part], codes[:, part], own)
                    parts[part] += np.bincount(codes[:, part], minlength=parts.shape[1])
        part, entry = np.nonzero(parts)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "parts": parts[part, entry], "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    return add


_CODE = pa.struct([("code", pa.string()), ("error", pa.int64())])


def vector_code(entries: list[np.ndarray], vector: Column | str) -> Column:
    """``code`` and ``error`` of a vector column: entry numbers in hexadecimal and the squared distance to them.

    Both are null where the vector is unusable (see :func:`whole_vectors`).
    """
    def encode(column: pa.Array) -> pa.Array:
        codes, errors = np.full(len(column), None, object), np.zeros(len(column), np.int64)
        rows, vectors = whole_vectors(column)
        if len(vectors):
            numbers, errors[rows] = _assigned([Codebook(e) for e in entries], vectors)
            codes[rows] = [bytes(n).hex() for n in numbers.astype(np.uint8)]
        text = pa.array(codes, pa.string())
        return pa.StructArray.from_arrays([text, pa.array(errors, mask=text.is_null().to_numpy(zero_copy_only=False))],
                                          fields=list(_CODE))

    encode.__annotations__ = {"column": pa.Array, "return": pa.Array}
    return arrow_udf(encode, from_arrow_type(_CODE))(vector)


def decoded_vector(entries: list[np.ndarray], code: str) -> np.ndarray:
    """The vector that a code stands for, in its original scale."""
    return np.concatenate([e[n] for e, n in zip(entries, bytes.fromhex(code), strict=True)]) / SCALE


def compressed(vectors: DataFrame, entries: list[np.ndarray], vector_col: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` and ``error`` instead of the vector; rows without a usable vector are left out."""
    others = [c for c in vectors.columns if c not in (vector_col, "code", "error")]
    coded = vectors.select(*others, vector_code(entries, vector_col).alias(vector_col))
    return coded.select(*others, f"{vector_col}.code", f"{vector_col}.error").where("code is not null")


def codebook_digest(entries: list[np.ndarray]) -> str:
    """SHA-256 of all components, joined by commas."""
    return sha256(",".join(str(c) for e in entries for c in e.ravel().tolist()).encode()).hexdigest()


def vector_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every stored vector, with the error of its label's vectors together.

    Null labels count as one label.
    """
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding", "label"])
    entries = fit_codebooks(vectors)
    coded = stored(compressed(vectors, entries), "vector-codes")
    of_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("_label")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(codebook_digest(entries)).alias("codebooks_sha256"))
