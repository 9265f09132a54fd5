"""Bloom filters over 64-bit keys, built in tasks and merged piece by piece.

A filter never misses a key, and rarely reports one that was not there.  Its
size follows the number of keys up to ``MAX_BITS``; beyond that it reports
more keys than needed, which costs time in the exact step after it but never
changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BooleanType

from trailhead.llm.frames import stored

#: Largest filter: 32 MB.
MAX_BITS = 1 << 28
BITS_PER_KEY = 16
HASHES = 3
#: Filters are merged in pieces of this many bytes.
PIECE = 1 << 16


def filter_bits(keys: int) -> int:
    """Filter size for so many keys: a power of two that fills whole pieces."""
    wanted = max(PIECE * 8, min(MAX_BITS, BITS_PER_KEY * keys))
    return 1 << (wanted - 1).bit_length()


def bit_positions(keys: np.ndarray, bits: int) -> np.ndarray:
    """``HASHES`` positions for each key."""
    keys = keys.astype(np.uint64)
    step = (keys * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    shift = np.uint64(64 - (bits.bit_length() - 1))
    mixed = [((keys + np.uint64(i) * step) * np.uint64(0xD6E8FEB86659FD93)) >> shift for i in range(HASHES)]
    return np.stack(mixed).astype(np.int64)


def _add(once: np.ndarray, twice: np.ndarray, positions: np.ndarray) -> None:
    """Set bits in ``once``, and in ``twice`` where the bit was or becomes set more than once."""
    where, times = np.unique(positions, return_counts=True)
    byte, bit = where >> 3, (1 << (where & 7)).astype(np.uint8)
    starts = np.flatnonzero(np.diff(byte, prepend=-1))
    touched, new = byte[starts], np.bitwise_or.reduceat(bit, starts)
    repeated = np.bitwise_or.reduceat(np.where(times > 1, bit, 0).astype(np.uint8), starts)
    twice[touched] |= repeated | (once[touched] & new)
    once[touched] |= new


class KeyFilter:
    """Tells whether 64-bit keys may be held; usable in tasks (``holds``) and on columns (by calling it)."""

    def __init__(self, held: Broadcast, bits: int):
        self.held, self.bits = held, bits

    def holds(self, keys: pa.Array) -> np.ndarray:
        positions = bit_positions(keys.fill_null(0).to_numpy(zero_copy_only=False), self.bits)
        found = (self.held.value[positions >> 3] >> (positions & 7).astype(np.uint8) & 1).all(axis=0)
        return found & keys.is_valid().to_numpy(zero_copy_only=False)

    def __call__(self, key: Column | str) -> Column:
        def may_hold(asked: pa.Array) -> pa.Array:
            return pa.array(self.holds(asked))

        may_hold.__annotations__ = {"asked": pa.Array, "return": pa.Array}
        return arrow_udf(may_hold, BooleanType())(key)


def key_filter(keys: DataFrame, count: int, repeated: bool = False) -> KeyFilter:
    """A filter that tells whether a 64-bit key may be among ``keys``.

    ``keys`` has one long column; ``count`` is about its number of rows.  With
    ``repeated`` the filter tells whether the key may occur more than once.
    Null keys are not held, and asking for one gives false.
    """
    bits = filter_bits(count)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            if batch.num_rows:
                # a key may hit one position with two of its hashes; that is not a repeated key
                own = bit_positions(batch[0].to_numpy(), bits)
                own.sort(axis=0)
                fresh = np.concatenate([own[:1], np.where(own[1:] == own[:-1], -1, own[1:])])
                _add(once, twice, fresh[fresh >= 0])
        yield from _pieces({i: (once[a:a + PIECE], twice[a:a + PIECE])
                            for i, a in enumerate(range(0, len(once), PIECE)) if once[a:a + PIECE].any()})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for piece, *both in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                once, twice = (np.frombuffer(b, np.uint8) for b in both)
                if piece in merged:
                    old_once, old_twice = merged[piece]
                    once, twice = old_once | once, old_twice | twice | (old_once & once)
                merged[piece] = once, twice
        yield from _pieces(merged)

    schema = "piece int, once binary, twice binary"
    pieces = (keys.dropna().mapInArrow(build, schema).repartition("piece").mapInArrow(merge, schema)
              .select("piece", "twice" if repeated else "once"))
    held = np.zeros(bits // 8, np.uint8)
    for piece, part in pieces.collect():  # MAX_BITS at most
        held[piece * PIECE:(piece + 1) * PIECE] = np.frombuffer(part, np.uint8)
    return KeyFilter(keys.sparkSession.sparkContext.broadcast(held), bits)


def _pieces(parts: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for piece, both in parts.items():
        yield pa.RecordBatch.from_pydict({"piece": pa.array([piece], pa.int32()),
                                          "once": [both[0].tobytes()], "twice": [both[1].tobytes()]})


def without_ids(docs: DataFrame, dropped: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Rows of ``docs`` whose id is not in ``dropped``.

    Only rows that a filter takes for dropped ones are joined; all others, with
    their texts, stay where they are.  Rows with a null id are kept.
    """
    taken = {c.lower() for c in docs.columns}
    asked, gone = (next(n for k in range(len(taken) + 1) if (n := f"{name}{k}") not in taken) for name in ("_asked", "_dropped"))
    ids = stored(dropped.select(F.col(id_col).alias(gone)).dropna().distinct(), "dropped-ids")
    key = lambda column: F.xxhash64(column)
    may_drop = key_filter(ids.select(key(gone)), ids.count())
    rows = docs.withColumn(asked, may_drop(key(id_col)))
    suspects = rows.where(F.col(asked)).join(ids, F.col(id_col) == F.col(gone), "left_anti")
    return rows.where(~F.col(asked)).unionByName(suspects).drop(asked)
