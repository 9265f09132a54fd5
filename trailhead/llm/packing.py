"""Packing of tokenised documents into fixed-length training sequences.

Documents are dealt by hash into groups of bounded size, and each group is
packed by itself.  Within a group, longest first, every piece goes into the
open sequence where the sum of squares of the numbers of open sequences per
remaining gap becomes smallest; that keeps gaps of all sizes at hand, so later
pieces find one that fits exactly.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trailhead.llm.bpe import byte_symbols
from trailhead.llm.frames import limit_batches
from trailhead.session import read_table

#: Tokens in a sequence.
CAPACITY = 2048
#: Id that ends every document.
END_ID = 0
#: About this many documents are packed together.
GROUP_DOCUMENTS = 4096
#: How this kind of vocabulary cuts a text before merging.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@lru_cache(maxsize=2)
def byte_encoding(path: str) -> tiktoken.Encoding:
    """Fast encoder for a byte-level tokenizer file, whose ids are in the order of its merges."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    byte_of = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    added = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, s)): i for s, i in spec["model"]["vocab"].items() if s not in added}
    return tiktoken.Encoding(path, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _library_encoder(path: str) -> Tokenizer:
    encoder = Tokenizer.from_file(path)
    encoder.no_truncation()
    encoder.no_padding()
    return encoder


def token_ids(text: str | None, path: str) -> np.ndarray:
    """Token ids of a text of any kind and length."""
    try:
        return byte_encoding(path).encode_to_numpy(text or "", allowed_special="all")
    except ValueError:  # the fast encoder gives up on about a million white-space characters in a row
        return np.array(_library_encoder(path).encode(text, add_special_tokens=False).ids, np.uint32)


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Token ids of each document, cut to pieces that fit into a sequence.

    Returns ``doc_id, piece, start, length, ids``: ``ids`` are little-endian
    unsigned 32-bit integers, closed by ``end_id``.  Only documents over
    ``capacity`` are cut; the first piece takes the odd length.  A null text is
    an empty document: one piece with ``end_id`` alone.
    """
    limit_batches(docs.sparkSession)
    end = np.array([end_id], dtype="<u4")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = np.append(token_ids(text.as_py(), tokenizer), end)
                total = len(ids)
                starts = [0, *range((total - 1) % capacity + 1, total, capacity)]
                rows += [(doc, piece, a, b - a, ids[a:b].tobytes())
                         for piece, (a, b) in enumerate(zip(starts, [*starts[1:], total], strict=True))]
                if len(rows) >= 500:
                    yield _pieces(rows, batch.schema.field(0).type)
                    rows = []
            yield _pieces(rows, batch.schema.field(0).type)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), text_col).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 5
    kinds = {"doc_id": id_type, "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)],
                                      names=list(kinds))


def place_lengths(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length, none of which exceeds ``capacity``."""
    sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by remaining gap
    count = np.zeros(capacity + 1, np.int64)
    used = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        # Moving one sequence from gap g to g - size changes the sum of squares by 2 (n[g - size] - n[g] + 1).
        change = count[:capacity + 1 - size] - count[size:]
        change[0] = -count[size] if size else 0  # a full sequence is no longer open
        change = np.where(count[size:] > 0, change, np.iinfo(np.int64).max)
        gap = int(np.argmin(change)) + size
        if count[gap]:
            sequence = open_at[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence, used = capacity, used, used + 1
        sequences[i], offsets[i] = sequence, capacity - gap
        if gap > size:
            open_at[gap - size].append(sequence)
            count[gap - size] += 1
    return sequences, offsets


def packed(pieces: DataFrame, groups: int, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``doc_id``, ``piece`` and ``length``.

    All other columns are kept.  ``groups`` sets the number of groups packed
    separately; each wastes at most part of a few sequences.
    """
    kept = pieces.columns
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))

    def place(table: pa.Table) -> pa.Table:
        sequences, offsets = place_lengths(table["length"].to_numpy(), capacity)
        first = table["_group"][0].as_py() << 32
        placed = (table.select(kept).append_column("sequence_id", pa.array(sequences + first))
                  .append_column("offset", pa.array(offsets)))
        # small batches: the receiving side sets aside memory for a whole one
        return pa.Table.from_batches(placed.to_batches(max_chunksize=250), placed.schema)

    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return dealt.groupBy("_group").applyInArrow(place, schema)


def pack_groups(documents: int) -> int:
    """Number of groups for so many documents."""
    return max(1, round(documents / GROUP_DOCUMENTS))


def packing_report(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document's pieces in the packed sequences, with a checksum of their ids.

    ``tokenizer`` is a tokenizer file that all executors can open; by default
    the byte-level vocabulary in the folder named by ``TOKENIZER_DIR``.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, base_dir, "documents", ["doc_id", "text"])
    pieces = token_pieces(docs, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packed(pieces, pack_groups(docs.count()))
