"""Ranked lexical search: the best documents for each of many items, by shared terms.

A first pass over the documents keeps how often each one holds the terms of
the items, and its length.  From these come document frequencies, term weights
and the impact of a term in a document, all whole numbers.  A second pass lays
out a tile of documents as a dense matrix of impacts and multiplies it with
the items' weighted terms.  The product is exact: a tile holds only so many
terms that its sums stay below 2**53, and tiles are added as 64-bit integers.

Items are taken in blocks with a bounded number of terms; each block is one
search of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.llm.frames import limit_batches, stored
from trailhead.llm.shingle_join import word_hashes
from trailhead.session import read_table

#: Influence of a document's length on the impact of its terms, in hundredths.
LENGTH_SHARE = 75
#: Terms in a block of items, about; and terms and documents in a tile: 16 MB of impacts.
BLOCK_TERMS, TILE_TERMS, TILE_DOCUMENTS = 1 << 16, 2048, 1024
#: Items in a block, at most.
BLOCK_ITEMS = 1024
#: No impact is larger.
MOST_IMPACT = 1_000_000
EXACT = 1 << 53

# Terms are runs of ASCII letters and digits and of everything beyond ASCII; A to Z count as a to z.
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())


def term_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each term of a text, in order."""
    return word_hashes(text or "", _TERM_BYTES)


@dataclass
class ItemBlock:
    """Items searched together: ids, sorted hashes of their terms, and each item's terms with their repeats."""
    ids: list[int]
    terms: np.ndarray
    held: list[tuple[np.ndarray, np.ndarray]]


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[ItemBlock]:
    """Items with terms, in blocks.  Only one block is held at a time.

    Fully repeated rows count once; different texts under one id make one item.
    """
    texts = (items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).dropna().distinct()
             .groupBy("id").agg(F.sort_array(F.collect_list("text")).alias("texts")).orderBy("id"))
    ids, held, size = [], [], 0

    def block() -> ItemBlock:
        terms = np.unique(np.concatenate([t for t, _ in held]))
        return ItemBlock(ids, terms, [(np.searchsorted(terms, t), n) for t, n in held])

    for row in texts.toLocalIterator():
        terms, repeats = np.unique(np.concatenate([term_hashes(t) for t in row["texts"]]), return_counts=True)
        if not len(terms):
            continue
        if held and (size + len(terms) > BLOCK_TERMS or len(ids) == BLOCK_ITEMS):
            yield block()
            ids, held, size = [], [], 0
        ids.append(row["id"])
        held.append((terms, repeats))
        size += len(terms)
    if held:
        yield block()


def _term_counts(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """``doc_id, length, term, times``: each document's number of terms, and how often it holds those asked for."""
    asked = docs.sparkSession.sparkContext.broadcast(terms)  # one block's

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = asked.value
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch[1]:
                hashes = term_hashes(text.as_py())
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                term, repeats = np.unique(at[known[at] == hashes], return_counts=True)
                lengths.append(len(hashes))
                found.append(term)
                times.append(repeats)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch[0], "length": pa.array(lengths, pa.int64()),
                "term": pa.array(found, pa.list_(pa.int32())), "times": pa.array(times, pa.list_(pa.int32()))})

    return docs.mapInArrow(count, "doc_id long, length long, term array<int>, times array<int>")


def _weights(block: ItemBlock, documents: int, counts: DataFrame) -> np.ndarray:
    """Weight of each term of the block, higher for rarer ones."""
    weight = np.zeros(len(block.terms), np.int64)
    for term, holders in counts.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        weight[term] = floor(1000 * log((2 * documents + 2) / (2 * holders + 1)))
    return weight


def _tiles(block: ItemBlock, weight: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """First term and weights (items by terms) of each tile of terms; sums over a tile stay exact."""
    tiles, start = [], 0
    most = np.zeros(len(weight), np.int64)
    for terms, repeats in block.held:
        most[terms] = np.maximum(most[terms], repeats)
    reach = np.cumsum(most * weight * MOST_IMPACT, dtype=float)
    while start < len(weight):
        base = reach[start - 1] if start else 0.0
        stop = max(start + 1, min(start + TILE_TERMS, int(np.searchsorted(reach, base + EXACT / 2))))
        matrix = np.zeros((len(block.ids), stop - start))
        for item, (terms, repeats) in enumerate(block.held):
            inside = slice(*np.searchsorted(terms, [start, stop]))
            matrix[item, terms[inside] - start] = repeats[inside] * weight[terms[inside]]
        tiles.append((start, matrix))
        start = stop
    return tiles


def _best(found: np.ndarray, k: int) -> np.ndarray:
    """Of rows ``item, score, doc_id``, the ``k`` best of each item; equal scores by smaller id."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    first = np.searchsorted(found[0], found[0])
    return found[:, np.arange(found.shape[1]) - first < k]


def _search(docs: DataFrame, block: ItemBlock, k: int) -> DataFrame:
    counts = stored(_term_counts(docs, block.terms), "term-counts")
    documents, total = counts.where("length > 0").agg(F.count("*"), F.sum("length")).first()
    tiles = docs.sparkSession.sparkContext.broadcast(_tiles(block, _weights(block, documents, counts)))
    ids = np.array(block.ids)

    def impacts(part: pa.RecordBatch) -> Iterator[np.ndarray]:
        """Impacts of each tile of terms (terms by documents)."""
        doc = np.repeat(np.arange(part.num_rows), part["term"].value_lengths().to_numpy())
        term, times = part["term"].flatten().to_numpy(), part["times"].flatten().to_numpy().astype(np.int64)
        # plain integers: the product of length and number of documents may pass 64 bits
        norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // total for n in part["length"].to_pylist()])
        impact = 1_000_000_000 * times // (1000 * times + 8 * norm[doc])
        for start, weights in tiles.value:
            dense = np.zeros((weights.shape[1], part.num_rows))
            own = (term >= start) & (term < start + weights.shape[1])
            dense[term[own] - start, doc[own]] = impact[own]
            yield weights @ dense

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)
        least = np.ones(len(ids), np.int64)  # score that a document needs to be among the best so far
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(start, TILE_DOCUMENTS)
                scores = sum(product.astype(np.int64) for product in impacts(part))
                item, doc = np.nonzero(scores >= least[:, None])
                new = np.stack([item, scores[item, doc], part["doc_id"].to_numpy()[doc]])
                best = _best(np.concatenate([best, new], axis=1), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(ids)) == k)
                least[full] = best[1, np.searchsorted(best[0], full, "right") - 1]
        yield pa.RecordBatch.from_pydict({"item_id": ids[best[0]], "doc_id": best[2], "score": best[1]})

    return (counts.where("doc_id is not null and size(term) > 0")
            .mapInArrow(rank, "item_id long, doc_id long, score long"))


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents with the highest scores above 0 for each item.

    Equal scores rank by smaller id.  Null and empty texts have no terms;
    items without terms get no rows.  Documents with a null id count in the
    statistics but are not returned.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = [stored(_search(docs, block, k), "block-ranking") for block in item_blocks(items, item_col, item_text_col)]
    empty = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found, empty).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score"))


def ranking_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return best_documents(read_table(spark, base_dir, "documents", ["doc_id", "text"]),
                          read_table(spark, base_dir, "benchmark", ["item_id", "text"]))
