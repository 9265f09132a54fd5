"""Approximate nearest neighbours by cosine, with a pruned directed graph in each shard.

Vectors are dealt into shards that fit into memory.  In a shard they enter the
graph in batches: a greedy search proposes neighbours, and relaxed distance
pruning keeps a diverse few of them.  Every query then runs a beam search in
every shard, and the best of all shards remain.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.llm.frames import stored
from trailhead.session import read_table

#: Vectors in a shard, about.
SHARD_VECTORS = 4096
#: Queries that search a shard together, about.
QUERY_BLOCK = 4096
#: Edges that leave a vector, at most.
DEGREE = 32
#: Vectors that a search keeps in view.
BEAM = 64
#: Vectors that a search leaves for their neighbours at a time.
STEPS_AT_ONCE = 4
#: An edge is dropped if a kept neighbour is closer to its end by this factor (of squared distances).
RELAXATION = 1.2
#: Vectors that enter the graph together.
BATCH = 256


def _expand(graph: np.ndarray, unit: np.ndarray, queries: np.ndarray, start: int,
            beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Beam search for a batch of queries: ids found nearest first (-1 where there are fewer), and all ids left behind."""
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(unit)), bool)
    writer = np.zeros((len(queries), len(unit) + 1), np.int16)  # the last column takes what stands for no vector
    ids = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, np.float32)
    left = np.ones((len(queries), beam), bool)
    ids[:, 0], far[:, 0], left[:, 0] = start, 1 - queries @ unit[start], False
    seen[:, start] = True
    path = []
    while not left.all():
        # the nearest vectors not yet left
        pick = np.argsort(np.where(left, np.inf, far), axis=1, kind="stable")[:, :STEPS_AT_ONCE]
        chosen = np.where(left[rows, pick], -1, ids[rows, pick])
        left[rows, pick] = True
        path.append(chosen)
        new = np.where(chosen[:, :, None] >= 0, graph[chosen], -1).reshape(len(queries), -1)
        columns = np.arange(new.shape[1], dtype=np.int16)
        writer[rows, new] = columns
        fresh = (new >= 0) & ~seen[rows, new] & (writer[rows, new] == columns)
        at, column = np.nonzero(fresh)
        seen[at, new[at, column]] = True
        distance = np.full(new.shape, np.inf, np.float32)
        distance[at, column] = 1 - np.einsum("ij,ij->i", unit[new[at, column]], queries[at])
        far = np.concatenate([far, distance], axis=1)
        order = np.argsort(far, axis=1, kind="stable")[:, :beam]
        far = far[rows, order]
        ids = np.concatenate([ids, np.where(fresh, new, -1)], axis=1)[rows, order]
        left = np.concatenate([left, ~fresh], axis=1)[rows, order]
    return ids, np.concatenate(path, axis=1)


def _prune(unit: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Neighbours of each point, at most ``DEGREE``: the nearest candidate, then the nearest not close to a kept one."""
    rows = np.arange(len(points))
    vectors = unit[candidates]
    far = 1 - np.einsum("bcd,bd->bc", vectors, unit[points])
    far[(candidates < 0) | (candidates == points[:, None])] = np.inf
    kept = np.full((len(points), DEGREE), -1)
    for k in range(DEGREE):
        nearest = np.argmin(far, axis=1)
        alive = np.isfinite(far[rows, nearest])
        if not alive.any():
            break
        kept[alive, k] = candidates[rows, nearest][alive]
        between = 1 - np.einsum("bcd,bd->bc", vectors, vectors[rows, nearest])
        far[RELAXATION * between <= far] = np.inf
        far[rows, nearest] = np.inf
        far[candidates == candidates[rows, nearest][:, None]] = np.inf
    return kept


def build_graph(unit: np.ndarray, seed: int = 0) -> tuple[np.ndarray, int]:
    """Neighbour lists (-1 where there are fewer) of unit vectors, and the vector where searches start."""
    size = len(unit)
    graph = np.full((size, DEGREE), -1)
    start = int(np.argmax(unit @ unit.mean(axis=0)))
    order = np.random.default_rng(seed).permutation(size)
    order = np.concatenate([[start], order[order != start]])
    for begin in range(0, size, BATCH):
        points = order[begin:begin + BATCH]
        if begin == 0:
            candidates = np.broadcast_to(points, (len(points), len(points)))
        else:
            candidates = np.concatenate(_expand(graph, unit, unit[points], start, BEAM), axis=1)
        graph[points] = _prune(unit, points, candidates)
        # every edge is offered in the other direction too
        into, origin = graph[points].ravel(), np.repeat(points, DEGREE)
        into, origin = into[(held := into >= 0)], origin[held]
        by_end = np.argsort(into, kind="stable")
        ends, first, count = np.unique(into[by_end], return_index=True, return_counts=True)
        offered = np.full((len(ends), count.max(initial=0)), -1)
        column = np.arange(len(into)) - np.repeat(first, count)
        offered[np.repeat(np.arange(len(ends)), count), column] = origin[by_end]
        for part in range(0, len(ends), BATCH):
            own = ends[part:part + BATCH]
            graph[own] = _prune(unit, own, np.concatenate([graph[own], offered[part:part + BATCH]], axis=1))
    return graph, start


def _unit(vectors: np.ndarray) -> np.ndarray:
    # scaled first, so that very large or small components do not overflow when squared
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector`` in double precision, without vectors that have no direction."""
    value = F.col("vector")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .dropna().where(finite & F.exists(value, lambda x: x != 0)))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: about the ``k`` nearest ``vectors`` of each query, other than itself.

    ``score`` is the cosine in double precision; equal scores rank by smaller
    id.  Null or zero vectors, and those with a null or non-finite component,
    take no part.  All vectors have one length; ids are unique.
    """
    queries = stored(_usable(queries, id_col, vector_col), "queries")
    # Of equal vectors only the first k + 1 ids can be among anyone's nearest; they share one place in the graph.
    same = Window.partitionBy("vector").orderBy("id")
    nodes = stored(_usable(vectors, id_col, vector_col).withColumn("_place", F.row_number().over(same))
                   .where(F.col("_place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")),
                   "vectors")
    shards = max(1, round(nodes.count() / SHARD_VECTORS))
    blocks = max(1, round(queries.count() / QUERY_BLOCK))

    def index(table: pa.Table) -> pa.Table:
        graph, start = build_graph(_unit(_matrix(table["vector"])).astype(np.float32))
        return (table.append_column("edges", pa.array(list(graph.astype(np.int32)), pa.list_(pa.int32())))
                .append_column("start", pa.array(np.arange(len(graph)) == start))
                .append_column("place", pa.array(np.arange(len(graph)))))

    dealt = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)))
    indexed = stored(dealt.groupBy("shard").applyInArrow(
        index, "vector array<double>, ids array<long>, shard long, edges array<int>, start boolean, place long"), "graph")

    def search(key: tuple, shard: pa.Table, asked: pa.Table) -> pa.Table:
        found = [_search_block(shard, asked.slice(at, BATCH), k) for at in range(0, asked.num_rows, BATCH)] \
            if shard.num_rows else []
        return pa.concat_tables([_FOUND.empty_table(), *found])

    numbers = lambda count: F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))
    by_block = indexed.withColumn("block", F.explode(numbers(blocks)))
    by_shard = (queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn("shard", F.explode(numbers(shards))))
    found = by_block.groupBy("shard", "block").cogroup(by_shard.groupBy("shard", "block")).applyInArrow(
        search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _search_block(shard: pa.Table, asked: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of one shard for a few queries, with exact scores."""
    shard = shard.sort_by("place")
    vectors, wanted = _unit(_matrix(shard["vector"])), _unit(_matrix(asked["vector"]))
    start = int(np.argmax(shard["start"].to_numpy()))
    near, _ = _expand(_matrix(shard["edges"]), vectors.astype(np.float32), wanted.astype(np.float32), start, BEAM)
    scores = np.clip(np.einsum("bcd,bd->bc", vectors[near], wanted), -1, 1)
    ids, rows = shard["ids"].to_pylist(), []
    for query, places, values in zip(asked["id"].to_pylist(), near, scores, strict=True):
        own = [(-value, i) for place, value in zip(places, values, strict=True) if place >= 0
               for i in ids[place] if i != query]
        rows += [(query, i, -value) for value, i in sorted(own)[:k]]
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    return pa.table([pa.array(c, t) for c, t in zip(columns, _FOUND.types, strict=True)], schema=_FOUND)


def neighbour_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five nearest neighbours of every fiftieth stored vector, among all others."""
    vectors = read_table(spark, base_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))
