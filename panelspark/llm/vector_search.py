"""Approximate nearest neighbours through robustly pruned graphs.

Distinct vectors are dealt at random into shards that fit in a task.  Each shard
gets a directed graph: greedy searches propose a vector's neighbours, and
pruning keeps an edge only if no kept neighbour is much closer to its target,
so edges lead in different directions and a search reaches every region.  A
beam search then walks each shard's graph for each query, and the nearest finds
of all shards are the answer, by exact distances.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelspark.llm.storage import stored
from panelspark.sources.tables import read_table

SHARD_VECTORS = 16_000
#: Queries that walk a shard's graph side by side.
QUERY_BLOCK = 500


@dataclass(frozen=True)
class GraphSettings:
    edges: int = 32
    build_beam: int = 64
    search_beam: int = 300
    #: An edge is dropped if a kept neighbour is this many times closer to its target than the vector is.
    slack: float = 1.2


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances of each row of ``x`` (n, d) from its own rows of ``y`` (n, m, d)."""
    difference = y - x[:, None, :]
    return np.einsum("nmd,nmd->nm", difference, difference)


def beam_search(vectors: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the ids and squared distances of the ``beam`` nearest vectors that a greedy walk meets.

    ``graph`` has a row of neighbour ids for each vector, -1 where there are
    fewer.  Unused places of the result have id -1 and distance infinity.
    """
    n = len(queries)
    ids = np.full((n, beam), -1)
    far = np.full((n, beam), np.inf, vectors.dtype)
    ids[:, 0], far[:, 0] = start, _squares(queries, vectors[np.full((n, 1), start)])[:, 0]
    open_ = ids >= 0
    seen = np.zeros((n, len(vectors)), bool)
    seen[:, start] = True
    active = np.arange(n)
    while len(active):
        nearest = np.where(open_[active], far[active], np.inf).argmin(1)
        open_[active, nearest] = False
        new = graph[ids[active, nearest]]
        known = (new < 0) | seen[active[:, None], new]
        seen[active[:, None], np.where(new < 0, start, new)] = True
        distance = np.where(known, np.inf, _squares(queries[active], vectors[new]))
        all_ids = np.concatenate([ids[active], np.where(known, -1, new)], 1)
        all_far = np.concatenate([far[active], distance], 1)
        all_open = np.concatenate([open_[active], ~known], 1)
        best = np.argpartition(all_far, beam - 1, 1)[:, :beam]
        ids[active], far[active], open_[active] = (np.take_along_axis(a, best, 1) for a in (all_ids, all_far, all_open))
        active = active[open_[active].any(1)]
    order = far.argsort(1, kind="stable")
    return np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)


def _pruned(vectors: np.ndarray, own: int, near: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """The neighbours that stay, nearest first."""
    near = np.unique(near[(near >= 0) & (near != own)])
    rows = vectors[near]
    far = ((rows - vectors[own]) ** 2).sum(1)
    order = far.argsort(kind="stable")
    near, rows, far = near[order], rows[order], far[order]
    squares = (rows**2).sum(1)
    between = squares[:, None] + squares - 2 * rows @ rows.T
    left, kept = np.ones(len(near), bool), []
    for i in range(len(near)):
        if left[i]:
            kept.append(near[i])
            if len(kept) == settings.edges:
                break
            left &= settings.slack**2 * between[i] > far
    return np.array(kept, int)


def build_graph(vectors: np.ndarray, settings: GraphSettings = GraphSettings()) -> tuple[np.ndarray, int]:
    """The pruned graph of distinct vectors, and the vector at which searches start.

    Vectors join in batches that double in size; each searches the graph so
    far, and its neighbours get edges back.
    """
    n = len(vectors)
    graph = np.full((n, settings.edges), -1)
    start = int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())
    order = np.random.default_rng(7).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    done = 1
    while done < n:
        batch = order[done : done + min(done, 256)]
        found, _ = beam_search(vectors, graph, start, vectors[batch], settings.build_beam)
        back: dict[int, list[int]] = {}
        for own, near in zip(batch, found):
            # Vectors of one batch can't find each other in the graph yet.
            kept = _pruned(vectors, own, np.concatenate([near, batch]) if done < 1000 else near, settings)
            graph[own] = -1
            graph[own, : len(kept)] = kept
            for other in kept:
                back.setdefault(int(other), []).append(int(own))
        for other, new in back.items():
            near = np.union1d(graph[other][graph[other] >= 0], new)
            kept = near if len(near) <= settings.edges else _pruned(vectors, other, near, settings)
            graph[other] = -1
            graph[other, : len(kept)] = kept
        done += len(batch)
    return graph, start


def _usable(vectors: DataFrame) -> DataFrame:
    """Vectors without nulls, NaN or infinite parts, and not all zero, as arrays of doubles."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite & F.exists("vector", lambda x: x != 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, settings: GraphSettings = GraphSettings()) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` found for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``vector`` (an array of numbers).  ``score`` is
    the Euclidean distance in double precision; ties go to the smaller id.  A
    query's own id is no answer to it.  Vectors that are null, zero or hold
    null or non-finite parts take no part, and vectors are compared with those
    of the same length.  Equal vectors are one in the graph: of each, the
    k + 1 smallest ids can be answers, and the others can't.
    """
    same = Window.partitionBy("vector").orderBy("vec_id")
    smallest = _usable(vectors).select("vec_id", "vector").distinct().withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    distinct = stored(smallest.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = -(-distinct.count() // SHARD_VECTORS) or 1
    dealt = distinct.select(F.size("vector").alias("length"), F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"), "vector", "ids")

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        points = np.array(shard["vector"].tolist(), np.float64)
        graph, start = build_graph(points.astype(np.float32), settings)
        sizes = shard["ids"].map(len).to_numpy(np.int64)
        blobs = [np.concatenate(shard["ids"].to_list()).astype(np.int64), sizes, points, graph.astype(np.int32)]
        return pd.DataFrame([[shard["length"].iloc[0], shard["shard"].iloc[0], start, *[b.tobytes() for b in blobs]]])

    graph_type = "length int, shard long, start int, ids binary, sizes binary, points binary, graph binary"
    graphs = stored(dealt.groupBy("length", "shard").applyInPandas(build, graph_type), "vector-graphs")

    asked = _usable(queries).select(F.size("vector").alias("length"), "vec_id", "vector")
    blocks = -(-asked.count() // QUERY_BLOCK) or 1
    asked = asked.groupBy("length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    # Every block of queries visits every shard.
    visits = asked.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).join(graphs, ["length", "shard"])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for visit in (v for batch in batches for v in batch.itertuples()):
            points = np.frombuffer(visit.points, np.float64).reshape(-1, visit.length)
            graph = np.frombuffer(visit.graph, np.int32).reshape(len(points), -1)
            ids = np.split(np.frombuffer(visit.ids, np.int64), np.cumsum(np.frombuffer(visit.sizes, np.int64))[:-1])
            own = np.array([q["vec_id"] for q in visit.queries])
            wanted = np.array([q["vector"] for q in visit.queries], np.float64)
            found, _ = beam_search(points.astype(np.float32), graph, visit.start, wanted.astype(np.float32), settings.search_beam)
            rows = []
            for query, vector, near in zip(own, wanted, found):
                near = near[near >= 0]
                far = np.sqrt(((points[near] - vector) ** 2).sum(1))
                # The query itself may be among them, and all at the last distance are tied.
                tied = far <= np.partition(far, min(k, len(far) - 1))[min(k, len(far) - 1)]
                near, far = near[tied], far[tied]
                answers = sorted((d, i) for d, place in zip(far.tolist(), near) for i in ids[place].tolist() if i != query)
                rows += [(query, i, d) for d, i in answers[:k]]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    found = visits.mapInPandas(search, "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of ``embeddings``."""
    vectors = read_table(spark, sf_dir, "embeddings", ["vec_id", "embedding"])
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    return nearest_vectors(vectors, vectors.where("vec_id % 100 = 0"))
