"""Approximate nearest neighbours by inner product: one small-world graph per shard.

Vectors are dealt over shards of bounded size by a hash of their id. A shard keeps each distinct
vector once, as a node of a hierarchical navigable small-world graph: every level holds a random
share of the nodes of the level below, and a node is linked to near ones that lie in different
directions. The graph is stored as flat arrays of neighbours. Queries come in blocks; each block
is searched in every shard, and the best of all shards are merged.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelrank.llm.frames import table
from reelrank.sources.tables import cut_lineage

NEIGHBOURS = 20
SHARD = 4096
QUERIES = 1024
LINKS = 14
BREADTH = 96
LEVEL_SHARE = 16


def _spread(near: np.ndarray, alike: np.ndarray, most: int) -> np.ndarray:
    """From each row of candidates, nearest first (-1: none), at most ``most`` that are nearer to
    the row's node than to any candidate taken before; the others become -1."""
    n, width = near.shape
    taken = np.full((n, most), -1)
    count = np.zeros(n, int)
    rows = np.arange(n)
    for t in range(width):
        c = near[:, t]
        crowd = np.where(taken >= 0, alike[c[:, None], taken], -np.inf).max(axis=1)
        good = (c >= 0) & (count < most) & (crowd < alike[rows, c])
        taken[rows[good], count[good]] = c[good]
        count += good
    return taken


def link_level(vectors: np.ndarray, links: int) -> list[np.ndarray]:
    """Neighbours of each node of a level. A node is linked to near ones before it, so that all
    hang together, and these link back as far as they have room; the nearest always does."""
    n = len(vectors)
    alike = vectors @ vectors.T
    width = min(n, 4 * links)
    earlier = np.where(np.tri(n, k=-1, dtype=bool), alike, -np.inf)
    near = np.argpartition(-earlier, width - 1, axis=1)[:, :width]
    value = np.take_along_axis(earlier, near, axis=1)
    order = np.argsort(-value, axis=1, kind="stable")
    near = np.where(np.take_along_axis(value, order, axis=1) > -np.inf, np.take_along_axis(near, order, axis=1), -1)
    forward = _spread(near, alike, links)
    a, k = np.nonzero(forward >= 0)
    b = forward[a, k]
    source, target = np.concatenate([a, b]), np.concatenate([b, a])
    order = np.lexsort((-alike[source, target], source))
    source, target = source[order], target[order]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    both = np.full((n, 6 * links), -1)
    some = place < 6 * links
    both[source[some], place[some]] = target[some]
    kept = _spread(both, alike, 2 * links)
    back: list[list[int]] = [[] for _ in range(n)]
    for i in range(1, n):
        back[forward[i, 0]].append(i)
    return [np.union1d(row[row >= 0], back[i]).astype(np.int32) for i, row in enumerate(kept)]


class Graph:
    """Nodes in random order, so that the first ones make up the higher levels."""

    def __init__(self, vectors: np.ndarray, offsets: np.ndarray, neighbours: np.ndarray):
        self.vectors, self.offsets, self.neighbours = vectors, offsets, neighbours

    @classmethod
    def built(cls, vectors: np.ndarray, links: int = LINKS) -> Graph:
        """A graph over distinct vectors. An added coordinate gives all the same length, so that
        the largest inner product is also the nearest."""
        square = (vectors.astype(float) ** 2).sum(axis=1)
        level = np.column_stack([vectors, np.sqrt(square.max() - square)]).astype(np.float32)
        offsets, neighbours, size, at = [], [], len(vectors), 0
        while True:
            lists = link_level(level[:size], links)
            ends = at + np.cumsum([0, *map(len, lists)])
            offsets.append(np.append(ends, np.full(len(vectors) - size, ends[-1])))
            neighbours += lists
            at = ends[-1]
            if size <= LEVEL_SHARE:
                return cls(vectors, np.array(offsets, np.int64), np.concatenate(neighbours).astype(np.int32))
            size //= LEVEL_SHARE

    def search(self, query: np.ndarray, breadth: int = BREADTH) -> list[int]:
        """About ``breadth`` nodes with a large inner product, by best-first search."""
        best, score = 0, float(self.vectors[0] @ query)
        for level in range(len(self.offsets) - 1, 0, -1):
            while True:
                near = self.neighbours[self.offsets[level][best] : self.offsets[level][best + 1]]
                value = self.vectors[near] @ query
                if not len(near) or value.max() <= score:
                    break
                best, score = int(near[value.argmax()]), float(value.max())
        seen = np.zeros(len(self.vectors), bool)
        seen[best] = True
        todo, found = [(-score, best)], [(score, best)]
        starts = self.offsets[0]
        while todo:
            value, node = heappop(todo)
            if -value < found[0][0] and len(found) >= breadth:
                break
            near = self.neighbours[starts[node] : starts[node + 1]]
            near = near[~seen[near]]
            seen[near] = True
            for v, i in zip((self.vectors[near] @ query).tolist(), near.tolist()):
                if len(found) < breadth:
                    heappush(found, (v, i))
                elif v > found[0][0]:
                    heapreplace(found, (v, i))
                else:
                    continue
                heappush(todo, (-v, i))
        return [i for _, i in found]


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("vec_id")
    vectors = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    mixed = np.random.default_rng(5).permutation(len(distinct))
    place = np.argsort(mixed)[node.reshape(-1)]
    order = np.argsort(place, kind="stable")
    graph = Graph.built(distinct[mixed])
    return pd.DataFrame({
        "dims": [len(vectors[0])],
        "shard": [rows["shard"].iloc[0]],
        "ids": [rows["vec_id"].to_numpy()[order].tobytes()],
        "id_offsets": [np.searchsorted(place[order], np.arange(len(distinct) + 1)).astype(np.int64).tobytes()],
        "vectors": [graph.vectors.tobytes()],
        "offsets": [graph.offsets.tobytes()],
        "neighbours": [graph.neighbours.tobytes()],
    })


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({
        "dims": [rows["dims"].iloc[0]],
        "block": [rows["block"].iloc[0]],
        "query_ids": [rows["vec_id"].to_numpy().tobytes()],
        "queries": [np.stack(rows["vector"].to_numpy()).astype(np.float64).tobytes()],
    })


def _search(k: int, breadth: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        found: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        for r in rows.itertuples():
            vectors = np.frombuffer(r.vectors).reshape(-1, r.dims)
            offsets = np.frombuffer(r.offsets, np.int64).reshape(-1, len(vectors) + 1)
            graph = Graph(vectors.astype(np.float32), offsets, np.frombuffer(r.neighbours, np.int32))
            ids, at = np.frombuffer(r.ids, np.int64), np.frombuffer(r.id_offsets, np.int64)
            for own, query in zip(np.frombuffer(r.query_ids, np.int64), np.frombuffer(r.queries).reshape(-1, r.dims)):
                nodes = graph.search(query.astype(np.float32), max(breadth, 2 * k))
                scores = (vectors[nodes] * query).sum(axis=1)
                # The smallest ids of a vector's copies are all that can be among the nearest.
                some = [(s, i) for s, n in zip(scores.tolist(), nodes) for i in ids[at[n] : min(at[n + 1], at[n] + k + 1)].tolist() if i != own]
                for s, i in sorted(some, key=lambda x: (-x[0], x[1]))[:k]:
                    found["query_id"].append(own)
                    found["vec_id"].append(i)
                    found["score"].append(s)
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``(vec_id, vector, dims)`` of the vectors that can be compared."""
    v = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    some = F.exists("vector", lambda x: x != 0)
    return v.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & finite & some).withColumn("dims", F.size("vector"))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, id_col: str = "vec_id", vector_col: str = "embedding", breadth: int = BREADTH
) -> DataFrame:
    """For each row of ``queries`` its ``k`` nearest rows of ``vectors`` by inner product, its own
    id left out: ``query_id, rank, vec_id, score``, ties by the smaller id.

    Scores are exact, in double precision; the choice of rows is approximate. Vectors that are
    null, zero or hold a null or non-finite component take no part, and vectors of different
    lengths do not meet. Copies of a vector are found by their ids. Ids are taken to be
    unique; a repeated one can be found once for each of its rows. Empty tables give an empty
    result."""
    stored = usable_vectors(vectors, id_col, vector_col)
    asked = usable_vectors(queries, id_col, vector_col)
    shards, blocks = max(1, -(-stored.count() // SHARD)), max(1, -(-asked.count() // QUERIES))
    share = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    index = cut_lineage(stored.withColumn("shard", share(shards)).groupBy("dims", "shard").applyInPandas(
        _build, "dims int, shard int, ids binary, id_offsets binary, vectors binary, offsets binary, neighbours binary"
    ))
    packed = cut_lineage(asked.withColumn("block", share(blocks)).groupBy("dims", "block").applyInPandas(
        _block, "dims int, block int, query_ids binary, queries binary"
    ))
    meet = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(index, ["dims", "shard"])
    found = meet.groupBy("dims", "shard", "block").applyInPandas(_search(k, breadth), "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))
