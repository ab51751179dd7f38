"""Nearest neighbours by Euclidean distance through a permutation index.

A few hundred vectors serve as pivots.  Each vector is described by its nearest
pivots in order.  The index keeps an inverted file per pivot: the vectors that
have it among their nearest, and its place there.  A query reads the files of
its own nearest pivots only.  They give the footrule distance to every vector,
the sum of the differences in place, where a pivot that is not among a vector's
nearest takes the last place.  The best share by footrule is measured exactly.

Vectors are dealt into shards and queries into blocks, both of bounded size.
Each task searches one shard for one block.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 512
NEAREST_PIVOTS = 0.375  # of all pivots, posted for each vector
PIVOT_SAMPLE = 4096
RERANKED = 0.15
SHARD_ROWS = 1 << 14
BLOCK_QUERIES = 1 << 13
FOUND = "query_id long, vec_id long, score double"


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that can be compared.

    Rows without an id, and null, empty or zero vectors and those with null or
    non-finite parts are left out, as are vectors of another length than most.
    Rows of one id count as one vector, the least of them.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    typed = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    good = typed.where(F.col("vec_id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))
    sizes = good.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("vector") == (sizes["size"] if sizes else 0)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def choose_pivots(vectors: DataFrame, n: int = PIVOTS, sample: int = PIVOT_SAMPLE) -> np.ndarray:
    """``n`` distinct vectors from a sample of at most ``sample`` rows, picked by a hash of the id."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()["vector"].to_pylist()
    if not rows:
        return np.zeros((0, 0))
    distinct = np.unique(np.array(rows), axis=0)
    return distinct[np.random.default_rng(7).permutation(len(distinct))[:n]]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    order = np.argsort((pivots**2).sum(axis=1) - 2 * vectors @ pivots.T, axis=1, kind="stable")
    return order[:, : ceil(NEAREST_PIVOTS * len(pivots))]


class InvertedFiles:
    """For each pivot the vectors that have it among their nearest, and its place there."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray) -> None:
        near = nearest_pivots(vectors, pivots)
        self.size, self.last = near.shape
        order = np.argsort(near.reshape(-1), kind="stable")
        self.vectors, self.places = np.divmod(order, self.last)
        self.ends = np.cumsum(np.bincount(near.reshape(-1), minlength=len(pivots)))

    def footrule(self, own: np.ndarray) -> np.ndarray:
        """The footrule distance of every vector to a query, by the query's nearest pivots."""
        files = [slice(self.ends[p - 1] if p else 0, self.ends[p]) for p in own.tolist()]
        closer = [self.last - place - np.abs(self.places[file] - place) for place, file in enumerate(files)]
        found = np.bincount(np.concatenate([self.vectors[file] for file in files]), np.concatenate(closer), self.size)
        return self.last * (self.last + 1) // 2 - found


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int, reranked: float) -> list[np.ndarray]:
    """Query id, vector id and distance of each query's ``k`` nearest found among ``vectors``."""
    index = InvertedFiles(vectors, pivots)
    share = min(len(ids), max(ceil(reranked * len(ids)), k + 1))
    found: list[list[np.ndarray]] = [[], [], []]
    for query_id, query, own in zip(query_ids, queries, nearest_pivots(queries, pivots), strict=True):
        near = np.argpartition(index.footrule(own), share - 1)[:share]
        near = near[ids[near] != query_id]
        distance = np.sqrt(((vectors[near] - query) ** 2).sum(axis=1))
        best = np.lexsort((ids[near], distance))[:k]
        for column, values in zip(found, (np.full(len(best), query_id), ids[near[best]], distance[best]), strict=True):
            column.append(values)
    return [np.concatenate(column) for column in found]


def nearest(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 10, reranked: float = RERANKED) -> DataFrame:
    """Each query's ``k`` nearest found: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the distance.

    Both tables are as ``usable_vectors`` returns them.  A vector with the
    query's own id is no candidate.  Ties go to the smaller id.  A query finds
    all candidates if there are fewer than ``k``.
    """
    pivots = choose_pivots(vectors)
    shards = max(1, ceil(vectors.count() / SHARD_ROWS))
    blocks = max(1, ceil(queries.count() / BLOCK_QUERIES))

    def dealt(table: DataFrame, own: str, n: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return table.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int").alias(own), every)

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table["vector"].combine_chunks()
        return table["vec_id"].to_numpy(), column.flatten().to_numpy().reshape(len(column), -1)

    def searched(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not shard.num_rows or not block.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        columns = search_shard(*matrix(shard), *matrix(block), pivots, k, reranked)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    index = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    asked = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = index.cogroup(asked).applyInArrow(searched, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
