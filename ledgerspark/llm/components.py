"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.session import run_dir


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is linked to, for every node of ``edges`` but the roots.

    ``edges`` has two long columns, ``a`` and ``b``.  Each round links larger
    neighbours, then smaller ones, to the smallest neighbour, until only stars
    are left.  Rounds are written to the shared folder, so that a lost executor
    costs one round at most.
    """
    folder, seen, turn = run_dir(spark, "components"), None, 0
    now = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        now.write.parquet(f"{folder}/{turn}")
        now = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        # Decimal sums: hashes of many edges would overflow a long.
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, turn = state, turn + 1
        both = now.union(now.select("b", "a"))
        low = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        now = small.union(low).distinct()


def joined_lows(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` positions, the lowest position that the pairs connect it to."""
    low = np.arange(n)
    for a, b in pairs:
        while True:
            to = np.minimum(low[a], low[b])
            if (low[a] == to).all() and (low[b] == to).all():
                break
            for x in (low[a], low[b], a, b):
                np.minimum.at(low, x, to)
            low = low[low]
    while (low[low] != low).any():
        low = low[low]
    return low
