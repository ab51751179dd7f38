"""Near-duplicate vectors by cosine through cross-polytope hashing.

A hash rotates a vector at random and names the axis it then lies closest to.
The rotation is three rounds of random signs and a fast Hadamard transform.
Each hash table joins a few hashes to a bucket.  A vector is also posted in the
buckets it misses narrowly, those where one hash takes its second-best axis.

* Equal vectors are hashed and compared once, whatever their number.
* A bucket is cut into parts of bounded size, and each pair of parts is compared
  in one task, so no bucket is ever gathered whole.
* Each pair is measured exactly, and counted only in the first bucket that both
  vectors share.  Tasks return a count and one link for each vector, never the
  pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm.ann import usable_vectors
from ledgerspark.llm.components import connected_components, joined_lows
from ledgerspark.session import run_dir

TABLES = 8
HASHES = 3  # joined to a bucket; with more of them buckets are smaller and near vectors part more often
BUCKETS = 3  # for each vector and table
PART_ROWS = 4096
ROWS = 256  # hashed or compared at once
TABLE_BITS = 56
HASHED = "vector array<double>, node long, copies long, buckets array<long>"
LINKED = "node long, n long, to long"


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform over the first axis, in place; its length must be a power of two."""
    half = 1
    while half < len(x):
        pairs = x.reshape(-1, 2, half, *x.shape[1:])
        total = pairs[:, 0] + pairs[:, 1]
        np.subtract(pairs[:, 0], pairs[:, 1], out=pairs[:, 1])
        pairs[:, 0] = total
        half *= 2
    return x


def buckets(vectors: np.ndarray, tables: int = TABLES, hashes: int = HASHES, probes: int = BUCKETS) -> np.ndarray:
    """(vectors, tables * probes): each vector's buckets in every table, table by table; at most ``hashes`` + 1 probes."""
    n, size = vectors.shape
    axes = 1 << max(1, (size - 1).bit_length())
    signs = np.random.default_rng(11).choice(np.array([-1, 1], np.float32), (3, axes, tables * hashes, 1))
    turned = np.zeros((axes, tables * hashes, n), np.float32)
    turned[:size] = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).T[:, None]
    for sign in signs:
        turned = hadamard(turned * sign) / np.float32(axes**0.5)
    away = np.abs(turned)
    codes, lengths = [], []
    for _ in range(2):
        best = away.argmax(axis=0)[None]
        lengths.append(np.take_along_axis(away, best, 0)[0])
        codes.append((2 * best + (np.take_along_axis(turned, best, 0) < 0))[0].reshape(tables, hashes, n))
        np.put_along_axis(away, best, -1, 0)
    weight = (2 * axes) ** np.arange(hashes, dtype=np.int64)[:, None]
    if hashes * (2 * axes - 1).bit_length() > TABLE_BITS:
        weight = weight * np.int64(0x9E3779B97F4A7C1)  # long vectors: buckets are hashed into the bits there are
    home = (codes[0] * weight).sum(axis=1)
    moved = home[:, None] + (codes[1] - codes[0]) * weight
    narrow = np.argsort((lengths[0] - lengths[1]).reshape(tables, hashes, n), axis=1, kind="stable")[:, : probes - 1]
    every = np.concatenate([home[:, None], np.take_along_axis(moved, narrow, 1)], axis=1) & ((1 << TABLE_BITS) - 1)
    return (every | np.arange(tables, dtype=np.int64)[:, None, None] << TABLE_BITS).reshape(-1, n).T


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the buckets of each vector."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            own = buckets(_matrix(part.column("vector")))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * own.shape[1], pa.int32()), pa.array(own.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "buckets"])


def near_pairs(bucket: int, second: int, vectors: np.ndarray, posted: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of near pairs that share no earlier bucket.

    Rows before ``second`` are paired with those from there on; if it is 0, all rows are paired.
    """
    length = np.sqrt((vectors**2).sum(axis=1))
    posted = posted.reshape(len(posted), TABLES, -1)
    for at in range(0, second or len(vectors), ROWS):
        rows = slice(at, min(at + ROWS, second or len(vectors)))
        cosine = vectors[rows] @ vectors[second:].T / (length[rows, None] * length[second:])
        a, b = np.nonzero(cosine >= min_cosine)
        a, b = a + at, b + second
        a, b = a[a < b], b[a < b]
        for table in range((bucket >> TABLE_BITS) + 1):
            own, other = posted[a, table, :, None], posted[b, table, None]
            new = ~((own == other) & (own < bucket)).any(axis=(1, 2))
            a, b = a[new], b[new]
        yield a, b


def compared(batches: Iterator[pa.RecordBatch], min_cosine: float) -> Iterator[pa.RecordBatch]:
    """For each vector and pair of parts: how many others it links to, and the least one that it is linked with."""

    def cell(rows: pa.RecordBatch) -> pa.RecordBatch:
        node, copies, part = (rows[c].to_numpy() for c in ("node", "copies", "part"))
        second = int(np.argmax(part != part[0]))
        n = np.zeros(len(node), np.int64)

        def counted() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for a, b in near_pairs(rows["bucket"][0].as_py(), second, _matrix(rows["vector"]), _matrix(rows["buckets"]), min_cosine):
                np.add.at(n, a, copies[b])
                np.add.at(n, b, copies[a])
                yield a, b

        low = joined_lows(len(node), counted())
        linked = np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([pa.array(c[linked]) for c in (node, n, node[low])], ["node", "n", "to"])

    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()
        if not rows:
            continue
        keys = np.stack([rows[0][c].to_numpy() for c in ("bucket", "low", "high")])
        first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(axis=0)])).tolist()
        for start, end in zip(first, first[1:], strict=False):
            # A part may have no partner in the other one.
            if end - start > 1 and (keys[1, start] == keys[2, start] or rows[0]["part"][start] != rows[0]["part"][end - 1]):
                yield cell(rows[0].slice(start, end - start))
        held = rows[0].slice(first[-1])
    if held is not None and len(held) > 1 and (held["low"][0] == held["high"][0] or held["part"][0] != held["part"][len(held) - 1]):
        yield cell(held)


def near_duplicate_vectors(spark: SparkSession, vectors: DataFrame, min_cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Vectors are linked if their cosine, measured exactly, is at least
    ``min_cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id that links reach, and one vector of each
    component is ``kept``.  Hashing may miss a pair; links that are found are right.

    Null, empty and zero vectors, those with null or non-finite parts and those
    of another length than most link with nothing.  Rows of one id count as one
    vector, the least of them, and get the same result.  Rows without an id are
    kept and have no component.  Other columns are ignored.
    """
    folder = run_dir(spark, "vector_duplicates")
    usable = usable_vectors(vectors, id_col, vector_col)
    distinct = usable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct.mapInArrow(hashed, HASHED).write.parquet(f"{folder}/vectors")
    nodes = spark.read.schema(HASHED).parquet(f"{folder}/vectors")

    posted = nodes.select("node", F.explode("buckets").alias("bucket"))
    sizes = posted.groupBy("bucket").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"), F.count("*").alias("rows"))
    part, other = F.pmod(F.xxhash64("node"), "parts").alias("part"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("other")
    parts = posted.join(sizes.where("rows > 1"), "bucket").select("node", "bucket", part, other)
    cells = parts.select("node", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).join(nodes, "node")
    cells = cells.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high", "part")
    cells.mapInArrow(lambda batches: compared(batches, min_cosine), LINKED).write.parquet(f"{folder}/links")
    links = spark.read.schema(LINKED).parquet(f"{folder}/links")

    roots = connected_components(spark, links.select(F.col("node").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    found = nodes.select("vector", "node", "copies").join(counts, "node", "left").join(roots, "node", "left")
    n_links = F.coalesce("n", F.lit(0)) + F.col("copies") - 1
    by_id = usable.join(found, "vector").select("vec_id", n_links.alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    every = vectors.select(F.col(id_col).cast("long").alias("vec_id")).join(by_id, "vec_id", "left")
    component = F.coalesce("component_id", "vec_id")
    return every.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), component.eqNullSafe(F.col("vec_id")).alias("kept"))
