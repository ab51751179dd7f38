import numpy as np
import pytest

from ledgerspark.llm import ann, vector_duplicates

SCHEMA = "vec_id long, embedding array<float>, kept string"


def near(spark, rows, **options):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    return sorted((tuple(r) for r in vector_duplicates.near_duplicate_vectors(spark, table, **options).collect()), key=lambda r: (r[0] is None, r[0] or 0))


@pytest.fixture(scope="module")
def clusters():
    """Groups of close vectors, chains whose ends lie apart, copies, and vectors of their own."""
    rng = np.random.default_rng(5)
    rows = list(rng.normal(size=(150, 32)))
    for size, spread in ((40, 0.02), (60, 0.1), (30, 0.2)):
        centre = rng.normal(size=32)
        rows += [centre + spread * rng.normal(size=32) for _ in range(size)]
    rows += [rows[200]] * 20
    return [(int(i), v.astype(np.float32).tolist()) for i, v in zip(rng.permutation(len(rows)), rows, strict=True)]


@pytest.mark.parametrize("part_rows", [4096, 16])
def test_links_and_components(spark, clusters, monkeypatch, part_rows):
    monkeypatch.setattr(vector_duplicates, "PART_ROWS", part_rows)
    ids, vectors = np.array([i for i, _ in clusters]), np.array([v for _, v in clusters])
    length = np.linalg.norm(vectors, axis=1)
    linked = vectors @ vectors.T / np.outer(length, length) >= 0.95
    root = ids.copy()
    for _ in ids:
        root = np.where(linked, root, ids.max()).min(axis=1)
    found = near(spark, clusters)
    assert [r[0] for r in found] == sorted(ids.tolist())
    order = np.argsort(ids)
    right = sum(r[1] == n for r, n in zip(found, (linked.sum(axis=1) - 1)[order].tolist(), strict=True))
    assert right >= 0.98 * len(ids)
    assert [r[2:] for r in found] == [(int(c), bool(c == i)) for c, i in zip(root[order], ids[order], strict=True)]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, None), (4, []), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 0.0]), (1, [1.0, 0.0])]
    alone = [(i, 0, i, True) for i in range(3, 10)]
    assert near(spark, rows) == [(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), *alone, (None, 0, None, True)]
    assert near(spark, []) == []


def test_nearest_of_repeated_rows_and_ties(spark):
    rows = [(i, [float(i // 2), 1.0], "x") for i in range(1, 30)]
    vectors = ann.usable_vectors(spark.createDataFrame([*rows, *rows, (None, [1.0, 1.0], "x"), (99, None, "x")], SCHEMA))
    found = ann.nearest(spark, vectors, vectors.where("vec_id = 10"), k=4, reranked=1.0).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(10, 1, 11, 0.0), (10, 2, 8, 1.0), (10, 3, 9, 1.0), (10, 4, 12, 1.0)]
    few = ann.nearest(spark, vectors.where("vec_id < 3"), vectors.where("vec_id = 1"))
    assert [tuple(r) for r in few.collect()] == [(1, 1, 2, 1.0)]
    assert ann.nearest(spark, vectors.where("vec_id < 0"), vectors.where("vec_id < 0")).count() == 0
