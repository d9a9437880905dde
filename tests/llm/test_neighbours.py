"""Approximate nearest neighbours against brute force, on small made-up vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from claimlake.llm.neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<double>, score int"


def brute(ids, vectors, k=10):
    best = {}
    for own, query in zip(ids, vectors):
        if own % 20 == 0:
            apart = np.sqrt(((vectors - query) ** 2).sum(1))
            found = best.setdefault(own, {})
            for i, d in zip(ids, apart):
                if i != own:
                    found[i] = min(d, found.get(i, np.inf))
    return {q: sorted((d, i) for i, d in found.items())[:k] for q, found in best.items()}


def searched(table, **options):
    found = {}
    for r in nearest_neighbours(table, F.col("vec_id") % 20 == 0, **options).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_with_many_lists_and_equal_vectors(spark):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(30, 40)) * 2
    vectors = middles[rng.integers(0, 30, 6000)] + rng.normal(size=(6000, 40))
    vectors[1000:3000] = vectors[20]
    ids = np.arange(6000)
    table = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, vectors)], SCHEMA)
    expected = brute(ids, vectors)
    for options in ({}, {"piece_rows": 150, "block_queries": 60}):
        found = searched(table, **options)
        assert found.keys() == expected.keys()
        shared = [len({i for _, i in found[q]} & {i for _, i in expected[q]}) for q in expected]
        assert np.mean(shared) >= 9 and all(len(f) == 10 for f in found.values())
        assert found[20] == [(0.0, i) for i in range(1000, 1010)]
        for q, pairs in found.items():
            assert all(abs(d - np.linalg.norm(vectors[i] - vectors[q])) < 1e-9 for d, i in pairs)


def test_small_and_odd_tables(spark):
    rng = np.random.default_rng(8)
    ids = [*range(60), 20, 20, 7]  # repeated ids count as one, at their smallest distance
    vectors = rng.integers(1, 4, size=(63, 3)).astype(float)
    rows = [(i, v.tolist(), 0) for i, v in zip(ids, vectors)]
    odd = [None, [], [0.0] * 3, [None] * 3, [float("nan")] * 3, [1.0]]
    rows += [(100 + 20 * i, v, 0) for i, v in enumerate(odd)] + [(None, [1.0, 1.0, 1.0], 0)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert searched(table) == brute(ids, vectors)
    few = table.where("vec_id < 5")
    assert {q: len(f) for q, f in searched(few).items()} == {0: 4}
    assert searched(table.where("vec_id = 0")) == {} == searched(table.where("false"))
