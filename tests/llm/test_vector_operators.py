"""Vector searches against brute force, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pulsegrid.llm.exact_search import highest_products
from pulsegrid.llm.nearest_neighbours import ClusterTree, nearest_neighbours, opened_leaves

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=8).astype(np.float32)], "x") for i in range(400)]
    rows += [(400 + i, rows[3][1], "x") for i in range(60)]  # many equal vectors
    return rows


ODD = [(1000, None, "x"), (1020, [None] * 8, "x"), (1040, [math.nan] * 8, "x"), (1060, [math.inf] + [0.0] * 7, "x"), (1100, [1.0], "x")]


def brute_force(rows, step, k, measure):
    found = []
    for i, query, _ in rows:
        if i % step == 0:
            others = sorted((-measure(query, v), j) for j, v, _ in rows if j != i)[:k]
            found += [(i, n, j, -s) for n, (s, j) in enumerate(others, 1)]
    return sorted(found)


def test_exact_search_equals_brute_force(spark, vectors):
    found = highest_products(spark.createDataFrame(vectors + ODD, SCHEMA), "vec_id % 50 = 0").collect()
    want = brute_force(vectors, 50, 5, lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b)))
    assert sorted(map(tuple, found)) == want


def test_exact_search_keeps_every_digit_of_large_scores(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in (rng.integers(1, 9, 8) + 1_000_000).astype(np.float32)], "x") for i in range(120)]
    found = highest_products(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0").collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 50, 5, lambda a, b: sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b)))


def test_neighbours_are_near_brute_force(spark, vectors):
    found = sorted(map(tuple, nearest_neighbours(spark.createDataFrame(vectors + ODD, SCHEMA), "vec_id % 20 = 0").collect()))
    want = brute_force(vectors, 20, 20, lambda a, b: sum(x * y for x, y in zip(a, b)))
    assert len(found) == len(want)
    assert len({r[::2] for r in found} & {r[::2] for r in want}) >= 0.9 * len(want)


def test_leaves_are_opened_until_they_hold_enough_candidates():
    centres = np.array([[0.0, 0.0, 0.0], [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [-1.0, 0.0, 0.0]])
    tree, query = ClusterTree(centres, [[1, 2, 3], [], [], []], 1.0), np.array([1.0, 0.0])
    assert opened_leaves(tree, query, 1, {1: 3, 2: 18, 3: 50}, 20) == [1, 2]
    assert opened_leaves(tree, query, 1, {1: 3, 2: 17, 3: 50}, 20) == [1, 2, 3]
    assert opened_leaves(tree, query, 2, {1: 30, 2: 1, 3: 50}, 20) == [1, 2]
    assert opened_leaves(tree, query, 1, {1: 3}, 20) == [1, 2, 3]


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], "x")], SCHEMA)
    assert [tuple(r) for r in highest_products(few, "vec_id % 50 = 0").collect()] == [(0, 1, 1, 128 * 256)]
    assert [tuple(r) for r in nearest_neighbours(few, "vec_id % 20 = 0").collect()] == [(0, 1, 1, 0.5)]
    for search in (highest_products, nearest_neighbours):
        assert search(few.where("false"), "vec_id = 0").collect() == []
