"""Hard negatives against brute force, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pulsegrid.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows, step):
    whole = {i: ([math.floor(256 * x) for x in v], label) for i, v, label, _ in rows}
    found = []
    for i, (query, label) in whole.items():
        if i % step:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(query, v)), j) for j, (v, _) in whole.items() if j != i)
        for score, p in [(s, j) for s, j in ranked if whole[j][1] == label][:5]:
            hard = [(s, j) for s, j in ranked if whole[j][1] != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            found += [(i, p, n, j, -score, -s) for n, (s, j) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("shard_rows", [60, 4096])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(mining, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(mining, "ANCHOR_ROWS", 3)
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype(np.float32)], int(rng.integers(3)), "x") for i in range(300)]
    rows += [(300 + i, rows[4][1], i % 2, "x") for i in range(80)]  # many equal vectors
    rows += [(400, [0.0] * 6, 1, "x"), (420, [1e6, -1e6, 3.0, 0.0, 1.0, 2.0], 0, "x"), (440, [1.0] * 6, 77, "x")]
    odd = [(500, None, 1, "x"), (520, rows[0][1], None, "x"), (540, [math.nan] * 6, 1, "x"), (560, [None] * 6, 1, "x"),
           (580, [math.inf] + [0.0] * 5, 1, "x"), (600, [1.0], 1, "x"), (None, rows[0][1], 1, "x"), rows[20]]
    found = mining.hard_negatives(spark.createDataFrame(rows + odd, SCHEMA), "vec_id % 20 = 0")
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 20)


def test_search_stops_before_reading_all():
    """Vectors along one direction: the threshold falls below the best after a few entries."""
    values = np.arange(4000, dtype=np.int64)[:, None] * np.array([1, -1])
    shard = mining.SortedShard(np.arange(4000), np.zeros(4000, np.int64), values)
    shard.floats[:3900] = 1e9  # would win if they were read
    (places, scores), = shard.search(np.array([1, -1]), np.ones(4000, bool), [(None, None)], 5)
    assert places.tolist() == [3999, 3998, 3997, 3996, 3995] and scores[0] == 2 * 3999


def test_anchors_are_not_copied_for_each_shard(spark, monkeypatch):
    """Copies for all shards would fill the driver when Spark takes the anchors for a small table."""
    monkeypatch.setattr(mining, "SHARD_ROWS", 10)
    rows = [(i, [float(i % 7), float(i % 5), 1.0], i % 2, "x") for i in range(100)]
    found = mining.hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 20 = 0")
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 2 = 0").collect() == []
