"""Approximate nearest neighbours with a tree of k-means clusters.

The tree is fitted on a bounded sample and every vector is indexed in its leaf. A query
walks the tree best bin first: a priority queue holds the branches seen so far, and the
nearest is opened next, until enough leaves are visited. How many are enough is
calibrated: sampled queries are answered exactly, and visits widen until the wanted share
of their true neighbours lies in the visited leaves.

Nearness is the inner product. Each vector gets one more component that brings all to the
same norm, so the nearest by distance has the largest inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.vectors import BLOCK_ROWS, best_rows, distinct_candidates, matrix, valid_vectors
from pulsegrid.session import checkpointed, table

NEIGHBOURS = 20
SAMPLE_VECTORS = 20_000
BRANCHES = 8
LEAF_SAMPLE = 100
CALIBRATION_QUERIES = 200
RECALL = 0.95

_FOUND = "query_id long, vec_id long, score double"


@dataclass
class ClusterTree:
    """centres[i] of node i; children[i] are its nodes, or none for a leaf."""

    centres: np.ndarray
    children: list[list[int]]
    norm: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors with the component that brings them to the common norm."""
        rest = np.maximum(self.norm ** 2 - (vectors ** 2).sum(1), 0)
        return np.column_stack([vectors, np.sqrt(rest)])

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, always by the nearest centre."""
        points, found = self.lifted(vectors), np.zeros(len(vectors), int)
        work = [(0, np.arange(len(vectors)))]
        while work:
            node, rows = work.pop()
            found[rows] = node
            if self.children[node] and len(rows):
                near = _nearest(points[rows], self.centres[self.children[node]])
                work += [(child, rows[near == i]) for i, child in enumerate(self.children[node])]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves for a query, best bin first."""
        length = np.linalg.norm(query)
        point = np.append(query * (self.norm / length), 0)
        distances = ((self.centres - point) ** 2).sum(1)
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (distances[child], child))


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(1)


def fit_tree(sample: np.ndarray, norm: float, seed: int = 3) -> ClusterTree:
    """Split the sample by k-means until a leaf has at most LEAF_SAMPLE vectors."""
    rng = np.random.default_rng(seed)
    tree = ClusterTree(np.empty(0), [[]], norm)
    points = tree.lifted(sample)
    centres, work = [points.mean(0)], [(0, points)]
    while work:
        node, own = work.pop()
        different = np.unique(own, axis=0) if len(own) > LEAF_SAMPLE else own[:1]
        if len(different) < 2:
            continue
        means = different[rng.choice(len(different), min(BRANCHES, len(different)), replace=False)]
        for _ in range(10):
            near = _nearest(own, means)
            means = np.array([own[near == i].mean(0) if (near == i).any() else m for i, m in enumerate(means)])
        near = _nearest(own, means)
        for i in np.unique(near):
            tree.children[node].append(len(centres))
            tree.children.append([])
            work.append((len(centres), own[near == i]))
            centres.append(means[i])
        if len(tree.children[node]) == 1:
            work.pop()
    tree.centres = np.array(centres)
    return tree


def _pairs(queries: np.ndarray, candidates: np.ndarray, q: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Inner products of row pairs, added up in order, so that equal vectors get equal scores."""
    scores = np.zeros(len(q))
    for x, y in zip(queries.T, candidates.T):
        scores += x[q] * y[c]
    return scores


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, candidates: np.ndarray, k: int) -> pd.DataFrame:
    """The k best candidates of every query within one block."""
    rough = queries @ candidates.T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    if len(ids) > k:
        least = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
        slack = 1e-9 * (1 + np.abs(least))  # rough scores may differ in the last digits
        q, c = np.nonzero(rough >= (least - slack)[:, None])
    else:
        q, c = np.nonzero(rough > -np.inf)
    own = query_ids[q] != ids[c]
    q, c = q[own], c[own]
    scores = _pairs(queries, candidates, q, c)
    order = np.lexsort((ids[c], -scores, q))
    q, c, scores = q[order], c[order], scores[order]
    first = np.searchsorted(q, q)
    kept = np.arange(len(q)) - first < k
    return pd.DataFrame({"query_id": query_ids[q[kept]], "vec_id": ids[c[kept]], "score": scores[kept]})


def _brute_force(query_ids: np.ndarray, queries: np.ndarray, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                found = nearest_in_block(query_ids, queries, part.column("vec_id").to_numpy(), matrix(part.column("vector")), k)
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)
    return run


def calibrated_visits(tree: ClusterTree, candidates: DataFrame, queries: DataFrame, k: int, recall: float) -> int:
    """Leaves to visit so that `recall` of the true neighbours of sampled queries are reached."""
    sample = queries.orderBy(F.xxhash64("vec_id"), "vec_id").limit(CALIBRATION_QUERIES).toArrow()
    ids, vectors = sample["vec_id"].to_numpy(), matrix(sample["vector"].combine_chunks())
    if not len(ids):
        return 1
    truth = best_rows(candidates.mapInArrow(_brute_force(ids, vectors, k), _FOUND), k)
    near = truth.join(candidates, "vec_id").select("query_id", "vector").toArrow()
    if not near.num_rows:
        return 1
    leaves = tree.leaves(matrix(near["vector"].combine_chunks()))
    places = {i: {leaf: place for place, leaf in enumerate(tree.visits(v), 1)} for i, v in zip(ids.tolist(), vectors)}
    needed = np.sort([places[i][leaf] for i, leaf in zip(near["query_id"].to_pylist(), leaves)])
    return int(needed[int(np.ceil(recall * len(needed))) - 1])


def _index(tree: ClusterTree) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves(matrix(batch.column("vector"))) if batch.num_rows else np.empty(0, int)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int64())], [*batch.schema.names, "leaf"])
    return run


def opened_leaves(tree: ClusterTree, vector: np.ndarray, visits: int, rows: dict[int, int], k: int) -> list[int]:
    """The nearest leaves: as many as `visits`, and on until they hold more than k candidates, as one may be the query."""
    leaves, held = [], 0
    for leaf in tree.visits(vector):
        if len(leaves) >= visits and held > k:
            break
        leaves.append(leaf)
        held += rows.get(leaf, 0)
    return leaves


def _route(tree: ClusterTree, visits: int, rows: dict[int, int], k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [opened_leaves(tree, v, visits, rows, k) for v in matrix(batch.column("vector"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], [*batch.schema.names, "leaves"])
    return run


def _search(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = [batch.column(c)[i].values.to_numpy() for c in ("query_ids", "vec_ids")]
                blocks = [batch.column(c)[i].values.to_numpy() for c in ("queries", "vectors")]
                found = nearest_in_block(ids[0], blocks[0].reshape(len(ids[0]), -1), ids[1], blocks[1].reshape(len(ids[1]), -1), k)
                yield pa.RecordBatch.from_pandas(found, preserve_index=False)
    return run


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The k nearest of all other vectors found for each query, by inner product.

    `is_query` is a condition on vec_id. Returns query_id, rank (from 1), vec_id and score
    (the inner product of the original vectors); fewer than k rows only if there are fewer
    candidates. Ties go to the smaller vec_id. Null vectors, those
    with null or non-finite components, zero vectors and those of an unusual length take no
    part. Needs vec_id and embedding; repeated ids count as candidates of their own.
    """
    rows = checkpointed(valid_vectors(vectors).where(F.exists("vector", lambda x: x != 0)))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    largest = rows.agg(F.max(norm)).first()[0]
    if largest is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toArrow()
    tree = fit_tree(matrix(sample["vector"].combine_chunks()), largest)
    candidates, queries = distinct_candidates(rows, k + 1), rows.where(is_query)
    visits = calibrated_visits(tree, candidates, queries, k, recall)

    indexed = checkpointed(candidates.mapInArrow(_index(tree), "vec_id long, vector array<double>, leaf long"))
    counts = checkpointed(indexed.groupBy("leaf").agg(F.count("*").alias("rows")))  # a row per leaf of the bounded tree
    sizes = counts.select("leaf", F.ceil(F.col("rows") / BLOCK_ROWS).alias("blocks"))
    held = {r["leaf"]: r["rows"] for r in counts.collect()}
    blocks = indexed.join(F.broadcast(sizes), "leaf").groupBy("leaf", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("rows")).select(
        "leaf", "block", F.col("rows.vec_id").alias("vec_ids"), F.flatten("rows.vector").alias("vectors"))
    routed = queries.mapInArrow(_route(tree, visits, held, k), "vec_id long, vector array<double>, leaves array<long>").select(
        "vec_id", "vector", F.explode("leaves").alias("leaf"))
    routed = checkpointed(routed)
    parts = routed.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("parts"))
    asked = routed.join(F.broadcast(parts), "leaf").groupBy("leaf", F.pmod(F.xxhash64("vec_id"), "parts").alias("part")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("rows")).select(
        "leaf", "part", F.col("rows.vec_id").alias("query_ids"), F.flatten("rows.vector").alias("queries"))
    # every block of a leaf meets every part of its queries in a task of its own choosing
    meetings = asked.join(F.broadcast(sizes), "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = meetings.join(blocks, ["leaf", "block"]).select("query_ids", "queries", "vec_ids", "vectors").mapInArrow(_search(k), _FOUND)
    return best_rows(found, k)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest neighbours of every twentieth embedding among all."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")
