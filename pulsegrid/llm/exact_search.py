"""Exact top-k search by three-phase uniform threshold.

The components of all vectors are split into segments, each kept in blocks of its own, as
if by different machines. A score is the sum of one partial score from each segment.

1. Every segment gives each query its k highest partial scores. With the missing partial
   scores of those vectors looked up, the k-th highest whole score is a safe cutoff.
2. A vector that reaches the cutoff must reach an equal share of it in some segment. So
   every segment gives all partial scores of at least that share.
3. The missing partial scores of what was collected are looked up, and the k highest sums
   are the exact result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.llm.vectors import best_rows, distinct_candidates, valid_vectors
from pulsegrid.session import checkpointed, table

HIGHEST = 5
SCALE = 256
SEGMENTS = 2
BLOCK_ROWS = 1024
_LOWEST = np.iinfo(np.int64).min

_PLACE = ["part", "q", "block", "c"]
_ENTRY = "segment int, part long, q int, block long, c int, query_id long, vec_id long, partial long"
_NAMES = [c.split()[0] for c in _ENTRY.split(", ")]


def _blocks(rows: DataFrame, name: str) -> DataFrame:
    """Rows dealt into blocks of about BLOCK_ROWS, one for each segment of the components."""
    count = max(1, -(-rows.count() // BLOCK_ROWS))
    dealt = rows.groupBy(F.pmod(F.xxhash64("vec_id", F.monotonically_increasing_id()), F.lit(count)).alias(name)).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
    size = F.ceil(F.size(F.col("rows")[0]["vector"]) / SEGMENTS).cast("int")
    return checkpointed(dealt.withColumn("segment", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1)))).select(
        "segment", name, F.col("rows.vec_id").alias(f"{name}_ids"),
        F.flatten(F.transform("rows.vector", lambda v: F.slice(v, F.col("segment") * size + 1, size))).alias(f"{name}_values")))


def _partial_scores(batch: pa.RecordBatch, i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of the queries and candidates of a meeting, and their partial scores in 64-bit whole numbers."""
    queries, ids = (batch.column(f"{n}_ids")[i].values.to_numpy() for n in ("part", "block"))
    left, right = (batch.column(f"{n}_values")[i].values.to_numpy().reshape(len(x), -1) for n, x in (("part", queries), ("block", ids)))
    # below 2 ** 53 doubles add up exactly, and faster
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1] < 2 ** 53:
        return queries, ids, (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return queries, ids, left @ right.T


def _entries(batch: pa.RecordBatch, i: int, q: np.ndarray, c: np.ndarray, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    same = [np.full(len(q), batch.column(n)[i].as_py()) for n in ("segment", "part", "block")]
    columns = [same[0].astype(np.int32), same[1], q.astype(np.int32), same[2], c.astype(np.int32), queries[q], ids[c], scores[q, c].astype(np.int64)]
    return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], _NAMES)


def _local_highest(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, ids, scores = _partial_scores(batch, i)
                ranked = np.where(queries[:, None] == ids, _LOWEST, scores)
                c = np.argpartition(ranked, max(len(ids) - k, 0), axis=1)[:, -k:].ravel()
                q = np.repeat(np.arange(len(queries)), min(k, len(ids)))
                other = queries[q] != ids[c]
                yield _entries(batch, i, q[other], c[other], queries, ids, scores)
    return run


def _above_share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            queries, ids, scores = _partial_scores(batch, i)
            shares = np.full(len(queries), _LOWEST)
            for known in batch.column("cutoffs")[i].as_py() or []:
                shares[known["q"]] = -(-known["cutoff"] // SEGMENTS)
            q, c = np.nonzero((scores >= shares[:, None]) & (queries[:, None] != ids))
            yield _entries(batch, i, q, c, queries, ids, scores)


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            queries, ids, scores = _partial_scores(batch, i)
            wanted = batch.column("wanted")[i].values
            yield _entries(batch, i, wanted.field("q").to_numpy(), wanted.field("c").to_numpy(), queries, ids, scores)


def _whole_scores(entries: DataFrame, meetings: DataFrame) -> DataFrame:
    """(part, q, query_id, vec_id, score) of every vector with an entry, with missing partial scores looked up."""
    known = entries.groupBy(*_PLACE, "query_id", "vec_id").agg(F.sum("partial").alias("partial"), F.collect_set("segment").alias("seen"))
    known = checkpointed(known)
    segments = F.array(*(F.lit(s) for s in range(SEGMENTS)))
    missing = known.withColumn("segment", F.explode(F.array_except(segments, "seen"))).groupBy("segment", "part", "block").agg(
        F.collect_list(F.struct("q", "c")).alias("wanted"))
    found = meetings.join(missing, ["segment", "part", "block"]).mapInArrow(_look_up, _ENTRY)
    columns = [*_PLACE, "query_id", "vec_id", "partial"]
    return known.select(columns).unionByName(found.select(columns)).groupBy(*_PLACE, "query_id", "vec_id").agg(
        F.sum("partial").alias("score"))


def highest_products(vectors: DataFrame, is_query: str, k: int = HIGHEST, scale: int = SCALE) -> DataFrame:
    """The k highest inner products of each query with all other vectors, in whole numbers.

    Components count as floor(scale * x). `is_query` is a condition on vec_id. Returns
    query_id, rank (from 1), vec_id and score; ties go to the smaller vec_id, and there are
    fewer than k rows if there are fewer candidates. Null vectors, those with null or
    non-finite components and those of an unusual length take no part. Needs vec_id and
    embedding. Queries that repeat an id are answered once.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("long"))
    rows = checkpointed(valid_vectors(vectors).select("vec_id", whole.alias("vector")))
    blocks = _blocks(distinct_candidates(rows, k + 1), "block")
    parts = _blocks(rows.where(is_query).dropDuplicates(["vec_id"]), "part")
    # every part of the queries meets every block of the candidates, segment by segment
    places = blocks.select("segment", "block")
    asked = parts.join(places, "segment")
    meetings = asked.join(blocks, ["segment", "block"])

    local = meetings.mapInArrow(_local_highest(k), _ENTRY)
    order = Window.partitionBy("segment", "part", "q").orderBy(F.desc("partial"), "vec_id", "block", "c")
    lists = local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
    best = Window.partitionBy("part", "q").orderBy(F.desc("score"), "vec_id")
    cutoffs = _whole_scores(lists, meetings).withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k).groupBy("part").agg(
        F.collect_list(F.struct("q", F.col("score").alias("cutoff"))).alias("cutoffs"))
    collected = meetings.join(checkpointed(cutoffs), "part", "left").mapInArrow(_above_share, _ENTRY)
    return best_rows(_whole_scores(collected, meetings), k)


def embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest whole-number products of every fiftieth embedding with all others."""
    return highest_products(table(spark, data_dir, "embeddings"), "vec_id % 50 = 0")
