"""Preparing vector tables for search: valid rows, one row per distinct vector, blocks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most vectors in a block, which is what one step of a search holds in memory.
BLOCK_ROWS = 2048


def valid_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows that take part: no null or non-finite component.

    Only vectors of the most frequent length take part (ties: the shorter).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("vector"))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("vector") == (common["length"] if common else 0))


def distinct_candidates(rows: DataFrame, keep: int) -> DataFrame:
    """The `keep` smallest ids of each distinct vector.

    Equal vectors tie for every query, and ties go to the smaller id; so no search for
    fewer than `keep` neighbours can return the others.
    """
    equal = Window.partitionBy("vector").orderBy("vec_id")
    return rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= keep).drop("copy")


def matrix(column: pa.ListArray) -> np.ndarray:
    """A list column as one row per list, all of equal length."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest scores of each query, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
