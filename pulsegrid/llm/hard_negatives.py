"""Hard negatives for contrastive training, by the threshold algorithm over sorted dimensions.

Vectors are dealt into shards. Every shard sorts each dimension once; an anchor then reads
the sorted lists from the end that its sign makes best, scores what it meets, and stops as
soon as the threshold, the best score that an unread vector could have, is strictly below
the last score that each of its windows still needs. Shards that stop early have given all
that can count, so the best of all shards are exact.

A first search finds the positives of each anchor, vectors of its own label. Their scores
set the windows for the second search, among all other labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.session import checkpointed, ship_package

SCALE = 256
SHARD_ROWS = 4096
ANCHOR_ROWS = 1024
#: How far the sorted lists are read first; the depth doubles with each round.
FIRST_READ = 16
_FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


class SortedShard:
    """Vectors of one shard, with every dimension sorted."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, values: np.ndarray):
        self.ids, self.labels, self.values = ids, labels, values
        self.floats, self.largest = values.astype(float), float(np.abs(values).max(initial=0))
        order = np.argsort(values, axis=0, kind="stable")
        self.sorted = np.take_along_axis(values, order, 0)
        places = np.arange(len(ids), dtype=np.int16 if len(ids) < 1 << 15 else np.int32)[:, None]
        from_low = np.empty(values.shape, places.dtype)
        np.put_along_axis(from_low, order, places, 0)
        # in each list, from its low and its high end; one list after the other in memory
        self.places = np.ascontiguousarray(np.concatenate([from_low.T, len(ids) - 1 - from_low.T]))
        self._places, self._rows = np.empty(from_low.T.shape, from_low.dtype), np.empty(values.shape)  # room that all searches use

    def search(self, anchor: np.ndarray, allowed: np.ndarray, windows: list[tuple[int | None, int | None]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window of scores, (places, scores) of the k best allowed vectors in it; ties to the smaller id.

        All lists are read side by side. How far they are read when a vector turns up first is its best
        place in any of them, so the vectors are sorted by that and scored as the reading gets there.
        """
        ahead, used, n = anchor > 0, np.flatnonzero(anchor), len(self.ids)
        vector = anchor.astype(float)
        exact = self.largest * np.abs(vector).sum() < 2 ** 53  # then doubles add up exactly, and faster
        lists = self._places[:len(used)]
        np.take(self.places, used + ahead[used] * len(anchor), axis=0, out=lists, mode="clip")
        depths = lists.min(axis=0, initial=n - 1)
        met = np.argsort(depths, kind="stable")
        depths, allowed, scores = depths[met], allowed[met], np.zeros(n, np.int64)
        seen, read = 0, 0
        while seen < n:
            read = min(max(2 * read, FIRST_READ), n)
            new = slice(seen, int(np.searchsorted(depths, read)))
            if exact:
                rows = self._rows[new]
                np.take(self.floats, met[new], axis=0, out=rows, mode="clip")
                scores[new] = rows @ vector
            else:
                scores[new] = self.values[met[new]] @ anchor
            seen = new.stop
            threshold = int(np.where(ahead, self.sorted[n - read], self.sorted[read - 1]) @ anchor)
            above = scores[:seen][allowed[:seen] & (scores[:seen] > threshold)]
            if all((low is not None and threshold < low) or
                   np.count_nonzero((above >= (threshold if low is None else low)) & (above <= (above.max(initial=threshold) if high is None else high))) >= k
                   for low, high in windows):
                break
        places = np.flatnonzero(allowed[:seen])
        places = places[np.lexsort((self.ids[met[places]], -scores[places]))]
        found, falling = [], -scores[places]
        for low, high in windows:
            first = 0 if high is None else np.searchsorted(falling, -high)
            last = len(places) if low is None else np.searchsorted(falling, -low, side="right")
            best = places[first:min(last, first + k)]
            found.append((met[best], scores[best]))
        return found


def _searches(same_label: bool, k: int, percents: tuple[int, int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search a shard for each anchor that meets it: among its label, or among the others in the window of each positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, labels, flat = (batch.column(c)[i].values.to_numpy() for c in ("ids", "labels", "values"))
                shard, rows = SortedShard(ids, labels, flat.reshape(len(ids), -1)), []
                for anchor in batch.column("anchors")[i]:
                    vector, me = anchor["vector"].values.to_numpy(), anchor["vec_id"].as_py()
                    if same_label:
                        positives = [(None, None)]
                        windows, allowed = [(None, None)], (labels == anchor["label"].as_py()) & (ids != me)
                    else:
                        positives = [(p["vec_id"], p["score"]) for p in anchor["positives"].as_py()]
                        windows = [(-(-percents[0] * s // 100), percents[1] * s // 100) for _, s in positives]
                        allowed = labels != anchor["label"].as_py()
                    for (positive, score), (places, best) in zip(positives, shard.search(vector, allowed, windows, k)):
                        rows += [(me, positive, score, int(v), int(s)) for v, s in zip(ids[places], best)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 5)], [c.split()[0] for c in _FOUND.split(", ")])
    return run


def _best(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 10,
                   percents: tuple[int, int] = (30, 90), scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best vectors of other labels that are not too near.

    Needs vec_id, embedding and label; `is_anchor` is a condition on vec_id. Components count
    as floor(scale * x), and a score is the inner product with the anchor in 64-bit integers,
    which it must fit. Higher scores come first, ties by smaller vec_id. The positives of an
    anchor are its first other rows of the same label; its negatives for a positive are the
    first rows whose score is between the two percentages of the positive's score.

    Rows with a null id, label or vector, with null or non-finite components or of an unusual
    length take no part. Of rows that repeat a vec_id one counts, that with the smallest label
    and vector. Anchors without positives or without negatives have no rows.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = checkpointed(rows.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("r")).select("vec_id", "r.*"))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").collect()  # one row a length
    rows = rows.where(F.size("vector") == (lengths[0]["length"] if lengths else 0))

    count = max(1, -(-sum(r["count"] for r in lengths) // SHARD_ROWS))
    row = F.struct("vec_id", "label", "vector")
    # a task merges what its shards find, so a few tasks for each core write less than one for each shard
    tasks = min(count, 2 * vectors.sparkSession.sparkContext.defaultParallelism)
    shards = checkpointed(rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias("shard")).agg(F.collect_list(row).alias("rows")).select(
        "shard", F.col("rows.vec_id").alias("ids"), F.col("rows.label").alias("labels"), F.flatten("rows.vector").alias("values")
    ).repartitionByRange(tasks, "shard"))
    anchors = rows.where(is_anchor)
    parts = max(1, -(-anchors.count() // ANCHOR_ROWS))

    def meet(asked: DataFrame, columns: list[str]) -> DataFrame:
        """Every part of the anchors beside every shard.

        Tasks that hold shards read the parts one after the other. A join on shard numbers would copy
        the anchors for each shard first, and send all copies through the driver when the anchors seem few.
        """
        part = F.pmod(F.xxhash64("vec_id", F.lit("part")), F.lit(parts)).alias("part")
        dealt = asked.groupBy(part).agg(F.collect_list(F.struct(*columns)).alias("anchors"))
        return shards.crossJoin(dealt.hint("shuffle_replicate_nl"))

    near = meet(anchors, ["vec_id", "label", "vector"]).mapInArrow(_searches(True, positives, percents), _FOUND)
    near = _best(near, positives, "anchor_id").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("vec_id", "score")).alias("positives"))
    known = checkpointed(anchors.join(near, "vec_id"))
    far = meet(known, ["vec_id", "label", "vector", "positives"]).mapInArrow(_searches(False, negatives, percents), _FOUND)
    return _best(far, negatives, "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
