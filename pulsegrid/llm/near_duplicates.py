"""Near-duplicate texts: a grouped prefix join on word shingles.

Two texts link when the Jaccard similarity of their shingle sets reaches a
threshold. The join keeps every such link's effect on the components exactly:

1. Shingles are ordered from rare to frequent, by counts over all texts. Two
   linked sets must share a shingle among the first few of this order (the
   prefix). Sets with the same prefix and size form one group.
2. Every group is compared with one pivot among the groups that it shares
   prefix shingles with, and every member with the first of its group. This
   settles large groups of copies in as many comparisons as they have members.
3. All pairs that share a prefix shingle or a group, have compatible sizes and
   are not joined yet are then expanded to members and compared exactly.

Texts are only read and hashed; what is shuffled are prefixes, and the full sets of
those texts that are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.components import connected_components
from pulsegrid.llm.text_hashes import shingle_sets
from pulsegrid.session import checkpointed, table

COUNT_BITS = 18
#: Shingles are counted in so many parts of their hash range; two sets share at most the smaller count of each part.
SHAPE_PARTS = 64
#: Beyond this many texts to read again, they are found by a shuffled join instead of a broadcast one.
BROADCAST_ROWS = 500_000
_BATCH = 256


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNT_BITS)).astype(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of each batch with the shingle sets of their texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BATCH):
            part = batch.slice(start, _BATCH)
            yield part, shingle_sets([t or b"" for t in part.column("text").to_pylist()], words)


def _count_buckets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for _, sets in _sets(batches, words):
            counts += np.bincount(_bucket(np.concatenate(sets)), minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "texts"])
    return run


def _set_key(shingles: np.ndarray) -> bytes:
    """128 bits that stand for the whole set."""
    turned = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return shingles.sum(dtype=np.uint64).tobytes() + (turned ^ (turned >> np.uint64(32))).sum(dtype=np.uint64).tobytes()


def _describe(words: int, percent: int, counts: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            keys, groups, prefixes = [], [], []
            shapes = [np.bincount((s & np.uint64(SHAPE_PARTS - 1)).astype(np.int64), minlength=SHAPE_PARTS).astype(np.int32) for s in sets]
            for shingles in sets:
                size = len(shingles)
                keys.append(_set_key(shingles) if size else None)
                if 100 * size < percent * (size + 1):  # only an equal set is similar enough
                    groups.append(None)
                    prefixes.append(None)
                    continue
                length = size + percent * size // -100 + 1
                weights = counts[_bucket(shingles)]
                prefix = shingles[np.lexsort((shingles, weights))[:length]]
                places = np.arange(1, length + 1, dtype=np.uint64)
                groups.append(int(((prefix ^ np.uint64(size)) * (2 * places + 1)).sum(dtype=np.uint64).view(np.int64)))
                prefixes.append(prefix.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(keys, pa.binary()), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(groups, pa.int64()), pa.array(prefixes, pa.list_(pa.int64())),
                 pa.array(shapes, pa.list_(pa.int32()))],
                ["doc_id", "set_key", "n_shingles", "prefix_group", "prefix", "shape"])
    return run


def _full_sets(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sets in _sets(batches, words):
            same = [i for i, (key, s) in enumerate(zip(part.column("set_key").to_pylist(), sets)) if len(s) and key == _set_key(s)]
            yield pa.RecordBatch.from_arrays(
                [part.column("set_id").take(pa.array(same, pa.int64())),
                 pa.array([sets[i].view(np.int64) for i in same], pa.list_(pa.int64()))],
                ["set_id", "shingles"])
    return run


def _similar(pairs: DataFrame, members: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs (a, b) of set ids whose sets reach the similarity. Reads the texts of these sets again."""
    one = members.select(F.col("set_id").alias("a"), F.col("shape").alias("shape_a"), F.col("n").alias("n_a"))
    two = members.select(F.col("set_id").alias("b"), F.col("shape").alias("shape_b"), F.col("n").alias("n_b"))
    most = F.aggregate(F.zip_with("shape_a", "shape_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    pairs = checkpointed(pairs.join(one, "a").join(two, "b").withColumn("most", most).where(
        f"{100 + percent} * most >= {percent} * (n_a + n_b)").select("a", "b"))
    used = checkpointed(members.join(
        pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "set_id").select("doc_id", "set_key", "set_id"))
    if used.count() <= BROADCAST_ROWS:
        used = F.broadcast(used)
    full = texts.join(used, "doc_id").select("set_key", "set_id", "text").mapInArrow(
        _full_sets(words), "set_id long, shingles array<long>")
    full = checkpointed(full)
    one = full.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a"))
    two = full.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    counted = pairs.join(one, "a").join(two, "b").select(
        "a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("both"))
    return checkpointed(counted.where(f"100 * shared >= {percent} * (both - shared)").select("a", "b"))


def link_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents by near-equal text.

    Two documents link when 100 * |A and B| >= percent * |A or B| for their sets
    of distinct `words`-word shingles; a shorter text has its whole sequence of
    words as its only shingle. Needs columns doc_id and text; others are ignored.

    Returns one row per input row: doc_id, n_shingles (size of the set) and
    component_id (the smallest doc_id reachable by links, itself included). Null
    and wordless texts have an empty set and link with nothing. Rows that repeat
    a doc_id are judged by their own text. An empty table gives an empty result.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    buckets = (texts.select("text").mapInArrow(_count_buckets(words), "bucket long, texts long")
               .groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow())  # at most 2**COUNT_BITS rows
    counts = np.zeros(1 << COUNT_BITS, np.int64)
    counts[buckets["bucket"].to_numpy()] = buckets["texts"].to_numpy()
    sets = checkpointed(texts.mapInArrow(
        _describe(words, percent, counts),
        "doc_id long, set_key binary, n_shingles long, prefix_group long, prefix array<long>, shape array<int>"))

    members = sets.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("n"), F.min("prefix_group").alias("prefix_group"),
        F.any_value("shape").alias("shape"))
    members = checkpointed(members.withColumn("set_id", F.monotonically_increasing_id()))
    links = _links(texts, sets, members, words, percent)
    parts = connected_components(links, "a", "b").withColumnRenamed("node", "set_id")
    firsts = parts.join(members, "set_id").groupBy("component").agg(F.min("doc_id").alias("first_id"))
    joined = members.select("set_key", "set_id", "doc_id").join(parts.join(firsts, "component"), "set_id", "left").select(
        "set_key", F.coalesce("first_id", "doc_id").alias("component_id"))
    return sets.select("doc_id", "n_shingles", "set_key").join(joined, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _links(texts: DataFrame, sets: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between set ids that join all that are connected."""
    leads = members.where("prefix_group is not null").groupBy("prefix_group").agg(
        F.min("set_id").alias("lead"), F.max("set_id").alias("last"))
    postings = sets.where("prefix is not null").select(
        F.posexplode("prefix").alias("place", "shingle"), "prefix_group", F.col("n_shingles").alias("n"))
    # half of the bits are enough to leave out nearly all shingles of a single group
    half = (F.col("shingle").bitwiseAND(0xFFFFFFFF)).alias("half")
    spread = postings.groupBy(half).agg(F.min("prefix_group").alias("first"), F.max("prefix_group").alias("last"))
    several_groups = spread.where("first != last").select("half")
    shared = checkpointed(postings.withColumn("half", half).join(several_groups, "half", "left_semi").drop("half").distinct())
    pivots = shared.groupBy("shingle").agg(F.min(F.struct("prefix_group", "n", "place")).alias("pivot"))

    # from its first common shingle on, each set must still hold as many as the two have to share
    fits = f"{100 + percent} * least({{n}} - {{place}}, {{m}} - {{spot}}) >= {percent} * ({{n}} + {{m}})"
    stars = (shared.join(pivots, "shingle").where("prefix_group != pivot.prefix_group").where(fits.format(n="n", place="place", m="pivot.n", spot="pivot.place"))
             .groupBy("prefix_group", "pivot.prefix_group").count().toDF("prefix_group", "pivot", "common")
             .groupBy("prefix_group").agg(F.max_by("pivot", F.struct("common", "pivot")).alias("pivot")))
    tops = leads.select(F.col("prefix_group").alias("pivot"), F.col("lead").alias("a"))
    several = leads.where("lead != last")
    within = members.join(several, "prefix_group").where("set_id != lead").select(F.col("lead").alias("a"), F.col("set_id").alias("b"))
    first = stars.join(tops, "pivot").join(leads, "prefix_group").select("a", F.col("lead").alias("b")).unionByName(within)
    first = _similar(first, members, texts, words, percent)

    # what the first comparisons joined shares a label, so the rest compares only across labels
    places = shared.select("shingle", "prefix_group", "place").unionByName(
        several.select(F.col("prefix_group").alias("shingle"), "prefix_group", F.lit(0).alias("place")))
    labels = connected_components(first, "a", "b").toDF("set_id", "label")
    labelled = members.join(labels, "set_id", "left").select("set_id", "n", "prefix_group", F.coalesce("label", "set_id").alias("label"))
    lists = checkpointed(places.join(labelled, "prefix_group").select("shingle", "label", "set_id", "n", "place"))
    kinds = lists.groupBy("shingle", "label").agg(F.min("n").alias("low"), F.max("n").alias("high"), F.min("place").alias("place"))
    crossing = kinds.alias("x").join(kinds.alias("y"), "shingle").where("x.label < y.label").where(
        fits.format(n="x.high", place="x.place", m="y.high", spot="y.place") + " or x.low != x.high or y.low != y.high").select(
        "shingle", F.col("x.label").alias("label_a"), F.col("y.label").alias("label_b"))
    left = lists.toDF("shingle", "label_a", "a", "n_a", "place_a")
    right = lists.toDF("shingle", "label_b", "b", "n_b", "place_b")
    rest = crossing.join(left, ["shingle", "label_a"]).join(right, ["shingle", "label_b"]).where(
        fits.format(n="n_a", place="place_a", m="n_b", spot="place_b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return first.unionByName(_similar(rest, members, texts, words, percent))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets agree by 90 %."""
    return link_near_duplicates(table(spark, data_dir, "documents"), words=3, percent=90)
