"""Mixing sources to target weights, by Sainte-Lague apportionment of equal word blocks.

Sources share a budget of words by weight, none above a number of passes over its own
words. Each source's target is cut into blocks; seats go to the highest quotients
target / (seats + 1/2), first among sources, then among the shards of each source. A
shard is a seeded part of a source's documents, laid end to end in seeded order; its
seats take that many blocks from the start, over and over if there are more than it has.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.session import checkpointed, table

WEIGHTS = (3, 1, 2)
BUDGET = 1.5
PASSES = 2
BLOCK_WORDS = 16
SHARD_WORDS = 1 << 20
#: Beyond this many sources, documents find theirs by a shuffled join instead of a broadcast one.
BROADCAST_SOURCES = 100_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sources: DataFrame, weights: Sequence[float], budget: float, passes: float) -> DataFrame:
    """Add each source's target in words to (source, source_size).

    Weights repeat along the sources by code point, null last. The targets share
    budget * all words by weight; one that would exceed passes * source_size stops
    there, and the rest is shared again. In order of size by weight the full
    sources come first, so one running sum finds them. Works on one row per source.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    ranked = sources.withColumn("weight", weight).withColumn("limit", F.lit(float(passes)) * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = (F.sum("source_size").over(everything) * budget - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("share", share).withColumn("place", F.row_number().over(order))
    first = F.min(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.struct("place", "share"))).over(everything)
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return levels.withColumn("level", first["share"]).withColumn("target", target).select("source", "source_size", "target")


def highest_quotients(sizes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Lague: seats one by one to the highest size / (own seats + 1/2), ties to the first."""
    total = int(sizes.sum())
    if not total or not seats:
        return np.zeros(len(sizes), np.int64)
    given = np.floor(sizes * (seats / total)).astype(np.int64)
    given = np.maximum(given - 1, 0)
    while given.sum() < seats:
        given[np.argmax(sizes / (given + 0.5))] += 1
    while True:  # a seat moves while another party has the higher quotient for it
        gain, loss = sizes / (given + 0.5), np.where(given > 0, sizes / (given - 0.5), np.inf)
        if gain.max() <= loss.min():
            return given
        given[np.argmin(loss)] -= 1
        given[np.argmax(gain)] += 1


def _shard_quotas(shards: pd.DataFrame) -> pd.DataFrame:
    """Blocks for each shard of one source."""
    shards = shards.sort_values("shard")
    return shards.assign(blocks=highest_quotients(shards["shard_size"].to_numpy(), int(shards["source_blocks"].iloc[0])))[
        ["source_key", "shard", "blocks"]]


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES,
                block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 11) -> DataFrame:
    """How many words of each document the mix takes, repeats counted.

    Needs columns doc_id, text and source. Returns one row per input row: doc_id,
    size (its words; null: 0), source_size, target (of its source) and taken, at most
    passes * size. A null source is a source of its own. Repeated rows are documents of
    their own. The same rows give the same result on every run.
    """
    return _mixed(docs, weights, budget, passes, block_words, shard_words, seed).drop("draw")


def _draw(seed: int) -> Column:
    """The seeded place of a document among all."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def _mixed(docs: DataFrame, weights: Sequence[float], budget: float, passes: int, block_words: int, shard_words: int, seed: int) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = checkpointed(docs.select("doc_id", "source", words.alias("size"), _draw(seed).alias("draw")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = source_targets(sources, weights, budget, passes).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    # a seat for every quotient of at least one block: the highest quotients of a house of that size
    sources = checkpointed(sources.withColumn("source_blocks", F.floor(F.col("target") / block_words + 0.5)).withColumn(
        "shards", F.ceil(F.col("source_size") / shard_words)))
    shares = sources.drop("source")
    if shares.count() <= BROADCAST_SOURCES:
        shares = F.broadcast(shares)
    # dealt by shard, as a join by source alone would leave all of a large source in one task
    placed = sized.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source").join(
        shares, "source_key").withColumn("shard", F.pmod("draw", F.greatest("shards", F.lit(1)))).repartition("source_key", "shard")
    quotas = placed.groupBy("source_key", "source_blocks", "shard").agg(F.sum("size").alias("shard_size")).groupBy(
        "source_key").applyInPandas(_shard_quotas, "source_key string, shard long, blocks long")
    shard = Window.partitionBy("source_key", "shard")
    line = shard.orderBy(F.xxhash64("draw"), "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    laid = placed.withColumn("stop", F.sum("size").over(line)).withColumn("shard_size", F.sum("size").over(shard))
    laid = laid.join(quotas, ["source_key", "shard"])
    wanted = F.least(F.col("blocks") * block_words, F.lit(passes) * F.col("shard_size"))
    whole = F.coalesce(F.floor(F.col("wanted") / F.nullif("shard_size", F.lit(0))), F.lit(0))
    rest = F.col("wanted") - F.col("whole") * F.col("shard_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("rest") - (F.col("stop") - F.col("size"))))
    return (laid.withColumn("wanted", wanted).withColumn("whole", whole).withColumn("rest", rest)
            .select("doc_id", "draw", "size", "source_size", "target", (F.col("whole") * F.col("size") + part).cast("long").alias("taken")))


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = BUDGET, passes: int = PASSES,
             block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 11) -> DataFrame:
    """The mixed corpus itself, with the columns of docs.

    A document comes once for each time that the mix takes all of it, and once more cut
    to its first words where a shard's last block ends in it. n_chars, if there, follows
    the text.
    """
    taken = _mixed(docs, weights, budget, passes, block_words, shard_words, seed).where("taken > 0").groupBy(
        "doc_id", "draw").agg(F.sum("taken").alias("taken"), F.first("size").alias("size"))
    rows = docs.withColumn("draw", _draw(seed)).dropDuplicates(["doc_id", "draw"])
    rows = rows.alias("d").join(taken.alias("t"), F.expr("d.doc_id <=> t.doc_id and d.draw = t.draw"))
    gaps = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"
    words = F.split(F.regexp_replace("d.text", r"^[\x20\x09-\x0D]+", ""), gaps)
    part = F.expr("t.taken % t.size").cast("int")
    cut = F.when(part > 0, F.array(F.array_join(F.slice(words, F.lit(1), part), ""))).otherwise(F.array().cast("array<string>"))
    texts = F.concat(F.array_repeat("d.text", F.expr("t.taken div t.size").cast("int")), cut)
    mixed = rows.select(*(F.col(f"d.`{c}`") for c in docs.columns if c != "text"), F.explode(texts).alias("text"))
    if "n_chars" in docs.columns:
        mixed = mixed.withColumn("n_chars", F.length("text").cast("long"))
    return mixed.select(docs.columns)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all documents with the standard weights."""
    return mix_sources(table(spark, data_dir, "documents"))
