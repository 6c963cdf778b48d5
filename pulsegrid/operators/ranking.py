"""Dense positions in a total order, without a single-partition window.

``row_number().over(Window.orderBy(...))`` moves every row into one task, and
``Window.partitionBy(key)`` puts a hot key (a gateway device relaying a tenth
of all readings, say) into one task. Instead we sort with range partitioning,
which splits even a single hot key across many tasks, tag rows with
``monotonically_increasing_id`` (partition index in the upper bits, row number
inside the partition in the lower 33), checkpoint so the tags are stable, and
turn per-partition counts into offsets. Only the counts table is small; it has
one row per (partition, key) and is joined back by key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.session import checkpointed

_LOW_BITS = (1 << 33) - 1


def _as_columns(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    name: str = "position",
    within: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``.

    With ``within``, positions restart at 0 for each combination of those key
    columns (like ``row_number() - 1`` partitioned by them), but the work is
    spread over range partitions, so a key holding a third of all rows still
    runs on many tasks. ``order`` should be a total order for repeatable output.
    """
    within = list(within or [])
    spark = df.sparkSession
    sort_cols = _as_columns(within) + _as_columns(order)
    tagged = checkpointed(df.orderBy(*sort_cols).withColumn("_pg_mono", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_pg_mono"), 33).alias("_pg_part")
    local = (F.col("_pg_mono").bitwiseAND(F.lit(_LOW_BITS))).alias("_pg_local")
    tagged = tagged.select("*", part, local)

    if not within:
        counts = tagged.groupBy("_pg_part").agg(F.count(F.lit(1)).alias("_pg_n")).collect()
        offsets, running = [], 0
        for row in sorted(counts, key=lambda r: r["_pg_part"]):
            offsets.append((row["_pg_part"], running))
            running += row["_pg_n"]
        off = spark.createDataFrame(offsets, "_pg_part long, _pg_before long")
        # One row per partition of the sort: a bounded broadcast.
        out = tagged.join(F.broadcast(off), "_pg_part")
        pos = F.col("_pg_before") + F.col("_pg_local")
        return out.withColumn(name, pos).drop("_pg_mono", "_pg_part", "_pg_local", "_pg_before")

    stats = tagged.groupBy("_pg_part", *within).agg(
        F.min("_pg_local").alias("_pg_first"), F.count(F.lit(1)).alias("_pg_n")
    )
    w = Window.partitionBy(*within).orderBy("_pg_part").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_pg_before", F.coalesce(F.sum("_pg_n").over(w), F.lit(0))).drop("_pg_n")
    stats = stats.select("_pg_part", "_pg_first", "_pg_before", *[F.col(k).alias(f"_pg_k_{k}") for k in within])
    cond = [tagged["_pg_part"] == stats["_pg_part"]] + [
        tagged[k].eqNullSafe(stats[f"_pg_k_{k}"]) for k in within
    ]
    out = tagged.join(stats, cond).select(
        tagged["*"], stats["_pg_first"], stats["_pg_before"]
    )
    pos = F.col("_pg_before") + F.col("_pg_local") - F.col("_pg_first")
    return out.withColumn(name, pos).drop("_pg_mono", "_pg_part", "_pg_local", "_pg_first", "_pg_before")


def seeded_hash(seed: int, purpose: str, *cols: str | Column) -> Column:
    """A repeatable 63-bit hash of ``cols`` for a seed and a purpose.

    Putting the purpose in the hash keeps draws for different jobs (balancing,
    shuffling, splitting) independent of each other.
    """
    parts = [F.lit(f"{purpose}:{seed}")] + [
        F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit("\u0000"))
        for c in cols
    ]
    return F.xxhash64(*parts).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def uniform01(seed: int, purpose: str, *cols: str | Column) -> Column:
    """A repeatable uniform value in [0, 1) from ``seeded_hash``."""
    return F.shiftright(seeded_hash(seed, purpose, *cols), 10).cast("double") / float(1 << 53)
