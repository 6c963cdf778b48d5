"""Exact and approximate column medians that scale.

Spark's exact ``median`` / ``percentile`` keep every distinct value of a column
in one aggregation buffer. ``exact_medians`` counts rows per distinct value,
sorts the counts by range, and finds the middle ranks from running totals; the
driver gets one total per partition and at most two values per column.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.session import checkpointed


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, float | None]:
    """Exact median of each column over its non-null values (None when empty).

    With an even count the median is the mean of the two middle values.
    """
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("double").alias("x")) for c in cols])
    counts = df.select(F.explode(values).alias("v")).select("v.name", "v.x").where("x is not null").groupBy("name", "x").agg(
        F.count("*").alias("n"))
    counts = checkpointed(counts.repartitionByRange("name", "x").withColumn("part", F.spark_partition_id()))
    before, totals = {}, defaultdict(int)
    for row in sorted(counts.groupBy("name", "part").agg(F.sum("n").alias("n")).collect()):
        before[row["name"], row["part"]] = totals[row["name"]]
        totals[row["name"]] += row["n"]
    medians: dict[str, float | None] = dict.fromkeys(cols)
    if not before:
        return medians
    middles = {c: ((n - 1) // 2, n // 2) for c, n in totals.items()}
    places = df.sparkSession.createDataFrame(
        [(c, part, start, *middles[c]) for (c, part), start in before.items()], "name string, part int, start long, low long, high long")
    order = Window.partitionBy("name", "part").orderBy("x")
    ranked = counts.join(F.broadcast(places), ["name", "part"]).withColumn("stop", F.col("start") + F.sum("n").over(order))
    holds = "stop - n <= {0} and {0} < stop"
    found = ranked.where(f"({holds.format('low')}) or ({holds.format('high')})").groupBy("name").agg(
        ((F.min("x") + F.max("x")) / 2).alias("median"))
    return medians | {r["name"]: r["median"] for r in found.collect()}


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """One row per column: exact non-null count and an approximate median.

    ``percentile_approx`` returns a value present in the column whose rank is
    within ``n / accuracy`` of the target; one pass, mergeable partial states.
    """
    aggs = []
    for c in cols:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"{c}__m"))
    row = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("vital"),
            F.col(f"{c}__n").alias("n"),
            F.when(F.col(f"{c}__n") > 0, F.col(f"{c}__m")).cast("double").alias("median_approx"),
            F.lit(i).alias("ord"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.explode(F.array(*rows)).alias("r")).select("r.vital", "r.n", "r.median_approx")
