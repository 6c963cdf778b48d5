"""Clock, gap filling and median imputation for patient series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.constants import HOURLY_START, VITALS
from pulsegrid.operators.medians import exact_medians


def hourly_timestamps(rows: DataFrame, start: str = HOURLY_START, index_col: str = "row_idx") -> DataFrame:
    """Give row *i* of each patient the instant ``start`` (UTC) plus *i* hours."""
    base = int(datetime.fromisoformat(start).replace(tzinfo=timezone.utc).timestamp())
    ts = F.timestamp_seconds(F.lit(base) + F.col(index_col).cast("long") * F.lit(3600))
    cols = [c for c in rows.columns if c not in VITALS and c != "ts"]
    return rows.select(*cols, ts.alias("ts"), *VITALS)


def interpolate_gaps(
    df: DataFrame,
    key: Sequence[str] = ("patient_id",),
    position: str = "row_idx",
    cols: Sequence[str] = VITALS,
) -> DataFrame:
    """Fill nulls linearly over row position within each key.

    A gap between known values at positions i0 < i < i1 becomes
    x0 + (x1 - x0)(i - i0)/(i1 - i0); leading gaps take the first known value,
    trailing gaps the last; an all-null series stays null. The previous and
    next known points come from two running ``last(..., ignorenulls)`` windows,
    one ascending and one descending, which share one exchange. (An
    ``unboundedFollowing`` frame would be re-evaluated for every row.)
    """
    key = list(key)
    up = Window.partitionBy(*key).orderBy(F.col(position).asc()).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy(*key).orderBy(F.col(position).desc()).rowsBetween(Window.unboundedPreceding, 0)
    out = df
    for c in cols:
        point = F.when(F.col(c).isNotNull(), F.struct(F.col(position).cast("double").alias("i"), F.col(c).alias("x")))
        out = out.withColumn(f"_prev_{c}", F.last(point, ignorenulls=True).over(up))
        out = out.withColumn(f"_next_{c}", F.last(point, ignorenulls=True).over(down))
    filled = {}
    for c in cols:
        p, n = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
        i = F.col(position).cast("double")
        between = p["x"] + (n["x"] - p["x"]) * (i - p["i"]) / (n["i"] - p["i"])
        filled[c] = (
            F.when(F.col(c).isNotNull(), F.col(c))
            .when(p.isNull(), n["x"])
            .when(n.isNull(), p["x"])
            .otherwise(between)
        )
    return out.select(*[filled[c].alias(c) if c in filled else F.col(c) for c in df.columns])


def fill_with_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Replace the nulls of each column by its given median (a null median leaves them)."""
    cols = []
    for c in df.columns:
        if c in medians and medians[c] is not None:
            cols.append(F.coalesce(F.col(c), F.lit(float(medians[c]))).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def impute_median(df: DataFrame, cols: Sequence[str] = VITALS) -> DataFrame:
    """Fill each column's remaining nulls with its exact median over the whole table."""
    return fill_with_medians(df, exact_medians(df, cols))
