"""Row-count windows over a series: deltas, 12-row statistics and sequences.

All frames count rows, not time. Deltas, rolling statistics and the sequence
window share one partitioning and ordering, so Spark plans one exchange and
one sort for all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.constants import LABELS, STEP_COLS, VITALS, WINDOW_ROWS


def series_window(key: Sequence[str], order: Sequence[str]):
    return Window.partitionBy(*key).orderBy(*order)


def delta_columns(w, cols: Sequence[str] = VITALS) -> list[Column]:
    """Current minus previous value; 0 on the first row; null if either is null."""
    first = F.lag(F.lit(1)).over(w).isNull()
    return [
        F.when(first, F.lit(0.0)).otherwise(F.col(c) - F.lag(c).over(w)).alias(f"{c}_delta") for c in cols
    ]


def rolling_columns(w, cols: Sequence[str] = VITALS, rows: int = WINDOW_ROWS) -> list[Column]:
    """Mean, min and max over the current and up to ``rows - 1`` earlier rows."""
    frame = w.rowsBetween(-(rows - 1), 0)
    out = []
    for stat, fn in (("mean", F.avg), ("min", F.min), ("max", F.max)):
        for c in cols:
            out.append(fn(c).over(frame).alias(f"{c}_{stat}_{rows}"))
    return out


def vital_deltas(df: DataFrame, key=("patient_id",), order=("ts", "row_idx")) -> DataFrame:
    """Add the four ``_delta`` columns, per key in the given order."""
    w = series_window(key, order)
    return df.select("*", *delta_columns(w))


def rolling_stats(df: DataFrame, key=("patient_id",), order=("ts", "row_idx")) -> DataFrame:
    """Add the 12 ``_mean_12``, ``_min_12`` and ``_max_12`` columns, per key."""
    w = series_window(key, order)
    return df.select("*", *rolling_columns(w))


def window_features(df: DataFrame, key=("patient_id",), order=("ts", "row_idx")) -> DataFrame:
    """Deltas and rolling statistics in one windowed projection."""
    w = series_window(key, order)
    return df.select("*", *delta_columns(w), *rolling_columns(w))


def label_id(label: Column) -> Column:
    """Fixed label id: position in the label list (never reordered by frequency)."""
    return (F.array_position(F.array(*[F.lit(x) for x in LABELS]), label) - 1).cast("int")


def training_sequences(df: DataFrame, key=("patient_id",), order=("ts", "row_idx"), rows: int = WINDOW_ROWS) -> DataFrame:
    """Every full ``rows``-row window per key, with stored deltas, labelled by its last row."""
    w = series_window(key, order).rowsBetween(-(rows - 1), 0)
    step = F.array(*[F.col(c).cast("double") for c in STEP_COLS])
    out = df.select(*key, *[c for c in order if c not in key], F.collect_list(step).over(w).alias("steps"),
                    label_id(F.col("label")).alias("label_id"))
    return out.where(F.size("steps") == rows)


def recompute_window_deltas(steps: Column) -> Column:
    """Deltas recomputed inside a window: step 0 gets zeros, step j its change from j-1."""
    nv = len(VITALS)

    def step(x, j):
        prev = F.when(j > 0, steps[j - 1])
        deltas = [F.when(j == 0, F.lit(0.0)).otherwise(x[k] - prev[k]) for k in range(nv)]
        return F.array(*[x[k] for k in range(nv)], *deltas)

    return F.transform(steps, step)
