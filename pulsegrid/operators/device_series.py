"""Per-device reading series built from payloads, and windows over them.

A device's series is every accepted payload's history items, then its current
reading, in (received_at, payload_id) arrival order, all filed under the
current reading's device. Timestamps never reorder it.

One gateway device can relay a large share of all readings, so nothing here
partitions by device alone:

* the series index comes from ``assign_positions`` (range-partitioned);
* 12-row windows run per (device, chunk of ``chunk_rows`` readings), each chunk
  carrying a halo copy of the 11 readings before it, so a hot device is split
  into bounded tasks and windows still see their full frame;
* the 120-reading history merge is a range join turned into an equi-join on
  (device, block of 121 readings): each current reading meets at most two
  blocks, never all pairs of a device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.constants import VITALS, WINDOW_ROWS
from pulsegrid.operators.ranking import assign_positions
from pulsegrid.operators.windows import recompute_window_deltas, rolling_columns
from pulsegrid.session import checkpointed

DEFAULT_CHUNK_ROWS = 250_000
HISTORY_LIMIT = 120


def device_series(readings: DataFrame) -> DataFrame:
    """Device series with a dense per-device index ``g``, from typed reading rows.

    ``readings`` are history items and current readings (``is_current``) with
    payload_id, received_at, position, series_device (the current reading's
    device), patient_id, ts and vitals; patient and time are kept for current
    readings only.
    """
    series = readings.select(
        F.col("series_device").alias("device_id"), "received_at", "payload_id", "is_current", "position",
        F.when(F.col("is_current"), F.col("patient_id")).alias("patient_id"),
        F.when(F.col("is_current"), F.col("ts")).alias("ts"), *VITALS,
    )
    # sorting reads its input twice, first to find the ranges; without a copy all bodies would be parsed again
    return assign_positions(
        checkpointed(series), ["received_at", "payload_id", "is_current", "position"], name="g", within=["device_id"]
    )


def with_halo(series: DataFrame, lookback: int = WINDOW_ROWS - 1, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Assign each reading to chunk g // chunk_rows, copying the last ``lookback`` of a chunk into the next."""
    own = F.struct(F.floor(F.col("g") / chunk_rows).cast("long").alias("chunk"), F.lit(False).alias("halo"))
    nxt = F.struct((F.floor(F.col("g") / chunk_rows) + 1).cast("long").alias("chunk"), F.lit(True).alias("halo"))
    tail = (F.col("g") % chunk_rows) >= (chunk_rows - lookback)
    copies = F.when(tail, F.array(own, nxt)).otherwise(F.array(own))
    return series.select("*", F.explode(copies).alias("_c")).select("*", "_c.chunk", "_c.halo").drop("_c")


def series_features(series: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Deltas, 12-row statistics, reading count and the serving sequence for every series row."""
    chunked = with_halo(series, chunk_rows=chunk_rows)
    w = Window.partitionBy("device_id", "chunk").orderBy("g")
    frame = w.rowsBetween(-(WINDOW_ROWS - 1), 0)
    step = F.array(*[F.col(v) for v in VITALS])
    # The first reading of a device has no previous one; a halo supplies it otherwise.
    first = F.col("g") == 0
    deltas = [
        F.when(first, F.lit(0.0)).otherwise(F.col(v) - F.lag(v).over(w)).alias(f"{v}_delta") for v in VITALS
    ]
    out = chunked.select(
        "*", *deltas, *rolling_columns(w), F.collect_list(step).over(frame).alias("_last_steps"),
    ).where(~F.col("halo"))
    n = (F.col("g") + 1).cast("long")
    full = F.size("_last_steps") == WINDOW_ROWS
    seq = F.when(full, recompute_window_deltas(F.col("_last_steps"))).otherwise(
        F.array().cast("array<array<double>>")
    )
    return out.select(
        *[c for c in series.columns], *[f"{v}_delta" for v in VITALS],
        *[c for c in out.columns if c.endswith(f"_{WINDOW_ROWS}")],
        n.alias("n_readings"), (n >= WINDOW_ROWS).alias("sequence_available"), seq.alias("sequence"),
    )


def merge_history(series: DataFrame, limit: int = HISTORY_LIMIT) -> DataFrame:
    """For each current reading: the ``limit`` series readings before it, then itself.

    Output: payload_id, position (0-based), is_current, and the four vitals.
    """
    span = limit + 1
    elems = series.select(
        "device_id", F.col("g").alias("ge"), F.floor(F.col("g") / span).cast("long").alias("block"),
        *[F.col(v).alias(f"e_{v}") for v in VITALS],
    )
    cur = series.where("is_current").select(
        "payload_id", "device_id", F.col("g").alias("gc"),
        F.explode(F.array(F.floor(F.col("g") / span).cast("long"), (F.floor(F.col("g") / span) - 1).cast("long"))).alias("block"),
    )
    pairs = cur.join(elems, ["device_id", "block"]).where(
        (F.col("ge") <= F.col("gc")) & (F.col("ge") >= F.col("gc") - limit)
    )
    start = F.greatest(F.col("gc") - limit, F.lit(0))
    return pairs.select(
        "payload_id",
        (F.col("ge") - start).cast("int").alias("position"),
        (F.col("ge") == F.col("gc")).alias("is_current"),
        *[F.col(f"e_{v}").alias(v) for v in VITALS],
    )
