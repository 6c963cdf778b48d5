"""The record store: long field rows to wide records, and record listings.

The store keeps one row per written field; a record is one
(time, device_id, final_label). A later write of a record replaces only the
fields it carries, so each field is resolved independently with
``max_by(value, (write_seq, value))`` in one grouped aggregation (the same
result as a pivot). Groups are single records, so the aggregation is evenly
spread and combines map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.constants import ENVELOPE_FIELD, LABELS, MEASUREMENT, STORE_FIELDS, VITALS
from pulsegrid.functions.probabilities import trust_score
from pulsegrid.functions.timestamps import utc_date

RECORD_KEY = ["time", "device_id", "final_label"]


def pivot_fields(
    points: DataFrame,
    measurement: str = MEASUREMENT,
    fields: Sequence[str] = STORE_FIELDS,
    with_write_seq: bool = False,
) -> DataFrame:
    """One row per record; each listed field from its latest write (ties: larger value).

    A record without any of the fields has a row of nulls.
    """
    rows = points.where(F.col("measurement") == measurement)
    aggs = []
    for f in fields:
        value = F.col("value_string") if f == ENVELOPE_FIELD else F.col("value_double")
        mine = F.col("field") == f
        aggs.append(F.max_by(F.when(mine, value), F.when(mine, F.struct(F.col("write_seq"), value))).alias(f))
    if with_write_seq:
        aggs.append(F.max("write_seq").alias("write_seq"))
    return rows.groupBy(*RECORD_KEY).agg(*aggs)


def record_trust(df: DataFrame) -> DataFrame:
    return df.withColumn("trust_score", trust_score([F.col(f"fusion_{lab}") for lab in LABELS]))


def wide_records(points: DataFrame) -> DataFrame:
    """Stored records with all fields, the last write sequence and the UTC date."""
    rec = pivot_fields(points, with_write_seq=True)
    return rec.withColumn("date", utc_date(F.col("time")))


def nest_records(records: DataFrame) -> DataFrame:
    """Re-nest wide records into the prediction shape with a trust score."""
    def probs(model: str):
        return F.struct(*[F.col(f"{model}_{lab}").alias(lab) for lab in LABELS])

    return record_trust(records).select(
        *RECORD_KEY,
        F.struct(*[F.col(v) for v in VITALS]).alias("input"),
        probs("xgb").alias("xgboost"), probs("lstm").alias("lstm"), probs("fusion").alias("fusion"),
        "anomaly_score", "alpha", ENVELOPE_FIELD, "trust_score",
    )


def in_time_range(points: DataFrame, start=None, end=None) -> DataFrame:
    out = points
    if start is not None:
        out = out.where(F.col("time") >= F.lit(start).cast("timestamp"))
    if end is not None:
        out = out.where(F.col("time") < F.lit(end).cast("timestamp"))
    return out


def latest_written(points: DataFrame) -> DataFrame:
    """The record holding the largest write_seq of the measurement, with that write_seq."""
    rows = points.where(F.col("measurement") == MEASUREMENT).where(F.col("write_seq").isNotNull())
    top = rows.agg(F.max_by(F.struct(*RECORD_KEY, F.col("write_seq")),
                            F.struct("write_seq", *RECORD_KEY)).alias("k")).select("k.*")
    top = top.where(F.col("write_seq").isNotNull()).select(
        *[F.col(c).alias(f"_t_{c}") for c in RECORD_KEY], F.col("write_seq").alias("_t_write_seq")
    )
    # One row: a bounded broadcast that keeps only that record's field rows.
    cond = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in RECORD_KEY]
    keyed = points.join(F.broadcast(top), cond, "left_semi")
    rec = record_trust(pivot_fields(keyed))
    return rec.join(F.broadcast(top), cond).select(
        *RECORD_KEY, F.col("_t_write_seq").alias("write_seq"), *VITALS, "trust_score"
    )


def latest_per_device(points: DataFrame) -> DataFrame:
    """For each device, the record holding its largest write_seq."""
    rows = points.where(F.col("measurement") == MEASUREMENT).where(F.col("write_seq").isNotNull())
    top = rows.groupBy("device_id").agg(
        F.max_by(F.struct("time", "final_label", "write_seq"), F.struct("write_seq", "time", "final_label")).alias("k")
    ).select(F.col("device_id").alias("_t_device_id"), F.col("k.time").alias("_t_time"),
             F.col("k.final_label").alias("_t_final_label"), F.col("k.write_seq").alias("_t_write_seq"))
    rec = record_trust(pivot_fields(points))
    cond = [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in RECORD_KEY]
    return rec.join(top, cond).select(
        "device_id", "time", "final_label", F.col("_t_write_seq").alias("write_seq"), *VITALS, "trust_score"
    )


def newest(records: DataFrame, n: int) -> DataFrame:
    """The n records with the latest time (ties: device_id, final_label), ranked from 1.

    ``orderBy().limit(n)`` plans a distributed top-n (each task keeps n rows),
    so only n rows per task reach the final merge.
    """
    top = records.orderBy(F.desc("time"), F.asc("device_id"), F.asc("final_label")).limit(n)
    w = Window.orderBy(F.desc("time"), F.asc("device_id"), F.asc("final_label"))
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def newest_points(points: DataFrame, n: int) -> DataFrame:
    """The field rows of the n newest records, so that a listing pivots those alone."""
    keys = points.where(F.col("measurement") == MEASUREMENT).select(*RECORD_KEY).distinct()
    top = keys.orderBy(F.desc("time"), F.asc("device_id"), F.asc("final_label")).limit(n)
    # n rows: a bounded broadcast
    renamed = F.broadcast(top.select(*[F.col(c).alias(f"_t_{c}") for c in RECORD_KEY]))
    return points.join(renamed, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in RECORD_KEY], "left_semi")


def newest_per_series(records: DataFrame, n: int) -> DataFrame:
    """The n newest records of each (device_id, final_label) series, ranked from 1.

    The rank filter is planned as a window group limit, which keeps only n rows
    per series inside each task before the shuffle, so a busy series stays small.
    """
    w = Window.partitionBy("device_id", "final_label").orderBy(F.desc("time"))
    return records.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
