"""Rule-based clinical labels: abnormal vital signals plus sharp trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.constants import CRITICAL, NORMAL

# Thresholds of the clinical rule (inclusive where the rule says so).
TEMP_HIGH, TEMP_LOW = 38.3, 35.5
HR_HIGH, HR_LOW = 120.0, 45.0
SPO2_LOW = 92.0
RR_HIGH, RR_LOW = 26.0, 8.0
HR_TREND, SPO2_TREND, RR_TREND = 35.0, 8.0, 10.0


def _flag(cond: Column) -> Column:
    return F.coalesce(cond.cast("int"), F.lit(0))


def signal_count(t: Column, hr: Column, spo2: Column, rr: Column) -> Column:
    """Number of abnormal vitals; a null vital gives no signal."""
    return (
        _flag((t >= TEMP_HIGH) | (t <= TEMP_LOW))
        + _flag((hr >= HR_HIGH) | (hr <= HR_LOW))
        + _flag(spo2 < SPO2_LOW)
        + _flag((rr >= RR_HIGH) | (rr <= RR_LOW))
    ).cast("int")


def trend_flag(d_hr: Column, d_spo2: Column, d_rr: Column) -> Column:
    """True when heart rate, SpO2 or respiration moved sharply; nulls give no trend."""
    return (
        _flag(F.abs(d_hr) > HR_TREND) + _flag(F.abs(d_spo2) > SPO2_TREND) + _flag(F.abs(d_rr) > RR_TREND)
    ) > 0


def label_readings(df: DataFrame) -> DataFrame:
    """Add ``signals``, ``trend`` and ``label`` (critical or normal) to windowed rows."""
    signals = signal_count(F.col("temperature"), F.col("heart_rate"), F.col("spo2"), F.col("respiratory_rate"))
    trend = trend_flag(F.col("heart_rate_delta"), F.col("spo2_delta"), F.col("respiratory_rate_delta"))
    out = df.withColumn("signals", signals).withColumn("trend", trend)
    critical = (F.col("signals") >= 2) | ((F.col("signals") == 1) & F.col("trend"))
    return out.withColumn("label", F.when(critical, F.lit(CRITICAL)).otherwise(F.lit(NORMAL)))
