"""Cases that only large, repeated or incomplete data shows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pulsegrid.operators.medians import exact_medians
from pulsegrid.operators.store import RECORD_KEY, pivot_fields
from pulsegrid.plans.training import critical_patients, patient_daily_summary
from pulsegrid.session import table
from pulsegrid.streaming.common import run


@pytest.mark.parametrize(("rows", "low_rows", "want"), [(200_000, 100_000, 36.5), (200_000, 100_100, 36.0), (200_001, 100_000, 37.0)])
def test_median_between_two_common_values(spark, rows, low_rows, want):
    values = spark.range(rows).select(F.when(F.col("id") < low_rows, 36.0).otherwise(37.0).alias("a"), F.lit(None).cast("double").alias("b"))
    assert exact_medians(values, ["a", "b"]) == {"a": want, "b": None}


def test_every_record_is_kept_whatever_fields_are_asked(spark, odd):
    points = table(spark, odd, "vital_points").where("measurement = 'medical_vitals'")
    assert pivot_fields(points, fields=["temperature"]).count() == points.select(*RECORD_KEY).distinct().count()


def test_daily_summaries_add_up_to_the_patients(spark, tiny):
    days = patient_daily_summary(spark, tiny).cache()
    assert days.where("temperature_min > temperature_mean + 1e-9 or temperature_mean > temperature_max + 1e-9").count() == 0
    rows = days.groupBy("patient_id").agg(F.sum("readings").alias("n"), F.round(F.sum(F.col("readings") * F.col("critical_share"))).alias("c"))
    want = {r.patient_id: (r.readings, r.critical) for r in critical_patients(spark, tiny).collect()}
    assert {r.patient_id: (r.n, r.c) for r in rows.collect() if r.patient_id in want} == want
