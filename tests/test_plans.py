"""Plan shapes: shared window exchange, no single-partition windows on full tables, pushdown."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from pulsegrid.operators import windows
from pulsegrid.plans import store, training


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_window_features_share_one_exchange(spark, tiny):
    rows = training.interpolated_rows(spark, tiny)
    plan = _plan(windows.window_features(rows).select("patient_id", "temperature_mean_12", "heart_rate_delta"))
    # One exchange for interpolation, at most one more for the feature windows.
    assert plan.count("Exchange hashpartitioning(patient_id") <= 2
    assert "Window" in plan


def test_no_unpartitioned_window_over_a_table(spark, tiny):
    for df in (training.label_readings(spark, tiny), store.pivot_fields(spark, tiny)):
        plan = _plan(df)
        assert "SinglePartition" not in plan
        assert not re.search(r"Window \[[^\]]*\], \[\]", plan)


def test_store_scan_pushes_filter_and_prunes(spark, tiny):
    plan = _formatted(store.pivot_fields(spark, tiny).select("time", "temperature"))
    assert "PushedFilters: [IsNotNull(measurement), EqualTo(measurement,medical_vitals)" in plan


def test_top_n_listing_is_a_distributed_top_k(spark, tiny):
    plan = _plan(store.recent_records(spark, tiny))
    assert "TakeOrderedAndProject" in plan
    per_series = _plan(store.recent_records_per_series(spark, tiny))
    assert "WindowGroupLimit" in per_series


def test_filters_reach_the_scan_for_time_ranges(spark, tiny):
    df = store.read_scored_records(spark, tiny, start="2026-04-01", end="2026-04-02")
    plan = _formatted(df)
    assert "GreaterThanOrEqual(time," in plan and "LessThan(time," in plan
    assert df.where(F.col("time") < F.lit("2026-04-01").cast("timestamp")).count() == 0
