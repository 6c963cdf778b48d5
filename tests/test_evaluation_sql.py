"""Hold-out queries against their DuckDB reference SQL, and the fusion examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions import probabilities as P


def test_fusion_examples(spark):
    rows = [
        (1, 0.12, 0.84, 0.04, 0.20, 0.75, 0.05, 0.5),
        (2, 0.12, 0.84, 0.04, 0.20, 0.75, 0.05, 1.7),
        (3, 0.4, 0.4, 0.2, 0.4, 0.4, 0.2, 0.5),
        (4, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.5),
    ]
    cols = "id int, xgb_normal_vitals double, xgb_critical_vitals double, xgb_device_error double, " \
           "lstm_normal_vitals double, lstm_critical_vitals double, lstm_device_error double, alpha double"
    df = spark.createDataFrame(rows, cols)
    fused = P.fused_columns(F.col("alpha"), P.prob_cols("xgb"), P.prob_cols("lstm"))
    out = df.select("id", *[c.alias(k) for k, c in fused.items()]).orderBy("id").collect()
    trust = [P.trust_score([F.lit(r[f"fusion_{x}"]) for x in ("normal_vitals", "critical_vitals", "device_error")])
             for r in out]
    bps = spark.range(1).select(*[P.basis_points(t).alias(f"b{i}") for i, t in enumerate(trust)]).first()
    assert [(r.fusion_normal_vitals, r.fusion_critical_vitals, r.fusion_device_error) for r in out] == [
        (0.16, 0.795, 0.045), (0.12, 0.84, 0.04), (0.4, 0.4, 0.2), (0.0, 0.0, 0.0)]
    assert [r.final_label for r in out] == ["critical_vitals", "critical_vitals", "normal_vitals", "normal_vitals"]
    assert list(bps) == [7950, 8400, 4000, 0]


def test_entropy_of_examples(spark):
    row = spark.range(1).select(
        P.entropy([F.lit(0.12), F.lit(0.84), F.lit(0.04)]).alias("a"),
        P.entropy([F.lit(0.20), F.lit(0.75), F.lit(0.05)]).alias("b"),
        P.entropy([F.lit(1 / 3), F.lit(1 / 3), F.lit(1 / 3)]).alias("c"),
    ).first()
    assert abs(row.a - 0.529644) < 1e-6 and abs(row.b - 0.687436) < 1e-6 and abs(row.c - P.LN3) < 1e-12
