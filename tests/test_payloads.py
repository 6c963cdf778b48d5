"""Payload jobs against the plain-Python statement of the rules, plus hand-made cases."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsegrid.operators.device_series import device_series
from tests import payload_reference as ref


def _payload_rows(spark, data_dir):
    pdf = spark.read.parquet(f"{data_dir}/vital_payloads.parquet").toPandas()
    pdf = pdf.drop_duplicates("payload_id")
    pdf["received_at"] = pd.to_datetime(pdf["received_at"]).dt.tz_localize(None) if pdf["received_at"].dt.tz is None \
        else pdf["received_at"].dt.tz_convert("UTC").dt.tz_localize(None)
    return [(int(r.payload_id), r.received_at.to_pydatetime(), r.body) for r in pdf.itertuples()]


CASES = [
    ('{"Temp": "37.5", "hr": "", "HR": 80}', None, (37.5, 80.0, 0.0, 0.0)),
    ('{"heart_rate": 0, "bpm": 70}', None, (0.0, 0.0, 0.0, 0.0)),
    ('{"O2Sat": 97}', None, (0.0, 0.0, 0.0, 0.0)),
    ('[{"hr": 70}, {"hr": 90}]', None, (0.0, 90.0, 0.0, 0.0)),
    ('{"temp": "abc"}', "bad_value", None),
    ("[1]", "current_not_object", None),
    ("7", "not_object", None),
    ("[]", "empty_array", None),
    ("{}", None, (0.0, 0.0, 0.0, 0.0)),
    ('{"hr": 1', "unparseable", None),
]


def test_series_computes_each_reading_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(x):
        computed.add(1)
        return float(x)

    vitals = [F.udf(count, "double")("id").alias("temperature"), *[F.lit(1.0).alias(v) for v in ref.VITALS[1:]]]
    readings = spark.range(500).select(
        F.col("id").alias("payload_id"), F.timestamp_seconds("id").alias("received_at"), F.lit(True).alias("is_current"),
        F.lit(-1).alias("position"), F.lit("d").alias("series_device"), F.lit("p").alias("patient_id"),
        F.timestamp_seconds("id").alias("ts"), *vitals)
    assert [(r.g, r.temperature) for r in device_series(readings).orderBy("g").collect()] == [(i, float(i)) for i in range(500)]
    assert computed.value == 500
