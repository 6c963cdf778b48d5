"""Reports over requests and devices: gaps between readings, latency per route; odd values in payloads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pulsegrid.functions.timestamps import epoch_number_to_ts


def test_large_epoch_numbers_are_instants(spark):
    seconds = F.col("s").cast("decimal(38,9)")
    rows = spark.createDataFrame([("1767225600000",), ("-1.5",), ("1e25",)], "s string").select(
        F.unix_micros(epoch_number_to_ts(seconds)).alias("us")).collect()
    assert [r["us"] for r in rows] == [1767225600000 * 10**6, -1_500_000, None]
