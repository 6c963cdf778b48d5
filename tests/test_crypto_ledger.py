"""Envelopes, fingerprints and ledger behaviour: round trips, tampering, dense ids, idempotence."""

from __future__ import annotations

import base64
import hashlib
import json
import os

import pytest

from pulsegrid.constants import VITALS
from pulsegrid.functions import envelope as env
from pulsegrid.operators.store import RECORD_KEY, pivot_fields


def test_fingerprint_example(spark):
    df = spark.createDataFrame([(39.4, 135.0, 88.0, 31.0)], "temperature double, heart_rate double, spo2 double, respiratory_rate double")
    row = df.select(env.canonical_vitals().alias("c"), env.sha256_hex(env.canonical_vitals()).alias("h")).first()
    assert row.c == '{"heart_rate":135.0,"respiratory_rate":31.0,"spo2":88.0,"temperature":39.4}'
    assert row.h == "0x84fc4272a1f164140f4b6171fd0834a9e86d082b9d946a0089b66afffe7dbdcb"
