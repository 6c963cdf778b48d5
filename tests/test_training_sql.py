"""Training-path queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from pulsegrid.plans import training
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("scale", ["tiny", "small", "odd"])
def test_critical_patients_matches_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    got = training.critical_patients(spark, data_dir).toPandas()
    want = duck(data_dir, training.CRITICAL_PATIENTS_SQL)
    assert_frames_match(got, want, ["patient_id"])


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_label_readings_matches_sql(spark, request, scale):
    data_dir = request.getfixturevalue(scale)
    got = training.label_readings(spark, data_dir).toPandas()
    want = duck(data_dir, training.LABEL_READINGS_SQL)
    assert_frames_match(got, want, ["patient_id", "row_idx"], rtol=1e-9, atol=1e-9)


def test_class_distribution_matches_sql(spark, small):
    got = training.class_distribution(spark, small).toPandas()
    want = duck(small, training.CLASS_DISTRIBUTION_SQL)
    assert_frames_match(got, want, ["label_id"])
