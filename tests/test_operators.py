"""Operator laws: dense positions, exact medians, cleaning cases, labels, sampling and splits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pulsegrid.operators import cleaning, labels, medians, sampling
from pulsegrid.operators.ranking import assign_positions
from pulsegrid.plans import training


def test_positions_equal_row_number_with_a_hot_key(spark):
    # A third of the rows share one key.
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 17).cast("string")).alias("k"),
        (F.col("id") * 7919 % 3001).alias("v"), "id")
    got = assign_positions(df, ["v", "id"], name="p", within=["k"])
    want = df.withColumn("p", F.row_number().over(Window.partitionBy("k").orderBy("v", "id")) - 1)
    assert got.exceptAll(want.select(*got.columns)).count() == 0 and got.count() == 3000
    whole = assign_positions(df.repartition(7), [F.desc("v"), "id"], name="p")
    assert sorted(r.p for r in whole.collect()) == list(range(3000))


def test_exact_medians_with_ties_and_small_bands(spark):
    rng = np.random.default_rng(3)
    vals = np.concatenate([rng.normal(size=5001), np.full(3000, 2.5)])
    pdf = pd.DataFrame({"a": vals, "b": np.where(np.arange(len(vals)) % 4 == 0, np.nan, vals * 3)})
    df = spark.createDataFrame(pdf).select(F.col("a"), F.when(~F.isnan("b"), F.col("b")).alias("b"),
                                           F.lit(None).cast("double").alias("c"))
    got = medians.exact_medians(df, ["a", "b", "c"])
    assert got["a"] == float(np.median(vals))
    assert got["b"] == float(np.median(pdf["b"].dropna()))
    assert got["c"] is None


def test_interpolation_and_median_example(spark):
    rows = [("A", i, v) for i, v in enumerate([None, 36.0, None, None, 39.0, None])] + [("B", 0, None), ("B", 1, None)]
    df = spark.createDataFrame(rows, "patient_id string, row_idx int, temperature double")
    filled = cleaning.interpolate_gaps(df, cols=["temperature"])
    imputed = cleaning.impute_median(filled, cols=["temperature"]).orderBy("patient_id", "row_idx")
    assert [r.temperature for r in imputed.collect()] == [36.0, 36.0, 37.0, 38.0, 39.0, 39.0, 37.5, 37.5]


def test_label_boundaries(spark):
    cases = [
        (38.3, 120, 98, 16, 0, "critical_vitals"), (35.5, 45, 98, 16, 0, "critical_vitals"),
        (37.0, 80, 92, 26, 0, "normal_vitals"), (37.0, 80, 91, 8, 0, "critical_vitals"),
        (37.0, 120, 98, 16, 35, "normal_vitals"), (37.0, 120, 98, 16, 36, "critical_vitals"),
        (37.0, 110, 98, 16, 40, "normal_vitals"),
    ]
    df = spark.createDataFrame([(float(a), float(b), float(c), float(d), float(e), 0.0, 0.0) for a, b, c, d, e, _ in cases],
                               "temperature double, heart_rate double, spo2 double, respiratory_rate double, "
                               "heart_rate_delta double, spo2_delta double, respiratory_rate_delta double")
    got = [r.label for r in labels.label_readings(df).collect()]
    assert got == [c[-1] for c in cases]


def test_split_quotas():
    q = sampling.split_quotas({"normal_vitals": 7, "critical_vitals": 7, "device_error": 1}, 0.2)
    assert sum(q.values()) == 3
    assert all(abs(q[k] - c * 3 / 15) < 1 for k, c in {"normal_vitals": 7, "critical_vitals": 7, "device_error": 1}.items())


@pytest.mark.parametrize("bits", [2, 12])
def test_lowest_by_hash_keeps_exact_quotas(spark, monkeypatch, bits):
    monkeypatch.setattr(sampling, "HASH_RANGE_BITS", bits)
    rows = spark.range(600).select("id", F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 == 0, "b").when(F.col("id") < 500, "c").alias("label"))
    rank = F.when(F.col("id") < 90, F.lit(5).cast("long")).otherwise(F.xxhash64("id").bitwiseAND(F.lit((1 << 63) - 1)))  # many ties
    quotas, found = {"a": 20, "b": 10_000, "c": 0, None: 3, "absent": 4}, {}
    kept = rows.where(sampling.lowest_by_hash(rows, quotas, rank, "id"))
    for r in rows.withColumn("rank", rank).collect():
        found.setdefault(r.label, []).append((r["rank"], r.id))
    want = sorted([i for _, i in sorted(found["a"])[:20]] + [i for _, i in found["b"]])
    assert sorted(r.id for r in kept.collect()) == want
    assert "Exchange" not in kept._jdf.queryExecution().executedPlan().toString()


def test_training_table_laws(spark, small):
    labelled = training.label_readings(spark, small)
    n = labelled.count()
    counts = {r.label: r.rows for r in training.class_distribution(spark, small).collect()}
    assert counts["device_error"] == max(1, int(0.2 * n))
    table = training.build_training_table(spark, small).cache()
    per = {r.label: r["count"] for r in table.groupBy("label").count().collect()}
    m = min(counts.values())
    assert per == {"normal_vitals": m, "critical_vitals": m, "device_error": m}
    assert sorted(r.shuffle_key for r in table.select("shuffle_key").collect()) == list(range(3 * m))
    again = training.build_training_table(spark, small)
    assert table.exceptAll(again).count() == 0
    split = training.stratified_split(spark, small).cache()
    tests = {r.label: r["count"] for r in split.where("split = 'test'").groupBy("label").count().collect()}
    assert sum(tests.values()) == int(np.ceil(0.2 * 3 * m - 1e-9))
    grouped = training.patient_grouped_split(spark, small)
    assert grouped.groupBy("patient_id").agg(F.countDistinct("split").alias("n")).where("n > 1").count() == 0


def test_standardize_law(spark, small):
    scaled = training.standardize(spark, small).where("split = 'train'").toPandas()
    for c in ["temperature", "heart_rate", "spo2_mean_12"]:
        if scaled[c].std(ddof=0) > 0:
            assert abs(scaled[c].mean()) < 1e-9 and abs(scaled[c].std(ddof=0) - 1) < 1e-9


def test_training_sequences_count(spark, small):
    labelled = training.label_readings(spark, small)
    per = labelled.groupBy("patient_id").count().toPandas()
    expected = int(np.maximum(per["count"] - 11, 0).sum())
    seqs = training.training_sequences(spark, small)
    assert seqs.count() == expected
    row = seqs.first()
    assert len(row.steps) == 12 and all(len(s) == 8 for s in row.steps)


def test_training_table_round_trips_through_csv_and_parquet(spark, tiny, tmp_path):
    from pulsegrid.sources import training_io

    table = training.seeded_shuffle(spark, tiny).cache()
    training_io.write_training_csv(table, str(tmp_path / "csv"))
    training_io.write_training_parquet(table, str(tmp_path / "pq"))
    header = [p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv")][0].read_text().splitlines()[0]
    assert header.split(",") == table.columns
    for back in (training_io.read_training_csv(spark, str(tmp_path / "csv")),
                 training_io.read_training_parquet(spark, str(tmp_path / "pq"))):
        assert back.columns == table.columns
        assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
