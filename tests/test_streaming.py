"""Streams equal their batch definitions across micro-batch splits and a restart."""

from __future__ import annotations

import os
import shutil

import numpy as np
import pytest

from pulsegrid.plans import store
from pulsegrid.streaming import live_view


def _split_table(spark, src: str, dest: str, parts: int, order: str) -> list[str]:
    """Write a table as ``parts`` files in ``order``; file times follow that order, as arrivals would."""
    staging = f"{dest}_staging"
    spark.read.parquet(src).repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(staging)
    names = sorted(n for n in os.listdir(staging) if n.endswith(".parquet"))
    paths = []
    for i, name in enumerate(names):
        path = f"{dest}/part-{i:03d}.parquet"
        shutil.copyfile(f"{staging}/{name}", path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def test_live_view_snapshot_after_restart(spark, small, tmp_path):
    src = tmp_path / "src"
    src.mkdir()
    files = _split_table(spark, f"{small}/vital_points.parquet", str(src), 4, "write_seq")
    hold = tmp_path / "later"
    hold.mkdir()
    for p in files[2:]:
        (src / p.split("/")[-1]).rename(hold / p.split("/")[-1])
    out = str(tmp_path / "out")
    live_view.live_view_job(spark, str(src), out, max_files_per_trigger=1)
    for p in sorted(hold.iterdir()):
        p.rename(src / p.name)
    live_view.live_view_job(spark, str(src), out, max_files_per_trigger=1)
    snap = live_view.read_snapshot(spark, out).toPandas()
    timeline = store.vitals_timeline(spark, small).toPandas().sort_values("position")
    mine = snap[snap["view"] == "timeline"].sort_values("position")
    assert mine["position"].tolist() == timeline["position"].tolist()
    assert mine["time"].tolist() == timeline["time"].tolist()
    assert np.allclose(mine["heart_rate"], timeline["heart_rate"])
    latest = store.latest_record(spark, small).toPandas()
    top = snap[snap["view"] == "latest"]
    assert len(top) == 1 and top["device_id"].iloc[0] == latest["device_id"].iloc[0]
    assert np.isclose(top["trust_score"].iloc[0], latest["trust_score"].iloc[0])
