"""Session helpers: table locations and the shared scratch area.

Jobs that must cut lineage or write intermediate tables do so under the folder
named by ``spark.checkpoint.dir``, which on a cluster is shared storage. The
library never invents a machine-local folder; callers (tests, command lines)
set the checkpoint dir when the cluster does not.
"""

from __future__ import annotations

import hashlib
import io
import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers, once per Spark application.

    Like ``--py-files``: the package is zipped into the checkpoint root and added
    with ``addPyFile``. Skipped when the checkpoint root is not a local path
    (clusters then install the package on executors themselves).
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local:
        _SHIPPED.add(app)
        return
    pkg = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in sorted(os.walk(pkg)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg)))
    data = buf.getvalue()
    target_dir = os.path.join(local, "pulsegrid", "code")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"pulsegrid-{hashlib.sha256(data).hexdigest()[:16]}.zip")
    if not os.path.exists(target):
        with open(target, "wb") as fh:
            fh.write(data)
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(app)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; an error when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD/DataFrame checkpointing use the session's checkpoint folder."""
    root = checkpoint_root(spark)
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/pulsegrid/{purpose}/{uuid.uuid4().hex}"


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint: materialise on shared storage and cut lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
