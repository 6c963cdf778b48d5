"""Shared pieces of the streaming jobs: sources and runs.

Sinks write each micro-batch with ``foreachBatch`` as one version of
``sources.commits.CommittedTables``. A micro-batch replayed after a failure
writes its version again, and one that was already committed is left alone;
together with the query checkpoint this gives exactly-once results.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pulsegrid.session import ship_package
from pulsegrid.sources.commits import CommittedTables

#: Streams keep the ids they have seen on the executors' disks, with small change logs in the checkpoint.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.minBatchesToRetain": "10",
}


def table_stream(spark: SparkSession, source_dir: str, schema, file_glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over the Parquet files of a folder matching ``file_glob``.

    A name without wildcards is one table in the folder, a file or a folder of
    part files; it must exist.
    """
    ship_package(spark)
    reader = spark.readStream.schema(schema)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{source_dir.rstrip('/')}/{file_glob}")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if "*" not in file_glob and files.getFileStatus(path).isDirectory():
        source_dir = str(path)
    else:  # a stream reads folders only, so one file is picked out of its folder by name
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def committed_sink(tables: CommittedTables, write: Callable[[DataFrame, int], dict | None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that commits what ``write`` does with each micro-batch, once."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        if tables.last()[0] < batch_id:
            tables.commit(batch_id, **(write(batch, batch_id) or {}))

    return sink


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
        timeout_s: float | None = None) -> StreamingQuery:
    """Start a query with a checkpoint; ``trigger=None`` processes what is available and stops."""
    w = writer.option("checkpointLocation", checkpoint)
    w = w.trigger(**trigger) if trigger else w.trigger(availableNow=True)
    conf = SparkSession.getActiveSession().conf
    before = {k: conf.get(k, None) for k in STATE_SETTINGS}
    for k, v in STATE_SETTINGS.items():
        conf.set(k, v)
    try:
        q = w.start()  # the query keeps the settings of its start
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)
    if not trigger:
        q.awaitTermination(timeout_s)
    return q

