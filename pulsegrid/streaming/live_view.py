"""Live snapshot of the record store: the last written record and the 30 newest.

Each micro-batch of field rows is appended to the job's own store copy
(partitioned by batch and UTC date). The snapshot needs at most 31 records: the
30 newest by time (a record outside them can never re-enter, since times do
not change and new records only push it further out) and the record holding
the largest write sequence. So each batch merges its record keys with the
previous snapshot's keys, keeps the 31 that matter, and resolves only those
records' fields from the store copy, reading just their date partitions. Each
batch writes a new snapshot and its keys; they count once the batch is
committed, so a stop at any point leaves the snapshot before it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.constants import LABELS, MEASUREMENT, VITALS
from pulsegrid.functions.probabilities import trust_score
from pulsegrid.functions.timestamps import utc_date
from pulsegrid.operators.store import RECORD_KEY, pivot_fields
from pulsegrid.sources.commits import CommittedTables
from pulsegrid.streaming.common import committed_sink, run, table_stream

POINTS_SCHEMA = (
    "measurement string, time timestamp, device_id string, final_label string, field string, "
    "value_double double, value_string string, write_seq bigint"
)
STATE_SCHEMA = "view string, time timestamp, device_id string, final_label string, write_seq bigint"
SNAPSHOT_COLUMNS = ["view", "position", "time", "device_id", "final_label", *VITALS, "trust_score"]


SNAPSHOT_SCHEMA = ("view string, position int, time timestamp, device_id string, final_label string, "
                   + ", ".join(f"{v} double" for v in VITALS) + ", trust_score double")


def update_snapshot(batch: DataFrame, batch_id: int, tables: CommittedTables, n: int = 30) -> None:
    """Write the field rows of a micro-batch, the snapshot after it and the keys of its records."""
    spark = batch.sparkSession
    rows = batch.where(F.col("measurement") == MEASUREMENT).withColumn("date", utc_date(F.col("time")))
    rows.write.mode("overwrite").partitionBy("date").parquet(tables.part("store", batch_id))

    before = tables.last()[0]
    prev = spark.createDataFrame([], STATE_SCHEMA) if before < 0 else spark.read.schema(STATE_SCHEMA).parquet(tables.part("state", before))
    keys = prev.where(F.col("view") == "timeline").select(*RECORD_KEY).unionByName(
        rows.select(*RECORD_KEY).distinct()
    ).distinct()
    timeline = keys.orderBy(F.desc("time"), F.asc("device_id"), F.asc("final_label")).limit(n)
    candidates = prev.where(F.col("view") == "latest").select(*RECORD_KEY, "write_seq").unionByName(
        rows.where(F.col("write_seq").isNotNull()).select(*RECORD_KEY, "write_seq")
    )
    latest = candidates.orderBy(F.desc("write_seq"), F.desc("time"), F.desc("device_id"), F.desc("final_label")).limit(1)
    wanted = timeline.select(*RECORD_KEY).unionByName(latest.select(*RECORD_KEY)).distinct().collect()  # at most n + 1 rows
    state = timeline.select(F.lit("timeline").alias("view"), *RECORD_KEY, F.lit(None).cast("bigint").alias("write_seq"))
    state = state.unionByName(latest.select(F.lit("latest").alias("view"), *RECORD_KEY, "write_seq")).collect()

    if wanted:
        key_df = spark.createDataFrame([tuple(r) for r in wanted], "time timestamp, device_id string, final_label string")
        dates = sorted({r["time"].date() for r in wanted if r["time"] is not None})
        points = spark.read.schema(f"{POINTS_SCHEMA}, batch string, date date").parquet(f"{tables.root}/store")
        if dates:
            points = points.where(F.col("date").isin(*dates))
        # At most n + 1 keys: a bounded broadcast.
        cond = [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in RECORD_KEY]
        picked = points.join(F.broadcast(key_df.select(*[F.col(c).alias(f"_k_{c}") for c in RECORD_KEY])), cond, "left_semi")
        resolved = pivot_fields(picked).withColumn(
            "trust_score", trust_score([F.col(f"fusion_{lab}") for lab in LABELS])
        )
        st = spark.createDataFrame([tuple(r) for r in state], STATE_SCHEMA)
        cond2 = [F.col(c).eqNullSafe(F.col(f"_s_{c}")) for c in RECORD_KEY]
        joined = resolved.join(
            F.broadcast(st.select("view", *[F.col(c).alias(f"_s_{c}") for c in RECORD_KEY])), cond2
        )
        w = Window.partitionBy("view").orderBy("time", F.desc("device_id"), F.desc("final_label"))
        snap = joined.select(
            "view",
            F.when(F.col("view") == "latest", F.lit(0)).otherwise(F.row_number().over(w)).cast("int").alias("position"),
            *RECORD_KEY, *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in VITALS], "trust_score",
        )
    else:
        snap = spark.createDataFrame([], SNAPSHOT_SCHEMA)
    tables.write(snap.select(*SNAPSHOT_COLUMNS), "snapshot", batch_id)
    tables.write(spark.createDataFrame([tuple(r) for r in state], STATE_SCHEMA), "state", batch_id)
    for name in ("snapshot", "state"):
        tables.drop_part(name, before - 1)


def live_view_job(spark: SparkSession, source_dir: str, out_root: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None, trigger: dict | None = None, n: int = 30):
    """Keep the snapshot current as field rows stream in."""
    stream = table_stream(spark, source_dir, POINTS_SCHEMA, file_glob, max_files_per_trigger)
    tables = CommittedTables(spark, out_root)
    sink = committed_sink(tables, lambda batch, batch_id: update_snapshot(batch, batch_id, tables, n))
    return run(stream.writeStream.foreachBatch(sink), f"{out_root}/_checkpoint", trigger)


def read_snapshot(spark: SparkSession, out_root: str) -> DataFrame:
    """The snapshot committed last."""
    tables = CommittedTables(spark, out_root)
    version, _ = tables.last()
    if version < 0:
        return spark.createDataFrame([], SNAPSHOT_SCHEMA)
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(tables.part("snapshot", version))
