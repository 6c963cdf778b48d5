"""Record-store jobs over the long field table: pivot, write, list and seal.

The field table holds one row per written field. Every job resolves records
with one grouped aggregation per record (no per-device partitioning), and the
listings use distributed top-n plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.constants import ENVELOPE_FIELD, STORE_FIELDS, VITALS, ZERO_WALLET
from pulsegrid.functions import envelope as env
from pulsegrid.functions.rsa import PublicKey, generate_keypair
from pulsegrid.operators import ledger as ledger_ops
from pulsegrid.operators import store
from pulsegrid.session import scratch_path, table
from pulsegrid.sources.record_store import RecordStore

WIDE_COLUMNS = store.RECORD_KEY + STORE_FIELDS


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "vital_points")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide records with their last write sequence."""
    return store.pivot_fields(points(spark, data_dir), with_write_seq=True)


def pivot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (time, device, label) with one column per field, latest write winning."""
    return store.pivot_fields(points(spark, data_dir)).select(*WIDE_COLUMNS)


def write_scored_records_to(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Compact field rows into wide records and write them partitioned by UTC date.

    The hint gathers each date's records in few tasks, several for a large date, so there are few files for a date.
    """
    wide = store.wide_records(points(spark, data_dir)).select(*WIDE_COLUMNS, "write_seq", "date").hint("rebalance", "date")
    wide.write.mode("errorifexists").partitionBy("date").parquet(out_dir)
    return spark.read.parquet(out_dir).select(*WIDE_COLUMNS, "write_seq", "date")


def write_scored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide records written partitioned by date, as read back."""
    return write_scored_records_to(spark, data_dir, scratch_path(spark, "scored_records"))


def read_scored_records(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Records in [start, end) re-nested into the prediction shape with a trust score."""
    pts = store.in_time_range(points(spark, data_dir), start, end)
    return store.nest_records(store.pivot_fields(pts))


def latest_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record written last over all devices."""
    return store.latest_written(points(spark, data_dir))


def latest_record_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's record written last."""
    return store.latest_per_device(points(spark, data_dir))


def recent_records(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n newest records overall, ranked from 1."""
    top = store.newest(store.pivot_fields(store.newest_points(points(spark, data_dir), n)), n)
    return top.select("rank", *store.RECORD_KEY, *VITALS)


def recent_records_per_series(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n newest records of each (device, label) series, ranked from 1 within the series."""
    top = store.newest_per_series(store.pivot_fields(points(spark, data_dir)), n)
    return top.select("device_id", "final_label", "rank", "time", *VITALS)


def vitals_timeline(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The 30 newest records, oldest first (position 1), with null vitals shown as 0."""
    top = store.newest(store.pivot_fields(store.newest_points(points(spark, data_dir), n)), n)
    # The window runs over the n rows left by the top-n limit only.
    w = Window.orderBy(F.desc("rank"))
    return top.select(
        F.row_number().over(w).cast("int").alias("position"), "time", "final_label",
        *[F.coalesce(F.col(v), F.lit(0.0)).alias(v) for v in VITALS],
    )


def list_stored_records(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The newest records with all fields and a trust score, as the records listing returns them."""
    top = store.record_trust(store.newest(store.pivot_fields(store.newest_points(points(spark, data_dir), limit)), limit))
    return top.select("rank", *WIDE_COLUMNS, "trust_score")


def fingerprint_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical JSON of each record's vitals and its SHA-256 fingerprint."""
    rec = store.pivot_fields(points(spark, data_dir), fields=VITALS)
    canon = env.canonical_vitals()
    return rec.select(*store.RECORD_KEY, canon.alias("canonical_json"), env.sha256_hex(canon).alias("fingerprint"))


def encrypt_vitals_with(spark: SparkSession, data_dir: str, public_key: PublicKey) -> DataFrame:
    """Envelope of each record's canonical vitals under the custodian's public key."""
    rec = store.pivot_fields(points(spark, data_dir), fields=VITALS)
    sealed = env.encrypt_column(rec, env.canonical_vitals(), public_key, out="envelope")
    return sealed.select(*store.RECORD_KEY, "envelope")


def encrypt_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes under a custodian key pair generated for this run."""
    return encrypt_vitals_with(spark, data_dir, generate_keypair(spark).public())


def content_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """SHA-256 of each stored envelope's text and its storage address."""
    rec = store.pivot_fields(points(spark, data_dir), fields=[ENVELOPE_FIELD]).where(F.col(ENVELOPE_FIELD).isNotNull())
    return ledger_ops.with_content_address(rec).select(*store.RECORD_KEY, "data_hash", "storage_id")


def fresh_store(spark: SparkSession, data_dir: str, purpose: str) -> RecordStore:
    return RecordStore(spark, points(spark, data_dir), scratch_path(spark, purpose))


def sealed_records(held: RecordStore, public_key: PublicKey) -> DataFrame:
    """Wide records, each with an envelope; missing ones are encrypted and written back to the store first."""
    had, sealed = ledger_ops.seal_missing_envelopes(store.pivot_fields(held.points(), with_write_seq=True), public_key, held)
    return had.unionByName(sealed)


def seal_stored_records_in(held: RecordStore, public_key: PublicKey) -> DataFrame:
    """Encrypt every stored record without an envelope and write it back; the addresses of the new envelopes."""
    _, sealed = ledger_ops.seal_missing_envelopes(store.pivot_fields(held.points(), with_write_seq=True), public_key, held)
    return ledger_ops.with_content_address(sealed).select(*store.RECORD_KEY, "data_hash", "storage_id")


def seal_stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal the store's open records for a custodian key pair made for this run."""
    return seal_stored_records_in(fresh_store(spark, data_dir, "sealed_store"), generate_keypair(spark).public())


def prepare_ledger_entries(spark: SparkSession, data_dir: str, wallet: str = ZERO_WALLET) -> DataFrame:
    """Each stored record as a ledger entry ready to append."""
    prepared = ledger_ops.prepare_entries(
        sealed_records(fresh_store(spark, data_dir, "prepared_store"), generate_keypair(spark).public()), wallet=wallet)
    return prepared.select(
        "time", "device_id", F.col("_entry_label").alias("final_label"), "patient_id", "data_hash", "storage_id",
        "doctor_wallet", "timestamp", "trust_score_bps", "encryption_algorithm", "encrypted_size",
    )


# ---- reference SQL (DuckDB, over views named after the tables) -------------------------

# Wide records: each field from its latest write (ties: the larger value).
RECORDS_SQL_CTE = """
WITH records AS (
    SELECT time, device_id, final_label,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'temperature') AS temperature,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'heart_rate') AS heart_rate,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'spo2') AS spo2,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'respiratory_rate') AS respiratory_rate,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'anomaly_score') AS anomaly_score,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'alpha') AS alpha,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'xgb_normal_vitals') AS xgb_normal_vitals,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'xgb_critical_vitals') AS xgb_critical_vitals,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'xgb_device_error') AS xgb_device_error,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'lstm_normal_vitals') AS lstm_normal_vitals,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'lstm_critical_vitals') AS lstm_critical_vitals,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'lstm_device_error') AS lstm_device_error,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'fusion_normal_vitals') AS fusion_normal_vitals,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'fusion_critical_vitals') AS fusion_critical_vitals,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'fusion_device_error') AS fusion_device_error,
      arg_max(value_string, (coalesce(write_seq, -9223372036854775807), value_string)) FILTER (WHERE field = 'encrypted_vitals') AS encrypted_vitals,
      max(write_seq) AS write_seq
    FROM vital_points WHERE measurement = 'medical_vitals'
    GROUP BY time, device_id, final_label
), trusted AS (
    SELECT *, coalesce(greatest(fusion_normal_vitals, fusion_critical_vitals, fusion_device_error), 0.0) AS trust_score
    FROM records
), newest AS (
    SELECT *, CAST(row_number() OVER (ORDER BY time DESC, device_id ASC NULLS FIRST, final_label ASC NULLS FIRST) AS INTEGER) AS rank
    FROM trusted
)
"""

# One row per record with one column per field.
PIVOT_FIELDS_SQL = RECORDS_SQL_CTE + """
SELECT time, device_id, final_label, temperature, heart_rate, spo2, respiratory_rate, anomaly_score, alpha,
       xgb_normal_vitals, xgb_critical_vitals, xgb_device_error, lstm_normal_vitals, lstm_critical_vitals,
       lstm_device_error, fusion_normal_vitals, fusion_critical_vitals, fusion_device_error, encrypted_vitals
FROM records
"""

# The record holding the largest write sequence.
LATEST_RECORD_SQL = RECORDS_SQL_CTE + """
, top AS (
    SELECT arg_max((time, device_id, final_label),
                   (write_seq, time, device_id, final_label IS NOT NULL, coalesce(final_label, ''))) AS k,
           max(write_seq) AS ws
    FROM vital_points WHERE measurement = 'medical_vitals' AND write_seq IS NOT NULL
)
SELECT t.time, t.device_id, t.final_label, top.ws AS write_seq, t.temperature, t.heart_rate, t.spo2,
       t.respiratory_rate, t.trust_score
FROM trusted t, top
WHERE t.time = top.k[1] AND t.device_id = top.k[2] AND t.final_label IS NOT DISTINCT FROM top.k[3]
"""

# Each device's record holding its largest write sequence.
LATEST_RECORD_PER_DEVICE_SQL = RECORDS_SQL_CTE + """
, top AS (
    SELECT device_id, arg_max((time, final_label), (write_seq, time, final_label IS NOT NULL, coalesce(final_label, ''))) AS k,
           max(write_seq) AS ws
    FROM vital_points WHERE measurement = 'medical_vitals' AND write_seq IS NOT NULL GROUP BY device_id
)
SELECT top.device_id, t.time, t.final_label, top.ws AS write_seq, t.temperature, t.heart_rate, t.spo2,
       t.respiratory_rate, t.trust_score
FROM trusted t JOIN top ON t.device_id = top.device_id AND t.time = top.k[1]
     AND t.final_label IS NOT DISTINCT FROM top.k[2]
"""

# The 100 newest records overall.
RECENT_RECORDS_SQL = RECORDS_SQL_CTE + """
SELECT rank, time, device_id, final_label, temperature, heart_rate, spo2, respiratory_rate FROM newest WHERE rank <= 100
"""

# The 100 newest records of each (device, label) series.
RECENT_RECORDS_PER_SERIES_SQL = RECORDS_SQL_CTE + """
SELECT device_id, final_label, rank, time, temperature, heart_rate, spo2, respiratory_rate
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY device_id, final_label ORDER BY time DESC) AS INTEGER) AS rank
      FROM records)
WHERE rank <= 100
"""

# The 30 newest records, oldest first, nulls shown as 0.
VITALS_TIMELINE_SQL = RECORDS_SQL_CTE + """
SELECT CAST(31 - rank - (30 - least(30, (SELECT count(*) FROM records))) AS INTEGER) AS position, time, final_label,
       coalesce(temperature, 0.0) AS temperature, coalesce(heart_rate, 0.0) AS heart_rate,
       coalesce(spo2, 0.0) AS spo2, coalesce(respiratory_rate, 0.0) AS respiratory_rate
FROM newest WHERE rank <= 30
"""

# The records listing: 100 newest with all fields and the trust score.
LIST_STORED_RECORDS_SQL = RECORDS_SQL_CTE + """
SELECT rank, time, device_id, final_label, temperature, heart_rate, spo2, respiratory_rate, anomaly_score, alpha,
       xgb_normal_vitals, xgb_critical_vitals, xgb_device_error, lstm_normal_vitals, lstm_critical_vitals,
       lstm_device_error, fusion_normal_vitals, fusion_critical_vitals, fusion_device_error, encrypted_vitals, trust_score
FROM newest WHERE rank <= 100
"""

# Storage address of every stored envelope.
CONTENT_ADDRESS_SQL = RECORDS_SQL_CTE + """
SELECT time, device_id, final_label, '0x' || sha256(encrypted_vitals) AS data_hash,
       'influxdb://vitals/medical_vitals/0x' || sha256(encrypted_vitals) AS storage_id
FROM records WHERE encrypted_vitals IS NOT NULL
"""

# Canonical vitals JSON (sorted keys, doubles, null as null) of each record and its SHA-256.
FINGERPRINT_RECORDS_SQL = """
WITH rec AS (
    SELECT time, device_id, final_label,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'temperature') AS t,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'heart_rate') AS h,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'spo2') AS s,
      arg_max(value_double, (coalesce(write_seq, -9223372036854775807), value_double)) FILTER (WHERE field = 'respiratory_rate') AS r
    FROM vital_points
    WHERE measurement = 'medical_vitals'
    GROUP BY time, device_id, final_label
), canon AS (
    SELECT time, device_id, final_label,
           '{"heart_rate":' || coalesce(CAST(h AS VARCHAR), 'null') || ',"respiratory_rate":' || coalesce(CAST(r AS VARCHAR), 'null')
           || ',"spo2":' || coalesce(CAST(s AS VARCHAR), 'null') || ',"temperature":' || coalesce(CAST(t AS VARCHAR), 'null')
           || '}' AS canonical_json
    FROM rec
)
SELECT time, device_id, final_label, canonical_json, '0x' || sha256(canonical_json) AS fingerprint FROM canon
"""

# Wide records with the last write sequence and the UTC date of their time.
WRITE_SCORED_RECORDS_SQL = RECORDS_SQL_CTE + """
SELECT time, device_id, final_label, temperature, heart_rate, spo2, respiratory_rate, anomaly_score, alpha,
       xgb_normal_vitals, xgb_critical_vitals, xgb_device_error, lstm_normal_vitals, lstm_critical_vitals,
       lstm_device_error, fusion_normal_vitals, fusion_critical_vitals, fusion_device_error, encrypted_vitals,
       write_seq, CAST(time AS DATE) AS date
FROM records
"""
