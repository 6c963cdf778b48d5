"""Training-table jobs: raw patient files to a clean, labelled, balanced table.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame; the chain is

    scan -> hourly clock -> interpolate -> median impute -> deltas and
    12-row statistics -> clinical label -> fault injection -> union ->
    balance -> seeded shuffle -> write.

Windows are partitioned by patient: one patient is one raw file, i.e. one input
row, so a patient's series is bounded by the size of one file. Global ranks
use range-partitioned positions, never a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.constants import (
    CRITICAL, DEFAULT_SEED, FEATURES, HOURLY_START, TRAINING_COLUMNS, VITALS, WINDOW_COLS,
)
from pulsegrid.functions.timestamps import utc_date
from pulsegrid.operators import cleaning, features, labels, medians, sampling, windows
from pulsegrid.operators.ranking import assign_positions
from pulsegrid.session import checkpointed, scratch_path, table
from pulsegrid.sources.patient_files import read_patient_files
from pulsegrid.sources.training_io import read_training_csv, write_training_csv

LABELLED_COLUMNS = ["patient_id", "row_idx", "ts"] + VITALS + WINDOW_COLS + ["signals", "trend", "label"]
UNION_COLUMNS = ["patient_id", "ts"] + VITALS + WINDOW_COLS + ["label"]


def patient_rows(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return read_patient_files(table(spark, data_dir, "patient_files"), max_files=max_files)


def timed_rows(spark: SparkSession, data_dir: str, start: str = HOURLY_START) -> DataFrame:
    return cleaning.hourly_timestamps(patient_rows(spark, data_dir), start=start)


def interpolated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.interpolate_gaps(timed_rows(spark, data_dir))


def imputed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    # The interpolated table is read several times by the median search: materialise it once.
    interp = checkpointed(interpolated_rows(spark, data_dir))
    return cleaning.impute_median(interp)


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    windowed = windows.window_features(imputed_rows(spark, data_dir))
    return labels.label_readings(windowed).select(*LABELLED_COLUMNS)


# ---- jobs -----------------------------------------------------------------


def scan_patient_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per hourly line of each usable ``.psv`` file, with the four vitals."""
    return patient_rows(spark, data_dir)


def hourly_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned rows with ``ts`` = 2020-01-01 UTC plus ``row_idx`` hours."""
    return timed_rows(spark, data_dir)


def interpolate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-patient linear interpolation over row position, nearest value at the edges."""
    return interpolated_rows(spark, data_dir)


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining nulls filled by each vital's exact median after interpolation."""
    return imputed_rows(spark, data_dir)


def vital_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each vital from the patient's previous reading."""
    return windows.vital_deltas(imputed_rows(spark, data_dir))


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deltas plus mean/min/max over the current and up to 11 earlier rows."""
    return windows.window_features(imputed_rows(spark, data_dir))


def label_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical signals, trend flag and critical/normal label per reading."""
    return labelled_rows(spark, data_dir)


def critical_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patients ranked by number of critical readings, then critical share, then id."""
    per_patient = labelled_rows(spark, data_dir).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("label") == CRITICAL).alias("critical"),
    ).withColumn("share", F.col("critical") / F.col("readings"))
    ranked = assign_positions(
        per_patient, [F.desc("critical"), F.desc("share"), F.asc("patient_id")], name="rank"
    )
    return ranked.select(
        "patient_id", "readings", "critical", "share", (F.col("rank") + 1).cast("int").alias("rank")
    )


def _positioned_labelled(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    """Labelled rows with a dense ``_src`` index (materialised), and their count."""
    pos = assign_positions(labelled_rows(spark, data_dir), ["patient_id", "row_idx"], name="_src")
    return pos, pos.count()


def _fault_rows(positioned: DataFrame, n: int, fraction: float, seed: int) -> DataFrame:
    return sampling.inject_faults(positioned, n, fraction=fraction, seed=seed)


def inject_faults(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Device-fault rows drawn with replacement, cleaned and windowed among themselves."""
    positioned, n = _positioned_labelled(spark, data_dir)
    faults = _fault_rows(positioned, n, fraction, seed)
    return faults.select("draw_idx", "patient_id", "ts", "fault_type", *VITALS, *WINDOW_COLS, "label")


def training_rows(spark: SparkSession, data_dir: str, fraction: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Labelled rows plus fault rows, with ``source`` and a hidden unique row key."""
    positioned, n = _positioned_labelled(spark, data_dir)
    faults = _fault_rows(positioned, n, fraction, seed)
    lab = positioned.select(
        *UNION_COLUMNS, F.lit("labelled").alias("source"),
        F.concat_ws("|", F.lit("L"), "patient_id", F.col("row_idx").cast("string")).alias(sampling.ROW_KEY),
    )
    flt = faults.select(
        *UNION_COLUMNS, F.lit("fault").alias("source"),
        F.concat_ws("|", F.lit("F"), F.col("draw_idx").cast("string")).alias(sampling.ROW_KEY),
    )
    return lab.unionByName(flt)


def union_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and fault rows stacked, duplicates kept, tagged by source."""
    return training_rows(spark, data_dir).drop(sampling.ROW_KEY)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per label in the fixed label order (absent labels show 0)."""
    return sampling.class_distribution(training_rows(spark, data_dir))


def balanced_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.balance_classes(checkpointed(training_rows(spark, data_dir, seed=seed)), seed=seed)


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each label downsampled without replacement to the smallest label's count."""
    return balanced_rows(spark, data_dir).select(*UNION_COLUMNS)


def shuffled_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sampling.seeded_shuffle(balanced_rows(spark, data_dir, seed=seed), seed=seed)


def seeded_shuffle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balanced table with ``shuffle_key``, a seeded permutation of 0..n-1."""
    return shuffled_rows(spark, data_dir).select(*TRAINING_COLUMNS, "shuffle_key")


def build_training_table_to(spark: SparkSession, data_dir: str, out_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Build the balanced, shuffled training table, write it as CSV with a header, read it back."""
    rows = shuffled_rows(spark, data_dir, seed=seed).select(*TRAINING_COLUMNS, "shuffle_key")
    write_training_csv(rows, out_dir)
    return read_training_csv(spark, out_dir)


def build_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw files to the clean, labelled, fault-augmented, balanced and shuffled table, written."""
    return build_training_table_to(spark, data_dir, scratch_path(spark, "training_table"))


def training_table_io(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table as read back from delimited text written with a header."""
    rows = shuffled_rows(spark, data_dir).select(*TRAINING_COLUMNS, "shuffle_key")
    out = scratch_path(spark, "training_table_io")
    write_training_csv(rows, out)
    return read_training_csv(spark, out)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table (materialised once per call) used by the split and model jobs."""
    return build_training_table(spark, data_dir)


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """80/20 train/test assignment keeping each label's share."""
    split = sampling.stratified_split(training_table(spark, data_dir), test_share=test_share, seed=seed)
    return split.select("shuffle_key", "patient_id", "label", "split")


def patient_grouped_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = DEFAULT_SEED) -> DataFrame:
    """Train/test assignment with every patient wholly on one side."""
    split = sampling.patient_grouped_split(training_table(spark, data_dir), test_share=test_share, seed=seed)
    return split.select("shuffle_key", "patient_id", "label", "split")


def split_table(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The training table with its stratified ``split`` column."""
    return sampling.stratified_split(training_table(spark, data_dir), seed=seed)


def standardized(split: DataFrame) -> tuple[DataFrame, dict]:
    scaler = features.fit_scaler(split.where(F.col("split") == "train"))
    return features.apply_scaler(split, scaler), scaler


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 features scaled with train-split means and population deviations."""
    scaled, _ = standardized(checkpointed(split_table(spark, data_dir)))
    return scaled.select("shuffle_key", "split", *FEATURES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-order 20-value feature vector and label id per training row."""
    return features.assemble_features(training_table(spark, data_dir))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every full 12-row window per patient of the labelled rows, with stored deltas."""
    seqs = windows.training_sequences(labelled_rows(spark, data_dir))
    return seqs.select("patient_id", "row_idx", "steps", "label_id")


def label_trend_sample(spark: SparkSession, data_dir: str, per_label: int = 80) -> DataFrame:
    """First 80 rows of each label in shuffled order, numbered from 0."""
    from pyspark.sql import Window

    w = Window.partitionBy("label").orderBy("shuffle_key")
    t = training_table(spark, data_dir).withColumn("place", F.row_number().over(w))
    return t.where(F.col("place") <= per_label).select(  # compared as it is, so each task keeps only its first rows
        "label", (F.col("place") - 1).cast("int").alias("n"), "shuffle_key", "patient_id", "ts", *VITALS
    )


def patient_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's day (UTC) for clinicians: readings, range and mean of each vital, share of critical readings."""
    vitals = [f(v).alias(f"{v}_{name}") for v in VITALS for name, f in (("min", F.min), ("mean", F.avg), ("max", F.max))]
    critical = F.count_if(F.col("label") == "critical_vitals") / F.count("*")
    return labelled_rows(spark, data_dir).groupBy("patient_id", utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("readings"), *vitals, critical.alias("critical_share"))


def approx_vital_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vital: exact non-null count and a median within 0.001*n ranks, in one pass."""
    return medians.approx_medians(interpolated_rows(spark, data_dir), VITALS, accuracy=10_000)


# ---- reference SQL (DuckDB, over views named after the tables) -------------------------

# Scan, clock, interpolation, median fill, windows and labels of the raw patient files.
LABELLED_READINGS_SQL_CTE = r"""
WITH files AS (
    SELECT substr(file_name, 1, length(file_name) - 4) AS patient_id, string_split(body, chr(10)) AS lines
    FROM patient_files WHERE suffix(file_name, '.psv')
), located AS (
    SELECT patient_id, lines,
           list_position(list_transform(string_split(lines[1], '|'), lambda h: trim(h)), 'Temp') AS p_t,
           list_position(list_transform(string_split(lines[1], '|'), lambda h: trim(h)), 'HR') AS p_h,
           list_position(list_transform(string_split(lines[1], '|'), lambda h: trim(h)), 'O2Sat') AS p_s,
           list_position(list_transform(string_split(lines[1], '|'), lambda h: trim(h)), 'Resp') AS p_r
    FROM files
), line_rows AS (
    SELECT patient_id, p_t, p_h, p_s, p_r, unnest(lines) AS line, generate_subscripts(lines, 1) AS i
    FROM located
    WHERE p_t IS NOT NULL AND p_h IS NOT NULL AND p_s IS NOT NULL AND p_r IS NOT NULL
), cells AS (
    SELECT patient_id, CAST(i - 2 AS INTEGER) AS row_idx, string_split(line, '|') AS f, p_t, p_h, p_s, p_r
    FROM line_rows WHERE i >= 2 AND trim(line) <> ''
), typed AS (
    SELECT patient_id, row_idx,
           to_timestamp(1577836800 + row_idx * 3600) AS ts,
           CASE WHEN regexp_full_match(trim(f[p_t]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(CAST(trim(f[p_t]) AS DOUBLE)) THEN CAST(trim(f[p_t]) AS DOUBLE) END AS temperature,
           CASE WHEN regexp_full_match(trim(f[p_h]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(CAST(trim(f[p_h]) AS DOUBLE)) THEN CAST(trim(f[p_h]) AS DOUBLE) END AS heart_rate,
           CASE WHEN regexp_full_match(trim(f[p_s]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(CAST(trim(f[p_s]) AS DOUBLE)) THEN CAST(trim(f[p_s]) AS DOUBLE) END AS spo2,
           CASE WHEN regexp_full_match(trim(f[p_r]), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(CAST(trim(f[p_r]) AS DOUBLE)) THEN CAST(trim(f[p_r]) AS DOUBLE) END AS respiratory_rate
    FROM cells
), bounds AS (
    SELECT *,
      last_value(CASE WHEN temperature IS NOT NULL THEN row_idx END IGNORE NULLS) OVER up AS t_i0,
      last_value(temperature IGNORE NULLS) OVER up AS t_x0,
      first_value(CASE WHEN temperature IS NOT NULL THEN row_idx END IGNORE NULLS) OVER down AS t_i1,
      first_value(temperature IGNORE NULLS) OVER down AS t_x1,
      last_value(CASE WHEN heart_rate IS NOT NULL THEN row_idx END IGNORE NULLS) OVER up AS h_i0,
      last_value(heart_rate IGNORE NULLS) OVER up AS h_x0,
      first_value(CASE WHEN heart_rate IS NOT NULL THEN row_idx END IGNORE NULLS) OVER down AS h_i1,
      first_value(heart_rate IGNORE NULLS) OVER down AS h_x1,
      last_value(CASE WHEN spo2 IS NOT NULL THEN row_idx END IGNORE NULLS) OVER up AS s_i0,
      last_value(spo2 IGNORE NULLS) OVER up AS s_x0,
      first_value(CASE WHEN spo2 IS NOT NULL THEN row_idx END IGNORE NULLS) OVER down AS s_i1,
      first_value(spo2 IGNORE NULLS) OVER down AS s_x1,
      last_value(CASE WHEN respiratory_rate IS NOT NULL THEN row_idx END IGNORE NULLS) OVER up AS r_i0,
      last_value(respiratory_rate IGNORE NULLS) OVER up AS r_x0,
      first_value(CASE WHEN respiratory_rate IS NOT NULL THEN row_idx END IGNORE NULLS) OVER down AS r_i1,
      first_value(respiratory_rate IGNORE NULLS) OVER down AS r_x1
    FROM typed
    WINDOW up AS (PARTITION BY patient_id ORDER BY row_idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           down AS (PARTITION BY patient_id ORDER BY row_idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
), interpolated AS (
    SELECT patient_id, row_idx, ts,
      CASE WHEN temperature IS NOT NULL THEN temperature WHEN t_i0 IS NULL THEN t_x1 WHEN t_i1 IS NULL THEN t_x0
           ELSE t_x0 + (t_x1 - t_x0) * (row_idx - t_i0) / (t_i1 - t_i0) END AS temperature,
      CASE WHEN heart_rate IS NOT NULL THEN heart_rate WHEN h_i0 IS NULL THEN h_x1 WHEN h_i1 IS NULL THEN h_x0
           ELSE h_x0 + (h_x1 - h_x0) * (row_idx - h_i0) / (h_i1 - h_i0) END AS heart_rate,
      CASE WHEN spo2 IS NOT NULL THEN spo2 WHEN s_i0 IS NULL THEN s_x1 WHEN s_i1 IS NULL THEN s_x0
           ELSE s_x0 + (s_x1 - s_x0) * (row_idx - s_i0) / (s_i1 - s_i0) END AS spo2,
      CASE WHEN respiratory_rate IS NOT NULL THEN respiratory_rate WHEN r_i0 IS NULL THEN r_x1 WHEN r_i1 IS NULL THEN r_x0
           ELSE r_x0 + (r_x1 - r_x0) * (row_idx - r_i0) / (r_i1 - r_i0) END AS respiratory_rate
    FROM bounds
), sorted_values AS (
    SELECT list_sort(list(temperature)) AS t, list_sort(list(heart_rate)) AS h,
           list_sort(list(spo2)) AS s, list_sort(list(respiratory_rate)) AS r
    FROM interpolated
), medians AS (
    SELECT (t[(len(t) + 1) // 2] + t[len(t) // 2 + 1]) / 2 AS m_t, (h[(len(h) + 1) // 2] + h[len(h) // 2 + 1]) / 2 AS m_h,
           (s[(len(s) + 1) // 2] + s[len(s) // 2 + 1]) / 2 AS m_s, (r[(len(r) + 1) // 2] + r[len(r) // 2 + 1]) / 2 AS m_r
    FROM sorted_values
), imputed AS (
    SELECT patient_id, row_idx, ts, coalesce(temperature, m_t) AS temperature, coalesce(heart_rate, m_h) AS heart_rate,
           coalesce(spo2, m_s) AS spo2, coalesce(respiratory_rate, m_r) AS respiratory_rate
    FROM interpolated, medians
), windowed AS (
    SELECT *,
      CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE temperature - lag(temperature) OVER w END AS temperature_delta,
      CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE heart_rate - lag(heart_rate) OVER w END AS heart_rate_delta,
      CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE spo2 - lag(spo2) OVER w END AS spo2_delta,
      CASE WHEN row_number() OVER w = 1 THEN 0.0 ELSE respiratory_rate - lag(respiratory_rate) OVER w END AS respiratory_rate_delta,
      avg(temperature) OVER w12 AS temperature_mean_12, avg(heart_rate) OVER w12 AS heart_rate_mean_12,
      avg(spo2) OVER w12 AS spo2_mean_12, avg(respiratory_rate) OVER w12 AS respiratory_rate_mean_12,
      min(temperature) OVER w12 AS temperature_min_12, min(heart_rate) OVER w12 AS heart_rate_min_12,
      min(spo2) OVER w12 AS spo2_min_12, min(respiratory_rate) OVER w12 AS respiratory_rate_min_12,
      max(temperature) OVER w12 AS temperature_max_12, max(heart_rate) OVER w12 AS heart_rate_max_12,
      max(spo2) OVER w12 AS spo2_max_12, max(respiratory_rate) OVER w12 AS respiratory_rate_max_12
    FROM imputed
    WINDOW w AS (PARTITION BY patient_id ORDER BY ts, row_idx),
           w12 AS (PARTITION BY patient_id ORDER BY ts, row_idx ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
), signalled AS (
    SELECT *,
      CAST(coalesce(CAST(temperature >= 38.3 OR temperature <= 35.5 AS INTEGER), 0)
         + coalesce(CAST(heart_rate >= 120 OR heart_rate <= 45 AS INTEGER), 0)
         + coalesce(CAST(spo2 < 92 AS INTEGER), 0)
         + coalesce(CAST(respiratory_rate >= 26 OR respiratory_rate <= 8 AS INTEGER), 0) AS INTEGER) AS signals,
      coalesce(abs(heart_rate_delta) > 35, false) OR coalesce(abs(spo2_delta) > 8, false)
         OR coalesce(abs(respiratory_rate_delta) > 10, false) AS trend
    FROM windowed
), labelled AS (
    SELECT *, CASE WHEN signals >= 2 OR (signals = 1 AND trend) THEN 'critical_vitals' ELSE 'normal_vitals' END AS label
    FROM signalled
)
"""

# Patients ranked by critical readings, then critical share, then id.
CRITICAL_PATIENTS_SQL = LABELLED_READINGS_SQL_CTE + """
SELECT patient_id, readings, critical, share,
       CAST(row_number() OVER (ORDER BY critical DESC, share DESC, patient_id) AS INTEGER) AS rank
FROM (SELECT patient_id, count(*) AS readings, count(*) FILTER (WHERE label = 'critical_vitals') AS critical,
             count(*) FILTER (WHERE label = 'critical_vitals') / count(*) AS share
      FROM labelled GROUP BY patient_id)
"""

# Every scanned, timed, cleaned, windowed and labelled reading.
LABEL_READINGS_SQL = LABELLED_READINGS_SQL_CTE + """
SELECT patient_id, row_idx, ts, temperature, heart_rate, spo2, respiratory_rate,
       temperature_delta, heart_rate_delta, spo2_delta, respiratory_rate_delta,
       temperature_mean_12, heart_rate_mean_12, spo2_mean_12, respiratory_rate_mean_12,
       temperature_min_12, heart_rate_min_12, spo2_min_12, respiratory_rate_min_12,
       temperature_max_12, heart_rate_max_12, spo2_max_12, respiratory_rate_max_12, signals, trend, label
FROM labelled
"""

# Label counts of the training rows before balancing: labelled rows plus max(1, floor(0.2 N)) fault rows.
CLASS_DISTRIBUTION_SQL = LABELLED_READINGS_SQL_CTE + """
SELECT l.label, l.label_id,
       CAST(CASE WHEN l.label = 'device_error' THEN greatest(1, floor((SELECT count(*) FROM labelled) * 2 / 10))
                 ELSE (SELECT count(*) FROM labelled x WHERE x.label = l.label) END AS BIGINT) AS rows
FROM (VALUES ('normal_vitals', 0), ('critical_vitals', 1), ('device_error', 2)) l(label, label_id)
"""
