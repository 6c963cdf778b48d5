"""Names, orders and fixed values shared by every job.

The orders below carry meaning: models read features and labels by position,
so none of these lists may be reordered.
"""

from __future__ import annotations

# The four vital signs, in the order every table and vector uses.
VITALS = ["temperature", "heart_rate", "spo2", "respiratory_rate"]

# Class labels and their ids (position in this list).
LABELS = ["normal_vitals", "critical_vitals", "device_error"]
NORMAL, CRITICAL, DEVICE_ERROR = LABELS

# Column names in the raw per-patient files, mapped to our vital names.
FILE_COLUMNS = {"Temp": "temperature", "HR": "heart_rate", "O2Sat": "spo2", "Resp": "respiratory_rate"}

WINDOW_ROWS = 12

DELTA_COLS = [f"{v}_delta" for v in VITALS]
MEAN_COLS = [f"{v}_mean_12" for v in VITALS]
MIN_COLS = [f"{v}_min_12" for v in VITALS]
MAX_COLS = [f"{v}_max_12" for v in VITALS]
WINDOW_COLS = DELTA_COLS + MEAN_COLS + MIN_COLS + MAX_COLS

# The 20 model inputs: vitals, then all deltas, means, minima and maxima.
FEATURES = VITALS + WINDOW_COLS

# The 8 values of one sequence step: vitals, then deltas.
STEP_COLS = VITALS + DELTA_COLS

# Column order of the training table as written (before the shuffle key).
TRAINING_COLUMNS = (
    ["patient_id", "ts"]
    + VITALS
    + [f"{v}_{kind}" for kind in ("delta", "mean_12", "min_12", "max_12") for v in VITALS]
    + ["label"]
)

# Aliases for request payload fields, tried left to right (keys are case-sensitive).
READING_ALIASES = {
    "temperature": ["temperature", "temp", "Temp"],
    "heart_rate": ["heart_rate", "heartbeat", "hr", "HR", "bpm"],
    "spo2": ["spo2", "SpO2", "oxygen"],
    "respiratory_rate": ["respiratory_rate", "resp_rate", "RespRate", "rr"],
}
TIMESTAMP_ALIASES = ["timestamp", "time", "createdAt"]
DEVICE_ALIASES = ["device_id", "deviceId", "patient_device_id"]
PATIENT_ALIASES = ["patient_id", "patientId"]
HISTORY_KEYS = ["history", "readings", "sequence"]

DEFAULT_DEVICE = "device-unknown"
DEFAULT_PATIENT = "patient-unknown"

# Stored record layout: numeric fields, then the ciphertext field.
PROB_FIELDS = [f"{model}_{label}" for model in ("xgb", "lstm", "fusion") for label in LABELS]
NUMERIC_FIELDS = VITALS + ["anomaly_score", "alpha"] + PROB_FIELDS
ENVELOPE_FIELD = "encrypted_vitals"
STORE_FIELDS = NUMERIC_FIELDS + [ENVELOPE_FIELD]
MEASUREMENT = "medical_vitals"

ENCRYPTION_ALGORITHM = "RSA-OAEP-256+A256GCM"
ZERO_WALLET = "0x" + "0" * 40
DEFAULT_BUCKET = "vitals"

# Start of the synthetic hourly clock given to raw patient rows (2020-01-01 00:00:00 UTC).
HOURLY_START = "2020-01-01 00:00:00"

DEFAULT_SEED = 42
