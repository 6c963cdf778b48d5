"""Training table storage: delimited text with a header, or Parquet.

Both formats are written by Spark's own writers (one file per task) and read
back under a declared schema, so nothing is inferred and values round-trip:
doubles are written in shortest round-trip form, nulls as empty fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pulsegrid.constants import TRAINING_COLUMNS

_STRING_COLS = {"patient_id", "label"}


def training_schema(with_shuffle_key: bool = True) -> T.StructType:
    fields = []
    for c in TRAINING_COLUMNS:
        if c in _STRING_COLS:
            fields.append(T.StructField(c, T.StringType()))
        elif c == "ts":
            fields.append(T.StructField(c, T.TimestampType()))
        else:
            fields.append(T.StructField(c, T.DoubleType()))
    if with_shuffle_key:
        fields.append(T.StructField("shuffle_key", T.LongType()))
    return T.StructType(fields)


_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "nullValue": "",
    "emptyValue": '""',
}


def write_training_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the table as comma-separated text with one header line per file and no index."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_training_csv(spark: SparkSession, path: str, with_shuffle_key: bool = True) -> DataFrame:
    """Read the table back under the declared schema."""
    return spark.read.schema(training_schema(with_shuffle_key)).options(**_CSV_OPTIONS).csv(path)


def write_training_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def read_training_parquet(spark: SparkSession, path: str, with_shuffle_key: bool = True) -> DataFrame:
    return spark.read.schema(training_schema(with_shuffle_key)).parquet(path)
