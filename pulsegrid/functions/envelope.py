"""Vitals envelopes: canonical JSON, fingerprints, content addresses, encryption.

An envelope is base64 (no line breaks) of compact JSON with keys ``alg``,
``encrypted_key``, ``nonce`` and ``ciphertext``: AES-256-GCM of the canonical
vitals JSON under a data key, with the data key wrapped by RSA-OAEP-256.
Encryption and decryption of records run in Spark's own ``aes_encrypt`` /
``try_aes_decrypt``; one data key serves a write batch and reaches executors as
a one-row broadcast table, never as a literal in the plan. Nonces are drawn
per row by ``aes_encrypt``.
"""

from __future__ import annotations

import base64
import os

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.constants import DEFAULT_BUCKET, ENCRYPTION_ALGORITHM, MEASUREMENT, VITALS
from pulsegrid.functions.rsa import PrivateKey, PublicKey, oaep_decrypt, oaep_encrypt

CANONICAL_SCHEMA = "struct<heart_rate:double,respiratory_rate:double,spo2:double,temperature:double>"
PARTS_SCHEMA = "struct<alg:string,encrypted_key:string,nonce:string,ciphertext:string>"


def canonical_vitals(cols: dict[str, Column] | None = None) -> Column:
    """Compact JSON of the four vitals, keys sorted, nulls written as null."""
    cols = cols or {v: F.col(v) for v in VITALS}
    return F.to_json(
        F.struct(*[cols[k].cast("double").alias(k) for k in sorted(VITALS)]), {"ignoreNullFields": "false"}
    )


def sha256_hex(text: Column) -> Column:
    """'0x' + lower-case hex SHA-256 of the text's UTF-8 bytes."""
    return F.concat(F.lit("0x"), F.sha2(text, 256))


def storage_address(data_hash: Column, bucket: str = DEFAULT_BUCKET) -> Column:
    return F.concat(F.lit(f"influxdb://{bucket}/{MEASUREMENT}/"), data_hash)


def _b64(binary: Column) -> Column:
    return F.regexp_replace(F.base64(binary), r"[\r\n]", "")


def encrypt_column(df: DataFrame, plaintext: Column, public_key: PublicKey, out: str = "envelope") -> DataFrame:
    """Add ``out``: the envelope of ``plaintext`` under a fresh batch data key."""
    spark = df.sparkSession
    data_key = os.urandom(32)
    wrapped = base64.b64encode(oaep_encrypt(public_key, data_key)).decode("ascii")
    keys = spark.createDataFrame([(0, bytearray(data_key), wrapped)], "_key_id int, _dk binary, _wk string")
    # One row: a bounded broadcast that keeps the key out of the plan text.
    joined = df.withColumn("_key_id", F.lit(0)).join(F.broadcast(keys), "_key_id")
    sealed = F.aes_encrypt(plaintext.cast("binary"), F.col("_dk"), F.lit("GCM"))

    # The lambda binds one encryption result, so nonce and ciphertext come from the same call.
    def envelope_of(ct: Column) -> Column:
        parts = F.struct(
            F.lit(ENCRYPTION_ALGORITHM).alias("alg"),
            F.col("_wk").alias("encrypted_key"),
            _b64(F.substring(ct, 1, 12)).alias("nonce"),
            _b64(F.substring(ct, 13, 1 << 30)).alias("ciphertext"),
        )
        return _b64(F.to_json(parts).cast("binary"))

    env = F.transform(F.array(sealed), envelope_of)[0]
    return joined.withColumn(out, env).drop("_key_id", "_dk", "_wk")


def unwrap_keys(wrapped: DataFrame, private_key: PrivateKey, col: str = "encrypted_key") -> DataFrame:
    """Distinct wrapped keys to (wrapped key, data key or null), in Arrow batches on executors."""
    schema = T.StructType([T.StructField(col, T.StringType()), T.StructField("_dk", T.BinaryType())])

    def unwrap(batches):
        for pdf in batches:
            keys = []
            for text in pdf[col]:
                try:
                    raw = base64.b64decode(text, validate=True)
                    keys.append(oaep_decrypt(private_key, raw))
                except Exception:
                    keys.append(None)
            yield pd.DataFrame({col: pdf[col], "_dk": keys})

    return wrapped.select(col).where(F.col(col).isNotNull()).distinct().mapInPandas(unwrap, schema)


def decrypt_column(df: DataFrame, envelope: str, private_key: PrivateKey) -> DataFrame:
    """Add the four decrypted vitals and ``decryption_error`` (null when there is no envelope)."""
    parts = F.from_json(F.try_to_binary(F.col(envelope), F.lit("base64")).cast("string"), PARTS_SCHEMA)
    staged = df.withColumn("_parts", parts)
    keys = unwrap_keys(staged.select(F.col("_parts.encrypted_key").alias("encrypted_key")), private_key)
    joined = staged.join(keys, F.col("_parts.encrypted_key") == keys["encrypted_key"], "left").drop(keys["encrypted_key"])
    sealed = F.concat(
        F.try_to_binary(F.col("_parts.nonce"), F.lit("base64")),
        F.try_to_binary(F.col("_parts.ciphertext"), F.lit("base64")),
    )
    opened = F.try_aes_decrypt(sealed, F.col("_dk"), F.lit("GCM"))
    values = F.from_json(opened.cast("string"), CANONICAL_SCHEMA)
    out = joined.withColumn("_plain", values)
    ok = F.col("_plain").isNotNull()
    cols = [F.when(ok, F.col(f"_plain.{v}")).alias(v) for v in VITALS]
    err = F.when(F.col(envelope).isNotNull(), ~ok)
    return out.select(*[c for c in df.columns if c not in VITALS], *cols, err.alias("decryption_error"))
