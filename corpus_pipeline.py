"""A training corpus from raw documents: one stage after the other, each written and read again.

Documents in no recognised language go, one of each group of near-duplicates stays,
secrets are replaced, sources are mixed to their target weights, and what is left is
packed into token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.language_id import keep_identified
from pulsegrid.llm.near_duplicates import link_near_duplicates
from pulsegrid.llm.packing import pack_documents
from pulsegrid.llm.secret_scan import redact_secrets
from pulsegrid.llm.source_mix import take_mix
from pulsegrid.session import scratch_path, ship_package, table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents without text in one of the labelled languages."""
    ship_package(spark)
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    A doc_id may be null or stand for several texts, so rows are told apart by a stored key of their own.
    """
    ship_package(spark)
    path = scratch_path(spark, "keyed")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    keyed = spark.read.parquet(path)
    groups = link_near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    first = groups.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first"))
    return keyed.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def replace_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts, encoded ones included."""
    ship_package(spark)
    return redact_secrets(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, keep, cut or leave out documents as the target weights of their sources ask."""
    ship_package(spark)
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences."""
    ship_package(spark)
    return pack_documents(docs)


STAGES = [
    ("languages", identify_languages),
    ("near duplicates", drop_near_duplicates),
    ("secrets", replace_secrets),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is a Parquet table in the checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = scratch_path(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
