"""The scoring ensemble: trees, isolation forest, LSTM and fusion gate.

``fit_ensemble`` trains everything from a training table; ``save`` / ``load``
keep a bundle (trees, node table, weight tables and scalers as Parquet,
metadata as JSON); the ``score_*`` helpers add model outputs to a DataFrame as
lazy column expressions and Arrow-batched UDFs, so batch and streaming scoring
share them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsegrid.constants import FEATURES, LABELS, STEP_COLS, VITALS, WINDOW_ROWS
from pulsegrid.functions import probabilities as P
from pulsegrid.functions.numbers import round_half_up
from pulsegrid.models import forest as forest_mod
from pulsegrid.models import networks as N
from pulsegrid.models import trainer, trees
from pulsegrid.operators import features as feat_ops
from pulsegrid.operators import sampling
from pulsegrid.operators.windows import label_id, training_sequences
from pulsegrid.session import checkpointed

GATE_COLUMNS = VITALS + [f"xgb_{x}" for x in LABELS] + [f"lstm_{x}" for x in LABELS] + [
    "anomaly_score", "xgb_max", "lstm_max", "xgb_entropy", "lstm_entropy", "_seq_flag",
]


@dataclass
class Ensemble:
    feature_scaler: dict[str, tuple[float, float]]
    trees: trees.BoostedTrees
    forest: forest_mod.Forest
    seq_scaler: tuple[np.ndarray, np.ndarray]
    lstm: np.ndarray
    gate_scaler: tuple[np.ndarray, np.ndarray]
    gate: np.ndarray
    lstm_history: list[dict] = field(default_factory=list)
    gate_history: list[dict] = field(default_factory=list)

    def status(self) -> list[tuple[str, bool]]:
        return [
            ("boosted_trees", any(self.trees.present())),
            ("isolation_forest", len(self.forest.nodes) > 0),
            ("sequence_model", self.lstm is not None and self.lstm.size == N.lstm_layout().size),
            ("fusion_gate", self.gate is not None and self.gate.size == N.gate_layout().size),
        ]


# ---- sequences -------------------------------------------------------------------


def table_sequences(table: DataFrame) -> DataFrame:
    """12-row windows per patient over a training table, ordered by (ts, shuffle_key)."""
    seqs = training_sequences(table.withColumn("row_idx", F.col("shuffle_key")), key=("patient_id",),
                              order=("ts", "shuffle_key"))
    return seqs.select(F.col("shuffle_key").alias("row_id"), "patient_id", "steps", "label_id")


def fit_step_scaler(seqs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Mean and population deviation of each of the 8 step values over all steps of all rows."""
    def adder(j: int, square: bool):
        return lambda acc, s: acc + (s[j] * s[j] if square else s[j])

    aggs = [F.count(F.lit(1)).alias("n")]
    for j in range(len(STEP_COLS)):
        aggs.append(F.sum(F.aggregate("steps", F.lit(0.0), adder(j, False))).alias(f"s{j}"))
        aggs.append(F.sum(F.aggregate("steps", F.lit(0.0), adder(j, True))).alias(f"q{j}"))
    row = seqs.agg(*aggs).first()
    n = float(row["n"] or 0) * WINDOW_ROWS
    mean = np.array([(row[f"s{j}"] or 0.0) / n if n else 0.0 for j in range(len(STEP_COLS))])
    var = np.array([max((row[f"q{j}"] or 0.0) / n - mean[j] ** 2, 0.0) if n else 0.0 for j in range(len(STEP_COLS))])
    std = np.sqrt(var)
    std[std == 0] = 1.0
    return mean, std


def lstm_scores(df: DataFrame, theta: np.ndarray, scaler, steps_col: str, prefix: str = "lstm") -> DataFrame:
    """Add ``<prefix>_<label>`` softmax probabilities for rows whose ``steps_col`` is a full window."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((theta, scaler[0], scaler[1]))
    schema = T.ArrayType(T.DoubleType())

    @F.pandas_udf(schema)
    def probs(col: pd.Series) -> pd.Series:
        th, mean, std = bc.value
        out = [None] * len(col)
        full = [i for i, s in enumerate(col) if s is not None and len(s) == WINDOW_ROWS]
        if full:
            x = (np.stack([np.stack(col.iloc[i]) for i in full]).astype(float) - mean) / std
            p = N.lstm_probs(th, x)
            for j, i in enumerate(full):
                out[i] = p[j].tolist()
        return pd.Series(out, dtype="object")

    out = df.withColumn("_lstm", probs(F.col(steps_col)))
    for k, lab in enumerate(LABELS):
        out = out.withColumn(f"{prefix}_{lab}", F.col("_lstm")[k])
    return out.drop("_lstm")


def gate_scores(df: DataFrame, theta: np.ndarray, scaler, out: str = "alpha") -> DataFrame:
    """Add the gate weight for rows carrying the 16 gate inputs in ``gate_input``."""
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast((theta, scaler[0], scaler[1]))

    @F.pandas_udf(T.DoubleType())
    def alpha(col: pd.Series) -> pd.Series:
        th, mean, std = bc.value
        if len(col) == 0:
            return pd.Series([], dtype=float)
        x = (np.stack(col.to_numpy()).astype(float) - mean) / std
        return pd.Series(N.gate_alpha(th, x))

    return df.withColumn(out, alpha(F.col("gate_input")))


def with_gate_input(df: DataFrame, eps: float = P.SERVING_EPS, clip: bool = False) -> DataFrame:
    """Add max probabilities, entropies and the 16-value ``gate_input`` array."""
    xgb, lstm = P.prob_cols("xgb"), P.prob_cols("lstm")
    ent = P.clipped_entropy if clip else (lambda p: P.entropy(p, eps))
    out = df.select(
        "*", P.max_prob(xgb).alias("xgb_max"), P.max_prob(lstm).alias("lstm_max"),
        ent(xgb).alias("xgb_entropy"), ent(lstm).alias("lstm_entropy"),
        F.when(F.col("sequence_available"), 1.0).otherwise(0.0).alias("_seq_flag"),
    )
    return out.withColumn("gate_input", F.array(*[F.col(c).cast("double") for c in GATE_COLUMNS])).drop("_seq_flag")


def fit_gate_scaler(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    aggs = []
    for j in range(len(GATE_COLUMNS)):
        aggs += [F.avg(F.col("gate_input")[j]).alias(f"m{j}"), F.stddev_pop(F.col("gate_input")[j]).alias(f"s{j}")]
    row = rows.agg(*aggs).first()
    mean = np.array([row[f"m{j}"] or 0.0 for j in range(len(GATE_COLUMNS))])
    std = np.array([row[f"s{j}"] or 1.0 for j in range(len(GATE_COLUMNS))])
    std[std == 0] = 1.0
    return mean, std


# ---- fitting -------------------------------------------------------------------------


def fit_ensemble(table: DataFrame, seed: int = 42, tree_rounds: int = trees.ROUNDS, lstm_steps: int = 25,
                 gate_steps: int = 60) -> tuple[Ensemble, DataFrame]:
    """Fit all four models on a training table (with shuffle_key); returns the ensemble and the split table."""
    split = checkpointed(sampling.stratified_split(table, seed=seed)).withColumn("label_id", label_id(F.col("label")))
    scaler = feat_ops.fit_scaler(split.where(F.col("split") == "train"))
    scaled = checkpointed(feat_ops.apply_scaler(split, scaler)).persist()
    model = trees.fit(scaled.where(F.col("split") == "train"), rounds=tree_rounds)
    fit_rows = scaled.where((F.col("split") == "train") & F.col("label").isin(LABELS[0], LABELS[1]))
    forest = forest_mod.fit(fit_rows, "shuffle_key", seed=seed)

    seqs = table_sequences(table)
    seqs = sampling.stratified_split(seqs.withColumnRenamed("row_id", "shuffle_key").withColumn(
        "label", F.element_at(F.array(*[F.lit(x) for x in LABELS]), F.col("label_id") + 1)), seed=seed)
    seqs = checkpointed(seqs.withColumnRenamed("shuffle_key", "row_id").withColumn(
        "split", F.when(F.col("split") == "test", "val").otherwise("train"))).persist()
    seq_scaler = fit_step_scaler(seqs.where(F.col("split") == "train"))
    lstm, lstm_hist = trainer.train_lstm(seqs, seq_scaler, steps=lstm_steps, seed=seed)

    # Gate inputs from unrounded base-model outputs on every training row.
    scored = trees.predict(model, scaled)
    scored = forest_mod.anomaly_scores(forest, scored)
    seq_probs = lstm_scores(seqs.select("row_id", "steps"), lstm, seq_scaler, "steps").drop("steps")
    scored = scored.join(seq_probs.withColumnRenamed("row_id", "shuffle_key"), "shuffle_key", "left")
    scored = scored.withColumn("sequence_available", F.col("lstm_normal_vitals").isNotNull())
    scored = P.with_sequence_fallback(scored)
    gate_rows = with_gate_input(scored, clip=True).select(
        F.col("shuffle_key").alias("row_id"), "gate_input",
        F.array(*P.prob_cols("xgb")).alias("tree"), F.array(*P.prob_cols("lstm")).alias("seq"),
        "label_id", F.when(F.col("split") == "test", "val").otherwise("train").alias("split"),
    )
    gate_rows = checkpointed(gate_rows).persist()
    gate_scaler = fit_gate_scaler(gate_rows.where(F.col("split") == "train"))
    gate, gate_hist = trainer.train_gate(gate_rows, gate_scaler, steps=gate_steps, seed=seed)
    ens = Ensemble(scaler, model, forest, seq_scaler, lstm, gate_scaler, gate, lstm_hist, gate_hist)
    return ens, scaled


# ---- bundle storage ------------------------------------------------------------------


def save(ens: Ensemble, spark: SparkSession, path: str) -> None:
    ens.trees.save(spark, f"{path}/trees")
    spark.createDataFrame(ens.forest.nodes).write.mode("overwrite").parquet(f"{path}/forest_nodes")
    weights = [
        ("lstm", ens.lstm.tolist()), ("gate", ens.gate.tolist()),
        ("seq_mean", ens.seq_scaler[0].tolist()), ("seq_std", ens.seq_scaler[1].tolist()),
        ("gate_mean", ens.gate_scaler[0].tolist()), ("gate_std", ens.gate_scaler[1].tolist()),
    ]
    spark.createDataFrame(weights, "name string, values array<double>").write.mode("overwrite").parquet(f"{path}/weights")
    spark.createDataFrame([(c, m, s) for c, (m, s) in ens.feature_scaler.items()],
                          "feature string, mean double, std double").write.mode("overwrite").parquet(f"{path}/feature_scaler")
    meta = {
        "features": FEATURES, "labels": LABELS, "sequence_steps": WINDOW_ROWS, "gate_inputs": GATE_COLUMNS,
        "forest_psi": ens.forest.psi, "forest_offset": ens.forest.offset,
        "lstm_history": ens.lstm_history, "gate_history": ens.gate_history,
    }
    spark.createDataFrame([(json.dumps(meta),)], "metadata string").write.mode("overwrite").text(f"{path}/metadata")


def load(spark: SparkSession, path: str) -> Ensemble:
    """Load a saved bundle; raises when a part is missing."""
    meta = json.loads(spark.read.text(f"{path}/metadata").first()[0])
    if meta["features"] != FEATURES or meta["labels"] != LABELS:
        raise ValueError("bundle feature or label order differs from this library's")
    w = {r["name"]: np.array(r["values"]) for r in spark.read.parquet(f"{path}/weights").collect()}
    fs = {r["feature"]: (r["mean"], r["std"]) for r in spark.read.parquet(f"{path}/feature_scaler").collect()}
    nodes = spark.read.parquet(f"{path}/forest_nodes").toPandas()
    return Ensemble(
        feature_scaler={c: fs[c] for c in FEATURES},
        trees=trees.BoostedTrees.load(spark, f"{path}/trees"),
        forest=forest_mod.Forest(nodes=nodes, psi=int(meta["forest_psi"]), offset=float(meta["forest_offset"])),
        seq_scaler=(w["seq_mean"], w["seq_std"]), lstm=w["lstm"],
        gate_scaler=(w["gate_mean"], w["gate_std"]), gate=w["gate"],
        lstm_history=meta["lstm_history"], gate_history=meta["gate_history"],
    )


# ---- serving -------------------------------------------------------------------------


def score_features(ens: Ensemble, rows: DataFrame) -> DataFrame:
    """Per-model outputs, gate weight, fusion and trust for rows of raw features plus ``sequence``.

    ``rows`` carry the 20 unscaled features, ``sequence`` (12 x 8 or empty) and
    ``sequence_available``. Probabilities are rounded to 4 places as served.
    """
    raw = rows.select(*[F.col(c).alias(f"_raw_{c}") if c in FEATURES else F.col(c) for c in rows.columns])
    z = [((F.col(f"_raw_{c}") - F.lit(m)) / F.lit(s)).alias(c) for c, (m, s) in ens.feature_scaler.items()]
    scored = trees.predict(ens.trees, raw.select("*", *z))
    scored = forest_mod.anomaly_scores(ens.forest, scored, places=4).drop(*FEATURES)
    scored = scored.select(*[F.col(c).alias(c[5:]) if c.startswith("_raw_") else F.col(c) for c in scored.columns])
    scored = lstm_scores(scored, ens.lstm, ens.seq_scaler, "sequence")
    scored = P.with_sequence_fallback(scored)
    scored = gate_scores(with_gate_input(scored), ens.gate, ens.gate_scaler)
    for m in ("xgb", "lstm"):
        for lab in LABELS:
            scored = scored.withColumn(f"{m}_{lab}", round_half_up(F.col(f"{m}_{lab}"), 4))
    fused = P.fused_columns(F.col("alpha"), P.prob_cols("xgb"), P.prob_cols("lstm"))
    for k, c in fused.items():
        if k != "alpha_used":
            scored = scored.withColumn(k, c)
    return scored.withColumn("trust_score", P.trust_score([F.col(f"fusion_{lab}") for lab in LABELS]))
