"""Hold-out evaluation: reports, confusion counts, ROC AUC and score summaries.

Heavy work is one grouped aggregation (map-side combined) per metric; what
follows runs over at most 27 confusion cells or one row per distinct score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.constants import LABELS
from pulsegrid.functions.probabilities import argmax_label, prob_cols

MODELS = ["xgb", "lstm", "fusion"]


def predictions_long(scored: DataFrame) -> DataFrame:
    """(model, actual, predicted) per row, for rows with a true label.

    ``scored`` carries true_label, xgb_*, lstm_* (after fallback) and final_label.
    """
    preds = F.array(
        F.struct(F.lit("xgb").alias("model"), argmax_label(prob_cols("xgb")).alias("predicted")),
        F.struct(F.lit("lstm").alias("model"), argmax_label(prob_cols("lstm")).alias("predicted")),
        F.struct(F.lit("fusion").alias("model"), F.col("final_label").alias("predicted")),
    )
    return scored.where(F.col("true_label").isNotNull()).select(
        F.col("true_label").alias("actual"), F.explode(preds).alias("p")
    ).select("p.model", "actual", "p.predicted")


def _grid(spark) -> DataFrame:
    cells = [(m, a, p) for m in MODELS for a in LABELS for p in LABELS]
    return spark.createDataFrame(cells, "model string, actual string, predicted string")


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """All 27 (model, actual, predicted) cells with their row counts (0 when none)."""
    counts = predictions_long(scored).groupBy("model", "actual", "predicted").agg(F.count(F.lit(1)).alias("count"))
    return _grid(scored.sparkSession).join(counts, ["model", "actual", "predicted"], "left").select(
        "model", "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def classification_report(scored: DataFrame) -> DataFrame:
    """Per model: precision, recall, F1 and support per class; macro and weighted means; accuracy."""
    cells = confusion_matrix(scored).collect()  # at most 27 aggregated cells
    n = {(r["model"], r["actual"], r["predicted"]): r["count"] for r in cells}
    rows = []
    for m in MODELS:
        total = sum(n[(m, a, p)] for a in LABELS for p in LABELS)
        per = []
        for c in LABELS:
            tp = n[(m, c, c)]
            predicted = sum(n[(m, a, c)] for a in LABELS)
            support = sum(n[(m, c, p)] for p in LABELS)
            prec = tp / predicted if predicted else 0.0
            rec = tp / support if support else 0.0
            f1 = 2 * prec * rec / (prec + rec) if (prec + rec) else 0.0
            per.append((c, prec, rec, f1, support))
            rows.append((m, c, prec, rec, f1, support))
        macro = [sum(x[i] for x in per) / len(per) for i in (1, 2, 3)]
        rows.append((m, "macro avg", *macro, total))
        weighted = [sum(x[i] * x[4] for x in per) / total if total else 0.0 for i in (1, 2, 3)]
        rows.append((m, "weighted avg", *weighted, total))
        acc = sum(n[(m, c, c)] for c in LABELS) / total if total else 0.0
        rows.append((m, "accuracy", acc, acc, acc, total))
    schema = "model string, class string, precision double, recall double, f1 double, support bigint"
    return scored.sparkSession.createDataFrame(rows, schema)


def roc_auc(scored: DataFrame) -> DataFrame:
    """One-vs-rest AUC per model and class (ties count half) plus the macro mean.

    Rows are reduced to (model, class, score) -> positive and negative counts,
    then a running sum of negatives per (model, class) gives each score's rank
    credit; the window holds one row per distinct score, not per reading.
    """
    entries = []
    for m in MODELS:
        for c in LABELS:
            entries.append(F.struct(F.lit(m).alias("model"), F.lit(c).alias("class"),
                                    F.col(f"{m}_{c}").alias("score")))
    base = scored.where(F.col("true_label").isNotNull()).select("true_label", F.explode(F.array(*entries)).alias("e"))
    base = base.select("e.model", "e.class", "e.score", (F.col("true_label") == F.col("e.class")).alias("pos"))
    per_score = base.where(F.col("score").isNotNull()).groupBy("model", "class", "score").agg(
        F.count_if("pos").alias("p"), F.count_if(~F.col("pos")).alias("n")
    )
    w = Window.partitionBy("model", "class").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    credit = per_score.withColumn("neg_below", F.coalesce(F.sum("n").over(w), F.lit(0)))
    sums = credit.groupBy("model", "class").agg(
        F.sum(F.col("p") * (F.col("neg_below") + F.col("n") * 0.5)).alias("credit"),
        F.sum("p").alias("P"), F.sum("n").alias("N"),
    )
    auc = sums.select("model", "class",
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("credit") / (F.col("P") * F.col("N"))).alias("auc"))
    spark = scored.sparkSession
    grid = spark.createDataFrame([(m, c) for m in MODELS for c in LABELS], "model string, class string")
    per_class = grid.join(auc, ["model", "class"], "left")
    macro = per_class.groupBy("model").agg(F.avg("auc").alias("auc")).select("model", F.lit("macro").alias("class"), "auc")
    return per_class.select("model", "class", "auc").unionByName(macro)


def anomaly_by_class(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per true label in fixed order: rows, mean/min/max anomaly score, flagged count and rate."""
    spark = scored.sparkSession
    labels = spark.createDataFrame([(lab, i) for i, lab in enumerate(LABELS)], "label string, _ord int")
    stats = scored.groupBy(F.col("true_label").alias("label")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("anomaly_score").alias("mean_score"),
        F.min("anomaly_score").alias("min_score"),
        F.max("anomaly_score").alias("max_score"),
        F.count_if(F.col("anomaly_score") > F.lit(threshold)).alias("flagged"),
    )
    out = labels.join(stats, "label", "left").select(
        "label", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "mean_score", "min_score", "max_score",
        F.coalesce("flagged", F.lit(0)).cast("long").alias("flagged"),
    )
    return out.withColumn("flag_rate", F.when(F.col("rows") > 0, F.col("flagged") / F.col("rows")))


def sequence_coverage(scored: DataFrame) -> DataFrame:
    """Total rows, rows with a real sequence output, rows on tree fallback, and the share."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("sequence_available")).alias("with_sequence"),
    ).select(
        "total_rows", "with_sequence", (F.col("total_rows") - F.col("with_sequence")).alias("on_fallback"),
        F.when(F.col("total_rows") > 0, F.col("with_sequence") / F.col("total_rows")).alias("sequence_share"),
    )
