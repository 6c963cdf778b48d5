"""Column expressions over class-probability triples (label order fixed)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsegrid.constants import LABELS
from pulsegrid.functions.numbers import round_half_up

SERVING_EPS = 1e-9


def prob_cols(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}_{lab}") for lab in LABELS]


def argmax_label(probs: list[Column]) -> Column:
    """Label of the largest value, the earlier label winning ties; null if any is null."""
    arr = F.array(*probs)
    any_null = F.exists(arr, lambda x: x.isNull())
    idx = F.array_position(arr, F.array_max(arr))
    return F.when(~any_null, F.element_at(F.array(*[F.lit(x) for x in LABELS]), idx.cast("int")))


def max_prob(probs: list[Column]) -> Column:
    """Largest of the three; null if any is null."""
    any_null = probs[0].isNull() | probs[1].isNull() | probs[2].isNull()
    return F.when(~any_null, F.greatest(*probs))


def entropy(probs: list[Column], eps: float = SERVING_EPS) -> Column:
    """-sum p ln p with each p raised to at least ``eps``; null if any p is null."""
    terms = [F.greatest(p, F.lit(eps)) for p in probs]
    total = None
    for t in terms:
        part = t * F.log(t)
        total = part if total is None else total + part
    any_null = probs[0].isNull() | probs[1].isNull() | probs[2].isNull()
    return F.when(~any_null, -total)


def clipped_entropy(probs: list[Column], lo: float = 1e-7) -> Column:
    """Training-time entropy: each p clipped to [lo, 1] first."""
    clipped = [F.least(F.greatest(p, F.lit(lo)), F.lit(1.0)) for p in probs]
    return entropy(clipped, eps=0.0)


LN3 = math.log(3.0)


def with_sequence_fallback(df, seq_col: str = "sequence_available"):
    """Keep LSTM probabilities only where a full sequence produced all three; else copy the trees'."""
    has = F.coalesce(F.col(seq_col), F.lit(False))
    for lab in LABELS:
        has = has & F.col(f"lstm_{lab}").isNotNull()
    out = df.withColumn("_has_seq", has)
    for lab in LABELS:
        out = out.withColumn(f"lstm_{lab}", F.when(F.col("_has_seq"), F.col(f"lstm_{lab}")).otherwise(F.col(f"xgb_{lab}")))
    return out.withColumn(seq_col, F.col("_has_seq")).drop("_has_seq")


def fused_columns(alpha: Column, tree: list[Column], seq: list[Column]) -> dict[str, Column]:
    """Gate-weighted blend of the two models.

    alpha is clamped to [0, 1] (a null alpha stays null: it must be rejected,
    not clamped); the blend is divided by its sum (by 1 when that is 0); the
    label is the argmax before rounding; outputs are rounded half up to 4 places.
    """
    a = F.when(alpha.isNotNull(), F.least(F.greatest(alpha, F.lit(0.0)), F.lit(1.0)))
    raw = [a * t + (F.lit(1.0) - a) * s for t, s in zip(tree, seq)]
    total = raw[0] + raw[1] + raw[2]
    denom = F.when(total == 0, F.lit(1.0)).otherwise(total)
    p = [r / denom for r in raw]
    label = argmax_label(p)
    rounded = [round_half_up(x, 4) for x in p]
    final_prob = F.element_at(F.array(*rounded), F.array_position(F.array(*[F.lit(x) for x in LABELS]), label).cast("int"))
    out = {"alpha_used": a}
    for lab, r in zip(LABELS, rounded):
        out[f"fusion_{lab}"] = r
    out["final_label"] = label
    out["final_probability"] = final_prob
    return out


def trust_score(fusion: list[Column], given: Column | None = None) -> Column:
    """A given trust score (0 counts), else the largest non-null fused probability, else 0."""
    best = F.coalesce(F.greatest(*fusion), F.lit(0.0))
    return best if given is None else F.coalesce(given, best)


def basis_points(trust: Column) -> Column:
    """trust * 10000 rounded half to even."""
    return F.rint(trust * F.lit(10000.0)).cast("long")
