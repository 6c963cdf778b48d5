"""Seeded, exact sampling: fault injection, class balancing, shuffling, splits.

Every draw is a hash of (seed, purpose, row key), never ``rand()``, so results
do not depend on partitioning and re-running a stage after a lost executor
gives the same rows. Exact numbers of rows are picked by a cut-off hash, found
from counts, so full rows are neither sorted nor moved.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.constants import DEFAULT_SEED, DEVICE_ERROR, LABELS, VITALS
from pulsegrid.operators.cleaning import fill_with_medians, interpolate_gaps
from pulsegrid.operators.medians import exact_medians
from pulsegrid.operators.ranking import assign_positions, seeded_hash, uniform01
from pulsegrid.operators.windows import window_features
from pulsegrid.session import checkpointed

FAULT_TYPES = ["stuck", "impossible", "jump", "flat_missing"]
# Fixed vitals (temperature, heart rate, SpO2, respiration) of two fault types.
IMPOSSIBLE_VITALS = (0.0, 0.0, 130.0, 0.0)
JUMP_VITALS = (44.5, 230.0, 55.0, 58.0)

ROW_KEY = "_row_key"


def fault_count(n: int, fraction: float) -> int:
    return max(1, math.floor(Fraction(str(fraction)) * n))


def inject_faults(
    positioned: DataFrame, n_rows: int, fraction: float = 0.2, seed: int = DEFAULT_SEED, position: str = "_src"
) -> DataFrame:
    """Draw rows with replacement and turn each into a device-fault example.

    ``positioned`` holds the labelled rows with a dense 0-based ``position``
    column and ``n_rows`` rows. Draw i takes source row floor(u_i * n_rows) and
    one of four fault types. Fault rows are then cleaned and windowed among
    themselves only, per patient in draw order.
    """
    k = fault_count(n_rows, fraction)
    spark = positioned.sparkSession
    draws = spark.range(k).select(
        F.col("id").alias("draw_idx"),
        F.floor(uniform01(seed, "fault-source", "id") * F.lit(n_rows)).cast("long").alias(position),
        F.element_at(
            F.array(*[F.lit(t) for t in FAULT_TYPES]),
            (F.floor(uniform01(seed, "fault-type", "id") * F.lit(len(FAULT_TYPES))) + 1).cast("int"),
        ).alias("fault_type"),
    )
    src = positioned.select(position, "patient_id", "ts", F.col("temperature").alias("_src_temp"))
    joined = draws.join(src, position)
    stuck = F.bround(F.col("_src_temp"), 2)
    vit = {}
    for i, v in enumerate(VITALS):
        vit[v] = (
            F.when(F.col("fault_type") == "stuck", stuck)
            .when(F.col("fault_type") == "impossible", F.lit(IMPOSSIBLE_VITALS[i]))
            .when(F.col("fault_type") == "jump", F.lit(JUMP_VITALS[i]))
            .otherwise(F.lit(None).cast("double"))
            .cast("double")
            .alias(v)
        )
    faults = joined.select("draw_idx", "patient_id", "ts", "fault_type", *vit.values())
    # Row position within the patient in draw order drives interpolation.
    faults = assign_positions(faults, ["draw_idx"], name="_draw_pos", within=["patient_id"])
    faults = interpolate_gaps(faults, key=["patient_id"], position="_draw_pos")
    faults = checkpointed(faults)
    faults = fill_with_medians(faults, exact_medians(faults, VITALS))
    faults = window_features(faults, key=["patient_id"], order=["ts", "draw_idx"])
    return faults.drop("_draw_pos").withColumn("label", F.lit(DEVICE_ERROR))


def label_counts(df: DataFrame, label_col: str = "label") -> dict[str, int]:
    rows = df.groupBy(label_col).count().collect()
    return {r[label_col]: int(r["count"]) for r in rows}


def class_distribution(df: DataFrame) -> DataFrame:
    """Rows per label in the fixed label order, 0 for an absent label."""
    spark = df.sparkSession
    labels = spark.createDataFrame([(lab, i) for i, lab in enumerate(LABELS)], "label string, label_id int")
    counts = df.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return (
        labels.join(counts, "label", "left")
        .select("label", "label_id", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    )


#: A label's hashes are counted in so many ranges at a time, and looked at one by one once a range holds no more rows.
HASH_RANGE_BITS = 12


def lowest_by_hash(df: DataFrame, quotas: dict[str, int], rank: Column, key: str) -> Column:
    """A condition that holds for the ``quotas[label]`` rows of each label with the lowest hash (ties: lowest key).

    Finds each label's last such row from counts per range of hashes, narrowed until few rows are left, so no row
    is moved or sorted. ``rank`` is a hash of 63 bits; ``key`` tells rows apart. Labels without a quota keep none.
    """
    rows = df.select("label", rank.alias("rank"), F.col(key).alias("key"))
    open_ = {lab: (0, quota) for lab, quota in quotas.items() if lab is not None and quota > 0}  # start of the range, rows wanted from it
    keep, bits = F.lit(False), 63
    while open_:
        width, bits = bits, max(bits - HASH_RANGE_BITS, 0)
        within = {lab: (F.col("label") == lab) & (F.shiftright("rank", width) == start >> width) for lab, (start, _) in open_.items()}
        counts: dict[str, dict[int, int]] = {lab: {} for lab in open_}
        ranges = rows.where(reduce(or_, within.values())).groupBy("label", F.shiftright("rank", bits).alias("range")).count()
        for r in ranges.collect():  # at most 2 ** HASH_RANGE_BITS rows a label
            counts[r["label"]][r["range"]] = r["count"]
        for lab, (_, wanted) in list(open_.items()):
            for place, count in sorted(counts[lab].items()):
                if count >= wanted:
                    break
                wanted -= count
            else:  # no more rows than wanted
                keep |= F.col("label") == lab
                del open_[lab]
                continue
            open_[lab] = (place << bits, wanted)
            if count <= 1 << HASH_RANGE_BITS or bits == 0:
                few = rows.where((F.col("label") == lab) & (F.shiftright("rank", bits) == place))
                last = few.orderBy("rank", "key").limit(wanted).agg(F.max(F.struct("rank", "key")).alias("last")).first()["last"]
                keep |= (F.col("label") == lab) & ((rank < last["rank"]) | ((rank == last["rank"]) & (F.col(key) <= last["key"])))
                del open_[lab]
    return F.coalesce(keep, F.lit(False))


def balance_classes(df: DataFrame, seed: int = DEFAULT_SEED, key: str = ROW_KEY) -> DataFrame:
    """Keep exactly m rows of each label, m the smallest label count, chosen by seeded hash.

    Fails with a message naming any label that has no row.
    """
    counts = label_counts(df)
    missing = [lab for lab in LABELS if counts.get(lab, 0) == 0]
    if missing:
        raise ValueError(f"cannot balance classes: no rows labelled {', '.join(missing)}")
    m = min(counts[lab] for lab in LABELS)
    return df.where(lowest_by_hash(df, dict.fromkeys(LABELS, m), seeded_hash(seed, "balance", key), key))


def seeded_shuffle(df: DataFrame, seed: int = DEFAULT_SEED, key: str = ROW_KEY, name: str = "shuffle_key") -> DataFrame:
    """Add ``shuffle_key``, a repeatable permutation of 0..n-1 for the seed."""
    return assign_positions(df, [seeded_hash(seed, "shuffle", key), F.col(key)], name=name)


def split_quotas(counts: dict[str, int], test_share: float) -> dict[str, int]:
    """Per-label test counts summing to ceil(share * n), each the floor or ceiling of its share."""
    n = sum(counts.values())
    share = Fraction(str(test_share))
    total = math.ceil(share * n)
    exact = {lab: Fraction(c, n) * total if n else Fraction(0) for lab, c in counts.items()}
    quotas = {lab: math.floor(x) for lab, x in exact.items()}
    order = [lab for lab in LABELS if lab in counts] + sorted(lab for lab in counts if lab not in LABELS)
    left = total - sum(quotas.values())
    for lab in sorted(order, key=lambda lab: (-(exact[lab] - quotas[lab]), order.index(lab)))[:left]:
        quotas[lab] += 1
    return quotas


def stratified_split(
    df: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED, key: str = "shuffle_key"
) -> DataFrame:
    """Add ``split`` ('train' or 'test') keeping each label's share, by seeded hash rank."""
    quotas = split_quotas(label_counts(df), test_share)
    is_test = lowest_by_hash(df, quotas, seeded_hash(seed, "split", key), key)
    return df.withColumn("split", F.when(is_test, "test").otherwise("train"))


def patient_grouped_split(
    df: DataFrame, test_share: float = 0.2, seed: int = DEFAULT_SEED, group: str = "patient_id"
) -> DataFrame:
    """Add ``split`` so that all rows of one patient share a part.

    The test part takes round(share * P) of the P distinct patients (at least
    one, and never all when there are two or more), chosen by seeded hash.
    """
    patients = df.select(group).distinct()
    n = patients.count()
    k = max(1, round(Fraction(str(test_share)) * n)) if n else 0
    if n >= 2:
        k = min(k, n - 1)
    ranked = assign_positions(patients, [seeded_hash(seed, "patient-split", group), F.col(group)], name="_p_pos")
    parts = ranked.select(group, F.when(F.col("_p_pos") < k, "test").otherwise("train").alias("split"))
    return df.join(parts, group, "left")
