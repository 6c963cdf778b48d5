"""Document quality by hierarchical empirical Bayes.

A document's words give classifier evidence: log-odds, learned from labelled documents. Sites give the prior: the share of good documents of a source is
drawn towards the share of all, and that of a language within the source towards the source's,
the more so the fewer documents they have. Both join in one posterior per document.
Evidence and site counts cover all documents; everything beyond the word counts of a
text is grouped aggregation.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.text_hashes import word_hashes
from pulsegrid.session import checkpointed, table

BUCKET_BITS = 18
LABELS = ("quality", "toxic")
LEVELS = ("source", "lang")
#: Sites count as this many documents of the level above them.
PRIOR_DOCUMENTS = 20.0
#: Least log-likelihood ratio of a word that counts; one in a million words without bearing reaches it.
LEAST_RATIO = 25.0
#: Traits of a text are counted like words: tenths of its words that are distinct, and of its bytes that are marks.
TRAITS = 22
#: The most labelled documents that telling words are looked for in, and that their weights are fitted on.
LABELLED_DOCUMENTS = 50_000
SAMPLE_DOCUMENTS = 8000
_TEXTS = 256
_MARKS = string.punctuation.encode()
_SIZE = (1 << BUCKET_BITS) + TRAITS


def _buckets(texts: Sequence[bytes | None]) -> list[np.ndarray]:
    """The distinct hashed words of each text, and its traits; nothing for a text without words."""
    texts = [t or b"" for t in texts]
    hashes, bounds = word_hashes(texts)
    words = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    found = []
    for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
        own = np.unique(words[a:b])
        if len(own):
            marks = len(text) - len(text.translate(None, _MARKS))
            own = np.append(own, (1 << BUCKET_BITS) + np.array([10 * len(own) // (b - a), 11 + 10 * marks // len(text)]))
        found.append(own)
    return found


def _word_counts(labels: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(labels), 2, _SIZE), np.int64)
        for batch in batches:
            marks = [batch.column(name).to_pylist() for name in labels]
            for start in range(0, batch.num_rows, _TEXTS):
                for i, words in enumerate(_buckets(batch.column("text").slice(start, _TEXTS).to_pylist()), start):
                    for k, mark in enumerate(marks):
                        if mark[i] is not None:
                            counts[k, int(mark[i] > 0), words] += 1
        label, mark, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (label, mark, bucket, counts[label, mark, bucket])], ["label", "mark", "bucket", "documents"])
    return run


def telling_words(labelled: DataFrame, labels: Sequence[str] = LABELS) -> np.ndarray:
    """For each label, which hashed words tell it, by counts over labelled documents.

    The driver gets at most 2**BUCKET_BITS counts for each label and mark.
    """
    rows = labelled.mapInArrow(_word_counts(labels), "label long, mark long, bucket long, documents long").groupBy(
        "label", "mark", "bucket").agg(F.sum("documents").alias("documents")).toArrow()
    counts = np.zeros((len(labels), 2, _SIZE))
    counts[tuple(rows[c].to_numpy() for c in ("label", "mark", "bucket"))] = rows["documents"].to_numpy()
    totals = labelled.agg(*(F.count(F.when(F.col(c).cast("boolean") == bool(m), 1)) for c in labels for m in (0, 1))).first()
    documents = np.array(totals, float).reshape(len(labels), 2, 1)
    share = documents / np.maximum(documents.sum(1, keepdims=True), 1)

    def surprise(seen: np.ndarray) -> np.ndarray:
        expected = seen.sum(1, keepdims=True) * share
        return 2 * (seen * np.log(np.where(seen > 0, seen / np.maximum(expected, 1e-9), 1))).sum(1)

    return surprise(counts) + surprise(documents - counts) > LEAST_RATIO


def _telling(telling: np.ndarray, labels: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used = telling.any(0)
        for batch in batches:
            words = [w[used[w]] for w in _buckets(batch.column("text").to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(words, pa.list_(pa.int64())), *(batch.column(c) for c in labels)], ["words", *labels])
    return run


def _lowest_ids(rows: DataFrame, most: int) -> DataFrame:
    """A repeatable sample of at most so many ids, small enough to broadcast."""
    return F.broadcast(rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(most))


def learn_evidence(labelled: DataFrame, labels: Sequence[str] = LABELS) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each label beyond its share: of any text, and what each hashed word adds.

    The telling words come from all given documents; their weights are fitted by
    logistic regression on a seeded sample of at most SAMPLE_DOCUMENTS of them.
    """
    labelled = labelled.select("doc_id", F.col("text").cast("binary").alias("text"), *(F.col(c).cast("long") for c in labels))
    telling = telling_words(labelled, labels)
    rows = labelled.join(_lowest_ids(labelled, SAMPLE_DOCUMENTS), "doc_id", "left_semi").mapInArrow(
        _telling(telling, labels), ", ".join(["words array<long>", *(f"{c} long" for c in labels)])).toArrow()
    lists = [np.array(w, int) for w in rows["words"].to_pylist()]
    base, weights = np.zeros(len(labels)), np.zeros((len(labels), _SIZE))
    for k, label in enumerate(labels):
        marks = rows[label].to_pylist()
        known = [i for i, m in enumerate(marks) if m is not None and len(lists[i])]
        goal = np.array([marks[i] > 0 for i in known], float)
        if 0 < goal.sum() < len(goal):
            own = [lists[i][telling[k, lists[i]]] for i in known]
            base[k], weights[k] = _logistic(own, goal)
            base[k] -= np.log(goal.mean() / (1 - goal.mean()))
    return base, weights


def _logistic(words: list[np.ndarray], goal: np.ndarray, steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> tuple[float, np.ndarray]:
    """Intercept and word weights by Adam; the weights are held down by their squares."""
    documents, flat = np.repeat(np.arange(len(words)), [len(w) for w in words]), np.concatenate(words)
    used, places = np.unique(flat, return_inverse=True)
    params, mean, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        scores = params[-1] + np.bincount(documents, params[places], len(words))
        error = 1 / (1 + np.exp(-np.clip(scores, -500, 500))) - goal
        slope = np.append(np.bincount(places, error[documents], len(used)), error.sum()) / len(words)
        slope[:-1] += decay * params[:-1]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope ** 2 - square)
        params -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(_SIZE)
    weights[used] = params[:-1]
    return float(params[-1]), weights


def _evidence(base: np.ndarray, weights: np.ndarray, labels: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _TEXTS):
                part = batch.slice(start, _TEXTS)
                found = np.array([base + weights[:, w].sum(1) if len(w) else 0 * base for w in _buckets(part.column("text").to_pylist())])
                names = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in names), *(pa.array(c) for c in found.T)], [*names, *(f"{c}_evidence" for c in labels)])
    return run


def _posterior(evidence: Column, prior: Column) -> Column:
    return 1 / (1 + F.exp(-evidence) * (1 - prior) / prior)


def score_quality(docs: DataFrame, labels_table: DataFrame, levels: Sequence[str] = LEVELS, labels: Sequence[str] = LABELS,
                  prior_documents: float = PRIOR_DOCUMENTS) -> DataFrame:
    """The chance of each label for every document.

    docs needs doc_id, text and the columns of `levels`, widest first; labels_table has
    doc_id and one 0/1 column for each label, for any part of the documents. A label that
    repeats with other values counts as 1 if any is. Null levels form a site of their own.
    The classifier learns from at most LABELLED_DOCUMENTS of the labelled documents.

    Returns one row per input row: doc_id, the levels, and for each label its chance and
    `<label>_site`, the site's share after shrinking. Null texts have no evidence and get
    the share of their site; without any labels every chance is 0.5.
    """
    marks = labels_table.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in labels))
    # the ids are drawn first, so that only the drawn texts move
    drawn = F.broadcast(checkpointed(marks.join(_lowest_ids(marks, LABELLED_DOCUMENTS), "doc_id", "left_semi")))
    base, weights = learn_evidence(docs.select("doc_id", "text").join(drawn, "doc_id"), labels)
    schema = ", ".join(["doc_id long", *(f"{c} {docs.schema[c].dataType.simpleString()}" for c in levels), *(f"{c}_evidence double" for c in labels)])
    texts = docs.select("doc_id", *levels, F.col("text").cast("binary").alias("text"))
    scored = checkpointed(texts.mapInArrow(_evidence(base, weights, labels), schema))

    shares = marks.agg(*((F.sum(c) + 1) / (F.count(c) + 2) for c in labels)).first()
    shares = [0.5 if s is None else float(s) for s in shares]
    first = scored.select("*", *(_posterior(F.col(f"{c}_evidence"), F.lit(s)).alias(f"{c}_first") for c, s in zip(labels, shares)))
    # one row per narrowest site, then the levels above from it
    sites = first.groupBy(*levels).agg(F.count("*").alias("documents"), *(F.sum(f"{c}_first").alias(f"{c}_sum") for c in labels))
    sites = checkpointed(sites)
    above = None
    for depth in range(1, len(levels) + 1):
        own = sites.groupBy(*levels[:depth]).agg(F.sum("documents").alias("n"), *(F.sum(f"{c}_sum").alias(f"{c}_s") for c in labels))
        if above is None:
            wider = own.select("*", *(F.lit(s).alias(f"{c}_above") for c, s in zip(labels, shares)))
        else:
            wider = _join_levels(own, above, levels[:depth - 1])
        above = wider.select(*levels[:depth], *(
            ((F.col(f"{c}_s") + prior_documents * F.col(f"{c}_above")) / (F.col("n") + prior_documents)).alias(f"{c}_above") for c in labels))
    found = _join_levels(scored, above, levels)
    return found.select("doc_id", *levels, *(_posterior(F.col(f"{c}_evidence"), F.col(f"{c}_above")).alias(c) for c in labels),
                        *(F.col(f"{c}_above").alias(f"{c}_site") for c in labels))


def _join_levels(left: DataFrame, right: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Join on all levels, null matching null."""
    renamed = right.select(*(F.col(c).alias(f"{c}_right") for c in levels), *(c for c in right.columns if c not in levels))
    same = F.lit(True)
    for c in levels:
        same &= F.col(c).eqNullSafe(F.col(f"{c}_right"))
    return left.join(renamed, same).drop(*(f"{c}_right" for c in levels))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality and toxicity of every document, and whether it is fit for training."""
    found = score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return found.withColumn("keep", (F.col("quality") >= 0.5) & (F.col("toxic") < 0.5))
