"""Language identification with a small byte convolutional network.

The network reads fixed-length windows of UTF-8 bytes: filters of several widths,
the maximum of each filter over the window, then a softmax over the languages. A
filter has one weight per byte value and place, so a convolution is a sum of table
rows. It is trained in numpy on a bounded sample of labelled texts; every window of
every text is then scored in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsegrid.session import table

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
SAMPLE_TEXTS = 400
SAMPLE_WINDOWS = 4
EPOCHS = 6
LEAST_SCORE = 0.3

_ROWS = 32


def has_letter(text: str) -> bool:
    """Whether a text has a letter; number signs such as ½ and ② are none."""
    return any(map(str.isalpha, text))


@dataclass
class LanguageModel:
    """Learned weights: one (width, 256, FILTERS) table per width, then the dense layer."""

    languages: list[str]
    tables: list[np.ndarray]
    dense: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The maximum of each filter over each window, and all responses of each width."""
        codes, responses = windows.astype(np.intp), []
        for weights in self.tables:
            places = WINDOW - len(weights) + 1
            total = weights[0].take(codes[:, :places], 0, mode="clip")
            for i in range(1, len(weights)):
                total += weights[i].take(codes[:, i:places + i], 0, mode="clip")
            responses.append(total)
        return np.concatenate([r.max(1) for r in responses], 1), responses

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """One row of language probabilities per window of bytes."""
        found = [self.pooled(windows[i:i + _ROWS])[0] for i in range(0, len(windows), _ROWS)]
        return _softmax(np.maximum(np.concatenate(found), 0) @ self.dense + self.bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def byte_windows(text: bytes) -> np.ndarray:
    """The whole text as rows of WINDOW bytes, the last one filled up with zeros."""
    rows = max(1, -(-len(text) // WINDOW))
    return np.frombuffer(text.ljust(rows * WINDOW, b"\0"), np.uint8).reshape(rows, WINDOW)


def fit_language_model(texts: Sequence[str], languages: Sequence[str], seed: int = 7) -> LanguageModel:
    """Train on short labelled texts, one window each, by minibatch Adam."""
    names = sorted(set(languages))
    windows = np.concatenate([byte_windows(t.encode()[:WINDOW]) for t in texts])
    labels = np.array([names.index(x) for x in languages])
    rng = np.random.default_rng(seed)
    tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(names))).astype(np.float32)
    model = LanguageModel(names, tables, dense, np.zeros(len(names), np.float32))
    params = [*model.tables, model.dense, model.bias]
    means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // _ROWS)):
            step += 1
            for p, g, m, v in zip(params, _gradients(model, windows[rows], labels[rows]), means, squares):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def _gradients(model: LanguageModel, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy; a filter learns only at the place of its maximum."""
    best, responses = model.pooled(windows)
    active = np.maximum(best, 0)
    error = _softmax(active @ model.dense + model.bias)
    error[np.arange(len(labels)), labels] -= 1
    error /= len(labels)
    back = (error @ model.dense.T) * (best > 0)
    found = []
    for k, (weights, response) in enumerate(zip(model.tables, responses)):
        place, part = response.argmax(1), back[:, k * FILTERS:(k + 1) * FILTERS]
        gradient = np.zeros_like(weights)
        for i in range(len(weights)):
            seen = np.take_along_axis(windows, place + i, 1)
            np.add.at(gradient[i], (seen, np.arange(FILTERS)[None, :]), part)
        found.append(gradient)
    return [*found, active.T @ error, error.sum(0)]


def sample_labelled_texts(labelled: DataFrame) -> tuple[list[str], list[str]]:
    """Pieces of at most SAMPLE_TEXTS texts of each language, SAMPLE_WINDOWS each, from anywhere in them.

    The driver gets at most that many pieces of WINDOW characters for each language.
    """
    order = F.xxhash64("doc_id", "text")
    first = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = (labelled.where("lang is not null and text is not null").select("doc_id", "lang", "text", order.alias("order"))
              .withColumn("place", F.row_number().over(first)).where(F.col("place") <= SAMPLE_TEXTS))
    start = F.pmod(F.xxhash64("order", "piece"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    pieces = chosen.withColumn("piece", F.explode(F.sequence(F.lit(1), F.lit(SAMPLE_WINDOWS)))).select(
        "lang", "order", "piece", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("text"))
    rows = [r for r in sorted(pieces.collect()) if has_letter(r["text"])]
    return [r["text"] for r in rows], [r["lang"] for r in rows]


def _predict(model: LanguageModel | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column("text").to_pylist():
                if model is None or not text or not has_letter(text):
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                data = text.encode()
                found = model.probabilities(byte_windows(data))
                weights = np.full(len(found), WINDOW, np.float64)
                weights[-1] = len(data) - WINDOW * (len(found) - 1)
                mean = weights @ found / weights.sum()
                names.append(model.languages[int(mean.argmax())])
                scores.append(float(min(mean.max(), 1.0)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred and score (the mean probability over the windows of the whole text).

    Null texts, texts without a letter, and all texts if there is no model, get
    `und` and 0. Needs a column text and keeps every column; an input's own
    lang_pred or score is replaced.
    """
    docs = docs.drop("lang_pred", "score")
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema), "lang_pred string", "score double"])
    return docs.mapInArrow(_predict(model), schema)


def learn_languages(labelled: DataFrame) -> LanguageModel | None:
    """A model of the languages in column lang; None without labelled text."""
    texts, languages = sample_labelled_texts(labelled)
    return fit_language_model(texts, languages) if texts else None


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = table(spark, data_dir, "documents").withColumn("held_out", held_out)
    model = learn_languages(docs.where("not held_out"))
    return identify_language(docs.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The documents whose text is clearly in one of the languages that the table labels."""
    found = identify_language(docs, learn_languages(docs))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(docs.columns)
