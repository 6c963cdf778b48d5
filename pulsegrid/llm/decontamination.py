"""Benchmark decontamination: where do test phrases occur in the training documents?

Documents are indexed in shards, each as long as a task's Arrow batches allow. A shard's
words that occur in any test phrase become numbers in an FM-index; other words only separate
them. All phrases are searched backwards at once, and their places mark the words to remove.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm.fm_index import FMIndex
from pulsegrid.session import checkpointed, ship_package, table

WINDOW_WORDS = 10
#: Most words in one index, but for a longer document, which has one of its own.
SHARD_WORDS = 1 << 21
#: Test items are sent to the executors in blocks of about so many bytes of text.
BLOCK_BYTES = 8 << 20
#: Bytes that belong to words once A-Z are lower case: digits, letters and all beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SPANS = "array<struct<start:long,end:long>>"
_FOUND = f"doc_id long, text binary, n_words long, n_hit long, items array<string>, words {_SPANS}, spans {_SPANS}"
_SPAN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def words_of(text: str | bytes | None) -> list[bytes]:
    """The lower-cased words of a text; none if it is null."""
    return _WORD.findall((text.encode() if isinstance(text, str) else text or b"").lower())


class Phrases:
    """Distinct windows of words with the items that hold them."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.numbers: dict[bytes, int] = {}  # from 1; 0 stands for all other words
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners.setdefault(tuple(words[start:start + window]), set()).update([] if item is None else [item])
        self.owners = list(owners.values())
        self.sizes = np.array([len(p) for p in owners], np.int64)
        self.patterns = np.full((len(owners), window), -1, np.int64)
        for row, phrase in zip(self.patterns, owners):
            row[window - len(phrase):] = phrase


def _hits(numbers: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(first word, phrase) of every occurrence in a sequence of word numbers."""
    kept = numbers > 0
    kept[1:] |= numbers[:-1] > 0  # one separator after each run of known words
    places = np.flatnonzero(kept)
    if not len(places) or not len(phrases.sizes):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    index = FMIndex(numbers[places])
    low, high = index.search(phrases.patterns)
    count = high - low
    rows = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
    return places[index.locate(rows)], np.repeat(np.arange(len(count)), count)


def _characters(text: bytes, runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Code point ranges of runs of words."""
    bounds = [m.span() for m in _WORD.finditer(text.lower())]
    before = np.concatenate([[0], np.cumsum((np.frombuffer(text, np.uint8) & 0xC0) != 0x80)])
    return [(int(before[bounds[first][0]]), int(before[bounds[end - 1][1]])) for first, end in runs]


def _scan_shard(rows: list[tuple], found: list[np.ndarray], phrases: Phrases) -> pa.RecordBatch:
    sizes = np.array([len(n) for n in found], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes + 1)])  # a separator stands between documents
    numbers = np.zeros(starts[-1], np.int64)
    distinct: dict[bytes, int] = {}
    for i, (row, own) in enumerate(zip(rows, found)):
        if distinct.setdefault(row[1], i) == i:  # copies of a text are indexed once
            numbers[starts[i]:starts[i] + len(own)] = own
    firsts, which = _hits(numbers, phrases)
    order = np.argsort(firsts, kind="stable")
    firsts, which = firsts[order], which[order]
    bounds = np.searchsorted(firsts, starts)
    out = []
    for i, (doc, text, old_items, old_runs) in enumerate(rows):
        source = distinct[text]
        low, high = bounds[source], bounds[source + 1]
        items, runs = set(old_items or []), [(r["start"], r["end"]) for r in old_runs or []]
        if high > low:
            at, phrase = firsts[low:high] - starts[source], which[low:high]
            for p in np.unique(phrase):
                items |= phrases.owners[p]
            runs += zip(at.tolist(), (at + phrases.sizes[phrase]).tolist())
        merged: list[tuple[int, int]] = []
        for first, end in sorted(runs):
            if merged and first <= merged[-1][1]:
                merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
            else:
                merged.append((first, end))
        spans = _characters(text, merged) if merged else []
        out.append((doc, text, int(sizes[i]), sum(e - s for s, e in merged), sorted(items),
                    *([{"start": s, "end": e} for s, e in part] for part in (merged, spans))))
    types = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.string()), _SPAN_TYPE, _SPAN_TYPE]
    names = ["doc_id", "text", "n_words", "n_hit", "items", "words", "spans"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def _scan(shared: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        number, rows, found, total = phrases.numbers.get, [], [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "items", "words"))):
                words = words_of(row[1])
                own = np.fromiter(map(number, words, repeat(0)), np.int64, len(words))
                if rows and total + len(own) > SHARD_WORDS:
                    yield _scan_shard(rows, found, phrases)
                    rows, found, total = [], [], 0
                rows.append(row)
                found.append(own)
                total += len(own) + 1
        if rows:
            yield _scan_shard(rows, found, phrases)
    return run


def find_benchmark_phrases(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Mark the words of documents that lie inside a phrase of a benchmark item.

    A phrase is any `window` consecutive words of an item, or all words of a shorter one. Needs
    doc_id and text, and item_id and text; other columns are ignored. One row per document,
    also if it repeats a doc_id: doc_id, n_words, n_hit (words inside an occurrence), items (the
    distinct item_ids found, sorted as text) and spans (code points to remove, ends exclusive;
    neighbouring occurrences are merged). Null and wordless texts have no words and match
    nothing. An item without an id marks words but is not listed. Empty tables are fine.

    Items are sent out in blocks of at most `block_bytes`, or one item; a benchmark of several
    blocks takes a pass over the documents for each.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    none = F.lit(None)
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"),
                        none.cast("array<string>").alias("items"), none.cast(_SPANS).alias("words"))
    for block in range(blocks):
        if block:
            found = checkpointed(found)
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # about block_bytes of text
        phrases = spark.sparkContext.broadcast(Phrases([tuple(r) for r in part], window))
        found = found.select("doc_id", "text", "items", "words").mapInArrow(_scan(phrases), _FOUND)
    return found.select("doc_id", "n_words", "n_hit", "items", "spans")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat ten words in a row of a benchmark item, and of which items."""
    found = find_benchmark_phrases(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans")
