"""Packing tokenized documents into fixed-length training sequences.

Documents are dealt out at random and tokenized where they land. A document longer than
a sequence fills whole sequences first. The remainders are packed in groups by first-fit
decreasing: the longest first, each into the first sequence with room. A tournament tree
over the room of all sequences finds it in logarithmic time.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.session import table

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
GROUP_PIECES = 4096
TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_SCHEMA = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long"

_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def first_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Bins of indexes into sizes, each bin at most capacity in sum; ties in input order."""
    leaves = 1 << max(0, len(sizes) - 1).bit_length()
    room = [capacity] * (2 * leaves)  # room[i] is the most room below node i
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size, node = sizes[item], 1
        while node < leaves:
            node *= 2
            node += room[node] < size
        if node - leaves == len(bins):
            bins.append([])
        bins[node - leaves].append(item)
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


@lru_cache(maxsize=2)
def _encoder(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the byte-level BPE in a tokenizers file.

    The same vocabulary is loaded into tiktoken, which gives the same ids several
    times faster; texts that hold a special token's string go to tokenizers itself.
    """
    full = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = [t["content"] for t in content["added_tokens"]]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(printable)]
    letter = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
    ranks = {bytes(letter[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("vocabulary", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return np.array(full.encode(text, add_special_tokens=False).ids, "<u4")
        return fast.encode_to_numpy(text).astype("<u4", copy=False)
    return encode


def _pack(path: str, length: int, group: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = [c.split()[0] for c in PIECE_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, sequence = _encoder(path), TaskContext.get().partitionId() << 33
        done: list[tuple] = []
        waiting: list[tuple] = []

        def flush() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done.clear()
            return batch

        def fill() -> None:
            nonlocal sequence
            for bin_ in first_fit_decreasing([len(w[2]) // 4 for w in waiting], length):
                offset = 0
                for doc_id, start, tokens, total in (waiting[i] for i in bin_):
                    done.append((doc_id, start, tokens, total, sequence, offset))
                    offset += len(tokens) // 4
                sequence += 1
            waiting.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                tokens = np.append(encode(text or ""), np.uint32(END_OF_TEXT)).astype("<u4", copy=False)
                whole = len(tokens) // length * length
                for start in range(0, whole, length):
                    done.append((doc_id, start, tokens[start:start + length].tobytes(), len(tokens), sequence, 0))
                    sequence += 1
                if whole < len(tokens):
                    waiting.append((doc_id, whole, tokens[whole:].tobytes(), len(tokens)))
                if len(waiting) == group:
                    fill()
                if len(done) >= group:
                    yield flush()
        fill()
        if done:
            yield flush()
    return run


def pack_documents(docs: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE_TOKENS, group: int = GROUP_PIECES) -> DataFrame:
    """Pack all documents into sequences of at most `length` tokens.

    Each document is tokenized whole and ends with one END_OF_TEXT token; a null text
    counts as empty and has only that. Needs columns doc_id and text; others are ignored.
    `tokenizer` is the path of a byte-level BPE file, on every machine; by default
    TOKENIZER_FILE in the folder that the environment variable TOKENIZER_DIR names.

    Returns one row per piece: doc_id, start (the document's tokens before it), tokens
    (little-endian 32-bit ids), doc_tokens (of the whole document), sequence_id and
    offset (in the sequence, without gaps). Repeated rows are packed each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    dealt = docs.select("doc_id", "text", F.xxhash64("doc_id", F.monotonically_increasing_id()).alias("draw"))
    return dealt.repartition("draw").mapInArrow(_pack(path, length, group), PIECE_SCHEMA)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces of all documents in packed sequences, with a checksum of their token ids."""
    return pack_documents(table(spark, data_dir, "documents")).select(
        "doc_id", "start", F.expr("cast(octet_length(tokens) div 4 as long)").alias("length"),
        F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
