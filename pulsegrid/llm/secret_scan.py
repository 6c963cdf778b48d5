"""Secret scanning through nested encodings.

A text is a layer on a worklist. Each layer is scanned for secrets, then unwrapped:
percent escapes, backslash escapes and base64 runs (of text, or of zlib or gzip data),
on one line or wrapped over several, each give a new layer, until no layer is new. Every character of a layer knows the
range of the original text that it comes from, so all findings are spans of it.
"""

from __future__ import annotations

import base64
import binascii
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.session import table

KINDS = ("assign", "access", "hex")
SPAN_TYPE = "array<struct<kind:string,start:long,end:long,depth:int>>"

_KEYWORD = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPES = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"\\[ux]([0-9A-Fa-f]+)")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_WRAPPED = re.compile(r"[A-Za-z0-9+/_-]{16,}+(?:[ \t]*+\r?\n[ \t]*+[A-Za-z0-9+/_-]++={0,2})+")
_LINE = re.compile(r"[A-Za-z0-9+/_-]+={0,2}")
_CONTROL = re.compile(r"[\x00-\x08\x0e-\x1f\x7f�]")
#: Unpacked data is scanned in pieces of this many bytes, which overlap.
PIECE_BYTES, OVERLAP_BYTES = 8 << 20, 1 << 16


@dataclass
class Layer:
    """Text, and for each of its characters the start and end in the original (None: its own place)."""

    text: str
    starts: np.ndarray | None
    ends: np.ndarray | None
    depth: int

    def origin(self, start: int, end: int) -> tuple[int, int]:
        if self.starts is None:
            return start, end
        return int(self.starts[start]), int(self.ends[end - 1])

    def origins(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        if self.starts is None:
            places = np.arange(start, end)
            return places, places + 1
        return self.starts[start:end], self.ends[start:end]


def scan(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand openly in a text."""
    if _KEYWORD.search(text):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 12:
                yield "assign", m.start(), m.end()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            yield "access", m.start(), m.end()
    for m in _HEX.finditer(text):
        yield "hex", m.start(), m.end()


def _percent_characters(run: str) -> Iterator[tuple[str, int]]:
    """Characters with the length of their escapes; bytes that are no UTF-8 count as Latin-1."""
    data = bytes.fromhex(run.replace("%", ""))
    try:
        for char in data.decode():
            yield char, 3 * len(char.encode())
    except UnicodeDecodeError:
        for byte in data:
            yield chr(byte), 3


def _escape_characters(run: str) -> Iterator[tuple[str, int]]:
    """Characters with the length of their escapes; surrogate pairs join."""
    high = None
    for m in _ESCAPE.finditer(run):
        code, length = int(m[1], 16), len(m[0])
        if high is not None:
            if 0xDC00 <= code < 0xE000:
                yield chr(0x10000 + ((high[0] - 0xD800) << 10) + code - 0xDC00), high[1] + length
                high = None
                continue
            yield "�", high[1]
            high = None
        if 0xD800 <= code < 0xDC00:
            high = code, length
        else:
            yield ("�" if 0xDC00 <= code < 0xE000 else chr(code)), length
    if high is not None:
        yield "�", high[1]


def _replaced(layer: Layer, runs: re.Pattern, characters: Callable[[str], Iterator[tuple[str, int]]]) -> Iterator[Layer]:
    """The layer with all escaped runs decoded in place."""
    texts, starts, ends, at = [], [], [], 0
    for m in runs.finditer(layer.text):
        low, high = layer.origins(at, m.start())
        texts.append(layer.text[at:m.start()])
        starts.append(low)
        ends.append(high)
        place = m.start()
        low, high = [], []
        for char, length in characters(m[0]):
            start, end = layer.origin(place, place + length)
            texts.append(char)
            low.append(start)
            high.append(end)
            place += length
        starts.append(np.array(low, np.int64))
        ends.append(np.array(high, np.int64))
        at = m.end()
    if at:
        low, high = layer.origins(at, len(layer.text))
        yield Layer("".join([*texts, layer.text[at:]]), np.concatenate([*starts, low]), np.concatenate([*ends, high]), layer.depth + 1)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """Pieces of the zlib or gzip stream in data, each starting with the end of the one before; none if it isn't one."""
    stream, kept = zlib.decompressobj(47), b""
    try:
        while data and not stream.eof:
            piece = stream.decompress(data, PIECE_BYTES)
            if not piece:
                return
            yield kept + piece
            kept, data = piece[-OVERLAP_BYTES:], stream.unconsumed_tail
    except zlib.error:
        return


def _wrapped(text: str, start: int, end: int) -> Iterator[list[tuple[int, int]]]:
    """The lines of each wrapped base64 run in a part of text: equally long ones, and a shorter one that may end them."""
    lines: list[tuple[int, int]] = []
    for line in _LINE.finditer(text, start, end):
        size, width = line.end() - line.start(), lines[0][1] - lines[0][0] if lines else 0
        if lines and size <= width:
            lines.append(line.span())
        if lines and size != width:
            if len(lines) > 1:
                yield lines
            lines = []
        if not lines and size >= 16:
            lines = [line.span()]
    if len(lines) > 1:
        yield lines


def _decoded(layer: Layer) -> Iterator[Layer]:
    """A layer for each base64 run that holds text, or compressed text."""
    read = 0
    for m in _BASE64.finditer(layer.text):
        yield from _decoded_run(layer, [m.span()])
        several = _WRAPPED.match(layer.text, m.start()) if m.start() >= read else None
        if several is None:
            continue
        read = several.end()
        for lines in _wrapped(layer.text, *several.span()):
            found = list(_decoded_run(layer, lines))
            if not found and len(lines) > 2:  # the last line may be a word that follows the run
                found = _decoded_run(layer, lines[:-1])
            yield from found


def _decoded_run(layer: Layer, lines: list[tuple[int, int]]) -> Iterator[Layer]:
    """The layers of one base64 run, which stands in the given places."""
    run = "".join(layer.text[start:end] for start, end in lines).rstrip("=")
    run = run[:len(run) - (len(run) % 4 == 1)]
    try:
        data = base64.b64decode(run + "=" * (-len(run) % 4), b"-_" if "-" in run or "_" in run else None)
    except binascii.Error:
        return
    if data[:2] == b"\x1f\x8b" or data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2]) % 31 == 0:
        start, end = layer.origin(lines[0][0], lines[-1][1])
        for piece in _unpacked(data):
            text = piece.decode("utf-8", "replace")
            yield Layer(text, np.broadcast_to(start, len(text)), np.broadcast_to(end, len(text)), layer.depth + 1)  # one span for all
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return
    if _CONTROL.search(text):
        return
    sizes = np.fromiter((len(c.encode()) for c in text), np.int64, len(text))
    after = np.cumsum(sizes)
    low, high = (np.concatenate(places) for places in zip(*(layer.origins(start, end) for start, end in lines)))
    yield Layer(text, low[(after - sizes) * 4 // 3], high[np.minimum(-(-after * 4 // 3), len(high)) - 1], layer.depth + 1)


def find_spans(text: str) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of all secrets, by start, then kind; depth 0 stands openly in the text."""
    found: dict[tuple[int, int, int], int] = {}
    work, seen = [iter([Layer(text, None, None, 0)])], set()
    while work:  # layers are unwrapped one at a time, so a large unpacked text is never held whole
        layer = next(work[-1], None)
        if layer is None:
            work.pop()
            continue
        mark = blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest() if layer.depth else b""
        place = layer.origin(0, len(layer.text)) if layer.text else (0, 0)
        if (mark, place) in seen:
            continue
        seen.add((mark, place))
        for kind, start, end in scan(layer.text):
            start, end = layer.origin(start, end)
            key = start, KINDS.index(kind), end
            found[key] = min(layer.depth, found.get(key, layer.depth))
        if "%" in layer.text:
            work.append(iter(_replaced(layer, _PERCENT, _percent_characters)))
        if "\\" in layer.text:
            work.append(iter(_replaced(layer, _ESCAPES, _escape_characters)))
        work.append(iter(_decoded(layer)))
    return [(KINDS[kind], start, end, depth) for (start, kind, end), depth in sorted(found.items())]


def redact(text: str) -> str:
    """The text with every secret, encoded ones included, replaced by [secret]."""
    parts, at, last = [], 0, 0
    for _, start, end, _ in find_spans(text):
        if end <= last:
            continue
        if start >= last:
            parts += [text[at:start], "[secret]"]
        at = last = end
    return "".join([*parts, text[at:]])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("depth", pa.int32())]))
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "depth"), s)) for s in find_spans(t or "")] for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "spans"])


def _redacted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index("text")
        texts = [t if t is None else redact(t) for t in batch.column(place).to_pylist()]
        yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))


def find_secrets(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id and spans (kind, start, end, depth), in code points, end exclusive.

    Null and empty texts have no spans. Needs columns doc_id and text; others are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(_spans, f"doc_id long, spans {SPAN_TYPE}")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The same rows and columns with secrets replaced in text; n_chars, if there, follows the text."""
    clean = docs.mapInArrow(_redacted, docs.schema)
    return clean.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else clean


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and digests of the secrets that stand openly in each document, and all spans."""
    found = find_secrets(table(spark, data_dir, "documents"))
    open_ones = "filter(spans, s -> s.depth = 0)"
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.depth = 0 and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(joined.format(open_ones)), 256).alias("base_sha256"), F.expr(joined.format("spans")).alias("spans"))
