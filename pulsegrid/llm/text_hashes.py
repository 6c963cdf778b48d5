"""Vectorised 64-bit hashes of the words of many texts, for use inside Arrow batches.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; A-Z count as a-z. All work is numpy over slices
of the joined texts, so memory stays a small multiple of the slice, whatever
the length of a text.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SEPARATORS = b"\t\n\v\f\r "
SLICE_BYTES = 1 << 20

_LETTER_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER_CODES[ord("A"):ord("Z") + 1] = _LETTER_CODES[ord("a"):ord("z") + 1]
_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SEPARATORS)] = False
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _slices(data: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of about SLICE_BYTES that end at a separator, or at the end of the data."""
    found, start = [], 0
    while start < len(data):
        end = min(start + SLICE_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~_IN_WORD[data[end:end + SLICE_BYTES]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + SLICE_BYTES, len(data))
        found.append((start, end))
        start = end
    return found


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the bounds of each text's words among them.

    The second array has one entry more than there are texts: text i has the
    words from bounds[i] up to bounds[i + 1].
    """
    data = np.frombuffer(b" ".join(texts), np.uint8)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    starts, hashes = [], []
    for low, high in _slices(data):
        part = data[low:high]
        inside = _IN_WORD[part]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        at = np.flatnonzero(first)
        if not len(at):
            continue
        letters = np.flatnonzero(inside)
        offsets = np.searchsorted(letters, at)
        sizes = np.diff(np.append(offsets, len(letters)))
        place = np.arange(len(letters)) - np.repeat(offsets, sizes)
        powers = np.full(int(sizes.max()), _BASE, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        codes = _LETTER_CODES[part[letters]] * powers[place]
        hashes.append(mix(np.add.reduceat(codes, offsets) + sizes.astype(np.uint64)))
        starts.append(at + low)
    if not starts:
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    bounds = np.searchsorted(np.concatenate(starts), ends)
    return np.concatenate(hashes), np.concatenate([[0], bounds]).astype(np.int64)


def shingle_sets(texts: Sequence[bytes], words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer words than a shingle has its whole word sequence as its
    only shingle; a text without words has none.
    """
    hashes, bounds = word_hashes(texts)
    count = max(0, len(hashes) - words + 1)
    shingles = np.zeros(count, np.uint64)
    for i in range(words):
        shingles = shingles * _BASE + hashes[i:i + count]
    shingles = mix(shingles)
    sets = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        if high - low >= words:
            sets.append(np.unique(shingles[low:high - words + 1]))
        else:
            whole = np.full(int(high > low), high - low, np.uint64)
            for value in hashes[low:high]:
                whole = mix(whole * _BASE + value)
            sets.append(whole)
    return sets
