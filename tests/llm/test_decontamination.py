"""Benchmark phrases in documents against plain comparison of word lists. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from pulsegrid.llm import decontamination as clean
from pulsegrid.llm.fm_index import FMIndex, suffix_order


def plain_words(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def plain_result(docs, items):
    windows = {}
    for item, text in items:
        words = plain_words(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(item)
    found = []
    for doc, text, _ in docs:
        words, hit, names = plain_words(text), set(), set()
        for i in range(len(words)):
            for n in range(1, 11):
                if tuple(words[i:i + n]) in windows and i + n <= len(words):
                    hit |= set(range(i, i + n))
                    names |= windows[tuple(words[i:i + n])]
        found.append((doc, len(words), len(hit), sorted(str(n) for n in names if n is not None)))
    return sorted(found, key=str)


def made_up_texts():
    draw = random.Random(2)
    vocabulary = ["la", "Öl", "x1", "the", "é", "ÉT", "zz", "a-b", "seven", "日本"]
    text = lambda n: "".join(draw.choice(vocabulary) + draw.choice([" ", "\n", ", ", "\t"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 2, 9, 10, 11, 30])) + " only%d" % i) for i in range(25)] + [(90, None), (91, " ,. "), (None, "nameless item text"), (3, text(12))]
    docs = [(i, text(draw.randrange(40)), "x") for i in range(60)]
    for i, (_, body) in enumerate(items):
        docs.append((100 + i, f"{text(5)} {body or ''} {text(5)} {(body or '').upper()}", "x"))
    docs += [(200 + i, docs[70][1], "x") for i in range(30)]  # copies
    return docs + [(300, None, "x"), (301, "", "x"), (301, "...", "x"), (302, docs[75][1] * 200, "x"), (303, "unrelated words " * 50, "x")], items


@pytest.mark.parametrize(("shard_words", "block_bytes"), [(1 << 21, 8 << 20), (150, 400)])
def test_phrases_equal_plain_comparison(spark, monkeypatch, shard_words, block_bytes):
    monkeypatch.setattr(clean, "SHARD_WORDS", shard_words)
    docs, items = made_up_texts()
    found = clean.find_benchmark_phrases(spark.createDataFrame(docs, "doc_id long, text string, items string"),
                                         spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found), key=str) == plain_result(docs, items)
    texts = {d: t for d, t, _ in docs if d != 301}
    for row in found:
        if row.doc_id in texts:  # the spans hold the hit words and no others
            assert sum(len(plain_words(texts[row.doc_id][s.start:s.end])) for s in row.spans) == row.n_hit


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "some text")], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert [tuple(r) for r in clean.find_benchmark_phrases(docs, items).collect()] == [(1, 2, 0, [], [])]
    assert clean.find_benchmark_phrases(docs.where("false"), items).collect() == []


def test_index_finds_all_places():
    rng = np.random.default_rng(0)
    for kinds, n in [(1, 50), (3, 400), (50, 3000)]:
        symbols = rng.integers(0, kinds, n)
        ended = np.append(symbols + 1, 0)
        assert suffix_order(ended).tolist() == sorted(range(n + 1), key=lambda i: ended[i:].tolist())
        index = FMIndex(symbols)
        wanted = [symbols[i:i + rng.integers(1, 5)].tolist() for i in rng.integers(0, n - 5, 30)] + [[kinds + 5], [0, 0, 0, 0]]
        low, high = index.search(np.array([[-1] * (4 - len(p)) + p for p in wanted]))
        for pattern, a, b in zip(wanted, low, high):
            places = [i for i in range(n - len(pattern) + 1) if symbols[i:i + len(pattern)].tolist() == pattern]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == places
