"""The conversation trie against a plain dictionary of prefixes. All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import pytest

from pulsegrid.llm import conversation_trie as trie
from pulsegrid.llm.radix_tree import Node

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain_trie(rows):
    members = {}
    for conv, turns, _ in rows:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((conv, len(path) == d))
    found = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c, end in sorted(convs) if end)
        found.append((min(c for c, _ in convs), len(path), min(c for c, _ in members[path[:-1]]) if path else None, len(convs),
                      sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                      sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


def made_up_conversations():
    draw = random.Random(5)
    rows = [(i, [(draw.choice(["user", "tool", None]), draw.choice(["hello", "ö", "", None, "x" * 300])) for _ in range(draw.randrange(6))], "x")
            for i in range(300)]
    rows += [(1000 + i, [("user", "common"), ("user", str(i))], "x") for i in range(120)]  # a hot first turn with many branches
    rows += [(2000 + i, [("user", "common"), ("user", "7"), ("user", "copy")], "x") for i in range(40)]
    return rows + [(3000, None, "x"), (3001, [], "x"), (5, [("user", "hello")], "x"), (5, [("user", "hello")], "x")]


@pytest.mark.parametrize("slice_keys", [7, 50_000])
def test_trie_equals_plain_prefixes(spark, monkeypatch, slice_keys):
    monkeypatch.setattr(trie, "SLICE_KEYS", slice_keys)
    rows = made_up_conversations()
    rows_in = spark.createDataFrame([*rows, (None, [("user", "no id")], "x")], SCHEMA)
    assert sorted(map(tuple, trie.conversation_trie(rows_in).collect()), key=str) == plain_trie(rows)


def test_slices_split_at_any_key():
    """Small slices, summed by hand over the nodes that they share, hold the nodes of one large slice."""
    ids = [bytes([x]) * 15 + b"\x02" for x in range(4)]
    keys = sorted({b"".join(ids[(n >> s) % 4] for s in range(0, 2 * (n % 4), 2)) for n in range(64)})
    rows = [(k, 2, n, "d") for n, k in enumerate(keys)]
    whole = trie._nodes(rows, None, None).to_pylist()
    assert all(r["shared"] is None for r in whole)
    for size in (1, 2, 5):
        parts = [rows[i:i + size] for i in range(0, len(rows), size)]
        cut = [r for i, p in enumerate(parts) for r in trie._nodes(
            p, parts[i - 1][-1][0] if i else None, parts[i + 1][0][0] if i + 1 < len(parts) else None).to_pylist()]
        for column in ("n_children", "n_leaves", "saved_tokens"):
            assert sum(r[column] for r in cut if r["depth"] == 0) == whole[0][column]
        assert len([r for r in cut if not r["shared"]]) + len({r["shared"] for r in cut if r["shared"]}) == len(whole)


def test_empty_table(spark):
    assert trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_radix_tree_grows_through_all_layouts():
    keys = [bytes([a, b]) for a in (1, 9) for b in range(256)] + [b"", b"\x01", b"\x09\x00abc", b"\x09\x00abd"]
    random.Random(1).shuffle(keys)
    root, widths = Node(), set()
    for key in keys:
        root.insert(key, [key])
    found, left = [], [(root, b"")]
    while left:
        node, above = left.pop()
        widths.add(node.width)
        if node.value:
            found.append((above + node.path, node.value[0]))
        for byte, child in node.branches():
            assert node.find(byte) is child
            left.append((child, above + node.path + bytes([byte])))
    assert sorted(found) == sorted((k, k) for k in keys) and {4, 256} <= widths
    small = Node()
    for byte in range(40):
        small.insert(bytes([200 - byte]), [byte])
        assert small.find(200 - byte).value == [byte] and small.find(7) is None
    assert small.width == 48 and [b for b, _ in small.branches()] == list(range(161, 201))
