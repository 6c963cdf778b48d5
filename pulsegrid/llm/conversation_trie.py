"""The prefix trie of conversations: what a prefix cache would share, and where conversations part.

Each turn becomes an id of fixed width, a digest of its role and text followed by the
big-endian length of the text; a conversation is the string of its ids. Distinct
conversations are sorted over the cluster, and every slice of them goes into an adaptive
radix tree. Only byte depths at the end of a turn are nodes of the trie.

A slice shares nothing with the rest but the prefixes of its first and last conversation.
Those nodes are summed over slices, so a first turn that all conversations share is no
hot spot; all other nodes are whole in their slice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.radix_tree import Node
from pulsegrid.session import checkpointed, ship_package

ID_BYTES = 16
#: Most distinct conversations in one radix tree.
SLICE_KEYS = 50_000
_NO_ENDS = hashlib.sha256().hexdigest()
_NODE = ("shared binary, parent_shared binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")
_ENDS = "key binary, n_convs long, conv_id long, ends_sha256 string"
_COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _turn_id(turn):
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    return F.concat(F.substring(digest, 1, 2 * (ID_BYTES - 4)), F.lpad(F.hex(F.length(text)), 8, "0"))


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal keys, with a digest of its conversation ids; only the digest is kept of a run."""
    key = count = first = digest = None
    for batch in batches:
        rows = []
        for new, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if new == key:
                count += 1
                digest.update(b",%d" % conv)
                continue
            if key is not None:
                rows.append((key, count, first, digest.hexdigest()))
            key, count, first, digest = new, 1, conv, hashlib.sha256(b"%d" % conv)
        yield _batch(rows, _ENDS)
    if key is not None:
        yield _batch([(key, count, first, digest.hexdigest())], _ENDS)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    fields = pa.schema([(name, types[kind]) for name, kind in (c.split() for c in schema.split(", "))])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * len(fields), fields)], schema=fields)


def _shared_turns(one: bytes | None, two: bytes | None) -> int:
    """How many first turns two keys have in common; -1 if one is missing."""
    if one is None or two is None:
        return -1
    turns = 0
    while (end := (turns + 1) * ID_BYTES) <= min(len(one), len(two)) and one[end - ID_BYTES:end] == two[end - ID_BYTES:end]:
        turns += 1
    return turns


def _digests(key: bytes, turns: int) -> list[bytes]:
    """Names of the prefixes of a key, from none up to so many turns."""
    running, found = hashlib.blake2b(digest_size=16), []
    for turn in range(turns + 1):
        found.append(running.digest())
        running.update(key[turn * ID_BYTES:(turn + 1) * ID_BYTES])
    return found


def _nodes(rows: list[tuple], before: bytes | None, after: bytes | None) -> pa.RecordBatch:
    """Trie nodes of a sorted slice of distinct keys, given the keys next to it.

    A node that the key before also has was counted there, and one that the key after also has goes on there.
    """
    root, first, last = Node(), rows[0][0], rows[-1][0]
    for key, *value in rows:
        root.insert(key, value)
    left, right = _shared_turns(before, first), _shared_turns(last, after)
    left_names, right_names = _digests(first, left), _digests(last, right)

    # of every tree node: itself, the bytes above it since the last whole turn, the turns above it, its parent's place,
    # and whether it lies on the first or last key; parents come before children
    order = [(root, b"", 0, None, True, True)]
    for at, (node, rest, depth, _, is_first, is_last) in enumerate(order):
        whole, branches = rest + node.path, node.branches()
        turns = len(whole) // ID_BYTES
        for i, (byte, child) in enumerate(branches):
            order.append((child, whole[turns * ID_BYTES:] + bytes([byte]), depth + turns, at,
                          is_first and i == 0, is_last and i == len(branches) - 1))
    sums = [[0, 0, 0, 0] for _ in order]  # conversations, leaves, topmost trie nodes, saved tokens
    smallest = [node.value[1] if node.value else None for node, *_ in order]
    counted: list[list[tuple[int, int]]] = [[] for _ in order]
    for at in range(len(order) - 1, -1, -1):
        node, rest, depth, parent, is_first, is_last = order[at]
        total, whole = sums[at], rest + node.path
        if node.value:
            total[0] += node.value[0]
            total[1] += not node.children and not (is_last and right * ID_BYTES == len(last))
        for turn in range(len(whole) // ID_BYTES, 0 if at else -1, -1):  # only the root of the tree holds depth 0
            size = int.from_bytes(whole[turn * ID_BYTES - 4:turn * ID_BYTES], "big") if turn else 0
            new = not (is_first and depth + turn <= left)
            total[3] += (total[0] - new) * size
            counted[at].append((total[2], total[3]))
            total[2] = int(new)
        if at:
            smallest[parent] = min((c for c in (smallest[parent], smallest[at]) if c is not None))
            sums[parent] = [x + y for x, y in zip(sums[parent], total)]

    found, above = [], [(None, None)] * len(order)  # the deepest trie node down to here: its smallest id, or its name if shared
    for at, (node, rest, depth, parent, is_first, is_last) in enumerate(order):
        up, deepest = above[parent] if at else (None, None), depth + (len(rest) + len(node.path)) // ID_BYTES
        for turn, (children, saved) in enumerate(reversed(counted[at]), depth + (at > 0)):
            name = left_names[turn] if is_first and turn <= left else right_names[turn] if is_last and turn <= right else None
            ends = node.value[2] if node.value and turn == deepest else None
            found.append((name, up[1], smallest[at], turn, up[0], sums[at][0], children, sums[at][1], saved, ends))
            up = (None, name) if name else (smallest[at], None)
        above[at] = up
    return _batch(found, _NODE)


def _trees(edges: dict[int, tuple[bytes | None, bytes | None]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, before, after = [], None, None
        for batch in batches:
            if not rows and batch.num_rows:
                before, after = edges[batch.column("part")[0].as_py()]
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "n_convs", "conv_id", "ends_sha256"))):
                if len(rows) == SLICE_KEYS:
                    yield _nodes(rows, before, row[0])
                    before, rows = rows[-1][0], []
                rows.append(row)
        if rows:
            yield _nodes(rows, before, after)
    return run


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """One row for each distinct sequence of first turns, from the root without turns down.

    Needs conv_id and turns, an array of structs with role and text in their order; other
    columns are ignored. A null role or text counts as empty, a null array as no turns, and
    rows with a null conv_id are left out. Each row is a conversation of its own, also if it
    repeats an id. An empty table has no nodes.

    Returns conv_id (the smallest id that starts this way), depth (turns), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes from here down), saved_tokens (code
    points that a prefix cache would not read again, from here down) and ends_sha256 (of the
    ids that end here, ascending and comma-joined). The digest of one hot conversation is
    made by one task, which reads its ids as a sorted stream.
    """
    ship_package(conversations.sparkSession)
    ids = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), _turn_id)
    keys = conversations.where("conv_id is not null").select(F.unhex(F.array_join(ids, "")).alias("key"), F.col("conv_id").cast("long").alias("conv_id"))
    ends = keys.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_ends, _ENDS)
    # a checkpoint keeps the partitions, so that the keys at their edges stay the same
    dealt = checkpointed(ends.repartitionByRange("key").sortWithinPartitions("key")).withColumn("part", F.spark_partition_id())
    parts = dealt.groupBy("part").agg(F.min("key").alias("first"), F.max("key").alias("last")).orderBy("part").collect()  # one row a partition
    edges = {p["part"]: (bytes(parts[i - 1]["last"]) if i else None, bytes(parts[i + 1]["first"]) if i + 1 < len(parts) else None)
             for i, p in enumerate(parts)}
    nodes = checkpointed(dealt.mapInArrow(_trees(edges), _NODE))

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    shared = checkpointed(nodes.where("shared is not null").groupBy("shared").agg(
        F.any_value("parent_shared").alias("parent_shared"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256")))
    whole = nodes.where("shared is null").unionByName(shared)
    tops = shared.select(F.col("shared").alias("parent_shared"), F.col("conv_id").alias("above"))
    below = whole.where("parent_shared is not null").join(tops, "parent_shared").withColumn("parent_conv_id", F.col("above"))
    return whole.where("parent_shared is null").select(_COLUMNS).unionByName(below.select(_COLUMNS)).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_ENDS)))
