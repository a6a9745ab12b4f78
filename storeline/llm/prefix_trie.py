"""Trie of the starts that conversations share.

Different turns get numbers, so a conversation is a path of numbers.  The different paths
are dealt into ranges, and each range builds a ternary search tree of its own.  Only the
nodes at the ends of a range can occur in the next one too; their figures are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeline.llm.text import words
from storeline.session import stored

#: Turns in the paths of one range.
RANGE_TURNS = 200_000
#: Conversations whose ids are joined to one text at a time.
IDS_AT_ONCE = 10_000
PATH = "array<struct<code: bigint, words: bigint>>"
_NODE = "conv_id long, depth long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, " \
        "key binary, parent_conv_id long, parent_key binary"


def number_turns(turns: DataFrame) -> DataFrame:
    """``(conv_id, path)`` of every conversation in ``turns`` (conv_id, turn, role, text).

    Turns are taken by ``turn``, NULL first; several of one number stand in a fixed order.
    A NULL role or text counts as empty.  Rows without a ``conv_id`` are left out.  A path
    holds the number of each turn and its words; the texts of a conversation never meet.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = stored(turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", digest.alias("digest"), F.size(words(text)).cast("long").alias("words")), "turns")
    numbers = rows.groupBy("digest").agg(F.first("words").alias("words")).orderBy("digest")
    numbers = stored(numbers.withColumn("code", F.monotonically_increasing_id()), "turn-numbers")
    path = F.transform(F.sort_array(F.collect_list(F.struct("turn", "code", "words"))), lambda t: F.struct(t["code"], t["words"]))
    return rows.drop("words").join(numbers, "digest").groupBy("conv_id").agg(path.cast(PATH).alias("path"))


def _hash_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from the blocks of its members, which follow each other in order of their ids."""
    key, path, first, n, ends = None, None, 0, 0, hashlib.sha256()

    def finished() -> pa.RecordBatch:
        return pa.record_batch({"path": path, "n": [n], "first": [first], "ends": [ends.hexdigest()]})

    for batch in batches:
        for i, (now, block_n, block_first, ids) in enumerate(zip(*(batch[c].to_pylist() for c in ("key", "n", "first", "ids")))):
            if now == key:
                ends.update(b"," + ids.encode())
                n += block_n
                continue
            if key is not None:
                yield finished()
            key, path, first, n, ends = now, batch["path"].slice(i, 1), block_first, block_n, hashlib.sha256(ids.encode())
    if key is not None:
        yield finished()


def different_paths(paths: DataFrame) -> DataFrame:
    """``(path, n, first, ends)``: each path with its members, the smallest id and a digest of all ids."""
    key = F.sha2(F.array_join(F.col("path.code").cast("array<string>"), ","), 256)
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    blocks = (paths.withColumn("key", key).groupBy("key", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block"))
              .agg(F.first("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("first"), ids.alias("ids")))
    return blocks.repartition("key").sortWithinPartitions("key", "block").mapInArrow(
        _hash_members, f"path {PATH}, n long, first long, ends string")


class TernaryTree:
    """A trie whose nodes keep their children as a binary search tree; node 0 is the root."""

    def __init__(self) -> None:
        self.code, self.words, self.parent, self.depth = [0], [0], [-1], [0]
        self.lower, self.higher, self.below = [0], [0], [0]

    def insert(self, path: list[tuple[int, int]]) -> int:
        """Add the nodes of a path that are not there yet and return its last one."""
        at = 0
        for code, words in path:
            link, holder, node = self.below, at, self.below[at]
            while node and self.code[node] != code:
                link, holder = (self.lower if code < self.code[node] else self.higher), node
                node = link[holder]
            if not node:
                node = link[holder] = len(self.code)
                for values, value in ((self.code, code), (self.words, words), (self.parent, at), (self.depth, self.depth[at] + 1),
                                      (self.lower, 0), (self.higher, 0), (self.below, 0)):
                    values.append(value)
            at = node
        return at

    def follow(self, codes: list[int]) -> Iterator[int]:
        """Nodes along a path, from the root as far as the tree has them."""
        node = 0
        yield node
        for code in codes:
            node = self.below[node]
            while node and self.code[node] != code:
                node = (self.lower if code < self.code[node] else self.higher)[node]
            if not node:
                return
            yield node


def _steps(path: pa.Scalar) -> list[tuple[int, int]]:
    return list(zip(path.values.field("code").to_pylist(), path.values.field("words").to_pylist()))


def _median_order(n: int) -> Iterator[int]:
    """The numbers below ``n``, the middle of each span before its halves."""
    spans = [(0, n)]
    while spans:
        start, end = spans.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


def _count_range(rows: pa.Table, beside: pa.Table) -> pa.Table:
    """Nodes of one range of paths; those that neighbouring ranges have too carry a ``key``.

    Of a node in several ranges, the first one counts it as a child and takes off the words
    that one copy costs, so the figures of all ranges simply add up.
    """
    tree, paths = TernaryTree(), sorted(((_steps(p), i) for i, p in enumerate(rows["path"])), key=lambda x: x[0])
    n, first, ends = (rows[c].to_pylist() for c in ("n", "first", "ends"))
    last = {tree.insert(paths[k][0]): paths[k][1] for k in _median_order(len(paths))}
    keys: dict[int, bytes] = {}
    known = 0
    for side in ("before", "after"):
        if beside[side][0].is_valid:
            codes, so_far = [c for c, _ in _steps(beside[side][0])], hashlib.sha256()
            for node in tree.follow(codes):
                if node:
                    so_far.update(tree.code[node].to_bytes(8, "little"))
                keys[node] = so_far.digest()
        if side == "before":
            known = set(keys)
    size = len(tree.code)
    members, smallest = [0] * size, [None] * size
    for node, i in last.items():
        members[node], smallest[node] = n[i], first[i]
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        leaves[node] += not children[node] and node not in keys
        saved[node] += (members[node] - (node not in known)) * tree.words[node]
        above = tree.parent[node]
        if node:
            members[above] += members[node]
            smallest[above] = smallest[node] if smallest[above] is None else min(smallest[above], smallest[node])
            children[above] += node not in known
            leaves[above] += leaves[node]
            saved[above] += saved[node]
    # A child that only the range before counts still makes its parent no leaf: such parents have a key.
    return pa.table({
        "conv_id": smallest, "depth": tree.depth, "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends": pa.array([ends[last[i]] if i in last else None for i in range(size)], pa.string()),
        "key": pa.array([keys.get(i) for i in range(size)], pa.binary()),
        "parent_conv_id": pa.array([None if p < 0 or p in keys else smallest[p] for p in tree.parent], pa.int64()),
        "parent_key": pa.array([keys.get(p) for p in tree.parent], pa.binary())})


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per different start of the conversations in ``paths`` (see :func:`number_turns`).

    A node is the first ``depth`` turns of conversation ``conv_id``, the smallest that
    starts so; the root has depth 0 and no parent.  ``n_convs`` conversations start so, some
    of which may end there: ``ends_sha256`` is the SHA-256 of their ids in ascending order,
    joined by commas.  ``n_children`` longer starts by one turn and ``n_leaves`` starts that
    nothing continues lie below, and ``saved_tokens`` words are saved there by keeping each
    start once.  No conversations give no rows.  The numbers of one conversation's turns
    must fit in a row, at 16 bytes each.
    """
    different = stored(different_paths(paths), "different-paths")
    turns = different.agg(F.sum(F.size("path"))).first()[0] or 0
    ranged = different.repartitionByRange(turns // RANGE_TURNS + 1, "path").withColumn("range", F.spark_partition_id())
    ranged = stored(ranged, "path-ranges")
    # One row for each range.
    in_order = Window.orderBy("range")
    beside = (ranged.groupBy("range").agg(F.min("path").alias("lowest"), F.max("path").alias("highest"))
              .select("range", F.lag("highest").over(in_order).alias("before"), F.lead("lowest").over(in_order).alias("after")))
    nodes = stored(ranged.groupBy("range").cogroup(beside.groupBy("range")).applyInArrow(_count_range, _NODE), "trie-nodes")
    shared = nodes.where("key is not null").groupBy("key", "depth").agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends").alias("ends"), F.max("parent_conv_id").alias("parent_conv_id"), F.max("parent_key").alias("parent_key"))
    shared = stored(shared, "shared-nodes")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return nodes.where("key is null").unionByName(shared).join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "shared_parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
