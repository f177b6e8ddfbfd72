"""The tree of shared beginnings of conversations, from sharded double-array tries.

Conversations that begin with the same turns share a path from the root.  Turns
are reduced to 128-bit keys, conversations become paths of keys, and equal
paths one row.  Paths are sorted over all tasks, so a task holds conversations
with a common beginning.  It packs them block by block into a trie of two
arrays, BASE and CHECK, and walks through it to count each node.  Only the
nodes on the first and last path of a block can occur in another block too;
these few are merged over all blocks, however common a beginning is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import stage

BLOCK_TURNS = 500_000  # a block ends with the first path that brings it to so many turns
IDS_PER_ROW = 4_096  # conversations with equal turns travel in lists of at most so many ids
NOTHING = hashlib.sha256(b"").hexdigest()

NODE_TYPES = """block long, key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, gross long, once long, words long, total_words long, ends_sha256 string"""


class PackedTrie:
    """A trie in two arrays: the child of ``slot`` by id is ``base[slot] + id``, if ``check`` of it is ``slot``."""

    def __init__(self, paths: list[list[int]]):
        """``paths`` are distinct lists of ids in ascending order."""
        self.base, self.check, self.free = [0], [-1], 1
        self.slots = [0]  # in use, parents before their children
        todo = [(0, 0, len(paths), 0)]
        while todo:
            slot, at, to, depth = todo.pop()
            if at < to and len(paths[at]) == depth:
                at += 1  # this path ends here
            first = [i for i in range(at, to) if i == at or paths[i][depth] != paths[i - 1][depth]]
            if not first:
                continue
            ids = [paths[i][depth] for i in first]
            base = self.base[slot] = self._place(ids)
            for i, start, end in zip(ids, first, [*first[1:], to], strict=True):
                self.check[base + i] = slot
                self.slots.append(base + i)
                todo.append((base + i, start, end, depth + 1))

    def _place(self, ids: list[int]) -> int:
        """The first base that puts all of ``ids`` into free slots."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        at = self.free
        while any(at - ids[0] + i < len(self.check) and self.check[at - ids[0] + i] >= 0 for i in ids):
            at += 1
        more = at - ids[0] + ids[-1] + 1 - len(self.check)
        if more > 0:
            self.check += [-1] * more
            self.base += [0] * more
        return at - ids[0]

    def walk(self, path: list[int]) -> list[int]:
        """The slots along a path, the root first, as far as the trie holds it."""
        slots = [0]
        for i in path:
            to = self.base[slots[-1]] + i
            if not (0 < to < len(self.check) and self.check[to] == slots[-1]):
                break
            slots.append(to)
        return slots


def _block_nodes(block: int, keys: list[list[tuple[int, int]]], words: list[list[int]], n: list[int],
                 first_conv: list[int], ends: list[str]) -> list[tuple]:
    """Every node of a block as NODE_TYPES; ``key`` is null where no other block can hold the node."""
    number = {k: i for i, k in enumerate(sorted({k for path in keys for k in path}), 1)}
    paths = [[number[k] for k in path] for path in keys]
    trie = PackedTrie(paths)
    size = len(trie.check)
    depth, convs, smallest, own, digest = [0] * size, [0] * size, [0] * size, [0] * size, [None] * size
    for i, path in enumerate(paths):
        slots = trie.walk(path)
        for d, slot in enumerate(slots):
            smallest[slot] = min(smallest[slot], first_conv[i]) if convs[slot] else first_conv[i]
            convs[slot] += n[i]
            depth[slot] = d
            own[slot] = words[i][d - 1] if d else 0
        digest[slots[-1]] = ends[i]
    children, leaves, once = [0] * size, [0] * size, list(own)
    gross = [c * w for c, w in zip(convs, own, strict=True)]
    for slot in reversed(trie.slots[1:]):
        up = trie.check[slot]
        leaves[slot] += children[slot] == 0
        children[up] += 1
        leaves[up] += leaves[slot]
        gross[up] += gross[slot]
        once[up] += once[slot]
    leaves[0] += children[0] == 0
    shared, total = {}, {}
    for i in {0, len(paths) - 1}:
        read, so_far = hashlib.blake2b(digest_size=16), 0
        for d, slot in enumerate(trie.walk(paths[i])):
            if d:
                read.update(b"%d,%d;" % keys[i][d - 1])
                so_far += own[slot]
            shared[slot], total[slot] = read.digest(), so_far
    return [(block, shared.get(s), shared.get(up) if s else None, depth[s], smallest[s], smallest[up] if s else None,
             convs[s], children[s], leaves[s], gross[s], once[s], own[s], total.get(s), digest[s])
            for s in trie.slots for up in (trie.check[s],)]


def _nodes(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Nodes of a task's paths; rows come by path and then by ids, so equal paths follow each other."""
    names = [f.split()[0] for f in NODE_TYPES.split(",")]
    types = [{"long": pa.int64(), "binary": pa.binary(), "string": pa.string()}[f.split()[1]] for f in NODE_TYPES.split(",")]
    keys, words, n, first, read, turns, block = [], [], [], [], [], 0, 0

    def finish() -> pa.RecordBatch:
        rows = _block_nodes(block, keys, words, n, first, [r.hexdigest() for r in read])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          names=names)

    for batch in batches:
        for shard, a, b, w, count, conv_id, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            path = list(zip(a, b, strict=True))
            if keys and keys[-1] == path:
                n[-1] += count
                first[-1] = min(first[-1], conv_id)
                read[-1].update(b"," + ids.encode())
                continue
            if turns >= block_turns:
                yield finish()
                keys, words, n, first, read, turns = [], [], [], [], [], 0
            if not keys:
                block = max(block + 1, shard << 32)
            for column, value in ((keys, path), (words, w), (n, count), (first, conv_id),
                                  (read, hashlib.sha256(ids.encode()))):
                column.append(value)
            turns += len(path) + 1
    if keys:
        yield finish()


def _merge_shared(nodes: DataFrame) -> DataFrame:
    """One row per node that several blocks may hold.

    Conversations add up over blocks.  What counts once per node (words,
    children, leaves) was counted again in each later block for the part of its
    first path that the block before it ends with, and is taken off there.
    """
    by_key, by_block = Window.partitionBy("key").orderBy("block"), Window.partitionBy("block")
    before = F.lag("n_children").over(by_key)
    again = nodes.where("key is not null").withColumn("before", before) \
        .withColumn("seam", F.max(F.when(F.col("before").isNotNull(), F.col("depth"))).over(by_block)) \
        .withColumn("seam_words", F.max(F.when(F.col("before").isNotNull(), F.col("total_words"))).over(by_block)) \
        .withColumn("continued", F.coalesce(F.max(F.col("before") == 0).over(by_block), F.lit(False)).cast("int"))
    repeated = F.col("before").isNotNull().cast("int")
    return again.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"),
        F.sum(F.col("n_children") - repeated * F.coalesce(F.col("depth") < F.col("seam"), F.lit(False)).cast("int"))
        .alias("n_children"),
        F.sum(F.col("n_leaves") - repeated * F.col("continued")).alias("n_leaves"),
        F.sum(F.col("gross") - F.col("once") + F.when(
            F.col("before").isNotNull(), F.col("seam_words") - F.col("total_words") + F.col("words")).otherwise(0))
        .alias("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"))


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None,
                      block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and equal numbers by a hash of
    their content.  Null role or text counts as empty, repeated rows are turns
    of their own, and rows without a conv_id are left out.  ``conversations``
    (conv_id) may add conversations without turns, which end at the root.  No
    conversations give no rows.  The turns of one conversation must fit into a
    task's memory as keys of some 50 bytes.

    Returns conv_id (the smallest whose conversation begins so), depth,
    parent_conv_id, n_convs, n_children, n_leaves, saved_tokens (words that need
    not be read again if shared turns are kept) and ends_sha256 (over the ids of
    conversations that end here).
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), role, text).alias("b"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    paths = rows.where("conv_id is not null").groupBy("conv_id") \
        .agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .select("conv_id", F.transform("turns", lambda t: F.struct(t.a.alias("a"), t.b.alias("b"), t.words.alias("words")))
                .alias("path"))
    same = paths.groupBy("path", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("part")) \
        .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    sorted_paths = same.repartitionByRange("path").sortWithinPartitions("path", "part").select(
        F.spark_partition_id().cast("long"), F.col("path.a"), F.col("path.b"), F.col("path.words"),
        F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("conv_id"), F.array_join("ids", ",").alias("ids"))
    nodes, _ = stage(spark, sorted_paths.mapInArrow(partial(_nodes, block_turns=block_turns), NODE_TYPES), "conversation-nodes")
    shared = _merge_shared(nodes)
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    columns = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "parent_key"]
    return nodes.where("key is null").withColumn("saved_tokens", F.col("gross") - F.col("once")) \
        .select(*columns, "parent_conv_id").unionByName(shared.select(*columns), allowMissingColumns=True) \
        .join(parents, "parent_key", "left") \
        .select("conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), "n_convs",
                "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NOTHING)).alias("ends_sha256"))
