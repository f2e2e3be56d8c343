"""The trie of conversations: which openings they share, and what sharing them saves.

A node is an opening, the first d turns of one conversation or many. Openings are known
by 128-bit digests, each made from the one before and the next turn, so texts are read
once and then left behind.

Few nodes have very many turns below them: the root, and openings that a large share of
the conversations begin with. They are found first and stand in a small table. Every
conversation leaves this table at some node, and the subtrees that hang from it are small:
each is dealt whole to one task. There its nodes get slots from a minimal perfect hash, the
counts are scattered into flat arrays, and sums run up through the parents' slots, the
deepest nodes first. The table's own sums follow in the same way from those of the subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.groups import whole_groups
from postpulse.llm.shingles import mix
from postpulse.plans.workspace import materialize

#: Turns in one subtree at most, and conversations' turns that a task brings together before it counts them.
SUBTREE_TURNS = 100_000
#: Nodes of the table of large subtrees at most; if there are more, subtrees may grow.
TABLE_NODES = 100_000
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"

_PATHS = "conv_id long, high array<long>, low array<long>, size array<long>"
_NO_MEMBERS = hashlib.sha256().hexdigest()


class NodeTable:
    """A minimal perfect hash of different 128-bit digests: each has its own slot from 0 to n - 1.

    Digests that are alone at their place of a level get a slot there, the others go on to
    the next level. Slots hold the whole digest, so a digest that isn't in the table is told
    from those that are.
    """

    def __init__(self, high: np.ndarray, low: np.ndarray):
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        new = np.ones(len(high), bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        high, low = high[new], low[new]
        self.levels: list[np.ndarray] = []
        slots = np.zeros(len(high), np.int64)
        left, used = np.arange(len(high)), 0
        while len(left):
            size = 2 * len(left)
            place = self._place(high[left], low[left], len(self.levels), size)
            alone = np.bincount(place, minlength=size)[place] == 1
            level = np.full(size, -1)
            slots[left[alone]] = level[place[alone]] = used + np.arange(alone.sum())
            self.levels.append(level)
            left, used = left[~alone], used + alone.sum()
        self.high, self.low = np.zeros_like(high), np.zeros_like(low)
        self.high[slots], self.low[slots] = high, low

    @staticmethod
    def _place(high: np.ndarray, low: np.ndarray, level: int, size: int) -> np.ndarray:
        seeded = mix(high.astype(np.uint64) + np.uint64(level)) ^ low.astype(np.uint64)
        return (mix(seeded) % np.uint64(size)).astype(np.int64)

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """The slot of each digest, -1 for those that the table doesn't hold."""
        out = np.full(len(high), -1)
        for k, level in enumerate(self.levels):
            open_ = np.flatnonzero(out < 0)
            out[open_] = level[self._place(high[open_], low[open_], k, len(level))]
        known = out >= 0
        known[known] = (self.high[out[known]] == high[known]) & (self.low[out[known]] == low[known])
        return np.where(known, out, -1)


def sum_upwards(parent: np.ndarray, depth: np.ndarray, *values: np.ndarray) -> None:
    """Add to every node's values those of all nodes below it. ``parent`` is a slot, or -1."""
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        for own in values:
            np.add.at(own, parent[level], own[level])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, subtree_turns: int = SUBTREE_TURNS, table_nodes: int = TABLE_NODES) -> DataFrame:
    """Every node of the trie of ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first; turns with the same number follow in an
    order that their content sets. A null role or text is empty. Rows without a conv_id are
    left out. ``conversations`` may name more conversations (conv_id): those without a turn
    belong to the root. Other columns are ignored.

    A node is known by its smallest conversation and its depth. The result has one row per
    node: conv_id, depth, parent_conv_id (the parent's smallest conversation; null for the root),
    n_convs (conversations that begin so), n_children, n_leaves (nodes without children in its
    subtree, which includes itself), saved_bytes (bytes of text that are stored or computed
    once instead of once per conversation, over its subtree) and ends_sha256 (over the ids, ascending
    and joined by commas, of the conversations that end here). An empty table gives no rows.

    The digests of one conversation, 24 bytes a turn, must fit in a task's memory.
    """
    spark = turns.sparkSession
    paths = materialize(_paths(turns, conversations), "conversation-paths")
    large = _large_subtrees(paths, subtree_turns, table_nodes)
    if not len(large["conv_id"]):
        return spark.createDataFrame([], NODES)
    table = NodeTable(large["high"], large["low"])
    order = np.argsort(table.slots(large["high"], large["low"]))
    large = {name: values[order] for name, values in large.items()}
    shared = spark.sparkContext.broadcast((table, large["conv_id"]))

    def leave(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Where every path leaves the table: the slot of its last node there and the first node below."""
        for batch in batches:
            high, low, _, starts = _flat(batch)
            found = shared.value[0].slots(high, low)
            cut = np.add.reduceat((found >= 0).astype(np.int64), starts[:-1])
            below = starts[:-1] + cut
            subtree = np.where(below < starts[1:], high[np.minimum(below, len(high) - 1)], 0)
            added = [pa.array(cut), pa.array(found[below - 1]), pa.array(subtree, mask=below == starts[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, "cut", "above", "subtree"])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in whole_groups(batches, "subtree", subtree_turns, "high"):
            yield _measured(whole, shared.value[1])

    placed = materialize(paths.mapInArrow(leave, f"{_PATHS}, cut long, above long, subtree long"), "conversation-subtrees")
    below = placed.filter("subtree is not null").repartition("subtree").sortWithinPartitions("subtree")
    small = materialize(below.mapInArrow(measure, f"{NODES}, above long"), "conversation-nodes")

    slots = len(large["conv_id"])
    children, leaves, saved = np.zeros(slots, np.int64), np.zeros(slots, np.int64), (large["n_convs"] - 1) * large["size"]
    hanging = small.filter("above is not null").groupBy("above").agg(F.count("above"), F.sum("n_leaves"), F.sum("saved_bytes"))
    for slot, *sums in hanging.collect():
        for own, value in zip((children, leaves, saved), sums):
            own[slot] += value
    parent = table.slots(large["parent_high"], large["parent_low"])
    parent[large["depth"] == 0] = -1
    np.add.at(children, parent[parent >= 0], 1)
    leaves[children == 0] = 1
    sum_upwards(parent, large["depth"], leaves, saved)
    ends = dict(_digests_of_members(placed.filter("subtree is null").select("above", "conv_id")).collect())
    above = np.where(parent >= 0, large["conv_id"][parent], -1)
    columns = [large["conv_id"], large["depth"], above, large["n_convs"], children, leaves, saved]
    rows = [(*row[:2], row[2] if p >= 0 else None, *row[3:], ends.get(k, _NO_MEMBERS)) for k, (p, row) in enumerate(zip(parent, zip(*(c.tolist() for c in columns))))]
    return small.drop("above").union(spark.createDataFrame(rows, NODES))


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """The digests of every opening of each conversation, from the empty one on, and the bytes of its last text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    turn = F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))
    rows = turns.select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = rows.filter("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, sizes, found = batch.column("digests").to_pylist(), batch.column("sizes").to_pylist(), []
            for own in digests:
                last = bytes(16)
                found.append(last)
                for digest in own:
                    last = hashlib.blake2b(last + digest, digest_size=16).digest()
                    found.append(last)
            pairs = np.frombuffer(b"".join(found), "<i8").reshape(-1, 2)
            starts = pa.array(np.cumsum([0, *(len(own) + 1 for own in digests)]), pa.int32())
            flat = (pairs[:, 0], pairs[:, 1], np.array([x for own in sizes for x in (0, *own)], np.int64))
            lists = [pa.ListArray.from_arrays(starts, pa.array(np.ascontiguousarray(values))) for values in flat]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *lists], names=["conv_id", "high", "low", "size"])

    return ordered.select("conv_id", F.col("turns.digest").alias("digests"), F.col("turns.size").alias("sizes")).mapInArrow(chain, _PATHS)


def _flat(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """The values of a batch of paths one after the other, and where each path starts (one more entry at the end)."""
    high, low, size = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("high", "low", "size"))
    offsets = batch.column("high").offsets.to_numpy()
    return high, low, size, offsets - offsets[0]


def _large_subtrees(paths: DataFrame, subtree_turns: int, table_nodes: int) -> dict[str, np.ndarray]:
    """The root and all nodes with more than ``subtree_turns`` turns below them, counted once per conversation.

    At most ``table_nodes``: the bound is doubled until they are few enough.
    """
    node = F.transform(
        "high",
        lambda high, d: F.struct(
            high.alias("high"), F.get("low", d).alias("low"), F.get("size", d).alias("size"), d.cast("long").alias("depth"),
            F.get("high", d - 1).alias("parent_high"), F.get("low", d - 1).alias("parent_low"), (F.size("high") - d).alias("turns"),
        ),
    )
    same = [F.min(c).alias(c) for c in ("size", "depth", "parent_high", "parent_low", "conv_id")]
    nodes = paths.select("conv_id", F.inline(node)).groupBy("high", "low").agg(*same, F.count("conv_id").alias("n_convs"), F.sum("turns").alias("turns"))
    large = materialize(nodes.filter((F.col("turns") > subtree_turns) | (F.col("depth") == 0)), "conversation-table")
    while (kept := large.filter((F.col("turns") > subtree_turns) | (F.col("depth") == 0))).count() > table_nodes:
        subtree_turns *= 2
    rows = kept.fillna(0).collect()
    return {c: np.array([row[c] for row in rows], np.int64) for c in kept.columns}


def _measured(batch: pa.RecordBatch, table_conv: np.ndarray) -> pa.RecordBatch:
    """The nodes of whole subtrees. ``above`` is the slot of the parent in the table of large subtrees, for their topmost nodes."""
    high, low, size, starts = _flat(batch)
    conv_id, cut, above = (batch.column(c).to_numpy() for c in ("conv_id", "cut", "above"))
    lengths = np.diff(starts)
    conv = np.repeat(np.arange(len(lengths)), lengths)
    depth = np.arange(len(high)) - starts[conv]
    below = depth >= cut[conv]
    table = NodeTable(high[below], low[below])
    slot = np.full(len(high), -1)
    slot[below] = table.slots(high[below], low[below])
    n = len(table.high)
    at = slot[below]
    n_convs, first = np.bincount(at, minlength=n), np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, at, conv_id[conv[below]])
    node_depth, saved, parent, top = (np.zeros(n, np.int64) for _ in range(4))
    node_depth[at], saved[at], parent[at], top[at] = depth[below], size[below], slot[np.flatnonzero(below) - 1], above[conv[below]]
    parent[at[depth[below] == cut[conv[below]]]] = -1
    saved *= n_convs - 1
    children = np.bincount(parent[parent >= 0], minlength=n)
    leaves = (children == 0).astype(np.int64)
    sum_upwards(parent, node_depth, leaves, saved)
    ends = np.full(n, _NO_MEMBERS, object)
    last = slot[starts[1:] - 1]
    order = np.lexsort((conv_id, last))
    for own in np.split(order, np.flatnonzero(np.diff(last[order])) + 1):
        ends[last[own[0]]] = hashlib.sha256(",".join(map(str, conv_id[own].tolist())).encode()).hexdigest()
    columns = [first, node_depth, np.where(parent >= 0, first[parent], table_conv[top]), n_convs, children, leaves, saved]
    names = [field.split()[0] for field in f"{NODES}, above long".split(", ")]
    return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(ends, pa.string()), pa.array(top, mask=parent >= 0)], names=names)


def _digests_of_members(members: DataFrame) -> DataFrame:
    """SHA-256 over the ascending ids, joined by commas, of each node in ``members`` (above, conv_id).

    Sorted runs of ids are joined in many tasks; the last step reads only these pieces, in order, and holds one at a time.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, ids = batch.column("above").to_numpy(), batch.column("conv_id").to_numpy()
            runs = np.split(np.arange(len(ids)), np.flatnonzero(np.diff(node)) + 1) if len(ids) else []
            rows = [(int(node[run[0]]), int(ids[run[0]]), ",".join(map(str, ids[run].tolist()))) for run in runs]
            yield pa.RecordBatch.from_pylist([dict(zip(("above", "first", "ids"), row)) for row in rows], schema=pieces)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running, done = None, None, []
        for batch in batches:
            for row in batch.to_pylist():
                if row["above"] == node:
                    running.update(b",")
                else:
                    if running:
                        done.append({"above": node, "ends": running.hexdigest()})
                    node, running = row["above"], hashlib.sha256()
                running.update(row["ids"].encode())
        if running:
            done.append({"above": node, "ends": running.hexdigest()})
        yield pa.RecordBatch.from_pylist(done, schema=pa.schema([("above", pa.int64()), ("ends", pa.string())]))

    pieces = pa.schema([("above", pa.int64()), ("first", pa.int64()), ("ids", pa.string())])
    joined = members.repartitionByRange("above", "conv_id").sortWithinPartitions("above", "conv_id").mapInArrow(join, "above long, first long, ids string")
    return joined.repartition("above").sortWithinPartitions("above", "first").mapInArrow(digest, "above long, ends string")
