"""Near duplicates among embeddings: a neighbour graph, refined until an audit finds nothing missing.

The first neighbours come from sorting the vectors by the sides of random planes on which
they lie, and comparing those that stand together. Then the neighbours of each vector are
compared with each other, since neighbours of neighbours are often neighbours. Pairs that are
similar enough are links and join vectors to components. A sample of vectors, compared with
all others, tells what share of the links leads out of a component; while it is too large, more planes
and more rounds follow.

A neighbour list only has to hold a component together. How many links a vector has is
counted afterwards inside its component, block against block; blocks so narrow and so close
that all of their pairs are links, or so far apart that none is, are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.llm.components import connected_components
from postpulse.llm.groups import whole_groups
from postpulse.llm.vectors import common_length, usable
from postpulse.plans.workspace import materialize

#: Neighbours on a list; a list full of links may grow to four times as many.
NEIGHBOURS = 8
#: Sorted orders per round, planes per order, and rounds of comparing neighbours' neighbours after them.
ORDERS = 6
PLANES = 40
REFINEMENTS = 1
#: Rows that stand together and are compared.
TOGETHER = 256
#: Vectors that are compared with all others, and the share of their links that must lie inside components.
AUDITED = 1000
RECALL = 0.99
#: Vectors of a component in one block when links are counted.
BLOCK = 2000

_PAIRS = "node long, other long, cosine double"


def near_duplicate_vectors(vectors: DataFrame, column: str = "embedding", threshold: float = 0.9, block: int = BLOCK) -> DataFrame:
    """Every row of ``vectors`` (vec_id, ``column``) with its links to vectors of a cosine of ``threshold`` or more.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id that
    links lead to, its own included) and kept (true for the row that names the component).
    Vectors that are null, zero, of another length than most, or that hold null, infinite or
    undefined entries link with nothing. Rows that repeat a vec_id count each; a null vec_id never
    names a component of others. Other columns are ignored. An empty table gives no rows.
    """
    stored = materialize(vectors.select(F.monotonically_increasing_id().alias("node"), "vec_id", F.col(column).alias("vector")), "vectors")
    length = common_length(stored)
    fits = usable(F.col("vector")) & (F.size("vector") == length) & F.exists("vector", lambda x: x != 0)
    nodes = stored.filter(fits).select("node", "vector")
    joined = _components(nodes, length, threshold)
    named = stored.select("node", "vec_id", "vector").join(joined, "node")
    members = materialize(named, "vector-components")
    components = members.groupBy("component").agg(F.min("vec_id").alias("component_id"), F.count("node").alias("size"))
    links = _count_links(members.join(components, "component"), threshold, block)
    found = members.select("node", "component").join(components.drop("size"), "component").join(links, "node", "left")
    own = F.coalesce("component_id", "vec_id")
    return stored.select("node", "vec_id").join(found, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), own.alias("component_id"), own.eqNullSafe(F.col("vec_id")).alias("kept")
    )


def _unit(batch: pa.RecordBatch) -> np.ndarray:
    """The vectors of a batch in double precision, scaled to length 1. Scaling by the largest entry first keeps squares in range."""
    flat = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    values = flat.reshape(batch.num_rows, -1)
    values = values / np.abs(values).max(1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _components(nodes: DataFrame, length: int, threshold: float) -> DataFrame:
    """The component of every node that has a link: node, component."""
    lists = missed = None
    seed = 0
    while True:
        lists = _refined(nodes, _first_neighbours(nodes, length, seed), lists, threshold)
        links = lists.filter(F.col("cosine") >= threshold).select(F.col("node").alias("a"), F.col("other").alias("b"))
        links = links.union(missed) if missed else links
        joined = connected_components(links)
        missed, share = _audit(nodes.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node")), threshold)
        if share <= 1 - RECALL:
            return connected_components(links.union(missed)) if share else joined
        seed += 1


def _first_neighbours(nodes: DataFrame, length: int, seed: int) -> DataFrame:
    """Neighbours from ``ORDERS`` sorted orders. Vectors on the same side of every plane stand in an arbitrary order."""
    planes = np.random.default_rng(seed).normal(size=(length, ORDERS * PLANES)) if length else np.zeros((0, 0))
    shared = nodes.sparkSession.sparkContext.broadcast(planes)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                sides = (_unit(batch) @ shared.value > 0).reshape(-1, ORDERS, PLANES)
                codes = sides @ (1 << np.arange(PLANES, dtype=np.int64)[::-1])
                for k in range(ORDERS):
                    yield pa.RecordBatch.from_arrays([pa.array(codes[:, k] + (k << PLANES)), *batch.columns], names=["place", "node", "vector"])

    return _compare(nodes.mapInArrow(place, f"place long, node long, vector {nodes.schema['vector'].dataType.simpleString()}"), seed)


def _compare(rows: DataFrame, seed: int = 0) -> DataFrame:
    """The most similar others of each node among the rows (place, node, vector) that stand together in the order of ``place``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, TOGETHER):
                batch = whole.slice(at, TOGETHER)
                node, first = np.unique(batch.column("node").to_numpy(), return_index=True)
                if len(node) > 1:
                    unit = _unit(batch)[first]
                    cosine = unit @ unit.T
                    np.fill_diagonal(cosine, -2)
                    best = np.argpartition(-cosine, min(NEIGHBOURS, len(node) - 1) - 1)[:, : min(NEIGHBOURS, len(node) - 1)]
                    columns = [np.repeat(node, best.shape[1]), node[best].ravel(), np.take_along_axis(cosine, best, 1).ravel()]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "other", "cosine"])

    salted = rows.withColumn("salt", F.xxhash64("node", F.lit(seed), "place"))
    return salted.repartitionByRange("place", "salt").sortWithinPartitions("place", "salt").select("node", "vector").mapInArrow(compare, _PAIRS)


def _refined(nodes: DataFrame, found: DataFrame, lists: DataFrame | None, threshold: float) -> DataFrame:
    """Neighbour lists from the pairs ``found`` and earlier lists, after comparing neighbours of neighbours."""
    for k in range(REFINEMENTS + 1):
        if k:
            ends = lists.select(F.col("node").alias("place"), F.col("other").alias("node"))
            around = ends.union(ends.select("node", "place")).distinct()
            found = _compare(around.join(nodes, "node").select("place", "node", "vector"))
        pairs = (found.union(lists) if lists else found).groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
        order = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("cosine"), "other"))
        best = pairs.withColumn("k", order).filter(F.col("k") <= 4 * NEIGHBOURS)
        lists = materialize(best.filter((F.col("k") <= NEIGHBOURS) | (F.col("cosine") >= threshold)).drop("k"), "neighbours")
    return lists


def _audit(nodes: DataFrame, threshold: float) -> tuple[DataFrame, float]:
    """Compare a sample with all of ``nodes`` (node, vector, component): links between components, and their share of all links."""
    sample = nodes.orderBy(F.xxhash64("node")).limit(AUDITED).toArrow().combine_chunks().to_batches()
    shared = nodes.sparkSession.sparkContext.broadcast([(_unit(b), b.column("node").to_numpy(), b.column("component").to_numpy()) for b in sample])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            for unit, node, component in shared.value:
                own, joined = batch.column("node").to_numpy(), batch.column("component").to_numpy()
                a, b = np.nonzero((unit @ _unit(batch).T >= threshold) & (node[:, None] != own))
                lost = component[a] != joined[b]
                # one link is enough to join two components
                _, first, count = np.unique(np.stack([component[a], joined[b], lost]), axis=1, return_index=True, return_counts=True)
                columns = [node[a[first]], own[b[first]], count, lost[first]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["a", "b", "links", "lost"])

    seen = materialize(nodes.mapInArrow(compare, "a long, b long, links long, lost boolean"), "audited-links")
    links, lost = seen.agg(F.sum("links"), F.sum(F.when(F.col("lost"), F.col("links")))).first()
    return seen.filter("lost").select("a", "b"), (lost or 0) / (links or 1)


def _count_links(members: DataFrame, threshold: float, block: int) -> DataFrame:
    """Links of every node of ``members`` (node, vector, component, size): node, n_links."""
    blocks = F.ceil(F.col("size") / block)
    dealt = members.withColumn("part", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    large = dealt.filter(F.col("size") > block)
    near = materialize(_near_blocks(large, threshold), "near-blocks")
    with_near = dealt.select("node", "vector", "component", "part").join(near, ["component", "part"], "left")
    partner = F.explode(F.coalesce("compared", F.array("part"))).alias("partner")
    pairs = with_near.select("node", "vector", "component", "part", partner).select(
        "node", "vector", "component", "part", F.least("part", "partner").alias("low"), F.greatest("part", "partner").alias("high")
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "pair", TOGETHER):
            node, component, part, low, high = (batch.column(c).to_numpy() for c in ("node", "component", "part", "low", "high"))
            unit, n_links = _unit(batch), np.zeros(len(node), np.int64)
            for at in range(0, len(node), 1000):
                own = slice(at, at + 1000)
                linked = unit[own] @ unit.T >= threshold
                for name in (component, low, high):
                    linked &= name[own, None] == name
                linked &= (part[own, None] != part) | (low == high)
                n_links[own] = linked.sum(1) - (linked[np.arange(len(linked)), np.arange(len(linked)) + at])
            yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(n_links)], names=["node", "n_links"])

    keyed = pairs.withColumn("pair", F.xxhash64("component", "low", "high")).repartition("pair").sortWithinPartitions("pair")
    compared = keyed.mapInArrow(count, "node long, n_links long")
    whole = with_near.filter("linked > 0").select("node", F.col("linked").alias("n_links"))
    return compared.union(whole).groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _near_blocks(members: DataFrame, threshold: float) -> DataFrame:
    """For every block of large components: ``linked``, members of blocks that are linked as a whole, and ``compared``, the blocks to compare with.

    Angles obey the triangle inequality: the widest possible angle between two blocks is the
    one between their centres plus the largest ones inside them.
    """
    widest = float(np.arccos(threshold))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches, "key", TOGETHER):
            unit = _unit(batch)
            names = np.stack([batch.column("component").to_numpy(), batch.column("part").to_numpy()])
            blocks, which, count = np.unique(names, axis=1, return_inverse=True, return_counts=True)
            centre = np.zeros((len(count), unit.shape[1]))
            np.add.at(centre, which.ravel(), unit)
            centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-300)
            radius = np.zeros(len(count))
            np.maximum.at(radius, which.ravel(), np.arccos(np.clip((unit * centre[which.ravel()]).sum(1), -1, 1)))
            columns = [pa.array(blocks[0]), pa.array(blocks[1].astype(np.int32)), pa.array(centre.tolist()), pa.array(radius), pa.array(count)]
            yield pa.RecordBatch.from_arrays(columns, names=["component", "part", "centre", "radius", "count"])

    def relate(group: pd.DataFrame) -> pd.DataFrame:
        centre, radius, count = np.stack(group["centre"]), group["radius"].to_numpy(), group["count"].to_numpy()
        linked, compared = [], []
        for k in range(len(group)):
            apart = np.arccos(np.clip(centre @ centre[k], -1, 1))
            inner = apart + radius + radius[k] < widest - 1e-6
            linked.append(int(count[inner].sum() - inner[k]))
            compared.append(group["part"].to_numpy()[~inner & (apart - radius - radius[k] < widest + 1e-6)].tolist())
        return pd.DataFrame({"component": group["component"], "part": group["part"], "linked": linked, "compared": compared})

    keyed = members.select("vector", "component", "part", F.xxhash64("component", "part").alias("key"))
    blocks = keyed.repartition("key").sortWithinPartitions("key").mapInArrow(measure, "component long, part int, centre array<double>, radius double, count long")
    return blocks.groupBy("component").applyInPandas(relate, "component long, part int, linked long, compared array<int>")
