"""Near-duplicate documents: a similarity join on shingles with a MinHash forest.

A document's MinHash values are dealt to several trees, each of which files it under
prefixes of its values. Documents that share a long prefix are very similar; the prefix
is shortened until documents at the threshold meet in some tree with the wanted recall.
What already hangs together isn't compared again: only pairs from different classes go
on, and each is verified on the exact sets of shingles. Once the classes stand, all pairs
inside each class are compared to count the links of every document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postpulse.llm.components import connected_components
from postpulse.llm.shingles import mix, shingle_hashes, shingle_sets, word_hashes
from postpulse.plans.workspace import materialize

#: Share of common shingles (Jaccard) from which two documents are near duplicates.
SIMILARITY = 0.8
TREES = 20
LONGEST_PREFIX = 8
SHORTER_BY = 2
#: Share of the pairs at exactly the threshold that must meet; more similar pairs meet more often.
RECALL = 0.995
#: Members of a class that are compared with each other at once: bytes of their shingles, each with some more for its row.
BLOCK_BYTES = 2 << 20
ROW_BYTES = 512

_rng = np.random.default_rng(4242)
_MULTIPLIERS = _rng.integers(1, 2**63, (TREES, LONGEST_PREFIX), dtype=np.uint64) | np.uint64(1)
_PLACE = _rng.integers(1, 2**63, LONGEST_PREFIX, dtype=np.uint64) | np.uint64(1)


def prefix_lengths(similarity: float, recall: float = RECALL) -> list[int]:
    """Prefix lengths from the longest to the first that reaches the recall."""
    lengths = [LONGEST_PREFIX]
    while lengths[-1] > 1 and 1 - (1 - similarity ** lengths[-1]) ** TREES < recall:
        lengths.append(max(1, lengths[-1] - SHORTER_BY))
    return lengths


def prefixes(texts: list[str | None], lengths: list[int]) -> tuple[np.ndarray, list[bytes | None]]:
    """For each text a key per prefix length and tree, and a fingerprint of its words (None without words)."""
    words, first = word_hashes(texts)
    hashes, bounds = shingle_hashes(words, first)
    full = np.flatnonzero(np.diff(bounds))
    keys = np.zeros((len(texts), len(lengths), TREES), np.int64)
    if len(full):
        for tree in range(TREES):
            path = np.full(len(full), tree + 1, np.uint64)
            for depth in range(LONGEST_PREFIX):
                smallest = np.minimum.reduceat((hashes * _MULTIPLIERS[tree, depth]) >> np.uint64(32), bounds[:-1][full])
                path += smallest * _PLACE[depth]
                if depth + 1 in lengths:
                    keys[full, lengths.index(depth + 1), tree] = mix(path).view(np.int64)
    marks = [hashlib.blake2b(words[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(first, first[1:])]
    return keys.reshape(len(texts), -1), marks


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, count_links: bool = True) -> DataFrame:
    """The class of near duplicates of every row of ``docs`` (doc_id, text).

    Two documents are linked if at least ``similarity`` of their five-word shingles are
    common (Jaccard); case and punctuation don't count. A class is all that hangs together
    by links. Returns doc_id, class_id (the smallest doc_id of the class), class_size
    (rows) and n_links: how many other texts of the class the document's text is linked to,
    where texts of the same words are one. Counting compares all pairs of a class;
    without ``count_links`` that is left out, and so is n_links.

    Null texts and texts without words are classes of their own, as are rows with a null
    doc_id. Rows that repeat a doc_id count as one document. An empty table gives no rows.
    """
    lengths = prefix_lengths(similarity)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                keys, marks = prefixes(batch.column("text").to_pylist(), lengths)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(marks, pa.binary()), lists], names=["doc_id", "words", "keys"])

    signed = materialize(docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, words binary, keys array<long>"), "signatures")
    comparable = signed.filter("doc_id is not null and words is not null")
    # texts of the same words are one node, named after the smallest doc_id
    nodes = comparable.groupBy("words").agg(F.min(F.struct("doc_id", "keys")).alias("first")).select("words", "first.*")
    nodes = materialize(nodes.withColumnRenamed("doc_id", "node"), "nodes")

    def filed(level: int) -> DataFrame:
        own = F.slice("keys", 1 + level * TREES, TREES)
        return nodes.select("node", F.explode(own).alias("key"))

    last = len(lengths) - 1
    shared = filed(last).groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).filter("low < high")
    candidates = filed(last).join(shared, "key").select(F.col("node").alias("doc_id")).distinct()
    sets = materialize(_shingle_sets(docs.join(candidates, "doc_id", "left_semi")), "shingle-sets")

    classes = links = None
    for level, leader in [*((k, F.min) for k in range(len(lengths))), (last, None)]:
        entries = filed(level)
        if classes is None:
            entries = entries.withColumn("class", F.col("node"))
        else:
            entries = entries.join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
        open_keys = entries.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
        entries = materialize(entries.join(open_keys.select("key"), "key"), "open-entries")
        if leader:
            # first each document is compared with one other of those it meets, which connects most of a large class
            named = entries.groupBy("key").agg(leader(F.struct("node", "class")).alias("leader"))
            met = entries.join(named, "key").filter("class <> leader.class").select("node", F.col("leader.node").alias("other"))
        else:
            # then whatever still meets documents of other classes is compared with all that it could be linked to
            met = _sharing_rare_shingles(entries.select("node", "class").distinct(), sets, similarity)
        pairs = met.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct()
        found = materialize(_verified(pairs, sets, similarity), "links")
        links = found if links is None else links.union(found)
        classes = connected_components(links).select("node", F.col("component").alias("class"))

    named = nodes.select("words", "node").join(classes, "node", "left")
    columns = [F.coalesce("class", "node").alias("class_id")]
    if count_links:
        named = named.join(_link_counts(classes, sets, similarity), "node", "left")
        columns.append(F.coalesce("n_links", F.lit(0)).alias("n_links"))
    placed = signed.select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("words")).alias("words")).join(named.select("words", *columns), "words", "left")
    columns = [F.coalesce("n_links", F.lit(0)).alias("n_links")] if count_links else []
    placed = materialize(placed.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), *columns), "near-duplicates")
    sizes = placed.groupBy("class_id").agg(F.count(F.lit(1)).alias("class_size"))
    return placed.join(sizes, "class_id", "left").select(
        "doc_id", "class_id", F.coalesce("class_size", F.lit(1)).alias("class_size"), *(["n_links"] if count_links else [])
    )


def _link_counts(classes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """How many others of its class each node of ``classes`` (node, class) is linked to: node, n_links.

    The members of a large class are dealt to blocks, and every two blocks are a group of
    their own, so many tasks share the pairs of one class.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first, second in _block_pairs(batches):
            nodes, linked = _linked(first, second or first, similarity)
            if second:
                found = [(nodes[0], linked.sum(1)), (nodes[1], linked.sum(0))]
            else:
                np.fill_diagonal(linked, False)
                found = [(nodes[0], linked.sum(1))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found)], names=["node", "n_links"])

    members = classes.join(sets, "node")
    weight = F.sum(F.length("shingles") + ROW_BYTES)
    large = members.groupBy("class").agg(F.ceil(weight / BLOCK_BYTES).alias("blocks")).filter("blocks > 1")
    pairs = (
        members.join(F.broadcast(large), "class", "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("class", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "node", "shingles")
    )
    pairs = pairs.repartition("class", "low", "high").sortWithinPartitions("class", "low", "high", "block", "node")
    return pairs.mapInArrow(count, "node long, n_links long").groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    """The members (node, shingles) of every two blocks of a sorted partition; the second list is empty for a block with itself."""
    key, blocks = None, ([], [])
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("class", "low", "high", "block", "node"))
        for *own, block, node, shingles in zip(*columns, batch.column("shingles")):
            if own != key:
                if key:
                    yield blocks
                key, blocks = own, ([], [])
            blocks[block != own[1]].append((node, np.frombuffer(shingles.as_buffer(), np.uint64)))
    if key:
        yield blocks


def _linked(first: list, second: list, similarity: float) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct nodes of both lists, and which of the first are linked to which of the second."""
    left, right = (np.array([len(x) for _, x in own]) for own in (first, second))
    names, place = np.unique(np.concatenate([x for _, x in first + second]), return_inverse=True)
    own, other = place[: left.sum()], place[left.sum() :]
    ends, begins = np.cumsum(left), np.cumsum(right) - right
    linked = np.zeros((len(first), len(second)), bool)
    held = np.zeros(len(names), np.int32)
    for k, (size, end) in enumerate(zip(left, ends)):
        held[own[end - size : end]] = 1
        common = np.add.reduceat(held[other], begins)
        linked[k] = (common >= similarity * (size + right - common)) & (common > 0)
        held[own[end - size : end]] = 0
    # rows that repeat a doc_id stand next to each other and are one node
    nodes = [np.array([node for node, _ in x]) for x in (first, second)]
    starts = [np.flatnonzero(np.append(True, x[1:] != x[:-1])) for x in nodes]
    linked = np.logical_or.reduceat(np.logical_or.reduceat(linked, starts[0], axis=0), starts[1], axis=1)
    return [x[at] for x, at in zip(nodes, starts)], linked


def _shingle_sets(docs: DataFrame) -> DataFrame:
    """The distinct shingle hashes of each text, sorted, as little-endian 64-bit integers."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                sets = [own.tobytes() for own in shingle_sets(batch.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(collect, "node long, shingles binary")


def _sharing_rare_shingles(nodes: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of ``nodes`` (node, class) from different classes that can be similar enough, none left out.

    If two sets have that much in common, they share one of the rarest shingles of each:
    of n shingles, those beyond the first (1 - similarity) * n can't make up for it. What
    a document has to itself ranks first there, so a group with much text in common and
    too much of its own doesn't give all its pairs.
    """

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                own = [np.frombuffer(v.as_buffer(), np.int64) for v in batch.column("shingles")]
                sizes = [len(x) for x in own]
                columns = [np.repeat(batch.column(c).to_numpy(), sizes) for c in ("node", "class")]
                columns += [np.repeat(sizes, sizes), np.concatenate(own)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["node", "class", "size", "shingle"])

    shingles = nodes.join(sets, "node").select("node", "class", "shingles").mapInArrow(unpack, "node long, class long, size long, shingle long")
    shingles = materialize(shingles, "open-shingles")
    counts = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("count"))
    rarest = Window.partitionBy("node").orderBy("count", "shingle")
    rare = (
        shingles.join(counts, "shingle")
        .withColumn("rank", F.row_number().over(rarest))
        .filter(F.col("rank") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-9) + 1)
    )
    shared = rare.groupBy("shingle").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low < high")
    # From the first shingle in common on, what is left of both must suffice for the similarity. So a set can meet
    # others up to a certain size only. It is filed under the band of its own size if it can meet one as large as
    # itself, and it looks for such sets in all bands up to its size that it can meet.
    left = F.col("size") - F.col("rank") + 1
    share = similarity / (1 + similarity)
    rare = materialize(rare.join(shared.select("shingle"), "shingle").select("shingle", "node", "class", "size", left.alias("left")), "rare-shingles")
    largest = F.least("size", F.floor(F.col("left") / share - F.col("size") + 1e-6))
    smallest = F.ceil(F.col("size") * similarity - 1e-6)
    looking = rare.filter(largest >= smallest).withColumn("band", F.explode(F.sequence(_size_band(smallest), _size_band(largest))))
    filed = rare.filter(F.col("left") >= 2 * share * F.col("size") - 1e-6).withColumn("band", _size_band(F.col("size")))
    other = filed.select("shingle", "band", *(F.col(c).alias(f"other_{c}") for c in ("node", "class", "size", "left")))
    needed = share * (F.col("size") + F.col("other_size")) - 1e-6
    possible = (F.col("class") != F.col("other_class")) & (F.col("other_size") <= F.col("size")) & (F.least("left", "other_left") >= needed)
    return looking.join(other, ["shingle", "band"]).filter(possible).select("node", F.col("other_node").alias("other"))


def _size_band(size: Column) -> Column:
    """Sizes that differ by less than a twentieth or so share a band."""
    return F.floor(F.log(size.cast("double")) / math.log(1.05)).cast("int")


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose sets of shingles are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                low, high = sorted((len(x), len(y)))
                common = len(np.intersect1d(x, y, assume_unique=True)) if low >= similarity * high else 0
                keep.append(common >= similarity * (len(x) + len(y) - common) and common > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left, right = (sets.select(F.col("node").alias(n), F.col("shingles").alias(s)) for n, s in (("a", "left"), ("b", "right")))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long").distinct()
