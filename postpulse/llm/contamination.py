"""Finds benchmark items inside the documents of a corpus.

Search by containment: items are dealt into size classes, and for each class the
documents are seen through overlapping windows little longer than its items. An item
that stands in a document fills most of one window, so they share a MinHash value
with near certainty, however long the document is. Every candidate is then checked
exactly: the share of the item's shingles that the whole document holds.

The items are the small side. Tasks index them in blocks of bounded size and store these.
One block at a time is then sent to the tasks that read the documents; the documents are
never shuffled.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.llm.shingles import shingle_hashes, shingle_sets, word_hashes
from postpulse.plans.workspace import materialize

#: Share of an item's shingles that a document must hold.
CONTAINMENT = 0.8
#: MinHash functions. A window holds a contained item with a similarity of at least 0.3, so 24 of them miss 1 in 5000.
HASHES = 24
#: Windows are made of so many blocks, of a quarter of the largest item of their class each.
_WINDOW_BLOCKS = 5
#: Bytes of text in the items that are searched for at once; a longer item is a block of its own.
BLOCK_BYTES = 16 << 20
FOUND = "array<struct<item_id: bigint, containment: double>>"

_rng = np.random.default_rng(77)
_MULTIPLIERS = _rng.integers(1, 2**63, HASHES, dtype=np.uint64) | np.uint64(1)


def _values(hashes: np.ndarray, k: int) -> np.ndarray:
    return ((hashes * _MULTIPLIERS[k]) >> np.uint64(32)).astype(np.uint32)


class ItemIndex:
    """MinHash values of a block of items by size class, with their shingles for the exact check."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.ids = ids
        self.sets = shingle_sets(texts)
        self.classes: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        by_class: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            if len(own):
                by_class.setdefault(max(2, int(np.ceil(np.log2(len(own))))), []).append(i)
        for size, items in by_class.items():
            tables = []
            for k in range(HASHES):
                values = np.array([_values(self.sets[i], k).min() for i in items], np.uint32)
                order = np.argsort(values, kind="stable")
                seen = np.zeros(1 << 16, bool)
                seen[values & 0xFFFF] = True
                tables.append((values[order], np.array(items)[order], seen))
            self.classes[size] = tables

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, float]]:
        """Text number, item number and containment of every item that a text holds."""
        hashes, bounds = shingle_hashes(*word_hashes(texts))
        if not len(hashes):
            return
        pairs = [self._candidates(hashes, bounds, size, tables) for size, tables in self.classes.items()]
        pairs = np.unique(np.concatenate([np.zeros((0, 2), np.int64), *pairs]), axis=0)
        last, own = -1, None
        for text, item in pairs.tolist():
            if text != last:
                last, own = text, np.unique(hashes[bounds[text] : bounds[text + 1]])
            share = float(np.isin(self.sets[item], own, assume_unique=True).mean())
            yield text, item, share

    @staticmethod
    def _candidates(hashes: np.ndarray, bounds: np.ndarray, size: int, tables: list) -> np.ndarray:
        """Pairs of text and item with a window and an item of the class that share a MinHash value."""
        step = 1 << (size - 2)
        counts = np.diff(bounds)
        blocks = -(-counts // step)
        first = np.concatenate([[0], np.cumsum(blocks)])
        text = np.repeat(np.arange(len(counts)), blocks)
        starts = bounds[:-1][text] + (np.arange(first[-1]) - first[:-1][text]) * step
        found = []
        for k, (values, items, seen) in enumerate(tables):
            window = np.minimum.reduceat(_values(hashes, k), starts)
            single = window.copy()
            for ahead in range(1, _WINDOW_BLOCKS):
                same = text[ahead:] == text[:-ahead]
                np.minimum(window[:-ahead], single[ahead:], out=window[:-ahead], where=same)
            hit = np.flatnonzero(seen[window & 0xFFFF])
            low, high = np.searchsorted(values, window[hit], "left"), np.searchsorted(values, window[hit], "right")
            n = high - low
            at = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            found.append(np.unique(np.stack([np.repeat(text[hit], n), items[at]], 1), axis=0))
        return np.unique(np.concatenate(found), axis=0)


def item_searches(items: DataFrame, containment: float = CONTAINMENT) -> Iterator[Callable[[Column], Column]]:
    """For each block of ``items`` (item_id, text) a function from a text column to the items that each text holds.

    The column it gives is an array of item_id and containment, the share of the item's
    five-word shingles found in the text, where that is at least ``containment``. Case and
    punctuation don't count. An item of fewer than five words matches only a text of the
    same words; null and empty texts match nothing. Without items there is no function.

    Use each function, and store what it gives, before taking the next one: its index
    leaves the tasks then.
    """
    spark = items.sparkSession
    usable = items.select("item_id", "text").filter("text is not null")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spread = usable.repartition(1 + size // BLOCK_BYTES)
    blocks = materialize(spread.mapInArrow(_index_blocks, "index binary"), "item-blocks")
    for row in blocks.toLocalIterator():
        index = spark.sparkContext.broadcast(pickle.loads(row["index"]))
        yield _search(index, containment)
        index.unpersist()


def _index_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def index(ids: list[int], texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([pickle.dumps(ItemIndex(ids, texts))], pa.binary())], names=["index"])

    ids, texts, held = [], [], 0
    for batch in batches:
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
            if ids and held + len(text) > BLOCK_BYTES:
                yield index(ids, texts)
                ids, texts, held = [], [], 0
            ids.append(item)
            texts.append(text)
            held += len(text)
    if ids:
        yield index(ids, texts)


def _search(index: Broadcast, containment: float) -> Callable[[Column], Column]:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        found: list[list[dict]] = [[] for _ in range(len(texts))]
        for at in range(0, len(texts), 500):
            for text, item, share in index.value.search(texts.slice(at, 500).to_pylist()):
                if share >= containment:
                    found[at + text].append({"item_id": index.value.ids[item], "containment": share})
        return pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

    return search


def find_contamination(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) that holds an item, as ``item_searches`` tells it.

    Returns doc_id, item_id and containment. Repeated rows are reported each; an empty
    table on either side gives no rows.
    """
    found = docs.select("doc_id", F.inline(F.array().cast(FOUND))).limit(0)
    for search in item_searches(items, containment):
        found = found.union(materialize(docs.select("doc_id", search(F.col("text")).alias("found")).select("doc_id", F.inline("found")), "contained-items"))
    return found


def without_contained_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The rows of ``docs`` (text and any other columns) whose text holds none of the items."""
    for search in item_searches(items, containment):
        docs = materialize(docs.filter(F.size(search(F.col("text"))) == 0), "uncontaminated")
    return docs
