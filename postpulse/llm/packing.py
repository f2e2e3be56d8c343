"""Best-fit packing of tokenized documents into sequences of fixed capacity.

Every partition packs its own pieces best-fit, longest first. Nearly full bins are
finished; the others travel on as items of the next round, which packs the bins of
several partitions together, and so on up the tree. A bin carries its pieces with
it (at most one per token of capacity), so no join is needed to place them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.bpe import documents_as_ids, tokenizer_definition
from postpulse.plans.workspace import materialize

#: Tokens a sequence holds.
CAPACITY = 2048
#: A bin with at most this many free tokens is finished.
NEARLY_FULL = 4
#: Items that one best-fit run takes at once, which bounds a task's memory.
POOL = 50_000
#: Characters of words that a worker remembers with their ids: it holds pools of pieces beside them.
REMEMBERED = 8_000_000

#: A piece inside a bin: little-endian 64-bit doc_id, piece, start, length, crc32 and 1 where doc_id is null.
_PIECE = 6
_BIN = "fill int, pieces binary"
PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def best_fit(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Pack items of the given sizes, longest first, each into the fullest bin that still has room."""
    bins: list[list[int]] = []
    free: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by their free room
    rooms = 0  # bit r is set while a bin with free room r exists
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            place = free[room].pop()
            if not free[room]:
                rooms ^= 1 << room
            bins[place].append(item)
        else:
            room, place = capacity, len(bins)
            bins.append([item])
        if left := room - size:
            free[left].append(place)
            rooms |= 1 << left
    return bins


def _packed(items: list[tuple[int, bytes]], capacity: int) -> pa.RecordBatch:
    bins = best_fit(np.array([size for size, _ in items], np.int64), capacity)
    fills = [sum(items[i][0] for i in own) for own in bins]
    pieces = [b"".join(items[i][1] for i in own) for own in bins]
    return pa.RecordBatch.from_arrays([pa.array(fills, pa.int32()), pa.array(pieces, pa.binary())], names=["fill", "pieces"])


def _pools(items: Iterator[tuple[int, bytes]], capacity: int) -> Iterator[pa.RecordBatch]:
    pool: list[tuple[int, bytes]] = []
    for item in items:
        pool.append(item)
        if len(pool) == POOL:
            yield _packed(pool, capacity)
            pool = []
    if pool:
        yield _packed(pool, capacity)


def pack_documents(docs: DataFrame, tokenizer: str = "word_bpe_49k.json", capacity: int = CAPACITY) -> DataFrame:
    """Pack the tokens of all ``docs`` (doc_id, text) into as few sequences as the method can.

    A document is the ids of its whole text and id 0; a null text is id 0 alone. Only
    documents longer than ``capacity`` are cut, the last piece being the rest. Returns
    one row per piece: doc_id, piece, start (the document's ids before it), length,
    ids_crc32, sequence_id and offset (its place in the sequence, gapless from 0).
    Rows that repeat a doc_id are packed each; an empty table gives no rows.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer))

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes]]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                for doc, ids in zip(batch.column("doc_id").to_pylist(), documents_as_ids(batch, definition.value, remembered=REMEMBERED)):
                    for k, start in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[start : start + 4 * capacity]
                        values = [doc or 0, k, start // 4, len(own) // 4, zlib.crc32(own), doc is None]
                        yield len(own) // 4, np.array(values, "<i8").tobytes()

    def pack_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pools(pieces(batches), capacity)

    def pack_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = (x for b in batches for x in zip(b.column("fill").to_pylist(), b.column("pieces").to_pylist()))
        yield from _pools(bins, capacity)

    level = materialize(docs.select("doc_id", "text").mapInArrow(pack_pieces, _BIN), "packing")
    done = []
    unfinished = F.col("fill") < capacity - NEARLY_FULL
    left = level.filter(unfinished).count()
    while left:
        done.append(level.filter(~unfinished))
        tasks = -(-left // POOL)
        level = materialize(level.filter(unfinished).repartition(tasks).mapInArrow(pack_bins, _BIN), "packing")
        before, left = left, level.filter(unfinished).count()
        if tasks == 1 or left > 0.98 * before:
            break
    done.append(level)
    bins = done[0]
    for more in done[1:]:
        bins = bins.union(more)
    return placed_pieces(bins)


def placed_pieces(bins: DataFrame) -> DataFrame:
    """One row per piece of the finished bins, with its sequence and its place there."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            packed = batch.column("pieces").to_pylist()
            values = np.frombuffer(b"".join(packed), "<i8").reshape(-1, _PIECE)
            counts = np.array([len(x) // (8 * _PIECE) for x in packed])
            ends = np.cumsum(values[:, 3])
            first = np.cumsum(counts) - counts
            offsets = ends - values[:, 3]
            offsets = offsets - np.repeat(offsets[first], counts)
            columns = [
                pa.array(values[:, 0], mask=values[:, 5] == 1),
                pa.array(values[:, 1].astype(np.int32)),
                *(pa.array(values[:, k]) for k in (2, 3, 4)),
                pa.array(np.repeat(batch.column("sequence_id").to_numpy(), counts)),
                pa.array(offsets),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in PLACED.split(", ")])

    return bins.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces").mapInArrow(place, PLACED)
