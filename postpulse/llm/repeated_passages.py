"""Removes passages that stand in an earlier document too, to the byte.

A passage is any string of ``PASSAGE`` bytes; what counts is the corpus as it was read.
Sorting every suffix of a corpus would move each byte many times over, so the work is cut
down to the places where it is needed:

1. Passages that follow each other share the smallest hash of the strings inside them, and
   equal passages have the same one. So a document falls into segments of a few passages,
   and only segments with the same smallest hash can hold equal passages. A segment that is
   equal as a whole to one of a smaller document is covered; most repeats end here.
2. What is left are segments that share their smallest hash but not all of their bytes: the
   borders of repeats. Only these are read out, and their suffixes are sorted to find the
   passages they have in common.
3. Each document drops the covered bytes.

Copies inside a batch of documents are settled where they are read, so a passage that
stands in a third of all documents sends on one segment per batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.shingles import mix
from postpulse.llm.suffixes import PrefixHashes, sort_suffixes
from postpulse.plans.workspace import materialize

PASSAGE = 50
#: Length of the strings whose smallest hash holds a segment together, and most passages in a segment.
ANCHOR = 20
LONGEST_SEGMENT = PASSAGE - ANCHOR + 1
#: Bytes of text per group of segments or documents, which bounds what a task holds at once.
GROUP_BYTES = 8 << 20
BATCH_BYTES = 4_000_000
#: Bytes that are hashed at once: this takes about 75 times as much memory.
HASHED_BYTES = 400_000
#: Segments whose suffixes are sorted at once; one smallest hash is never divided.
SORTED_SEGMENTS = 20_000
#: Bits of the table that tells which smallest hashes need their suffixes sorted; a wrong hit costs time only.
FILTER_BITS = 28
CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"

_SEGMENT = np.dtype([("anchor", "<u8"), ("content", "<u8"), ("count", "<u4"), ("doc", "<i8"), ("row", "<i8"), ("start", "<i8")])
_SPAN = np.dtype([("row", "<i8"), ("start", "<i8"), ("end", "<i8")])
_PACKED = "part int, kind int, data binary"


def _pack(values: np.ndarray) -> bytes:
    """The fields of an array one after the other, each by its first bytes, second bytes and so on: these compress well."""
    return b"".join(np.ascontiguousarray(values[name]).view(np.uint8).reshape(len(values), -1).T.tobytes() for name in values.dtype.names)


def _unpack(data: Iterable[bytes], kind: np.dtype) -> np.ndarray:
    parts = []
    for own in data:
        out = np.zeros(len(own) // kind.itemsize, kind)
        at = 0
        for name in kind.names:
            size = len(out) * kind[name].itemsize
            planes = np.frombuffer(own[at : at + size], np.uint8).reshape(kind[name].itemsize, len(out))
            out[name] = np.ascontiguousarray(planes.T).view(kind[name]).ravel()
            at += size
        parts.append(out)
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _rows(values: np.ndarray, part: np.ndarray, kind: int) -> Iterator[tuple[int, int, bytes]]:
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        yield int(part[order[a]]), kind, _pack(values[order[a:b]])


def _batch(rows: Iterable[tuple[int, int, bytes]]) -> pa.RecordBatch:
    part, kind, data = zip(*rows) if (rows := list(rows)) else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(kind, pa.int32()), pa.array(data, pa.binary())], names=["part", "kind", "data"])


def _spans(segments: np.ndarray) -> np.ndarray:
    out = np.zeros(len(segments), _SPAN)
    out["row"], out["start"] = segments["row"], segments["start"]
    out["end"] = segments["start"] + segments["count"] + (PASSAGE - 1)
    return out


def segments_of(texts: list[bytes], docs: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The segments of the texts, where each starts in the joined bytes, and these bytes.

    Long texts are hashed in pieces. A cut between two pieces ends a segment, but loses no passage.
    """
    first = np.cumsum([0, *map(len, texts)])
    pieces = [(k, a, text[a : a + HASHED_BYTES + PASSAGE - 1]) for k, text in enumerate(texts) for a in range(0, len(text) - PASSAGE + 1, HASHED_BYTES)]
    found, places = [np.zeros(0, _SEGMENT)], [np.zeros(0, np.int64)]
    begin = held = 0
    for end, (_, _, piece) in enumerate(pieces, 1):
        held += len(piece)
        if held >= HASHED_BYTES or end == len(pieces):
            text, start = (np.array([p[k] for p in pieces[begin:end]], np.int64) for k in (0, 1))
            segments, own = _segments_of_pieces([p[2] for p in pieces[begin:end]])
            segments["start"] += start[own]
            segments["doc"], segments["row"] = docs[text[own]], rows[text[own]]
            found.append(segments)
            places.append(first[text[own]] + segments["start"])
            begin, held = end, 0
    return np.concatenate(found), np.concatenate(places), np.frombuffer(b"".join(texts), np.uint8)


def _segments_of_pieces(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The segments of pieces of at least one passage, without doc and row, and the piece of each."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    sizes = np.array([len(p) for p in pieces], np.int64)
    first, passages = np.cumsum(sizes) - sizes, sizes - PASSAGE + 1
    hashes = PrefixHashes(data)
    smallest = mix(hashes.of(np.arange(len(data) - ANCHOR + 1), ANCHOR))
    width = 1
    while 2 * width <= LONGEST_SEGMENT:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    if rest := LONGEST_SEGMENT - width:
        smallest = np.minimum(smallest[:-rest], smallest[rest:])
    piece = np.repeat(np.arange(len(pieces)), passages)
    inside = np.arange(len(piece)) - np.repeat(np.cumsum(passages) - passages, passages)
    at = inside + first[piece]
    anchor = smallest[at]
    cut = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (piece[1:] != piece[:-1])]))
    # the same string again and again gives long runs, which are divided
    runs = np.diff(cut, append=len(anchor))
    parts = -(-runs // LONGEST_SEGMENT)
    cut = np.repeat(cut, parts) + LONGEST_SEGMENT * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    out = np.zeros(len(cut), _SEGMENT)
    out["count"] = np.diff(cut, append=len(anchor))
    out["anchor"], out["start"] = anchor[cut], inside[cut]
    out["content"] = mix(hashes.of(at[cut], out["count"].astype(np.int64) + PASSAGE - 1))
    return out, piece[cut]


def settle_copies(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort segments by content. Returns the order, and which of them equal one of a smaller document."""
    order = np.lexsort((segments["doc"], segments["count"], segments["content"], segments["anchor"]))
    s = segments[order]
    new = np.ones(len(s), bool)
    new[1:] = (s["anchor"][1:] != s["anchor"][:-1]) | (s["content"][1:] != s["content"][:-1]) | (s["count"][1:] != s["count"][:-1])
    first = np.maximum.accumulate(np.where(new, np.arange(len(s)), 0))
    return order, s["doc"] > s["doc"][first]


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Clean every text of ``docs`` (doc_id, text), read as UTF-8 bytes.

    A byte goes if it is covered by a string of 50 bytes that also starts in a document
    with a smaller doc_id. Returns doc_id, n_bytes, n_removed, n_spans (removed runs),
    kept_sha256 and ``kept``, the remaining bytes. Null texts are empty. Rows with a null
    doc_id count as smallest; rows with the same doc_id leave each other alone. An empty
    table gives no rows.
    """
    doc = F.coalesce("doc_id", F.lit(-(2**63)))
    texts = docs.select("doc_id", doc.alias("doc"), F.xxhash64("doc_id", "text").alias("row"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1 + size // GROUP_BYTES, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        own: list = []
        held = 0
        for batch in batches:
            for row in zip(batch.column("text").to_pylist(), batch.column("doc").to_pylist(), batch.column("row").to_pylist()):
                own.append(row)
                held += len(row[0])
                if held >= BATCH_BYTES:
                    yield segments_of([r[0] for r in own], *(np.array([r[k] for r in own], np.int64) for k in (1, 2)))
                    own, held = [], 0
        if own:
            yield segments_of([r[0] for r in own], *(np.array([r[k] for r in own], np.int64) for k in (1, 2)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, _, _ in read(batches):
            order, copy = settle_copies(segments)
            left, spans = segments[order[~copy]], joined(_spans(segments[order[copy]]))
            yield _batch(_rows(left, (left["anchor"] % np.uint64(parts)).astype(np.int64), 0))
            yield _batch(_rows(spans, spans["row"] % parts, 1))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data in grouped(batches):
            yield _batch((part, 1, own) for part, kind, own in data if kind == 1)
            segments = _unpack((own for _, kind, own in data if kind == 0), _SEGMENT)
            order, copy = settle_copies(segments)
            spans = joined(_spans(segments[order[copy]]))
            yield _batch(_rows(spans, spans["row"] % parts, 1))
            left = segments[order[~copy]]
            same = left["anchor"][1:] == left["anchor"][:-1]
            other = same & (left["doc"][1:] != left["doc"][:-1])
            if other.any():
                yield _batch([(0, 2, np.unique(left["anchor"][1:][other]).tobytes())])

    settled = materialize(_by_part(texts.select("doc", "row", "text").mapInArrow(cut, _PACKED), parts).mapInArrow(compare, _PACKED), "passages")
    borders = docs.sparkSession.sparkContext.broadcast(_anchor_filter(settled.filter("kind = 2")))

    def read_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments, at, data in read(batches):
            hit = np.flatnonzero(_is_set(borders.value, segments["anchor"]))
            order, copy = settle_copies(segments[hit])
            chosen = hit[order[~copy]]
            part = (segments["anchor"][chosen] % np.uint64(parts)).astype(np.int64)
            for k in np.unique(part):
                own = chosen[part == k]
                sizes = segments["count"][own].astype(np.int64) + PASSAGE - 1
                places = np.repeat(at[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                packed = np.array([len(own)], "<i8").tobytes() + _pack(segments[own]) + data[places].tobytes()
                yield _batch([(int(k), 0, packed)])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data in grouped(batches):
            spans = joined(np.concatenate([np.zeros(0, _SPAN), *common_passages([own for _, _, own in data])]))
            yield _batch(_rows(spans, spans["row"] % parts, 1))

    common = _by_part(texts.select("doc", "row", "text").mapInArrow(read_out, _PACKED), parts).mapInArrow(sort, _PACKED)
    covered = settled.filter("kind = 1").union(materialize(common, "passage-borders"))
    nothing = F.lit(None)
    together = covered.select("part", "data", nothing.cast("long").alias("doc_id"), nothing.cast("long").alias("row"), nothing.cast("binary").alias("text")).union(
        texts.select(F.pmod("row", F.lit(parts)).cast("int"), nothing.cast("binary"), "doc_id", "row", "text")
    )
    return (
        together.repartitionById(int(parts), "part")
        .sortWithinPartitions("part", F.col("text").isNotNull())
        .select("part", "data", "doc_id", "row", "text")
        .mapInArrow(_clean, CLEANED)
    )


def _by_part(rows: DataFrame, parts: int) -> DataFrame:
    """Every part in a partition of its own, so that no task holds several."""
    return rows.repartitionById(int(parts), "part").sortWithinPartitions("part")


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple[int, int, bytes]]]]:
    """The rows of each part of a sorted partition."""
    part, own = None, []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("part", "kind", "data"))):
            if row[0] != part and own:
                yield part, own
                own = []
            part = row[0]
            own.append(row)
    if own:
        yield part, own


def joined(spans: np.ndarray) -> np.ndarray:
    """Spans of the same row that touch or overlap become one."""
    if not len(spans):
        return spans
    spans = spans[np.lexsort((spans["start"], spans["row"]))]
    new_row = np.concatenate([[True], spans["row"][1:] != spans["row"][:-1]])
    # ends of different rows are kept apart by an offset that grows from row to row
    offset = (np.cumsum(new_row) - 1) * (int(spans["end"].max()) + 1)
    reach = np.maximum.accumulate(spans["end"] + offset)
    new = new_row.copy()
    new[1:] |= spans["start"][1:] + offset[1:] > reach[:-1]
    out = spans[new]
    out["end"] = (reach - offset)[np.append(np.flatnonzero(new)[1:] - 1, len(spans) - 1)]
    return out


def filter_places(anchors: np.ndarray) -> np.ndarray:
    """The bit of each anchor in the table: from its low bits, as the high ones of a smallest hash are mostly zero."""
    return anchors & np.uint64((1 << FILTER_BITS) - 1)


def _is_set(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = filter_places(anchors)
    return (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _anchor_filter(anchors: DataFrame) -> np.ndarray:
    """A table of fixed size with a bit set for each of the anchors, put together from a few partial tables."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
        for batch in batches:
            for own in batch.column("data").to_pylist():
                bit = filter_places(np.frombuffer(own, "<u8"))
                np.bitwise_or.at(table, bit >> np.uint64(3), np.uint8(1) << (bit & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array([table.tobytes()], pa.binary())], names=["bits"])

    table = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for row in anchors.select("data").coalesce(4).mapInArrow(fill, "bits binary").toLocalIterator():
        table |= np.frombuffer(row["bits"], np.uint8)
    return table


def _repeats(values: np.ndarray) -> np.ndarray:
    """Which of the values occur more than once."""
    order = np.argsort(values)
    same = values[order[1:]] == values[order[:-1]]
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = out[order[:-1][same]] = True
    return out


def common_passages(data: list[bytes]) -> Iterator[np.ndarray]:
    """Spans of the passages that segments have in common with segments of smaller documents."""
    segments, texts = [], []
    for own in data:
        n = int(np.frombuffer(own[:8], "<i8")[0])
        segments.append(_unpack([own[8 : 8 + n * _SEGMENT.itemsize]], _SEGMENT))
        texts.append(np.frombuffer(own[8 + n * _SEGMENT.itemsize :], np.uint8))
    segments, text = np.concatenate(segments), np.concatenate(texts)
    sizes = segments["count"].astype(np.int64) + PASSAGE - 1
    at = np.cumsum(sizes) - sizes
    # copies across batches are covered already, and whatever they have in common their first one has too
    order, copy = settle_copies(segments)
    order = order[~copy]
    ends = np.append(np.flatnonzero(np.diff(segments["anchor"][order])) + 1, len(order))
    begin = 0
    while begin < len(order):
        end = ends[min(np.searchsorted(ends, begin + SORTED_SEGMENTS), len(ends) - 1)]
        own = order[begin:end]
        begin = end
        # bring the segments of this run together, then sort the start of every passage that may have a copy
        places = np.repeat(at[own] - np.cumsum(sizes[own]) + sizes[own], sizes[own]) + np.arange(sizes[own].sum())
        count = segments["count"][own].astype(np.int64)
        inside = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        segment = np.repeat(np.arange(len(own)), count)
        joined_text, starts = text[places], inside + (np.cumsum(sizes[own]) - sizes[own])[segment]
        # equal passages have equal hashes, so one whose hash stands alone has no copy here
        shared = np.flatnonzero(_repeats(PrefixHashes(joined_text).of(starts, PASSAGE)))
        if not len(shared):
            continue
        by_content, group = sort_suffixes(joined_text, starts[shared], PASSAGE)
        by_content = shared[by_content]
        doc = segments["doc"][own][segment[by_content]]
        smallest = np.minimum.reduceat(doc, np.flatnonzero(np.diff(group, prepend=-1)))
        found = by_content[doc > smallest[group]]
        spans = np.zeros(len(found), _SPAN)
        spans["row"] = segments["row"][own][segment[found]]
        spans["start"] = segments["start"][own][segment[found]] + inside[found]
        spans["end"] = spans["start"] + PASSAGE
        yield joined(spans)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the spans of each part, which stand before its texts."""
    part, packed, spans = None, [], None
    for batch in batches:
        out = []
        for own_part, data, doc_id, row, text in zip(*(batch.column(c).to_pylist() for c in ("part", "data", "doc_id", "row", "text"))):
            if own_part != part:
                part, packed, spans = own_part, [], None
            if text is None:
                packed.append(data)
                continue
            if spans is None:
                spans, packed = joined(_unpack(packed, _SPAN)), []
            own = spans[np.searchsorted(spans["row"], row, "left") : np.searchsorted(spans["row"], row, "right")]
            edges = [0, *np.stack([own["start"], own["end"]], 1).ravel().tolist(), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc_id, len(text), len(text) - len(kept), len(own), hashlib.sha256(kept).hexdigest(), kept))
        if out:
            types = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            yield pa.RecordBatch.from_arrays(columns, names=[f.split()[0] for f in CLEANED.split(", ")])

