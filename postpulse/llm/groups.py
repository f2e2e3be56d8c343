"""Reading the groups of a sorted partition whole, without holding more than a few at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, enough: int, weight: str | None = None) -> Iterator[pa.RecordBatch]:
    """Batches that never divide the rows of one ``key``, each as soon as it weighs ``enough``.

    The partition is sorted by ``key``, a column of numbers. A row weighs 1, or the length of its list ``weight``.
    """
    own: list[pa.RecordBatch] = []
    held, last = 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy()
        weights = batch.column(weight).value_lengths().to_numpy() if weight else np.ones(len(keys), np.int64)
        before = np.concatenate([[0], np.cumsum(weights)])
        start = 0
        for cut in np.flatnonzero(np.diff(keys, prepend=keys[0] if last is None else last)):
            if held + before[cut] - before[start] >= enough:
                yield _together([*own, batch.slice(start, cut - start)])
                own, held, start = [], 0, int(cut)
        own.append(batch.slice(start))
        held += before[-1] - before[start]
        last = keys[-1]
    if own:
        yield _together(own)


def _together(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
