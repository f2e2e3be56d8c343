"""Word and shingle hashes of whole batches of texts, computed with numpy.

A word is a run of letters and digits of the lower-cased text; every character
outside ASCII counts as a letter. A shingle is five consecutive words, and a text
of one to four words is one shingle. Hashes have 64 bits.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SHINGLE_WORDS = 5

_rng = np.random.default_rng(20240501)
BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_WORD_PLACE = _rng.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_IS_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


@lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64; size is a power of two."""
    out = np.ones(1, np.uint64)
    while len(out) < size:
        step = np.uint64(pow(base, len(out), 2**64))
        out = np.concatenate([out, out * step])
    return out


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is uniform."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts in order, and each text's first word (one more entry at the end)."""
    encoded = [(t or "").lower().encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = _IS_WORD[data]
    step = np.diff(inside)
    start, end = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    size = 1 << max(16, len(data).bit_length())
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * powers(BASE, size)[: len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * powers(INVERSE, size)[start])
    return hashes, np.concatenate([[0], np.searchsorted(start, ends)])


def shingle_hashes(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle in order (repeats included), and each text's first shingle (one more entry at the end)."""
    n_words = np.diff(first)
    short = np.flatnonzero((n_words > 0) & (n_words < SHINGLE_WORDS))
    count = np.maximum(n_words - SHINGLE_WORDS + 1, (n_words > 0).astype(n_words.dtype))
    bounds = np.concatenate([[0], np.cumsum(count)])
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, np.uint64)])
    sums = sum(padded[k : k + len(words)] * _WORD_PLACE[k] for k in range(SHINGLE_WORDS))
    starts = np.repeat(first[:-1] - bounds[:-1], count) + np.arange(bounds[-1])
    out = sums[starts] if len(starts) else np.zeros(0, np.uint64)
    for i in short:
        own = words[first[i] : first[i + 1]]
        out[bounds[i]] = (own * _WORD_PLACE[: len(own)]).sum(dtype=np.uint64) + np.uint64(len(own))
    return mix(out), bounds


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, sorted."""
    hashes, bounds = shingle_hashes(*word_hashes(texts))
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
