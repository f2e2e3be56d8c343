"""Text quality from random-indexing word vectors and a small network.

Every word has a fixed sparse random vector. A word's meaning vector adds up the random
vectors of its neighbours in the sample, and a document is the mean of its words'
vectors. The same is done for the shapes of words (case, digits, marks, repetition). A
two-layer numpy network turns document vectors into a probability, and a temperature
fitted on rows it didn't learn from calibrates it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of a vector, and entries of a random vector that aren't zero.
DIMENSIONS = 48
NONZERO = 6
#: Words share so many vectors by their hash.
SLOTS = 1 << 15
SHAPES = 1 << 10
HIDDEN = 32
#: Labelled documents that the model learns from.
SAMPLE = 6000
SCORED = "doc_id long, score double, predicted int"

#: Kinds of bytes: white space, lower-case letters, capitals, digits, marks.
_KIND = np.array([0 if b <= 32 else 1 if b >= 128 or chr(b).islower() else 2 if chr(b).isupper() else 3 if chr(b).isdigit() else 4 for b in range(256)])
_BYTE_VALUE = np.random.default_rng(5).integers(1, 2**62, 256, dtype=np.int64)


def tokens(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word slot and shape of every token, and each text's first token (one more entry at the end).

    A token is a run of letters and digits or a run of marks. Its shape tells the kind of
    its first two and last bytes, its length up to 7 and whether it repeats the token before.
    """
    encoded = [(t or "").encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)
    ends = np.cumsum([len(e) + 1 for e in encoded])
    kind = _KIND[data]
    group = np.where((kind == 1) | (kind == 2) | (kind == 3), 1, kind)
    cut = np.flatnonzero(np.diff(group, prepend=0) != 0)
    size = np.diff(cut, append=len(data))
    real = group[cut] != 0
    cut, size = cut[real], size[real]
    if not len(cut):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    # a hash of the first eight and the last four bytes and the length tells words apart well enough for shared slots
    slot = size * 1_000_003
    for k in range(8):
        slot = slot * 31 + np.where(k < size, _BYTE_VALUE[data[np.minimum(cut + k, len(data) - 1)]], 0)
    for k in range(1, 5):
        slot = slot * 31 + np.where(k <= size, _BYTE_VALUE[data[cut + np.maximum(size - k, 0)]], 0)
    slot = (slot ^ (slot >> 29)) % SLOTS
    second = np.where(size > 1, kind[np.minimum(cut + 1, len(data) - 1)], 0)
    repeat = np.concatenate([[0], (slot[1:] == slot[:-1]) & (size[1:] == size[:-1])])
    shape = (((kind[cut] * 5 + second) * 5 + kind[cut + size - 1]) * 8 + np.minimum(size, 7)) % (SHAPES // 2) + repeat * (SHAPES // 2)
    return slot, shape, np.concatenate([[0], np.searchsorted(cut, ends)])


def _random_vectors(count: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    out = np.zeros((count, DIMENSIONS), np.float32)
    places = rng.random((count, DIMENSIONS)).argpartition(NONZERO, 1)[:, :NONZERO]
    np.put_along_axis(out, places, rng.choice(np.array([-1, 1], np.float32), (count, NONZERO)), 1)
    return out / np.sqrt(NONZERO).astype(np.float32)


class QualityModel:
    """Word and shape vectors, the network over their means, and its temperature."""

    def __init__(self, texts: list[str | None], labels: np.ndarray, seed: int = 0):
        self.words, self.shapes = _random_vectors(SLOTS, seed), _random_vectors(SHAPES, seed + 1)
        self._add_neighbours(texts)
        x = np.concatenate([self.vectors(texts[k : k + 200]) for k in range(0, len(texts), 200)])
        self.mean, self.spread = x.mean(0), x.std(0) + 1e-3
        self.temperature = 1.0
        check = np.arange(len(texts)) % 5 == 4
        self._fit((x[~check] - self.mean) / self.spread, labels[~check], seed)
        if check.any():
            logits = self._logits((x[check] - self.mean) / self.spread)
            losses = {t: np.logaddexp(0, np.where(labels[check] == 1, -logits, logits) / t).mean() for t in np.geomspace(0.25, 8, 41)}
            self.temperature = float(min(losses, key=losses.get))

    def _add_neighbours(self, texts: list[str | None]) -> None:
        """Add to each word's vector the mean random vector of the words next to it in the sample."""
        random = self.words.copy()
        context, seen = np.zeros_like(random), np.zeros(SLOTS, np.float32)
        for k in range(0, len(texts), 200):
            slot, _, first = tokens(texts[k : k + 200])
            text = np.repeat(np.arange(len(first) - 1), np.diff(first))
            near = np.flatnonzero(text[1:] == text[:-1])
            for a, b in ((near, near + 1), (near + 1, near)):
                order = np.argsort(slot[a], kind="stable")
                own, start = np.unique(slot[a][order], return_index=True)
                if len(own):
                    context[own] += np.add.reduceat(random[slot[b][order]], start)
                    seen[own] += np.diff(start, append=len(order))
        self.words = random + context / np.maximum(seen, 1)[:, None]

    def vectors(self, texts: list[str | None]) -> np.ndarray:
        """Mean word vector and mean shape vector of each text; zeros for a text without words."""
        slot, shape, first = tokens(texts)
        out = np.zeros((len(texts), 2 * DIMENSIONS), np.float32)
        for k in range(len(texts)):
            for a in range(first[k], first[k + 1], 4096):  # long texts in parts that stay in the CPU's cache
                b = min(a + 4096, first[k + 1])
                out[k, :DIMENSIONS] += self.words.take(slot[a:b], 0).sum(0)
            counts = np.bincount(shape[first[k] : first[k + 1]], minlength=SHAPES)
            used = np.flatnonzero(counts)
            out[k, DIMENSIONS:] = counts[used].astype(np.float32) @ self.shapes[used]
        return out / np.maximum(np.diff(first), 1)[:, None]

    def _fit(self, x: np.ndarray, y: np.ndarray, seed: int, epochs: int = 40, batch: int = 64) -> None:
        rng = np.random.default_rng(seed)
        self.layers = [
            rng.normal(0, 1 / np.sqrt(x.shape[1]), (x.shape[1], HIDDEN)),
            np.zeros(HIDDEN),
            rng.normal(0, 1 / np.sqrt(HIDDEN), HIDDEN),
            np.zeros(1),
        ]
        first, second = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                hidden = np.tanh(x[own] @ self.layers[0] + self.layers[1])
                error = (1 / (1 + np.exp(-(hidden @ self.layers[2] + self.layers[3]))) - y[own]) / len(own)
                back = np.outer(error, self.layers[2]) * (1 - hidden**2)
                gradients = [x[own].T @ back + 1e-4 * self.layers[0], back.sum(0), hidden.T @ error, np.array([error.sum()])]
                step += 1
                for w, g, m, v in zip(self.layers, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def _logits(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def score(self, texts: list[str | None]) -> np.ndarray:
        logits = self._logits((self.vectors(texts) - self.mean) / self.spread) / self.temperature
        return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def train_quality_model(labelled: DataFrame, sample: int = SAMPLE) -> QualityModel | None:
    """Learn from ``labelled`` (doc_id, text, quality 0 or 1), at most ``sample`` of its rows.

    The sample is drawn by a hash of doc_id. Rows without text or label are left out;
    without any usable row there is no model (None).
    """
    usable = labelled.filter("text is not null and quality in (0, 1)").withColumn("hash", F.xxhash64("doc_id"))
    # the bound is found from the hashes alone, so that only texts of the sample are shuffled
    bound = usable.select("hash").orderBy("hash").limit(sample).agg(F.max("hash")).first()[0]
    if bound is None:
        return None
    rows = usable.filter(F.col("hash") <= bound).orderBy("hash", "text").limit(sample).select("text", "quality").toArrow()
    return QualityModel(rows["text"].to_pylist(), rows["quality"].to_numpy().astype(np.float64))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """Quality of every whole text of ``docs`` (doc_id, text): doc_id, score, predicted.

    ``score`` is the probability of label 1, and ``predicted`` is 1 from 0.5 on. Null
    and empty texts are scored as texts without words; without a model every score is
    0.5. Rows that repeat a doc_id are scored each; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 200):
                batch = whole.slice(at, 200)
                texts = batch.column("text").to_pylist()
                scores = shared.value.score(texts) if shared.value else np.full(len(texts), 0.5)
                columns = [batch.column("doc_id").cast(pa.int64()), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(score, SCORED)
