"""Language identification with a small convolutional network over bytes.

Filters of several widths slide over the bytes of a window, each keeps its strongest
response, and a softmax layer turns these into language probabilities. The network is
trained with numpy on windows of labelled texts and applied to all windows of a text.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes of a window.
WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 12
#: Labelled documents per language that the network learns from, and windows of each. Up to
#: 1000, Spark cuts each task's rows down to the sample before it brings a language together.
SAMPLE_PER_LANGUAGE = 1000
#: So many times as many are drawn first, by their hash alone.
DRAWN = 4
WINDOWS_PER_TEXT = 3
EPOCHS = 8
UNKNOWN = "und"
PREDICTED = "lang string, score double"


def _symbols() -> np.ndarray:
    """Symbol of each byte: letters by lower case, digits, white space and other marks as one each, bytes from 128 on as they are."""
    table = np.zeros(256, np.int64)
    for b in range(128):
        c = chr(b).lower()
        table[b] = 3 + ord(c) - ord("a") if "a" <= c <= "z" else 1 if c.isdigit() else 0 if c.isspace() or b == 0 else 2
    table[128:] = 29 + np.arange(128)
    return table


SYMBOL = _symbols()
SYMBOLS = 157


def windows_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts as rows of symbols, the last of each text filled up with spaces, and their text numbers."""
    counts = np.array([max(1, -(-len(t) // WINDOW)) for t in texts])
    data = b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist()))
    return SYMBOL[np.frombuffer(data, np.uint8)].reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


class ByteNetwork:
    """Multi-width filters over symbols, max pooling and a softmax layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.filters = [rng.normal(0, 0.3, (w, SYMBOLS, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS + 1, len(languages))).astype(np.float32)

    def _features(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        strongest, places = [], []
        for table in self.filters:
            width = len(table)
            span = windows.shape[1] - width + 1
            response = sum(table[j][windows[:, j : j + span]] for j in range(width))
            places.append(response.argmax(1))
            strongest.append(np.take_along_axis(response, places[-1][:, None], 1)[:, 0])
        return np.maximum(np.concatenate([*strongest, np.ones((len(windows), 1), np.float32)], 1), 0), places

    def fit(self, windows: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross entropy; ``labels`` are places in ``languages``."""
        rng = np.random.default_rng(1)
        weights = [*self.filters, self.out]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(windows))
            for at in range(0, len(order), batch):
                own = order[at : at + batch]
                x, y = windows[own], labels[own]
                features, places = self._features(x)
                error = softmax(features @ self.out)
                error[np.arange(len(y)), y] -= 1
                error /= len(y)
                back = (error @ self.out.T) * (features > 0)
                gradients = []
                for k, table in enumerate(self.filters):
                    grad = np.zeros_like(table)
                    own_back = back[:, k * FILTERS : (k + 1) * FILTERS]
                    for j in range(len(table)):
                        symbols = np.take_along_axis(x, places[k] + j, 1)
                        np.add.at(grad[j], (symbols, np.arange(FILTERS)[None]), own_back)
                    gradients.append(grad)
                gradients.append(features.T @ error)
                step += 1
                for w, g, m, v in zip(weights, gradients, first, second):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)

    def pair_tables(self) -> list[tuple[np.ndarray, np.ndarray | None]]:
        """Each filter bank as a table by pairs of neighbouring symbols, and one for the rest of its width: the same sums from fewer lookups."""
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        return [
            (pair(t[0], t[1]), None if len(t) == 2 else t[2] if len(t) == 3 else pair(t[2], t[3])) for t in self.filters
        ]

    def probabilities(self, windows: np.ndarray, tables: list) -> np.ndarray:
        pairs = windows[:, :-1] * SYMBOLS + windows[:, 1:]
        strongest = []
        for (head, rest), width in zip(tables, WIDTHS):
            span = WINDOW - width + 1
            response = head.take(pairs[:, :span], 0)
            if rest is not None:
                response += rest.take((windows if width == 3 else pairs)[:, 2 : 2 + span], 0)
            strongest.append(response.max(1))
        features = np.maximum(np.concatenate([*strongest, np.ones((len(windows), 1), np.float32)], 1), 0)
        return softmax(features @ self.out)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def train_language_network(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteNetwork | None:
    """Learn from ``labelled`` (doc_id, text, lang), at most ``per_language`` documents of each language.

    The sample is drawn by a hash of doc_id, and of each text a few windows spread over
    the whole of it are used. The number of rows of each language sets a bound of the hash
    first, so that no more than a few times the sample is shuffled. Rows without text or language are left out; without any
    usable row there is no network (None).
    """
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    size = F.octet_length("text")
    places = F.transform(
        F.sequence(F.lit(0), F.lit(WINDOWS_PER_TEXT - 1)),
        lambda k: F.substring(F.encode("text", "UTF-8"), (1 + k * F.greatest(size - WINDOW, F.lit(0)) / (WINDOWS_PER_TEXT - 1)).cast("int"), F.lit(WINDOW)),
    )
    usable = labelled.filter("lang is not null and text rlike '\\\\p{L}'")
    # one row per language that the network tells apart, so small enough for every task
    counts = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) * F.col("rows") < F.lit(DRAWN * per_language << 20)
    sample = (
        usable.join(F.broadcast(counts), "lang")
        .filter(share)
        .select("doc_id", "lang", F.array_distinct(places).alias("windows"))
        .withColumn("place", F.row_number().over(by_hash))
        .filter(F.col("place") <= per_language)
        .select("lang", F.explode("windows").alias("window"))
        .toArrow()
    )
    if not sample.num_rows:
        return None
    langs = sample["lang"].to_pylist()
    network = ByteNetwork(sorted(set(langs)))
    windows, _ = windows_of([w[:WINDOW] for w in sample["window"].to_pylist()])
    place = {lang: k for k, lang in enumerate(network.languages)}
    network.fit(windows, np.array([place[lang] for lang in langs]))
    return network


def language_of(spark: SparkSession, network: ByteNetwork | None) -> Callable[[Column], Column]:
    """A function from a text column to a struct of lang and score.

    The score is the mean probability over all windows of the text. A text that is null
    or has no letter is ``und`` with score 0, as is every text where there is no network.
    """
    shared = spark.sparkContext.broadcast((network, network and network.pair_tables()))

    @F.arrow_udf(PREDICTED)
    def predict(texts: pa.Array, lettered: pa.Array) -> pa.Array:
        model, tables = shared.value
        known = lettered.to_numpy(zero_copy_only=False)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        for at in range(0, len(texts) if model else 0, 200):
            windows, text = windows_of([t.encode("utf-8", "replace") for t in texts.slice(at, 200).to_pylist()])
            total = np.zeros((text[-1] + 1, len(model.languages)))
            for k in range(0, len(windows), 256):
                np.add.at(total, text[k : k + 256], model.probabilities(windows[k : k + 256], tables))
            total /= np.bincount(text)[:, None]
            names[at : at + 200] = np.array(model.languages, object)[total.argmax(1)]
            scores[at : at + 200] = np.clip(total.max(1), 0, 1)
        names[~known], scores[~known] = UNKNOWN, 0
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])

    return lambda text: predict(F.coalesce(text, F.lit("")), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)))


def predict_language(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text): doc_id, lang_pred, score.

    Rows that repeat a doc_id are predicted each; an empty table gives no rows.
    """
    predicted = docs.select("doc_id", language_of(docs.sparkSession, network)(F.col("text")).alias("found"))
    return predicted.select("doc_id", F.col("found.lang").alias("lang_pred"), "found.score")
