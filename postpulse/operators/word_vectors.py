"""Word vectors, learned from how often words stand near each other.

One pass over the texts counts the pairs of near words. The rest of the work depends on
the number of different pairs, not on the number of texts: each pair weighs as much as its
words meet more often than chance would have it, and the vectors factor the table of weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Transformer
from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.recommendation import ALS
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.plans.workspace import materialize

def near_words(texts: DataFrame, tokens: str = "tokens", window: int = 5) -> DataFrame:
    """How often each word stands at most ``window`` words from another: word, near, count.

    Both orders of a pair are counted. The row of a word with itself has the number of its occurrences.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = batch.column(0)
            coded = said.flatten().dictionary_encode()
            word, size = coded.indices.to_numpy(), len(coded.dictionary)
            text = np.repeat(np.arange(len(said)), pc.list_value_length(said).fill_null(0).to_numpy())
            pairs = [word * np.int64(size + 1)]
            for apart in range(1, window + 1):
                a, b = word[:-apart].astype(np.int64), word[apart:].astype(np.int64)
                meet = (text[:-apart] == text[apart:]) & (a != b)
                pairs += [(a * size + b)[meet], (b * size + a)[meet]]
            pair, n = np.unique(np.concatenate(pairs), return_counts=True)
            word, near = (coded.dictionary.take(pa.array(side)) for side in (pair // max(size, 1), pair % max(size, 1)))
            yield pa.RecordBatch.from_arrays([word, near, pa.array(n, pa.int64())], names=["word", "near", "count"])

    return texts.select(tokens).mapInArrow(count, "word string, near string, count long").groupBy("word", "near").agg(F.sum("count").alias("count"))


def fit_word_vectors(texts: DataFrame, tokens: str = "tokens", features: str = "features", size: int = 64, min_count: int = 5, seed: int = 42) -> WordVectors:
    """A vector of length ``size`` for every word that occurs at least ``min_count`` times in ``texts``."""
    pairs = materialize(near_words(texts, tokens), "near-words")
    common = pairs.filter((F.col("word") == F.col("near")) & (F.col("count") >= min_count)).select("word")
    kept = pairs.join(common, "word").join(common.withColumnRenamed("word", "near"), "near")
    total = materialize(kept.groupBy("word").agg(F.sum("count").alias("total")), "near-totals")
    everything = total.agg(F.sum("total")).first()[0]
    if not everything:
        raise ValueError("no word occurs often enough for a vector; use more texts or a lower minimum count")
    chance = F.col("total").cast("double") * F.col("near_total") / F.lit(float(everything))
    weighed = kept.join(total, "word").join(total.toDF("near", "near_total"), "near").select("word", "near", F.ln(F.col("count") / chance).alias("weight"))
    words = StringIndexer(inputCol="word", outputCol="word_id", stringOrderType="alphabetAsc").fit(total)
    near = StringIndexerModel.from_labels(words.labels, inputCol="near", outputCol="near_id")
    als = ALS(rank=size, userCol="word_id", itemCol="near_id", ratingCol="weight", implicitPrefs=True, seed=seed)
    factors = als.fit(near.transform(words.transform(weighed))).userFactors
    found = factors.join(words.transform(total), F.col("id") == F.col("word_id")).select("word", "features", "total").orderBy("word").toArrow()
    vectors = found.column("features").combine_chunks().flatten().to_numpy().reshape(-1, size)
    return WordVectors(found.column("word").to_pylist(), uncorrelated(vectors, found.column("total").to_numpy()))._set(inputCol=tokens, outputCol=features)


def uncorrelated(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The vectors in directions that are uncorrelated and vary by 1 over the weighted words: a classifier on them converges soon."""
    spread, directions = np.linalg.eigh(np.atleast_2d(np.cov(vectors, rowvar=False, aweights=weights, ddof=0)))
    real = spread > 1e-9 * spread.max()
    return (vectors @ (directions * np.where(real, 1 / np.sqrt(np.where(real, spread, 1)), 0))).astype(np.float32)


def means(vectors: np.ndarray, word: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The mean vector of each run of words; zeros for an empty one. Adds the first words of all runs, then the second ones and so on."""
    order = np.argsort(-length, kind="stable")
    start, sums = (np.cumsum(length) - length)[order], np.zeros((len(length), vectors.shape[1]), np.float32)
    for place in range(length.max(initial=0)):
        open_ = np.searchsorted(-length[order], -place, "left")
        sums[:open_] += vectors[word[start[:open_] + place]]
    out = np.empty_like(sums)
    out[order] = sums / np.maximum(length[order], 1)[:, None]
    return out


class WordVectors(Transformer, HasInputCol, HasOutputCol, MLReadable, MLWritable):
    """Gives each text the mean of its words' vectors; words without one count as zeros."""

    def __init__(self, words: list[str], vectors: np.ndarray):
        super().__init__()
        self.words, self.vectors = words, vectors

    def _transform(self, dataset: DataFrame) -> DataFrame:
        unknown = np.zeros((1, self.vectors.shape[1]), np.float32)
        shared = dataset.sparkSession.sparkContext.broadcast((pa.array(self.words, pa.string()), np.concatenate([self.vectors, unknown])))

        @F.arrow_udf("array<float>")
        def mean(said: pa.Array) -> pa.Array:
            words, vectors = shared.value
            word = pc.index_in(said.flatten(), value_set=words).fill_null(len(words)).to_numpy()
            out = means(vectors, word, pc.list_value_length(said).fill_null(0).to_numpy())
            return pa.ListArray.from_arrays(np.arange(len(out) + 1, dtype=np.int32) * out.shape[1], out.ravel())

        return dataset.withColumn(self.getOutputCol(), array_to_vector(mean(self.getInputCol())))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: WordVectors):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        table = pa.table({"word": pa.array(self.model.words, pa.string()), "vector": pa.array(list(self.model.vectors), pa.list_(pa.float32()))})
        self.sparkSession.createDataFrame(table).write.parquet(f"{path}/data")


class _Reader(MLReader):
    def load(self, path: str) -> WordVectors:
        stored = self.sparkSession.read.parquet(f"{path}/data").orderBy("word").toArrow()
        vectors = np.stack(stored.column("vector").to_numpy()).astype(np.float32)
        model = WordVectors(stored.column("word").to_pylist(), vectors)
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
