"""Whitens embeddings: their leading principal components, scaled to unit variance.

The vectors become a distributed block matrix. One product of its transpose with itself
gives the scatter matrix, whose eigenvectors fit on one machine, and one more product
projects every vector. What is fitted counts each different vector once, so that a vector
that is stored a million times doesn't bend the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.llm.vectors import common_length, usable
from postpulse.plans.workspace import materialize

#: Values in one block of the matrix (8 MB), and most columns in it.
BLOCK_VALUES = 1 << 20
BLOCK_COLUMNS = 1024


@dataclass
class Whitening:
    """What ``fit_whitening`` found. ``axes`` has one column per component, by falling variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    @property
    def weights(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, column: str = "embedding", components: int = 16) -> Whitening | None:
    """Learn the first ``components`` from the different vectors in ``column``.

    Vectors with null, infinite or undefined entries are left out, and so are those of
    another length than most. Directions without variance give no component. The sums of
    whole numbers are exact. None if there is no vector.
    """
    found = vectors.select(F.col(column).alias("vector"))
    length = common_length(found)
    if not length:
        return None
    fitted = _numbered(found.filter(usable(F.col("vector")) & (F.size("vector") == length)).distinct())
    sums = fitted.select(F.posexplode("vector")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("col").alias("n"))
    totals = sums.orderBy("pos").collect()
    n, total = totals[0]["n"], np.array([row["sum"] for row in totals])
    with _centred(fitted, n, total) as matrix:
        scatter = _gram(matrix)
        values, axes = np.linalg.eigh((scatter + scatter.T) / (2 * n))
        kept = [k for k in np.argsort(-values)[:components] if values[k] > len(values) * np.finfo(float).eps * values.max()]
        found_axes = Whitening(n, total, axes[:, kept], values[kept], float(np.trace(scatter)) / n, 0.0)
        if kept:
            whitened = matrix.multiply(_blocks(vectors, found_axes.weights, matrix.colsPerBlock))
            found_axes.identity_error = float(np.abs(_gram(whitened) / n - np.eye(len(kept))).max())
    return found_axes


def whiten(vectors: DataFrame, whitening: Whitening, column: str = "embedding") -> DataFrame:
    """Each row of ``vectors`` with a vector that can be projected: ``row``, all its columns, and ``whitened``.

    ``whitened`` holds one value per component. Rows whose vector is null, holds null, infinite or undefined
    entries or has another length are left out; repeated rows all stay.
    """
    found = vectors.select(F.struct("*").alias("row"), F.col(column).alias("vector"))
    numbered = _numbered(found.filter(usable(F.col("vector")) & (F.size("vector") == len(whitening.sums))))
    if not whitening.variances.size or numbered.isEmpty():
        return numbered.select("row", F.array().cast("array<double>").alias("whitened"))
    with _centred(numbered, whitening.n, whitening.sums) as matrix:
        rows = matrix.multiply(_blocks(vectors, whitening.weights, matrix.colsPerBlock)).toIndexedRowMatrix().rows
        projected = rows.map(lambda row: (row.index, row.vector.toArray().tolist())).toDF("index long, whitened array<double>")
        return numbered.join(materialize(projected, "whitened"), "index").select("row", "whitened")


def _numbered(rows: DataFrame) -> DataFrame:
    """Store ``rows`` and number them from 0 in ``index``: the place in the task that wrote the row, after all tasks before."""
    stored = materialize(rows.withColumn("_id", F.monotonically_increasing_id()), "vectors")
    part = F.shiftright("_id", 33)
    sizes = stored.groupBy(part.alias("_part")).count()
    before = F.sum("count").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_start"))
    index = F.col("_start") + F.col("_id").bitwiseAND((1 << 33) - 1)
    return stored.join(starts, part == F.col("_part")).select(*rows.columns, index.alias("index"))


@contextmanager
def _centred(numbered: DataFrame, n: int, sums: np.ndarray) -> Iterator[BlockMatrix]:
    """The vectors minus their mean as a block matrix. The difference is taken before dividing, so whole numbers lose nothing."""
    centred = F.zip_with("vector", F.lit(sums), lambda x, total: (x * F.lit(n) - total) / F.lit(n))
    rows = numbered.select("index", array_to_vector(centred).alias("vector"))
    last = numbered.agg(F.max("index")).first()[0]
    columns = min(len(sums), BLOCK_COLUMNS)
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(rows, "vector"), last + 1, len(sums)).toBlockMatrix(
        max(1, BLOCK_VALUES // columns), columns
    )
    matrix.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield matrix
    finally:
        matrix.blocks.unpersist()


def _gram(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself.

    The result is one block or few, so the rows are dealt to as many tasks as there are
    blocks of them; Spark's Python method lacks that argument of the Scala one.
    """
    left, right = matrix.transpose(), matrix
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, matrix.numRowBlocks)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock).toLocalMatrix().toArray()


def _blocks(vectors: DataFrame, weights: np.ndarray, rows: int) -> BlockMatrix:
    parts = [((k, 0), DenseMatrix(*part.shape, part.ravel(order="F"))) for k in range(-(-len(weights) // rows)) if len(part := weights[k * rows : (k + 1) * rows])]
    return BlockMatrix(vectors.sparkSession.sparkContext.parallelize(parts, len(parts)), rows, weights.shape[1])
