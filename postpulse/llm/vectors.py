"""What the operators on embeddings share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined entries."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def common_length(vectors: DataFrame, column: str = "vector") -> int:
    """The length that most of the usable vectors have, the greater one of equally frequent ones; 0 if there are none."""
    lengths = vectors.filter(usable(F.col(column))).groupBy(F.size(column).alias("size")).count()
    most = lengths.filter("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0
