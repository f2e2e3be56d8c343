"""Approximate answers in bounded memory for very large archives.

* Frequent items: Spark's frequent-items sketch (``approx_top_k``).
* Distinct counts: HyperLogLog++ (``approx_count_distinct``).
* Estimates from a sample: a seeded hash sample, scaled by 1 / fraction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.operators.model import unit_hash


def frequent_items(df: DataFrame, column: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Top ``k`` values of ``column`` by estimated count: position, value, occurrences.

    ``tracked`` items are followed at once; an estimate is off by at most about
    3.5 / tracked of all rows.
    """
    top = df.filter(F.col(column).isNotNull()).agg(F.call_function("approx_top_k", F.col(column), F.lit(k), F.lit(tracked)).alias("top"))
    found = top.select(F.inline("top")).toDF(column, "occurrences")
    w = Window.orderBy(F.desc("occurrences"), F.asc(column))
    return found.select(F.row_number().over(w).cast("int").alias("position"), column, "occurrences")


def distinct_per_group(
    df: DataFrame, keys: Sequence[str], value: str, rsd: float = 0.01
) -> DataFrame:
    """Rows and an estimate of distinct ``value`` per group, never above the row count."""
    out = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(value, rsd).alias("_est"),
    )
    return out.select(*keys, "rows", F.least("_est", "rows").cast("long").alias("distinct_posts"))


def sampled_counts(
    df: DataFrame,
    keys: Sequence[str],
    fraction: float = 0.01,
    seed: int = 42,
    row_keys: Sequence[str] | None = None,
) -> DataFrame:
    """Counts per group estimated from a Bernoulli sample: sampled rows / fraction."""
    sample = df.filter(unit_hash(list(row_keys or df.columns), seed, "estimate") < fraction)
    return sample.groupBy(*keys).agg((F.count(F.lit(1)) / F.lit(fraction)).alias("estimated_posts"))
