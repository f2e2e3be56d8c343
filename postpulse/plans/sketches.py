"""Approximate report jobs for archives too large for exact answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import hashtags as H
from postpulse.operators import sketches as ops
from postpulse.operators.ingest import RECORD_KEY
from postpulse.plans.labels import labelled_records


def approx_top_hashtags(spark: SparkSession, root: str, k: int = 10, tracked: int = 10_000) -> DataFrame:
    """Top ``k`` tags with counts estimated in bounded memory."""
    tags = H.extract_hashtags(labelled_records(spark, root), list(RECORD_KEY))
    return ops.frequent_items(tags, "tag", k, tracked)


def approx_distinct_posts_per_day(spark: SparkSession, root: str) -> DataFrame:
    return ops.distinct_per_group(labelled_records(spark, root), ["date"], "tweet_id")


def sample_daily_sentiment_estimate(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    return ops.sampled_counts(labelled_records(spark, root), ["date", "sentiment"], fraction, seed, RECORD_KEY)
