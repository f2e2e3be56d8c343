"""Jobs over the network of accounts that mention each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import network as ops
from postpulse.plans.ingest import clean_records


def authored_posts(spark: SparkSession, root: str) -> DataFrame:
    """Clean posts with their author's handle."""
    return clean_records(spark, root, ("username",))


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    """Every account that mentions another one or is mentioned, with its influence."""
    return ops.influence(ops.mention_links(authored_posts(spark, root)))
