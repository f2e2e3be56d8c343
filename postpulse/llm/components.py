"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.plans.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node, component (its smallest node).

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Links then point straight to
    the smallest node of their component. Rows with a null end or with equal ends are
    ignored, so a node without a link to another one has no row.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", "least"), F.struct(F.col("b").alias("a"), "least"))).alias("link")
        )
        links = materialize(small.select("link.a", F.col("link.least").alias("b")).filter("a <> b").distinct(), "components")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
