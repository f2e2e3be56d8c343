"""Exact duplicates by sorting the corpus on its content.

Sampled splitters deal the texts out by range, each partition is sorted by content
(on disk where it does not fit in memory), and equal texts then stand side by side,
where they are compared in full. The splitters see a short prefix and a hash of a
text, so the driver never holds whole texts.

A text with very many copies is dealt out in up to ``SPREAD`` runs that lie in
neighbouring ranges. Each run finds its size and its document to keep among its own
neighbours; only one row per run is brought together afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postpulse.plans.workspace import materialize

SPREAD = 64


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): the group of rows with the same text.

    Returns doc_id, keep_id (the largest doc_id of the group, which stays), group_size,
    kept and text_sha256. Texts are compared as they are; null counts as empty. A
    null doc_id stays only where its group has no other, and of rows that repeat the
    kept doc_id with the same text one is kept. An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        text.alias("text"),
        F.substring(text, 1, 16).alias("head"),
        F.xxhash64(text).alias("hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SPREAD)).alias("run"),
    )
    ordered = rows.repartitionByRange("head", "hash", "run")
    same = Window.partitionBy("head", "hash", "run", "text")
    placed = materialize(
        ordered.select(
            "doc_id",
            F.row_number().over(same.orderBy(F.desc_nulls_last("doc_id"))).alias("place"),
            F.max("doc_id").over(same).alias("run_keep"),
            F.count(F.lit(1)).over(same).alias("run_size"),
            F.sha2("text", 256).alias("text_sha256"),
        ),
        "exact-duplicates",
    )

    runs = placed.filter("place = 1").groupBy("text_sha256")
    spread = runs.agg(F.max("run_keep").alias("keep"), F.sum("run_size").alias("size"), F.count(F.lit(1)).alias("runs")).filter("runs > 1")
    keep_id = F.when(F.col("runs").isNull(), F.col("run_keep")).otherwise(F.col("keep"))
    return placed.join(spread, "text_sha256", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        (F.col("doc_id").eqNullSafe(keep_id) & (F.col("place") == 1)).alias("kept"),
        "text_sha256",
    )
