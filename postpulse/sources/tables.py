"""Stored tables of a posts lake, read by name from one root folder.

``raw_posts`` holds parsed raw archive records, ``source_files`` the listing
of the storage tree and ``keyword_rules`` the labelling and country rules.
Each is one Parquet dataset ``<root>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.sources.raw import archives_only


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Raw records of the '.gzip' archives, the input every ingest job reads.

    A table stored as one row group is read by one task, which would then clean
    all records too. For such a table set ``spark.postpulse.readPartitions`` in
    the session: the records are dealt out to that many partitions.
    """
    records = archives_only(table(spark, root, "raw_posts"))
    partitions = spark.conf.get("spark.postpulse.readPartitions", None)
    return records.repartition(int(partitions)) if partitions else records


def source_files(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "source_files")


def keyword_rules(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "keyword_rules")
