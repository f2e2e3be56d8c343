"""File listings of a storage tree: ``(path, length, modified_at)``.

A listing comes from Spark's ``binaryFile`` source, which reads only file
metadata when the content column is not selected, or from a stored listing
table with the same columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = "path string, length long, modified_at timestamp"


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursive listing of ``root``; a missing root gives an empty listing.

    Spark's file index leaves out empty files and names starting with '_' or
    '.', so job markers, checksum files and empty archives do not appear.
    """
    try:
        df = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    return df.select(
        F.col("path"), F.col("length"), F.col("modificationTime").alias("modified_at")
    )


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified form of ``path`` (scheme and authority), as listings report it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def under_root(listing: DataFrame, root: str) -> DataFrame:
    """Listing rows whose path starts with ``root``."""
    return listing.filter(F.col("path").startswith(root))


def discover_files(
    listing: DataFrame, root: str, suffixes: Sequence[str] = (".gzip",)
) -> DataFrame:
    """Non-empty files under ``root`` whose name ends in one of ``suffixes``.

    Case-sensitive; hidden names are listed like others. Columns path, length.
    """
    ends = F.lit(False)
    for s in suffixes:
        ends = ends | F.col("path").endswith(s)
    return (
        under_root(listing, root)
        .filter(ends & (F.col("length") > 0))
        .select("path", "length")
    )
