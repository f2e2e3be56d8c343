"""Storage audit jobs: how much the processed table saves over the raw archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import storage as ops
from postpulse.plans.ingest import CLEAN_ROOT, RAW_ROOT
from postpulse.sources.files import list_files, qualify
from postpulse.sources.tables import source_files

RAW_SUFFIXES = (".gzip", ".gz")


def storage_footprint(spark: SparkSession, root: str) -> DataFrame:
    zones = [("raw", RAW_ROOT, RAW_SUFFIXES), ("processed", CLEAN_ROOT, None)]
    return ops.storage_footprint(source_files(spark, root), zones)


def _data_sql(root: str, suffixes=None) -> str:
    cond = f"starts_with(path, '{root}') AND NOT contains(path, '_SUCCESS') AND NOT suffix(path, '.crc')"
    if suffixes:
        cond += " AND (" + " OR ".join(f"suffix(path, '{s}')" for s in suffixes) + ")"
    return cond


_RAW = _data_sql(RAW_ROOT, RAW_SUFFIXES)
_PROCESSED = _data_sql(CLEAN_ROOT)

STORAGE_FOOTPRINT_SQL = f"""
SELECT 'raw' AS zone, coalesce(sum(length), 0)::BIGINT AS bytes, count(*)::BIGINT AS files FROM source_files WHERE {_RAW}
UNION ALL
SELECT 'processed', coalesce(sum(length), 0)::BIGINT, count(*)::BIGINT FROM source_files WHERE {_PROCESSED}
"""


def storage_audit(spark: SparkSession, root: str) -> DataFrame:
    return ops.storage_comparison(source_files(spark, root), RAW_ROOT, RAW_SUFFIXES, CLEAN_ROOT)


STORAGE_AUDIT_SQL = f"""
SELECT raw_bytes, raw_files, processed_bytes, processed_files,
  raw_bytes / 1048576.0 AS raw_mib, raw_bytes / 1073741824.0 AS raw_gib,
  processed_bytes / 1048576.0 AS processed_mib, processed_bytes / 1073741824.0 AS processed_gib,
  CASE WHEN raw_bytes > 0 THEN 100.0 * processed_bytes / raw_bytes END AS retained_pct,
  CASE WHEN raw_bytes > 0 THEN 100.0 - 100.0 * processed_bytes / raw_bytes END AS saved_pct
FROM (SELECT
  coalesce(sum(length) FILTER (WHERE {_RAW}), 0)::BIGINT AS raw_bytes, count(*) FILTER (WHERE {_RAW})::BIGINT AS raw_files,
  coalesce(sum(length) FILTER (WHERE {_PROCESSED}), 0)::BIGINT AS processed_bytes,
  count(*) FILTER (WHERE {_PROCESSED})::BIGINT AS processed_files
  FROM source_files)
"""


def storage_reduction(spark: SparkSession, root: str) -> DataFrame:
    return storage_audit(spark, root).select(
        "raw_mib", "raw_gib", "processed_mib", "processed_gib", "retained_pct", "saved_pct"
    )


STORAGE_REDUCTION_SQL = f"""
SELECT raw_mib, raw_gib, processed_mib, processed_gib, retained_pct, saved_pct FROM ({STORAGE_AUDIT_SQL})
"""


def audit_paths(
    spark: SparkSession, raw_root: str, processed_root: str, raw_suffixes=RAW_SUFFIXES
) -> DataFrame:
    """Storage comparison of two real folders; a missing folder counts as empty.

    Spark's file listing does not show empty files or names starting with
    '_' or '.', so those are not counted here.
    """
    raw_root, processed_root = qualify(spark, raw_root), qualify(spark, processed_root)
    listing = list_files(spark, raw_root).unionByName(list_files(spark, processed_root))
    return ops.storage_comparison(listing, raw_root, raw_suffixes, processed_root)
