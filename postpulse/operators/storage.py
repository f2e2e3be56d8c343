"""Storage footprint of raw archives and of the processed table.

Works on a listing ``(path, length)``: Spark's ``binaryFile`` metadata
(see ``sources.files.list_files``) or a stored listing table. Job markers
(``_SUCCESS``) and checksum files (``.crc``) are not data and are skipped.
All sizes come from one aggregate over the listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIB = float(1 << 20)
GIB = float(1 << 30)


def data_file(root: str, suffixes: Sequence[str] | None = None) -> Column:
    """True for listing rows under ``root`` that are data files with one of ``suffixes``."""
    path = F.col("path")
    cond = path.startswith(root) & ~path.contains("_SUCCESS") & ~path.endswith(".crc")
    if suffixes:
        ends = F.lit(False)
        for s in suffixes:
            ends = ends | path.endswith(s)
        cond = cond & ends
    return cond


def _sums(cond: Column, prefix: str) -> list[Column]:
    return [
        F.coalesce(F.sum(F.when(cond, F.col("length"))), F.lit(0)).cast("long").alias(f"{prefix}_bytes"),
        F.count(F.when(cond, 1)).cast("long").alias(f"{prefix}_files"),
    ]


def storage_footprint(
    listing: DataFrame, zones: Sequence[tuple[str, str, Sequence[str] | None]]
) -> DataFrame:
    """Bytes and files per zone ``(name, root, suffixes)``; a zone with no files gives 0 and 0."""
    aggs = []
    for i, (_, root, suffixes) in enumerate(zones):
        aggs += _sums(data_file(root, suffixes), f"z{i}")
    totals = listing.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("zone"),
            F.col(f"z{i}_bytes").alias("bytes"),
            F.col(f"z{i}_files").alias("files"),
        )
        for i, (name, _, _) in enumerate(zones)
    ]
    return totals.select(F.explode(F.array(*rows)).alias("z")).select("z.*")


def storage_comparison(
    listing: DataFrame,
    raw_root: str,
    raw_suffixes: Sequence[str] | None,
    processed_root: str,
    processed_suffixes: Sequence[str] | None = None,
) -> DataFrame:
    """One row: raw and processed bytes and files, MiB, GiB and the share retained and saved.

    Percentages are NULL when there are no raw bytes.
    """
    totals = listing.agg(
        *_sums(data_file(raw_root, raw_suffixes), "raw"),
        *_sums(data_file(processed_root, processed_suffixes), "processed"),
    )
    retained = F.try_divide(F.col("processed_bytes") * 100.0, F.col("raw_bytes").cast("double"))
    return totals.select(
        "raw_bytes",
        "raw_files",
        "processed_bytes",
        "processed_files",
        (F.col("raw_bytes") / MIB).alias("raw_mib"),
        (F.col("raw_bytes") / GIB).alias("raw_gib"),
        (F.col("processed_bytes") / MIB).alias("processed_mib"),
        (F.col("processed_bytes") / GIB).alias("processed_gib"),
        F.when(F.col("raw_bytes") > 0, retained).alias("retained_pct"),
        F.when(F.col("raw_bytes") > 0, 100.0 - retained).alias("saved_pct"),
    )
