"""Raw archive records: gzip CSV files of scraped posts.

A raw record is one CSV record with up to 18 positional text fields. Records
are represented as a DataFrame with ``source_file``, ``line_no`` and the 18
fields by name; a field is NULL when the record is shorter than its
position, and the empty string when it is present but empty.

The reader uses Spark's CSV source with a declared all-text schema: no
header or type inference, quoted fields may span commas and newlines, and
gzip is decoded natively. Gzip files cannot be split, so read parallelism is
one task per archive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from postpulse.functions.text import drop_invalid_utf8
from postpulse.plans.workspace import materialize

# Positional field names of a raw archive record, positions 0 to 17.
RAW_FIELDS: tuple[str, ...] = (
    "idx", "userid", "username", "acctdesc", "location", "following", "followers",
    "totaltweets", "usercreatedts", "tweetid", "tweetcreatedts", "retweetcount",
    "text", "hashtags", "language", "coordinates", "favorite_count", "extractedts",
)

ARCHIVE_SUFFIX = ".gzip"

_CORRUPT = "_record_text"


def field_count(record_text: Column) -> Column:
    """Number of fields of one CSV record given its raw text.

    Quoted sections are removed first, so commas inside quotes do not count. A
    doubled quote inside a field is two quoted sections side by side. The
    pattern never steps back, so long fields need no stack.
    """
    unquoted = F.regexp_replace(record_text, r'"[^"]*+"', "")
    return F.size(F.split(unquoted, ",", -1))


def _csv_reader(spark: SparkSession, suffix: str):
    fields = [StructField(name, StringType()) for name in RAW_FIELDS]
    schema = StructType(fields + [StructField(_CORRUPT, StringType())])
    return (
        spark.read.schema(schema)
        .option("header", False)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .option("encoding", "UTF-8")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*" + suffix)
        .option("ignoreCorruptFiles", True)
    )


def read_raw_posts(
    spark: SparkSession,
    root: str | Sequence[str],
    suffix: str = ARCHIVE_SUFFIX,
    with_line_numbers: bool = True,
    partitions: int | None = None,
    fields: Sequence[str] = RAW_FIELDS,
) -> DataFrame:
    """Read every archive under ``root`` (recursively) ending in ``suffix``.

    Returns the raw record shape (see module doc). Empty or unreadable files
    give no rows and do not fail the job. Invalid UTF-8 bytes are removed.
    A record of exactly 18 fields is taken as read; for other widths the
    reader's record text gives the true number of fields, so positions past
    the end are NULL and present-but-empty fields are the empty string.
    ``line_no`` numbers records within their file from 1; for that the records
    are stored once, so ingest, which does not need it, can skip it.
    ``partitions`` deals the records out anew, for a few large archives whose
    cleaning would otherwise stay in the tasks that read them. ``fields`` names the
    fields to return; the others are not stored.
    """
    paths = [root] if isinstance(root, str) else list(root)
    df = _csv_reader(spark, suffix).csv(paths)
    df = df.withColumn("source_file", F.col("_metadata.file_path"))
    n_fields = F.when(F.col(_CORRUPT).isNull(), F.lit(len(RAW_FIELDS))).otherwise(
        field_count(F.col(_CORRUPT))
    )
    df = df.withColumn("_n", n_fields)
    cols = [
        F.when(F.lit(i) < F.col("_n"), F.coalesce(drop_invalid_utf8(name), F.lit(""))).alias(name)
        for i, name in enumerate(RAW_FIELDS)
        if name in fields
    ]
    records = df.select("source_file", *cols)
    records = number_records(records) if with_line_numbers else records.withColumn("line_no", F.lit(None).cast("long"))
    records = records.select("source_file", "line_no", *fields)
    return records.repartition(partitions) if partitions else records


def number_records(df: DataFrame) -> DataFrame:
    """Add ``line_no``, the 1-based record number within each file.

    An archive is never split, so its records are read in order by one task
    and get consecutive ids from ``monotonically_increasing_id``. The number
    is the distance from the file's first id, which is one row per archive.
    The records are stored with their ids first, so no archive is decoded twice, and
    stay where they are: the first ids go to every task.
    """
    stored = materialize(df.withColumn("_rid", F.monotonically_increasing_id()), "records")
    first = stored.groupBy("source_file").agg(F.min("_rid").alias("_first"))
    numbered = stored.join(F.broadcast(first), "source_file").withColumn("line_no", F.col("_rid") - F.col("_first") + 1)
    return numbered.drop("_rid", "_first")


def archives_only(raw: DataFrame, suffix: str = ARCHIVE_SUFFIX) -> DataFrame:
    """Keep records of archives whose file name ends in ``suffix`` (case-sensitive)."""
    return raw.filter(F.col("source_file").endswith(suffix))
