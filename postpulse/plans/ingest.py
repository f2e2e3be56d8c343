"""Ingest jobs over a posts lake: raw records in, clean posts and audits out.

Each job takes the session and the folder holding the lake's tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
DuckDB SQL over tables registered under their names; tests compare the two.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators import ingest as ops
from postpulse.plans.workspace import job_dir, materialize
from postpulse.sources.files import discover_files as select_archives
from postpulse.sources.tables import raw_records, source_files

# Where archives and the processed table sit in the storage listing.
RAW_ROOT = "/lake/posts/raw/"
CLEAN_ROOT = "/lake/posts/clean/"


def _ws_trim_sql(col: str) -> str:
    return f"regexp_replace({col}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"


def count_sql(col: str) -> str:
    """DuckDB expression reading a count leniently, as ``parse_count`` does."""
    s = _ws_trim_sql(col)
    return (
        f"coalesce(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN try_cast({s} AS BIGINT) END, "
        f"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN try_cast(trunc(try_cast({s} AS DOUBLE)) AS BIGINT) END, 0)"
    )


FOLD_CASE_SQL_EXPR = "lower(trim(text, ' '))"
STRIP_URLS_SQL_EXPR = "regexp_replace({}, 'http[^ \\t\\n\\x0B\\f\\r]+', '', 'g')"
STRIP_MENTIONS_SQL_EXPR = "regexp_replace({}, '@[A-Za-z0-9_]+', '', 'g')"
KEEP_SCRIPTS_SQL_EXPR = (
    "regexp_replace({}, '[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r\\x{{0400}}-\\x{{04FF}}\\x{{00C0}}-\\x{{024F}}]', ' ', 'g')"
)
COLLAPSE_WS_SQL_EXPR = "regexp_replace({}, '[ \\t\\n\\x0B\\f\\r]+', ' ', 'g')"
CLEAN_TEXT_SQL_EXPR = COLLAPSE_WS_SQL_EXPR.format(
    KEEP_SCRIPTS_SQL_EXPR.format(
        STRIP_MENTIONS_SQL_EXPR.format(STRIP_URLS_SQL_EXPR.format(FOLD_CASE_SQL_EXPR))
    )
)

# Every '.gzip' archive record with its cleaned text and first reject reason.
CLASSIFIED_RECORDS_SQL = f"""
SELECT *,
  CASE WHEN language IS NULL THEN 'short_record'
       WHEN language NOT IN ('en', 'ru', 'uk', 'pl', 'de') THEN 'bad_language'
       WHEN NOT (coalesce(regexp_full_match(tweetid, '[0-9]+'), false)
                 AND try_cast(tweetid AS BIGINT) IS NOT NULL) THEN 'bad_id'
       WHEN text_clean = '' THEN 'empty_text' END AS reason
FROM (SELECT *, {CLEAN_TEXT_SQL_EXPR} AS text_clean
      FROM raw_posts WHERE suffix(source_file, '.gzip'))
"""

# The clean posts table, with each post's record identity.
CLEAN_RECORDS_SQL = f"""
SELECT source_file, line_no, extractedts, favorite_count, userid, username,
  try_cast(tweetid AS BIGINT) AS tweet_id, text, tweetcreatedts AS created_at, location, hashtags,
  {count_sql('retweetcount')} AS retweet_count, {count_sql('followers')} AS user_followers,
  language AS lang, text_clean
FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reason IS NULL
"""

INGEST_POSTS_SQL = f"""
SELECT tweet_id, text, created_at, location, hashtags, retweet_count, user_followers, lang, text_clean
FROM ({CLEAN_RECORDS_SQL})
"""


def valid_posts(spark: SparkSession, root: str) -> DataFrame:
    """Validated, cleaned posts of every archive record, not stored."""
    return ops.clean_posts(raw_records(spark, root)).select(*ops.POST_COLUMNS)


def ingest_posts(spark: SparkSession, root: str) -> DataFrame:
    """Run the ingest job over the lake's records and return the clean posts table it wrote.

    The report of rows per language and in total is stored beside the table.
    """
    base = job_dir(spark, "ingest")
    run_ingest(spark, raw_records(spark, root), f"{base}/posts").write.parquet(f"{base}/report")
    return spark.read.parquet(f"{base}/posts")


def clean_records(spark: SparkSession, root: str, extra: Sequence[str] = ()) -> DataFrame:
    """Clean posts with their record identity (source_file, line_no) and ``extra`` raw fields."""
    return ops.clean_posts(raw_records(spark, root), keep=(*ops.RECORD_KEY, *extra))


def write_clean_posts(posts: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Overwrite the clean posts table at ``path`` as Parquet.

    ``partition_by`` (for example ``("lang",)``) lays the table out in one
    folder per value, so later filters on those columns skip whole folders.
    """
    writer = posts.select(*ops.POST_COLUMNS).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def run_ingest(
    spark: SparkSession, raw: DataFrame, out: str, partition_by: Sequence[str] = (), rejects: str | None = None
) -> DataFrame:
    """Ingest ``raw`` records into ``out`` and report rows per language and in total.

    With ``rejects``, the records that ingest drops go to a quarantine table there, unchanged and with
    a reason. Records are then read, cleaned and judged once for both tables.

    The report is read back from the written table, not from the archives; the total is the row with ``lang`` NULL.
    """
    if rejects:
        judged = materialize(ops.classify_records(raw), "judged_records")
        write_clean_posts(ops.kept_posts(judged), out, partition_by)
        ops.rejected_records(judged).write.mode("overwrite").parquet(rejects)
    else:
        write_clean_posts(ops.clean_posts(raw), out, partition_by)
    posts = spark.read.parquet(out)
    return posts.rollup("lang").agg(F.count(F.lit(1)).alias("posts")).orderBy(F.asc_nulls_last("lang"))


def scan_posts(
    spark: SparkSession,
    root: str,
    columns: Sequence[str] = ("tweet_id", "created_at", "location", "hashtags", "retweet_count", "lang"),
) -> DataFrame:
    """Store the clean posts, then read back only ``columns`` from storage."""
    path = job_dir(spark, "clean_posts")
    write_clean_posts(ops.clean_posts(raw_records(spark, root)), path)
    return spark.read.parquet(path).select(*columns)


SCAN_POSTS_SQL = f"""
SELECT tweet_id, created_at, location, hashtags, retweet_count, lang FROM ({CLEAN_RECORDS_SQL})
"""


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty '.gzip' archives under the raw root of the storage listing."""
    return select_archives(source_files(spark, root), RAW_ROOT, (".gzip",))


DISCOVER_FILES_SQL = f"""
SELECT path, length FROM source_files
WHERE starts_with(path, '{RAW_ROOT}') AND suffix(path, '.gzip') AND length > 0
"""


def read_skipping_corrupt(spark: SparkSession, root: str) -> DataFrame:
    """Records of every listed '.gzip' archive; unreadable archives give none."""
    listed = (
        source_files(spark, root)
        .filter(F.col("path").startswith(RAW_ROOT) & F.col("path").endswith(".gzip"))
        .select(F.col("path").alias("source_file"))
    )
    return raw_records(spark, root).join(listed, "source_file", "left_semi").select(
        "source_file", "line_no", "tweetid", "language"
    )


READ_SKIPPING_CORRUPT_SQL = f"""
SELECT source_file, line_no, tweetid, language FROM raw_posts
WHERE source_file IN (SELECT path FROM source_files
                      WHERE starts_with(path, '{RAW_ROOT}') AND suffix(path, '.gzip'))
"""


def archive_records(spark: SparkSession, root: str) -> DataFrame:
    """All records of the '.gzip' archives in the raw record shape."""
    return raw_records(spark, root)


ARCHIVE_RECORDS_SQL = "SELECT * FROM raw_posts WHERE suffix(source_file, '.gzip')"


def project_post_fields(spark: SparkSession, root: str) -> DataFrame:
    return ops.project_post_fields(raw_records(spark, root))


PROJECT_POST_FIELDS_SQL = """
SELECT source_file, line_no, tweetid AS tweet_id, text, tweetcreatedts AS created_at, location,
  hashtags, retweetcount AS retweet_count, followers AS user_followers, language AS lang
FROM raw_posts WHERE suffix(source_file, '.gzip') AND language IS NOT NULL
"""


def drop_short_records(spark: SparkSession, root: str) -> DataFrame:
    return ops.drop_short_records(raw_records(spark, root)).select(
        "source_file", "line_no", ops.n_fields().alias("n_fields")
    )


DROP_SHORT_RECORDS_SQL = """
SELECT source_file, line_no,
  CAST(CASE WHEN extractedts IS NOT NULL THEN 18 WHEN favorite_count IS NOT NULL THEN 17
            WHEN coordinates IS NOT NULL THEN 16 ELSE 15 END AS INTEGER) AS n_fields
FROM raw_posts WHERE suffix(source_file, '.gzip') AND language IS NOT NULL
"""


def filter_languages(spark: SparkSession, root: str) -> DataFrame:
    return ops.filter_languages(raw_records(spark, root)).select(
        "source_file", "line_no", F.col("language").alias("lang")
    )


FILTER_LANGUAGES_SQL = """
SELECT source_file, line_no, language AS lang FROM raw_posts
WHERE suffix(source_file, '.gzip') AND language IN ('en', 'ru', 'uk', 'pl', 'de')
"""


def validate_ids(spark: SparkSession, root: str) -> DataFrame:
    return ops.validate_ids(raw_records(spark, root)).select("source_file", "line_no", "tweet_id")


VALIDATE_IDS_SQL = """
SELECT source_file, line_no, try_cast(tweetid AS BIGINT) AS tweet_id FROM raw_posts
WHERE suffix(source_file, '.gzip') AND regexp_full_match(tweetid, '[0-9]+')
  AND try_cast(tweetid AS BIGINT) IS NOT NULL
"""


def coerce_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.coerce_counts(raw_records(spark, root)).select(
        "source_file", "line_no", "retweet_count", "user_followers"
    )


COERCE_COUNTS_SQL = f"""
SELECT source_file, line_no, {count_sql('retweetcount')} AS retweet_count,
  {count_sql('followers')} AS user_followers
FROM raw_posts WHERE suffix(source_file, '.gzip')
"""


def _text_step(spark: SparkSession, root: str, fn) -> DataFrame:
    return (
        raw_records(spark, root)
        .filter(F.col("text").isNotNull())
        .select("source_file", "line_no", fn("text").alias("value"))
    )


def fold_case(spark: SparkSession, root: str) -> DataFrame:
    return _text_step(spark, root, T.fold_case)


def strip_urls(spark: SparkSession, root: str) -> DataFrame:
    return _text_step(spark, root, T.strip_urls)


def strip_mentions(spark: SparkSession, root: str) -> DataFrame:
    return _text_step(spark, root, T.strip_mentions)


def keep_scripts(spark: SparkSession, root: str) -> DataFrame:
    return _text_step(spark, root, T.keep_scripts)


def collapse_whitespace(spark: SparkSession, root: str) -> DataFrame:
    return _text_step(spark, root, T.collapse_whitespace)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return _text_step(spark, root, T.clean_text).withColumnRenamed("value", "text_clean")


def _text_step_sql(expr: str, name: str = "value") -> str:
    return (
        f"SELECT source_file, line_no, {expr} AS {name} FROM raw_posts "
        "WHERE suffix(source_file, '.gzip') AND text IS NOT NULL"
    )


FOLD_CASE_SQL = _text_step_sql(FOLD_CASE_SQL_EXPR)
STRIP_URLS_SQL = _text_step_sql(STRIP_URLS_SQL_EXPR.format("text"))
STRIP_MENTIONS_SQL = _text_step_sql(STRIP_MENTIONS_SQL_EXPR.format("text"))
KEEP_SCRIPTS_SQL = _text_step_sql(KEEP_SCRIPTS_SQL_EXPR.format("text"))
COLLAPSE_WHITESPACE_SQL = _text_step_sql(COLLAPSE_WS_SQL_EXPR.format("text"))
CLEAN_TEXT_SQL = _text_step_sql(CLEAN_TEXT_SQL_EXPR, "text_clean")


def drop_empty_text(spark: SparkSession, root: str) -> DataFrame:
    return ops.drop_empty_text(clean_text(spark, root))


DROP_EMPTY_TEXT_SQL = f"SELECT * FROM ({CLEAN_TEXT_SQL}) WHERE text_clean <> ''"


def drop_null_text(spark: SparkSession, root: str) -> DataFrame:
    return ops.drop_null_text(valid_posts(spark, root)).select("tweet_id", "text_clean", "lang")


DROP_NULL_TEXT_SQL = f"""
SELECT tweet_id, text_clean, lang FROM ({CLEAN_RECORDS_SQL}) WHERE text_clean IS NOT NULL
"""


def preview_posts(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean posts by (tweet_id, text_clean, lang), numbered from 1."""
    first = (
        valid_posts(spark, root)
        .select("tweet_id", "text_clean", "lang")
        .orderBy("tweet_id", "text_clean", "lang")
        .limit(n)
    )
    return _numbered(first, ["tweet_id", "text_clean", "lang"])


def _numbered(df: DataFrame, order: Sequence) -> DataFrame:
    """Add ``position`` 1..n in ``order``; only for small, already limited frames."""
    from pyspark.sql.window import Window

    w = Window.orderBy(*order)
    return df.select(F.row_number().over(w).cast("int").alias("position"), *df.columns)


PREVIEW_POSTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY tweet_id, text_clean, lang) AS INTEGER) AS position,
  tweet_id, text_clean, lang
FROM ({CLEAN_RECORDS_SQL}) ORDER BY tweet_id, text_clean, lang LIMIT 5
"""


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """Rows read, kept after cleaning, and ready for labelling, in one pass."""
    classified = ops.classify_records(raw_records(spark, root))
    kept = F.col("reason").isNull()
    totals = classified.agg(
        F.count(F.lit(1)).alias("read"),
        F.count(F.when(kept, 1)).alias("clean"),
        F.count(F.when(kept & F.col("text_clean").isNotNull(), 1)).alias("labelled"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("rows"))
                    for s in ("read", "clean", "labelled")
                ]
            )
        ).alias("r")
    ).select("r.stage", "r.rows")


ROW_COUNT_SQL = f"""
SELECT 'read' AS stage, count(*)::BIGINT AS rows FROM ({ARCHIVE_RECORDS_SQL})
UNION ALL SELECT 'clean', count(*)::BIGINT FROM ({CLEAN_RECORDS_SQL})
UNION ALL SELECT 'labelled', count(text_clean)::BIGINT FROM ({CLEAN_RECORDS_SQL})
"""


def language_distribution_of(posts: DataFrame) -> DataFrame:
    return posts.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))


def language_distribution(spark: SparkSession, root: str) -> DataFrame:
    return language_distribution_of(valid_posts(spark, root))


LANGUAGE_DISTRIBUTION_SQL = f"""
SELECT lang, count(*)::BIGINT AS posts FROM ({CLEAN_RECORDS_SQL}) GROUP BY lang
"""


def ingest_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Ingest with a quarantine table (rejected records, unchanged, with a reason) beside the clean one; read it back."""
    base = job_dir(spark, "ingest")
    run_ingest(spark, raw_records(spark, root), f"{base}/posts", rejects=f"{base}/rejects")
    return spark.read.parquet(f"{base}/rejects").select("source_file", "line_no", "reason")


INGEST_REJECTS_SQL = f"""
SELECT source_file, line_no, reason FROM ({CLASSIFIED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""


def ingest_file_report(spark: SparkSession, root: str) -> DataFrame:
    listing = source_files(spark, root).filter(F.col("path").endswith(".gzip"))
    return ops.file_report(listing, raw_records(spark, root))


INGEST_FILE_REPORT_SQL = f"""
SELECT f.path, f.length, coalesce(r.records, 0)::BIGINT AS records, coalesce(r.kept, 0)::BIGINT AS kept,
  (coalesce(r.records, 0) - coalesce(r.kept, 0))::BIGINT AS rejected
FROM source_files f LEFT JOIN (
  SELECT source_file, count(*) AS records, count(*) FILTER (WHERE reason IS NULL) AS kept
  FROM ({CLASSIFIED_RECORDS_SQL}) GROUP BY source_file) r ON f.path = r.source_file
WHERE suffix(f.path, '.gzip')
"""


def dedupe_exact_records(spark: SparkSession, root: str) -> DataFrame:
    return ops.dedupe_exact_records(raw_records(spark, root))


_ALL_FIELDS_SQL = (
    "idx, userid, username, acctdesc, location, following, followers, totaltweets, usercreatedts, "
    "tweetid, tweetcreatedts, retweetcount, text, hashtags, language, coordinates, favorite_count, extractedts"
)

DEDUPE_EXACT_RECORDS_SQL = f"""
SELECT min({{'f': source_file, 'l': line_no}}).f AS first_file, min({{'f': source_file, 'l': line_no}}).l AS first_line,
  tweetid, extractedts, count(*)::BIGINT AS copies
FROM raw_posts WHERE suffix(source_file, '.gzip') GROUP BY {_ALL_FIELDS_SQL}
"""


def upsert_latest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The clean table with one row per post id: its most recently scraped version.

    Merged into a stored table in two rounds, the first archive's posts and
    then all posts, so the result also shows that merging versions a table
    already holds changes nothing.
    """
    cands = materialize(ops.upsert_candidates(raw_records(spark, root)), "latest_candidates")
    table = job_dir(spark, "latest_posts")
    first_file = cands.agg(F.min("source_file")).scalar()
    upsert_into(spark, table, cands.filter(F.col("source_file") == first_file))
    return upsert_into(spark, table, cands).select(*ops.POST_COLUMNS, "scraped_at")


def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge new versions into a latest-version table; idempotent and order-free."""
    return ops.latest_posts(existing.unionByName(updates, allowMissingColumns=True))


def upsert_into(spark: SparkSession, table: str, updates: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge ``updates`` into the latest-version table at ``table`` by tweet_id.

    Older versions are replaced and new ids inserted; merging the same
    versions again leaves the table unchanged. The table is partitioned into
    ``buckets`` by id, a number that must stay the same for the life of a
    table. Only buckets that have updates are read and rewritten; the others
    keep their files. The merged buckets are stored in a job folder first, so
    a failure while they replace the old ones leaves a complete copy there.
    """
    updates = updates.withColumn("bucket", F.pmod(F.xxhash64("tweet_id"), F.lit(buckets)).cast("int"))
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        touched = [row["bucket"] for row in updates.select("bucket").distinct().collect()]
        stored = spark.read.schema(updates.schema).parquet(table)
        merged = materialize(merge_latest(stored.filter(F.col("bucket").isin(touched)), updates), "latest_posts_merge")
    else:
        merged = ops.latest_posts(updates)
    writer = merged.hint("rebalance", F.col("bucket")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("bucket").parquet(table)
    return spark.read.schema(updates.schema).parquet(table).drop("bucket")


UPSERT_LATEST_POSTS_SQL = f"""
SELECT tweet_id, text, created_at, location, hashtags, retweet_count, user_followers, lang, text_clean,
  extractedts AS scraped_at
FROM ({CLEAN_RECORDS_SQL})
QUALIFY row_number() OVER (PARTITION BY tweet_id
  ORDER BY extractedts DESC NULLS LAST, source_file DESC, line_no DESC) = 1
"""
