"""Ingest of JSON archives into the clean posts table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators import ingest as ops
from postpulse.plans.ingest import CLEAN_TEXT_SQL_EXPR, count_sql, write_clean_posts
from postpulse.plans.workspace import materialize
from postpulse.sources.json_posts import raw_records_of

BAD_JSON = "bad_json"


def run_json_ingest(lines: DataFrame, out: str, rejects: str) -> DataFrame:
    """Ingest ``lines`` (source_file, line_no, line): clean posts to ``out``, all other lines to ``rejects``.

    Rejected lines are stored unchanged, with the first reason that applies. Returns every line's
    source_file, line_no and reason, with the post's columns for those that were kept. Lines are parsed
    and cleaned once for all three.
    """
    records = ops.with_clean_text(raw_records_of(lines))
    reason = F.when(~F.col("is_object"), F.lit(BAD_JSON)).otherwise(ops.reject_reason())
    found = materialize(records.withColumn("reason", reason), "json_records")
    posts = ops.kept_posts(found, ops.RECORD_KEY)
    write_clean_posts(posts, out)
    dropped = found.filter("reason is not null").select("source_file", "line_no", "line", "reason")
    dropped.write.mode("overwrite").parquet(rejects)
    kept = posts.withColumn("reason", F.lit(None).cast("string"))
    columns = ("source_file", "line_no", "reason", *ops.POST_COLUMNS)
    return kept.select(*columns).unionByName(dropped.drop("line"), allowMissingColumns=True)


def _field(name: str) -> str:
    return f"coalesce(json_extract_string(object, '$.{name}'), '')"


INGEST_JSON_POSTS_SQL = f"""
WITH objects AS (SELECT source_file, line_no, CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN line END AS object
                 FROM json_posts),
fields AS (SELECT source_file, line_no, object, {_field('tweet_id')} AS id, {_field('text')} AS text, {_field('created_at')} AS created_at,
  {_field('location')} AS location, {_field('retweet_count')} AS reposts, {_field('user_followers')} AS followers, {_field('lang')} AS lang,
  '[' || coalesce(array_to_string(list_transform(json_extract_string(object, '$.hashtags[*]'), lambda tag: '''' || tag || ''''), ', '), '') || ']' AS hashtags
  FROM objects),
cleaned AS (SELECT *, {CLEAN_TEXT_SQL_EXPR} AS text_clean FROM fields),
judged AS (SELECT *, CASE WHEN object IS NULL THEN '{BAD_JSON}'
    WHEN lang NOT IN ('en', 'ru', 'uk', 'pl', 'de') THEN 'bad_language'
    WHEN NOT (regexp_full_match(id, '[0-9]+') AND try_cast(id AS BIGINT) IS NOT NULL) THEN 'bad_id'
    WHEN text_clean = '' THEN 'empty_text' END AS reason FROM cleaned)
SELECT source_file, line_no, reason, try_cast(id AS BIGINT) AS tweet_id, text, created_at, location, hashtags,
  {count_sql('reposts')} AS retweet_count, {count_sql('followers')} AS user_followers, lang, text_clean FROM judged WHERE reason IS NULL
UNION ALL SELECT source_file, line_no, reason, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM judged WHERE reason IS NOT NULL
"""
