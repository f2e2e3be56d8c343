"""Jobs that look for copied messages and for posts that spread unusually fast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import spread as ops
from postpulse.functions.text import post_date
from postpulse.plans.ingest import CLEAN_RECORDS_SQL, clean_records
from postpulse.plans.labels import LABELLED_RECORDS_SQL
from postpulse.plans.trends import clock_sql


def message_spread(spark: SparkSession, root: str) -> DataFrame:
    """Messages that several accounts posted in the same words."""
    posts = clean_records(spark, root, ("userid",))
    return ops.message_spread(posts.select("userid", "tweet_id", "text_clean", post_date("created_at").alias("date")))


MESSAGE_SPREAD_SQL = f"""
SELECT message, count(DISTINCT userid)::BIGINT AS accounts, count(DISTINCT tweet_id)::BIGINT AS posts,
  min(date) AS first_date, max(date) AS last_date
FROM (SELECT *, regexp_replace(trim(text_clean, ' '), '^rt( |$)', '') AS message FROM ({LABELLED_RECORDS_SQL}))
WHERE userid <> '' AND message <> ''
GROUP BY message HAVING count(DISTINCT userid) >= 2
"""


def repost_growth(spark: SparkSession, root: str) -> DataFrame:
    """How fast the reposts of every post grew between scrapes."""
    return ops.repost_growth(clean_records(spark, root, ("extractedts",)).select("tweet_id", "retweet_count", "extractedts"))


REPOST_GROWTH_SQL = f"""
WITH versions AS (
  SELECT tweet_id, {clock_sql('extractedts')} AS scraped, max(retweet_count) AS reposts FROM ({CLEAN_RECORDS_SQL})
  GROUP BY ALL HAVING scraped IS NOT NULL)
SELECT tweet_id, count(*)::BIGINT AS scrapes, (max(scraped) - min(scraped)) / 3600.0 AS hours,
  (arg_max(reposts, scraped) - arg_min(reposts, scraped))::BIGINT AS gained,
  (arg_max(reposts, scraped) - arg_min(reposts, scraped)) / ((max(scraped) - min(scraped)) / 3600.0) AS gained_per_hour
FROM versions GROUP BY tweet_id HAVING count(*) > 1
"""
