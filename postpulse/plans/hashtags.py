"""Hashtag jobs: extraction, counts, top tags and their sentiment and daily trend."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import post_date
from postpulse.operators import hashtags as ops
from postpulse.operators import trends as T
from postpulse.plans.ingest import clean_records
from postpulse.plans.labels import LABELLED_RECORDS_SQL, labelled_records
from postpulse.plans.workspace import materialize

_KEY = ["source_file", "line_no"]


def _tags(spark: SparkSession, root: str, keep=("sentiment", "date")) -> DataFrame:
    return ops.extract_hashtags(labelled_records(spark, root), [*_KEY, *keep])


def extract_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return _tags(spark, root, ()).select(*_KEY, "piece", "tag")


# Every comma-separated piece of every kept post's tag list, lower-cased and trimmed.
TAG_PIECES_SQL = f"""
SELECT source_file, line_no, sentiment, date, country, i::INTEGER AS piece, trim(lower(parts[i]), ' ') AS value
FROM (SELECT *, string_split(regexp_replace(hashtags,
        '\\{{text:|''text'':|''indices'':|[{{\\[\\]}}'']|[0-9]+|:', ' ', 'g'), ',') AS parts
      FROM ({LABELLED_RECORDS_SQL}) WHERE hashtags IS NOT NULL) p,
     range(1, len(parts) + 1) t(i)
"""

TAGS_SQL = f"""
SELECT source_file, line_no, sentiment, date, country, piece, value AS tag FROM ({TAG_PIECES_SQL})
WHERE length(value) >= 3 AND value NOT IN ('text', 'indices')
"""

EXTRACT_HASHTAGS_SQL = f"SELECT source_file, line_no, piece, tag FROM ({TAGS_SQL})"


def filter_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return ops.tag_pieces(labelled_records(spark, root), _KEY)


FILTER_HASHTAGS_SQL = f"""
SELECT source_file, line_no, piece, value, (length(value) >= 3 AND value NOT IN ('text', 'indices')) AS kept
FROM ({TAG_PIECES_SQL})
"""


def display_hashtag(spark: SparkSession, root: str) -> DataFrame:
    tags = _tags(spark, root, ()).select("tag").distinct()
    return tags.select("tag", ops.display_hashtag(F.col("tag")).alias("display"))


DISPLAY_HASHTAG_SQL = f"""
SELECT DISTINCT tag, CASE WHEN starts_with(tag, '#') THEN tag ELSE '#' || tag END AS display FROM ({TAGS_SQL})
"""


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.hashtag_counts(_tags(spark, root, ()))


HASHTAG_COUNTS_SQL = f"SELECT tag, count(*)::BIGINT AS occurrences FROM ({TAGS_SQL}) GROUP BY tag"


def top_hashtags(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    return ops.top_hashtags(hashtag_counts(spark, root), k)


TOP_HASHTAGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, tag) AS INTEGER) AS position, tag, occurrences
FROM ({HASHTAG_COUNTS_SQL}) ORDER BY occurrences DESC, tag LIMIT 10
"""


def _top_tags(spark: SparkSession, root: str, k: int = 10) -> tuple[DataFrame, DataFrame]:
    tags = _tags(spark, root)
    return tags, ops.restrict_to_top(tags, ops.top_hashtags(ops.hashtag_counts(tags), k))


def restrict_to_top_hashtags(spark: SparkSession, root: str) -> DataFrame:
    return _top_tags(spark, root)[1].select(*_KEY, "piece", "tag")


RESTRICT_TO_TOP_HASHTAGS_SQL = f"""
SELECT source_file, line_no, piece, tag FROM ({TAGS_SQL}) WHERE tag IN (SELECT tag FROM ({TOP_HASHTAGS_SQL}))
"""


def hashtag_sentiment(spark: SparkSession, root: str) -> DataFrame:
    top = _top_tags(spark, root)[1]
    counts = top.groupBy("tag", "sentiment").agg(F.count(F.lit(1)).alias("occurrences"))
    return counts.select("tag", ops.display_hashtag(F.col("tag")).alias("display"), "sentiment", "occurrences")


HASHTAG_SENTIMENT_SQL = f"""
SELECT tag, CASE WHEN starts_with(tag, '#') THEN tag ELSE '#' || tag END AS display, sentiment,
  count(*)::BIGINT AS occurrences
FROM ({TAGS_SQL}) WHERE tag IN (SELECT tag FROM ({TOP_HASHTAGS_SQL})) GROUP BY tag, sentiment
"""


def hashtag_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    top = _top_tags(spark, root)[1]
    return top.groupBy("date", "tag").agg(F.count(F.lit(1)).alias("occurrences"))


HASHTAG_DAILY_TREND_SQL = f"""
SELECT date, tag, count(*)::BIGINT AS occurrences
FROM ({TAGS_SQL}) WHERE tag IN (SELECT tag FROM ({TOP_HASHTAGS_SQL})) GROUP BY date, tag
"""


def spike_day_top_hashtags(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The ``k`` most used tags on each non-NULL repost spike day.

    One pass over the posts builds the per-(day, tag) activity table, which
    is small (days x tags); it is written once under the checkpoint folder,
    and the daily totals, the spike threshold and the per-day ranking all
    read it.
    """
    activity = materialize(ops.day_tag_activity(labelled_records(spark, root)), "day_tag_activity")
    daily = activity.groupBy("date").agg(F.sum("interactions").alias("interactions"))
    spikes = T.detect_spikes(daily).filter(F.col("date").isNotNull())
    return ops.rank_tags_per_day(activity.filter(F.col("tag").isNotNull()), spikes, k)


SPIKE_DAY_TOP_HASHTAGS_SQL = f"""
WITH daily AS (SELECT date, sum(retweet_count) AS interactions FROM ({LABELLED_RECORDS_SQL}) GROUP BY date),
spikes AS (SELECT date FROM daily WHERE date IS NOT NULL
           AND interactions > (SELECT avg(interactions) + 2 * stddev_samp(interactions) FROM daily)),
counts AS (SELECT date, tag, count(*) AS occurrences FROM ({TAGS_SQL})
           WHERE date IN (SELECT date FROM spikes) GROUP BY date, tag)
SELECT date, position, tag, occurrences FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY occurrences DESC, tag) AS INTEGER) AS position,
    tag, occurrences::BIGINT AS occurrences FROM counts)
WHERE position <= 3
"""


def hashtag_country_share(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Occurrences of each top-``k`` tag per known country, and the country's share of the tag."""
    tags = ops.extract_hashtags(labelled_records(spark, root), [*_KEY, "country"])
    top = ops.restrict_to_top(tags, ops.top_hashtags(ops.hashtag_counts(tags), k))
    counts = top.filter(F.col("country") != "Other").groupBy("tag", "country").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    totals = counts.groupBy("tag").agg(F.sum("occurrences").alias("_all"))
    return counts.join(totals, "tag").select(
        "tag", "country", "occurrences", (F.col("occurrences") / F.col("_all")).alias("share")
    )


HASHTAG_COUNTRY_SHARE_SQL = f"""
WITH t AS (SELECT tag, country FROM ({TAGS_SQL})
           WHERE tag IN (SELECT tag FROM ({TOP_HASHTAGS_SQL})) AND country <> 'Other')
SELECT tag, country, count(*)::BIGINT AS occurrences,
  count(*) / sum(count(*)) OVER (PARTITION BY tag) AS share
FROM t GROUP BY tag, country
"""


def hashtag_pair_trend(spark: SparkSession, root: str) -> DataFrame:
    """Posts per day that use two hashtags together, for every pair."""
    return ops.tag_pairs(clean_records(spark, root).select("hashtags", post_date("created_at").alias("date")), ["date"])


HASHTAG_PAIR_TREND_SQL = f"""
WITH used AS (SELECT DISTINCT source_file, line_no, date, tag FROM ({TAGS_SQL})),
pairs AS (SELECT a.date, a.tag AS tag_a, b.tag AS tag_b, count(*)::BIGINT AS posts
          FROM used a JOIN used b ON a.source_file = b.source_file AND a.line_no = b.line_no AND a.tag < b.tag
          GROUP BY ALL)
SELECT *, (sum(posts) OVER (PARTITION BY tag_a, tag_b))::BIGINT AS total_posts FROM pairs
"""
