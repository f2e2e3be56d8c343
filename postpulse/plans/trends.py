"""Trend report jobs: sentiment by day, country and language; engagement spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import trends as ops
from postpulse.functions.text import post_date
from postpulse.plans.ingest import clean_records, count_sql
from postpulse.plans.labels import LABELLED_RECORDS_SQL, labelled_records, scrape_lag


def daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_counts(labelled_records(spark, root), ["date"])


DAILY_SENTIMENT_SQL = f"""
SELECT date, sentiment, count(*)::BIGINT AS posts FROM ({LABELLED_RECORDS_SQL}) GROUP BY date, sentiment
"""


def daily_sentiment_pivot(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_pivot(labelled_records(spark, root), ["date"])


def _pivot_sql(key: str, total: bool = False) -> str:
    tot = ", count(*)::BIGINT AS total" if total else ""
    return f"""
SELECT {key},
  count(*) FILTER (WHERE sentiment = 'positive')::BIGINT AS positive,
  count(*) FILTER (WHERE sentiment = 'negative')::BIGINT AS negative,
  count(*) FILTER (WHERE sentiment = 'neutral')::BIGINT AS neutral{tot}
FROM ({LABELLED_RECORDS_SQL}) {"WHERE country <> 'Other'" if key == 'country' else ''} GROUP BY {key}
"""


DAILY_SENTIMENT_PIVOT_SQL = _pivot_sql("date")


def _known(spark: SparkSession, root: str) -> DataFrame:
    return ops.known_countries(labelled_records(spark, root))


def country_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_counts(_known(spark, root), ["country"])


COUNTRY_SENTIMENT_SQL = f"""
SELECT country, sentiment, count(*)::BIGINT AS posts FROM ({LABELLED_RECORDS_SQL})
WHERE country <> 'Other' GROUP BY country, sentiment
"""


def country_sentiment_pivot(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_pivot(_known(spark, root), ["country"], total=True)


COUNTRY_SENTIMENT_PIVOT_SQL = _pivot_sql("country", total=True)


def rank_countries(spark: SparkSession, root: str) -> DataFrame:
    return ops.rank_by_total(country_sentiment_pivot(spark, root))


RANK_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, country) AS INTEGER) AS position, *
FROM ({COUNTRY_SENTIMENT_PIVOT_SQL})
"""


def country_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_counts(_known(spark, root), ["country", "date"])


COUNTRY_DAILY_SENTIMENT_SQL = f"""
SELECT country, date, sentiment, count(*)::BIGINT AS posts FROM ({LABELLED_RECORDS_SQL})
WHERE country <> 'Other' GROUP BY country, date, sentiment
"""


def language_sentiment_share(spark: SparkSession, root: str) -> DataFrame:
    return ops.sentiment_share(labelled_records(spark, root), "lang")


LANGUAGE_SENTIMENT_SHARE_SQL = f"""
SELECT lang, sentiment, count(*)::BIGINT AS posts,
  count(*) / sum(count(*)) OVER (PARTITION BY lang) AS share
FROM ({LABELLED_RECORDS_SQL}) GROUP BY lang, sentiment
"""


def engagement_by_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return ops.engagement_by(labelled_records(spark, root), ["date", "sentiment"])


ENGAGEMENT_BY_SENTIMENT_SQL = f"""
SELECT date, sentiment, count(*)::BIGINT AS posts, sum(retweet_count)::BIGINT AS interactions,
  sum(retweet_count) / count(*) AS mean_interactions
FROM ({LABELLED_RECORDS_SQL}) GROUP BY date, sentiment
"""


def daily_engagement(spark: SparkSession, root: str) -> DataFrame:
    return ops.daily_totals(labelled_records(spark, root))


DAILY_ENGAGEMENT_SQL = f"""
SELECT date, sum(retweet_count)::BIGINT AS interactions FROM ({LABELLED_RECORDS_SQL}) GROUP BY date
"""


def spike_threshold(spark: SparkSession, root: str) -> DataFrame:
    return ops.spike_threshold(daily_engagement(spark, root))


SPIKE_THRESHOLD_SQL = f"""
SELECT count(*)::BIGINT AS days, avg(interactions) AS mean, stddev_samp(interactions) AS stddev,
  avg(interactions) + 2 * stddev_samp(interactions) AS threshold
FROM ({DAILY_ENGAGEMENT_SQL})
"""


def detect_spikes(spark: SparkSession, root: str) -> DataFrame:
    return ops.detect_spikes(daily_engagement(spark, root))


DETECT_SPIKES_SQL = f"""
SELECT d.date, d.interactions FROM ({DAILY_ENGAGEMENT_SQL}) d, ({SPIKE_THRESHOLD_SQL}) t
WHERE d.interactions > t.threshold
"""


def top_spikes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    return ops.top_spikes(detect_spikes(spark, root), k)


TOP_SPIKES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY interactions DESC, date ASC NULLS LAST) AS INTEGER) AS position,
  date, interactions, strftime(date, '%d-%m-%Y') AS label
FROM ({DETECT_SPIKES_SQL}) ORDER BY interactions DESC, date ASC NULLS LAST LIMIT 3
"""


def chronological_daily_series(spark: SparkSession, root: str) -> DataFrame:
    return ops.chronological(daily_engagement(spark, root))


CHRONOLOGICAL_DAILY_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST) AS INTEGER) AS position, date, interactions
FROM ({DAILY_ENGAGEMENT_SQL})
"""


def daily_like_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days whose total likes are strictly above mean + 2 sample deviations."""
    from postpulse.functions.text import parse_count

    posts = labelled_records(spark, root, extra=("favorite_count",))
    daily = ops.daily_totals(posts.withColumn("likes", parse_count("favorite_count")), "likes", "likes")
    return ops.detect_spikes(daily, "likes")


_DAILY_LIKES_SQL = f"""
SELECT date, sum({count_sql('favorite_count')})::BIGINT AS likes FROM ({LABELLED_RECORDS_SQL}) GROUP BY date
"""

DAILY_LIKE_SPIKES_SQL = f"""
SELECT d.date, d.likes FROM ({_DAILY_LIKES_SQL}) d,
  (SELECT avg(likes) + 2 * stddev_samp(likes) AS threshold FROM ({_DAILY_LIKES_SQL})) t
WHERE d.likes > t.threshold
"""


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    return ops.late_arrival_profile(scrape_lag(spark, root))


def clock_sql(col: str) -> str:
    """DuckDB expression for ``clock_seconds``."""
    return (
        f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
        f"AND try_cast(substr({col}, 1, 10) AS DATE) IS NOT NULL "
        f"THEN epoch(try_cast(substr({col}, 1, 19) AS TIMESTAMP)) END"
    )


LATE_ARRIVAL_PROFILE_SQL = f"""
SELECT date, count(*)::BIGINT AS posts, count(*) FILTER (WHERE lag > 24)::BIGINT AS late_posts,
  max(lag) AS max_lag_hours
FROM (SELECT date, ({clock_sql('extractedts')} - {clock_sql('created_at')}) / 3600.0 AS lag
      FROM ({LABELLED_RECORDS_SQL}))
WHERE date IS NOT NULL AND lag IS NOT NULL GROUP BY date
"""


def discussion_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Periods of consecutive days with unusually many posts."""
    dates = clean_records(spark, root).select(post_date("created_at").alias("date"))
    return ops.bursts(dates.filter("date is not null").groupBy("date").agg(F.count(F.lit(1)).alias("posts")))


DISCUSSION_BURSTS_SQL = f"""
WITH daily AS (SELECT date, count(*) AS posts FROM ({LABELLED_RECORDS_SQL}) WHERE date IS NOT NULL GROUP BY date),
busy AS (SELECT *, date - (row_number() OVER (ORDER BY date))::INTEGER AS run FROM daily
         WHERE posts > (SELECT avg(posts) + 2 * stddev_samp(posts) FROM daily))
SELECT min(date) AS start_date, max(date) AS end_date, count(*)::BIGINT AS days, sum(posts)::BIGINT AS posts,
  (array_agg(date ORDER BY posts DESC, date))[1] AS peak_date
FROM busy GROUP BY run
"""


def trend_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the four trend reports of a lake and return their row counts."""
    from postpulse.plans.workspace import job_dir

    return write_trend_reports(spark, labelled_records(spark, root), out or job_dir(spark, "trend_reports"))


def write_trend_reports(spark: SparkSession, labelled: DataFrame, out: str) -> DataFrame:
    """Write the four trend reports of labelled posts under ``out``; return their row counts.

    Daily sentiment (pivoted), sentiment by known country (ranked), top-ten
    hashtags by sentiment, and repost spike days, each a Parquet table. The
    labelled posts (``sentiment``, ``country``, ``date``, ``hashtags``,
    ``retweet_count``) are stored once and every report reads that table, so
    cleaning and labelling run once for all four.
    """
    from postpulse.operators import hashtags as H

    base_path = f"{out}/_labelled"
    labelled.select("sentiment", "country", "date", "hashtags", "retweet_count").write.mode(
        "overwrite"
    ).parquet(base_path)
    posts = spark.read.parquet(base_path)

    tags = H.extract_hashtags(posts, ["sentiment"])
    top = H.top_hashtags(H.hashtag_counts(tags))
    reports = {
        "daily_sentiment": ops.sentiment_pivot(posts, ["date"]),
        "country_sentiment": ops.rank_by_total(
            ops.sentiment_pivot(ops.known_countries(posts), ["country"], total=True)
        ),
        "hashtag_sentiment": H.restrict_to_top(tags, top)
        .groupBy("tag", "sentiment")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .withColumn("display", H.display_hashtag(F.col("tag"))),
        "spikes": ops.top_spikes(ops.detect_spikes(ops.daily_totals(posts))),
    }
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    counts = [
        spark.read.parquet(f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.col("rows").cast("long"), F.lit(f"{out}/{name}").alias("path")
        )
        for name in reports
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def prediction_reports(joined: DataFrame, out: str, tags_shown: int = 10) -> DataFrame:
    """The four trend reports of predictions joined with their posts, written under ``out``.

    Takes the rows of ``attach_metadata`` with ``country`` and ``date``. Returns the reports as one
    table: report, date, name, sentiment and value, where columns that a report lacks are null.

    * daily: rows per date and sentiment
    * country: rows per known country and sentiment
    * hashtag: occurrences of the most frequent tags per sentiment
    * spike: summed reposts of the dates above mean plus two sample deviations
    """
    from postpulse.operators import hashtags as H

    spark = joined.sparkSession
    joined.select("sentiment", "country", "date", "hashtags", "retweet_count").write.mode("overwrite").parquet(f"{out}/_joined")
    rows = spark.read.parquet(f"{out}/_joined")
    tags = H.extract_hashtags(rows, ["sentiment"]).groupBy("tag", "sentiment").agg(F.count(F.lit(1)).alias("value"))
    top = H.top_hashtags(tags.groupBy("tag").agg(F.sum("value").alias("occurrences")), tags_shown)
    reports = {
        "daily": ops.sentiment_counts(rows, ["date"], out="value"),
        "country": ops.sentiment_counts(ops.known_countries(rows), ["country"], out="value").withColumnRenamed("country", "name"),
        "hashtag": H.restrict_to_top(tags, top).withColumnRenamed("tag", "name"),
        "spike": ops.detect_spikes(ops.daily_totals(rows, out="value"), "value"),
    }
    types = {"date": "date", "name": "string", "sentiment": "string", "value": "long"}
    for name, report in reports.items():
        columns = [(F.col(c) if c in report.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
        report.select(*columns).write.mode("overwrite").parquet(f"{out}/report={name}")
    return spark.read.option("basePath", out).parquet(*[f"{out}/report={name}" for name in reports]).select("report", *types)


def author_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per author account: posts, reposts received and share of all clean posts.

    One news-wire account can hold a large share of an archive; the grouped
    counts are combined map-side, so that account costs one row per task in
    the shuffle. The total is a scalar subquery over the per-author table.
    """
    posts = labelled_records(spark, root, extra=("userid",))
    per_author = posts.groupBy("userid").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("retweet_count").cast("long").alias("interactions"),
    )
    total = per_author.agg(F.sum("posts")).scalar()
    return per_author.withColumn("share", F.col("posts") / total)


AUTHOR_ACTIVITY_SQL = f"""
SELECT userid, count(*)::BIGINT AS posts, sum(retweet_count)::BIGINT AS interactions,
  count(*) / sum(count(*)) OVER () AS share
FROM ({LABELLED_RECORDS_SQL}) GROUP BY userid
"""


def language_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Posts per day and language, NULL date as its own group."""
    return labelled_records(spark, root).groupBy("date", "lang").agg(F.count(F.lit(1)).alias("posts"))


LANGUAGE_DAILY_VOLUME_SQL = f"""
SELECT date, lang, count(*)::BIGINT AS posts FROM ({LABELLED_RECORDS_SQL}) GROUP BY date, lang
"""


def late_archive_report(spark: SparkSession, root: str, late_hours: float = 24.0) -> DataFrame:
    """Per archive: kept posts, and those posted more than ``late_hours`` before it arrived.

    Arrival is the archive's modification time in the storage listing. The
    listing has one row per file. Posts are counted per archive and posting
    time before the join, so only those counts cross it.
    """
    from postpulse.functions.text import clock_seconds
    from postpulse.sources.tables import source_files

    posts = labelled_records(spark, root).select("source_file", clock_seconds("created_at").alias("_posted"))
    listing = source_files(spark, root).select(
        F.col("path").alias("source_file"),
        clock_seconds(F.date_format("modified_at", "yyyy-MM-dd HH:mm:ss")).alias("_arrived"),
    )
    counts = posts.groupBy("source_file", "_posted").agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(listing, "source_file", "left")
    late = (F.col("_arrived") - F.col("_posted")) / 3600.0 > late_hours
    return joined.groupBy("source_file").agg(
        F.sum("_n").alias("posts"),
        F.sum(F.when(late, F.col("_n")).otherwise(0)).alias("late_posts"),
    ).withColumn("late_share", F.col("late_posts") / F.col("posts"))


LATE_ARCHIVE_REPORT_SQL = f"""
SELECT p.source_file, count(*)::BIGINT AS posts,
  count(*) FILTER (WHERE (epoch(date_trunc('second', f.modified_at)) - {clock_sql('p.created_at')}) / 3600.0 > 24)::BIGINT
    AS late_posts,
  count(*) FILTER (WHERE (epoch(date_trunc('second', f.modified_at)) - {clock_sql('p.created_at')}) / 3600.0 > 24)
    / count(*) AS late_share
FROM ({LABELLED_RECORDS_SQL}) p LEFT JOIN source_files f ON f.path = p.source_file
GROUP BY p.source_file
"""


def country_engagement_spikes(spark: SparkSession, root: str, sigmas: float = 2.0) -> DataFrame:
    """Per known country: days whose reposts exceed that country's mean + 2 sample deviations.

    Daily totals per (country, day) are aggregated first; the per-country
    statistics have one row per country of the rule set and are broadcast.
    The NULL-date group counts as a day, as in the global spike report.
    """
    posts = ops.known_countries(labelled_records(spark, root))
    daily = posts.groupBy("country", "date").agg(F.sum("retweet_count").cast("long").alias("interactions"))
    stats = daily.groupBy("country").agg(
        (F.avg("interactions") + F.lit(sigmas) * F.stddev_samp("interactions")).alias("threshold")
    )
    return (
        daily.join(F.broadcast(stats), "country")
        .filter(F.col("interactions") > F.col("threshold"))
        .select("country", "date", "interactions")
    )


COUNTRY_ENGAGEMENT_SPIKES_SQL = f"""
WITH daily AS (SELECT country, date, sum(retweet_count)::BIGINT AS interactions FROM ({LABELLED_RECORDS_SQL})
               WHERE country <> 'Other' GROUP BY country, date),
stats AS (SELECT country, avg(interactions) + 2 * stddev_samp(interactions) AS threshold FROM daily GROUP BY country)
SELECT d.country, d.date, d.interactions FROM daily d JOIN stats s USING (country) WHERE d.interactions > s.threshold
"""
