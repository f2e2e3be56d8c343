"""How messages and single posts spread: copies across accounts, and reposts between scrapes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clock_seconds


def message_of(text_clean: Column) -> Column:
    """The cleaned text without outer spaces and without a leading repost mark."""
    return F.regexp_replace(F.trim(text_clean), r"^rt( |\z)", "")


def message_spread(posts: DataFrame, min_accounts: int = 2) -> DataFrame:
    """Messages posted by ``min_accounts`` or more: accounts, posts, first and last date.

    Takes userid, tweet_id, text_clean and date. Accounts and posts are counted once each, so
    repeated records change nothing. The exact distinct counts group by message and account, or
    message and post, first: a message that a third of all posts repeat is spread over all tasks, and the
    grouping by message alone sees one partial count per task.
    """
    said = posts.filter(F.col("userid") != "").withColumn("message", message_of(F.col("text_clean"))).filter("message <> ''")
    spread = said.groupBy("message").agg(
        F.count_distinct("userid").alias("accounts"),
        F.count_distinct("tweet_id").alias("posts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return spread.filter(F.col("accounts") >= min_accounts)


def repost_growth(versions: DataFrame) -> DataFrame:
    """Reposts that each post gained between its first and last scrape, in total and per hour.

    Takes tweet_id, retweet_count and extractedts. Versions scraped at the same time count as one,
    with the greatest count; posts scraped once have no row. All of it is one mergeable aggregate,
    combined in each task before the only shuffle, so verbatim repeats cost nothing there. What is held
    per post are its different scrape times, whole seconds, of which a post has one per scraping run.
    """
    timed = versions.withColumn("at", clock_seconds("extractedts")).filter("at is not null")
    ends = timed.groupBy("tweet_id").agg(
        F.size(F.collect_set("at")).cast("long").alias("scrapes"),
        F.min(F.struct("at", (-F.col("retweet_count")).alias("less"))).alias("first"),
        F.max(F.struct("at", "retweet_count")).alias("last"),
    )
    hours = (F.col("last.at") - F.col("first.at")) / F.lit(3600.0)
    gained = F.col("last.retweet_count") + F.col("first.less")
    found = ends.filter("scrapes > 1").select("tweet_id", "scrapes", hours.alias("hours"), gained.alias("gained"))
    return found.withColumn("gained_per_hour", F.col("gained") / F.col("hours"))
