"""Sentiment and engagement reports over labelled posts.

Every report is a grouped aggregate: Spark combines partial counts and sums
map-side, so only one row per group and task crosses the shuffle, however
skewed the days, countries or languages are. Reports group by a sentiment
column, which can be the keyword-rule label or a model's prediction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.text import date_label

SENTIMENTS: tuple[str, ...] = ("positive", "negative", "neutral")


def sentiment_counts(
    posts: DataFrame, keys: Sequence[str], sentiment: str = "sentiment", out: str = "posts"
) -> DataFrame:
    """Posts per (keys..., sentiment) that occur; NULL keys form their own group."""
    return posts.groupBy(*keys, sentiment).agg(F.count(F.lit(1)).alias(out))


def sentiment_pivot(
    posts: DataFrame,
    keys: Sequence[str],
    sentiment: str = "sentiment",
    labels: Sequence[str] = SENTIMENTS,
    total: bool = False,
) -> DataFrame:
    """One row per key with one count column per label, 0 when absent.

    Written as conditional counts in a single aggregate, so every label column
    exists even when the label never occurs, and no pivot values are
    collected first.
    """
    aggs = [F.count(F.when(F.col(sentiment) == lab, 1)).alias(lab) for lab in labels]
    out = posts.groupBy(*keys).agg(*aggs)
    if total:
        out = out.withColumn("total", sum((F.col(lab) for lab in labels), F.lit(0)).cast("long"))
    return out


def known_countries(posts: DataFrame, column: str = "country", other: str = "Other") -> DataFrame:
    """Posts placed in a known country."""
    return posts.filter(F.col(column) != other)


def rank_by_total(pivot: DataFrame, key: str = "country") -> DataFrame:
    """Add ``position``: 1 for the largest total, ties by key ascending.

    The ranked table has one row per country of the rule set, so the global
    ordering window runs over a handful of rows.
    """
    w = Window.orderBy(F.desc("total"), F.asc(key))
    return pivot.select(F.row_number().over(w).cast("int").alias("position"), *pivot.columns)


def sentiment_share(posts: DataFrame, key: str = "lang", sentiment: str = "sentiment") -> DataFrame:
    """Posts per (key, sentiment) and their share of the key's posts."""
    counts = sentiment_counts(posts, [key], sentiment)
    totals = counts.groupBy(key).agg(F.sum("posts").alias("_all"))
    return counts.join(totals, key).select(
        key, sentiment, "posts", (F.col("posts") / F.col("_all")).alias("share")
    )


def engagement_by(posts: DataFrame, keys: Sequence[str], value: str = "retweet_count") -> DataFrame:
    """Posts, summed interactions and their mean per group."""
    return posts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum(value).cast("long").alias("interactions"),
    ).withColumn("mean_interactions", F.col("interactions") / F.col("posts"))


def daily_totals(posts: DataFrame, value: str = "retweet_count", out: str = "interactions") -> DataFrame:
    """Sum of ``value`` per date; rows with a NULL date form one group."""
    return posts.groupBy("date").agg(F.sum(value).cast("long").alias(out))


def spike_threshold(daily: DataFrame, value: str = "interactions", sigmas: float = 2.0) -> DataFrame:
    """Days, mean, sample standard deviation and mean + sigmas * stddev.

    With one day the deviation and threshold are NULL; with none, days is 0.
    """
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("stddev"),
    ).withColumn("threshold", F.col("mean") + F.lit(sigmas) * F.col("stddev"))


def detect_spikes(daily: DataFrame, value: str = "interactions", sigmas: float = 2.0) -> DataFrame:
    """Groups whose value is strictly above the threshold; none when it is NULL.

    The threshold is a scalar subquery: computed once over the daily rows
    and compared as a constant, with no join.
    """
    threshold = spike_threshold(daily, value, sigmas).select("threshold").scalar()
    return daily.filter(F.col(value) > threshold)


def bursts(daily: DataFrame, value: str = "posts", sigmas: float = 2.0) -> DataFrame:
    """Runs of consecutive dates whose ``value`` is above the threshold of ``detect_spikes``.

    Takes one row per date, without a NULL date. Dates of one run minus their rank are the same day,
    which names the run. The ranking sees busy dates only, a few per year.
    """
    busy = detect_spikes(daily, value, sigmas)
    run = F.date_sub("date", F.row_number().over(Window.orderBy("date")))
    return busy.withColumn("_run", run).groupBy("_run").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum(value).cast("long").alias("posts"),
        F.max_by("date", F.struct(value, -F.unix_date("date"))).alias("peak_date"),
    ).drop("_run")


def top_spikes(spikes: DataFrame, k: int = 3, value: str = "interactions") -> DataFrame:
    """The ``k`` highest spike days, ties by date with NULL last, labelled for display."""
    order = [F.desc(value), F.asc_nulls_last("date")]
    first = spikes.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return first.select(
        F.row_number().over(w).cast("int").alias("position"),
        "date",
        value,
        date_label("date").alias("label"),
    )


def chronological(daily: DataFrame) -> DataFrame:
    """Daily rows numbered in calendar order, the NULL date first.

    One row per day, so the ordering window sees at most a few thousand rows.
    """
    w = Window.orderBy(F.asc_nulls_first("date"))
    return daily.select(F.row_number().over(w).cast("int").alias("position"), *daily.columns)


def late_arrival_profile(posts: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per post date: posts, posts whose scrape lag exceeds ``late_hours``, max lag.

    Expects ``date`` and ``lag_hours``; rows without either are skipped.
    """
    valid = posts.filter(F.col("date").isNotNull() & F.col("lag_hours").isNotNull())
    return valid.groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("lag_hours") > late_hours, 1)).alias("late_posts"),
        F.max("lag_hours").alias("max_lag_hours"),
    )


def attach_metadata(predictions: DataFrame, posts: DataFrame) -> DataFrame:
    """Predictions joined to post metadata on tweet_id.

    An inner equi-join: an id with m predictions and n posts gives m x n
    rows. Spark picks the strategy from sizes; adaptive execution splits
    skewed join partitions.
    """
    meta = posts.select("tweet_id", "created_at", "location", "hashtags", "retweet_count", "lang")
    return predictions.select("tweet_id", "sentiment", "label", "prediction").join(meta, "tweet_id")
