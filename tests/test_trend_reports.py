"""The stored trend reports and the country, language and lateness reports on made-up posts."""

from __future__ import annotations

import datetime

import pytest

from postpulse.operators import trends as T
from postpulse.plans.trends import write_trend_reports
from postpulse.plans.workspace import job_dir

KYIV, KYIV_AND_PEACE = "[{'text': 'Kyiv', 'indices': [0, 5]}]", "[{'text': 'Kyiv', 'indices': [0, 5]}, {'text': 'Peace', 'indices': [6, 12]}]"


def _day(n: int) -> datetime.date:
    return datetime.date(2022, 3, n)


@pytest.fixture(scope="module")
def posts(spark):
    # Made-up labelled posts, one a day; the tenth is reposted far more often.
    rows = [
        ("positive", "Ukraine", _day(1), KYIV, 10, "uk"),
        ("positive", "Ukraine", _day(2), "[]", 10, "uk"),
        ("neutral", "Poland", _day(3), None, 10, "pl"),
        *(("neutral", "Other", _day(n), "[]", 10, "en") for n in range(4, 10)),
        ("negative", "Ukraine", _day(10), KYIV_AND_PEACE, 100, "en"),
    ]
    return spark.createDataFrame(rows, "sentiment string, country string, date date, hashtags string, retweet_count long, lang string")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_all_four_stored_reports(spark, posts):
    written = write_trend_reports(spark, posts, job_dir(spark, "reports-test"))
    assert {r["report"]: r["rows"] for r in written.collect()} == {
        "daily_sentiment": 10, "country_sentiment": 2, "hashtag_sentiment": 3, "spikes": 1,
    }
    report = {r["report"]: spark.read.parquet(r["path"]) for r in written.collect()}
    assert _rows(report["daily_sentiment"].select("date", "positive", "negative", "neutral")) == [
        (_day(1), 1, 0, 0), (_day(2), 1, 0, 0), *((_day(n), 0, 0, 1) for n in range(3, 10)), (_day(10), 0, 1, 0),
    ]
    assert _rows(report["country_sentiment"].select("position", "country", "positive", "negative", "neutral", "total")) == [
        (1, "Ukraine", 2, 1, 0, 3), (2, "Poland", 0, 0, 1, 1),
    ]
    assert _rows(report["hashtag_sentiment"].select("tag", "sentiment", "occurrences", "display")) == [
        ("kyiv", "negative", 1, "#kyiv"), ("kyiv", "positive", 1, "#kyiv"), ("peace", "negative", 1, "#peace"),
    ]
    assert _rows(report["spikes"].select("position", "date", "interactions")) == [(1, _day(10), 100)]


def test_language_shares_and_engagement(posts):
    assert _rows(T.sentiment_share(posts).filter("lang <> 'en'")) == [("pl", "neutral", 1, 1.0), ("uk", "positive", 2, 1.0)]
    english = {r["sentiment"]: (r["posts"], r["share"]) for r in T.sentiment_share(posts).filter("lang = 'en'").collect()}
    assert english == {"neutral": (6, pytest.approx(6 / 7)), "negative": (1, pytest.approx(1 / 7))}
    assert _rows(T.engagement_by(posts, ["sentiment"])) == [("negative", 1, 100, 100.0), ("neutral", 7, 70, 10.0), ("positive", 2, 20, 10.0)]


def test_lateness_counts_only_posts_with_a_date_and_a_lag(spark):
    # Made-up lags in hours: exactly a day is not late.
    rows = [(_day(1), 24.0), (_day(1), 24.5), (_day(1), None), (_day(2), 1.0), (None, 50.0)]
    profile = T.late_arrival_profile(spark.createDataFrame(rows, "date date, lag_hours double"))
    assert _rows(profile) == [(_day(1), 2, 1, 24.5), (_day(2), 1, 0, 1.0)]
