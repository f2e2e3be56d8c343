"""Merging re-scraped posts into a stored latest-version table."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.plans.ingest import upsert_into
from postpulse.plans.workspace import job_dir

SCHEMA = (
    "source_file string, line_no long, tweet_id long, text string, created_at string, location string, "
    "hashtags string, retweet_count long, user_followers long, lang string, text_clean string, scraped_at string"
)


def _versions(spark, rows):
    # Made-up versions: (file, line, id, retweets, scraped_at).
    return spark.createDataFrame(
        [(f, n, i, "t", "2022-03-01", "", "[]", r, 0, "en", "t", s) for f, n, i, r, s in rows], SCHEMA
    )


def _state(df):
    return sorted((r["tweet_id"], r["retweet_count"], r["scraped_at"]) for r in df.collect())


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    table = job_dir(spark, "upsert-test")
    first = _versions(spark, [("a", 1, 1, 5, "2022-03-01 10:00:00"), ("a", 2, 2, 1, None)])
    assert _state(upsert_into(spark, table, first)) == [(1, 5, "2022-03-01 10:00:00"), (2, 1, None)]
    later = _versions(spark, [
        ("b", 1, 1, 9, "2022-03-05 10:00:00"),   # newer scrape replaces
        ("b", 2, 2, 3, "2022-03-02 00:00:00"),   # any scrape time beats none
        ("b", 3, 3, 7, "2022-03-03 00:00:00"),   # new id is inserted
    ])
    expected = [(1, 9, "2022-03-05 10:00:00"), (2, 3, "2022-03-02 00:00:00"), (3, 7, "2022-03-03 00:00:00")]
    assert _state(upsert_into(spark, table, later)) == expected
    stale = _versions(spark, [("c", 1, 1, 2, "2022-03-04 00:00:00")])   # scraped earlier, arrives later
    assert _state(upsert_into(spark, table, stale)) == expected
    assert _state(upsert_into(spark, table, later)) == expected


def test_upsert_leaves_buckets_without_updates_alone(spark):
    table = job_dir(spark, "bucket-test")
    files = lambda: {r[0]: r[1] for r in spark.read.parquet(table).select("tweet_id", F.col("_metadata.file_path")).collect()}
    upsert_into(spark, table, _versions(spark, [("a", n, n, 1, "2022-03-01 10:00:00") for n in range(1, 40)]), buckets=8)
    before = files()
    merged = upsert_into(spark, table, _versions(spark, [("b", 1, 7, 5, "2022-03-02 10:00:00")]), buckets=8)
    after = files()
    bucket = lambda path: path.split("bucket=")[1].split("/")[0]
    assert {i for i in before if before[i] != after[i]} == {i for i in before if bucket(before[i]) == bucket(before[7])}
    assert len({bucket(path) for path in after.values()}) > 1
    assert _state(merged) == [(n, 5 if n == 7 else 1, f"2022-03-0{2 if n == 7 else 1} 10:00:00") for n in range(1, 40)]


def test_upsert_without_updates_changes_nothing(spark):
    table = job_dir(spark, "no-updates-test")
    first = _versions(spark, [("a", 1, 1, 5, "2022-03-01 10:00:00")])
    upsert_into(spark, table, first)
    assert _state(upsert_into(spark, table, first.limit(0))) == [(1, 5, "2022-03-01 10:00:00")]
