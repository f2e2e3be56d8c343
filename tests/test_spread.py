"""Spread of messages and posts, bursts, tag pairs and ranking scores on literal rows, all made up for the test."""

from __future__ import annotations

import datetime
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from postpulse.operators.hashtags import tag_pairs
from postpulse.operators.metrics import area_under_pr
from postpulse.operators.spread import message_spread, repost_growth
from postpulse.operators.trends import bursts

DAY = datetime.date


def test_message_spread(spark):
    rows = [
        ("1", 10, " breaking news ", DAY(2022, 3, 2)), ("2", 11, "rt breaking news", DAY(2022, 3, 1)),
        ("2", 11, "rt breaking news", DAY(2022, 3, 1)), ("2", 12, "breaking news", None),
        ("1", 13, "only mine", None), ("1", 14, "only mine", None), ("3", 15, "rt", None), ("4", 16, "rt ", None),
        ("5", 17, "rtl news", None), ("6", 18, "l news", None), ("", 19, "nobody", None), (None, 20, "nobody", None),
        ("7", 21, "undated", None), ("8", 22, "rt undated", None), ("7", 23, None, None),
    ]
    posts = spark.createDataFrame(rows, "userid string, tweet_id long, text_clean string, date date")
    assert sorted(map(tuple, message_spread(posts).collect())) == [
        ("breaking news", 2, 3, DAY(2022, 3, 1), DAY(2022, 3, 2)),
        ("undated", 2, 2, None, None),
    ]


def test_common_messages_are_counted_by_many_tasks(spark):
    posts = spark.range(4000).select(
        F.col("id").cast("string").alias("userid"), F.col("id").alias("tweet_id"), F.lit("same").alias("text_clean"), F.lit(None).cast("date").alias("date")
    )
    spread = message_spread(posts)
    assert [r["accounts"] for r in spread.collect()] == [4000]
    keys = [line for line in spread._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]
    assert any("userid" in line for line in keys)


def test_repost_growth(spark):
    rows = [
        (1, 5, "2022-03-01 10:00:00.123"), (1, 8, "2022-03-01 10:00:00.999"), (1, 20, "2022-03-01 12:00:00"), (1, 99, "2022-03-01 11:00:00"),
        (1, 20, "2022-03-01 12:00:00"), (2, 7, "2022-03-01 10:00:00"), (2, 9, "2022-03-01 10:00:00"), (3, 9, "2022-03-01 10:00:00"),
        (3, 4, "2022-03-01 10:30:00"), (4, 1, "never"), (4, 2, None), (4, 3, "2022-03-01 10:00:00"),
    ]
    found = repost_growth(spark.createDataFrame(rows, "tweet_id long, retweet_count long, extractedts string"))
    assert sorted(map(tuple, found.collect())) == [(1, 3, 2.0, 12, 6.0), (3, 2, 0.5, -5, -10.0)]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 2  # the first and the final plan


def test_bursts(spark):
    busy = {DAY(2022, 2, 28): 90, DAY(2022, 3, 1): 95, DAY(2022, 3, 2): 95, DAY(2022, 3, 4): 80}
    days = [(DAY(2022, 1, 1) + datetime.timedelta(k), 1) for k in range(50)] + list(busy.items())
    found = bursts(spark.createDataFrame(days, "date date, posts long")).collect()
    assert sorted(map(tuple, found)) == [
        (DAY(2022, 2, 28), DAY(2022, 3, 2), 3, 280, DAY(2022, 3, 1)),
        (DAY(2022, 3, 4), DAY(2022, 3, 4), 1, 80, DAY(2022, 3, 4)),
    ]
    assert bursts(spark.createDataFrame(days[:1], "date date, posts long")).count() == 0


def test_tag_pairs(spark):
    def tags(*names):
        return str([{"text": name, "indices": [0, 3]} for name in names])

    rows = [("a", tags("Kyiv", "nato", "KYIV", "peace")), ("b", tags("peace", "kyiv")), (None, tags("kyiv", "nato")), ("a", tags("kyiv")), ("a", None)]
    found = tag_pairs(spark.createDataFrame(rows, "day string, hashtags string"), ["day"]).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("a", "kyiv", "nato", 1, 2), ("a", "kyiv", "peace", 1, 2), ("a", "nato", "peace", 1, 1), ("b", "kyiv", "peace", 1, 2), (None, "kyiv", "nato", 1, 2),
    ]
    many = tags(*["".join(pair) + "x" for pair in combinations("abcdefgh", 2)])
    assert tag_pairs(spark.createDataFrame([("a", many)], "day string, hashtags string"), ["day"]).count() == 28 * 27 // 2


def _area(rows: list[tuple[float, list[float]]], c: int) -> float:
    support = sum(label == c for label, _ in rows)
    points = []
    for bound in sorted({scores[c] for _, scores in rows}, reverse=True):
        taken = [label == c for label, scores in rows if scores[c] >= bound]
        points.append((sum(taken) / support, sum(taken) / len(taken)))
    points.insert(0, (0.0, points[0][1]))
    return sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))


@pytest.mark.parametrize("grades", [5, 10**9])
def test_area_under_pr(spark, grades):
    own = random.Random(grades)
    rows = [(float(own.choice([0, 0, 1, 2])), [own.randrange(grades) / grades for _ in range(4)]) for _ in range(600)]
    scored = spark.createDataFrame([(label, f"class {label:.0f}", scores) for label, scores in rows], "label double, sentiment string, scores array<double>")
    found = area_under_pr(scored.repartition(6)).collect()
    assert sorted(r["label"] for r in found) == [0.0, 1.0, 2.0]
    for r in found:
        assert r["sentiment"] == f"class {r['label']:.0f}" and r["support"] == sum(label == r["label"] for label, _ in rows)
        assert r["auc_pr"] == pytest.approx(_area(rows, int(r["label"])))
    assert [r["auc_pr"] for r in area_under_pr(scored.filter("label = 0")).collect()] == [1.0]
