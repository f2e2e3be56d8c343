"""Hashtags, spikes and metrics on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from postpulse.operators import hashtags as H
from postpulse.operators import metrics as M
from postpulse.operators import trends as T


def _tags(spark, lists):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lists)], "id int, hashtags string")
    return sorted((r["id"], r["tag"]) for r in H.extract_hashtags(df, ["id"]).collect())


def test_hashtag_examples(spark):
    lists = [
        "[{'text': 'Ukraine', 'indices': [0, 8]}, {'text': 'UKRAINE', 'indices': [9, 17]}]",
        "[{'text': 'Ukraine2022', 'indices': [1, 2]}]",
        "[{'text': 'Covid19Vax', 'indices': [1, 2]}]",
        "[{'text': 'EU', 'indices': [1, 2]}, {'text': 'G7', 'indices': [3, 4]}, {'text': 'text', 'indices': [5, 6]}]",
        "[]",
        None,
    ]
    assert _tags(spark, lists) == [(0, "ukraine"), (0, "ukraine"), (1, "ukraine"), (2, "covid vax")]


def test_hashtags_parsed_as_json_keep_digits(spark):
    lists = [
        "[{'text': 'Ukraine2022', 'indices': [0, 8]}, {'text': 'G7', 'indices': [9, 12]}]",
        '[{"text": "Covid19Vax", "indices": [1, 2]}]',
        "[]",
        "not a list",
        None,
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lists)], "id int, hashtags string")
    got = sorted((r["id"], r["piece"], r["tag"]) for r in H.extract_hashtags(df, ["id"], parse_json=True).collect())
    assert got == [(0, 1, "ukraine2022"), (0, 2, "g7"), (1, 1, "covid19vax")]


def test_top_hashtags_ties_and_display(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("#d", 1)], "tag string, occurrences long")
    top = [tuple(r) for r in H.top_hashtags(counts, 3).collect()]
    assert top == [(1, "c", 7), (2, "a", 5), (3, "b", 5)]
    shown = [r[0] for r in counts.orderBy("tag").select(H.display_hashtag(F.col("tag"))).collect()]
    assert shown == ["#d", "#a", "#b", "#c"]


@pytest.mark.parametrize(
    "totals,threshold,spikes",
    [
        ([10] * 9 + [100], 75.920998, [100]),
        ([10] * 4 + [100], 108.498447, []),
        ([10] * 5, 10.0, []),
        ([10], None, []),
        ([], None, []),
    ],
)
def test_spikes(spark, totals, threshold, spikes):
    import datetime

    rows = [(datetime.date(2022, 3, 1) + datetime.timedelta(days=i), v) for i, v in enumerate(totals)]
    daily = spark.createDataFrame(rows, "date date, interactions long")
    stats = T.spike_threshold(daily).collect()[0]
    assert stats["days"] == len(totals)
    if threshold is None:
        assert stats["threshold"] is None
    else:
        assert stats["threshold"] == pytest.approx(threshold, abs=1e-6)
    assert sorted(r["interactions"] for r in T.detect_spikes(daily).collect()) == spikes


def test_null_date_is_one_group(spark):
    import datetime

    posts = spark.createDataFrame(
        [(None, 5), (None, 7), (datetime.date(2022, 3, 1), 1)], "date date, retweet_count long"
    )
    got = {r["date"]: r["interactions"] for r in T.daily_totals(posts).collect()}
    assert got == {None: 12, datetime.date(2022, 3, 1): 1}


def _pairs():
    # Actual class, predicted class, count: the metric table of the fixtures.
    grid = [(0, 0, 3), (0, 1, 1), (1, 0, 2), (1, 1, 2), (2, 0, 2)]
    names = {0: "negative", 1: "positive", 2: "neutral"}
    return [(float(a), names[a], float(p)) for a, p, n in grid for _ in range(n)]


def test_metrics_fixture(spark):
    pred = spark.createDataFrame(_pairs(), "label double, sentiment string, prediction double")
    per = {r["label"]: r for r in M.per_class_metrics(pred).collect()}
    assert per[0.0]["precision"] == pytest.approx(3 / 7) and per[0.0]["f1"] == pytest.approx(6 / 11)
    assert per[1.0]["recall"] == pytest.approx(0.5) and per[1.0]["f1"] == pytest.approx(4 / 7)
    assert per[2.0]["precision"] == 0.0 and per[2.0]["f1"] == 0.0
    s = M.evaluation_summary(pred).collect()[0]
    assert s["rows"] == 10 and s["accuracy"] == pytest.approx(0.5)
    assert s["weighted_precision"] == pytest.approx(0.438095, abs=1e-6)
    assert s["weighted_f1"] == pytest.approx(0.446753, abs=1e-6)
    for metric, col in [("accuracy", "accuracy"), ("weightedPrecision", "weighted_precision"),
                        ("weightedRecall", "weighted_recall"), ("weightedFMeasure", "weighted_f1")]:
        ev = MulticlassClassificationEvaluator(metricName=metric).evaluate(pred)
        assert s[col] == pytest.approx(ev)
    cells = M.confusion_matrix(pred).collect()
    assert len(cells) == 9 and sum(r["n"] for r in cells) == 10


def test_metrics_on_empty_and_missing_column(spark):
    empty = spark.createDataFrame([], "label double, sentiment string, prediction double")
    s = M.evaluation_summary(empty).collect()[0]
    assert s["rows"] == 0 and s["accuracy"] is None and s["weighted_f1"] is None
    assert M.accuracy(empty).collect()[0]["accuracy"] is None
    with pytest.raises(ValueError, match="label"):
        M.require_columns(empty.drop("label"), ("label",))


def test_predicted_only_class_in_confusion(spark):
    pred = spark.createDataFrame([(0.0, "a", 0.0), (0.0, "a", 2.0)], "label double, sentiment string, prediction double")
    cells = {(r["label"], r["prediction"]): r["n"] for r in M.confusion_matrix(pred).collect()}
    assert cells == {(0.0, 0.0): 1, (0.0, 2.0): 1, (2.0, 0.0): 0, (2.0, 2.0): 0}
