"""Keyword rules: substring and whole-word sentiment, ordered country rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from postpulse.functions import rules as R


@pytest.fixture(scope="module")
def rules(spark):
    return R.default_rules(spark)


def _label(spark, rules, texts, whole_words=False):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    col = R.label_sentiment("t", rules, whole_words)
    return [r[0] for r in df.orderBy("i").select(col).collect()]


def test_sentiment_examples(spark, rules):
    texts = ["good war", "no hope", "владимир", "soldiers", "spain", "toward", "die katze", "update", " ", None]
    assert _label(spark, rules, texts) == [
        "positive", "positive", "positive", "negative", "negative", "negative", "negative",
        "neutral", "neutral", "neutral",
    ]


def test_sentiment_whole_words(spark, rules):
    texts = ["soldiers", "владимир", "war!", "мир", "peace1", "good war"]
    assert _label(spark, rules, texts, whole_words=True) == [
        "neutral", "neutral", "negative", "positive", "neutral", "positive",
    ]


def test_ties_between_labels_go_to_first_name(spark):
    # A made-up rule set where two labels share one priority.
    custom = spark.createDataFrame(
        [(1, "sentiment", "zeta", "x", None, 1), (2, "sentiment", "alpha", "y", None, 1)], R.RULES_SCHEMA
    )
    assert _label(spark, custom, ["x y", "x", "q"]) == ["alpha", "zeta", "neutral"]


def test_locations(spark, rules):
    cases = [
        ("Kyiv, Ukraine", "Ukraine"), ("Україна", "Ukraine"), ("Texas", "USA"), ("Canada", "USA"),
        ("Berlin, Germany", "USA"), ("Jerusalem", "USA"), ("Indiana", "India"), ("London", "UK"),
        ("Milwaukee", "UK"), ("Berlin", "Germany"), ("Deutschland", "Germany"), ("Paris", "France"),
        ("Warsaw", "Poland"), ("Москва", "Russia"), ("New York", "Other"), ("Київ", "Other"),
        ("", "Other"), (None, "Other"), ("  KYIV  ", "Ukraine"),
    ]
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "i int, loc string")
    got = [r[0] for r in df.orderBy("i").select(R.normalize_location("loc", rules)).collect()]
    assert got == [c[1] for c in cases]


def test_every_rule_of_a_large_set_counts(spark):
    rows = [(i, "sentiment", "positive", f"term{i}", "en", 1) for i in range(6000)]
    assert len(R.collect_rules(spark.createDataFrame(rows, R.RULES_SCHEMA), "sentiment")) == 6000


def test_compiled_rules_run_without_python(spark, rules):
    df = spark.range(3).select(F.lit("good").alias("t"))
    plan = df.select(R.label_sentiment("t", rules))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
