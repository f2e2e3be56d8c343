"""Sampling, splitting, vocabulary and classifier invariants on the sf0.01 tables."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from postpulse.operators import metrics as M
from postpulse.operators import model as ops
from postpulse.operators.ingest import RECORD_KEY
from postpulse.plans import model as plans


@pytest.fixture(scope="module")
def rows(spark, sf001):
    return plans.training_rows(spark, sf001).cache()


def _ids(df):
    return sorted((r["source_file"], r["line_no"]) for r in df.select(*RECORD_KEY).collect())


def test_sample_band_and_partition_independence(spark, rows):
    n = rows.count()
    f = 0.05
    sample = ops.sample_posts(rows, f, 42, RECORD_KEY)
    m = sample.count()
    assert abs(m - n * f) <= 6 * math.sqrt(n * f * (1 - f)) + 1
    assert _ids(sample) == _ids(ops.sample_posts(rows.repartition(7), f, 42, RECORD_KEY))
    assert _ids(sample) != _ids(ops.sample_posts(rows, f, 43, RECORD_KEY))


def test_split_is_disjoint_and_covers(spark, rows):
    sample = ops.sample_posts(rows, 0.2, 42, RECORD_KEY)
    train, test = ops.split_train_test(sample, (0.8, 0.2), 42, RECORD_KEY)
    a, b, s = set(_ids(train)), set(_ids(test)), set(_ids(sample))
    assert not a & b and a | b == s
    m = len(s)
    assert abs(len(b) - 0.2 * m) <= 6 * math.sqrt(0.16 * m) + 1


def test_word_tokens_match_mllib(spark):
    from pyspark.ml.feature import Tokenizer

    texts = [" a b ", " ", "a", " leading", "x  y", "Upper Case "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    ours = [r[0] for r in df.orderBy("i").select(ops.word_tokens("t")).collect()]
    theirs = [r[0] for r in Tokenizer(inputCol="t", outputCol="o").transform(df).orderBy("i").select("o").collect()]
    assert ours == theirs


def test_terms_are_counted_inside_the_row(spark):
    df = spark.createDataFrame([(1, "b a b"), (2, " "), (3, None), (4, " a")], "doc int, text_clean string")
    counts = ops.term_counts(df, ["doc"])
    assert sorted(map(tuple, counts.collect())) == [(1, "a", 1), (1, "b", 2), (4, "", 1), (4, "a", 1)]
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    vocabulary = ops.build_vocabulary(counts, 10, 1).orderBy("index").collect()
    assert [tuple(r) for r in vocabulary] == [("a", 0, 2, 2), ("b", 1, 1, 2), ("", 2, 1, 1)]


def test_empty_vocabulary_is_an_error(spark):
    counts = spark.createDataFrame([("a", 1)], "token string, count long")
    with pytest.raises(ValueError, match="vocabulary is empty"):
        ops.vocabulary_terms(ops.build_vocabulary(counts, 10, 5))


def test_full_training_beats_majority_and_reloads(spark, rows, tmp_path):
    train, test = ops.split_train_test(rows, (0.8, 0.2), 42, RECORD_KEY)
    model = ops.fit_classifier(train)
    path = str(tmp_path / "model")
    ops.save_model(model, path)
    reloaded = ops.load_model(path)
    keep = (*RECORD_KEY, "tweet_id", "sentiment")
    first = ops.predict(model, test, keep).withColumnRenamed("prediction", "p1")
    again = ops.predict(reloaded, test, keep).select(*RECORD_KEY, F.col("prediction").alias("p2"))
    both = first.join(again, list(RECORD_KEY))
    assert both.filter("p1 != p2").count() == 0
    assert set(r[0] for r in both.select("p1").distinct().collect()) <= {0.0, 1.0, 2.0}
    summary = M.holdout_summary(first.withColumnRenamed("p1", "prediction")).collect()[0]
    assert summary["accuracy"] > summary["majority_share"]
    train_labels = {r["sentiment"]: r["label"] for r in ops.index_labels(train).collect()}
    assert ops.model_labels(model) == sorted(train_labels, key=train_labels.get)


def test_training_job_stores_predictions(spark, sf001, tmp_path):
    out = str(tmp_path / "job")
    preds = plans.train_sentiment_model(spark, sf001, out=out, fraction=0.2)
    assert preds.columns == ["tweet_id", "sentiment", "label", "prediction"]
    stored = spark.read.parquet(f"{out}/predictions")
    assert stored.columns == ["tweet_id", "sentiment", "prediction", "label"]
    assert preds.count() == stored.count() > 0
    metrics = spark.read.parquet(f"{out}/metrics").collect()[0]
    assert 0 <= metrics["weighted_f1"] <= 1
    scored = plans.score_posts(spark, plans.training_rows(spark, sf001), f"{out}/model", str(tmp_path / "scored"))
    assert scored.count() == plans.training_rows(spark, sf001).count()


def test_daily_predicted_sentiment_covers_every_post(spark, sf001, rows):
    report = plans.daily_predicted_sentiment(spark, sf001)
    assert report.agg(F.sum("posts")).collect()[0][0] == rows.count()
    assert {r[0] for r in report.select("sentiment").distinct().collect()} <= {"positive", "negative", "neutral"}


def test_idf_weighted_model_beats_majority(spark, rows):
    train, test = ops.split_train_test(rows, (0.8, 0.2), 42, RECORD_KEY)
    model = ops.fit_classifier(train, idf=True)
    assert any(type(stage).__name__ == "IDFModel" for stage in model.stages)
    preds = ops.predict(model, test, (*RECORD_KEY, "tweet_id", "sentiment"))
    summary = M.holdout_summary(preds).collect()[0]
    assert summary["accuracy"] > summary["majority_share"]


def test_posts_of_a_fit_are_dealt_out_by_number(spark):
    rows = spark.range(1000).select("id", F.lit("the same short text").alias("text_clean")).coalesce(1)
    stored = plans.store_for_training(rows, ("id",), posts_per_task=50)
    sizes = stored.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 1000 and sizes.max() < 150


def test_term_weights_clean_each_text_once(spark, monkeypatch):
    cleaned = spark.sparkContext.accumulator(0)

    def clean(line_no):
        cleaned.add(1)
        return "peace now"

    rows = spark.range(20).select(F.lit("a").alias("source_file"), F.col("id").alias("line_no"), F.udf(clean)("id").alias("text_clean"))
    monkeypatch.setattr(plans, "training_rows", lambda *_: rows)
    assert plans.tfidf_features(spark, "").count() == 40
    assert cleaned.value == 20
