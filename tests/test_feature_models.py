"""Classifiers on word vectors and behaviour, and their comparison, over the small lake."""

from __future__ import annotations

import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postpulse.operators import model as ops
from postpulse.operators.word_vectors import WordVectors, near_words
from postpulse.plans import model
from postpulse.plans.labels import labelled_records

KEY = ("source_file", "line_no")


@pytest.fixture(scope="module")
def split(spark, sf0001):
    """Labelled posts by key, and the keys of those that are held out."""
    rows = ops.assign_split(model.training_rows(spark, sf0001), (0.8, 0.2), 42, KEY)
    posts = {tuple(r[k] for k in KEY): r for r in rows.collect()}
    return posts, {key for key, r in posts.items() if r["part"] == "test"}


def _by_key(rows) -> dict:
    found = {tuple(r[k] for k in KEY): r for r in rows}
    assert len(found) == len(rows)
    return found


def test_word_vector_model(spark, sf0001, split, tmp_path):
    posts, held_out = split
    found = _by_key(model.train_word_vector_model(spark, sf0001, str(tmp_path)).collect())
    assert set(found) == held_out
    predicted = {}
    for key, r in found.items():
        assert r["sentiment"] == posts[key]["sentiment"]
        assert predicted.setdefault(posts[key]["text_clean"], r["prediction"]) == r["prediction"]
    assert {r["prediction"] for r in found.values()} <= {0.0, 1.0, 2.0}


def test_word_vectors_read_the_posts_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    rows = [(("good day" if k % 2 else "bad night") + f" w{k % 7}", "positive" if k % 2 else "negative") for k in range(70)]
    train = spark.createDataFrame(rows, "text_clean string, sentiment string")
    fitted = ops.fit_word_vector_classifier(train.withColumn("text_clean", counted("text_clean")), train, size=8)
    assert seen.value == len(rows)
    assert fitted.transform(train).filter("label = prediction").count() == len(rows)


def test_near_words(spark):
    texts = [["a", "b", "a", "c"], [], ["b"], ["c", "d", "b", "b", "e", "a"], None]
    want = Counter()
    for text in texts:
        for i, word in enumerate(text or []):
            want[word, word] += 1
            want.update((word, near) for near in (text[max(i - 2, 0) : i] + text[i + 1 : i + 3]) if near != word)
    rows = near_words(spark.createDataFrame([(t,) for t in texts], "tokens array<string>"), window=2).collect()
    assert {(r["word"], r["near"]): r["count"] for r in rows} == want and len(rows) == len(want)


def test_stored_word_vectors_give_the_same_means(spark, tmp_path):
    model = WordVectors(["a", "b"], np.array([[1, 2], [3, 5]], np.float32))._set(inputCol="tokens", outputCol="features")
    model.write().overwrite().save(str(tmp_path))
    texts = spark.createDataFrame([(0, ["a", "b", "b", "?"]), (1, []), (2, None), (3, ["a"])], "id int, tokens array<string>")
    for own in (model, WordVectors.load(str(tmp_path))):
        assert [r["features"].toArray().tolist() for r in own.transform(texts).orderBy("id").collect()] == [[1.75, 3.0], [0, 0], [0, 0], [1, 2]]


def test_behaviour_model_scales_by_the_training_part(spark, sf0001, split, tmp_path):
    _, held_out = split
    found = _by_key(model.train_behaviour_model(spark, sf0001, str(tmp_path)).collect())
    assert set(found) == held_out
    posts = _by_key(labelled_records(spark, sf0001).filter("text_clean is not null").select(*KEY, "user_followers", "retweet_count", "text_clean").collect())
    for column, scaled in (("user_followers", "followers_scaled"), ("retweet_count", "reposts_scaled")):
        learned = [r[column] for key, r in posts.items() if key not in held_out]
        mean, deviation = statistics.fmean(learned), statistics.stdev(learned)
        for key, r in found.items():
            assert r[scaled] == pytest.approx((posts[key][column] - mean) / deviation, abs=1e-9)
    stored = ops.load_model(f"{tmp_path}/model")
    again = spark.createDataFrame([("peace and hope", "positive", 10, 3, 0)], "text_clean string, sentiment string, user_followers long, retweet_count long, likes long")
    assert stored.transform(again).filter(F.col("prediction").isNotNull()).count() == 1


def test_constant_behaviour_scales_to_zero(spark):
    rows = [("good day " * (k % 3 + 1), "positive" if k % 2 else "negative", 7) for k in range(40)]
    posts = spark.createDataFrame(rows, "text_clean string, sentiment string, likes long")
    scaled = ops.fit_behaviour_classifier(posts, ["likes"]).transform(posts)
    assert {float(r["behaviour_scaled"][0]) for r in scaled.collect()} == {0.0}


def test_the_better_classifier_is_stored(spark, sf0001, split, tmp_path):
    rows = {r["model"]: r for r in model.compare_classifiers(spark, sf0001, str(tmp_path)).collect()}
    assert set(rows) == {"logistic_regression", "random_forest"}
    better = max(rows.values(), key=lambda r: r["macro_f1"])
    assert [r["model"] for r in rows.values() if r["best"]] == [better["model"]]
    assert {r["rows"] for r in rows.values()} == {len(split[1])} and len({r["majority_share"] for r in rows.values()}) == 1
    assert type(ops.load_model(f"{tmp_path}/best").stages[-1]).__name__.lower().startswith(better["model"].replace("_", ""))
