"""Model jobs: train the rule-imitating classifier, store and reuse it.

Training rows are the labelled clean posts with a cleaned text. The
training job samples them (0.5% by default, to bound the fit's memory),
splits 80/20, fits the pipeline on the training part and stores the model
and the held-out predictions under a job folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import parse_count
from postpulse.operators import metrics as M
from postpulse.operators import model as ops
from postpulse.operators.ingest import RECORD_KEY, drop_null_text
from postpulse.plans.labels import LABELLED_RECORDS_SQL, labelled_records
from postpulse.plans.workspace import job_dir, materialize

PREDICTION_COLUMNS = ("tweet_id", "sentiment", "prediction", "label")


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """Labelled clean posts with non-NULL cleaned text, with record identity."""
    return drop_null_text(labelled_records(spark, root)).select(
        *RECORD_KEY, "tweet_id", "text_clean", "lang", "sentiment"
    )


def sample_posts(spark: SparkSession, root: str, fraction: float = 0.005, seed: int = 42) -> DataFrame:
    rows = training_rows(spark, root)
    return ops.sample_posts(rows, fraction, seed, RECORD_KEY).select(*RECORD_KEY, "tweet_id", "sentiment")


def split_train_test(spark: SparkSession, root: str, fraction: float = 0.005, seed: int = 42) -> DataFrame:
    sample = ops.sample_posts(training_rows(spark, root), fraction, seed, RECORD_KEY)
    return ops.assign_split(sample, (0.8, 0.2), seed, RECORD_KEY).select(*RECORD_KEY, "part")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    return ops.tokenize(training_rows(spark, root), RECORD_KEY)


def _tokens_sql() -> str:
    body = "regexp_replace(lower(text_clean), '[ \\t\\n\\x0B\\f\\r]+$', '')"
    return f"""
SELECT source_file, line_no, (i - 1)::INTEGER AS position, toks[i] AS token
FROM (SELECT source_file, line_no, string_split_regex({body}, '[ \\t\\n\\x0B\\f\\r]') AS toks, {body} AS body
      FROM ({LABELLED_RECORDS_SQL}) WHERE text_clean IS NOT NULL) p,
     range(1, len(toks) + 1) t(i)
WHERE body <> ''
"""


TOKENIZE_SQL = _tokens_sql()


def build_vocabulary(spark: SparkSession, root: str, size: int = 1000, min_df: int = 5) -> DataFrame:
    """The vocabulary table (at most ``size`` rows, stored once); an error when it is empty."""
    counts = ops.term_counts(training_rows(spark, root), [])
    vocabulary = materialize(ops.build_vocabulary(counts, size, min_df), "vocabulary")
    ops.vocabulary_terms(vocabulary.limit(1))
    return vocabulary


BUILD_VOCABULARY_SQL = f"""
SELECT term, CAST(row_number() OVER (ORDER BY total DESC, term) - 1 AS INTEGER) AS index, doc_freq, total
FROM (SELECT token AS term, count(DISTINCT (source_file, line_no))::BIGINT AS doc_freq, count(*)::BIGINT AS total
      FROM ({TOKENIZE_SQL}) GROUP BY token)
WHERE doc_freq >= 5 ORDER BY total DESC, term LIMIT 1000
"""


def _stored_texts(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned texts with their record identity, stored so that the passes over them clean no text again."""
    return materialize(training_rows(spark, root).select(*RECORD_KEY, "text_clean"), "clean-texts")


def vectorize(spark: SparkSession, root: str) -> DataFrame:
    counts = ops.term_counts(_stored_texts(spark, root), RECORD_KEY)
    return ops.vectorize(counts, ops.build_vocabulary(counts), RECORD_KEY)


VECTORIZE_SQL = f"""
SELECT t.source_file, t.line_no, v.index, count(*)::BIGINT AS count
FROM ({TOKENIZE_SQL}) t JOIN ({BUILD_VOCABULARY_SQL}) v ON t.token = v.term
GROUP BY t.source_file, t.line_no, v.index
"""


def tfidf_features(spark: SparkSession, root: str) -> DataFrame:
    """TF-IDF weights of every post's vocabulary terms."""
    rows = _stored_texts(spark, root)
    counts = ops.term_counts(rows, RECORD_KEY)
    return ops.tfidf(counts, ops.build_vocabulary(counts), rows.count(), RECORD_KEY)


TFIDF_FEATURES_SQL = f"""
SELECT c.source_file, c.line_no, c.index,
  c.count * ln(((SELECT count(*) FROM ({LABELLED_RECORDS_SQL}) WHERE text_clean IS NOT NULL) + 1) / (v.doc_freq + 1)) AS weight
FROM ({VECTORIZE_SQL}) c JOIN ({BUILD_VOCABULARY_SQL}) v ON c.index = v.index
"""


def index_labels(spark: SparkSession, root: str) -> DataFrame:
    return ops.index_labels(training_rows(spark, root))


INDEX_LABELS_SQL = f"""
SELECT sentiment, count(*)::BIGINT AS posts,
  (row_number() OVER (ORDER BY count(*) DESC, sentiment) - 1)::DOUBLE AS label
FROM ({LABELLED_RECORDS_SQL}) WHERE text_clean IS NOT NULL GROUP BY sentiment
"""


#: Posts that one task of a fit reads. Short texts compress well, so a file split by its size can hold millions.
POSTS_PER_TASK = 250_000


def store_for_training(rows: DataFrame, keys: Sequence[str], posts_per_task: int = POSTS_PER_TASK) -> DataFrame:
    """The posts, stored once and dealt out by ``keys`` so that no task of the fit gets many more than ``posts_per_task``."""
    stored = materialize(rows, "labelled_posts")
    tasks = -(-stored.count() // posts_per_task)
    return stored.repartition(tasks, *keys) if tasks > stored.rdd.getNumPartitions() else stored


def train_and_store(
    spark: SparkSession,
    rows: DataFrame,
    out: str,
    fraction: float = 0.005,
    seed: int = 42,
    keys=RECORD_KEY,
    keep=("tweet_id", "sentiment"),
    idf: bool = False,
):
    """Sample, split, fit, store the model and the held-out predictions.

    Returns the fitted model and the held-out rows (``keep`` columns plus
    text). Writes ``out/model``, ``out/heldout`` (``keep`` columns, label and
    prediction), from it ``out/predictions`` (tweet_id, sentiment, prediction,
    label), and ``out/metrics`` (held-out accuracy and weighted F1).
    """
    sample = store_for_training(rows if fraction >= 1.0 else ops.sample_posts(rows, fraction, seed, keys), keys)
    train, test = ops.split_train_test(sample, (0.8, 0.2), seed, keys)
    model = ops.fit_classifier(train, idf=idf)
    ops.save_model(model, f"{out}/model")
    ops.predict(model, test, keep).write.mode("overwrite").parquet(f"{out}/heldout")
    heldout = spark.read.parquet(f"{out}/heldout")
    heldout.select(*PREDICTION_COLUMNS).write.mode("overwrite").parquet(f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    M.holdout_summary(stored).write.mode("overwrite").parquet(f"{out}/metrics")
    return model, test


def train_sentiment_model(
    spark: SparkSession, root: str, out: str | None = None, fraction: float = 0.005, seed: int = 42
) -> DataFrame:
    """The training job; returns the stored held-out predictions."""
    out = out or job_dir(spark, "sentiment_model")
    train_and_store(spark, training_rows(spark, root), out, fraction, seed)
    return spark.read.parquet(f"{out}/predictions").select("tweet_id", "sentiment", "label", "prediction")


def holdout_metrics(spark: SparkSession, root: str) -> DataFrame:
    return M.holdout_summary(train_sentiment_model(spark, root))


def train_classifier(spark: SparkSession, root: str, fraction: float = 0.005, seed: int = 42) -> DataFrame:
    """Fit and store the model; one row per class: index, name, intercept, non-zero weights."""
    out = job_dir(spark, "classifier")
    model, _ = train_and_store(spark, training_rows(spark, root), out, fraction, seed)
    return spark.createDataFrame(
        ops.model_summary(model), "label double, sentiment string, intercept double, nonzero_weights int"
    ).withColumn("model_path", F.lit(f"{out}/model"))


def predict_sentiment(spark: SparkSession, root: str, seed: int = 42) -> DataFrame:
    """Train on the training part of all labelled posts and predict the rest."""
    out = job_dir(spark, "full_model")
    keep = (*RECORD_KEY, "tweet_id", "sentiment")
    train_and_store(spark, training_rows(spark, root), out, 1.0, seed, keep=keep)
    return spark.read.parquet(f"{out}/heldout").select(*keep, "label", "prediction")


HELD_OUT = (*RECORD_KEY, "tweet_id", "sentiment")


def _split_rows(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """All labelled posts, stored once, and their training and test parts, as ``predict_sentiment`` divides them."""
    stored = store_for_training(rows, RECORD_KEY)
    return stored, *ops.split_train_test(stored, (0.8, 0.2), seed, RECORD_KEY)


def compare_classifiers(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Train logistic regression and random forest on the same posts and store the better one under ``out``/best.

    One row per model with its scores on the held-out posts. The higher macro F1 wins, a tie goes to
    the logistic regression.
    """
    out = out or job_dir(spark, "classifiers")
    _, train, test = _split_rows(training_rows(spark, root), seed)
    models = ops.fit_both_classifiers(train)
    scores = []
    for name, model in models.items():
        ops.predict(model, test, ("sentiment",)).write.mode("overwrite").parquet(f"{out}/heldout/model={name}")
        per_class = M.per_class_metrics(spark.read.parquet(f"{out}/heldout/model={name}"))
        summary = per_class.agg(
            F.coalesce(F.sum("support"), F.lit(0)).alias("rows"), (F.max("support") / F.sum("support")).alias("majority_share"),
            (F.sum(F.col("support") * F.col("recall")) / F.sum("support")).alias("accuracy"), F.avg("f1").alias("macro_f1"),
        )
        scores.append((name, *summary.first()))
    best = max(scores, key=lambda row: row[-1] or 0.0)[0]
    ops.save_model(models[best], f"{out}/best")
    columns = "model string, rows long, majority_share double, accuracy double, macro_f1 double, best boolean"
    return spark.createDataFrame([(*row, row[0] == best) for row in scores], columns)


def train_word_vector_model(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Learn word vectors from all posts, train a classifier on them and store both as one model under ``out``/model."""
    out = out or job_dir(spark, "word_vectors")
    posts, train, test = _split_rows(training_rows(spark, root), seed)
    ops.save_model(ops.fit_word_vector_classifier(posts, train, seed=seed), f"{out}/model")
    ops.predict(ops.load_model(f"{out}/model"), test, HELD_OUT).write.mode("overwrite").parquet(f"{out}/heldout")
    return spark.read.parquet(f"{out}/heldout")


BEHAVIOUR = ("user_followers", "retweet_count", "likes")


def train_behaviour_model(spark: SparkSession, root: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Train the classifier on text and the behaviour around each post: followers, reposts and likes.

    The stored model under ``out``/model holds the scaling too; the predictions come from the reloaded one.
    """
    out = out or job_dir(spark, "behaviour_model")
    posts = drop_null_text(labelled_records(spark, root, ("favorite_count",))).withColumn("likes", parse_count("favorite_count"))
    _, train, test = _split_rows(posts.select(*HELD_OUT, "text_clean", *BEHAVIOUR), seed)
    ops.save_model(ops.fit_behaviour_classifier(train, BEHAVIOUR), f"{out}/model")
    scaled = vector_to_array("behaviour_scaled")
    names = [scaled[k].alias(name) for k, name in enumerate(("followers_scaled", "reposts_scaled", "likes_scaled"))]
    predicted = ops.load_model(f"{out}/model").transform(test)
    predicted.select(*HELD_OUT, "label", *names, "prediction").write.mode("overwrite").parquet(f"{out}/heldout")
    return spark.read.parquet(f"{out}/heldout")


def write_evaluation(spark: SparkSession, predictions: DataFrame, out: str) -> DataFrame:
    """Evaluate a predictions table: write its reports under ``out`` and return the one-row summary.

    The reports are ``label_mapping``, ``per_class`` and ``confusion_matrix``.
    A table without a label column is refused before anything is written.
    """
    M.require_columns(predictions)
    reports = {
        "label_mapping": M.label_mapping(predictions),
        "per_class": M.per_class_metrics(predictions),
        "confusion_matrix": M.confusion_matrix(predictions),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out}/{name}")
    return M.evaluation_summary(predictions)


def save_and_reload_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit, store, reload in a fresh step and predict the held-out rows with both."""
    out = job_dir(spark, "reload_model")
    model, test = train_and_store(spark, training_rows(spark, root), out)
    reloaded = ops.load_model(f"{out}/model")
    before = model.transform(test).select(
        "tweet_id", "text_clean", "sentiment", F.col("prediction").alias("prediction_before")
    )
    return reloaded.transform(before).select(
        "tweet_id", "prediction_before", F.col("prediction").alias("prediction_after")
    )


def score_posts(spark: SparkSession, posts: DataFrame, model_path: str, out: str) -> DataFrame:
    """Classify every post with a stored model and write the scored table."""
    model = ops.load_model(model_path)
    scored = ops.predict_names(model, drop_null_text(posts), ("tweet_id", "sentiment"))
    scored.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def score_all_posts(spark: SparkSession, root: str) -> DataFrame:
    """Train and store the model, then reload it and score all clean posts."""
    out = job_dir(spark, "scored_posts")
    train_and_store(spark, training_rows(spark, root), out)
    return score_posts(spark, training_rows(spark, root), f"{out}/model", f"{out}/scored")


def daily_predicted_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Posts per day and model-predicted sentiment, over every clean post.

    Trains and stores the model as the training job does, reloads it, and
    scores all posts, so the daily report reflects the classifier rather
    than the keyword rule it learned from.
    """
    out = job_dir(spark, "predicted_trends")
    train_and_store(spark, training_rows(spark, root), out)
    model = ops.load_model(f"{out}/model")
    posts = drop_null_text(labelled_records(spark, root))
    scored = ops.predict_names(model, posts, ("date",))
    return scored.groupBy("date", F.col("predicted_sentiment").alias("sentiment")).agg(
        F.count(F.lit(1)).alias("posts")
    )
