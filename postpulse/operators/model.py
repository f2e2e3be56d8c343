"""Sentiment classifier: sampling, splitting, bag-of-words features and training.

The classifier learns to imitate the keyword rule from the cleaned text: a
whitespace tokenizer, raw term counts over a fixed vocabulary, a label
index and an elastic-net multinomial logistic regression, stored together as
one MLlib ``PipelineModel``.

Sampling and splitting hash each row's key with a seed instead of drawing
random numbers, so the same input gives the same rows however it is
partitioned or re-executed after a lost executor. Vocabulary and label order
are computed with DataFrame aggregates and ties are broken by value, so they
are deterministic too; only those two small lists are brought to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import (
    IDF,
    CountVectorizerModel,
    IndexToString,
    StandardScaler,
    StringIndexerModel,
    Tokenizer,
    VectorAssembler,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.text import WS
from postpulse.operators.word_vectors import fit_word_vectors

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"


def unit_hash(keys: Sequence[str], seed: int, salt: str) -> Column:
    """A value in [0, 1) from a 64-bit hash of (salt, seed, keys); uniform over keys."""
    h = F.xxhash64(F.lit(salt), F.lit(seed), *[F.col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)


def sample_posts(df: DataFrame, fraction: float = 0.005, seed: int = 42, keys: Sequence[str] | None = None) -> DataFrame:
    """Bernoulli sample without replacement: each row kept with probability ``fraction``."""
    keys = list(keys or df.columns)
    return df.filter(unit_hash(keys, seed, SAMPLE_SALT) < fraction)


def assign_split(
    df: DataFrame,
    weights: Sequence[float] = (0.8, 0.2),
    seed: int = 42,
    keys: Sequence[str] | None = None,
    names: Sequence[str] = ("train", "test"),
) -> DataFrame:
    """Add ``part``: each row goes to one part with probability proportional to its weight.

    The hash uses a different salt from sampling, so the split is
    independent of the sampling decision.
    """
    keys = list(keys or df.columns)
    total = float(sum(weights))
    u = unit_hash(keys, seed, SPLIT_SALT)
    bounds = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    part = F.lit(names[-1])
    for bound, name in reversed(list(zip(bounds, names))):
        part = F.when(u < bound, F.lit(name)).otherwise(part)
    return df.withColumn("part", part)


def split_train_test(df, weights=(0.8, 0.2), seed=42, keys=None) -> tuple[DataFrame, DataFrame]:
    """Disjoint (train, test) parts of ``df``."""
    parted = assign_split(df, weights, seed, keys)
    return (
        parted.filter(F.col("part") == "train").drop("part"),
        parted.filter(F.col("part") == "test").drop("part"),
    )


def word_tokens(text: Column | str) -> Column:
    """Lower-cased tokens split at every white-space character.

    Trailing empty tokens are dropped and a leading one is kept, as MLlib's
    ``Tokenizer`` does: ' a b ' gives ['', 'a', 'b'] and ' ' gives [].
    """
    c = F.col(text) if isinstance(text, str) else text
    body = F.regexp_replace(F.lower(c), WS + r"+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, WS, -1))


def tokenize(df: DataFrame, keys: Sequence[str], text: str = "text_clean") -> DataFrame:
    """One row per token: ``keys``, position (0-based) and token."""
    return df.select(*keys, F.posexplode(word_tokens(text)).alias("position", "token")).withColumn(
        "position", F.col("position").cast("int")
    )


def term_counts(df: DataFrame, keys: Sequence[str], text: str = "text_clean") -> DataFrame:
    """One row per post and distinct term: ``keys``, token and count.

    A post's tokens stand in one row, so they are sorted and counted there and
    no (post, token) pair is shuffled. The one-element ``explode`` keeps the
    optimizer from computing the sorted tokens anew for every element.
    """
    ordered = df.select(*keys, F.explode(F.array(F.array_sort(word_tokens(text)))).alias("_tokens"))
    ordered = ordered.filter(F.size("_tokens") > 0)
    first = F.filter(
        F.sequence(F.lit(0), F.size("_tokens") - 1),
        lambda i: (i == 0) | (F.get("_tokens", i) != F.get("_tokens", i - 1)),
    )
    runs = ordered.select(*keys, "_tokens", F.explode(F.array(first)).alias("_first"))
    counted = F.transform(
        "_first",
        lambda at, n: F.struct(
            F.get("_tokens", at).alias("token"),
            (F.coalesce(F.get("_first", n + 1), F.size("_tokens")) - at).cast("long").alias("count"),
        ),
    )
    return runs.select(*keys, F.inline(counted))


def build_vocabulary(counts: DataFrame, size: int = 1000, min_df: int = 5) -> DataFrame:
    """The ``size`` most frequent terms among those in at least ``min_df`` documents.

    Takes the rows of ``term_counts``. Ordered by total occurrences descending,
    ties by term; columns term, index, doc_freq, total. Only partial counts per
    term are shuffled; the final top-``size`` is a bounded sort.
    """
    terms = (
        counts.groupBy(F.col("token").alias("term"))
        .agg(F.count(F.lit(1)).alias("doc_freq"), F.sum("count").alias("total"))
        .filter(F.col("doc_freq") >= min_df)
    )
    order = [F.desc("total"), F.asc("term")]
    top = terms.orderBy(*order).limit(size)
    w = Window.orderBy(*order)
    return top.select(
        "term",
        (F.row_number().over(w) - 1).cast("int").alias("index"),
        F.col("doc_freq").cast("long"),
        F.col("total").cast("long"),
    )


def vocabulary_terms(vocabulary: DataFrame) -> list[str]:
    """Vocabulary terms in index order; an error when there are none."""
    terms = [r["term"] for r in vocabulary.orderBy("index").collect()]
    if not terms:
        raise ValueError(
            "the vocabulary is empty: no term occurs in enough training posts; "
            "use more training rows or a lower minimum document frequency"
        )
    return terms


def vectorize(counts: DataFrame, vocabulary: DataFrame, doc_keys: Sequence[str]) -> DataFrame:
    """Raw term counts per document over the vocabulary, as (keys, index, count) rows.

    Takes the rows of ``term_counts``. The vocabulary has at most ``size`` rows,
    so broadcasting it is bounded, and the documents are not shuffled.
    """
    vocab = F.broadcast(vocabulary.select(F.col("term").alias("token"), "index"))
    return counts.join(vocab, "token").select(*doc_keys, "index", "count")


def tfidf(counts: DataFrame, vocabulary: DataFrame, posts: int | Column, doc_keys: Sequence[str]) -> DataFrame:
    """Term weights per document, as (keys, index, weight) rows: count * ln((posts + 1) / (doc_freq + 1)).

    Like ``vectorize``, with the same rows; ``posts`` is the number of all documents, empty ones included.
    """
    rarity = F.ln((F.lit(posts) + 1) / (F.col("doc_freq") + 1))
    vocab = F.broadcast(vocabulary.select(F.col("term").alias("token"), "index", rarity.alias("rarity")))
    return counts.join(vocab, "token").select(*doc_keys, "index", (F.col("count") * F.col("rarity")).alias("weight"))


def index_labels(df: DataFrame, column: str = "sentiment") -> DataFrame:
    """Labels numbered 0, 1, 2... by falling frequency, ties by name; as doubles."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("posts"))
    w = Window.orderBy(F.desc("posts"), F.asc(column))
    return counts.select(column, "posts", (F.row_number().over(w) - 1).cast("double").alias("label"))


def text_features(
    train: DataFrame,
    vocabulary_size: int = 1000,
    min_doc_freq: int = 5,
    text: str = "text_clean",
    sentiment: str = "sentiment",
    idf: bool = False,
    features: str = "features",
) -> list[Transformer]:
    """Tokenizer, vocabulary and label index learned from ``train``, as the first stages of a model.

    ``features`` gets raw term counts; ``idf=True`` weights them by inverse document frequency.
    """
    terms = vocabulary_terms(build_vocabulary(term_counts(train, [], text), vocabulary_size, min_doc_freq))
    counts_col = "term_counts" if idf else features
    stages = [
        Tokenizer(inputCol=text, outputCol="tokens"),
        CountVectorizerModel.from_vocabulary(terms, inputCol="tokens", outputCol=counts_col),
    ]
    if idf:
        counted = PipelineModel(stages=stages).transform(train)
        stages.append(IDF(inputCol=counts_col, outputCol=features).fit(counted))
    return [*stages, label_index(train, sentiment)]


def label_index(train: DataFrame, sentiment: str = "sentiment") -> StringIndexerModel:
    labels = [r[sentiment] for r in index_labels(train, sentiment).orderBy("label").collect()]
    return StringIndexerModel.from_labels(labels, inputCol=sentiment, outputCol="label", handleInvalid="keep")


def prepare(stages: Sequence[Transformer], train: DataFrame) -> DataFrame:
    """``train`` with label and features, ready for a classifier.

    The index reserves one more value for unseen names; a classifier must see only the
    classes present, so the label metadata is dropped.
    """
    return PipelineModel(stages=list(stages)).transform(train).withColumn("label", F.col("label").alias("label", metadata={}))


def logistic_regression(max_iter: int = 10, reg_param: float = 0.01, elastic_net: float = 0.8) -> LogisticRegression:
    return LogisticRegression(
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        family="multinomial",
        standardization=True,
        fitIntercept=True,
    )


def random_forest(trees: int = 40, depth: int = 12, seed: int = 42) -> RandomForestClassifier:
    """A forest over term counts; few different counts occur per term, so few thresholds are tried."""
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, maxBins=8, seed=seed)


def fit_classifier(
    train: DataFrame,
    vocabulary_size: int = 1000,
    min_doc_freq: int = 5,
    max_iter: int = 10,
    reg_param: float = 0.01,
    elastic_net: float = 0.8,
    text: str = "text_clean",
    sentiment: str = "sentiment",
    idf: bool = False,
) -> PipelineModel:
    """Fit tokenizer, vocabulary, label index and logistic regression as one model.

    The training rows are persisted during the fit, as the solver passes over them once
    per iteration, and released afterwards.
    """
    train = train.select(text, sentiment).persist()
    try:
        features = text_features(train, vocabulary_size, min_doc_freq, text, sentiment, idf)
        return PipelineModel(stages=[*features, logistic_regression(max_iter, reg_param, elastic_net).fit(prepare(features, train))])
    finally:
        train.unpersist()


def fit_both_classifiers(train: DataFrame) -> dict[str, PipelineModel]:
    """Logistic regression and random forest over the same text features, prepared once."""
    train = train.select("text_clean", "sentiment").persist()
    features = text_features(train)
    prepared = prepare(features, train).select("label", "features").persist()
    try:
        classifiers = {"logistic_regression": logistic_regression(), "random_forest": random_forest()}
        return {name: PipelineModel(stages=[*features, own.fit(prepared)]) for name, own in classifiers.items()}
    finally:
        prepared.unpersist()
        train.unpersist()


def fit_word_vector_classifier(posts: DataFrame, train: DataFrame, size: int = 64, min_count: int = 5, seed: int = 42) -> PipelineModel:
    """Word vectors learned from all ``posts``, without their labels, and a classifier on ``train``.

    A post's features are the mean of its words' vectors. The words' vectors are held by the
    driver and every task: ``min_count`` bounds their number. The classifier is the logistic
    regression of ``fit_classifier`` without its penalty, which is made for sparse counts.
    """
    tokens = Tokenizer(inputCol="text_clean", outputCol="tokens")
    said = tokens.transform(posts.select("text_clean"))
    vectors = fit_word_vectors(said, size=size, min_count=min_count, seed=seed)
    features = [tokens, vectors, label_index(train)]
    prepared = prepare(features, train.select("text_clean", "sentiment")).select("label", "features").persist()
    try:
        return PipelineModel(stages=[*features, logistic_regression(max_iter=100, reg_param=0.0, elastic_net=0.0).fit(prepared)])
    finally:
        prepared.unpersist()


def fit_behaviour_classifier(train: DataFrame, behaviour: Sequence[str]) -> PipelineModel:
    """The classifier of ``fit_classifier`` with the columns ``behaviour`` beside the term counts.

    Each is scaled by its mean and sample deviation over ``train`` (0 without deviation). The scaling
    is a stage of the model, so that it predicts from unscaled values; ``behaviour_scaled`` holds the results.
    """
    train = train.select("text_clean", "sentiment", *behaviour).persist()
    try:
        words = text_features(train, features="term_counts")
        gather = VectorAssembler(inputCols=list(behaviour), outputCol="behaviour")
        scaler = StandardScaler(inputCol="behaviour", outputCol="behaviour_scaled", withMean=True, withStd=True).fit(gather.transform(train))
        stages = [*words, gather, scaler, VectorAssembler(inputCols=["term_counts", "behaviour_scaled"], outputCol="features")]
        return PipelineModel(stages=[*stages, logistic_regression().fit(prepare(stages, train))])
    finally:
        train.unpersist()


def model_labels(model: PipelineModel) -> list[str]:
    """Sentiment names by class index."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labels)
    raise ValueError("model has no label index stage")


def predict(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns with the model's ``label`` and ``prediction``."""
    return model.transform(df).select(*keep, "label", "prediction")


def predict_names(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns with ``prediction`` and its name ``predicted_sentiment``."""
    scored = model.transform(df)
    named = IndexToString(inputCol="prediction", outputCol="predicted_sentiment", labels=model_labels(model))
    return named.transform(scored).select(*keep, "prediction", "predicted_sentiment")


def save_model(model: PipelineModel, path: str) -> None:
    """Store the fitted pipeline, replacing an earlier one."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def model_summary(model: PipelineModel) -> list[tuple]:
    """Per class: index, name, intercept and number of non-zero term weights."""
    lr = model.stages[-1]
    coef = lr.coefficientMatrix.toArray()
    names = model_labels(model)
    return [
        (float(i), names[i] if i < len(names) else None, float(lr.interceptVector[i]), int((coef[i] != 0).sum()))
        for i in range(coef.shape[0])
    ]
