"""Classification metrics from a predictions table ``(label, prediction, ...)``.

Everything derives from one aggregate, the count per label, prediction and
class name, which has few rows. The full predictions table is aggregated
once; the remaining joins run over those rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.plans.workspace import materialize


def require_columns(df: DataFrame, columns: Sequence[str] = ("label",)) -> DataFrame:
    """Return ``df`` unchanged, or raise naming the first missing column."""
    for c in columns:
        if c not in df.columns:
            raise ValueError(f"predictions table has no column {c!r}; columns are {df.columns}")
    return df


def pair_counts(pred: DataFrame) -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return require_columns(pred, ("label", "prediction")).groupBy("label", "prediction").agg(
        F.count(F.lit(1)).alias("n")
    )


def label_mapping(pred: DataFrame) -> DataFrame:
    """Distinct (label, sentiment) pairs."""
    return require_columns(pred, ("label", "sentiment")).select("label", "sentiment").distinct()


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """Counts of every (actual, predicted) pair of classes, zeros included.

    Classes are all values seen as label or prediction. The class grid is
    built by exploding the (small) class list twice, then the pair counts
    are joined onto it.
    """
    counts = pair_counts(pred)
    classes = counts.select(
        F.array_distinct(F.concat(F.collect_set("label"), F.collect_set("prediction"))).alias("c")
    )
    grid = classes.select(F.explode("c").alias("label"), "c").select(
        "label", F.explode("c").alias("prediction")
    )
    return grid.join(counts, ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def per_class_metrics(pred: DataFrame) -> DataFrame:
    """Per true class: name, support, precision, recall and F1.

    Precision is 0 for a class never predicted; F1 is 0 when precision and
    recall are both 0.
    """
    named = require_columns(pred, ("label", "prediction", "sentiment"))
    counts = named.groupBy("label", "prediction", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    actual = counts.groupBy("label").agg(
        F.min("sentiment").alias("sentiment"),
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("correct"),
    )
    predicted = counts.groupBy(F.col("prediction").alias("label")).agg(F.sum("n").alias("predicted"))
    p = F.coalesce(F.try_divide(F.col("correct"), F.col("predicted")), F.lit(0.0))
    r = F.col("correct") / F.col("support")
    joined = actual.join(predicted, "label", "left")
    with_pr = joined.select(
        "label", "sentiment", F.col("support").cast("long").alias("support"),
        p.cast("double").alias("precision"), r.cast("double").alias("recall"),
    )
    f1 = F.when(
        (F.col("precision") + F.col("recall")) == 0, F.lit(0.0)
    ).otherwise(2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
    return with_pr.withColumn("f1", f1)


def accuracy(pred: DataFrame) -> DataFrame:
    """rows, correct and their ratio (NULL when there are no rows)."""
    counts = pair_counts(pred)
    totals = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("correct"),
    )
    return totals.withColumn("accuracy", F.try_divide(F.col("correct"), F.col("rows")).cast("double"))


def _weighted(per_class: DataFrame) -> list:
    rows = F.sum("support")
    return [
        (F.sum(F.col("support") * F.col(m)) / rows).alias(f"weighted_{m}")
        for m in ("precision", "recall", "f1")
    ]


def weighted_metrics(pred: DataFrame) -> DataFrame:
    """Precision, recall and F1 averaged over true classes, weighted by support."""
    return per_class_metrics(pred).agg(*_weighted(per_class_metrics(pred)))


def macro_metrics(pred: DataFrame) -> DataFrame:
    """Plain means of per-class precision, recall and F1."""
    return per_class_metrics(pred).agg(
        F.count(F.lit(1)).alias("classes"),
        F.avg("precision").alias("macro_precision"),
        F.avg("recall").alias("macro_recall"),
        F.avg("f1").alias("macro_f1"),
    )


def evaluation_summary(pred: DataFrame) -> DataFrame:
    """One row: rows, accuracy and the three support-weighted scores."""
    per = per_class_metrics(pred)
    rows = F.coalesce(F.sum("support"), F.lit(0)).cast("long")
    acc = F.sum(F.col("support") * F.col("recall")) / F.sum("support")
    return per.agg(rows.alias("rows"), acc.alias("accuracy"), *_weighted(per))


def holdout_summary(pred: DataFrame) -> DataFrame:
    """rows, share of the most frequent label, accuracy and weighted F1."""
    per = per_class_metrics(pred)
    return per.agg(
        F.coalesce(F.sum("support"), F.lit(0)).cast("long").alias("rows"),
        (F.max("support") / F.sum("support")).alias("majority_share"),
        (F.sum(F.col("support") * F.col("recall")) / F.sum("support")).alias("accuracy"),
        (F.sum(F.col("support") * F.col("f1")) / F.sum("support")).alias("weighted_f1"),
    )


def area_under_pr(scored: DataFrame) -> DataFrame:
    """Area under the precision-recall curve of every class, each tested against the rest.

    Takes label, sentiment and ``scores``, an array with the score of class c at place c; a higher
    one makes the class likelier. One row per class that occurs as label: label, sentiment, support
    and auc_pr. Rows with equal scores enter together. The points are joined by straight lines,
    from recall 0 at the first point's precision on.

    The running totals need all scores in order. The scores are sorted across the partitions by
    range; each partition adds up its own rows and starts from the totals of those before it, which are
    one row per partition and class. No task sees all of a class.
    """
    support = scored.groupBy("label").agg(F.min("sentiment").alias("sentiment"), F.count(F.lit(1)).alias("support"))
    each = scored.select(F.col("label").alias("own"), F.posexplode("scores").alias("class", "score"))
    right = F.count(F.when(F.col("own") == F.col("class"), 1))
    points = each.groupBy("class", "score").agg(right.alias("right"), F.count(F.lit(1)).alias("rows"))
    placed = points.repartitionByRange(F.col("class"), F.desc("score")).withColumn("part", F.spark_partition_id())
    stored = materialize(placed, "scores")
    totals = stored.groupBy("class", "part").agg(F.sum("right").alias("right_before"), F.sum("rows").alias("rows_before"))
    earlier = Window.partitionBy("class").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("class", "part", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("right_before", "rows_before")])
    upto = Window.partitionBy("class", "part").orderBy(F.desc("score"))
    running = stored.join(before, ["class", "part"]).select(
        "class", "right", "rows",
        (F.sum("right").over(upto) + F.col("right_before")).alias("found"),
        (F.sum("rows").over(upto) + F.col("rows_before")).alias("taken"),
    )
    precision = F.col("found") / F.col("taken")
    last = F.try_divide(F.col("found") - F.col("right"), F.col("taken") - F.col("rows"))
    area = running.groupBy(F.col("class").cast("double").alias("label")).agg(F.sum(F.col("right") * (precision + F.coalesce(last, precision)) / 2).alias("area"))
    return support.join(area, "label").select("label", "sentiment", "support", (F.col("area") / F.col("support")).alias("auc_pr"))
