"""The network of accounts that mention each other, and how much influence each has in it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import MENTION
from postpulse.plans.workspace import materialize

#: Steps of the influence iteration between two measurements of its error.
STEPS = 6


def mention_links(posts: DataFrame, name: Callable[[Column], Column] = F.lower, author: str = "username", text: str = "text") -> DataFrame:
    """Who mentions whom: each pair (source, target) once, without mentions of oneself.

    ``name`` turns a handle into the name of its account; handles don't depend on case.
    Reposts carry their author as a mention, so they are links too.
    """
    handles = F.regexp_extract_all(F.col(text), F.lit(f"({MENTION})"))
    found = posts.filter(F.col(author) != "").select(
        name(F.col(author)).alias("source"), F.explode(F.array_distinct(F.transform(handles, lambda h: name(F.substring(h, 2, 1 << 30))))).alias("target")
    )
    return found.filter("source <> target").distinct()


def influence(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-4) -> DataFrame:
    """Rank the accounts of ``links`` (source, target): account, mentioned_by and influence.

    An account passes the share ``damping`` of its influence on to those it mentions, in equal
    parts. What accounts without a mention would pass on goes to all accounts evenly, as does the
    rest. Influence sums to 1.

    Spreading evenly only scales the solution of score(v) = 1 + damping * sum(score(u) / mentions(u)),
    so the iteration needs no sum over all accounts between its steps. Scores only grow. It stops
    when their last growth, which shrinks by ``damping`` from step to step, leaves a relative error
    below ``tolerance``. The links are dealt out by source once; each step moves one score per account.
    """
    links = materialize(links, "links")
    mentions = links.groupBy("source").agg(F.count("target").alias("mentions"))
    dealt = links.join(mentions, "source").select("source", "target", (damping / F.col("mentions")).alias("share"))
    dealt = dealt.repartition("source").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scores = dealt.select(F.col("target").alias("account")).distinct().select("account", F.lit(1.0).alias("score"), F.lit(0.0).alias("before"))
        error, steps = 1.0, 0
        while error * damping / (1 - damping) > tolerance:
            for _ in range(STEPS):
                scores = _passed_on(dealt, scores, 1.0 if steps else 0.0)
                steps += 1
            scores = materialize(scores, "influence")
            error = scores.agg(F.max((F.col("score") - F.col("before")) / F.col("score"))).first()[0] or 0.0
    finally:
        dealt.unpersist()
    mentioned = links.groupBy(F.col("target").alias("account")).agg(F.count("source").alias("mentioned_by"))
    accounts = mentions.select(F.col("source").alias("account")).join(mentioned, "account", "full").join(scores, "account", "left")
    ranked = materialize(accounts.select("account", F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"), F.coalesce("score", F.lit(1.0)).alias("score")), "ranked")
    return ranked.select("account", "mentioned_by", (F.col("score") / ranked.agg(F.sum("score")).scalar()).alias("influence"))


def _passed_on(links: DataFrame, scores: DataFrame, before: float) -> DataFrame:
    """One step, for the scores and for those of the step before.

    Accounts that nobody mentions have no row: their score is 1, and was ``before``.
    """
    sums = [(1 + F.sum(F.coalesce(c, F.lit(missing)) * F.col("share"))).alias(c) for c, missing in (("score", 1.0), ("before", before))]
    return links.join(scores.withColumnRenamed("account", "source"), "source", "left").groupBy(F.col("target").alias("account")).agg(*sums)
