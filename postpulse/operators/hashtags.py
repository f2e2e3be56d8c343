"""Hashtags from the serialised tag lists stored with each post.

The stored list looks like ``[{'text': 'Kyiv', 'indices': [3, 8]}]``. Tags
are recovered with one regex replacement and a split, not a JSON parser:
key names, brackets, quotes, digit runs and colons become spaces, the text
is split on commas and each piece is lower-cased and trimmed. Digits inside
tags are lost on purpose ('Ukraine2022' gives 'ukraine').
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Replaced by a space, tried in this order at each position: the literal
# '{text:', the quoted keys 'text': and 'indices':, any of { [ ] } and the
# single quote, a run of ASCII digits, a colon.
TAG_NOISE = r"\{text:|'text':|'indices':|[{\[\]}']|[0-9]+|:"

# Pieces equal to a leftover key name are not tags.
KEY_NAMES: tuple[str, ...] = ("text", "indices")
MIN_TAG_LENGTH = 3


def tag_pieces(posts: DataFrame, keep: Sequence[str], column: str = "hashtags") -> DataFrame:
    """One row per comma-separated piece: ``keep`` columns, piece (1-based), value, kept."""
    parts = F.split(F.regexp_replace(F.col(column), TAG_NOISE, " "), ",", -1)
    exploded = posts.select(*keep, F.posexplode(parts).alias("_pos", "_raw"))
    value = F.trim(F.lower(F.col("_raw")))
    return exploded.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("piece"),
        value.alias("value"),
        is_tag(value).alias("kept"),
    )


def is_tag(value: Column, min_length: int = MIN_TAG_LENGTH) -> Column:
    """At least ``min_length`` code points and not a leftover key name."""
    return (F.length(value) >= min_length) & ~value.isin(list(KEY_NAMES))


TAG_LIST_SCHEMA = "array<struct<text:string,indices:array<int>>>"


def extract_hashtags(
    posts: DataFrame, keep: Sequence[str], column: str = "hashtags", parse_json: bool = False
) -> DataFrame:
    """One row per tag occurrence: ``keep`` columns, piece and tag. Repeats stay.

    With ``parse_json=True`` the list is parsed as JSON (single quotes
    allowed) instead: tags keep their digits, lower-cased and trimmed, and
    ``piece`` is the tag's 1-based position in the list; an unparsable list
    gives no tags.
    """
    if parse_json:
        parsed = F.from_json(F.col(column), TAG_LIST_SCHEMA, {"allowSingleQuotes": "true"})
        exploded = posts.select(*keep, F.posexplode(parsed.getField("text")).alias("_pos", "_raw"))
        tag = F.trim(F.lower(F.col("_raw")))
        return exploded.filter(tag.isNotNull() & (tag != "")).select(
            *keep, (F.col("_pos") + 1).cast("int").alias("piece"), tag.alias("tag")
        )
    pieces = tag_pieces(posts, keep, column)
    return pieces.filter("kept").select(*keep, "piece", F.col("value").alias("tag"))


def display_hashtag(tag: Column) -> Column:
    """The tag with a leading '#', unless it already has one."""
    return F.when(tag.startswith("#"), tag).otherwise(F.concat(F.lit("#"), tag))


def hashtag_counts(tags: DataFrame) -> DataFrame:
    """Occurrences per tag (not distinct posts); combined map-side before the shuffle."""
    return tags.groupBy("tag").agg(F.count(F.lit(1)).alias("occurrences"))


def top_hashtags(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tags, ties by tag, with position 1..k.

    ``orderBy().limit()`` plans as a per-task top-k merged once, never a full
    sort.
    """
    order = [F.desc("occurrences"), F.asc("tag")]
    first = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return first.select(F.row_number().over(w).cast("int").alias("position"), "tag", "occurrences")


def restrict_to_top(tags: DataFrame, top: DataFrame) -> DataFrame:
    """Tag occurrences whose tag is among ``top``.

    ``top`` has at most k rows, so broadcasting it is bounded by k; the
    occurrences are neither shuffled nor merged.
    """
    return tags.join(F.broadcast(top.select("tag")), "tag", "left_semi")


def tag_array(column: str = "hashtags") -> Column:
    """The post's tags as an array, same rules as ``extract_hashtags``."""
    parts = F.split(F.regexp_replace(F.col(column), TAG_NOISE, " "), ",", -1)
    return F.filter(F.transform(parts, lambda p: F.trim(F.lower(p))), lambda t: is_tag(t))


def tag_pairs(posts: DataFrame, keys: Sequence[str], column: str = "hashtags") -> DataFrame:
    """Posts per ``keys`` and pair of different tags (tag_a before tag_b), and the pair's posts over all keys.

    Pairs are formed inside each row and counted in its task, so no post is shuffled or joined with itself.
    """
    tags = posts.select(*keys, F.explode(F.array(F.array_sort(F.array_distinct(tag_array(column))))).alias("_tags"))
    later = F.transform("_tags", lambda a, i: F.transform(F.slice("_tags", i + 2, F.size("_tags")), lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b"))))
    pairs = tags.filter(F.size("_tags") > 1).select(*keys, F.inline(F.flatten(later)))
    counts = pairs.groupBy(*keys, "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("posts"))
    return counts.withColumn("total_posts", F.sum("posts").over(Window.partitionBy("tag_a", "tag_b")))


def day_tag_activity(posts: DataFrame, value: str = "retweet_count") -> DataFrame:
    """Per (date, tag): tag occurrences, and ``value`` summed over posts at their first tag.

    Posts without tags form a NULL-tag row, so summing ``interactions`` over
    a day's rows gives the day's total exactly once per post. One pass over
    the posts yields both daily totals and per-day tag counts.
    """
    exploded = posts.select("date", value, F.posexplode_outer(tag_array()).alias("_pos", "tag"))
    first = F.col("_pos").isNull() | (F.col("_pos") == 0)
    return exploded.groupBy("date", "tag").agg(
        F.count("tag").alias("occurrences"),
        F.sum(F.when(first, F.col(value)).otherwise(0)).cast("long").alias("interactions"),
    )


def rank_tags_per_day(counts: DataFrame, days: DataFrame, k: int = 3) -> DataFrame:
    """For each date in ``days``: its ``k`` most used tags from per-(date, tag) counts, ties by tag.

    ``days`` is a small set (spike days) and is broadcast; the ranking window
    sees one row per (day, tag).
    """
    on_days = counts.join(F.broadcast(days.select("date").distinct()), "date", "left_semi")
    w = Window.partitionBy("date").orderBy(F.desc("occurrences"), F.asc("tag"))
    ranked = on_days.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("position") <= k).select("date", "position", "tag", "occurrences")
