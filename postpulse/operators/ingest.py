"""From raw archive records to the clean posts table.

Ingest is one narrow plan: project the post fields by position, validate the
language and id, read counts leniently, clean the text and drop posts whose
cleaned text is empty. Every record that is not kept gets the first reason
it fails, so kept rows and rejects partition the records read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, is_plain_id, parse_count, parse_id
from postpulse.sources.raw import RAW_FIELDS

# The five language codes the jobs keep, compared exactly.
TARGET_LANGUAGES: tuple[str, ...] = ("en", "ru", "uk", "pl", "de")

# Columns of the clean posts table, in order.
POST_COLUMNS: tuple[str, ...] = (
    "tweet_id", "text", "created_at", "location", "hashtags",
    "retweet_count", "user_followers", "lang", "text_clean",
)

# Post fields taken from raw positions: output name -> raw field.
POST_FIELDS: tuple[tuple[str, str], ...] = (
    ("tweet_id", "tweetid"),
    ("text", "text"),
    ("created_at", "tweetcreatedts"),
    ("location", "location"),
    ("hashtags", "hashtags"),
    ("retweet_count", "retweetcount"),
    ("user_followers", "followers"),
    ("lang", "language"),
)

RECORD_KEY = ("source_file", "line_no")

# Reject reasons, in the order they are tested.
SHORT_RECORD = "short_record"
BAD_LANGUAGE = "bad_language"
BAD_ID = "bad_id"
EMPTY_TEXT = "empty_text"


def n_fields() -> Column:
    """Width of a record: the place of its last field that is not NULL, counted from 1; 0 without one."""
    present = [F.when(F.col(name).isNotNull(), F.lit(i + 1)) for i, name in reversed(list(enumerate(RAW_FIELDS)))]
    return F.coalesce(*present, F.lit(0))


def drop_short_records(raw: DataFrame) -> DataFrame:
    """Records with at least 15 fields (language present); wider ones pass."""
    return raw.filter(F.col("language").isNotNull())


def project_post_fields(raw: DataFrame) -> DataFrame:
    """The eight post fields by position, as text, for records of 15+ fields."""
    picked = [F.col(src).alias(name) for name, src in POST_FIELDS]
    return drop_short_records(raw).select(*RECORD_KEY, *picked)


def filter_languages(df: DataFrame, langs: Sequence[str] = TARGET_LANGUAGES, column: str = "language") -> DataFrame:
    """Rows whose language code equals one of ``langs`` exactly."""
    return df.filter(F.col(column).isin(list(langs)))


def validate_ids(df: DataFrame, column: str = "tweetid", out: str = "tweet_id") -> DataFrame:
    """Rows whose id is ASCII digits below 2^63, with the id as a long."""
    return df.filter(is_plain_id(column)).withColumn(out, parse_id(column))


def coerce_counts(df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
    """Add lenient whole-number counts: output column -> raw text column."""
    columns = columns or {"retweet_count": "retweetcount", "user_followers": "followers"}
    for out, src in columns.items():
        df = df.withColumn(out, parse_count(src))
    return df


def reject_reason(langs: Sequence[str] = TARGET_LANGUAGES) -> Column:
    """First reason a raw record is not ingested, NULL when it is kept.

    Needs the raw fields and ``text_clean``.
    """
    return (
        F.when(F.col("language").isNull(), F.lit(SHORT_RECORD))
        .when(~F.col("language").isin(list(langs)), F.lit(BAD_LANGUAGE))
        .when(~is_plain_id("tweetid"), F.lit(BAD_ID))
        .when(F.col("text_clean") == "", F.lit(EMPTY_TEXT))
    )


def with_clean_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``text_clean``, computed once per row.

    The cleaned text comes out of a one-row ``inline``: the optimizer never
    pushes a predicate on a generated column below the generator, so the
    regex chain runs once per record rather than once in a filter and again
    in the projection.
    """
    return df.select("*", F.inline(F.array(F.struct(clean_text(text).alias("text_clean")))))


def keeps_fields(langs: Sequence[str] = TARGET_LANGUAGES) -> Column:
    """The cheap half of validation: target language and a plain numeric id."""
    return F.col("language").isin(list(langs)) & is_plain_id("tweetid")


def classify_records(raw: DataFrame, langs: Sequence[str] = TARGET_LANGUAGES) -> DataFrame:
    """Raw records with their ``text_clean`` and first reject ``reason``.

    The text of a record of 15+ fields is never NULL, so ``text_clean`` is
    NULL only for short records.
    """
    return with_clean_text(raw).withColumn("reason", reject_reason(langs))


def _kept(raw: DataFrame, langs: Sequence[str]) -> DataFrame:
    """Kept records with ``text_clean``: field checks first, so they reach the
    scan and the text is cleaned only for records that pass them."""
    cleaned = with_clean_text(raw.filter(keeps_fields(langs)))
    return cleaned.filter(F.coalesce(F.col("text_clean") != "", F.lit(True)))


def _post_projection(extra: Sequence[str]) -> list[Column]:
    return [F.col(c) for c in extra] + [
        parse_id("tweetid").alias("tweet_id"),
        F.col("text"),
        F.col("tweetcreatedts").alias("created_at"),
        F.col("location"),
        F.col("hashtags"),
        parse_count("retweetcount").alias("retweet_count"),
        parse_count("followers").alias("user_followers"),
        F.col("language").alias("lang"),
        F.col("text_clean"),
    ]


def clean_posts(
    raw: DataFrame,
    langs: Sequence[str] = TARGET_LANGUAGES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The clean posts of raw records: POST_COLUMNS, plus the ``keep`` columns first.

    Repeated records and repeated ids all stay; deduplication is a separate,
    explicit step (see ``latest_posts``).
    """
    return _kept(raw, langs).select(*_post_projection(keep))


def kept_posts(classified: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The clean posts among records that ``classify_records`` has judged."""
    return classified.filter(F.col("reason").isNull()).select(*_post_projection(keep))


def rejected_records(classified: DataFrame) -> DataFrame:
    """Every judged record that ingest does not keep: all raw columns and its ``reason``."""
    return classified.filter(F.col("reason").isNotNull()).drop("text_clean")


def drop_empty_text(df: DataFrame) -> DataFrame:
    """Rows whose ``text_clean`` is not the empty string; one space survives."""
    return df.filter(F.col("text_clean") != "")


def drop_null_text(df: DataFrame) -> DataFrame:
    """Rows with a non-NULL ``text_clean``."""
    return df.filter(F.col("text_clean").isNotNull())


def file_report(listing: DataFrame, raw: DataFrame, langs: Sequence[str] = TARGET_LANGUAGES) -> DataFrame:
    """Records read, kept and rejected per listed archive.

    The per-file aggregate is one row per archive and is joined to the
    listing, so archives without records report zeros.
    """
    per_file = (
        classify_records(raw, langs)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("kept"),
        )
    )
    joined = listing.join(per_file, listing["path"] == per_file["source_file"], "left")
    records = F.coalesce("records", F.lit(0)).cast("long")
    kept = F.coalesce("kept", F.lit(0)).cast("long")
    return joined.select(
        "path", "length", records.alias("records"), kept.alias("kept"), (records - kept).alias("rejected")
    )


def dedupe_exact_records(raw: DataFrame) -> DataFrame:
    """One row per group of records equal in all 18 positional fields.

    NULLs compare equal. The group keeps its smallest (source_file, line_no)
    and its size. Map-side partial aggregation collapses copies before the
    shuffle, so a heavily repeated record does not overload one task.
    """
    first = F.min(F.struct("source_file", "line_no"))
    return (
        raw.groupBy(*RAW_FIELDS)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(
            F.col("_first.source_file").alias("first_file"),
            F.col("_first.line_no").alias("first_line"),
            "tweetid",
            "extractedts",
            "copies",
        )
    )


def latest_posts(candidates: DataFrame, key: str = "tweet_id") -> DataFrame:
    """One row per key: the most recently scraped version.

    Versions compare by ``scraped_at`` as text with NULL lowest, then
    ``source_file``, then ``line_no``, greatest winning. ``max_by`` is a
    partial aggregate, so versions are reduced map-side before the shuffle and
    a key with very many versions stays cheap. The result does not depend on
    arrival order, and merging the same versions again changes nothing.
    """
    order = F.struct(
        F.col("scraped_at").isNotNull(),
        F.coalesce("scraped_at", F.lit("")),
        F.coalesce("source_file", F.lit("")),
        F.coalesce("line_no", F.lit(-1)),
    )
    value_cols = [c for c in candidates.columns if c != key]
    return (
        candidates.groupBy(key)
        .agg(F.max_by(F.struct(*value_cols), order).alias("_v"))
        .select(key, *[F.col("_v." + c).alias(c) for c in value_cols])
    )


def upsert_candidates(raw: DataFrame, langs: Sequence[str] = TARGET_LANGUAGES) -> DataFrame:
    """Kept posts with ``scraped_at`` (the record's extractedts) and record identity."""
    return _kept(raw, langs).select(*_post_projection(RECORD_KEY), F.col("extractedts").alias("scraped_at"))
