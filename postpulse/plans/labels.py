"""Labelling jobs: keyword sentiment, author country and post date per clean post."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import rules as R
from postpulse.functions.text import clock_seconds, date_label, post_date
from postpulse.plans.ingest import CLEAN_RECORDS_SQL, clean_records
from postpulse.sources.tables import keyword_rules


def annotate(posts: DataFrame, rules: DataFrame, whole_words: bool = False) -> DataFrame:
    """Add ``sentiment`` (rule label), ``country`` and ``date`` to clean posts.

    Columns a later step does not use are pruned by the optimizer, so an
    unused annotation costs nothing.
    """
    return (
        posts.withColumn("sentiment", R.label_sentiment("text_clean", rules, whole_words))
        .withColumn("country", R.normalize_location("location", rules))
        .withColumn("date", post_date("created_at"))
    )


def labelled_records(
    spark: SparkSession, root: str, extra: Sequence[str] = (), whole_words: bool = False
) -> DataFrame:
    """Clean posts with record identity, ``extra`` raw fields and the annotations."""
    return annotate(clean_records(spark, root, extra), keyword_rules(spark, root), whole_words)


def _date_sql(col: str) -> str:
    s = f"regexp_replace({col}, '^[ \\t\\n\\x0B\\f\\r]+|[ \\t\\n\\x0B\\f\\r]+$', '', 'g')"
    head = f"regexp_extract({s}, '^([0-9]{{4}}(-[0-9]{{1,2}}){{0,2}})([ T]|$)', 1)"
    part = "lpad(coalesce(nullif(split_part({h}, '-', {i}), ''), '1'), 2, '0')"
    return (
        f"CASE WHEN {head} <> '' THEN try_cast(concat_ws('-', split_part({head}, '-', 1), "
        f"{part.format(h=head, i=2)}, {part.format(h=head, i=3)}) AS DATE) END"
    )


# Clean posts with their rule sentiment, country and post date.
LABELLED_RECORDS_SQL = f"""
SELECT p.*,
  coalesce((SELECT r.label FROM keyword_rules r
            WHERE r.rule_set = 'sentiment' AND contains(p.text_clean, r.term)
            ORDER BY r.priority, r.label LIMIT 1), 'neutral') AS sentiment,
  coalesce((SELECT r.label FROM keyword_rules r
            WHERE r.rule_set = 'country' AND contains(lower(p.location), r.term)
            ORDER BY r.priority, r.label LIMIT 1), 'Other') AS country,
  {_date_sql('p.created_at')} AS date
FROM ({CLEAN_RECORDS_SQL}) p
"""


def label_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return labelled_records(spark, root).select("source_file", "line_no", "tweet_id", "sentiment")


LABEL_SENTIMENT_SQL = f"SELECT source_file, line_no, tweet_id, sentiment FROM ({LABELLED_RECORDS_SQL})"


def label_sentiment_whole_words(spark: SparkSession, root: str) -> DataFrame:
    return labelled_records(spark, root, whole_words=True).select(
        "source_file", "line_no", "tweet_id", "sentiment"
    )


# A term made of letters and digits only is a whole word exactly when it occurs,
# space-padded, in the text with every other character turned into a space;
# other terms fall back to a regex with the same boundaries.
LABEL_SENTIMENT_WHOLE_WORDS_SQL = f"""
SELECT source_file, line_no, tweet_id,
  coalesce((SELECT r.label FROM keyword_rules r
            WHERE r.rule_set = 'sentiment'
              AND CASE WHEN regexp_full_match(r.term, '[\\p{{L}}\\p{{Nd}}]+')
                       THEN contains(p.padded, ' ' || r.term || ' ')
                       ELSE regexp_matches(p.text_clean,
                         '(^|[^\\p{{L}}\\p{{Nd}}])' || regexp_escape(r.term) || '([^\\p{{L}}\\p{{Nd}}]|$)') END
            ORDER BY r.priority, r.label LIMIT 1), 'neutral') AS sentiment
FROM (SELECT *, ' ' || regexp_replace(text_clean, '[^\\p{{L}}\\p{{Nd}}]', ' ', 'g') || ' ' AS padded
      FROM ({CLEAN_RECORDS_SQL})) p
"""


def normalize_location(spark: SparkSession, root: str) -> DataFrame:
    return labelled_records(spark, root).select("source_file", "line_no", "location", "country")


NORMALIZE_LOCATION_SQL = f"SELECT source_file, line_no, location, country FROM ({LABELLED_RECORDS_SQL})"


def known_countries(spark: SparkSession, root: str) -> DataFrame:
    return (
        labelled_records(spark, root)
        .filter(F.col("country") != "Other")
        .select("source_file", "line_no", "country")
    )


KNOWN_COUNTRIES_SQL = f"""
SELECT source_file, line_no, country FROM ({LABELLED_RECORDS_SQL}) WHERE country <> 'Other'
"""


def post_dates(spark: SparkSession, root: str) -> DataFrame:
    return labelled_records(spark, root).select("source_file", "line_no", "created_at", "date")


POST_DATES_SQL = f"SELECT source_file, line_no, created_at, date FROM ({LABELLED_RECORDS_SQL})"


def date_labels(spark: SparkSession, root: str) -> DataFrame:
    return (
        labelled_records(spark, root)
        .select("date")
        .filter(F.col("date").isNotNull())
        .distinct()
        .select("date", date_label("date").alias("label"))
    )


DATE_LABELS_SQL = f"""
SELECT DISTINCT date, strftime(date, '%d-%m-%Y') AS label FROM ({LABELLED_RECORDS_SQL})
WHERE date IS NOT NULL
"""


def rule_term_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per sentiment rule: posts containing its term, and those it decides.

    The rules are one constant array. Each post keeps those whose term it
    contains, and the hits are counted per rule; posts are not joined with
    rules, and the plan does not grow with them.
    """
    rules = keyword_rules(spark, root).filter(F.col("rule_set") == "sentiment").select("rule_id", "label", "term")
    listed = [(n, *r) for n, r in enumerate(rules.distinct().collect())]
    table = spark.createDataFrame(listed, "n int, rule_id long, label string, term string")
    if not listed:
        return table.select("rule_id", "label", "term", F.lit(0).cast("long").alias("posts"), F.lit(0).cast("long").alias("decisive"))
    constant = F.array(
        *[F.struct(F.lit(n).alias("n"), F.lit(label).alias("label"), F.lit(term).alias("term")) for n, _, label, term in listed]
    )
    found = F.filter(constant, lambda rule: F.col("text_clean").contains(rule["term"]))
    hits = labelled_records(spark, root).select("sentiment", F.explode(found).alias("rule"))
    counts = hits.groupBy("rule.n").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("sentiment") == F.col("rule.label"), 1)).alias("decisive"),
    )
    return table.join(counts, "n", "left").select(
        "rule_id", "label", "term", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("posts", "decisive")]
    )


RULE_TERM_HITS_SQL = f"""
SELECT r.rule_id, r.label, r.term,
  count(p.tweet_id)::BIGINT AS posts,
  count(p.tweet_id) FILTER (WHERE p.sentiment = r.label)::BIGINT AS decisive
FROM keyword_rules r LEFT JOIN ({LABELLED_RECORDS_SQL}) p ON contains(p.text_clean, r.term)
WHERE r.rule_set = 'sentiment'
GROUP BY r.rule_id, r.label, r.term
"""


def scrape_lag(spark: SparkSession, root: str) -> DataFrame:
    """Labelled posts with ``lag_hours``: scrape time minus post time, in hours."""
    posts = labelled_records(spark, root, extra=("extractedts",))
    lag = (clock_seconds("extractedts") - clock_seconds("created_at")) / 3600.0
    return posts.withColumn("lag_hours", lag)


def rule_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per language: posts, and posts whose text matches terms of two or more sentiment labels.

    Those are the posts where rule priority, not the text alone, decides the
    label. Each label's terms compile to one condition; the count of true
    conditions is summed per language in one aggregate.
    """
    rows = R.collect_rules(keyword_rules(spark, root), "sentiment")
    by_label: dict[str, list[str]] = {}
    for _, label, term in rows:
        by_label.setdefault(label, []).append(term)
    hits = [R.match_any(F.col("text_clean"), terms).cast("int") for terms in by_label.values()]
    matched = sum(hits, F.lit(0)) if hits else F.lit(0)
    posts = clean_records(spark, root).withColumn("_labels", matched)
    return posts.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count(F.when(F.col("_labels") >= 2, 1)).alias("overlap_posts"),
    ).withColumn("overlap_share", F.col("overlap_posts") / F.col("posts"))


RULE_OVERLAP_SQL = f"""
SELECT lang, count(*)::BIGINT AS posts, count(*) FILTER (WHERE labels >= 2)::BIGINT AS overlap_posts,
  count(*) FILTER (WHERE labels >= 2) / count(*) AS overlap_share
FROM (SELECT p.lang, (SELECT count(DISTINCT r.label) FROM keyword_rules r
                      WHERE r.rule_set = 'sentiment' AND contains(p.text_clean, r.term)) AS labels
      FROM ({CLEAN_RECORDS_SQL}) p)
GROUP BY lang
"""
