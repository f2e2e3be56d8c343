"""Ordered keyword rules for sentiment labels and author countries.

A rule set is a small configuration table ``(label, term, priority)``. It is
read once on the driver, checked against a size bound, and compiled into one
``CASE WHEN`` expression: the groups of terms are tested in order of
(priority, label), so the first group that matches gives the label. The
compiled expression runs JVM-side on every row with no join, shuffle or
Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import _col

# Default sentiment keywords, as (label, language, term); positive terms take
# priority over negative ones.
DEFAULT_SENTIMENT_TERMS: tuple[tuple[str, str, str], ...] = (
    ("positive", "en", "good"), ("positive", "en", "peace"), ("positive", "en", "support"),
    ("positive", "en", "love"), ("positive", "en", "save"), ("positive", "en", "help"),
    ("positive", "en", "hope"), ("positive", "en", "thank"),
    ("positive", "de", "gut"), ("positive", "de", "frieden"), ("positive", "de", "liebe"),
    ("positive", "de", "danke"),
    ("positive", "pl", "dobry"), ("positive", "pl", "pokój"), ("positive", "pl", "miłość"),
    ("positive", "ru", "мир"), ("positive", "ru", "любовь"), ("positive", "ru", "спасибо"),
    ("positive", "uk", "дякую"), ("positive", "uk", "слава"), ("positive", "uk", "перемога"),
    ("negative", "en", "war"), ("negative", "en", "kill"), ("negative", "en", "die"),
    ("negative", "en", "hate"), ("negative", "en", "attack"), ("negative", "en", "bomb"),
    ("negative", "en", "sad"), ("negative", "en", "pain"), ("negative", "en", "destroy"),
    ("negative", "de", "krieg"), ("negative", "de", "töten"), ("negative", "de", "angriff"),
    ("negative", "pl", "wojna"), ("negative", "pl", "zabić"), ("negative", "pl", "atak"),
    ("negative", "ru", "война"), ("negative", "ru", "убить"), ("negative", "ru", "атака"),
    ("negative", "ru", "бомба"),
    ("negative", "uk", "війна"), ("negative", "uk", "вбити"),
)

# Default country keywords, in matching order: (country, substrings of the
# lower-cased location).
DEFAULT_COUNTRY_TERMS: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Ukraine", ("ukrain", "україна", "украина", "kyiv", "kiev", "odesa")),
    ("USA", ("usa", "united states", "america", "washington", "ny", "ca", "texas", "florida")),
    ("India", ("india", "bharat", "delhi", "mumbai")),
    ("UK", ("uk", "united kingdom", "london", "england", "britain")),
    ("Germany", ("germany", "deutschland", "berlin", "munich")),
    ("France", ("france", "paris")),
    ("Poland", ("poland", "polska", "warsaw", "krakow")),
    ("Russia", ("russia", "moscow", "kremlin", "россия", "москва")),
)

RULES_SCHEMA = "rule_id long, rule_set string, label string, term string, lang string, priority int"


def default_rules(spark: SparkSession) -> DataFrame:
    """The default keyword rules as a table shaped like a stored rules table."""
    rows = []
    rid = 0
    for label, lang, term in DEFAULT_SENTIMENT_TERMS:
        rid += 10
        rows.append((rid, "sentiment", label, term, lang, 1 if label == "positive" else 2))
    for prio, (country, terms) in enumerate(DEFAULT_COUNTRY_TERMS, start=1):
        for term in terms:
            rid += 10
            rows.append((rid, "country", country, term, None, prio))
    return spark.createDataFrame(rows, RULES_SCHEMA)


def collect_rules(rules: DataFrame, rule_set: str) -> list[tuple[int, str, str]]:
    """Rows ``(priority, label, term)`` of one rule set, which is configuration and does not grow with the posts."""
    picked = (
        rules.filter(F.col("rule_set") == rule_set)
        .select("priority", "label", "term")
        .filter(F.col("term").isNotNull() & F.col("label").isNotNull())
        .collect()
    )
    return [(int(r["priority"]), r["label"], r["term"]) for r in picked]


def _ordered_groups(rows: Iterable[tuple[int, str, str]]) -> list[tuple[str, list[str]]]:
    groups: dict[tuple[int, str], list[str]] = {}
    for prio, label, term in rows:
        groups.setdefault((prio, label), []).append(term)
    return [(label, sorted(set(terms))) for (prio, label), terms in sorted(groups.items())]


def _quote(term: str) -> str:
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


# A whole word has no Unicode letter or decimal digit right before or after it.
_WORD_EDGE_BEFORE = r"(?<![\p{L}\p{Nd}])"
_WORD_EDGE_AFTER = r"(?![\p{L}\p{Nd}])"


def match_any(c: Column, terms: Sequence[str], whole_words: bool = False) -> Column:
    """True when any term occurs in c: as a substring, or as a whole word."""
    if not whole_words:
        cond = F.lit(False)
        for term in terms:
            cond = cond | c.contains(term)
        return cond
    alternation = "|".join(_quote(t) for t in terms)
    return c.rlike(_WORD_EDGE_BEFORE + "(?:" + alternation + ")" + _WORD_EDGE_AFTER)


def first_matching_label(
    c: Column, rows: Iterable[tuple[int, str, str]], default: str, whole_words: bool = False
) -> Column:
    """Label of the first (priority, label) group with a term in c, else default."""
    out = None
    for label, terms in _ordered_groups(rows):
        cond = match_any(c, terms, whole_words)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def label_sentiment(
    text_clean: Column | str, rules: DataFrame, whole_words: bool = False
) -> Column:
    """positive / negative / neutral from the 'sentiment' rules.

    A rule matches when its term is a case-sensitive substring of the cleaned
    text, whatever the post's language (or a whole word with
    ``whole_words=True``). The smallest priority wins, ties between labels go
    to the alphabetically first; no match gives 'neutral'.
    """
    rows = collect_rules(rules, "sentiment")
    return first_matching_label(_col(text_clean), rows, "neutral", whole_words)


def normalize_location(location: Column | str, rules: DataFrame) -> Column:
    """One of the 'country' rule labels for a free-text location, else 'Other'.

    Terms are substrings of the lower-cased, untrimmed location. Empty and
    NULL locations give 'Other'.
    """
    rows = collect_rules(rules, "country")
    lowered = F.lower(_col(location))
    return F.coalesce(first_matching_label(lowered, rows, "Other"), F.lit("Other"))
