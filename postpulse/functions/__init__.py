"""Column-level building blocks: text cleaning, dates, counts and keyword rules."""

from postpulse.functions.rules import default_rules, label_sentiment, normalize_location
from postpulse.functions.text import (
    clean_text,
    collapse_whitespace,
    date_label,
    fold_case,
    keep_scripts,
    parse_count,
    parse_id,
    post_date,
    strip_mentions,
    strip_urls,
)

__all__ = [
    "clean_text",
    "collapse_whitespace",
    "date_label",
    "default_rules",
    "fold_case",
    "keep_scripts",
    "label_sentiment",
    "normalize_location",
    "parse_count",
    "parse_id",
    "post_date",
    "strip_mentions",
    "strip_urls",
]
