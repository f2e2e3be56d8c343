"""Column expressions for post text, dates, counts and ids.

Every function maps Columns to a Column built only from Spark built-ins, so
the expressions run inside whole-stage code generation with no Python on the
executors. The regular expressions are Java regexes, where ``\\s`` and ``\\w``
are ASCII-only classes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
WS = r"[ \t\n\x0B\f\r]"

# Latin letters and digits, white space, Cyrillic (U+0400-U+04FF) and
# Latin-1 Supplement to Latin Extended-B (U+00C0-U+024F) survive cleaning.
KEPT_SCRIPTS = r"[^a-zA-Z0-9 \t\n\x0B\f\r\x{0400}-\x{04FF}\x{00C0}-\x{024F}]"

# A run of characters that are white space or outside the kept scripts. The ranges between the kept
# ones are listed, as Java takes several times as long for the same class written as a negation.
NOT_KEPT_RUN = r"[\x00-/:-@\[-`{-\x{BF}\x{0250}-\x{03FF}\x{0500}-\x{10FFFF}]+"

URL = r"http[^ \t\n\x0B\f\r]+"
MENTION = r"@[A-Za-z0-9_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c: Column | str) -> Column:
    """Trim U+0020 spaces at both ends, then lower-case."""
    return F.lower(F.trim(_col(c)))


def strip_urls(c: Column | str) -> Column:
    """Delete 'http' and the non-white-space run right after it."""
    return F.regexp_replace(_col(c), URL, "")


def strip_mentions(c: Column | str) -> Column:
    """Delete '@' followed by a run of ASCII letters, digits and underscores."""
    return F.regexp_replace(_col(c), MENTION, "")


def keep_scripts(c: Column | str) -> Column:
    """Replace each code point outside Latin, Cyrillic, digits and white space by a space."""
    return F.regexp_replace(_col(c), KEPT_SCRIPTS, " ")


def collapse_whitespace(c: Column | str) -> Column:
    """Turn each run of ASCII white space into one space, without trimming."""
    return F.regexp_replace(_col(c), WS + "+", " ")


def clean_text(c: Column | str) -> Column:
    """The cleaning chain used for labelling and features.

    fold_case, strip_urls, strip_mentions, keep_scripts, collapse_whitespace,
    in that order. The result may start or end with one space and is empty
    only when nothing but links remained. The last two steps run as one
    replacement: every maximal run of white space and characters outside the
    kept scripts becomes one space, which is what keeping scripts and then
    collapsing white space gives, with one pass over the text instead of two.
    """
    return F.regexp_replace(strip_mentions(strip_urls(fold_case(c))), NOT_KEPT_RUN, " ")


def drop_invalid_utf8(c: Column | str) -> Column:
    """Remove U+FFFD, which the UTF-8 decoder puts in place of invalid bytes."""
    return F.regexp_replace(_col(c), "\\x{FFFD}", "")


_DATE_HEAD = r"^([0-9]{4}(?:-[0-9]{1,2}){0,2})(?:[ T]|\z)"


def post_date(c: Column | str) -> Column:
    """Calendar date of a post-time text, NULL when malformed.

    After trimming ASCII white space the text must be a four-digit year,
    optionally '-' and a one- or two-digit month, optionally '-' and a one- or
    two-digit day, then nothing or a space or 'T' followed by anything. A
    missing month or day counts as 1; impossible dates give NULL.
    """
    s = F.regexp_replace(_col(c), "^" + WS + "+|" + WS + "+\\z", "")
    head = F.regexp_extract(s, _DATE_HEAD, 1)
    parts = F.split(head, "-")
    year = F.get(parts, 0)
    month = F.lpad(F.coalesce(F.get(parts, 1), F.lit("1")), 2, "0")
    day = F.lpad(F.coalesce(F.get(parts, 2), F.lit("1")), 2, "0")
    text = F.concat_ws("-", year, month, day)
    return F.when(head != "", text.try_cast("date"))


def date_label(c: Column | str) -> Column:
    """Date as 'dd-MM-yyyy'."""
    return F.date_format(_col(c), "dd-MM-yyyy")


_TIME_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def clock_seconds(c: Column | str) -> Column:
    """Seconds since 1970-01-01 of a text starting 'yyyy-MM-dd HH:mm:ss'.

    Computed from the calendar fields, so no time zone or daylight saving
    applies; fractions after the seconds are ignored. NULL when the prefix is
    missing or names no real date.
    """
    s = _col(c)
    day = F.substring(s, 1, 10).try_cast("date")
    secs = (
        F.substring(s, 12, 2).cast("long") * 3600
        + F.substring(s, 15, 2).cast("long") * 60
        + F.substring(s, 18, 2).cast("long")
    )
    total = F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * 86400 + secs
    return F.when(s.rlike(_TIME_PREFIX) & day.isNotNull(), total)


def is_plain_id(c: Column | str) -> Column:
    """True for one or more ASCII digits whose value fits a signed 64-bit long."""
    s = _col(c)
    return F.coalesce(s.rlike(r"^[0-9]+\z") & s.try_cast("long").isNotNull(), F.lit(False))


def parse_id(c: Column | str) -> Column:
    """The id as a long when it is plain digits below 2^63, else NULL."""
    s = _col(c)
    return F.when(is_plain_id(s), s.try_cast("long"))


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_count(c: Column | str) -> Column:
    """A count read leniently: decimal text truncated toward zero.

    Surrounding white space, a sign, a fraction and an exponent are allowed.
    Plain integers are read exactly; other numbers go through a double.
    Empty, unreadable, not finite or out-of-range values give 0.
    """
    s = F.regexp_replace(_col(c), "^" + WS + "+|" + WS + "+\\z", "")
    number = s.try_cast("double")
    in_range = s.rlike(_NUMBER) & (number >= -(2.0**63)) & (number < 2.0**63)
    count = F.when(s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("long")).when(in_range, number.try_cast("long"))
    return F.coalesce(count, F.lit(0).cast("long"))
