"""Text, count, id and date expressions on hand-made rows, odd ones included."""

from __future__ import annotations

import datetime
import time

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as T


def _apply(spark, fn, values, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


CLEAN_CASES = [
    ("Hello WORLD!", "hello world "),
    ("@bob Peace now https://t.co/x", " peace now "),
    ("https://t.co/x", ""),
    ("!!!", " "),
    ("@bob https://t.co/x", " "),
    ("Слава Україні!", "слава україні "),
    ("Miłość, TÖTEN", "miłość töten"),
    ("@мир", " мир"),
    ("a@b.com", "a com"),
    ("#StopWar", " stopwar"),
    ("A &amp; B", "a amp b"),
    ("tab\there\nnew\x0bline", "tab here new line"),
    ("×÷ kept", "×÷ kept"),
    ("flag 🇺🇦 end", "flag end"),
    (None, None),
]


def test_runs_outside_the_kept_scripts(spark):
    """Every character is kept or replaced as by the single steps, and in much less time than by a negated class."""
    units = F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32")
    every = spark.range(1, 0x110000).filter("id not between 55296 and 57343").select(F.concat(F.lit("x"), units, F.lit("y")).alias("v"))
    run = F.regexp_replace("v", T.NOT_KEPT_RUN, " ")
    assert every.count() == 0x110000 - 1 - 2048
    assert every.filter(run != T.collapse_whitespace(T.keep_scripts("v"))).count() == 0

    texts = spark.range(40_000).select(F.concat(F.repeat(F.lit("some words, слова "), 8), F.col("id").cast("string")).alias("v"))

    def seconds(pattern):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            texts.select(F.regexp_replace("v", pattern, " ")).write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(T.NOT_KEPT_RUN) < 0.7 * seconds(r"[^a-zA-Z0-9\x{0400}-\x{04FF}\x{00C0}-\x{024F}]+")


def test_clean_text_examples(spark):
    got = _apply(spark, T.clean_text, [c[0] for c in CLEAN_CASES])
    assert got == [c[1] for c in CLEAN_CASES]


def test_cleaning_steps(spark):
    assert _apply(spark, T.fold_case, ["  MiXed Ünï  ", "\tTab "]) == ["mixed ünï", "\ttab"]
    assert _apply(spark, T.strip_urls, ["see http://x.y/z now", "http", "xhttps://a"]) == ["see  now", "http", "x"]
    assert _apply(spark, T.strip_mentions, ["@a_1 hi", "@мир", "a@b.com", "@ x"]) == [" hi", "@мир", "a.com", "@ x"]
    assert _apply(spark, T.keep_scripts, ["a-b", "Ω ж ñ", "🇺🇦"]) == ["a b", "  ж ñ", "  "]
    assert _apply(spark, T.collapse_whitespace, ["  a \t\n b  ", "a b"]) == [" a b ", "a b"]


def test_parse_count(spark):
    values = ["7.9", "-7.9", "1e3", "", "abc", "nan", "inf", " 12", "1,024", None, "007", "+5", "99999999999999999999", "4e1"]
    assert _apply(spark, T.parse_count, values) == [7, -7, 1000, 0, 0, 0, 0, 12, 0, 0, 7, 5, 0, 40]


def test_parse_id(spark):
    values = ["007", "", "-5", "+5", "12.0", "1e5", "n/a", "123x", None, "9223372036854775807", "9223372036854775808", "1\n"]
    assert _apply(spark, T.parse_id, values) == [7, None, None, None, None, None, None, None, None, 9223372036854775807, None, None]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2022-03-05 10:15:00", datetime.date(2022, 3, 5)),
        ("2022-03-05T10:15:00.000000", datetime.date(2022, 3, 5)),
        ("  2022-3-5  ", datetime.date(2022, 3, 5)),
        ("2022", datetime.date(2022, 1, 1)),
        ("2022-07", datetime.date(2022, 7, 1)),
        ("2022-02-30", None),
        ("2022-13-01", None),
        ("not a date", None),
        ("24/03/2022 18:22", None),
        ("", None),
        (None, None),
        ("20220-01-01", None),
        ("2022-01-01x", None),
    ],
)
def test_post_date(spark, text, expected):
    assert _apply(spark, T.post_date, [text]) == [expected]


def test_date_label(spark):
    assert _apply(spark, T.date_label, [datetime.date(2022, 3, 5), None], "date") == ["05-03-2022", None]


def test_clock_seconds_ignores_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _apply(spark, T.clock_seconds, ["2022-03-13 01:00:00", "2022-03-13 03:00:00.5", "bad"])
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[1] - got[0] == 7200 and got[2] is None
