"""Generated inputs: Spark expressions agree with straightforward Python versions."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import text as T
from postpulse.operators import hashtags as H

# Characters the cleaning rules treat differently: ASCII, every ASCII white
# space, Latin-1 and Extended letters, Cyrillic, symbols outside the kept
# ranges, an emoji and the pieces of links and mentions.
ALPHABET = st.sampled_from(
    list("aZ09_@.:/-!#,'\"[]{}") + [" ", "\t", "\n", "\x0b", "\f", "\r", " "]
    + list("éÖłżß×÷") + list("мирЖЁї") + ["€", "中", "😀", " "]
)
TEXTS = st.lists(st.text(ALPHABET, max_size=30) | st.sampled_from(["http://x.y/z", "@user_1", "https"]), max_size=6).map(
    "".join
)

WS = "[ \t\n\x0b\f\r]"


def clean_in_python(s: str) -> str:
    s = s.strip(" ").lower()
    s = re.sub(r"http[^ \t\n\x0b\f\r]+", "", s)
    s = re.sub(r"@[A-Za-z0-9_]+", "", s)
    s = re.sub(r"[^a-zA-Z0-9 \t\n\x0b\f\rЀ-ӿÀ-ɏ]", " ", s)
    return re.sub(WS + "+", " ", s)


def _run(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_clean_text_matches_python(spark, texts):
    assert _run(spark, T.clean_text, texts) == [clean_in_python(t) for t in texts]


def id_in_python(s):
    if s is None or not re.fullmatch(r"[0-9]+", s):
        return None
    v = int(s)
    return v if v < 2**63 else None


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("0123456789+-.e x")), max_size=21)), min_size=1, max_size=40))
def test_parse_id_matches_python(spark, ids):
    assert _run(spark, T.parse_id, ids) == [id_in_python(s) for s in ids]


def tags_in_python(s):
    if s is None:
        return []
    s = re.sub(r"\{text:|'text':|'indices':|[{\[\]}']|[0-9]+|:", " ", s)
    pieces = [p.lower().strip(" ") for p in s.split(",")]
    return [p for p in pieces if len(p) >= 3 and p not in ("text", "indices")]


TAG = st.text(st.sampled_from(list("abcXYZ19ыÜ #_")), min_size=0, max_size=10)
TAG_LISTS = st.lists(TAG, max_size=4).map(
    lambda tags: "[" + ", ".join(f"{{'text': '{t}', 'indices': [{i}, {i + 5}]}}" for i, t in enumerate(tags)) + "]"
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), TAG_LISTS, st.text(ALPHABET, max_size=20)), min_size=1, max_size=30))
def test_hashtags_match_python(spark, lists):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, hashtags string")
    got = {}
    for r in H.extract_hashtags(df, ["i"]).collect():
        got.setdefault(r["i"], []).append((r["piece"], r["tag"]))
    for i, s in enumerate(lists):
        assert [t for _, t in sorted(got.get(i, []))] == tags_in_python(s)
    arrays = [r[0] for r in df.orderBy("i").select(H.tag_array()).collect()]
    assert [a or [] for a in arrays] == [tags_in_python(s) for s in lists]
