"""Ingest of JSON archives: made-up lines, deliberately damaged ones too, and the lake's own."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from compare import assert_matches_sql
from postpulse.plans.json_posts import INGEST_JSON_POSTS_SQL, run_json_ingest
from postpulse.sources.json_posts import read_json_lines

POST = {"tweet_id": 1497010000000006827, "text": "Peace, now!", "lang": "en", "hashtags": ["Kyiv", "NATO"], "retweet_count": 3}


def _line(**changes) -> str:
    return json.dumps(POST | changes)


CASES = [
    (_line(), None), (_line(text="ми разом"), None), (_line(tweet_id="007", hashtags=None), None), (f"  {_line()}\t", None),
    (_line(retweet_count="1,024"), None), (_line() + _line(), "bad_json"), (_line() + " " + _line(), "bad_json"), (_line()[:40], "bad_json"),
    (_line() + "}", "bad_json"), (_line() + ',"end":"1"}', "bad_json"), ("", "bad_json"), ("   ", "bad_json"), ("null", "bad_json"),
    (f"[{_line()}]", "bad_json"), ('"text"', "bad_json"), ("{}", "bad_language"), (_line(lang="fr"), "bad_language"), (_line(lang=None), "bad_language"),
    (_line(tweet_id=12.0), "bad_id"), (_line(tweet_id=-5), "bad_id"), (_line(tweet_id=None), "bad_id"), (_line(text="https://sl.example/x"), "empty_text"),
    (_line(text=None), "empty_text"),
]


def test_archives_become_posts_and_rejects(spark, tmp_path):
    os.makedirs(tmp_path / "raw" / "deep")
    with gzip.open(tmp_path / "raw" / "deep" / "a.jsonl.gzip", "wt", encoding="utf-8") as f:
        f.write("\n".join(line for line, _ in CASES))
    (tmp_path / "raw" / "broken.jsonl.gzip").write_bytes(b"made up: not gzip")
    (tmp_path / "raw" / "empty.jsonl.gzip").write_bytes(b"")
    found = run_json_ingest(read_json_lines(spark, str(tmp_path / "raw")), str(tmp_path / "posts"), str(tmp_path / "rejects"))
    rows = {r["line_no"]: r for r in found.collect()}
    assert [rows[k + 1]["reason"] for k in range(len(rows))] == [reason for _, reason in CASES]
    assert rows[1]["tweet_id"] == POST["tweet_id"] and rows[1]["hashtags"] == "['Kyiv', 'NATO']" and rows[1]["text_clean"] == "peace now "
    assert rows[2]["text"] == "ми разом" and rows[1]["location"] == "" and rows[1]["user_followers"] == 0
    assert rows[3]["tweet_id"] == 7 and rows[3]["hashtags"] == "[]" and rows[5]["retweet_count"] == 0
    stored = {r["line_no"]: (r["line"], r["reason"]) for r in spark.read.parquet(str(tmp_path / "rejects")).collect()}
    assert stored == {k + 1: case for k, case in enumerate(CASES) if case[1]}
    assert spark.read.parquet(str(tmp_path / "posts")).count() == sum(reason is None for _, reason in CASES)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_dir, folder, tmp_path):
    root = os.path.join(data_dir, folder)
    lines = spark.read.parquet(f"{root}/json_posts.parquet")
    assert_matches_sql(run_json_ingest(lines, str(tmp_path / "posts"), str(tmp_path / "rejects")), INGEST_JSON_POSTS_SQL, root)
