"""Reading gzip CSV archives and file listings from real files."""

from __future__ import annotations

import gzip
import os
import tempfile

import pytest

from postpulse.operators import ingest
from postpulse.plans.ingest import run_ingest
from postpulse.plans.storage import audit_paths
from postpulse.sources.files import discover_files, list_files
from postpulse.sources.raw import read_raw_posts


def _record(tweetid="1500000000000000001", text="Peace now", lang="en", extra=3):
    fields = [""] * 15
    fields[4], fields[6], fields[9], fields[10] = "Kyiv, Ukraine", "120", tweetid, "2022-03-05 10:15:00"
    fields[11], fields[12], fields[13], fields[14] = "7.0", text, "[{'text': 'Kyiv', 'indices': [0, 5]}]", lang
    return fields + ["", "3", "2022-03-06 00:00:00.000000"][:extra]


def _csv_line(fields):
    out = []
    for f in fields:
        if any(ch in f for ch in ',"\n'):
            f = '"' + f.replace('"', '""') + '"'
        out.append(f)
    return ",".join(out)


@pytest.fixture(scope="module")
def archive_root():
    # Made-up archives for the reader: quoting, widths, bad bytes and broken files.
    root = tempfile.mkdtemp(prefix="archives-")
    os.makedirs(os.path.join(root, "2022-03-05", "deep"))
    header = ["idx", "userid", "username", "acctdesc", "location", "following", "followers", "totaltweets",
              "usercreatedts", "tweetid", "tweetcreatedts", "retweetcount", "text", "hashtags", "language",
              "coordinates", "favorite_count", "extractedts"]
    lines = [
        _csv_line(header),
        _csv_line(_record(text='Quoted, "doubled"\nand a newline')),
        _csv_line(_record(extra=0)),
        _csv_line(_record(extra=3)[:14]),
        _csv_line(_record(lang="fr")),
        _csv_line(_record(tweetid="+5")),
        _csv_line(_record(tweetid="007", text="https://t.co/x")),
    ]
    data = ("\n".join(lines) + "\n").encode("utf-8")
    bad_byte = _csv_line(_record(text="wo\x00rd")).encode("utf-8").replace(b"\x00", b"\xff")
    with gzip.open(os.path.join(root, "2022-03-05", "a.csv.gzip"), "wb") as f:
        f.write(data)
    with gzip.open(os.path.join(root, "2022-03-05", "deep", "b.csv.gzip"), "wb") as f:
        f.write(bad_byte + b"\n")
    with gzip.open(os.path.join(root, "skipped.csv.gz"), "wb") as f:
        f.write(data)
    open(os.path.join(root, "empty.csv.gzip"), "wb").close()
    with open(os.path.join(root, "broken.csv.gzip"), "wb") as f:
        f.write(b"not gzip")
    return root


def test_reader_keeps_records_whole(spark, archive_root):
    rows = read_raw_posts(spark, archive_root).orderBy("source_file", "line_no").collect()
    assert [r["source_file"].endswith(s) for r, s in zip(rows, ["a.csv.gzip"] * 7 + ["b.csv.gzip"])] == [True] * 8
    a = [r for r in rows if r["source_file"].endswith("a.csv.gzip")]
    assert [r["line_no"] for r in a] == list(range(1, 8))
    assert a[0]["language"] == "language" and a[0]["idx"] == "idx"
    assert a[1]["text"] == 'Quoted, "doubled"\nand a newline'
    assert a[2]["coordinates"] is None and a[2]["language"] == "en" and a[2]["idx"] == ""
    assert a[3]["language"] is None and a[3]["hashtags"] is not None
    assert a[1]["extractedts"] == "2022-03-06 00:00:00.000000" and a[1]["coordinates"] == ""
    b = [r for r in rows if r["source_file"].endswith("b.csv.gzip")]
    assert b[0]["text"] == "word"


def test_reader_returns_the_named_fields_only(spark, archive_root):
    key = ("source_file", "line_no")
    some = read_raw_posts(spark, archive_root, fields=("tweetid", "language")).orderBy(*key)
    assert some.columns == [*key, "tweetid", "language"]
    assert some.collect() == read_raw_posts(spark, archive_root).select(*some.columns).orderBy(*key).collect()


def test_ingest_from_archives(spark, archive_root):
    posts = ingest.clean_posts(read_raw_posts(spark, archive_root, with_line_numbers=False))
    got = sorted((r["tweet_id"], r["text_clean"], r["retweet_count"]) for r in posts.collect())
    assert got == [
        (1500000000000000001, "peace now", 7),
        (1500000000000000001, "quoted doubled and a newline", 7),
        (1500000000000000001, "word", 7),
    ]
    reasons = sorted(r["reason"] for r in ingest.rejected_records(ingest.classify_records(read_raw_posts(spark, archive_root))).collect())
    assert reasons == ["bad_id", "bad_language", "bad_language", "empty_text", "short_record"]


def test_listing_and_storage(spark):
    # Made-up storage tree with files of known sizes.
    root = tempfile.mkdtemp(prefix="tree-")
    raw, processed = os.path.join(root, "raw"), os.path.join(root, "clean")
    for path, size in [(f"{raw}/a.gzip", 600), (f"{raw}/sub/b.gz", 400), (f"{raw}/c.txt", 50),
                       (f"{processed}/p.parquet", 250), (f"{processed}/_SUCCESS", 0), (f"{processed}/.p.crc", 8)]:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(b"x" * size)
    listing = list_files(spark, root)
    found = sorted((os.path.basename(r["path"]), r["length"]) for r in discover_files(listing, "file:" + raw, (".gzip", ".gz")).collect())
    assert found == [("a.gzip", 600), ("b.gz", 400)]
    row = audit_paths(spark, "file:" + raw, "file:" + processed).collect()[0]
    assert (row["raw_bytes"], row["raw_files"], row["processed_bytes"], row["processed_files"]) == (1000, 2, 250, 1)
    assert row["retained_pct"] == pytest.approx(25.0) and row["saved_pct"] == pytest.approx(75.0)
    missing = audit_paths(spark, "file:" + root + "/nope", "file:" + processed).collect()[0]
    assert missing["raw_bytes"] == 0 and missing["raw_files"] == 0 and missing["retained_pct"] is None


def test_long_and_unclosed_quotes_are_counted_without_a_stack(spark):
    from postpulse.sources.raw import field_count

    # made up for the test: a field far longer than any post, a doubled quote, and a quote that never ends
    records = [("a," * 13 + '"' + "x, " * 2000 + '"', 14), ('"say ""hi, you""",b', 2), ('a,"' + "y" * 200_000, 2)]
    df = spark.createDataFrame(records, "record string, fields int")
    assert df.filter(field_count(df["record"]) != df["fields"]).count() == 0


def test_counts_outside_the_long_range_are_zero(spark):
    from postpulse.functions.text import parse_count

    cases = [("9223372036854775807", 2**63 - 1), ("9223372036854775808", 0), ("-9223372036854775809", 0), ("1e30", 0), (" 12.9 ", 12)]
    df = spark.createDataFrame(cases, "written string, count long")
    assert df.filter(parse_count("written") != df["count"]).count() == 0


def test_ingest_job_overwrites_table_rejects_and_reports(spark, archive_root, tmp_path):
    out, rejects = str(tmp_path / "posts"), str(tmp_path / "rejects")
    for _ in range(2):
        report = run_ingest(spark, read_raw_posts(spark, archive_root), out, rejects=rejects)
        kept = spark.read.parquet(out).count()
        assert {r["lang"]: r["posts"] for r in report.collect()} == {"en": kept, None: kept}
        reasons = [r["reason"] for r in spark.read.parquet(rejects).collect()]
        assert kept + len(reasons) == read_raw_posts(spark, archive_root).count()
        assert sorted(reasons) == ["bad_id", "bad_language", "bad_language", "empty_text", "short_record"]
