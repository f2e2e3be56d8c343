"""Corpus operators against brute-force versions, on small tables with odd rows. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import contamination, near_duplicates
from postpulse.llm.article_text import article_text, extract_article_text
from postpulse.llm.bpe import Encoder, tokenizer_definition
from postpulse.llm.components import connected_components
from postpulse.llm.contamination import find_contamination
from postpulse.llm.exact_duplicates import exact_duplicate_groups
from postpulse.llm.language import UNKNOWN, predict_language, train_language_network
from postpulse.llm.near_duplicates import near_duplicate_classes
from postpulse.llm.packing import best_fit, pack_documents
from postpulse.llm.quality import score_quality, train_quality_model
from postpulse.llm.repeated_lines import EXACT_CHARS, MIN_CHARS, likely_among, mark_repeated_lines, without_repeated_lines
from postpulse.llm.repeated_passages import HASHED_BYTES, filter_places, remove_repeated_passages, segments_of, settle_copies
from postpulse.llm.shingles import mix
from postpulse.llm.suffixes import PrefixHashes, sort_suffixes
from postpulse.llm.token_table import read_token_table, with_checksum, write_token_table

DOCS = "doc_id long, text string, n_removed string, row string"
_random = random.Random(3)
WORDS = ["".join(_random.choices("abcdefgäéß", k=_random.randint(2, 7))) for _ in range(400)]


def prose(words: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def odd_texts() -> list[str | None]:
    long = prose(6000, 1)
    near = prose(120, 2)
    line = prose(12, 3)
    return [
        None, "", "   ", "one two", "one two", long, long, near, near.replace(WORDS[0], "x"), near + " end",
        f"{line}\n{prose(9, 4)}\n{line}", f"{line}\n{line[:20]}{line[21:]}\nshort", f"intro {line} outro {prose(30, 5)}",
        "aa " * 900, "aa " * 950, "it's 'llama' … done now\n\n  x<|endoftext|>", near.upper() + "!",
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "own column", None) for k, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_give_the_tokenizers_ids(file):
    definition = tokenizer_definition(file)
    plain = Tokenizer.from_str(definition)
    encode = Encoder(definition)
    marks = list(" \n\t'.,-_0123abcXYZéß…— 　²'s'll")
    texts = [t or "" for t in odd_texts()] + ["".join(random.Random(k).choices(marks, k=60)) for k in range(500)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_token_table_round_trip(spark, docs, empty, tmp_path):
    write_token_table(docs, str(tmp_path / "t"))
    tokenizer = Tokenizer.from_str(tokenizer_definition("byte_bpe_50k.json"))
    found, start = by_id(with_checksum(read_token_table(spark, str(tmp_path / "t")))), 0
    for k, text in enumerate(odd_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[k]) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    write_token_table(empty, str(tmp_path / "e"))
    assert read_token_table(spark, str(tmp_path / "e")).count() == 0


def test_exact_duplicates(spark, docs, empty):
    texts = [t or "" for t in odd_texts()]
    for k, row in by_id(exact_duplicate_groups(docs)).items():
        same = [i for i, t in enumerate(texts) if t == texts[k]]
        assert tuple(row) == (k, max(same), len(same), k == max(same), hashlib.sha256(texts[k].encode()).hexdigest())
    assert exact_duplicate_groups(empty).count() == 0
    repeated = spark.createDataFrame([(None, "a"), (1, "a"), (1, "a"), (None, "b")], "doc_id long, text string")
    assert sorted(r["kept"] for r in exact_duplicate_groups(repeated).collect()) == [False, False, True, True]


def test_packing(docs, empty):
    rows = pack_documents(docs, capacity=256).orderBy("sequence_id", "offset").collect()
    filled: dict[int, int] = {}
    for r in rows:
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    plain, want = Tokenizer.from_str(tokenizer_definition("word_bpe_49k.json")), []
    for k, text in enumerate(odd_texts()):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for n, start in enumerate(range(0, len(ids), 256)):
            own = ids[start : start + 256]
            want.append((k, n, start, len(own), zlib.crc32(own.tobytes())))
    assert sorted((r["doc_id"], r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in rows) == want
    total = sum(length for *_, length, _ in want)
    assert max(filled.values()) <= 256 and sum(filled.values()) == total and len(filled) <= -(-total // 256) + 1
    assert pack_documents(empty).count() == 0
    assert sorted(map(sorted, best_fit(np.array([6, 5, 4, 5]), 10))) == [[0, 2], [1, 3]]


def test_repeated_passages(docs, empty):
    found, seen = by_id(remove_repeated_passages(docs)), set()
    for k, text in enumerate(odd_texts()):
        data = (text or "").encode()
        own = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = bytearray(len(data))
        for i, passage in enumerate(own):
            if passage in seen:
                gone[i : i + 50] = b"\1" * 50
        seen.update(own)
        kept = bytes(c for c, g in zip(data, gone) if not g)
        assert found[k]["kept"] == kept
        assert (found[k]["n_bytes"], found[k]["n_removed"]) == (len(data), len(data) - len(kept))
        assert found[k]["n_spans"] == (b"\0" + bytes(gone)).count(b"\0\1")
    assert remove_repeated_passages(empty).count() == 0


def test_segments_are_found_in_little_memory():
    text = np.random.default_rng(7).bytes(4_000_000)
    one = np.array([1])
    tracemalloc.start()
    segments, at, _ = segments_of([text], one, one)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100_000_000
    # every passage is in one segment, also where the text is cut into pieces
    assert np.array_equal(at, np.cumsum(segments["count"]) - segments["count"]) and segments["count"].sum() == len(text) - 49


def test_passages_across_pieces_of_a_long_text(spark):
    long, other = (np.random.default_rng(k).integers(97, 123, HASHED_BYTES + 5000, dtype=np.uint8).tobytes().decode() for k in (1, 2))
    copied = long[HASHED_BYTES - 300 : HASHED_BYTES + 300]
    rows = spark.createDataFrame([(1, long), (2, "0" + copied + "1"), (3, other[:HASHED_BYTES] + "2" + copied + "3")], "doc_id long, text string")
    found = by_id(remove_repeated_passages(rows))
    assert [(found[k]["n_removed"], found[k]["n_spans"]) for k in (1, 2, 3)] == [(0, 0), (600, 1), (600, 1)]


def test_smallest_hashes_spread_over_the_filter():
    text = np.random.default_rng(5).bytes(2_000_000)
    anchors = np.unique(segments_of([text], np.array([1]), np.array([1]))[0]["anchor"])
    assert len(np.unique(filter_places(anchors))) > 0.999 * len(anchors) > 100_000


def test_different_segments_around_one_common_string_are_no_copies():
    letters = np.random.default_rng(3).integers(97, 123, (300_000, 80), dtype=np.uint8)
    # the common string has the smallest hash, so that it holds together a segment of every text
    hashes = mix(PrefixHashes(letters.ravel()).of(np.arange(len(letters)) * 80, 20))
    letters[:, 30:50] = letters[np.argmin(hashes), :20]
    own = np.arange(len(letters))
    segments, _, _ = segments_of([row.tobytes() for row in letters], own, own)
    assert np.unique(segments["anchor"], return_counts=True)[1].max() == len(letters)
    assert not settle_copies(segments)[1].any()


def test_suffix_sort():
    data = np.frombuffer(b"banana bandana banana" * 3, np.uint8)
    starts = np.arange(len(data) - 11)
    order, group = sort_suffixes(data, starts, 12)
    strings = [data.tobytes()[s : s + 12] for s in starts[order]]
    assert strings == sorted(strings) and len(set(group.tolist())) == len(set(strings))


def test_near_duplicates(docs, empty):
    words = [re.findall(r"[^\W_]+", (t or "").lower()) for t in odd_texts()]
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    want, linked = list(range(len(sets))), [set() for _ in sets]
    for b in range(len(sets)):
        for a in range(b):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = sorted((want[a], want[b]), reverse=True)
                want = [new if c == old else c for c in want]
                if words[a] != words[b]:
                    linked[a].add(tuple(words[b]))
                    linked[b].add(tuple(words[a]))
    found = by_id(near_duplicate_classes(docs))
    assert [found[k]["class_id"] for k in range(len(sets))] == want
    assert [found[k]["n_links"] for k in range(len(sets))] == [len(x) for x in linked]
    assert near_duplicate_classes(empty).count() == 0


@pytest.mark.parametrize("block_bytes", [near_duplicates.BLOCK_BYTES, 9000])
def test_every_link_of_a_large_class_counts(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", block_bytes)
    text = prose(200, 8).split()
    rows = [(k, " ".join([*text[: 5 * k], f"own{k}", *text[5 * k :]])) for k in range(30)]
    rows += [(30, rows[3][1].replace(" ", ", ")), (3, rows[3][1]), (31, prose(200, 9))]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["class_id"], r["n_links"]) for r in found) == sorted((k, 31 if k == 31 else 0, 0 if k == 31 else 29) for k, _ in rows)


def test_documents_that_could_be_similar_enough_meet_on_rare_shingles(spark):
    rng = np.random.default_rng(12)
    common = rng.choice(10**6, 120, replace=False)
    sets = [np.unique(np.concatenate([common[rng.random(120) < 0.96][: rng.integers(80, 121)], rng.integers(10**6, 10**9, rng.integers(0, 25))])) for _ in range(90)]
    rows = [(k, np.sort(x).astype("<i8").tobytes()) for k, x in enumerate(sets)]
    nodes = spark.range(len(sets)).selectExpr("id as node", "id as class")
    met = near_duplicates._sharing_rare_shingles(nodes, spark.createDataFrame(rows, "node long, shingles binary"), 0.8).collect()
    pairs = {(min(p), max(p)) for p in met}
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if len(np.intersect1d(sets[a], sets[b])) >= 0.8 * len(np.union1d(sets[a], sets[b]))}
    assert len(similar) > 100 and similar <= pairs


def test_connected_components(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(50, 60), (60, 55), (7, 7), (None, 3)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 50: 50, 55: 50, 60: 50}


def within_one_edit(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize(("exact_chars", "near_chars"), [(EXACT_CHARS, MIN_CHARS), (0, 0), (3, 7)])
def test_repeated_lines(spark, empty, exact_chars, near_chars):
    base = [prose(n, n) for n in (2, 4, 6, 8, 15, 40)] + ["x" * 30, "y" * 60, "z" * 64]
    lines = [
        change for line in base for at in (0, 14, 15, len(line) // 2, len(line) - 1)
        for change in (line, line[:at] + line[at + 1 :], line[:at] + "#" + line[at:], line[:at] + "#" + line[at + 1 :], line[:at] + "##" + line[at:])
    ]
    lines += ["", "a", "b", "ab", "abc", "bc", "", "xyz", "wxyz", "abcdefg", "abcdefgh", "abcdef"]
    random.Random(1).shuffle(lines)
    texts = ["\n".join(lines[k : k + 7]) for k in range(0, len(lines), 7)] + [None, "", "short\nshort"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(mark_repeated_lines(rows, exact_chars, near_chars).select("row.*", "n_removed"))
    earlier: list[str] = []
    for k, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            near = len(line) >= near_chars and any(len(other) >= near_chars and within_one_edit(line, other) for other in earlier)
            if not near and (len(line) < exact_chars or line not in earlier):
                kept.append(line)
            earlier.append(line)
        assert found[k]["text"] == (None if text is None else "\n".join(kept))
    assert without_repeated_lines(empty).columns == empty.columns and without_repeated_lines(empty).count() == 0


def test_lines_are_sorted_out_before_the_join(spark):
    rows = spark.range(100_000).select("id", F.xxhash64("id").alias("key"))
    wanted = rows.filter("id % 50 = 0")
    found = likely_among(rows, wanted.select("key").union(wanted.select("key")), "key")
    assert found.columns == ["id", "key"]
    ids = [r["id"] for r in found.collect()]
    assert len(ids) == len(set(ids)) < 2100
    assert set(range(0, 100_000, 50)) <= set(ids)


def test_short_notices_are_repeated_lines(spark):
    notices = "All rights reserved.\nLicensed under CC BY-NC 4.0."
    rows = [(1, f"{prose(9, 1)}\n{notices}"), (2, f"{notices}\n{prose(9, 2)}\nNo."), (3, f"No.\nAll rights reserved!\n{prose(9, 3)}")]
    found = by_id(without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [found[k]["text"] for k in (1, 2, 3)] == [rows[0][1], f"{prose(9, 2)}\nNo.", rows[2][1]]


@pytest.mark.parametrize("block_bytes", [contamination.BLOCK_BYTES, 60])
def test_contamination(spark, docs, empty, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    items = [(0, prose(12, 3)), (1, prose(14, 99)), (2, None), (3, ""), (4, "one two"), (5, ", ".join(prose(6000, 1).split()[3000:3060]))]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_contamination(docs, items).collect()}
    assert found == {(10, 0), (11, 0), (12, 0), (3, 4), (4, 4), (5, 5), (6, 5)}
    assert find_contamination(empty, items).count() == find_contamination(docs, items.limit(0)).count() == 0


def test_language_network_on_held_out_texts(spark, docs, empty):
    kinds = {"aa": "the and of with that this from", "bb": "der und die mit nicht eine für", "cc": "что это как его был она где"}
    rows = [(k, " ".join(random.Random(k).choices(words.split(), k=40)), lang) for lang, words in kinds.items() for k in range(60)]
    labelled = spark.createDataFrame(rows + [(None, None, "aa"), (1, "text", None)], "doc_id long, text string, lang string")
    network = train_language_network(labelled.filter("doc_id < 40"))
    held_out = labelled.filter("doc_id >= 40 and lang is not null")
    for lang in kinds:
        assert {r["lang_pred"] for r in predict_language(held_out.filter(held_out["lang"] == lang), network).collect()} == {lang}
    found = by_id(predict_language(docs, network))
    assert [found[k]["lang_pred"] for k in range(3)] == [UNKNOWN] * 3
    assert train_language_network(labelled.limit(0)) is None and predict_language(empty, None).count() == 0


def test_quality_model_on_held_out_texts(spark, docs, empty):
    good = [(k, prose(80, k) + ".", 1) for k in range(150)]
    bad = [(k, " ".join(f"{w}%%%" for w in prose(80, k).split()), 0) for k in range(150, 300)]
    labelled = spark.createDataFrame(good + bad + [(None, None, None)], "doc_id long, text string, quality int")
    model = train_quality_model(labelled.filter("doc_id % 3 <> 1"))
    wrong = score_quality(labelled.filter("doc_id % 3 = 1"), model).join(labelled, "doc_id").filter("predicted <> quality").count()
    assert wrong <= 3
    assert all(0 <= r["score"] <= 1 for r in score_quality(docs, model).collect())
    assert train_quality_model(labelled.limit(0)) is None and score_quality(empty, None).count() == 0


def test_article_text(spark):
    page = (
        "<html><head><title>No</title><script>var a='<p>no</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class='cookie notice'>Accept?</div><article><h1>Title &amp; more</h1><p>First  <b>block</b>\n here.<br>Next"
        "<div class=ad>Buy</div><p>Second.</article><section id='comments'><p>Me too</p></section><footer>End</footer>"
    )
    assert article_text(page) == "Title & more\nFirst block here. Next\nSecond."
    plain = f"<ul><li><a href=a>Menu one</a><li><a href=b>Menu two</a></ul><div><p>{prose(40, 1)}</p><p>Short.</p><p>{prose(40, 2)}</p></div><form>Name</form>"
    assert article_text(plain) == f"{prose(40, 1)}\nShort.\n{prose(40, 2)}"
    teasers = "".join(f"<article><h3>More {k}</h3><p>Read on.</p></article>" for k in range(4))
    assert article_text(f"<div><p>{prose(60, 1)}</p><p>{prose(60, 2)}</p></div><nav>Menu</nav>{teasers}") == f"{prose(60, 1)}\n{prose(60, 2)}"
    for name in ("content no-sidebar", "site has-sidebar"):
        named = f"<div class='{name}'><nav>Menu</nav><article><p>{prose(40, 1)}</p></article><div class=sidebar>Other</div></div><div class=ad>Buy</div>"
        assert article_text(named) == prose(40, 1)
    rows = spark.createDataFrame([(1, None, None), (2, "u", ""), (2, "u", page)], "page_id long, url string, html string")
    assert sorted(r["n_chars"] for r in extract_article_text(rows).collect()) == [0, 0, len(article_text(page))]


def test_article_text_on_awkward_pages():
    body = f"<p>{prose(40, 1)}</p><p>{prose(40, 2)}</p>"
    text = f"{prose(40, 1)}\n{prose(40, 2)}"
    thread = "".join(f"<p>{prose(60, k)}</p>" for k in range(9))
    assert article_text(f"<article>{body}<section class='comments'>{thread}</section></article><div id=disqus>{thread}</div>") == text
    assert article_text(f"<form action=/><label>Name</label><input name=q><div>{body}</div><button>Go</button></form>") == text
    assert article_text(f"<div>{body}</div><form>{prose(20, 4)}</form>") == text
    assert article_text(f"<div title='The hidden truth' data-x='a > b'>{body}</div>") == text
    assert article_text(f"<article><p><i title=Don't>{prose(40, 1)}</i></p><p>{prose(40, 2)}</article>") == text
    assert article_text(f"<article>{body}<ul><li class=related><ul><li>{prose(30, 5)}</li><li>x</li></ul>{prose(30, 6)}</li><li>Last</li></ul></article>") == f"{text}\nLast"
    assert article_text(f"<article><p class=ad>{prose(30, 5)}<p>{prose(40, 1)}<p>{prose(40, 2)}</article>") == text
    assert article_text("<div>" * 20_000 + "</p>" * 20_000 + body) == text
    assert article_text("a < b and <b" * 2000).startswith("a < b and")


def test_the_window_decides_where_an_article_ends():
    page = f"<article><p>{prose(60, 1)}</p><p>One</p><p>Two</p></article>"
    assert article_text(page) == f"{prose(60, 1)}\nOne\nTwo"
    assert article_text(page, window=1) == prose(60, 1)
