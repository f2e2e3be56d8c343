"""Every stage of the corpus pipeline on a small corpus with one planted case per stage. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, extra string"
_random = random.Random(11)
ENGLISH = ["".join(_random.choices("abcdeghiklmnoprstuw", k=_random.randint(2, 7))) for _ in range(300)]
GREEK = ["".join(_random.choices("αβγδεζηθικλμνοπρστυφχψω", k=_random.randint(2, 7))) for _ in range(300)]


def prose(words: list[str], count: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(words, k=count))


NOTICE = "This notice stands at the end of many documents."
ITEM = prose(ENGLISH, 12, 900)
COPY = prose(ENGLISH, 150, 901)
#: doc_id -> text of the planted documents; clean ones lie below 1000
PLANTED = {
    1000: "12345 !!! ... 67890", 1001: None, 1002: "",
    1010: f"{prose(ENGLISH, 60, 1)}\n{NOTICE}", 1011: f"{prose(ENGLISH, 60, 2)}\n{NOTICE}", 1012: NOTICE,
    1020: COPY, 1021: f"{COPY} end", 1022: COPY,
    1030: f"{prose(ENGLISH, 80, 3)} {ITEM} {prose(ENGLISH, 80, 4)}",
}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    clean = {k: prose(GREEK if k % 2 else ENGLISH, 70, 2000 + k) for k in range(120)}
    rows = [(k, t, "el" if k % 2 and k < 1000 else "en", None, len(t or ""), "x") for k, t in (clean | PLANTED).items()]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), clean


def test_each_stage_removes_its_planted_documents_only(spark, corpus, tmp_path):
    folder, clean = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = set(clean) | set(PLANTED)
    # an exact copy of a document of one line is a repeated line
    gone = {"language ID": {1000, 1001, 1002}, "line dedup": {1012, 1022}, "near-duplicate removal": {1021}, "benchmark decontamination": {1030}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        found.write.parquet(f"{tmp_path}/{name}")
        assert found.columns == docs.columns
        docs, left = spark.read.parquet(f"{tmp_path}/{name}"), left - gone[name]
        assert {r["doc_id"] for r in docs.collect()} == left, name
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts[1010] == PLANTED[1010] and texts[1011] == PLANTED[1011].removesuffix(f"\n{NOTICE}")
    assert all(texts[k] == text for k, text in clean.items())
    name, pack = corpus_pipeline.STAGES[-1]
    packed = pack(spark, docs, folder).collect()
    assert {r["doc_id"] for r in packed} == left and max(r["offset"] + r["length"] for r in packed) <= 2048


def test_stages_take_an_empty_table(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), corpus[0]).count() == 0
