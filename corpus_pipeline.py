"""Turns a folder of raw documents into packed training sequences.

Each stage takes what the one before it kept: documents in no known language go, then
lines that repeat an earlier one, near copies, and documents that hold benchmark items;
the rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.contamination import without_contained_items
from postpulse.llm.language import UNKNOWN, language_of, train_language_network
from postpulse.llm.near_duplicates import near_duplicate_classes
from postpulse.llm.packing import pack_documents
from postpulse.llm.repeated_lines import mark_repeated_lines
from postpulse.plans.workspace import materialize
from postpulse.sources.tables import table

#: A document whose language is less likely than this is rejected.
LANGUAGE_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that labelled documents have; texts without letters go."""
    language = language_of(spark, train_language_network(docs))(F.col("text"))
    found = docs.select(F.struct("*").alias("row"), language.alias("language"))
    return found.filter((F.col("language.lang") != UNKNOWN) & (F.col("language.score") >= LANGUAGE_SCORE)).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; those that have nothing else go."""
    marked = mark_repeated_lines(docs).filter("n_removed = 0 or row.text rlike '\\\\S'").select("row.*")
    return marked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else marked


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each class of near duplicates."""
    others = near_duplicate_classes(docs, count_links=False).filter("doc_id <> class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_contained_items(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the remaining documents with their places in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents of the folder, each result written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
