"""Jobs over the corpus tables documents, pages, benchmark, labels and embeddings of one folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    article_text,
    contamination,
    exact_duplicates,
    language,
    near_duplicates,
    packing,
    quality,
    repeated_lines,
    repeated_passages,
    token_table,
    vector_duplicates,
)
from postpulse.plans.workspace import job_dir
from postpulse.sources.tables import table


def _fold(folds: int) -> Column:
    """A stable number from 0 to folds - 1 for each document."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def token_checksums(spark: SparkSession, root: str) -> DataFrame:
    """Store the corpus as a token table and return each document's place, length and checksum as read back."""
    path = job_dir(spark, "tokens")
    token_table.write_token_table(table(spark, root, "documents"), path)
    return token_table.with_checksum(token_table.read_token_table(spark, path))


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of documents that have the same text."""
    return exact_duplicates.exact_duplicate_groups(table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packing.pack_documents(table(spark, root, "documents"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return contamination.find_contamination(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    labelled = docs.select("doc_id", "text").join(labels.select("doc_id", "quality").filter(_fold(3) != 1), "doc_id")
    scored = quality.score_quality(docs, quality.train_quality_model(labelled))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of those whose language is known."""
    docs = table(spark, root, "documents")
    network = language.train_language_network(docs.filter(_fold(5) != 0))
    predicted = language.predict_language(docs, network)
    return predicted.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return article_text.extract_article_text(table(spark, root, "pages"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents"))


def deduplicated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and how many it lost."""
    marked = repeated_lines.mark_repeated_lines(table(spark, root, "documents"))
    return marked.select("row.doc_id", "row.text", "n_removed")


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What every document loses with the passages that stand in an earlier one too."""
    return repeated_passages.remove_repeated_passages(table(spark, root, "documents")).drop("kept")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates and the component that they form."""
    return vector_duplicates.near_duplicate_vectors(table(spark, root, "embeddings"))
