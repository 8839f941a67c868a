"""Named corpus jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm import infill, language, mixing, near, packing, pages, quality, repeats, search, sources, substrings
from ferrule.llm.words import WORD_PATTERN
from ferrule.session import read_table


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents' sources to the weights 1, 2, 3 in turn and say what is taken of each document."""
    return mixing.mixture_report(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality with rules learnt from the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    return quality.quality_scores(docs, quality.fit_quality(docs, read_table(spark, data_dir, "labels")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents from their bytes."""
    docs = read_table(spark, data_dir, "documents")
    found = language.predict_languages(docs, language.fit_languages(docs))
    held_out = F.coalesce(language.held_out(F.col("doc_id")), F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give all documents the class of texts that repeat or nearly repeat theirs."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere from all documents; report what is left."""
    docs = repeats.without_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    words = F.array_join(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), " ")
    return docs.select("doc_id", F.col("__n_words").alias("n_words"), F.col("__n_removed").alias("n_removed"),
                       F.sha2(F.coalesce(words, F.lit("")), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all web pages."""
    return pages.main_text(read_table(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all documents for the ten that match each hundredth document best."""
    docs = read_table(spark, data_dir, "documents")
    return search.top_documents(docs, docs.where("doc_id % 100 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reorder documents for fill-in-the-middle training, restore them, and report digests of both."""
    docs = infill.with_infilling(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    back = infill.without_infilling(docs.withColumn("output_sha256", F.sha2("text", 256)))
    return back.select("doc_id", f"{infill.PLAN}.*", "output_sha256", F.sha2("text", 256).alias("restored_sha256"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the sources of each language use its terms, over all documents."""
    return sources.source_divergence(read_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut strings of 400 bytes or more that occur elsewhere from all documents; report what is left."""
    docs = substrings.without_repeated_bytes(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    cut = docs.select("doc_id", f"{substrings.CUT}.*")
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
