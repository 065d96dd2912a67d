"""One job per corpus operation: reads its tables from a data folder, returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.byte_pairs import encode_texts
from gridcast.llm.language_id import fit_languages, predict_language
from gridcast.llm.main_text import main_text
from gridcast.llm.quality_rules import judge_documents
from gridcast.llm.repeated_passages import remove_repeats
from gridcast.llm.sequences import pack_documents
from gridcast.llm.similar_documents import similar_groups
from gridcast.llm.similar_vectors import similar_vectors
from gridcast.llm.tables import read_table
from gridcast.llm.text_filters import audit_texts
from gridcast.llm.tokens import default_rank_file, default_tokenizer_file
from gridcast.llm.url_filter import count_words, judge_urls


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, similarity of 0.8 or more."""
    return similar_groups(read_table(spark, data_dir, "documents"))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones.

    Documents whose doc_id has a checksum of 2 modulo 4 are held out of the training.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), predict_language("text", model).alias("p")).select(
        "doc_id", "held_out", "p.lang_pred", "p.score", "p.rejected"
    )


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold, and where they stood."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "document.doc_id", "text", "removed", F.size("removed").alias("n_removed")
    )


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer_file())


def similar_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate embeddings with equal labels."""
    return similar_vectors(read_table(spark, data_dir, "embeddings"))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed; names are split into words of the pages."""
    pages = read_table(spark, data_dir, "pages")
    return judge_urls(pages, count_words(pages, "html"))


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", main_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return encode_texts(read_table(spark, data_dir, "documents"), default_rank_file())


def filter_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order."""
    return audit_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
