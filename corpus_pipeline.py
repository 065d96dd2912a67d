"""From raw documents to packed token sequences, one stored table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.key_marks import split_by_keys
from gridcast.llm.language_id import fit_languages, predict_language
from gridcast.llm.quality_rules import keep_good_documents
from gridcast.llm.repeated_passages import remove_repeats
from gridcast.llm.sequences import pack_documents
from gridcast.llm.similar_documents import similar_groups
from gridcast.llm.tables import read_table, store
from gridcast.llm.tokens import default_tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the fixed limits and the learnt quality rules."""
    return keep_good_documents(docs, read_table(spark, data_dir, "labels"))


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in one of the languages that the labelled documents teach."""
    found = predict_language("text", fit_languages(docs))
    return docs.where(~found["rejected"])


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of the smallest doc_id of each group of similar ones.

    Rows that repeat both doc_id and text count as one document, and different texts
    under one doc_id as several; rows without doc_id all stay.
    """
    key = F.xxhash64("doc_id", "text")
    known = docs.where("doc_id IS NOT NULL")
    groups = similar_groups(known.select(key.alias("doc_id"), "text")).select(F.col("doc_id").alias("key"), "component_id")
    members = store(groups.join(known.select(key.alias("key"), "doc_id").distinct(), "key"), "members")
    found = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("first"), F.count("*").alias("n_rows"))
    # rows alone in their group stay where they are; the others are shuffled to meet the first of each group
    similar = members.join(found.where("n_rows > 1"), "component_id").select("key")
    several, alone = split_by_keys(known, key, similar)
    kept = several.select(F.struct("*").alias("document"), key.alias("key")).join(found.select("first.key"), "key", "left_semi")
    return kept.dropDuplicates(["key"]).select("document.*").union(alone).union(docs.where("doc_id IS NULL"))


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages that earlier documents hold; documents of which nothing is left go."""
    cut = remove_repeats(docs).where("size(removed) = 0 OR length(trim(text)) > 0")
    replaced = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[replaced.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place all documents in sequences of 1,024 tokens."""
    return pack_documents(docs, default_tokenizer_file())


STAGES = [
    ("quality rules", quality),
    ("language", language),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a data folder; each reads what the last one stored."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
