"""Quality of documents: text statistics, two fixed limits and a learnt decision list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.llm.decision_lists import Rule, first_rule, learn_rules
from gridcast.llm.tables import store

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
WINDOW = 8
_SPACE = r"[\x20\x09-\x0D]+"
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Columns the decision list may test.
FEATURES = [
    "n_words", "mean_word_chars", "symbols_per_word", "dup_lines_per_line", "repeat_share",
    "distinct_share", "capitals_per_char", "digits_per_char", "marks_per_word",
]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct ``document``, with the statistics of each text beside it.

    Words are runs of characters other than ASCII white space. ``n_repeat_words`` counts
    the words inside eight-word windows that occur twice or more in the text. A missing
    text has no words, and all its counts are 0. The struct keeps columns of ``docs``
    apart whose names equal those of a statistic.
    """
    n = F.col("n_words")
    texts = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    split = texts.withColumns({
        "words": F.array_remove(F.split("text", _SPACE), ""),
        "lines": F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    hashed = split.select(
        "document",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _chars("[^#*$%&|<>]+").alias("n_symbols"),
        _chars(r"[^\p{Lu}]+").alias("capitals"),
        _chars("[^0-9]+").alias("digits"),
        _chars("[^!?.,;:]+").alias("marks"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("ones"),
    )
    # hashes of 2, 4 and 8 words from halves; the last seven reach past the end and are cut off
    windows = hashed
    for half, name, whole in ((1, "ones", "twos"), (2, "twos", "fours"), (4, "fours", "eights")):
        windows = windows.withColumn(
            whole, F.zip_with(name, F.slice(name, half + 1, F.greatest(n, F.lit(1)).cast("int")), lambda a, b: F.xxhash64(a, b))
        )
    windows = windows.withColumn("windows", F.slice("eights", 1, F.greatest(n - (WINDOW - 1), F.lit(0)).cast("int")))
    ordered = windows.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    repeated = F.filter(
        "ordered",
        lambda w, k: F.coalesce(w.h == F.get("ordered", k - 1).h, F.lit(False)) | F.coalesce(w.h == F.get("ordered", k + 1).h, F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w.i)),
        F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
        lambda seen, at: F.struct((seen.words + F.least(F.lit(WINDOW), at - seen.last)).alias("words"), at.alias("last")),
        lambda seen: seen.words.cast("long"),
    )
    counted = ordered.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
    words, chars = F.greatest(n, F.lit(1)), F.greatest("word_chars", F.lit(1))
    return counted.select(
        "document",
        *_COUNTS,
        (F.col("word_chars") / words).alias("mean_word_chars"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_lines_per_line"),
        (F.col("n_repeat_words") / words).alias("repeat_share"),
        (F.size(F.array_distinct("ones")) / words).alias("distinct_share"),
        (F.col("capitals") / chars).alias("capitals_per_char"),
        (F.col("digits") / chars).alias("digits_per_char"),
        (F.col("marks") / words).alias("marks_per_word"),
    )


def _chars(others: str) -> Column:
    """How many characters of ``text`` remain without those the pattern matches."""
    return F.length(F.regexp_replace("text", others, "")).cast("long")


def base_failed() -> Column:
    """Too short, or too much of it repeated."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules that recognise poor documents, from ``doc_id`` and the statistics of each and
    ``labels(doc_id, quality)``, where quality 0 is poor. Documents that the fixed limits
    reject take no part, nor do rows without label."""
    marked = labels.select("doc_id", (F.col("quality") == 0).alias("poor"))
    return learn_rules(statistics.where(~base_failed()).join(marked, "doc_id"), FEATURES, "poor", F.col("doc_id"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics and verdict of every document: ``doc_id``, the counts, ``base_failed``,
    ``rule`` (the first learnt rule that rejects it, or 0) and ``kept``."""
    statistics = store(text_statistics(docs.select("doc_id", "text")).select("document.doc_id", *_COUNTS, *FEATURES[1:]), "statistics")
    rules = learn_quality_rules(statistics, labels)
    return statistics.select("doc_id", *_COUNTS, base_failed().alias("base_failed"), first_rule(rules).alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0)
    )


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the fixed limits and the learnt list, unchanged.

    The statistics are computed once to learn from, and again to judge by, so that no
    text is stored.
    """
    rows = text_statistics(docs)
    rules = learn_quality_rules(store(rows.select("document.doc_id", *_COUNTS, *FEATURES[1:]), "statistics"), labels)
    # The partition's number keeps Spark from pushing the filter below the statistics, where
    # every reference would compute them again.
    kept = ~base_failed() & (first_rule(rules) == 0) & (F.spark_partition_id() >= 0)
    return rows.select("document", kept.alias("kept")).where("kept").select("document.*")
