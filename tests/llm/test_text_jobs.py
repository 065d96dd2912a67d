"""Document operations against brute-force versions, on made-up rows with odd ones among them."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import near_duplicates
from gridcast.llm.components import connected_components
from gridcast.llm.key_marks import split_by_keys
from gridcast.llm.language_id import fit_languages, predict_language
from gridcast.llm.packing import plan_bins
from gridcast.llm.quality_rules import judge_documents, keep_good_documents
from gridcast.llm.repeated_passages import remove_repeats
from gridcast.llm.similar_documents import similar_groups

DOCS = "doc_id long, text string"


def prose(r, words, letters="abcdefgh"):
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(words))


def changed(r, text, share):
    return " ".join("changed" if r.random() < share else w for w in text.split(" "))


def jaccard_groups(rows):
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d]) for d in sets}


def test_similar_documents_equal_all_pairs(spark):
    r = random.Random(3)
    bases = [prose(r, n) for n in (4, 6, 40, 200, 200)]
    texts = [None, "", " \n", "one two", "One  TWO", *bases, *(changed(r, b, s) for b in bases for s in (0, 0.01, 0.02, 0.03, 0.05) for _ in range(4))]
    r.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, DOCS).withColumns({"component_id": F.lit("x"), "key": F.lit(1)})
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in similar_groups(docs).collect()} == jaccard_groups(rows)


def test_different_texts_under_one_id_stay(spark):
    r = random.Random(12)
    a, b, c = (prose(r, 50) for _ in range(3))
    docs = spark.createDataFrame([(1, a), (2, a), (2, b), (2, b), (3, b), (4, c), (5, ""), (6, None), (None, a), (None, a)], DOCS)
    kept = near_duplicates(spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (4, c), (5, ""), (6, None), (None, a), (None, a)])


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr("gridcast.llm.similar_documents._TREE_DOCS", 5)
    r = random.Random(4)
    base = prose(r, 300)
    rows = [(i, changed(r, base, 0.005)) for i in range(24)]
    found = {x.doc_id: (x.n_shingles, x.component_id) for x in similar_groups(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == jaccard_groups(rows)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert similar_groups(docs).count() == remove_repeats(docs).count() == judge_documents(docs, labels).count() == 0
    assert fit_languages(docs.withColumn("lang", F.lit(None).cast("string"))).languages == []


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}


def test_repeated_passages_go_and_offsets_name_them(spark):
    r = random.Random(5)
    passage = ". ".join(prose(r, 12).capitalize() for _ in range(5)) + "."
    own = [prose(r, 60) for _ in range(3)]
    texts = [f"{own[0]} é {passage} {own[0]}x", f"{own[1]} {passage} {own[2]}", own[1] + "y", None, "", "Short. Short. Short."]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumns({"removed": F.lit(1), "units": F.lit(2)})
    found = {x.document.doc_id: x for x in remove_repeats(docs).collect()}
    assert [found[i].text for i in (3, 4, 5)] == texts[3:]
    # 59 of the 60 words stand again, in the same document and in a later one
    last = [own[i].split()[-1] for i in (0, 1)]
    assert (found[0].text, found[2].text) == (f"{own[0]} é {passage} {last[0]}x", f"{last[1]}y")
    assert passage not in found[1].text and own[1] in found[1].text and own[2] in found[1].text
    (span,) = found[1].removed
    assert texts[1][span.start: span.end].strip() == passage
    assert texts[1][: span.start] + texts[1][span.end:] == found[1].text


def test_passages_inside_sentences_go_whole(spark):
    r = random.Random(9)
    words = [prose(r, 100).split() for _ in range(4)]
    middle = " ".join(words[0][20:75])
    texts = [" ".join(words[0]), f"{' '.join(words[1])} {middle} {' '.join(words[2])}", " ".join(words[3] + words[0][:29])]
    found = {x.document.doc_id: x for x in remove_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert [found[i].text for i in range(3)] == [texts[0], " ".join(words[1] + words[2]), texts[2]]


def test_only_runs_of_one_earlier_place_go(spark):
    r = random.Random(10)
    names = [prose(r, 1).upper() for _ in range(60)]
    shuffled = r.sample(names, 60)
    rows = [(1, " ".join(names)), (2, " ".join(shuffled)), (2, " ".join(names[:40])), (3, " ".join(names[::-1]))]
    found = remove_repeats(spark.createDataFrame(rows, DOCS)).collect()
    assert {x.document.text: x.text for x in found} == {t: "" if t == rows[2][1] else t for _, t in rows}


def test_quality_counts_and_rules(spark):
    r = random.Random(6)
    good = [prose(r, r.randint(25, 80)) for _ in range(150)]
    poor = [" ".join(w + r.choice(("###", "$$$")) for w in prose(r, r.randint(25, 80)).split()) for _ in range(60)]
    repeated = " ".join([prose(r, 10)] * 4)
    texts = [*good, *poor, None, "", "a\n\na\nb", repeated]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS).withColumn("n_words", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 210, 2)] + [(1, None)], "doc_id long, quality int")
    found = {x.doc_id: x for x in judge_documents(docs, labels).collect()}
    assert all(found[i].kept == (i < 150) for i in range(210))
    assert [found[210 + i].n_words for i in range(4)] == [0, 0, 3, 40]
    assert (found[212].n_dup_lines, found[213].n_repeat_words, found[213].base_failed) == (1, 40, True)
    kept = keep_good_documents(docs, labels)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == set(range(150))


def test_quality_stores_no_texts(spark):
    r = random.Random(8)
    docs = spark.createDataFrame([(i, prose(r, 30)) for i in range(20)], DOCS)
    kept = keep_good_documents(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert "FileScan" not in kept._jdf.queryExecution().executedPlan().toString() and kept.count() == 20


def test_only_rows_with_a_possible_partner_are_set_apart(spark):
    rows = spark.range(1000).select("id", F.lit("clash").alias("word"))
    keys = spark.range(0, 1000, 50).select(F.xxhash64("id").alias("key"))
    several, rest = (sorted(x.id for x in part.collect()) for part in split_by_keys(rows, F.xxhash64("id"), keys))
    assert set(range(0, 1000, 50)) <= set(several) and len(several) < 30 and sorted(several + rest) == list(range(1000))


def test_languages_of_held_out_texts(spark):
    r = random.Random(7)
    rows = [(prose(r, r.randint(5, 60), letters), lang) for lang, letters in (("aa", "abcdeé"), ("bb", "mnopqr")) for _ in range(120)]
    model = fit_languages(spark.createDataFrame([*rows, (None, "aa"), ("abc", None)], "text string, lang string"))
    texts = [*((prose(r, 20, letters), lang) for lang, letters in (("aa", "abcdeé"), ("bb", "mnopqr")) for _ in range(30)),
             (None, "und"), ("", "und"), ("12 %%", "und")]
    found = spark.createDataFrame(texts, "text string, lang string").select("lang", predict_language("text", model).alias("p"))
    assert all(x.lang == x.p.lang_pred and 0 <= x.p.score <= 1 for x in found.collect())


def test_languages_never_learnt_are_rejected(spark):
    r = random.Random(11)
    letters = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "ghijmnop"}
    rows = [(prose(r, r.randint(40, 200), letters[lang]), lang) for lang in ("aa", "bb") for _ in range(120)]
    rows.append((prose(r, 100, letters["cc"]), "aa"))  # one wrong label
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    texts = [(prose(r, 100, letters[lang]), lang) for lang in letters for _ in range(40)]
    found = spark.createDataFrame(texts, "text string, lang string").select("lang", predict_language("text", model).alias("p"))
    assert all(x.p.rejected == (x.lang == "cc") for x in found.collect())


@pytest.mark.parametrize("lengths", [[], [1], [1024] * 3, [700] * 10 + [400] * 3, [random.Random(8).randint(1, 1024) for _ in range(3000)]])
def test_packing_holds_every_piece_in_few_sequences(lengths):
    bins = plan_bins(Counter(lengths), 1024)
    held = Counter()
    for b in bins:
        assert sum(b.lengths) + b.free == 1024 and b.free >= 0
        for length in b.lengths:
            held[length] += b.count
    assert held == Counter(lengths)
    gaps = []  # plain best-fit decreasing
    for length in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= length), default=None)
        if gap is not None:
            gaps.remove(gap)
        gaps.append((1024 if gap is None else gap) - length)
    assert sum(b.count for b in bins) <= 1.02 * len(gaps) + 1


def test_packing_needs_no_more_sequences_than_best_fit():
    rng = np.random.default_rng(11)
    for scale in (300, 500, 800):
        lengths = np.minimum(rng.lognormal(np.log(scale), 0.6, size=8_000).astype(int) + 1, 1024)
        gaps, used = np.zeros(1025, dtype=int), 0  # sequences by free places
        for length in sorted(lengths, reverse=True):
            fitting = np.flatnonzero(gaps[length:])
            gap = length + fitting[0] if len(fitting) else 1024
            used += not len(fitting)
            gaps[gap] -= bool(len(fitting))
            gaps[gap - length] += 1
        counts = dict(zip(*np.unique(lengths, return_counts=True), strict=True))
        assert sum(b.count for b in plan_bins({int(n): int(c) for n, c in counts.items()}, 1024)) <= used
