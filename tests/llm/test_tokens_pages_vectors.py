"""Tokens, pages, addresses, transcripts and vectors against libraries and brute force; all rows are made up."""

import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.byte_pairs import encode_texts, read_ranks
from gridcast.llm.main_text import main_text
from gridcast.llm.sequences import pack_documents
from gridcast.llm.similar_vectors import similar_vectors
from gridcast.llm.tokens import SPLIT_PATTERN, default_rank_file, default_tokenizer_file
from gridcast.llm.transcripts import parse_transcript, render_turns
from gridcast.llm.url_filter import RULES, Segmenter, UrlModel, bucket_of, judge_urls

TEXTS = [None, "", " ", "a  b\n c", "It's 'll fine<|endoftext|> x", "é" * 80, "Straße — 東京 12345 !!", "word " * 1500, "x" * 300, "\t\r\n"]


def packed(ids):
    return np.array(ids, dtype="<u4").tobytes()


def test_pieces_hold_the_ids_of_whole_texts(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("length", F.lit("clash"))
    pieces = pack_documents(docs, default_tokenizer_file()).collect()
    library = Tokenizer.from_file(default_tokenizer_file())
    for i, text in enumerate(TEXTS):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.piece)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
        assert sum(p.length for p in own) == len(ids) and all(p.length == 1024 for p in own[1:])
        assert all(zlib.crc32(packed(ids[p.start: p.start + p.length])) == p.ids_crc32 for p in own)
    places = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (a, start, length), (b, following, _) in zip(places, places[1:]):
        assert following == (start + length if a == b else 0)


def test_merged_words_equal_the_library(spark):
    ranks = read_ranks(default_rank_file())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, i % 2) for i, t in enumerate(TEXTS)], "doc_id long, text string, block int")
    for row in encode_texts(docs, default_rank_file()).collect():
        text = TEXTS[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(packed(ids)).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_encoding_leaves_texts_where_they_are(spark):
    r = np.random.default_rng(1)
    texts = ["".join(r.choice(list("aeinrst -é東1"), 400)) for _ in range(50)]
    ranks = read_ranks(default_rank_file())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), default_rank_file())
    plan = encoded._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "FileScan" not in plan  # neither shuffled nor stored
    assert {x.doc_id: x.ids_sha256 for x in encoded.collect()} == {
        i: hashlib.sha256(packed(library.encode_ordinary(text))).hexdigest() for i, text in enumerate(texts)
    }


def test_main_text_of_a_page_without_what_surrounds_it(spark):
    story = "The river rose all night, and by morning the lower road had gone under. " * 4
    page = (
        '<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><div class="cookie-notice">We use cookies.</div>'
        '<nav><ul><li><a href="/">Home</a></li><li><a href="/b">News</a></li></ul></nav>'
        f'<article><h1>Flood &amp; road</h1><p>{story}</p><div class="ad">Buy boots now.</div><p>Second\n  part<br>ends.</p></article>'
        '<section class="comments"><div class="comment"><p>Nice read, thank you.</p></div></section><footer>&copy; 2020</footer></body></html>'
    )
    found = spark.createDataFrame([(0, page), (1, None), (2, "")], "i int, html string").select("i", main_text("html").alias("t"))
    assert {r.i: r.t for r in found.collect()} == {0: f"Flood & road\n\n{story.strip()}\n\nSecond part ends.", 1: "", 2: ""}


def test_addresses_follow_the_longest_rule(spark):
    urls = [
        ("https://A.Example.ORG/es/1?q#f", "a.example.org", "/es/1", "example.org/es/", "block"),
        ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
        ("http://x.org/", "x.org", "/", "org/", "allow"), ("http://shop.com/fr/a://b", "shop.com", "/fr/a://b", "com/fr/", "allow"),
        ("http://cheappills.net/x", "cheappills.net", "/x", None, "block"), ("x.org/", "", "", None, None), (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    for row in judge_urls(pages, {"shop": 3}, RULES).collect():
        _, host, path, rule, verdict = urls[row.page_id]
        assert (row.host, row.path, row.rule) == (host, path, rule) and row.verdict in ({verdict} if verdict else {"allow", "block"})
    assert Segmenter({"the": 9, "sea": 5, "these": 2, "a": 9}).split("thesea") == ["the", "sea"]


@pytest.mark.parametrize("copies", [1, 3_000])
def test_address_verdicts_keep_with_table_size_and_language(copies):
    words = {w: 9 for w in ("river", "boat", "shop", "news", "es", "en")}
    counts = {UrlModel.ALL: (90 * copies, 10 * copies)}
    for token, seen in (("host:river", (40, 0)), ("host:boat", (50, 2)), ("path:es", (20, 3)), ("path:en", (70, 7))):
        counts[bucket_of(token)] = (seen[0] * copies, seen[1] * copies)
    model = UrlModel(words, counts)
    assert model.score("river.net", "/es/1") > 0 and model.score("news.shop.net", "/es/a/b/c/d/e") > 0
    assert model.score("casino.net", "/en/1") < 0 and model.score("shop.net", "/en/casino") < 0


def test_rules_of_a_language_do_not_judge_other_addresses(spark):
    ruled = [f"http://shop{i}.org/{lang}/{i}" for i in range(40) for lang in ("en", "fr")]
    ruled += [f"http://boat.example.{end}/{lang}/{i}" for i in range(40) for end, lang in (("org", "es"), ("com", "de"))]
    urls = [*ruled, "http://boat.net/es/7", "http://boat.example.com/en/7", "http://boat.net/en/casino"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, {"shop": 3, "boat": 3}, RULES).collect()}
    assert [found[len(ruled) + i] for i in range(3)] == ["allow", "allow", "block"]


def test_transcripts_find_speakers():
    text = "Human: How do I boil an egg?\nIt is large.\nAI: Ten minutes.\n\nNote: keep the lid on.\nHuman: Thanks"
    turns = parse_transcript(text)
    assert [t["role"] for t in turns] == ["user", "assistant", "user"]
    assert turns[1]["text"] == "Ten minutes.\n\nNote: keep the lid on."
    assert render_turns(turns).startswith("<|user|>\nHow do I boil an egg?\nIt is large.\n<|end|>\n")
    assert [t["role"] for t in parse_transcript("- Hello?\n- Hi.\n- Bye")] == ["user", "assistant", "user"]
    assert parse_transcript(None) == parse_transcript(" \n") == []


def test_vectors_link_as_in_brute_force(spark):
    r = np.random.default_rng(9)
    base = r.standard_normal((120, 48))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    near = base[:60] + r.standard_normal((60, 48)) / np.sqrt(48) * 0.33  # cosines around the threshold
    vectors = [*base, *near, *base[:5], *base[:5]]
    rows = [(i, [float(x) for x in v], 1 if i < 185 else 2) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 48, 1), (902, [float("nan")] * 48, 1), (903, [None, 1.0], 1), (904, rows[0][1], None), (905, [1.0], 1)]
    found = {x.vec_id: x for x in similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.stack(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([x[2] for x in rows])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    true = links.sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(rows))])
    assert (got <= true).all() and got.sum() >= 0.9 * true.sum() > 0
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i in range(900, 906))
    assert found[180].component_id == found[0].component_id == 0 and not found[180].kept


@pytest.mark.parametrize("head", [
    "<title>Shop news</title><meta charset=utf-8>", "<head><title>Shop news</title><link href=x>", "<head><style>p {}</style><script>if (a < b) c()</script></head>",
    "<head><meta name=a><noscript><img src=x></noscript><title>t</title></head><body>",
])
def test_tags_of_head_and_body_may_be_left_out(spark, head):
    sentences = "The garden behind the old mill opened again this spring, and many people came to see it. " * 4
    page = f"<!doctype html><html lang=en>{head}<nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>News</h1><p>{sentences}</p></article>"
    found = spark.createDataFrame([(page,)], "html string").select(main_text("html")).first()[0]
    assert sentences.strip() in found and "Home" not in found and "Shop news" not in found
