import random

from gridcast.llm import fingerprints
from gridcast.llm.fingerprints import fingerprint, fingerprint_bytes, likeness


def invented_text(seed, words=400):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 9))) for _ in range(words))


def alike(spark, pairs):
    rows = spark.createDataFrame([(k, *pair) for k, pair in enumerate(pairs)], "k int, one string, other string")
    prints = rows.select("k", fingerprint("one").alias("one"), fingerprint("other").alias("other"))
    found = prints.select("k", likeness("one", "other").alias("near")).collect()
    return [r.near for r in sorted(found, key=lambda r: r.k)]


def test_signatures_are_bounded_whatever_the_text():
    texts = [b"", b"a", b"\0" * 999, b"ab" * 50_000, b"same line\n" * 9_000, invented_text(1).encode(), invented_text(2, 60_000).encode()]
    for text in texts:
        bits, one, two = fingerprint_bytes(text).split(":")
        assert len(two) <= len(one) <= fingerprints.LENGTH and int(bits) >= 0
        assert bool(one) == bool(text)


def test_smallest_block_size_that_fits_is_chosen():
    for seed in range(30):
        text = invented_text(seed, words=20 + 40 * seed).encode()
        hashes, _ = fingerprints._cuts(text, 0)
        bits = next(b for b in range(64) if sum(int(h) % (1 << b) == 0 for h in hashes) < fingerprints.LENGTH)
        assert fingerprint_bytes(text).startswith(f"{bits}:")


def test_long_texts_are_hashed_in_blocks_alike(monkeypatch):
    text = invented_text(3, 5_000).encode()
    whole = fingerprint_bytes(text)
    monkeypatch.setattr(fingerprints, "_BLOCK", 997)
    assert fingerprint_bytes(text) == whole


def test_likeness_follows_the_edit(spark):
    text, other = invented_text(4), invented_text(5)
    cut = text[: len(text) * 2 // 3] + other[: len(text) // 3]
    moved = "new start " + text
    same, edited, shifted, foreign, longer, missing, empty, one_empty = alike(
        spark, [(text, text), (text, cut), (text, moved), (text, other), (text, text * 40), (None, ""), ("", ""), ("", text)]
    )
    assert same == missing == empty == 1
    assert 0.5 < edited < 0.85 < shifted < 1
    assert foreign == longer == one_empty == 0


def test_doubled_text_compares_at_the_shared_block_size(spark):
    text = invented_text(6)
    assert alike(spark, [(text, text + " " + invented_text(7))])[0] > 0.3
