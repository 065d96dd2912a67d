"""URL verdicts: fixed rules first, then naive Bayes over words segmented from host and path."""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: (host and path, verdict): a rule holds for its host and all subdomains, the longest wins.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)
#: Addresses that hold one of these words teach what blocked addresses look like.
BLOCKED_WORDS = (
    "adult", "bet", "bets", "betting", "casino", "cheap", "escort", "gambling", "loan", "loans", "pills",
    "poker", "porn", "replica", "sex", "spam", "torrent", "viagra", "warez", "xxx",
)
#: Added to the share of addresses that hold a word, so that rare words weigh little.
_LEAST_SHARE = 0.01
#: The most frequent words that names are split into, and the buckets that tokens are counted in.
VOCABULARY = 50_000
_BUCKETS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LONGEST = 20


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Iterable[tuple[str, str]] = RULES) -> Column:
    """Struct ``rule, verdict`` of the longest rule that fits; NULL where none does."""
    found = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*found)


def count_words(texts: DataFrame, column: str, most: int = VOCABULARY) -> dict[str, int]:
    """In how many texts each of the ``most`` frequent words of a-z stands, markup left out."""
    words = F.array_distinct(F.split(F.lower(F.regexp_replace(column, "(?s)<[^>]*>", " ")), "[^a-z]+"))
    counted = texts.select(F.explode(words).alias("word")).where(F.length("word").between(1, _LONGEST)).groupBy("word").count()
    return {r.word: r["count"] for r in counted.orderBy(F.desc("count"), "word").limit(most).collect()}


class Segmenter:
    """Splits names written without spaces into their most probable words."""

    def __init__(self, counts: dict[str, int]):
        usual = max(1, sum(counts.values()) // max(1, len(counts)))
        counts = dict.fromkeys(BLOCKED_WORDS, usual) | counts
        total = sum(counts.values()) + 1
        self._costs = {w: math.log(total / n) for w, n in counts.items()}
        self._unknown = math.log(total)
        self._known: dict[str, list[str]] = {}

    def split(self, name: str) -> list[str]:
        if name not in self._known:
            if len(self._known) >= VOCABULARY:
                self._known = {}
            self._known[name] = self._best_split(name)
        return self._known[name]

    def _best_split(self, name: str) -> list[str]:
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            best.append(min(
                (best[start][0] + self._costs.get(name[start:end], self._unknown + 2.3 * (end - start)), start)
                for start in range(max(0, end - _LONGEST), end)
            ))
        words, end = [], len(name)
        while end:
            words.append(name[best[end][1]: end])
            end = best[end][1]
        return words[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        """Words of the host and of the path, told apart; every number is the word 0."""
        found = []
        for kind, part in (("host", host), ("path", path.lower())):
            for name in re.findall(r"[^\W\d_]+|\d+", part):
                found += [f"{kind}:0"] if name.isdigit() else [f"{kind}:{w}" for w in self.split(name)]
        return found


class UrlModel:
    """Log-odds for ``allow`` of the words of an address, by smoothed naive Bayes.

    ``counts`` has how many allowed and blocked addresses hold a word of each bucket, and
    all of them under ``ALL``. Only shares count, so a larger table of the same kind gives
    the same odds. A word never seen has none, and a blocked word counts as one that every
    blocked address holds. Beforehand, an address is as likely allowed as they are.
    """

    ALL = -1

    def __init__(self, words: dict[str, int], counts: dict[int, tuple[int, int]]):
        self.segmenter = Segmenter(words)
        allowed, blocked = (max(1, n) for n in counts.get(self.ALL, (0, 0)))
        shares = {b: (a / allowed, n / blocked) for b, (a, n) in counts.items() if b != self.ALL}
        for bucket in {bucket_of(f"{kind}:{word}") for kind in ("host", "path") for word in BLOCKED_WORDS}:
            shares[bucket] = (shares.get(bucket, (0.0, 0.0))[0], 1.0)
        self._before = math.log((allowed / (allowed + blocked) + _LEAST_SHARE) / (blocked / (allowed + blocked) + _LEAST_SHARE))
        self._odds = {b: math.log((a + _LEAST_SHARE) / (n + _LEAST_SHARE)) for b, (a, n) in shares.items()}

    def score(self, host: str, path: str) -> float:
        buckets = {bucket_of(t) for t in self.segmenter.tokens(host, path)}
        return self._before + sum(self._odds.get(b, 0.0) for b in buckets)


def bucket_of(token: str) -> int:
    """Tokens are counted in a fixed number of buckets, so the model cannot outgrow a task."""
    return zlib.crc32(token.encode()) % _BUCKETS


def fit_urls(addresses: DataFrame, words: dict[str, int]) -> UrlModel:
    """Learn from every row of ``host, path``; those with a blocked word are the blocked ones.

    The rules' verdicts teach nothing: they follow from the top-level domain and the
    language, so every word common under one of them would inherit its verdict.
    """

    @F.pandas_udf("struct<blocked: boolean, buckets: array<int>>")
    def read(hosts: pd.Series, paths: pd.Series) -> pd.DataFrame:
        segmenter, found = Segmenter(words), []
        for host, path in zip(hosts, paths, strict=True):
            tokens = segmenter.tokens(host, path)
            blocked = any(t.partition(":")[2] in BLOCKED_WORDS for t in tokens)
            found.append((blocked, [UrlModel.ALL, *{bucket_of(t) for t in tokens}]))
        return pd.DataFrame(found, columns=["blocked", "buckets"])

    tokens = addresses.select(read("host", "path").alias("read")).select("read.blocked", F.explode("read.buckets").alias("bucket"))
    allowed, blocked = F.count_if(~F.col("blocked")).alias("allow"), F.count_if("blocked").alias("block")
    counts = {r.bucket: (r.allow, r.block) for r in tokens.groupBy("bucket").agg(allowed, blocked).collect()}
    return UrlModel(words, counts)


def judge_urls(pages: DataFrame, words: dict[str, int], rules: Iterable[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages(page_id, url)``.

    Where no rule fits, naive Bayes decides; it learns from all addresses which words go
    with known words of blocked ones. ``score`` is its log-odds for ``allow``.
    A missing address, and one without ``://``, has an empty host and path.
    """
    parsed = pages.select("page_id", host_of("url").alias("host"), path_of("url").alias("path")).withColumn(
        "fixed", matching_rule(F.col("host"), F.col("path"), tuple(rules))
    )
    model = fit_urls(parsed.select("host", "path"), words)

    @F.pandas_udf("double")
    def score(hosts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for batch in hosts:
            yield pd.Series([model.score(h, p) for h, p in zip(*batch, strict=True)], dtype=float)

    return parsed.withColumn("score", score("host", "path")).select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"),
        F.coalesce("fixed.verdict", F.when(F.col("score") >= 0, "allow").otherwise("block")).alias("verdict"), "score",
    )
