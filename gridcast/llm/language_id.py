"""Language identification: TF-IDF n-gram vectors against several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows per language that the centroids are clustered from; document frequencies use all rows.
SAMPLE_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 6
UNKNOWN = "und"
#: Centroids of a smaller share of a language's sample are left out: they are odd or wrongly labelled texts.
_LEAST_SHARE = 0.02
#: Dimensions that the one- to three-byte grams are hashed to.
_WIDTH = 1 << 13
_BLOCK = 1 << 20

_LETTERS = np.full(256, ord(" "), dtype=np.uint8)
_LETTERS[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_LETTERS[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """Centroids with the language and the least accepted cosine of each."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray


def gram_counts(text: str) -> np.ndarray:
    """Counts of hashed one- to three-byte grams of the lower-cased letters of a text.

    Everything else counts as a single space, so digits and symbols carry no language.
    Long texts are counted in blocks; grams across a block's edge are counted once.
    """
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(_WIDTH, dtype=np.int64)
    for at in range(0, len(data), _BLOCK):
        part = _LETTERS[data[at: at + _BLOCK + 2]]
        space = part == ord(" ")
        part = part[~(space & np.concatenate(([False], space[:-1])))].astype(np.uint32)
        code = part
        for size in (1, 2, 3):
            if size > 1:
                code = code[:-1] * np.uint32(256) + part[size - 1:]
            hashed = (code + np.uint32(size << 24)) * np.uint32(0x9E3779B1) >> np.uint32(19)
            counts += np.bincount(hashed, minlength=_WIDTH)
    return counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def _vector(text: str, idf: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(gram_counts(text)).astype(np.float32) * idf)


def fit_languages(
    labelled: DataFrame,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    centroids_per_language: int = CENTROIDS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn centroids from ``text`` and ``lang`` of labelled documents.

    Document frequencies come from every row. The centroids are clustered from a random
    sample of about ``sample_per_language`` rows for each language, which bounds what
    reaches the driver. Rows without text or language are left out; with none left, the
    model knows no language.
    """
    rows = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r.lang: r["count"] for r in labelled.where("lang IS NOT NULL").groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, _WIDTH), np.float32), np.ones(_WIDTH, np.float32), np.zeros(0))

    seen = np.zeros(_WIDTH)
    documents = sum(sizes.values())
    for bucket, count in rows.select("text").mapInArrow(_document_frequencies, "bucket int, n long").groupBy(
        "bucket"
    ).agg(F.sum("n")).collect():
        seen[bucket] = count
    idf = np.log1p(documents / (1 + seen)).astype(np.float32)

    chance = F.create_map([F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, sample_per_language / n))])
    sample = rows.where(F.rand(17) < chance[F.col("lang")])
    vectors: dict[str, list[np.ndarray]] = {}
    for lang, vector in sample.mapInArrow(_sampled_vectors(idf), "lang string, vector binary").toLocalIterator():
        vectors.setdefault(lang, []).append(np.frombuffer(vector, dtype=np.float16).astype(np.float32))

    centres, held_out = {}, {}
    for lang in sorted(vectors):
        own = _unit(np.stack(vectors[lang]))
        held_out[lang] = own[::4]
        centres[lang] = _usual_centres(np.delete(own, np.s_[::4], axis=0) if len(own) > 1 else own, centroids_per_language)
    if not centres:
        return LanguageModel([], np.zeros((0, _WIDTH), np.float32), idf, np.zeros(0))
    languages = [lang for lang, found in centres.items() for _ in found]
    least = {lang: _least_cosine(lang, found, held_out) for lang, found in centres.items()}
    return LanguageModel(languages, np.concatenate(list(centres.values())), idf, np.array([least[lang] for lang in languages]))


def _usual_centres(vectors: np.ndarray, k: int) -> np.ndarray:
    centres = _cluster(vectors, min(k, len(vectors)))
    sizes = np.bincount((vectors @ centres.T).argmax(axis=1), minlength=len(centres))
    return centres[sizes >= min(_LEAST_SHARE * len(vectors), sizes.max())]


def _least_cosine(lang: str, centres: np.ndarray, held_out: dict[str, np.ndarray]) -> float:
    """Midway between what nearly all held-out texts of the language reach and nearly none of the others."""
    own = np.quantile((held_out[lang] @ centres.T).max(axis=1), 0.01)
    others = [(texts @ centres.T).max(axis=1) for other, texts in held_out.items() if other != lang]
    return float(own + (np.quantile(np.concatenate(others), 0.99) if others else 0)) / 2


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(_WIDTH, dtype=np.int64)
    for batch in batches:
        for text in batch.column("text"):
            seen += gram_counts(text.as_py()) > 0
    used = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(seen[used])], names=["bucket", "n"])


def _sampled_vectors(idf: np.ndarray):
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_vector(t.as_py(), idf).astype(np.float16).tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(found, pa.binary())], names=["lang", "vector"])

    return vectors


def _cluster(vectors: np.ndarray, k: int, turns: int = 12) -> np.ndarray:
    """Spherical k-means, started from vectors far from each other."""
    centres = vectors[:1]
    while len(centres) < k:
        centres = np.concatenate([centres, vectors[[np.argmin((vectors @ centres.T).max(axis=1))]]])
    for _ in range(turns):
        nearest = (vectors @ centres.T).argmax(axis=1)
        centres = np.stack([
            _unit(vectors[nearest == i].mean(axis=0)) if np.any(nearest == i) else centres[i] for i in range(len(centres))
        ])
    return centres


def predict_language(text: Column | str, model: LanguageModel) -> Column:
    """Column ``struct<lang_pred: string, score: double, rejected: boolean>`` for a text column.

    ``lang_pred`` is the language of the nearest centroid and ``score`` its cosine, 0 to
    1. A missing text and one without letters is ``und`` with score 0 and rejected. So
    is, keeping its nearest language, a text about as far from its centroids as texts in
    other languages are.
    """
    centroids = np.ascontiguousarray(model.centroids.T, dtype=np.float32)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = []
        for t in texts:
            if t is None or not model.languages or not any(map(str.isalpha, t)):
                found.append((UNKNOWN, 0.0, True))
                continue
            cosines = _vector(t, model.idf) @ centroids
            best = int(cosines.argmax())
            score = min(1.0, max(0.0, float(cosines[best])))
            found.append((model.languages[best], score, score < model.least[best]))
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return nearest(text)
