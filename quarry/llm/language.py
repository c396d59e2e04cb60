"""Language identification by nearest centroid over hashed character n-grams.

Texts become normalised TF-IDF vectors of letter bigrams and trigrams.  Each
language has several clustered centroids; the closest by cosine decides, and a
text far from every centroid is marked as not accepted.

The centroids are fitted to a bounded sample: at most ``sample_size`` labelled
documents per language, those with the smallest hash of their id.

Defined results: a null text and a text without letters are ``und`` with score
0; so is every text if no labelled document exists.  Repeated rows get the same
answer, an empty table gives an empty result, and only the text decides.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import documents, slices

DIMENSIONS = 4096
SAMPLE_SIZE = 400
CENTROIDS = 3
UNDETERMINED = "und"
_DOCS_AT_ONCE = 256


@dataclass
class LanguageModel:
    languages: list[str]
    #: Per centroid: its language's index, and its TF-IDF vector of length 1.
    owner: np.ndarray
    centroids: np.ndarray
    idf: np.ndarray
    #: Similarity under which a text is not accepted, per language.
    least: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Whether a code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Damped n-gram counts, one row per text, and which texts have a letter."""
    line = " " + " ".join([t.lower() for t in texts]) + " "
    points = np.frombuffer(line.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    sizes = np.array([len(t.lower()) + 1 for t in texts], np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    letter = _letters()[points]
    has_letter = np.bincount(doc[letter[1:]], minlength=len(texts)) > 0
    points[~letter] = 32
    a, b, c = points[:-2], points[1:-1], points[2:]
    doc, middle = doc[: len(b)], letter[1:-1]
    two = ((b * 0x9E3779B1 + c * 0x85EBCA6B) & 0xFFFFFFFF) >> 20
    three = ((a * 0xC2B2AE35 + b * 0x27D4EB2F + c * 0x165667B1) & 0xFFFFFFFF) >> 20
    cells = np.concatenate([doc[middle] * DIMENSIONS + two[middle], doc[middle] * DIMENSIONS + three[middle]])
    counts = np.bincount(cells, minlength=len(texts) * DIMENSIONS).reshape(len(texts), DIMENSIONS)
    return np.log1p(counts), has_letter


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _clusters(x: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Index of a cluster for every unit vector: spherical k-means from well separated starts."""
    centers = [x.mean(axis=0)]
    while len(centers) < min(k, len(x)) + 1:
        centers.append(x[np.argmin(np.max(x @ np.array(centers).T, axis=1))])
    centers = _unit(np.array(centers[1:]))
    for _ in range(rounds):
        own = np.argmax(x @ centers.T, axis=1)
        centers = _unit(np.array([x[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centers)]))
    return np.argmax(x @ centers.T, axis=1)


def fit_languages(docs: DataFrame, labelled: Column, text: str = "text", language: str = "lang", doc_id: str = "doc_id",
                  sample_size: int = SAMPLE_SIZE, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit to the rows where ``labelled`` holds and the language is known.

    Every language's sample (bounded) is clustered in one task; the driver gets a few vectors per language.
    """
    named = docs.where(labelled & F.col(language).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(language).alias("language"))
    order = Window.partitionBy("language").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= sample_size).select("doc_id").distinct()
    sample = (docs.where(labelled & F.col(language).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(language).alias("language"), F.col(text).alias("text"))
              .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "language"]))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        found = [_counts([t]) for t in rows["text"].fillna("")]
        x = np.array([c[0] for c, ok in found if ok[0]], np.float32)
        if not len(x):
            return pd.DataFrame({"language": [], "n": [], "seen": [], "centroid": []})
        own = _clusters(_unit(x), centroids)
        seen = (x > 0).sum(axis=0).astype(np.float32).tobytes()
        parts = [x[own == i] for i in np.unique(own)]
        return pd.DataFrame({"language": rows["language"].iloc[0], "n": len(x), "seen": seen, "centroid": [_unit(p).mean(axis=0).astype(np.float32).tobytes() for p in parts]})

    rows = sorted(sample.groupBy("language").applyInPandas(fit, "language string, n long, seen binary, centroid binary").collect(), key=lambda r: (r.language, bytes(r.centroid)))
    languages = sorted({r.language for r in rows})
    if not rows:
        return LanguageModel([], *(np.zeros(0),) * 4)
    per_language = {r.language: (r.n, np.frombuffer(r.seen, np.float32)) for r in rows}
    total = sum(n for n, _ in per_language.values())
    idf = np.log((1 + total) / (1 + sum(s for _, s in per_language.values()))) + 1
    vectors = _unit(np.array([np.frombuffer(r.centroid, np.float32) for r in rows]) * idf)
    owner = np.array([languages.index(r.language) for r in rows])
    # nearer to another language's centroids than a language's own are to each other means no more than chance
    other = vectors @ vectors.T
    least = np.array([0.5 * max([0.0, *other[owner == i][:, owner != i].ravel()]) for i in range(len(languages))])
    return LanguageModel(languages, owner, vectors, idf, least)


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``accepted``."""

    def answers(batches):
        for batch in batches:
            for part in slices(batch, "_text"):
                for k in range(0, part.num_rows, _DOCS_AT_ONCE):
                    piece = part.slice(k, _DOCS_AT_ONCE)
                    yield pa.record_batch([*(piece.column(f"k{i}") for i in range(len(keep))), *answer(piece.column("_text").to_pylist())],
                                          names=[*(f"k{i}" for i in range(len(keep))), "lang_pred", "score", "accepted"])

    def answer(texts):
        counts, letters = _counts([t or "" for t in texts])
        if not model.languages:
            letters[:] = False
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        else:
            likeness = _unit(counts * model.idf) @ model.centroids.T
            nearest = np.argmax(likeness, axis=1)
            best, score = model.owner[nearest], np.clip(likeness[np.arange(len(texts)), nearest], 0, 1)
        names = [model.languages[b] if ok else UNDETERMINED for b, ok in zip(best, letters, strict=True)]
        near = letters & (score >= model.least[best]) if model.languages else letters
        return pa.array(names, pa.string()), pa.array(np.where(letters, score, 0.0)), pa.array(near)

    source = docs.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(keep)], F.col(text).alias("_text"))
    kinds = ", ".join(f"k{i} {source.schema[f'k{i}'].dataType.simpleString()}" for i in range(len(keep)))
    found = source.mapInArrow(answers, f"{kinds}, lang_pred string, score double, accepted boolean")
    return found.select(*[F.col(f"k{i}").alias(c) for i, c in enumerate(keep)], "lang_pred", "score", "accepted")


def language_report(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a third of the ids is held out of the fit, to measure accuracy."""
    docs = documents(spark, tables)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_languages(docs, ~held_out)
    return identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
