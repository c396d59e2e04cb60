"""Score the quality of texts with a linear classifier trained on labelled documents.

Features say whether a text holds an n-gram: single words, pairs of words, runs
of three characters (bytes), and any word two or three times in a row, each
hashed to a bucket.  Every feature is
scaled by the log of how much more often it occurs in good texts than in bad
ones; a linear model with hinge loss is then fitted by dual coordinate descent.
Scaled features have unit length, so a long text weighs no more than a short one.
Scores are probabilities, calibrated on predictions for texts left out of a fit.

Defined results: a null or blank text has no words and gets the score of the
features of an empty text; copies are scored alike; very long texts count as a
whole; without labelled texts of both kinds every score is the share of good
ones (0.5 without any); an empty table gives an empty result.  Only the text
influences a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Words, documents, hash_sample, mix, slices, whole_row

BUCKETS = 1 << 18
#: Labelled documents that the model is fitted to, at most: a sample spread over all of them.
TRAINING_ROWS = 20_000
#: A text counts as good from this score on.
GOOD = 0.7
FOLDS = 3
PENALTY = 1.0
_PASSES = 12
#: Features of a text without words, and of one with a word two or three times in a row.
_NONE, _TWICE, _THRICE = mix(np.array([1, 2, 3], np.uint64))


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs of a slice of texts, sorted."""
    words = Words(texts)
    hashes = words.hashes()
    beside = np.flatnonzero(np.diff(words.doc) == 0)
    pairs = mix(hashes[beside] * np.uint64(3) + hashes[beside + 1])
    chars = words.data.astype(np.uint64)
    runs = mix((chars[:-2] << np.uint64(16) | chars[1:-1] << np.uint64(8) | chars[2:]) + np.uint64(1 << 32)) if len(chars) > 2 else hashes[:0]
    doc = np.repeat(np.arange(words.docs), np.diff(words.offsets))
    inside = doc[: len(runs)] == doc[2:]
    twice = beside[hashes[beside] == hashes[beside + 1]]
    thrice = twice[:-1][np.diff(twice) == 1]
    blank = np.flatnonzero(words.counts == 0)
    owner = np.r_[words.doc, words.doc[beside], doc[: len(runs)][inside], blank, words.doc[twice], words.doc[thrice]]
    marks = np.repeat(np.array([_NONE, _TWICE, _THRICE]), [len(blank), len(twice), len(thrice)])
    bucket = np.r_[hashes, pairs, runs[inside], marks] % np.uint64(BUCKETS)
    key = np.sort(owner * BUCKETS + bucket.astype(np.int64))
    key = key[np.r_[True, np.diff(key) != 0][: len(key)]]
    return key // BUCKETS, key % BUCKETS


@dataclass
class QualityModel:
    """Feature scales (log-count ratios), weights of the scaled features, and the line that turns margins into log-odds."""

    scale: np.ndarray
    weight: np.ndarray
    slope: float = 0.0
    shift: float = 0.0

    def margins(self, owner: np.ndarray, bucket: np.ndarray, texts: int) -> np.ndarray:
        scale = self.scale[bucket]
        size = np.sqrt(np.bincount(owner, scale * scale, texts))
        return np.bincount(owner, scale * self.weight[bucket], texts) / np.maximum(size, 1e-9) + self.weight[-1]

    def scores(self, margins: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -30, 30)))


def _fit(features: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Log-count ratios of the texts, then dual coordinate descent for the hinge loss; the last weight is the bias."""
    counts = [np.bincount(np.concatenate([f for f, g in zip(features, good, strict=True) if g == kind]), minlength=BUCKETS) + 1.0 for kind in (True, False)]
    scale = np.log(counts[0] / (good.sum() + 2)) - np.log(counts[1] / ((~good).sum() + 2))
    model = QualityModel(scale, np.zeros(BUCKETS + 1))
    weight, sign = model.weight, np.where(good, 1.0, -1.0)
    # both kinds pull equally hard, however rare one of them is
    limit = PENALTY * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    scaled = [scale[f] / max(np.linalg.norm(scale[f]), 1e-9) for f in features]
    norm = np.array([x @ x for x in scaled]) + 1
    dual, order = np.zeros(len(good)), np.random.default_rng(7)
    for _ in range(_PASSES):
        for i in order.permutation(len(good)):
            f, x, y = features[i], scaled[i], sign[i]
            step = (1 - y * (weight[f] @ x + weight[-1])) / norm[i]
            new = min(max(dual[i] + step, 0.0), limit[i])
            if new != dual[i]:
                change = (new - dual[i]) * y
                weight[f] += change * x
                weight[-1] += change
                dual[i] = new
    return model


def _calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve through held-out margins, by Newton steps on softened labels."""
    aim = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, line = np.c_[margins, np.ones(len(margins))], np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curve, x.T @ (aim - p) - 1e-6 * line)
        line = line + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(line[0], 0.0)), float(line[1])


def fit_quality_model(features: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """A model for texts given as arrays of distinct buckets, calibrated on folds that take turns in being left out."""
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        return QualityModel(np.zeros(BUCKETS), np.zeros(BUCKETS + 1), 0.0, float(np.log(share / (1 - share))))
    fold = np.empty(len(good), np.int64)
    for kind in (good, ~good):
        fold[kind] = np.arange(kind.sum()) % FOLDS
    left_out = np.zeros(len(good))
    for k in range(FOLDS):
        rest = np.flatnonzero(fold != k)
        if good[rest].all() or not good[rest].any():
            continue
        part = _fit([features[i] for i in rest], good[rest])
        test = np.flatnonzero(fold == k)
        if len(test):
            owner = np.repeat(np.arange(len(test)), [len(features[i]) for i in test])
            left_out[test] = part.margins(owner, np.concatenate([features[i] for i in test]), len(test))
    model = _fit(features, good)
    model.slope, model.shift = _calibrate(left_out, good)
    return model


def train_quality_model(labelled: DataFrame, text: str = "text", good: str = "quality") -> QualityModel:
    """Fit to ``labelled`` texts (1 good, 0 bad), which are a bounded sample: see ``TRAINING_ROWS``.

    Tasks turn texts into features; one task fits the model, and only the model reaches the driver.
    """
    def extract(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                owner, bucket = ngrams(part.column("text"))
                cuts = pa.array(np.searchsorted(owner, np.arange(part.num_rows + 1)), pa.int32())
                yield pa.record_batch({"good": part.column("good"), "features": pa.ListArray.from_arrays(cuts, pa.array(bucket, pa.int32()))})

    def fit(batches):
        features, labels = [], []
        for batch in batches:
            labels.append(batch.column("good").to_numpy(zero_copy_only=False))
            features += [np.array(x.values) for x in batch.column("features")]
        # the order in which rows arrive must not matter
        good = np.concatenate(labels) if labels else np.zeros(0, bool)
        order = sorted(range(len(features)), key=lambda i: (features[i].tobytes(), good[i]))
        model = fit_quality_model([features[i] for i in order], good[order].astype(bool))
        yield pa.record_batch({"scale": pa.array([model.scale.tobytes()]), "weight": pa.array([model.weight.tobytes()]),
                               "slope": pa.array([model.slope]), "shift": pa.array([model.shift])})

    rows = labelled.where(F.col(good).isNotNull()).select((F.col(good) == 1).alias("good"), F.col(text).alias("text"))
    row = (rows.mapInArrow(extract, "good boolean, features array<int>").repartition(1)
           .mapInArrow(fit, "scale binary, weight binary, slope double, shift double").first())
    if row is None:
        return fit_quality_model([], np.zeros(0, bool))
    return QualityModel(np.frombuffer(row.scale), np.frombuffer(row.weight), row.slope, row.shift)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Each row of ``docs`` as struct ``row`` and the ``score`` of its text."""
    def scored(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                owner, bucket = ngrams(part.column("text"))
                yield pa.record_batch({"row": part.column("row"), "score": pa.array(model.scores(model.margins(owner, bucket, part.num_rows)))})

    source = docs.select(whole_row(docs), F.col(text).alias("text"))
    return source.mapInArrow(scored, source.select("row", F.lit(0.0).alias("score")).schema)


def quality_score_report(spark: SparkSession, tables: str) -> DataFrame:
    """Score and verdict of every document; a quarter of the documents lends no label to the training."""
    docs = documents(spark, tables)
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(f"{tables.rstrip('/')}/labels.parquet").select("doc_id", "quality").where(~held_out & F.col("quality").isNotNull())
    sample = hash_sample(labels, TRAINING_ROWS, "doc_id")
    model = train_quality_model(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"))
    scored = score_quality(docs.select("doc_id", "text"), model).select("row.doc_id", "score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
