"""The trained quality classifier: held-out accuracy, the fit itself, and odd rows."""

import os

import numpy as np
import pyarrow as pa

from quarry.llm.quality_model import BUCKETS, ngrams, quality_score_report, score_quality, train_quality_model


def test_held_out_documents_are_told_apart(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = quality_score_report(spark, folder).where("held_out").join(labels, "doc_id").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    ranked = np.mean([[(g > b) + (g == b) / 2 for b in bad] for g in good])
    assert ranked > 0.97
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_features_are_distinct_per_text():
    texts = ["aa aa aa", "", None, "aa"]
    owner, bucket = ngrams(pa.array(texts))
    assert (owner[1:] * BUCKETS + bucket[1:] > owner[:-1] * BUCKETS + bucket[:-1]).all()
    # word, pair, 3 runs of characters ("aa ", "a a", " aa"), two and three in a row | nothing | nothing | word
    assert np.bincount(owner).tolist() == [7, 1, 1, 1]


def test_odd_rows(spark):
    schema = "doc_id long, text string, quality int, score string"
    rows = [(i, f"fine words number {i}", 1, "x") for i in range(20)] + [(i, f"JUNK!! {i} !!", 0, "x") for i in range(20, 40)] + [(40, "unknown", None, None)]
    labelled = spark.createDataFrame(rows, schema)
    model = train_quality_model(labelled)
    odd = spark.createDataFrame([(None, None, None, None), (1, "", 0, "y"), (2, "fine words", 0, "y"), (2, "fine words", 0, "y"), (3, "JUNK!! " * 50_000, 1, "y")], schema)
    scores = [(r.row.doc_id, r.score) for r in score_quality(odd, model).collect()]
    assert len(scores) == 5 and all(0 <= s <= 1 for _, s in scores)
    assert scores[0][1] == scores[1][1] and scores[2] == scores[3]
    assert scores[2][1] > 0.7 > 0.3 > scores[4][1]
    assert score_quality(odd.limit(0), model).count() == 0
    assert [r.score for r in score_quality(odd, train_quality_model(labelled.limit(0))).collect()] == [0.5] * 5
