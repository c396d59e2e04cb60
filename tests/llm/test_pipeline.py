"""The corpus pipeline stage by stage on small made-up documents, odd rows included."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from quarry.llm import simhash
from quarry.session import stored

# columns that the operators use as names themselves
SCHEMA = "doc_id long, text string, lang string, source string, row string, key long, size int, h long, copies int, length int, part int, spans string"


def _text(seed: int, n: int = 80) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), rng.integers(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    texts = {i: _text(i) for i in range(20)}
    texts |= {20: texts[3], 21: texts[3], 22: texts[4] + " call +1 (939) 555-6242 or a.b@example.org", 23: "short", 24: "again and again " * 40,
              25: None, 26: "", 27: _text(27, 9000)}
    rows = [(i, t, "en" if i % 3 else None, f"s{i % 2}" if i % 7 else None) for i, t in texts.items()]
    # a repeated row, one id with two texts, rows without an id
    rows += [rows[5], (6, _text(100), None, None), (None, _text(101), "en", "s1"), (None, _text(102), None, "s0")]
    folder = tmp_path_factory.mktemp("tables")
    spark.createDataFrame([(*r, "x", 1, 2, 3, 4, 5, None, "y") for r in rows], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_stages_keep_columns_and_clean_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "test-stage")
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
        kept[name] = docs.select("doc_id", "text").collect()
    clean = [*range(20), 5, 6, 20, 21, 22, 27, None, None]
    assert Counter(r.doc_id for r in kept["quality rules"]) == Counter(clean)
    single = Counter(r.doc_id for r in kept["near-duplicates"])
    # the copies and the repeated row go; the second text of id 6 and the rows without an id stay
    assert single - Counter({22: 1}) == Counter([*range(20), 6, 27, None, None])
    hidden = [r.text for r in kept["personal data"] if r.doc_id == 22]
    assert all(t.endswith("call [PHONE] or [EMAIL]") for t in hidden)
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, tables).collect()
    assert Counter(r.doc_id for r in placed if r.piece == 0) == Counter(r.doc_id for r in kept["source mixing"])


def test_empty_table_gives_empty_result(spark, tables, tmp_path):
    spark.read.parquet(f"{tables}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_a_row_with_an_id_stands_for_its_group(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (None, "e f g h"), (None, "e f g h")], "doc_id long, text string")
    assert sorted(map(tuple, simhash.keep_one_per_group(docs).collect()), key=str) == [(7, "a b c d"), (None, "e f g h")]
