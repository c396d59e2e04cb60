"""Vector search, chat formatting and language identification on small made-up inputs."""

import hashlib

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import chat, language, topk


def test_top_vectors_are_exact(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(600, 8)).round(2)
    x[100:300] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.search_top(vectors, F.col("vec_id") % 20 == 0).collect()}
    v = np.floor(64 * x).astype(int)
    want = {}
    for q in range(0, 600, 20):
        order = sorted((-int(v[i] @ v[q]), i) for i in range(600) if i != q)[:20]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(order)}
    assert got == want
    assert topk.search_top(vectors.where("vec_id < 0"), F.lit(True)).count() == 0


def test_long_vectors_with_many_ties(spark):
    # distances near zero carry the rounding of the squared length
    rng = np.random.default_rng(5)
    v = (rng.integers(-3, 4, size=(400, 24)) + rng.integers(-900_000, 900_000, size=(6, 24))[rng.integers(0, 6, 400)]).astype(np.int64)
    v[::3] = v[0]
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, v array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.search_top(vectors, F.col("vec_id") % 7 == 0, top=5).collect()}
    want = {}
    for q in range(0, 400, 7):
        order = sorted((-int(v[i] @ v[q]), i) for i in range(400) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(order)}
    assert got == want


def test_scores_beyond_double_precision_and_other_sizes(spark):
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in rng.integers(-10**7, 10**7, size=5)]) for i in range(200)] + [(500, [1e9] * 5), (501, [1e300] * 5)]
    rows += [(i, [float(i), 1.0]) for i in range(1000, 1005)]
    vectors = topk.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.search_top(vectors, F.col("vec_id") % 50 == 0, top=3).collect()}
    whole = {i: [int(64 * x) for x in v] for i, v in rows if max(v) < 1e9}
    want = {}
    for q in (0, 50, 100, 150, 1000):
        scores = sorted((-sum(a * b for a, b in zip(v, whole[q], strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(scores[:3])}
    assert max(abs(s) for _, s in want.values()) > 2**53
    assert got == want


def test_many_small_shards_and_query_blocks(spark, monkeypatch):
    monkeypatch.setattr(topk, "SHARD_ROWS", 50)
    monkeypatch.setattr(topk, "QUERY_ROWS", 10)
    rng = np.random.default_rng(9)
    v = (np.eye(8)[np.arange(800) % 8] * 1000 + rng.integers(-9, 9, size=(800, 8))).astype(np.int64)
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, v array<long>")
    got = {(r.query_id, r.rank): (r.vec_id, r.score) for r in topk.search_top(vectors, F.col("vec_id") % 5 == 0, top=4).collect()}
    want = {}
    for q in range(0, 800, 5):
        order = sorted((-int(v[i] @ v[q]), i) for i in range(800) if i != q)[:4]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(order)}
    assert got == want


def test_chat_round_trip(spark):
    # made-up turns; some look like the template's own marks
    texts = ["</s>[INST] ok [/INST]", "<\\s> <\\/s> <\\\\/s>", "[ROLE x\n] [/ROLE]", "", "plain\ntext", "[INST", "<s>"]
    for role in ("user", "assistant", "system", "", "a\\n\nb", "[ROLE "):
        transcript = "".join(chat.format_turn(role, t) for t in texts)
        assert list(chat.parse_turns(transcript)) == [(role, t) for t in texts]
    rows = [(1, 0, "user", "a", 0), (1, 1, "assistant", "b", 0), (1, 2, "user", None, 0), (1, 3, "assistant", "cc", 0), (2, 0, None, "z", 0), (None, None, "user", "q", 0)]
    examples = chat.expand_examples(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, start long"))
    written = sorted(chat.write_out_examples(examples).collect(), key=lambda r: r.example)
    assert [(r.context, r.reply) for r in written] == [("[INST] a [/INST]", "b</s>"), ("[INST] a [/INST]b</s>[INST]  [/INST]", "cc</s>")]
    digests = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    assert digests[1].n_turns == 4 and digests[1].loss_chars == 3 and digests[2].n_examples == 0 and digests[None].n_turns == 1
    assert chat.conversation_digests(chat.expand_examples(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


def test_digests_are_those_of_the_turns(spark, small):
    turns = spark.read.parquet(f"{small}/conversations.parquet")
    conversations = {}
    for r in sorted(turns.collect(), key=lambda r: (r.conv_id, r.turn is not None, r.turn or 0, r.role or "", r.text or "")):
        conversations.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    found = chat.conversation_digests(chat.expand_examples(turns)).collect()
    assert len(found) == len(conversations)
    for r in found:
        said = conversations[r.conv_id]
        replies = [t for role, t in said if role == "assistant"]
        sizes = np.cumsum([len(chat.format_turn(*t)) for t in said])
        ends = [s for s, (role, _) in zip(sizes, said, strict=True) if role == "assistant"] + ([sizes[-1]] if said[-1][0] != "assistant" else [])
        assert (r.n_turns, r.n_examples, r.loss_chars, r.formatted_chars) == (len(said), len(replies), len("".join(replies)), sum(ends))
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for role, t in said).encode()).hexdigest()
        assert r.loss_sha256 == hashlib.sha256("".join(replies).encode()).hexdigest()


def test_language_accuracy_on_held_out_documents(small, spark):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = language.language_report(spark, small).join(docs.select("doc_id", "lang"), "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, total = found.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.95 * total


def test_language_of_odd_texts(spark):
    rows = [(i, t, x) for i, (t, x) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("", None), ("123 !", "de")] * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs, F.lit(True))
    got = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_language(docs, model).collect()}
    assert [got[i][0] for i in range(5)] == ["en", "de", "und", "und", "und"] and got[2][1] == 0
    repeated = language.fit_languages(docs.union(docs.where("doc_id = 0")), F.lit(True))
    assert np.array_equal(repeated.centroids, model.centroids)
    empty = language.fit_languages(docs, F.lit(False))
    assert {r.lang_pred for r in language.identify_language(docs, empty).collect()} == {"und"}
