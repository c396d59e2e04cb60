"""Periodic runs against a plain search, and odd inputs."""

import random

import pyarrow as pa

from quarry.llm.common import Words
from quarry.llm.repetition import collapse_runs, find_runs, run_report


def runs_by_hand(words, least):
    """Start, length and period of all maximal runs, by comparing words a period apart."""
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            j = i
            while j + p < len(words) and words[j] == words[j + p]:
                j += 1
            if j > i and j + p - i >= max(least, 2 * p):
                found.setdefault((i, j + p - i), p)
            i = j + 1
    return sorted(((start, length, p) for (start, length), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search():
    rng = random.Random(5)
    for _ in range(300):
        texts = []
        for _ in range(rng.randint(1, 5)):
            words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))]
            start, period = rng.randint(0, 30), rng.randint(1, 9)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
            texts.append(words)
        least = rng.choice([2, 12])
        found = find_runs(Words(pa.array([" ".join(t) for t in texts])), least).tolist()
        for d, words in enumerate(texts):
            assert [tuple(r[1:]) for r in found if r[0] == d] == runs_by_hand(words, least)


def test_collapsed_text_keeps_one_period(spark):
    looped = "start " + "one two three " * 6 + "end"
    odd = [(1, looped), (2, None), (3, ""), (4, "a " * 12), (4, "a " * 12), (5, "a " * 11), (None, "x y " * 6)]
    rows = collapse_runs(spark.createDataFrame(odd, "doc_id long, text string")).collect()
    by_id = {r.doc_id: (r.collapsed, [tuple(x) for x in r.runs]) for r in rows}
    assert len(rows) == 7
    assert by_id == {1: ("start one two three end", [(1, 18, 3)]), 2: ("", []), 3: ("", []), 4: ("a", [(0, 12, 1)]),
                     5: (" ".join("a" * 11), []), None: ("x y", [(0, 12, 2)])}


def test_report_of_the_longest_run(spark):
    text = "a b " * 6 + "- " + "c d e " * 4 + "- " + "f " * 12
    docs = spark.createDataFrame([(1, text, 7), (2, "no run", 8)], "doc_id long, text string, runs int")
    first, second = run_report(docs).orderBy("doc_id").collect()
    assert (first.n_runs, first.start, first.length, first.period, first.exponent_milli) == (3, 0, 12, 2, 6000)
    assert (second.n_runs, second.start, second.length, second.period, second.exponent_milli) == (0, None, None, None, None)
    assert run_report(docs.limit(0)).count() == 0


def test_a_very_long_text_is_searched_whole(spark):
    text = " ".join(str(i) for i in range(60_000)) + " tail" * 30_000
    row = collapse_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(60_000, 30_000, 1)]
    assert row.collapsed.endswith(" 59999 tail")
