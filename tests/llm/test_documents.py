"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import licences, mixing, packing, pii, quality, simhash, substrings
from quarry.session import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
BASE = " ".join(f"w{i * 7919 % 1000}" for i in range(90))
# made-up texts: copies, near copies, shared passages, blanks, exotic white space, one long word
TEXTS = [
    BASE, BASE, BASE + " tail", "x " + BASE[: len(BASE) // 2] + " other ending here", None, "", " \n\t ", "one", "one two",
    "A B c d", "é" * 5000, "a b c d e " * 40, "same line\nsame line\n\nother line", "y" * 30_000 + " end",
    " ".join(f"v{i}" for i in range(34)), " ".join(f"v{i}" for i in range(36)),
]


@pytest.fixture(scope="module")
def docs(spark):
    # a repeated row, and columns whose names the operators use themselves
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, i, "x") for i, t in enumerate(TEXTS)]
    rows.append(rows[2])
    schema = "doc_id long, text string, lang string, source string, size long, row string"
    return stored(spark.createDataFrame(rows, schema), "test-documents")


@pytest.fixture(scope="module")
def rows(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("doc_id < 0")


def test_quality_measures(docs, rows, nothing):
    def expected(text):
        w = WORD.findall(text)
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
                len(w) < 10 or 100 * len(covered) > 20 * len(w))

    judged = quality.judge_quality(docs, quality.language_references(docs)).select(
        "row.doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols", "quality.n_dup_lines", "quality.n_repeat_words", "quality.base_failed")
    assert Counter(map(tuple, judged.collect())) == Counter((i, *expected(t)) for i, t in rows)
    assert quality.judge_quality(nothing, quality.language_references(nothing)).count() == 0


def _prose(letters: str, seed: int, n: int = 200) -> str:
    """Made-up text in which a few words are common, as in any language."""
    rng = np.random.default_rng(seed)
    word = lambda r: "".join(r.choice(list(letters), r.integers(3, 9)))
    common = [word(np.random.default_rng(k)) for k in range(30)]
    return " ".join(common[rng.integers(30)] if rng.random() < 0.4 else word(rng) for _ in range(n))


def test_rare_languages_are_not_judged_by_others(spark):
    latin, cyrillic, greek = "abcdefghijklmnopqrstuvwxyz", "абвгдежзийклмнопрстуфхцчшщыэюя", "αβγδεζηθικλμνξοπρστυφχψω"
    # Russian has under 0.2 % of the words; Greek has too few for a reference, or no language at all
    rows = [(1000 + i, _prose(cyrillic, i), "ru") for i in range(30)]
    rows += [(2000, _prose(greek, 1), "el"), (2001, _prose(greek, 2), None), (2002, _prose(greek, 3), "en")]
    english = spark.range(160).select(F.col("id"), F.lit(_prose(latin, 1, 20_000)), F.lit("en"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").union(english)
    references = quality.language_references(docs)
    assert [r["language"] for r in references] == ["en", "ru"]
    dropped = quality.judge_quality(docs, references).where("not quality.kept").select("row.doc_id").collect()
    assert [r.doc_id for r in dropped] == [2002]


def test_texts_without_common_words_fail(spark):
    texts = [_prose("abcdefghijklmnopqrstuvwxyz", i, 100 + 20 * i) for i in range(40)]
    common = {w for w, _ in Counter(" ".join(texts).split()).most_common(30)}
    stripped = [" ".join(w for w in t.split() if w not in common) for t in texts]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    lists = spark.createDataFrame([(i, t, "en") for i, t in enumerate(stripped)], docs.schema)
    references = quality.language_references(docs)
    assert quality.judge_quality(docs, references).where("quality.kept").count() == len(texts)
    assert quality.judge_quality(lists, references).where("quality.kept").count() == 0


def test_repeated_passages(docs, rows, nothing):
    words = [(i, WORD.findall(t)) for i, t in rows]
    seen = Counter(tuple(w[k : k + 35]) for _, w in words for k in range(len(w) - 34))
    want = Counter()
    for i, w in words:
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1 for j in range(35)}
        want[(i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))] += 1
    assert Counter(map(tuple, substrings.remove_repeated_passages(docs).collect())) == want
    assert substrings.remove_repeated_passages(nothing).count() == 0


@pytest.mark.parametrize("limit", [0, 500])
def test_repeated_windows_of_crowded_anchors(docs, limit):
    keyed = docs.select(F.col("doc_id").alias("doc"), "text")
    found = {(r.doc, r.first + k) for r in substrings.repeated_windows(keyed, shard_segments=limit).collect() for k in range(r.windows)}
    words = [(r.doc, WORD.findall(r.text or "")) for r in keyed.collect()]
    seen = Counter(tuple(w[k : k + 35]) for _, w in words for k in range(len(w) - 34))
    assert found == {(i, k) for i, w in words for k in range(len(w) - 34) if seen[tuple(w[k : k + 35])] > 1}


def test_suffix_automaton():
    texts = [b"a b c d".split(), b"x b c y".split(), b"b c b c".split()]
    automaton = substrings.SuffixAutomaton(texts)
    for i, t in enumerate(texts):
        others = [b" " + b" ".join(o) + b" " for j, o in enumerate(texts) if j != i]
        want = [max(n for n in range(k + 2) if n == 0 or any(b" " + b" ".join(t[k + 1 - n : k + 1]) + b" " in o for o in others)) for k in range(len(t))]
        assert automaton.matches(t, i) == want


def test_simhash_groups(docs, rows, nothing):
    def fingerprint(text):
        w = WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text))
        h = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))] if w else [0]
        return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))

    prints = [(i, fingerprint(t)) for i, t in rows]
    group = {i: i for i, _ in prints}
    for _ in prints:
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 2:
                    group[i] = group[j] = min(group[i], group[j])
    got = simhash.near_duplicate_groups(docs).collect()
    assert Counter((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got) == Counter((i, f, group[i]) for i, f in prints)
    assert sorted(r.doc_id for r in simhash.keep_one_per_group(docs).collect()) == sorted(set(group.values()))
    assert simhash.near_duplicate_groups(nothing).count() == 0


def test_masks_cover_every_pair_of_bits():
    masks = simhash.covering_masks(2)
    assert all(any(not m & (1 << a | 1 << b) for m in masks) for a in range(64) for b in range(a + 1))


def test_wide_buckets_lose_no_link():
    rng = np.random.default_rng(1)
    values = np.unique(rng.integers(0, 1 << 14, 3000).astype(np.uint64))
    a, b = simhash._bucket_links(values, np.zeros(len(values), np.int64), 2)
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 2
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist(), strict=True)} == {frozenset(p) for p in np.argwhere(np.triu(near, 1)).tolist()}


def test_mix_reaches_targets(spark, nothing):
    rows = [(i, " ".join(["w"] * (1 + i % 7)), [None, "b", "a"][min(i % 6, 2)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = mixing._sized(docs, "text", "source", "doc_id")
    limits = {r.key: r for r in mixing._thresholds(sized).collect()}
    sizes = {k: r.source_size for k, r in limits.items()}
    # weights by name, null last; capped sources leave their excess to the others
    weight, target, budget, free = {"=a": 3, "=b": 1, "null": 2}, {}, 1.5 * sum(sizes.values()), set(sizes)
    while True:
        share = {k: (budget - sum(target.values())) * weight[k] / sum(weight[x] for x in free) for k in free}
        over = {k for k in free if share[k] > 2 * sizes[k]}
        if not over:
            break
        target |= {k: 2 * sizes[k] for k in over}
        free -= over
    target |= share
    taken = defaultdict(int)
    for r in mixing.mix_sources(docs).collect():
        taken["null" if r.source is None else f"={r.source}"] += len(r.text.split())
    for k, r in limits.items():
        assert r.target == pytest.approx(target[k])
        assert abs(taken[k] - target[k]) <= 7
    assert mixing.mix_sources(nothing).count() == 0


def test_packing_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    want = Counter()
    for i, text in rows:
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 2048):
            want[(i, k // 2048, k, len(ids[k : k + 2048]), zlib.crc32(ids[k : k + 2048].tobytes()))] += 1
    got = packing.pack_documents(docs).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    places = defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and sum(own[-1]) <= 2048 and all(a[0] + a[1] == b[0] for a, b in zip(own, own[1:], strict=False))
    assert packing.pack_documents(nothing).count() == 0


def test_word_encoder_matches_the_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    texts = ["It's GREAT, isn't it?!", "Éa. été... <|endoftext|>x", "ΣΑΣ é. 12,5% a.b.c (x). y).", "", "ß ĳ İstanbul x", "<|EndOfText|> a;b ;;"]
    for text, ids in zip(texts, encoder.encode([t.encode() for t in texts]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_learnt_once_whatever_symbols_end_them():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as f:
        encoder = packing.WordEncoder(f.read())
    texts = ["abc abc### ABC) straß&&& don't$", None, "", "abc."]
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
    assert set(encoder.known) == {x.encode() for x in ("abc", "###", ")", "straß", "&&&", "don't", "$", ".")}


def test_plan_uses_every_piece_once():
    counts = {2048: 2, 1500: 3, 548: 2, 300: 4, 248: 2, 1000: 5, 48: 1, 7: 600, 1: 3}
    used = Counter()
    for lengths, times in packing.plan_patterns(counts):
        assert sum(lengths) <= 2048
        for x in lengths:
            used[x] += times
    assert used == counts


def test_personal_data_spans(spark):
    # made-up addresses and numbers
    texts = ["a@b.c_d@e.f x+y@h.co.uk., @@a@b.c a@b", "1.2.3.4.5.6.7.8 999.1.1.1.2.3.4.5 0001.02.03.255 256.1.1.1",
             "4111 1111 1111 1111 4111-1111-1111-1111-1 4111  1111 4111111111111111", "+1 (939) 555-6242 +12345678 ++12 34 567 89.", "é😀 a@b.c",
             None, "", "1" * 20_000 + "." + "a" * 20_000 + " " + "1 " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = {0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", 2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind, value):
        digits = [int(c) for c in value if c.isdigit() and c.isascii()]
        if kind == 1:
            return all(int(x) <= 255 for x in value.split("."))
        if kind == 2:
            return 12 <= len(digits) <= 19 and sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15

    found = pii.select_spans(pii.find_candidates(docs), pii.train_selector(pii.find_candidates(docs)))
    for r in found.collect():
        text = texts[r.row.doc_id] or ""
        want = sorted((m.start(), k, m.end()) for k, p in patterns.items() if k != 0 or len(text) < 10_000 for m in re.finditer(p, text) if valid(k, m[0]))
        assert [tuple(s) for s in r.base] == want
        assert set(want) <= {tuple(s) for s in r.spans}
    clean = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert clean[4] == "é😀 [EMAIL]" and clean[5] is None and clean[6] == ""


def test_overlapping_spans_leave_nothing_in_the_text(spark):
    # made-up contact lines: the address starts inside the phone number
    texts = ["+1 555 123 4567 4you@mail.com", "call +1 555 123 4567 4you@mail.com or a@b.org now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in pii.redact(docs).collect()} == {0: "[PHONE]", 1: "call [PHONE] or [EMAIL] now"}


def test_chosen_passwords_are_secrets(spark):
    # made-up credentials
    wanted = {0: ('password = "hunter2"', "hunter2"), 1: ("password: P@ssw0rd!2024", "P@ssw0rd!2024"), 2: ('token = "correcthorsebatterystaple"', "correcthorsebatterystaple"),
              3: ("'secret': 'two words'", "two words")}
    rows = [(i, t) for i, (t, _) in wanted.items()]
    # hexadecimal tokens and plain numbers for the trees to learn from
    rows += [(10 + i, f'x token = "{hashlib.sha1(str(i).encode()).hexdigest()}" y') for i in range(60)]
    rows += [(100 + i, f"order {hashlib.sha1(str(i).encode()).hexdigest()[:12 + i % 20]}1 came") for i in range(60)]
    found = pii.find_candidates(spark.createDataFrame(rows, "doc_id long, text string"))
    proposed = {r.row.doc_id: [r.row.text[c.start : c.end] for c in r.candidates] for r in found.where("row.doc_id < 10").collect()}
    assert proposed == {i: [value] for i, (_, value) in wanted.items()}
    chosen = pii.select_spans(found, pii.train_selector(found)).collect()
    assert {r.row.doc_id for r in chosen if r.spans} == {*wanted, *range(10, 70)}


def test_common_local_phone_numbers_are_redacted(spark):
    # all numbers, keys and texts are made up for the test
    rng = random.Random(1)
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    token = "ghp_" + "".join(rng.choice("abcdefghijkLMNOPQRSTUV0123456789") for _ in range(36))
    texts = [f"You can reach us at {number()} tomorrow." for _ in range(300)] + [f"Please call {number()} now." for _ in range(50)]
    texts += [f"token = {rng.getrandbits(160):040x}" for _ in range(50)] + [f"see section-{i}-of-chapter-{i}-b for more" for i in range(200)]
    cases = {f"use {token} here": "use [SECRET] here", "order number AB-2024-000123-XY shipped": None, "order 555-123-4567": None,
             "x" * 90 + "-1": None, "phone: 939-555-1234": "phone: [LOCAL_PHONE]"}
    docs = spark.createDataFrame(list(enumerate([*texts, *cases])), "doc_id long, text string")
    clean = [r.text for r in pii.redact(docs).orderBy("doc_id").collect()]
    assert all(t.endswith("[LOCAL_PHONE] tomorrow.") or t.endswith("[LOCAL_PHONE] now.") for t in clean[:350])
    assert clean[len(texts):] == [want or text for text, want in cases.items()]


def test_long_words_that_differ_far_in_keep_apart(spark):
    shared = " ".join(f"w{i}" for i in range(34))
    long = ["a" * 4096 + "b" + "c" * 5000, "b" + "a" * 4095 + "a" + "c" * 5000]
    docs = spark.createDataFrame([(i, f"{shared} {w}", "en") for i, w in enumerate(long)], "doc_id long, text string, lang string")
    assert [r.n_removed for r in substrings.remove_repeated_passages(docs).collect()] == [0, 0]
    five = spark.createDataFrame([(0, f"x y z v {long[0]} x y z v {long[1]} end of text", "en")], docs.schema)
    assert quality.judge_quality(five, []).first().quality.n_repeat_words == 0


def test_texts_without_a_language_are_judged(spark):
    rng = random.Random(2)
    common = "the of and to in is that it for was".split()
    natural = lambda: " ".join(rng.choice(common) if rng.random() < 0.5 else f"n{rng.randint(0, 3000)}" for _ in range(200))
    junk = " ".join("".join(rng.choice("abcdefghijkl") for _ in range(6)) for _ in range(200))
    foreign = " ".join(rng.choice(["и", "в", "не", "на"]) if rng.random() < 0.4 else f"слово{rng.randint(0, 3000)}" for _ in range(200))
    schema = "doc_id long, text string, lang string"
    references = quality.language_references(spark.createDataFrame([(i, natural(), "en") for i in range(60)], schema))
    rows = [(i, text, lang) for i, (text, lang) in enumerate((t, x) for t in (junk, natural(), foreign) for x in (None, "xx"))]
    kept = [r.quality.kept for r in quality.judge_quality(spark.createDataFrame(rows, schema), references).collect()]
    assert kept == [False] * 2 + [True] * 4


def test_licence_notices(spark, nothing):
    texts = ["Text.\nLicensed under the Apache License, Version 2.0.", "Released under the MIT License.", "He got permission to drive.", None, "",
             "This work is licensed under CC BY-NC 4.0.", "Licensed under the Private Foo License of the Bar public"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licences.scan_licences(docs).collect()}
    assert {0: "apache", 1: "mit", 5: "cc-by-nc"}.items() <= found.items() and not {2, 3, 4} & set(found)
    assert found.get(6, "unknown") == "unknown"
    assert licences.scan_licences(nothing).count() == 0


def test_short_licence_notices(spark):
    texts = {"All rights reserved.": "proprietary", "SPDX-License-Identifier: MIT": "mit", "// SPDX-License-Identifier: Apache-2.0": "apache",
             "SPDX-License-Identifier: ISC": "isc", "SPDX-License-Identifier: Foo-1.0": "unknown", "He got permission to drive.": None}
    docs = spark.createDataFrame(list(texts.items()), "text string, family string").withColumn("doc_id", F.col("text"))
    assert {r.doc_id: r.family for r in licences.scan_licences(docs).collect()} == {t: f for t, f in texts.items() if f}


GPL_HEADER = """\
This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>."""


def test_wrapped_licence_notices(spark):
    marked = "\n".join(f"# {line}".rstrip() for line in GPL_HEADER.split("\n"))
    texts = {1: GPL_HEADER, 2: f"{marked}\n\nimport os\n", 3: "/*\n * " + GPL_HEADER.replace("\n", "\r\n * ") + "\r\n */\r\nint x;",
             4: "Released under the MIT License\nAll rights reserved"}
    found = licences.scan_licences(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(1, "gpl"), (2, "gpl"), (3, "gpl"), (4, "mit"), (4, "proprietary")]


def test_hash_of_kept_text_is_utf8(docs):
    kept = substrings.remove_repeated_passages(docs).where("doc_id = 9").select("kept", F.sha2("kept", 256).alias("h")).first()
    assert kept.h == hashlib.sha256(kept.kept.encode()).hexdigest()
