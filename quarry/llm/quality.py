"""Quality rules: counts of repetition and symbols, and divergence from a language's usual text.

Every document's histogram of character classes and its histogram of common
words are compared, by Jensen-Shannon distance, with the references of each
language; the nearest language counts.  A text must also have a fair share of
its language's common words, which keyword lists lack; a text whose language
is unknown or has no reference must repeat some words of its own instead, unless
its script doesn't set words apart.  References are sums over all documents
of the language.  Texts under a minimum length give histograms too thin to
judge, so only the counting rules apply to them.

Defined results: a null or empty text has no words and fails; repeated rows are
judged alike; an empty table gives an empty result; columns other than text and
language never influence the verdict.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from quarry.llm.common import Words, documents, slices, whole_row, window_hashes
from quarry.session import stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
#: Words a text needs before its histograms are compared.
GUARD_WORDS = 50
COMMON_WORDS = 48
#: Words a language needs to get a reference: enough for a stable histogram.
REFERENCE_WORDS = 5000
#: Counts of common words held at once, which bounds a task's memory with many languages.
_CELLS = 1 << 22
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.48
#: Part of a language's share of common words that a text must have, less twice the chance deviation at its length.
MIN_COMMON_PART = 0.5

#: Without a reference: how often two words of a text are the same, as part of the rate of the reference languages.
MIN_REPEAT_PART = 0.1

VERDICT = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "class_distance double, word_distance double, base_failed boolean, kept boolean")

# character classes: 0 continuation byte (not counted), 1 lower case, 2 upper case, 3 digit,
# 4 white space, 5 sentence punctuation, 6 other ASCII, 7 letters of two bytes, 8 longer characters
_CLASSES = 9
_CLASS = np.full(256, 6, np.int64)
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58] = 1, 2, 3
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_CLASS[[ord(c) for c in ".,;:!?'\"()-"]] = 5
_CLASS[0x80:0xC0], _CLASS[0xC0:0xE0], _CLASS[0xE0:] = 0, 7, 8
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _class_histogram(words: Words) -> np.ndarray:
    doc = np.repeat(np.arange(words.docs), np.diff(words.offsets))
    hist = np.bincount(doc * _CLASSES + _CLASS[words.data], minlength=words.docs * _CLASSES)
    return hist.reshape(words.docs, _CLASSES)[:, 1:]


def _repeated_words(words: Words, hashes: np.ndarray, width: int = REPEAT_WINDOW) -> np.ndarray:
    """Words per document that lie in a window of ``width`` words found twice or more in it."""
    windows = window_hashes(hashes, width)
    start = np.flatnonzero(words.doc[: len(windows)] == words.doc[width - 1 :]) if len(windows) else np.zeros(0, np.int64)
    if not len(start):
        return np.zeros(words.docs, np.int64)
    key = windows[start] ^ (words.doc[start].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    same = np.diff(key[order]) == 0
    repeated = np.zeros(len(start), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    cover = np.zeros(len(words.doc) + 1, np.int64)
    np.add.at(cover, start[repeated], 1)
    np.add.at(cover, start[repeated] + width, -1)
    return np.bincount(words.doc[np.cumsum(cover[:-1]) > 0], minlength=words.docs)


def _duplicate_lines(text: bytes) -> int:
    lines = [x for x in text.split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def _distance(hist: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, from 0 to 1) of every row to one reference."""
    p = hist / np.maximum(hist.sum(axis=1, keepdims=True), 1)
    q = reference / max(reference.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _count_reference_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language: character classes (negative keys) and word hashes, summed over the task's documents."""
    found: dict = {}

    def merged(parts):
        keys, inverse = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return keys, np.bincount(inverse, weights=np.concatenate([n for _, n in parts])).astype(np.int64)

    def rows():
        for language, (classes, parts) in found.items():
            keys, counts = merged(parts)
            n = len(keys) + len(classes)
            yield pa.record_batch({
                "language": pa.array([language] * n, pa.string()),
                "kind": pa.array(np.r_[np.arange(1, len(classes) + 1), np.zeros(len(keys), np.int64)], pa.int32()),
                "word": pa.array(np.r_[np.zeros(len(classes), np.int64), keys.view(np.int64)]),
                "n": pa.array(np.r_[classes, counts]),
            })

    held = 0
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            hashes, classes = words.hashes(), _class_histogram(words)
            languages = np.array([x or "" for x in part.column("language").to_pylist()], object)
            for language in set(languages) - {""}:
                chosen = languages == language
                entry = found.setdefault(language, [np.zeros(_CLASSES - 1, np.int64), []])
                entry[0] = entry[0] + classes[chosen].sum(axis=0)
                keys, counts = np.unique(hashes[chosen[words.doc]], return_counts=True)
                entry[1].append((keys, counts))
                held += len(keys)
            if held > 1_500_000:
                for entry in found.values():
                    entry[1] = [merged(entry[1])]
                held = sum(len(entry[1][0][0]) for entry in found.values())
                if held > 1_000_000:
                    yield from rows()
                    found, held = {}, 0
    yield from rows()


def language_references(docs: DataFrame, text: str = "text", language: str = "lang",
                        common_words: int = COMMON_WORDS, least_words: int = REFERENCE_WORDS) -> list[dict]:
    """Character-class counts and the counts of the most common words, per language, over all documents.

    Languages with fewer than ``least_words`` words and rows without a language are left out.
    """
    parts = stored(
        docs.select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
        .where("language is not null and language <> ''")
        .mapInArrow(_count_reference_parts, "language string, kind int, word long, n long")
        .groupBy("language", "kind", "word").agg(F.sum("n").alias("n")),
        "quality-references",
    )
    totals = parts.groupBy("language", "kind").agg(F.sum("n").alias("total"))
    words = totals.where("kind = 0")
    kept = {r.language: r.total for r in words.where(F.col("total") >= least_words).collect()}
    if not kept:
        return []
    classes = totals.where(F.col("kind").between(1, _CLASSES - 1) & F.col("language").isin(*kept)).collect()
    ranked = Window.partitionBy("language").orderBy(F.desc("n"), "word")
    # a word among the most common has over a hundred-thousandth of its language's words
    floor = F.create_map(*[x for k, v in kept.items() for x in (F.lit(k), F.lit(v * 1e-5))])[F.col("language")]
    common = (parts.where(F.col("language").isin(*kept) & (F.col("kind") == 0)).where(F.col("n") >= floor)
              .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= common_words).collect())
    references = []
    for name in sorted(kept):
        histogram = np.zeros(_CLASSES - 1, np.int64)
        for r in classes:
            if r.language == name:
                histogram[r.kind - 1] = r.total
        own = sorted((r.word, r.n) for r in common if r.language == name)
        references.append({"language": name, "classes": histogram, "words": np.array([w for w, _ in own], np.int64),
                           "counts": np.array([n for _, n in own], np.int64), "total": kept[name]})
    return references


def judge_quality(docs: DataFrame, references: list[dict], text: str = "text", language: str = "lang",
                  max_class_distance: float = MAX_CLASS_DISTANCE, max_word_distance: float = MAX_WORD_DISTANCE,
                  guard_words: int = GUARD_WORDS) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, and its measures and verdict as struct ``quality``."""
    known_languages = pa.array([r["language"] for r in references], pa.string())
    pool = np.unique(np.concatenate([r["words"] for r in references])) if references else np.zeros(0, np.int64)

    def judged(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.record_batch({"row": part.column("row"), "quality": verdicts(part.column("text"), part.column("language"))})

    def nearest(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's smallest distance to a reference, by character classes and by common words, and whether it lacks common words."""
        classes = _class_histogram(words)
        near_class = np.min([_distance(classes, r["classes"]) for r in references], axis=0)
        near_word, lacking = np.ones(words.docs), np.ones(words.docs, bool)
        place = np.minimum(np.searchsorted(pool, hashes.view(np.int64)), max(len(pool) - 1, 0))
        known = pool[place] == hashes.view(np.int64)
        doc, place = words.doc[known], place[known]
        step = max(1, _CELLS // len(pool))
        for a in range(0, words.docs, step):
            b = min(a + step, words.docs)
            low, high = np.searchsorted(doc, [a, b])
            common = np.bincount((doc[low:high] - a) * len(pool) + place[low:high], minlength=(b - a) * len(pool)).reshape(b - a, len(pool))
            for r in references:
                own = common[:, np.searchsorted(pool, r["words"])]
                n, used = words.counts[a:b], own.sum(axis=1)
                rest = n - used
                least = MIN_COMMON_PART * r["counts"].sum() / r["total"]
                lacking[a:b] &= used < least * n - 2 * np.sqrt(least * (1 - least) * n)
                found = _distance(np.c_[own, rest], np.r_[r["counts"], r["total"] - r["counts"].sum()])
                near_word[a:b] = np.minimum(near_word[a:b], found)
        return near_class, near_word, lacking

    def without_common(words: Words, hashes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Which of the chosen texts hardly repeat a word, as random words and keyword lists don't."""
        usual = min(((r["counts"] / r["total"]) ** 2).sum() for r in references)
        classes = _class_histogram(words)
        spaced = 2 * classes[:, -1] < classes.sum(axis=1)
        out = np.zeros(words.docs, bool)
        for d in np.flatnonzero(chosen & spaced):
            n = int(words.counts[d])
            _, counts = np.unique(hashes[words.first_word[d] : words.first_word[d + 1]], return_counts=True)
            out[d] = (counts * (counts - 1)).sum() < MIN_REPEAT_PART * usual * n * (n - 1)
        return out

    def verdicts(texts: pa.Array, languages: pa.Array) -> pa.Array:
        words = Words(texts)
        hashes = words.hashes()
        n = words.counts
        repeated = _repeated_words(words, hashes)
        raw = words.data.tobytes()
        cuts = words.offsets.tolist()
        lines = np.array([_duplicate_lines(raw[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], np.int64)
        chars = words.per_doc(words.word_byte & (_CLASS[words.data] != 0))
        near_class, near_word, lacking = np.zeros(words.docs), np.zeros(words.docs), np.zeros(words.docs, bool)
        if references:
            near_class, near_word, lacking = nearest(words, hashes)
        failed = (n < MIN_WORDS) | (100 * repeated > MAX_REPEAT_PERCENT * n)
        long, known = n >= guard_words, pc.is_in(languages, value_set=known_languages).to_numpy(zero_copy_only=False)
        strange = long & known & ((near_class > max_class_distance) | (near_word > max_word_distance) | lacking)
        if references:
            strange |= without_common(words, hashes, long & ~known)
        values = {"n_words": n, "word_chars": chars, "n_symbols": words.per_doc(_SYMBOL[words.data]), "n_dup_lines": lines,
                  "n_repeat_words": repeated, "class_distance": near_class, "word_distance": near_word,
                  "base_failed": failed, "kept": ~failed & ~strange}
        return pa.StructArray.from_arrays([pa.array(v) for v in values.values()], names=list(values))

    source = docs.select(whole_row(docs), F.col(text).alias("text"), F.col(language).cast("string").alias("language"))
    return source.mapInArrow(judged, StructType([source.schema["row"], StructField("quality", StructType.fromDDL(VERDICT))]))


def quality_report(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = documents(spark, tables)
    judged = judge_quality(docs.select("doc_id", "text", "lang"), language_references(docs))
    return judged.select("row.doc_id", "quality.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")
