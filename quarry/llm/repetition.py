"""Find periodic runs of words in each document, and collapse them, by recompression.

A run repeats its first words: "a b c a b c a b" has period 3.  The words of
many documents form one sequence, which is compressed level by level: equal
neighbours become blocks, then pairs of neighbours become one symbol, until a
document is a single symbol.  Equal passages are compressed alike except near
their ends, so the length of the passage that two places have in common is
found with a few comparisons per level.

Every run of period p covers two neighbouring multiples of p.  So only places
that are neighbouring multiples and hold the same word need to be extended to
both sides: about n log n pairs for n words, of which few hold equal words.

Defined results: a null or blank text has no words and no run; copies of a row
are handled alike, each by itself; a very long text is one task's work but is
never cut; an empty table gives an empty result; other columns take no part.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Words, mix, slices

#: Words a run has at least.
MIN_RUN_WORDS = 12
#: Pairs of places that are extended together, which bounds a task's memory.
_PAIRS = 1 << 18


@dataclass
class Level:
    """One step of the compression: each symbol's parent in the next level, and each parent's first symbol."""

    symbols: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool

    def aligned(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether a symbol of the next level starts at both places."""
        return (self.first[self.parent[a]] == a) & (self.first[self.parent[b]] == b)

    def advance(self, a: np.ndarray, b: np.ndarray, back: bool) -> tuple[np.ndarray, np.ndarray]:
        """Move both places over the next symbol, or over the shorter of two blocks, where these are equal."""
        x, y = (a - 1, b - 1) if back else (a, b)
        step = (self.symbols[x] == self.symbols[y]).astype(np.int64)
        if self.blocks:
            p, q = self.parent[x], self.parent[y]
            step *= np.minimum(a - self.first[p], b - self.first[q]) if back else np.minimum(self.first[p + 1] - a, self.first[q + 1] - b)
        return (a - step, b - step) if back else (a + step, b + step)


class RunLengthGrammar:
    """A sequence compressed by blocks and pairs in turn; answers how far two places agree.

    ``symbols`` are small integers; negative ones are unique, stay as they are,
    and must stand at both ends and between texts.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        self.fresh = int(symbols.max(initial=0)) + 1
        self.top, turn = symbols, 0
        while ((self.top[1:] >= 0) & (self.top[:-1] >= 0)).any():
            self._replace(np.r_[True, self.top[1:] != self.top[:-1]], blocks=True)
            left = mix(self.top.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) & np.uint64(1) == 0
            text = self.top >= 0
            self._replace(np.r_[True, ~(left[:-1] & ~left[1:] & text[:-1] & text[1:])], blocks=False)
            turn += 1

    def _replace(self, starts: np.ndarray, blocks: bool) -> None:
        """Give each group of symbols (``starts`` marks their first) a name; equal groups get the same."""
        first = np.flatnonzero(starts)
        if len(first) == len(starts):
            return
        size = np.diff(np.r_[first, len(starts)])
        long = size > 1
        names = self.top[first]
        head = first[long]
        _, name = np.unique((self.top[head] << 32) | (size[long] if blocks else self.top[head + 1]), return_inverse=True)
        names[long] = self.fresh + name
        self.fresh += int(name.max()) + 1
        self.levels.append(Level(self.top, np.cumsum(starts) - 1, np.r_[first, len(starts)], blocks))
        self.top = names

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How many symbols are equal from places a and b on, or before them; a and b differ."""
        origin, who, ended = a, np.arange(len(a)), []
        for level in self.levels:
            inside = np.flatnonzero(~level.aligned(a, b))
            a, b = a.copy(), b.copy()
            a[inside], b[inside] = level.advance(a[inside], b[inside], back)
            on = np.ones(len(a), bool)
            on[inside] = level.aligned(a[inside], b[inside])
            ended.append((who[~on], a[~on], b[~on]))
            who, a, b = who[on], level.parent[a[on]], level.parent[b[on]]
        side, step = (1, -1) if back else (0, 1)
        while (same := self.top[a - side] == self.top[b - side]).any():
            a, b = a + step * same, b + step * same
        for level, (more, c, d) in zip(reversed(self.levels), reversed(ended), strict=True):
            a, b = level.advance(level.first[a], level.first[b], back)
            who, a, b = np.r_[who, more], np.r_[a, c], np.r_[b, d]
        out = np.empty(len(origin), np.int64)
        out[who] = a
        return np.abs(out - origin)


def _equal_multiples(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places v and periods p, up to half the text, where v and v - p are multiples of p and hold equal words.

    Small periods are taken one by one; larger ones have few multiples, which are taken one by one instead.
    """
    n, places, periods = len(words), [], []
    root = int(np.sqrt(n))
    for p in range(1, min(root, n // 2) + 1):
        grid = words[::p]
        k = np.flatnonzero(grid[1:] == grid[:-1]) + 1
        places.append(k * p)
        periods.append(np.full(len(k), p))
    for k in range(1, n // (root + 1) + 1):
        p = np.arange(root + 1, min(n // 2, (n - 1) // k) + 1)
        p = p[words[p * k] == words[p * (k - 1)]]
        places.append(p * k)
        periods.append(p)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *places]), np.concatenate([none, *periods])


def find_runs(words: Words, min_words: int = MIN_RUN_WORDS) -> np.ndarray:
    """Rows of (document, start, length, period), sorted, for all maximal runs of a slice of documents."""
    runs = np.zeros((0, 4), np.int64)
    if not len(words.starts):
        return runs
    _, ids = np.unique(words.hashes(), return_inverse=True)
    # a separator before every document and one at the end
    text = np.full(len(ids) + words.docs + 1, -1, np.int64)
    text[np.arange(len(ids)) + words.doc + 1] = ids
    gaps = np.flatnonzero(text < 0)
    text[gaps] = -1 - np.arange(len(gaps))
    begin = words.first_word[:-1] + np.arange(words.docs) + 1
    places, periods = [], []
    for d in np.flatnonzero(words.counts >= min_words):
        v, p = _equal_multiples(text[begin[d] : begin[d] + words.counts[d]])
        places.append(v + begin[d])
        periods.append(p)
    if not places:
        return runs
    v, p = np.concatenate(places), np.concatenate(periods)
    # a run of period 2 or more has another pair of equal words beside this one
    beside = (p == 1) | (text[v - 1] == text[v - p - 1]) | (text[v + 1] == text[v - p + 1])
    v, p = v[beside], p[beside]
    if not len(v):
        return runs
    grammar, found = RunLengthGrammar(text), []
    for k in range(0, len(v), _PAIRS):
        b, q = v[k : k + _PAIRS], p[k : k + _PAIRS]
        start = b - q - grammar.common(b - q, b, back=True)
        length = b + grammar.common(b - q, b) - start
        good = length >= np.maximum(min_words, 2 * q)
        found.append(np.unique(np.c_[start, length, q][good], axis=0))
    start, length, period = np.unique(np.concatenate(found), axis=0).T
    # the same stretch also repeats with multiples of its smallest period
    least = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][: len(start)]
    doc = np.searchsorted(begin, start, side="right") - 1
    runs = np.c_[doc, start - begin[doc], length, period][least]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def collapse_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """``doc_id``, the document's ``runs`` (start, length and period in words) and its ``collapsed`` text.

    Of every run only the first period stays; the words left are joined by single spaces.
    """
    def collapsed(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                words = Words(part.column("text"))
                runs = find_runs(words, min_words)
                doc, start, length, period = runs.T
                cover = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(cover, words.first_word[doc] + start + period, 1)
                np.add.at(cover, words.first_word[doc] + start + length, -1)
                gone = np.cumsum(cover[:-1]) > 0
                data, texts = words.data.tobytes(), []
                for d in range(words.docs):
                    a, b = words.first_word[d], words.first_word[d + 1]
                    said = data[words.offsets[d] : words.offsets[d + 1]].split()
                    texts.append(b" ".join([said[i] for i in np.flatnonzero(~gone[a:b])] if gone[a:b].any() else said))
                items = pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], names=["start", "length", "period"])
                yield pa.record_batch({"doc_id": part.column("doc_id"),
                                       "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, np.arange(words.docs + 1)), pa.int32()), items),
                                       "collapsed": pa.array(texts, pa.binary()).cast(pa.string())})

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(collapsed, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def _longest(runs: str) -> Column:
    """The longest run; of equally long ones the first, and then the one of the smallest period."""
    order = F.array_min(F.transform(runs, lambda r: F.struct((-r["length"]).alias("length"), r["start"].alias("start"), r["period"].alias("period"))))
    return order


def run_report(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest one, and checksums of all runs and of the collapsed text, for every document."""
    found = collapse_runs(docs).withColumn("longest", _longest("runs"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    length = -F.col("longest.length")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        F.col("longest.period").alias("period"), F.floor(1000 * length / F.col("longest.period")).cast("long").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
