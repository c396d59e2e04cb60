"""Remove passages that occur more than once in a corpus, by suffix automata of reference shards.

A passage is repeated if a window of ``width`` words of it also starts anywhere
else, in the same document or another.  Comparing every document with automata
of all others would grow with the square of the corpus, so each window is
routed to the shard where its equals are: its anchor is the eight-word run in
it with the smallest hash, which equal windows share.  Neighbouring windows with
one anchor form a segment.

- A segment that occurs twice as a whole is repeated; counting its hash shows it.
- Segments that share an anchor but differ go to the anchor's shard.  A suffix
  automaton of the shard's distinct segments gives every segment's matching
  statistics against the others, and all spans of ``width`` words or more go.
- An anchor with very many different segments (the edges of a passage that a
  large part of the corpus quotes) would make a shard of unbounded size.  The
  windows of such segments are counted one by one instead.

Defined results: a null or blank text has no words; copies of a row count as
occurrences of each other, so all their windows are repeated; texts shorter
than the window stay whole; an empty table gives an empty result; other columns
take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import Words, documents, mix, slices, window_hashes
from quarry.session import stored

WINDOW_WORDS = 35
ANCHOR_WORDS = 8
#: Different segments of one anchor that a shard compares by automaton.
SHARD_SEGMENTS = 500


def _smallest(h: np.ndarray, width: int) -> np.ndarray:
    """Index of the smallest value (the first of equals) in every run of ``width`` values."""
    at, size = np.arange(len(h)), 1

    def lower(a, b):
        return np.where(h[b] < h[a], b, a)

    while size * 2 <= width:
        at = lower(at[:-size], at[size:])
        size *= 2
    shift = width - size
    return lower(at[: len(at) - shift], at[shift:]) if shift else at


def _segments(batches, width: int):
    """Per segment: document key, anchor, hash, first window and number of windows."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            if len(words.doc) < width:
                continue
            h = words.hashes()
            windows = window_hashes(h, width)
            inside = words.doc[: len(windows)] == words.doc[width - 1 :]
            anchor_hash = window_hashes(h, ANCHOR_WORDS)
            anchor = _smallest(anchor_hash, width - ANCHOR_WORDS + 1)
            new = np.r_[True, (np.diff(anchor) != 0) | ~inside[1:] | ~inside[:-1]]
            first = np.flatnonzero(new & inside)
            if not len(first):
                continue
            ends = np.r_[np.flatnonzero(new), len(windows)]
            count = ends[np.searchsorted(ends, first, side="right")] - first
            # the first and the last window overlap and so cover all words of the segment
            whole = mix(windows[first] * np.uint64(0x9E3779B97F4A7C15) + mix(windows[first + count - 1] + count.astype(np.uint64)))
            doc = words.doc[first]
            yield pa.record_batch({
                "doc": part.column("doc").take(pa.array(doc)), "anchor": pa.array(anchor_hash[anchor[first]].view(np.int64)),
                "segment": pa.array(whole.view(np.int64)), "first": pa.array((first - words.first_word[doc]).astype(np.int32)),
                "windows": pa.array(count.astype(np.int32))})


class SuffixAutomaton:
    """All runs of words of several segments; each state knows whether more than one segment has its runs."""

    MANY = -1

    def __init__(self, segments: list[list[bytes]]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.owner = [-1], [0], [self.MANY]
        for number, words in enumerate(segments):
            last = 0
            for word in words:
                last = self._extend(last, word)
                self._own(last, number)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.owner[state] is not None:
                self._own(self.link[state], self.owner[state])

    def _own(self, state: int, number: int) -> None:
        self.owner[state] = number if self.owner[state] in (None, number) else self.MANY

    def _add(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.owner.append(None)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """The state for the runs of ``target`` that are one word longer than those of ``state``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word])
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, word, self.next[state][word])
        return new

    def matches(self, words: list[bytes], number: int) -> list[int]:
        """For every word of segment ``number``: the longest run ending there that another segment has too."""
        state, out = 0, []
        for word in words:
            state = self.next[state][word]
            shared = state
            while self.owner[shared] == number:
                shared = self.link[shared]
            out.append(self.length[shared])
        return out


def _compared(rows, width: int):
    """Repeated windows of the segments of one anchor."""
    texts = [t.split() for t in rows.column("words").to_pylist()]
    automaton = SuffixAutomaton(texts)
    docs, firsts = [], []
    for number, (doc, first, copies) in enumerate(zip(*(rows.column(c).to_pylist() for c in ("doc", "first", "copies")), strict=True)):
        if copies == 1:
            hits = [i - width + 1 for i, n in enumerate(automaton.matches(texts[number], number)) if n >= width]
            docs += [doc] * len(hits)
            firsts += [first + i for i in hits]
    return docs, firsts


def _shards(batches, width: int):
    """Compare the segments of each anchor; rows arrive sorted by anchor, and an anchor may span batches."""
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not rows.num_rows:
            continue
        anchors = rows.column("anchor").to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(anchors)) + 1).tolist()]
        held = rows.slice(cuts[-1])
        yield _found([rows.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)], width)
    if held is not None:
        yield _found([held], width)


def _found(shards, width: int) -> pa.RecordBatch:
    docs, firsts = [], []
    for shard in shards:
        a, b = _compared(shard, width)
        docs += a
        firsts += b
    return pa.record_batch({"doc": pa.array(docs, pa.int64()), "first": pa.array(firsts, pa.int32()), "windows": pa.array([1] * len(docs), pa.int32())})


def _extract(batches, width: int):
    """The words of wanted segments; those of crowded anchors become single windows with their hash."""
    for batch in batches:
        for part in slices(batch, "text"):
            words = Words(part.column("text"))
            windows = window_hashes(words.hashes(), width)
            data = words.data.tobytes()
            out = {k: [] for k in ("doc", "anchor", "first", "copies", "words", "window")}
            for i, (doc, wanted) in enumerate(zip(part.column("doc").to_pylist(), part.column("wanted").to_pylist(), strict=True)):
                base = int(words.first_word[i])
                for w in wanted:
                    start = base + w["first"]
                    if w["crowded"]:
                        count = w["windows"]
                        text, hashes, firsts = [None] * count, windows[start : start + count].view(np.int64).tolist(), range(w["first"], w["first"] + count)
                    else:
                        last = start + w["windows"] + width - 2
                        text, hashes, firsts = [data[words.starts[start] : words.ends[last]]], [None], [w["first"]]
                    out["doc"] += [doc] * len(text)
                    out["anchor"] += [w["anchor"]] * len(text)
                    out["copies"] += [w["copies"]] * len(text)
                    out["first"] += firsts
                    out["words"] += text
                    out["window"] += hashes
            types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.int64())
            yield pa.record_batch([pa.array(v, t) for v, t in zip(out.values(), types, strict=True)], names=list(out))


def repeated_windows(keyed: DataFrame, width: int = WINDOW_WORDS, shard_segments: int = SHARD_SEGMENTS) -> DataFrame:
    """Runs of repeated windows: ``doc``, ``first`` window and number of ``windows``; ``keyed`` has doc (a long) and text."""
    segments = stored(keyed.mapInArrow(lambda b: _segments(b, width), "doc long, anchor long, segment long, first int, windows int"), "text-segments")
    kinds = (segments.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first", "windows")).alias("one")))
    shared = (kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("copies").alias("total")).where("total > 1"))
    kinds = stored(kinds.join(shared, "anchor").select("anchor", "segment", "copies", "one", "kinds"), "shared-segments")
    whole = segments.join(kinds.where("copies > 1").select("anchor", "segment"), ["anchor", "segment"]).select("doc", "first", "windows")
    wanted = (kinds.where("kinds > 1").select("one.*", "anchor", "copies", (F.col("kinds") > shard_segments).alias("crowded"))
              .groupBy("doc").agg(F.collect_list(F.struct("first", "windows", "anchor", "copies", "crowded")).alias("wanted")))
    texts = stored(keyed.join(wanted, "doc").mapInArrow(
        lambda b: _extract(b, width), "doc long, anchor long, first int, copies long, words binary, window long"), "segment-texts")
    compared = (texts.where("words is not null").drop("window").repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(lambda b: _shards(b, width), "doc long, first int, windows int"))
    single = texts.where("words is null")
    often = single.groupBy("anchor", "window").agg(F.sum("copies").alias("n")).where("n > 1").select("anchor", "window")
    counted = single.where("copies = 1").join(often, ["anchor", "window"]).select("doc", "first", F.lit(1).alias("windows"))
    return whole.unionByName(compared).unionByName(counted)


def remove_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", width: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by single spaces."""
    keyed = docs.select(F.xxhash64(F.col(doc_id), F.col(text)).alias("doc"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    runs = repeated_windows(keyed.select("doc", "text"), width).groupBy("doc").agg(F.collect_set(F.struct("first", "windows")).alias("runs"))

    def clean(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                total, removed, kept = [], [], []
                for text, runs in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("runs").to_pylist(), strict=True):
                    words = (text or b"").split()
                    if runs:
                        cover = np.zeros(len(words) + 1, np.int64)
                        np.add.at(cover, [r["first"] for r in runs], 1)
                        np.add.at(cover, [r["first"] + r["windows"] + width - 1 for r in runs], -1)
                        left = [words[i] for i in np.flatnonzero(np.cumsum(cover[:-1]) == 0)]
                    else:
                        left = words
                    total.append(len(words))
                    removed.append(len(words) - len(left))
                    kept.append(b" ".join(left))
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64()),
                                       "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    kind = keyed.schema["doc_id"].dataType.simpleString()
    return keyed.join(runs, "doc", "left").mapInArrow(clean, f"doc_id {kind}, n_words long, n_removed long, kept string")


def repeated_passage_report(spark: SparkSession, tables: str) -> DataFrame:
    """Words and removed words of every document, and the checksum of what is left."""
    cleaned = remove_repeated_passages(documents(spark, tables))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept"), 256).alias("kept_sha256"))
