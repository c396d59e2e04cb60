"""Pack token sequences of documents into few training sequences of fixed capacity.

Only the number of pieces of each length matters for a good packing, and there
are no more lengths than the capacity.  The plan is made from that histogram:
for each piece, from the longest down, one, two or three other lengths that
exactly fill its gap are looked up and used up together under their counts;
what finds no exact partners is packed best-fit.  Spark then numbers the pieces
of each length and places every piece by its number.

Defined results: a null or empty text is a document of only the end token;
repeated rows are packed as often as they occur; an empty table gives an empty
result; other columns of the input take no part.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import Words, documents, slices
from quarry.session import stored

CAPACITY = 2048
END_ID = 0
VOCABULARY = "word_bpe_49k.json"
#: Pieces that one task numbers at most, about.
_NUMBERED = 1_000_000
_KNOWN_WORDS = 600_000
#: Texts encoded at once: a longer slice repeats more of its words.
_SLICE_BYTES = 1 << 22

# Symbols that end a word are tokens of their own after a letter (a-z or Latin-1).  An apostrophe may open
# a contraction, so it is not among them.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = True
_LATIN = np.zeros(256, bool)
_LATIN[[c for c in range(0x80, 0xC0) if c not in (0x97, 0xB7)]] = True


class WordEncoder:
    """Encode texts with a tokenizer that treats white space only as a separator, word by word.

    The ids of a text are then those of its words in a row, so each word is
    encoded once and remembered.
    """

    _loaded: dict[int, WordEncoder] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.known: dict[bytes, bytes] = {}
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [x.content.encode().lower() for x in added.values()]
        self.divider = next(((x.content, i) for i, x in added.items() if not (x.lstrip or x.rstrip or x.single_word)), None)
        vocabulary = self.tokenizer.get_vocab()
        self.word_end = np.zeros(max(vocabulary.values()) + 1, bool)
        self.word_end[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    @classmethod
    def load(cls, definition: str) -> WordEncoder:
        """The process's encoder for a tokenizer definition, so that tasks share what it remembers."""
        key = zlib.crc32(definition.encode())
        if key not in cls._loaded:
            cls._loaded[key] = cls(definition)
        return cls._loaded[key]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _remember(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray, gap: int) -> bool:
        """Cut ``ids`` behind each word, leaving out ``gap`` ids between words; False if there are not as many cuts as words."""
        if len(ends) != len(words) or ends[-1] != len(ids):
            return False
        raw, start = ids.tobytes(), 0
        for word, end in zip(words, (ends * 4).tolist(), strict=True):
            self.known[word] = raw[start:end]
            start = end + 4 * gap
        return True

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words as few long texts, which is faster than one by one."""
        plain, other = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            (plain if text.isalpha() else other).append((word, text))
        if plain:
            ids = self._ids(" ".join([t for _, t in plain]))
            if not self._remember([w for w, _ in plain], ids, np.flatnonzero(self.word_end[ids]) + 1, 0):
                other += plain
        if other and self.divider:
            token, token_id = self.divider
            ids = self._ids(token.join([t for _, t in other]))
            if self._remember([w for w, _ in other], ids, np.append(np.flatnonzero(ids == token_id), len(ids)), 1):
                return
        # a word may hold the dividing token itself
        for (word, _), e in zip(other, self.tokenizer.encode_batch_fast([t for _, t in other], add_special_tokens=False), strict=True):
            self.known[word] = np.array(e.ids, "<u4").tobytes()

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """All words in a row, symbols at their ends apart, and where each text's words start."""
        words = Words(texts)
        data, starts, ends = _LOWER[words.data], words.starts, words.ends
        as_written = np.zeros(words.docs + 1, bool)
        low = data.tobytes()
        for special in self.special:
            at = low.find(special)
            while at >= 0:
                # lower-casing must not turn ordinary text into a special token
                k = int(np.searchsorted(words.offsets, at, side="right")) - 1
                as_written[k] = True
                data[words.offsets[k] : words.offsets[k + 1]] = words.data[words.offsets[k] : words.offsets[k + 1]]
                at = low.find(special, max(at + 1, int(words.offsets[k + 1])))
        symbol = _SYMBOL[data]
        runs = np.flatnonzero(symbol[1:] & ~symbol[:-1]) + 1
        if len(runs):
            word = np.flatnonzero(symbol[ends - 1])
            run = runs[np.maximum(np.searchsorted(runs, ends[word], side="left") - 1, 0)]
            inside = (run > starts[word]) & (run < ends[word]) & ~as_written[words.doc[word]]
            word, run = word[inside], run[inside]
            letter = _LETTER[data[run - 1]] | (_LATIN[data[run - 1]] & (data[run - 2] == 0xC3))
            word, run = word[letter], run[letter]
            starts, ends = np.insert(starts, word + 1, run), np.insert(ends, word, run)
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        rows = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[words.word_byte])])
        return rows, np.searchsorted(starts, words.offsets)

    def encode(self, texts: pa.Array | list[bytes]) -> list[bytes]:
        """Ids of each text (null: none) as little-endian unsigned 32-bit integers."""
        if len(self.known) > _KNOWN_WORDS:
            self.known.clear()
        words, first = self._words(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.large_binary()))
        words = words.dictionary_encode()
        distinct = words.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        ids = pa.array(map(self.known.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(words.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[first].tolist() if len(ids) else [0] * len(first)
        raw = memoryview(ids.buffers()[2] or b"")
        return [bytes(raw[a:b]) for a, b in zip(ends, ends[1:], strict=False)]


def token_pieces(docs: DataFrame, definition: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY,
                 end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Token pieces of at most ``capacity`` ids per document; only longer documents are cut.

    ``ids_crc32`` is the checksum of a piece's ids; ``with_ids`` adds the ids
    themselves as binary (little-endian unsigned 32-bit).
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def batches(it):
        encoder = WordEncoder.load(definition)
        for batch in it:
            for part in slices(batch, "text", _SLICE_BYTES):
                row, piece, length, crc, ids = [], [], [], [], []
                for k, found in enumerate(encoder.encode(part.column("text"))):
                    found += end
                    for n, start in enumerate(range(0, len(found), step)):
                        cut = found[start : start + step]
                        row.append(k)
                        piece.append(n)
                        length.append(len(cut) // 4)
                        crc.append(zlib.crc32(cut))
                        if with_ids:
                            ids.append(cut)
                out = {"doc_id": part.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(np.array(piece, np.int64) * capacity), "length": pa.array(length, pa.int64()),
                       "ids_crc32": pa.array(crc, pa.int64())}
                yield pa.record_batch(out | ({"ids": pa.array(ids, pa.binary())} if with_ids else {}))

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(batches, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, "
                                      "ids_crc32 long" + ", ids binary" * with_ids)


def _exact_partners(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, long ones first."""
    if gap < len(left) and left[gap] > 0:
        return [gap]
    have = np.flatnonzero(left[: gap + 1] > 0)
    for a in have[::-1]:
        rest = gap - int(a)
        if rest <= 0:
            continue
        if rest <= a and left[rest] > (rest == a):
            return [int(a), rest]
    for a in have[::-1]:
        rest = gap - int(a)
        if rest > 2 * a:
            break
        if rest < 2:
            continue
        b = have[(have <= min(a, rest - 1)) & (have >= (rest + 1) // 2)]
        b = b[left[rest - b] > 0]
        for x in b[::-1]:
            trio = [int(a), int(x), rest - int(x)]
            if all(left[v] >= trio.count(v) for v in trio):
                return trio
    return None


def plan_patterns(counts: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """Patterns (lengths of one sequence) and how many sequences follow each, for ``counts`` pieces per length.

    Every step uses up one length or one partner, so the work depends on the
    capacity, not on the number of pieces.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    patterns: list[tuple[list[int], int]] = []
    alone: list[tuple[int, int]] = []
    for length in range(capacity, 0, -1):
        while left[length]:
            left[length] -= 1
            partners = _exact_partners(left, capacity - length) if length < capacity else []
            left[length] += 1
            if partners is None:
                alone.append((length, int(left[length])))
                left[length] = 0
                break
            lengths = [length, *partners]
            times = min(int(left[v]) // lengths.count(v) for v in set(lengths))
            for v in lengths:
                left[v] -= times
            patterns.append((lengths, times))
    open_bins: dict[int, list[tuple[list[int], int]]] = {}
    rooms: list[int] = []

    def put(lengths: list[int], times: int) -> None:
        room = capacity - sum(lengths)
        if room not in open_bins:
            open_bins[room] = []
            insort(rooms, room)
        open_bins[room].append((lengths, times))

    for length, n in alone:
        while n:
            k = bisect_left(rooms, length)
            if k == len(rooms):
                fit = min(capacity // length, n)
                put([length] * fit, n // fit)
                n %= fit
                continue
            room = rooms[k]
            lengths, times = open_bins[room].pop()
            if not open_bins[room]:
                del open_bins[room], rooms[k]
            used = min(n, times)
            if times > used:
                put(lengths, times - used)
            put([*lengths, length], used)
            n -= used
    return patterns + [x for group in open_bins.values() for x in group]


def _slots(patterns: list[tuple[list[int], int]]) -> dict[str, np.ndarray]:
    """Which numbers of each length go to which sequences: sorted by length and first number."""
    used: dict[int, int] = {}
    rows, sequence = [], 0
    for lengths, times in patterns:
        offset = 0
        for length in lengths:
            first = used.get(length, 0)
            rows.append((length, first, sequence, offset))
            used[length] = first + times
            offset += length
        sequence += times
    columns = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    return dict(zip(("length", "first", "sequence", "offset"), columns, strict=True))


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a column length) plus ``sequence_id`` and ``offset``; offsets leave no gap."""
    pieces = stored(pieces, "token-pieces")
    groups = pieces.count() // _NUMBERED + 1
    named = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    sizes = named.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_patterns(counts, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = named.withColumn("number", number).join(sizes.select("length", "part", before.alias("before")), ["length", "part"])
    numbered = numbered.select(*pieces.columns, (F.col("number") + F.col("before")).alias("number"))

    def place(batches):
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            at = np.empty(len(length), np.int64)
            for value in np.unique(length):
                low, high = np.searchsorted(slots["length"], [value, value + 1])
                own = length == value
                at[own] = low + np.searchsorted(slots["first"][low:high], number[own], side="right") - 1
            sequence = slots["sequence"][at] + number - slots["first"][at]
            kept = batch.select([c for c in batch.schema.names if c != "number"])
            yield pa.record_batch([*kept.columns, pa.array(sequence), pa.array(slots["offset"][at])],
                                  names=[*kept.schema.names, "sequence_id", "offset"])

    schema = pieces.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return numbered.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and place all pieces; ``tokenizer_dir`` defaults to TOKENIZER_DIR.

    The tokenizer's definition travels with the tasks, so only the submitting machine needs the file.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        definition = f.read()
    return pack_pieces(token_pieces(docs, definition, capacity=capacity, with_ids=with_ids), capacity)


def packing_report(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every token piece of every document."""
    return pack_documents(documents(spark, tables))
