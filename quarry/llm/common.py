"""Shared helpers: word arrays over Arrow text columns, stable hashes, stored intermediates.

A word is a run of bytes other than the six ASCII white-space characters, so
words can be found on UTF-8 bytes without decoding.  The numpy helpers work on
slices of a few megabytes, whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 21
_HASH_WORDS = 1 << 17

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_PLACES = 4096


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over a 64-bit hash (SplitMix64's finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _place_code(place: np.ndarray) -> np.ndarray:
    """An odd factor for a byte's place in its word."""
    return mix((place + 1).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_PLACE_CODE = _place_code(np.arange(_PLACES))


class Words:
    """The words of a slice of documents: byte ranges, document index and stable hashes."""

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = texts.buffers()[2]
        low, high = (int(offsets[0]), int(offsets[-1])) if len(texts) else (0, 0)
        self.data = np.frombuffer(data, np.uint8)[low:high] if data is not None and high > low else np.zeros(0, np.uint8)
        self.offsets = offsets - low if len(texts) else np.zeros(1, np.int64)
        self.docs = len(texts)
        self.word_byte = ~_SPACE[self.data]
        first, last = self.word_byte.copy(), self.word_byte.copy()
        first[1:] &= ~self.word_byte[:-1]
        last[:-1] &= ~self.word_byte[1:]
        inner = self.offsets[(self.offsets > 0) & (self.offsets < len(self.data))]
        first[inner] = self.word_byte[inner]
        last[inner - 1] = self.word_byte[inner - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.first_word = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first_word)
        self.doc = np.repeat(np.arange(self.docs), self.counts)

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Number of set flags (one per byte) in each document."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def hashes(self) -> np.ndarray:
        """A 64-bit hash per word, equal on every machine and in every run."""
        out = np.empty(len(self.starts), np.uint64)
        for k in range(0, len(out), _HASH_WORDS):
            start = self.starts[k : k + _HASH_WORDS]
            size = self.ends[k : k + _HASH_WORDS] - start
            first = np.cumsum(size) - size
            place = np.arange(int(size.sum())) - np.repeat(first, size)
            code = _PLACE_CODE[place] if size.max() <= _PLACES else _place_code(place)
            value = _BYTE_CODE[self.data[np.repeat(start, size) + place]] * code
            out[k : k + _HASH_WORDS] = mix(np.add.reduceat(value, first) + size.astype(np.uint64))
        return out


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values (none if there are fewer)."""
    if len(h) < width:
        return h[:0]
    n = len(h) - width + 1
    out, done, power, size = None, 0, h, 1
    while size <= width:
        if width & size:
            part = power[done : done + n]
            out = part if out is None else mix(out * np.uint64(0x9FB21C651E98DF25) + part)
            done += size
        if size * 2 <= width:
            power = mix(power[:-size] * np.uint64(0xD6E8FEB86659FD93) + power[size:])
        size *= 2
    return out


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes (one row at least)."""
    if not batch.num_rows:
        return
    size = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), np.int64)
    piece = (np.cumsum(size) - size) // limit
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


def word_count(text) -> F.Column:
    """Words of a text column as a long; null counts as no word."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def hash_sample(rows: DataFrame, size: int, column: str) -> DataFrame:
    """At most ``size`` values' rows, spread over all of ``rows``: the smallest hash of ``column`` in each of ``size`` buckets.

    The same rows come again in every run, and no task or driver holds more than the sample.
    """
    h = F.xxhash64(column)
    least = rows.groupBy(F.pmod(h, F.lit(size)).alias("bucket")).agg(F.min(h).alias("least"))
    return rows.join(F.broadcast(least.select("least")), h == F.col("least"), "left_semi")


def whole_row(df: DataFrame) -> F.Column:
    """All columns as one struct ``row``, so that no added column can clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/documents.parquet")
