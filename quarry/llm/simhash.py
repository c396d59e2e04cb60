"""SimHash near-duplicates through covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles.  Fingerprints that differ in few bits are linked, and linked
documents form groups.  Candidates come from a structured family of bit masks:
every pair within the radius agrees on all bits of at least one mask, so no
link is missed.

Defined results: a null, empty or blank text has fingerprint zero, which is
linked like any other; repeated rows share a fingerprint; an empty table gives
an empty result; a group of rows without ids has a null component.
"""

from __future__ import annotations

from functools import partial
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import documents, whole_row
from quarry.operators.components import connected_components
from quarry.session import stored

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
_BLOCK = 1 << 16
#: Buckets above this size are compared in parts.
_WIDE = 2048


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the bits of all shingle hashes (A-Z lower-cased, repeats count)."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    last = ends[min(shingle_words, len(words)) - 1 :]
    ones, n, digest = np.zeros(64, np.int64), len(last), xxhash.xxh64_intdigest
    for k in range(0, n, _BLOCK):
        h = np.array([digest(line[s:e], SEED) for s, e in zip(starts[k : k + _BLOCK], last[k : k + _BLOCK], strict=False)], "<u8")
        ones += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of every row."""

    def batches(it):
        for batch in it:
            values = [fingerprint(x.as_buffer().to_pybytes() if x.is_valid else None, shingle_words)
                      for x in batch.column("text").cast(pa.large_binary())]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(np.array(values, np.uint64).view(np.int64))})

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return source.mapInArrow(batches, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` differing bits all lie outside at least one of them.

    Bit i gets a non-zero vector m(i) of radius + 1 bits.  For each non-zero v,
    the bits with odd <m(i), v> form a mask; the few linear conditions that
    differing bits impose always leave such a v.  The bits outside a mask are
    cut into radius + 1 blocks, one of which is free of differences too; adding
    it makes buckets small: at most 2**20 fingerprints for a radius of 2.
    """
    vectors = [v for v in product((0, 1), repeat=radius + 1) if any(v)]
    masks = []
    for v in vectors:
        inside = [i for i in range(64) if sum(a * b for a, b in zip(vectors[i % len(vectors)], v, strict=True)) % 2]
        outside = [i for i in range(64) if i not in set(inside)]
        for block in range(radius + 1):
            masks.append(sum(1 << i for i in inside + outside[block :: radius + 1]))
    return masks


def _near(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of equal ``group`` (sorted) whose values differ in at most ``radius`` bits."""
    left, right = [], []
    alive = np.arange(len(values))
    step = 1
    while True:
        alive = alive[alive + step < len(values)]
        alive = alive[group[alive] == group[alive + step]]
        if not len(alive):
            break
        hit = alive[np.bitwise_count(values[alive] ^ values[alive + step]) <= radius]
        left.append(hit)
        right.append(hit + step)
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, np.int64),) * 2


def _bucket_links(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """As _near, but large buckets are compared by parts of the fingerprint, one of which must be equal."""
    size = np.bincount(group)[group] if len(group) else group
    small = np.flatnonzero(size <= _WIDE)
    pairs = [tuple(small[x] for x in _near(values[small], group[small], radius))]
    wide = np.flatnonzero(size > _WIDE)
    width = -(-64 // (radius + 1))
    for part in range(radius + 1 if len(wide) else 0):
        bits = (values[wide] >> np.uint64(part * width)) & np.uint64((1 << width) - 1)
        order = np.lexsort((bits, group[wide]))
        new = np.r_[True, (np.diff(bits[order]) != 0) | (np.diff(group[wide][order]) != 0)]
        pairs.append(tuple(wide[order[x]] for x in _near(values[wide][order], np.cumsum(new), radius)))
    return tuple(np.concatenate(x) for x in zip(*pairs, strict=True))


def _forest(values: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from each value to the smallest value that it is connected to."""
    nodes, place = np.unique(np.r_[values[left], values[right]], return_inverse=True)
    a, b = place[: len(left)], place[len(left) :]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for x in (a, b, root[a], root[b]):
            np.minimum.at(new, x, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    far = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[far], nodes[root[far]]


def _links(batches, radius: int):
    """Links among fingerprints that arrive sorted by bucket; a bucket may span batches."""
    held_key, held_value = np.zeros(0, np.int64), np.zeros(0, np.uint64)

    def found(key, value):
        new = np.r_[True, np.diff(key) != 0] if len(key) else np.zeros(0, bool)
        a, b = _forest(value, *_bucket_links(value, np.cumsum(new), radius))
        return pa.record_batch({"a": pa.array(a.view(np.int64)), "b": pa.array(b.view(np.int64))})

    for batch in batches:
        key = np.r_[held_key, batch.column("bucket").to_numpy()]
        value = np.r_[held_value, batch.column("fingerprint").to_numpy().view(np.uint64)]
        done = int(np.searchsorted(key, key[-1])) if len(key) else 0
        held_key, held_value = key[done:], value[done:]
        if done:
            yield found(key[:done], value[:done])
    if len(held_key):
        yield found(held_key, held_value)


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                          shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest id of the document's group.

    Copies are merged by fingerprint before any comparison, so a group of
    copies of any size counts as one candidate.
    """
    marked = stored(fingerprints(docs, text, doc_id, shingle_words), "simhash-fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    keys = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m)))
        for i, m in enumerate(covering_masks(radius))])).alias("bucket")
    buckets = distinct.select("fingerprint", keys).repartition("bucket").sortWithinPartitions("bucket")
    roots = connected_components(buckets.mapInArrow(partial(_links, radius=radius), "a long, b long"))
    # a group is named by its smallest id, not by its smallest fingerprint
    grouped = (distinct.join(roots, distinct.fingerprint == roots.node, "left")
               .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    named = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(grouped.join(named, "root").select("fingerprint", "component_id"), "simhash-groups")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_report(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint (hexadecimal) and group of every document."""
    groups = near_duplicate_groups(documents(spark, tables))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                       radius: int = RADIUS) -> DataFrame:
    """The rows of ``docs`` with one left of each group: that with the smallest id.

    Rows are told apart by id and text, so different texts under one id, or
    without an id, are judged each on its own.
    """
    # a row without an id stands for its group only if no other row has one
    key = F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), F.xxhash64(F.col(text)).alias("content"))
    keyed = docs.select(whole_row(docs), key.alias("key"), F.col(text).alias("text"))
    groups = near_duplicate_groups(keyed, "text", "key", shingle_words, radius)
    kept = groups.where("doc_id = component_id").select(F.col("component_id").alias("key")).distinct()
    return keyed.select("row", "key").join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
