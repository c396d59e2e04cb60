"""The prefix trie of conversations: which openings are shared, by how many, and the tokens a shared prefix saves.

A node is a distinct sequence of first turns.  Every turn gets the digest of
the conversation up to it, so equal prefixes have equal digests.  Most prefixes
occur once, and grouping them all would shuffle every turn for nothing: a
count-min sketch of the digests, which never counts too low, proves most of
them to be single.  These go straight to the result; only prefixes that may be
shared are grouped.

A node belongs to its smallest member.  A conversation owns its nodes from some
depth on, down to its last turn, because it stays the smallest member of every
subset.  The sums over a subtree are therefore sums over the members of its top
node, and no subtree is ever walked.

Defined results: null roles and texts are empty; turns are ordered by turn
number (null first), then role, then a digest of the text; rows without a
conversation id belong to no conversation; repeated turns count as turns; an
empty table gives an empty result; other columns take no part.  Texts of any
length are only hashed and counted where they are read.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import word_count
from quarry.session import stored

#: Rows of the sketch; a digest is counted once in each.
SKETCH_ROWS = 3
#: Cells per sketch row: eight times the turns, at most this many, so that the sketch stays near 100 MB.  With over
#: some 50 million turns fewer prefixes are proven single, and the others are grouped: more shuffle, same result.
MAX_CELLS = 1 << 25
_BLOCK = 1 << 14
#: Conversation ids joined into one text before they reach the task that hashes a node's members.
_IDS = 1 << 15

_CHAIN = "conv_id {0}, depth long, parent binary, node binary, words long, before long, last boolean"


def prefix_digests(turns: DataFrame) -> DataFrame:
    """One row per turn: ``depth`` (from 1), ``node`` and ``parent`` digests, its ``words``, the words ``before`` it, and whether it is the ``last``.

    One task follows a conversation turn by turn and holds one batch.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    said = F.unhex(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256))
    rows = (turns.where("conv_id is not null").select("conv_id", "turn", role.alias("role"), said.alias("said"), word_count(text).alias("words"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "said"))

    def chained(batches):
        conv, node, depth, before, held = object(), b"", 0, 0, None
        names = ("conv_id", "depth", "parent", "node", "words", "before", "last")

        def table(out):
            types = (kind, pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.bool_())
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

        for batch in batches:
            kind, out = batch.schema.field("conv_id").type, []
            for c, said, words in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "said", "words")), strict=True):
                if held:
                    out.append((*held, c != conv))
                if c != conv:
                    conv, node, depth, before = c, b"", 0, 0
                parent, node, depth = node, hashlib.blake2b(node + said, digest_size=16).digest(), depth + 1
                held, before = (c, depth, parent, node, words, before), before + words
            if out:
                yield table(out)
        if held:
            yield table([(*held, True)])

    return rows.mapInArrow(chained, _CHAIN.format(turns.schema["conv_id"].dataType.simpleString()))


def _cells(nodes: pa.Array, cells: int) -> np.ndarray:
    """The cells of each digest, one per sketch row (digests have 16 bytes)."""
    halves = np.frombuffer(b"".join(nodes.to_pylist()), np.uint64).reshape(-1, 2)
    return np.stack([(halves[:, 0] + np.uint64(k) * halves[:, 1]) % np.uint64(cells) + np.uint64(k * cells) for k in range(SKETCH_ROWS)]).astype(np.int64)


def count_min_sketch(prefixes: DataFrame, cells: int) -> np.ndarray:
    """Counts of all digests, up to 2, in ``SKETCH_ROWS`` rows of ``cells``.

    Each task counts its own digests and sends blocks of cells; blocks are added up one at a time.
    """
    size = cells * SKETCH_ROWS

    def counted(batches):
        sketch = np.zeros(size, np.uint8)
        for batch in batches:
            at, n = np.unique(_cells(batch.column("node"), cells), return_counts=True)
            sketch[at] = np.minimum(sketch[at] + np.minimum(n, 2), 2)
        used = np.flatnonzero(sketch.reshape(-1, _BLOCK).any(axis=1))
        for k in range(0, len(used), 64):
            part = used[k : k + 64]
            yield pa.record_batch({"block": pa.array(part, pa.int32()), "counts": pa.array([sketch[b * _BLOCK : (b + 1) * _BLOCK].tobytes() for b in part], pa.binary())})

    def added(batches):
        block, total = None, None
        for batch in batches:
            for b, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                counts = np.frombuffer(counts, np.uint8)
                if b != block:
                    if total is not None:
                        yield pa.record_batch({"block": pa.array([block], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})
                    block, total = b, counts
                else:
                    total = np.minimum(total + counts, 2)
        if total is not None:
            yield pa.record_batch({"block": pa.array([block], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "block int, counts binary"
    parts = prefixes.select("node").mapInArrow(counted, schema).repartition("block").sortWithinPartitions("block")
    sketch = np.zeros(size, np.uint8)
    for row in parts.mapInArrow(added, schema).toLocalIterator():
        sketch[row.block * _BLOCK : (row.block + 1) * _BLOCK] = np.frombuffer(row.counts, np.uint8)
    return sketch


def _screened(prefixes: DataFrame, sketch: np.ndarray, cells: int) -> DataFrame:
    """``single`` and ``single_parent``: the prefix, or the one before it, occurs once for certain."""
    shared = prefixes.sparkSession.sparkContext.broadcast(sketch)

    def screened(batches):
        for batch in batches:
            if batch.num_rows:
                single = (shared.value[_cells(batch.column("node"), cells)] == 1).any(axis=0)
                parents = batch.column("parent").to_pylist()
                inner = np.array([len(p) > 0 for p in parents])
                before = np.zeros(len(parents), bool)
                before[inner] = (shared.value[_cells(pa.array([p for p in parents if p], pa.binary()), cells)] == 1).any(axis=0)
                yield pa.record_batch([*batch.columns, pa.array(single), pa.array(before)], names=[*batch.schema.names, "single", "single_parent"])

    schema = _CHAIN.format(prefixes.schema["conv_id"].dataType.simpleString()) + ", single boolean, single_parent boolean"
    return prefixes.mapInArrow(screened, schema)


def _hash_members(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids (``conv_id``) that end at each ``node``, in numeric order.

    Ids are sorted across tasks and joined into long texts there, so that the
    task that must hash a node's ids in sequence gets few rows and streams them.
    """
    def joined(batches):
        node, first, ids = None, None, []
        for batch in batches:
            for n, c in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if ids and (n != node or len(ids) >= _IDS):
                    yield pa.record_batch({"node": pa.array([node], pa.binary()), "first": pa.array([first], pa.int64()), "ids": pa.array([",".join(ids)])})
                    ids = []
                if not ids:
                    node, first = n, c
                ids.append(str(c))
        if ids:
            yield pa.record_batch({"node": pa.array([node], pa.binary()), "first": pa.array([first], pa.int64()), "ids": pa.array([",".join(ids)])})

    def hashed(batches):
        node, digest = None, None
        for batch in batches:
            done = []
            for n, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if digest is not None and n == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = n, hashlib.sha256(ids.encode())
            if done:
                yield pa.record_batch([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done])], names=["node", "ends_sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])], names=["node", "ends_sha256"])

    texts = (ends.select("node", F.col("conv_id").cast("long").alias("conv_id")).repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(joined, "node binary, first long, ids string"))
    return texts.repartition("node").sortWithinPartitions("node", "first").mapInArrow(hashed, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: its smallest member ``conv_id`` and ``depth`` name it.

    ``parent_conv_id``, ``n_convs`` (members), ``n_children``, ``n_leaves`` and
    ``saved_tokens`` (words of the subtree that need not be repeated) and
    ``ends_sha256`` (of the members without further turns) describe it.
    ``conversations`` holds the ``conv_id`` of all conversations, if some have no turn.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    prefixes = stored(prefix_digests(turns), "conversation-prefixes")
    ids = prefixes.where("depth = 1").select("conv_id")
    empty = ids.limit(0) if conversations is None else conversations.where("conv_id is not null").select("conv_id").distinct().join(ids, "conv_id", "left_anti")
    empty = stored(empty, "conversations-without-turns")
    n = prefixes.count()
    cells = min(MAX_CELLS, max(_BLOCK, 1 << (8 * n).bit_length()))
    rows = stored(_screened(prefixes, count_min_sketch(prefixes, cells), cells), "screened-prefixes")

    # exact groups of the prefixes that may be shared
    possible = rows.where("not single")
    nodes = possible.groupBy("node").agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs"), F.min("last").alias("childless")).where("n_convs > 1")
    members = stored(possible.join(nodes, "node"), "shared-prefixes")

    root = prefixes.where("depth = 1").select("conv_id").union(empty).agg(F.min("conv_id").alias("owner"), F.count("*").alias("n_convs")).first()
    # where each conversation's own nodes begin, and what it says before
    foreign = members.where("owner <> conv_id").groupBy("conv_id").agg(F.max(F.struct("depth", "owner", (F.col("before") + F.col("words")).alias("words"))).alias("up"))
    leaves = members.where("last").select("conv_id", (F.col("childless") & (F.col("owner") == F.col("conv_id"))).alias("leaf"))
    top = F.lit(root.owner).cast(kind)
    shared = (members.select("conv_id").distinct().join(foreign, "conv_id", "left").join(leaves, "conv_id", "left")
              .select("conv_id", F.coalesce(F.col("up.depth") + 1, F.when(F.col("conv_id") == top, 0).otherwise(1)).alias("own"),
                      F.coalesce("up.owner", top).alias("above"), F.coalesce("up.words", F.lit(0)).alias("others"), F.coalesce("leaf", F.lit(True)).alias("leaf")))
    shared = stored(shared, "shared-conversations")

    sums = [F.sum(F.when(~F.col("last") & (F.col("own") <= F.col("depth") + 1), 1).otherwise(0)).alias("n_children"),
            F.sum(F.col("leaf").cast("long")).alias("n_leaves"), F.sum(F.greatest(F.col("others") - F.col("before"), F.lit(0))).alias("saved_tokens")]
    totals = members.join(shared, "conv_id").groupBy("node").agg(*sums)
    nothing = F.sha2(F.lit(""), 256)
    ended = _hash_members(members.where("last"))
    mine = members.where("owner = conv_id").join(shared, "conv_id").select("conv_id", "depth", "node", "own", "above", "n_convs")
    parent = F.when(F.col("depth") > F.col("own"), F.col("conv_id")).otherwise(F.col("above"))
    common = (mine.join(totals, "node").join(ended, "node", "left")
              .select("conv_id", "depth", parent.alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256")))

    # a prefix that occurs once; only the first of a conversation needs to know whose node it hangs from
    alone = [F.lit(1).cast("long").alias("n_convs"), (~F.col("last")).cast("long").alias("n_children"), F.lit(1).cast("long").alias("n_leaves"),
             F.lit(0).cast("long").alias("saved_tokens"), F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256")]
    tails = rows.where("single and single_parent").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *alone)
    once = possible.join(nodes, "node", "left_anti").unionByName(rows.where("single and not single_parent"))
    hung = (once.join(shared, "conv_id", "left")
            .withColumn("own", F.coalesce("own", F.when(F.col("conv_id") == top, 0).otherwise(1))).withColumn("above", F.coalesce("above", top))
            .select("conv_id", "depth", parent.alias("parent_conv_id"), *alone))

    below = stored(common.unionByName(tails).unionByName(hung), "trie-nodes")
    if root.owner is None:
        return below
    first = F.col("depth") == 1
    total = below.agg(F.count_if(first).alias("children"), F.count_if(F.col("n_children") == 0).alias("leaves"),
                      F.coalesce(F.sum(F.when(first, F.col("saved_tokens"))), F.lit(0)).alias("saved")).first()
    silent = _hash_members(empty.select(F.lit(b"").alias("node"), "conv_id")).first()
    values = (None, root.n_convs, total.children, max(total.leaves, 1), total.saved)
    names = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
    summary = [F.lit(v).cast(below.schema[c].dataType).alias(c) for v, c in zip(values, names, strict=True)]
    ends = F.sha2(F.lit(""), 256) if silent is None else F.lit(silent.ends_sha256)
    return below.unionByName(below.sparkSession.range(1).select(
        top.alias("conv_id"), F.lit(0).cast("long").alias("depth"), *summary, ends.alias("ends_sha256")))
