"""Mix sources to target weights by hash thresholds, without sorting documents.

Every source gets a word budget.  Whole repeats of a source come first; the
rest of its budget is filled by the documents whose hash lies under a
threshold.  The threshold is found from histograms: words are summed by source
and hash bucket, the bucket in which the budget ends is opened into finer
buckets, and so on until one hash is left.  Thresholds are nested: a larger
budget takes the same documents and more.

Defined results: a null text has size 0 and adds nothing; rows equal in id and
text share a hash and are taken alike; a null source is a source of its own;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import documents, whole_row, word_count
from quarry.session import stored

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_REPEATS = 2
_LEVEL_BITS = 12
_HASH_BITS = 60


def _key(source: F.Column) -> F.Column:
    """Text that tells a null source from an empty one."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _hash(doc_id: F.Column, text: F.Column) -> F.Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit("mix")), 64 - _HASH_BITS)


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Target words per source from its total ``source_size``; weights repeat over the sources in order.

    No target exceeds ``max_repeats`` times its source.  What a capped source
    leaves is shared by weight among the others, until none is above its cap:
    each target is then the smaller of its cap and its weight times one common
    level, which follows from running sums over the sources in order of cap
    per weight.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_room = Window.orderBy("room", "key")
    above = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    below = by_room.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    level = (budget_share * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(below), F.lit(0.0))) / F.sum("weight").over(above)
    return (sizes.withColumn("weight", weight)
            .withColumn("cap", (max_repeats * F.col("source_size")).cast("double"))
            .withColumn("room", F.col("cap") / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "level"))).over(everything)["level"])
            .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
            .select("key", "source_size", "target"))


def hash_thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``repeats`` that every document gets, and the hash ``below`` which documents are taken once more.

    ``sized`` has columns key, size and h (a hash of 60 bits).
    """
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    state = stored(
        targets.withColumn("repeats", repeats)
        .withColumn("rest", F.col("target") - F.col("repeats") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")).withColumn("below", F.lit(0).cast("long"))
        .withColumn("open", F.col("rest") > 0), "mix-thresholds")
    for shift in range(_HASH_BITS - _LEVEL_BITS, -1, -_LEVEL_BITS):
        opened = state.where("open").select("key", "prefix", "rest")
        inside = sized.where("size > 0").join(opened, "key").where(F.shiftright("h", shift + _LEVEL_BITS) == F.col("prefix"))
        buckets = inside.groupBy("key", F.shiftright("h", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.max("rest").alias("rest"), F.count("*").alias("rows"))
        upto = F.sum("size").over(Window.partitionBy("key").orderBy("bucket"))
        boundary = (buckets.withColumn("upto", upto).where("upto >= rest")
                    .groupBy("key").agg(F.min(F.struct("bucket", "size", "upto", "rows")).alias("b")))
        # a bucket of one document is taken if that comes nearer to the target than leaving it
        whole = (F.col("b.upto") - F.col("rest")) * 2 <= F.col("b.size")
        last = (F.col("b.rows") == 1) | F.lit(shift == 0)
        found = F.col("b").isNotNull()
        edge = F.shiftleft(F.col("b.bucket") + F.when(last & whole, 1).otherwise(0), shift)
        state = stored(
            state.join(boundary, "key", "left").select(
                "key", "source_size", "target", "repeats",
                F.when(found, F.col("rest") - (F.col("b.upto") - F.col("b.size"))).otherwise(F.col("rest")).alias("rest"),
                F.when(found, F.col("b.bucket")).otherwise(F.col("prefix")).alias("prefix"),
                F.when(found, edge).otherwise(F.col("below")).alias("below"),
                (F.col("open") & found & ~F.coalesce(last, F.lit(False))).alias("open")), "mix-thresholds")
        if not state.where("open").head(1):
            break
    return state.select("key", "source_size", "target", "repeats", "below")


def _sized(docs: DataFrame, text: str, source: str, doc_id: str) -> DataFrame:
    return stored(docs.select(F.col(doc_id).alias("doc_id"), _key(F.col(source)).alias("key"), F.col(source).alias("source"),
                              word_count(F.col(text)).alias("size"), _hash(F.col(doc_id), F.col(text)).alias("h")), "mix-sizes")


def _thresholds(sized: DataFrame, **settings) -> DataFrame:
    sizes = sized.groupBy("key").agg(F.first("source").alias("source"), F.sum("size").alias("source_size"))
    return hash_thresholds(sized, source_targets(sizes, **settings))


def _copies() -> F.Column:
    return F.col("repeats") + F.when(F.col("h") < F.col("below"), 1).otherwise(0)


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", **settings) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, with the columns of ``docs``.

    ``settings`` are those of ``source_targets``.
    """
    limits = _thresholds(_sized(docs, text, source, doc_id), **settings).select("key", "repeats", "below")
    marked = docs.select(whole_row(docs), _key(F.col(source)).alias("key"), _hash(F.col(doc_id), F.col(text)).alias("h"))
    taken = marked.join(limits, "key").withColumn("copies", _copies()).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")


def mix_report(spark: SparkSession, tables: str) -> DataFrame:
    """Size, its source's size and target, and the words that the mix takes, for every document."""
    sized = _sized(documents(spark, tables), "text", "source", "doc_id")
    return (sized.join(_thresholds(sized), "key")
            .select("doc_id", "size", "source_size", "target", (F.col("size") * _copies()).alias("taken")))
