"""Exact search for the vectors with the highest inner product, with an M-tree.

Vectors are integers.  With one more component, sqrt(M^2 - |x|^2) for the
longest length M, all vectors have the same length, and the highest inner
product with a query is the smallest distance.  The tree has three levels:
shards, the pages of a shard, and the vectors of a page.  Every node has a
routing vector, a covering radius, and its vectors' distances to that routing
vector, so that the triangle inequality rules out pages and vectors without
computing a distance.

A query first searches its most promising shard.  The score it then has to beat
decides which other shards it visits.  Shards hold a bounded number of vectors:
a routing vector with more (many copies, say) is spread over several shards.
The number of routing vectors grows with the table, and a shard is sent only to
the queries that visit it.

Defined results: vectors that are null, or hold null, NaN or infinite
components, take no part, and neither do rows without an id, nor vectors so
long (2^31) that a score may not fit 64 bits; of rows that repeat an id, each
can be found; equal scores are ordered by id; vectors meet only those with as
many components; an empty table gives an empty result; other columns take no part.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import hash_sample
from quarry.session import stored

TOP = 20
SCALE = 64
#: Routing vectors of the upper level: at least, and at most; they are taken from a sample.
ROUTES = (24, 1024)
SAMPLE = 2000
#: Longer integer vectors have scores that need more than a double's 53 bits.
_DOUBLE_LENGTH = 2.0 ** 26
MAX_LENGTH = 2.0 ** 31
#: Vectors that a shard holds at most, about; queries that meet a shard at once.
SHARD_ROWS = 50_000
QUERY_ROWS = 20_000
_PAGE_ROWS = 128
#: Allows for rounding when distances are compared, as a share of the longest vector.
_SLACK = 1e-6


def integer_vectors(rows: DataFrame, vector: str = "embedding", vec_id: str = "vec_id", scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``v``, the components as floor(scale * x), of all rows with a usable vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(finite(x.cast("double")), F.lit(False)))
    square = F.aggregate(vector, F.lit(0.0), lambda s, x: s + F.pow(x.cast("double") * scale, 2))
    return (rows.where(usable & F.col(vec_id).isNotNull()).where(square < MAX_LENGTH ** 2)
            .select(F.col(vec_id).cast("long").alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v")))


def _matrix(vectors: pd.Series, length: float) -> np.ndarray:
    """Rows of equal length ``length``: the vectors and their additional component."""
    x = np.array(vectors.tolist(), np.float64)
    return np.c_[x, np.sqrt(np.maximum(length ** 2 - (x ** 2).sum(axis=1), 0))]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def _far_apart(x: np.ndarray, k: int) -> np.ndarray:
    """Indices of up to ``k`` different rows, each as far as possible from those before it."""
    chosen, near = [0], _distances(x, x[:1])[:, 0]
    while len(chosen) < k and near.max() > 1e-3:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _distances(x, x[chosen[-1:]])[:, 0])
    return np.array(chosen)


class _Pages:
    """The pages of one shard, each with its routing vector, radius and distances, nearest first."""

    def __init__(self, ids: np.ndarray, x: np.ndarray):
        routes = x[_far_apart(x, max(1, len(x) // _PAGE_ROWS))]
        away = _distances(x, routes)
        own = away.argmin(axis=1)
        self.pages = []
        for page in np.unique(own):
            rows = np.flatnonzero(own == page)
            rows = rows[np.argsort(away[rows, page], kind="stable")]
            self.pages.append((ids[rows], x[rows], away[rows, page]))
        self.routes = routes[np.unique(own)]
        self.radius = np.array([p[2][-1] for p in self.pages])

    def search(self, ids: np.ndarray, q: np.ndarray, beat: np.ndarray, length: float, top: int):
        """Best-first: every query opens its next nearest page until none can hold a better vector.

        ``beat`` has the lowest score that is still of use; yields (query index, vector id, score).
        """
        n, slack = len(q), _SLACK * length
        # extended precision holds every score of long vectors exactly
        kind = np.float64 if length < _DOUBLE_LENGTH else np.longdouble
        exact = q[:, :-1].astype(kind)
        best_score = np.full((n, top), -np.inf, kind)
        best_id = np.full((n, top), np.iinfo(np.int64).max)
        size = (q ** 2).sum(axis=1)
        reach = lambda rows: np.sqrt(np.maximum(size[rows] + length ** 2 - 2 * np.maximum(best_score[rows, -1].astype(float), beat[rows]), 0)) + slack
        to_route = _distances(q, self.routes)
        nearest = np.maximum(to_route - self.radius, 0)
        order = np.argsort(nearest, axis=1, kind="stable")
        active = np.arange(n)
        for step in range(len(self.pages)):
            page = order[active, step]
            open_ = nearest[active, page] <= reach(active) + slack
            active, page = active[open_], page[open_]
            if not len(active):
                break
            for p in np.unique(page):
                rows = active[page == p]
                own_ids, x, away = self.pages[p]
                # |d(query, route) - d(vector, route)| is a lower bound of their distance
                limit = reach(rows)
                low = np.searchsorted(away, (to_route[rows, p] - limit).min() - slack)
                high = np.searchsorted(away, (to_route[rows, p] + limit).max() + slack, side="right")
                if low >= high:
                    continue
                found = exact[rows] @ x[low:high, :-1].T.astype(kind)
                found[ids[rows][:, None] == own_ids[None, low:high]] = -np.inf
                scores = np.c_[best_score[rows], found]
                names = np.c_[best_id[rows], np.broadcast_to(own_ids[low:high], found.shape)]
                keep = np.lexsort((names, -scores), axis=1)[:, :top]
                best_score[rows] = np.take_along_axis(scores, keep, axis=1)
                best_id[rows] = np.take_along_axis(names, keep, axis=1)
        good = best_score >= np.maximum(beat, np.finfo(float).min)[:, None]
        at = np.nonzero(good)
        return at[0], best_id[at], best_score[at]


def _search_shard(vectors: pd.DataFrame, queries: pd.DataFrame, length: float, top: int) -> pd.DataFrame:
    if not len(vectors) or not len(queries):
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    pages = _Pages(vectors["vec_id"].to_numpy(), _matrix(vectors["v"], length))
    q = np.array(queries["v"].tolist(), np.float64)
    ids = queries["vec_id"].to_numpy()
    row, found, score = pages.search(ids, np.c_[q, np.zeros(len(q))], queries["beat"].to_numpy(np.float64), length, top)
    return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score.astype(np.int64)})


def search_top(vectors: DataFrame, is_query: Column, top: int = TOP) -> DataFrame:
    """For every row of ``vectors`` (vec_id, v) where ``is_query`` holds: its ``top`` best other vectors by inner product.

    Returns query_id, rank, vec_id and score.  Vectors of each number of components are searched by themselves.
    """
    sizes = sorted((r.n, r["count"]) for r in vectors.groupBy(F.size("v").alias("n")).count().collect())
    found = [_search_equal(vectors.where(F.size("v") == n), count, is_query, top) for n, count in sizes]
    if not found:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    return reduce(DataFrame.unionByName, found)


def _search_equal(same: DataFrame, count: int, is_query: Column, top: int) -> DataFrame:
    """``search_top`` for vectors with equally many components."""
    square = F.aggregate("v", F.lit(0).cast("long"), lambda s, x: s + x * x)
    length = float(np.sqrt(same.agg(F.max(square)).first()[0])) + 1e-3
    n_routes = min(max(ROUTES[0], count // SHARD_ROWS), ROUTES[1])
    sample = hash_sample(same, max(SAMPLE, 8 * n_routes), "vec_id").dropDuplicates(["vec_id"]).orderBy("vec_id").toPandas()
    x = _matrix(sample["v"], length)
    routes = x[_far_apart(x, n_routes)]

    def assign(batches):
        for rows in batches:
            away = _distances(_matrix(rows["v"], length), routes) if len(rows) else np.zeros((0, 1))
            yield rows.assign(route=away.argmin(axis=1).astype(np.int32), away=away.min(axis=1))

    indexed = stored(same.mapInPandas(assign, "vec_id long, v array<long>, route int, away double"), "vector-index")
    nodes = indexed.groupBy("route").agg(F.count("*").alias("n"), F.max("away").alias("radius")).orderBy("route").toPandas()
    centers, radius = routes[nodes["route"]], nodes["radius"].to_numpy()
    parts = F.create_map(*[F.lit(int(v)) for r, n in zip(nodes["route"], nodes["n"], strict=True) for v in (r, -(-n // SHARD_ROWS))])
    shards = indexed.select("vec_id", "v", "route", F.pmod(F.xxhash64("vec_id", F.lit("part")), parts[F.col("route")]).alias("part"))
    queries = indexed.where(is_query).select("vec_id", "v")

    def visit(batches, first: bool):
        """The nodes that a query has to search: the nearest at first, then all others within reach."""
        for rows in batches:
            if not len(rows):
                continue
            q = np.c_[np.array(rows["v"].tolist(), np.float64), np.zeros(len(rows))]
            nearest = np.maximum(_distances(q, centers) - radius, 0)
            best = _distances(q, centers).argmin(axis=1)
            if first:
                at = (np.arange(len(q)), best)
            else:
                reach = np.sqrt(np.maximum((q ** 2).sum(axis=1) + length ** 2 - 2 * rows["beat"].to_numpy(), 0)) + _SLACK * length
                wanted = nearest <= reach[:, None] + _SLACK * length
                wanted[np.arange(len(q)), best] = False
                at = np.nonzero(wanted)
            yield rows.iloc[at[0]].assign(route=nodes["route"].to_numpy()[at[1]].astype(np.int32))

    def search(wanted: DataFrame, first: bool) -> DataFrame:
        visits = stored(wanted.mapInPandas(partial(visit, first=first), "vec_id long, v array<long>, beat double, route int"), "shard-visits")
        # queries meet a shard in blocks; one that nobody visits isn't sent anywhere
        load = {r.route: r["count"] // QUERY_ROWS + 1 for r in visits.groupBy("route").count().collect()}
        blocks = F.create_map(*[F.lit(x) for pair in (load or {-1: 1}).items() for x in pair])[F.col("route")]
        upto = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n.cast("long") - 1))
        visits = visits.withColumn("part", upto(parts[F.col("route")])).withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit("block")), blocks))
        copies = shards.where(F.col("route").isin(list(load))).withColumn("block", upto(blocks))
        keys = ("route", "part", "block")
        return (copies.groupBy(*keys).cogroup(visits.groupBy(*keys))
                .applyInPandas(lambda a, b: _search_shard(a, b, length, top), "query_id long, vec_id long, score long"))

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    home = stored(ranked(search(queries.withColumn("beat", F.lit(float("-inf"))), True)), "vector-search")
    least = home.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    beat = F.when(F.col("n") >= top, F.col("least").cast("double")).otherwise(F.lit(float("-inf")))
    rest = queries.join(least, queries.vec_id == least.query_id, "left").select("vec_id", "v", F.coalesce(beat, F.lit(float("-inf"))).alias("beat"))
    return ranked(home.drop("rank").unionByName(search(rest, False))).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_report(spark: SparkSession, tables: str) -> DataFrame:
    """The best matches of every twentieth vector id among all vectors."""
    rows = spark.read.parquet(f"{tables.rstrip('/')}/embeddings.parquet")
    return search_top(integer_vectors(rows), F.col("vec_id") % 20 == 0)
