"""Ordered computations against a brute-force walk, with groups whole and cut into parts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators.windows import dedup_ordered, rank_in_group, window_time_series


def brute_series(rows):
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    out = {}
    for g, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        total, hist = 0.0, []
        for r in rs:
            total += r[2]
            prev = hist[-1] if hist else None
            window = (hist[-2:] + [r[2]])
            out[r[3]] = (prev, total, sum(window) / len(window))
            hist.append(r[2])
    return out


@pytest.mark.parametrize("group_rows", [10**6, 70])
def test_time_series_matches_brute_force_with_a_hot_group(spark, group_rows):
    rnd = random.Random(5)
    rows = []
    for i in range(4000):
        g = 1 if i % 3 == 0 else rnd.randint(2, 40)  # group 1 holds a third of the rows
        rows.append((g, rnd.randint(0, 500), round(rnd.uniform(0.25, 900), 2), i))
    df = spark.createDataFrame(rows, "g bigint, t int, v double, uid int")
    out = window_time_series(df, ["g"], [F.col("t"), F.col("v"), F.col("uid")], "v",
                             prev="p", running="r", moving="m", group_rows=group_rows)
    want = brute_series([(g, (t, v, uid), v, uid) for g, t, v, uid in rows])
    got = {r.uid: (r.p, r.r, r.m) for r in out.collect()}
    assert len(got) == len(rows)
    for uid, (p, r, m) in want.items():
        gp, gr, gm = got[uid]
        assert gp == p
        assert math.isclose(gr, r, rel_tol=1e-9) and math.isclose(gm, m, rel_tol=1e-9)


def test_large_group_is_numbered_across_parts(spark):
    df = spark.range(0, 2000).select(F.lit(1).alias("g"), F.col("id").alias("o"))
    ranked = rank_in_group(df, ["g"], [F.col("o")], out="i", group_rows=100)
    assert sorted((r.o, r.i) for r in ranked.collect()) == [(o, o + 1) for o in range(2000)]


@pytest.mark.parametrize("group_rows", [10**6, 25])
def test_rank_law_with_nulls_nan_and_ties(spark, group_rows):
    vals = [(None, 1.0), (None, None), ("a", float("nan")), ("a", 5.0), ("a", 5.0), ("a", None),
            ("b", 1.0)] * 30
    df = spark.createDataFrame([(i, c, a) for i, (c, a) in enumerate(vals)], "id int, c string, a double")
    out = rank_in_group(df, ["c"], [F.col("a").desc_nulls_last()], out="rank",
                        group_rows=group_rows).collect()
    by = defaultdict(list)
    for r in out:
        by[r.c].append((r.rank, r.a))
    for c, rs in by.items():
        rs.sort()
        assert [k for k, _ in rs] == list(range(1, len(rs) + 1))
        amounts = [a for _, a in rs]
        key = [(-1 if a is not None and math.isnan(a) else 0 if a is not None else 1,
                -(a or 0) if a is not None and not math.isnan(a) else 0) for a in amounts]
        assert key == sorted(key)


def test_dedup_ordered_keeps_the_greatest(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 7, "y"), (2, 1, "z"), (1, 7, "y")], "k int, t int, s string")
    got = sorted(tuple(r) for r in dedup_ordered(df, ["k"], ["t", "s"]).collect())
    assert got == [(1, 7, "y"), (2, 1, "z")]


@pytest.mark.parametrize("group_rows", [10**6, 1])
def test_running_sums_restart_per_group_with_special_values(spark, group_rows):
    inf = float("inf")
    rows = [(1, 1, 1e15), (1, 2, float("nan")), (1, 3, 1.0), (2, 1, 0.01), (2, 2, 0.02),
            (3, 1, inf), (3, 2, 1.0), (4, 1, inf), (4, 2, -inf), (5, 1, None), (5, 2, 2.5)]
    df = spark.createDataFrame(rows, "g int, t int, v double")
    out = {(r.g, r.t): (r.r, r.p) for r in window_time_series(
        df, ["g"], [F.col("t")], "v", prev="p", running="r", moving="m",
        group_rows=group_rows).collect()}
    assert out[(1, 1)][0] == 1e15 and math.isnan(out[(1, 2)][0]) and math.isnan(out[(1, 3)][0])
    assert out[(2, 1)][0] == 0.01 and out[(2, 2)][0] == 0.01 + 0.02
    assert out[(3, 2)][0] == inf and math.isnan(out[(4, 2)][0])
    assert out[(5, 1)] == (None, None) and out[(5, 2)] == (2.5, None)
    assert math.isnan(out[(1, 3)][1])


@pytest.mark.parametrize("n", [1, 3, 5, 40])
def test_matches_spark_windows_with_nulls_and_nan_across_parts(spark, n):
    from pyspark.sql import Window

    rnd = random.Random(11)
    rows = []
    for i in range(3000):
        g = 1 if i % 2 == 0 else rnd.choice([2, 3, None])
        r = rnd.random()
        v = None if r < 0.05 else float("nan") if r < 0.07 else round(rnd.uniform(-50, 900), 2)
        rows.append((g, i, v))
    df = spark.createDataFrame(rows, "g int, o int, v double")
    got = window_time_series(df, ["g"], [F.col("o")], "v", n=n, prev="p", running="r", moving="m", group_rows=30)
    w = Window.partitionBy("g").orderBy("o")
    want = df.select("g", "o", "v", F.lag("v").over(w).alias("p"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("r"),
                     F.avg("v").over(w.rowsBetween(1 - n, 0)).alias("m"))

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)

    g = {r.o: r for r in got.collect()}
    for r in want.collect():
        x = g[r.o]
        assert same(x.p, r.p) and same(x.r, r.r) and same(x.m, r.m), (r, x)
