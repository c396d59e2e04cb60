"""Join operators: null keys, clashes, broadcast bound, salted co-partitioning."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators import joins as J
from tests.plan_text import plan_text

L = [(1, "a"), (1, "a"), (2, "b"), (None, "n"), (5, "e")]
R = [(1, "x", 10.0), (1, "y", 11.0), (2, "z", 12.0), (None, "q", 13.0), (9, "w", 14.0)]


def frames(spark):
    return (spark.createDataFrame(L, "k bigint, name string"),
            spark.createDataFrame(R, "k bigint, name string, v double"))


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_inner_multiplies_and_suffixes_clashes(spark):
    l, r = frames(spark)
    out = J.join_inner(l, r, "k")
    assert out.columns == ["k", "name_1", "name_2", "v"]
    assert out.count() == 2 * 2 + 1


def test_outer_joins(spark):
    l, r = frames(spark)
    assert J.join_left(l, r, "k").count() == 5 + 2
    assert J.join_right(l, r, "k").count() == 5 + 2
    full = J.join_full(l, r, "k")
    assert full.count() == 5 + 2 + 2
    assert full.where(F.col("k").isNull()).count() == 2  # one null key from each side


def test_semi_plus_anti_is_the_left_input(spark):
    l, r = frames(spark)
    semi, anti = J.join_semi(l, r, "k"), J.join_anti(l, r, "k")
    assert semi.columns == l.columns == anti.columns
    assert rows(semi) + rows(anti) == rows(l)
    assert (None, "n") in rows(anti)


def test_broadcast_only_under_the_bound(spark):
    l, r = frames(spark)
    side, used = J.broadcast_if_small(r, max_bytes=10**9)
    assert used and "BroadcastHashJoin" in plan_text(l.join(side, "k"))
    side, used = J.broadcast_if_small(r, max_bytes=10)
    assert not used
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert "BroadcastHashJoin" not in plan_text(l.join(side, "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_salted_copartitioned_join_equals_inner(spark):
    big = spark.range(0, 3000).select((F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50))
                                      .cast("bigint").alias("k"), F.col("id").alias("v"))
    dim = spark.createDataFrame([(7, "hot"), (7, "hot2"), (1, "one"), (None, "n")], "k bigint, d string")
    want = rows(J.join_inner(big, dim, "k"))
    got = J.join_copartitioned(big, dim, "k", n=6, split_hot=True)
    assert rows(got) == want
    plain = J.join_copartitioned(big, dim, "k", n=6)
    assert rows(plain) == want
    assert "BroadcastHashJoin" not in plan_text(plain)


def test_self_join_drops_rows_without_a_known_parent(spark):
    df = spark.createDataFrame([(1, "boss", None), (2, "ann", 1), (3, "bob", 9), (4, "self", 4)],
                               "id bigint, name string, manager_id bigint")
    got = sorted(tuple(r) for r in J.join_self(df).collect())
    assert got == [(2, "ann", "boss"), (4, "self", "self")]


def test_multi_key_and_select(spark):
    people = spark.createDataFrame([(1, "a", "2024-01-01"), (2, "b", "2024-01-02")], "id bigint, name string, d string")
    pay = spark.createDataFrame([(1, 1, "2024-01-01", 5.0), (2, 1, "2024-01-02", 6.0), (3, None, "2024-01-01", 7.0)],
                                "pid bigint, cust bigint, od string, amount double")
    out = J.join_multi_key(people, pay, [("id", "cust"), ("d", "od")])
    assert out.count() == 1 and set(out.columns) >= {"id", "cust", "d", "od"}
    sel = J.join_select(people, pay, [("id", "cust")], ["id", "name"], ["amount"])
    assert sel.columns == ["id", "name", "amount"] and sel.count() == 2


def test_hot_key_fills_partitions_by_its_share(spark):
    df = spark.range(40000).select(F.when(F.col("id") % 2 == 0, F.lit(-1)).otherwise(F.col("id")).alias("k"), "id")
    hot = J.hot_keys(df, ["k"], 20, fraction=0.5).collect()
    assert [r.k for r in hot] == [-1] and 9 <= hot[0]["_parts"] <= 12
    dim = df.select("k").distinct().withColumn("d", F.lit("x"))
    sizes = J.join_copartitioned(df, dim, "k", n=20, split_hot=True).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in sizes) == 40000 and max(r["count"] for r in sizes) < 12000
