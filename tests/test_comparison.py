"""Differences between two deliveries of a table."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.comparison import row_differences
from quarry.plans.spending import GroupCases
from quarry.session import read_table

NAN = float("nan")


def test_copies_nulls_and_nan(spark):
    schema = "id long, amount double, `a note` string"
    before = spark.createDataFrame([(1, 1.0, "x"), (1, 1.0, "x"), (2, None, None), (3, NAN, "n"), (4, 4.0, "old")], schema)
    after = spark.createDataFrame([("x", 1.0, 1), (None, None, 2), ("n", NAN, 3), ("new", 4.0, 4), ("new", 4.0, 4)], "`a note` string, amount double, id long")
    assert {tuple(r) for r in row_differences(before, after).collect()} == {(1, 1.0, "x", 2, 1), (4, 4.0, "old", 1, 0), (4, 4.0, "new", 0, 2)}
    assert row_differences(before, before).isEmpty()
    assert row_differences(before.limit(0), after.limit(0)).isEmpty()


def test_differences_lead_from_one_delivery_to_the_other(spark, odd):
    before = read_table(spark, odd, "payment_records")
    after = before.where("payment_id % 7 <> 0").unionByName(before.where("payment_id % 5 = 0"))
    changed = Counter()
    for *row, old, new in row_differences(before, after).collect():
        changed[tuple(row)] = new - old
    counted = Counter(map(tuple, before.collect()))
    counted.update(changed)
    assert +counted == Counter(map(tuple, after.collect()))


def test_cases_are_callable_from_sql(spark):
    # days of one customer after the first of March; a case takes ten days
    days = spark.createDataFrame([(1, d, 1, 2.0) for d in (0, 9, 10, 12, 25, None)] + [(2, 3, 4, 5.0)], "customer_id long, d int, transactions long, amount double")
    days.select("*", F.date_add(F.lit("2024-03-01").cast("date"), F.col("d")).alias("day")).createOrReplaceTempView("unusual_days")
    spark.udtf.register("group_cases", GroupCases)
    rows = spark.sql("SELECT * FROM group_cases(TABLE(unusual_days) PARTITION BY (customer_id) ORDER BY (day), 10)").collect()
    found = sorted((r.customer_id, r.opened_on and r.opened_on.day or 0, r.last_on and r.last_on.day or 0, r.transactions, r.amount) for r in rows)
    assert found == [(1, 0, 0, 1, 2.0), (1, 1, 10, 2, 4.0), (1, 11, 13, 2, 4.0), (1, 26, 26, 1, 2.0), (2, 4, 4, 4, 5.0)]
