"""Cleaning operators: nulls vs NaN, whole-value replacement, dedup, ranges."""

import math

import pytest

from quarry.operators import cleaning as C

ROWS = [
    (1, "a", 10.0, "N/A"),
    (2, None, float("nan"), "-"),
    (3, "c", None, "a-b"),
    (None, "d", 0.0, None),
    (1, "a", 10.0, "N/A"),
]
DDL = "id bigint, name string, amount double, status string"


@pytest.fixture
def df(spark):
    return spark.createDataFrame(ROWS, DDL)


def test_drop_nulls_treats_nan_as_missing(df):
    assert sorted(r.id for r in C.drop_nulls_in(df, ["id", "amount"]).collect()) == [1, 1]
    assert C.drop_nulls_any(df).count() == 2


def test_fill_nulls_is_idempotent_and_fills_nan(df):
    once = C.fill_nulls(df, {"amount": 0, "status": "Unknown"})
    twice = C.fill_nulls(once, {"amount": 0, "status": "Unknown"})
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    amounts = [r.amount for r in once.collect()]
    assert not any(a is None or math.isnan(a) for a in amounts)
    with pytest.raises(ValueError):
        C.fill_nulls(df, {"nope": 1})


def test_replace_values_is_whole_value(df):
    got = [r.status for r in C.replace_values(df, "status", {"N/A": "Unknown", "-": "Unknown"}).collect()]
    assert got == ["Unknown", "Unknown", "a-b", None, "Unknown"]


def test_dedup(df):
    assert C.dedup_rows(df).count() == 4
    assert C.dedup_by_key(df, ["id"]).count() == 4  # ids 1, 2, 3 and null


def test_drop_outliers_keeps_inclusive_range(spark):
    vals = [-0.01, 0.0, 10000.0, 10000.01, None, float("nan"), 5.5]
    df = spark.createDataFrame([(v,) for v in vals], "amount double")
    assert sorted(r.amount for r in C.drop_outliers(df, "amount", 0, 10000).collect()) == [0.0, 5.5, 10000.0]


def test_drop_nulls_reaches_the_scan(spark, small):
    from quarry.operators.enrichment import clean_transactions
    from quarry.session import read_table

    from tests.plan_text import plan_text

    plan = plan_text(clean_transactions(read_table(spark, small, "transaction_records")))
    for c in ("transaction_id", "customer_id", "amount"):
        assert f"IsNotNull({c})" in plan.split("PushedFilters:")[1].split("\n")[0]


def test_rule_counts_and_surplus_rows(df):
    from pyspark.sql import functions as F

    from quarry.operators.audit import rule_counts, surplus_rows

    got = {r.rule: r.rows for r in rule_counts(df, {
        "no_id": F.col("id").isNull(),
        "placeholder": F.col("status").isin("N/A", "-"),
    }).collect()}
    assert got == {"no_id": 1, "placeholder": 3}
    assert surplus_rows(df).first().rows == 1
    assert surplus_rows(df, ["id"], rule="dup_id").first().asDict() == {"rule": "dup_id", "rows": 1}
