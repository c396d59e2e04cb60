"""Summaries that repeated loads and streams keep up to date, and the tables and sketches behind reports."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from quarry.operators.enrichment import clean_transactions
from quarry.plans import customers, loads, spending
from quarry.session import read_table, run_dir
from quarry.sources.files import read_if_exists

FEED = "transaction_id bigint, customer_id bigint, amount double, transaction_date string"


def files_by_month(spark, path):
    found = defaultdict(set)
    for name in spark.read.parquet(path).inputFiles():
        found["/".join(name.split("/")[-3:-1])].add(name)
    return found


def test_only_changed_months_are_restated(spark):
    d = run_dir(spark, "test-statements")
    feed, out = f"{d}/feed", f"{d}/statements"
    first = spark.createDataFrame([(1, 7, 5.0, "2024-01-05"), (2, 7, 6.0, "2024-02-05"), (3, 8, 7.0, None)], FEED)
    assert len(loads.load_statements(first, feed, out)) == 3
    before = files_by_month(spark, out)
    late = spark.createDataFrame([(4, 7, 1.0, "2024-01-09"), (2, 7, 6.0, "2024-02-05")], FEED)
    assert loads.load_statements(late, feed, out) == ["2024/1"]
    assert loads.load_statements(late, feed, out) == []
    after = files_by_month(spark, out)
    assert {m for m in after if after[m] != before[m]} == {"year=2024/month=1"}
    rows = {(r.customer_id, r.year, r.month): (r.transactions, r.revenue, r.largest_amount) for r in read_if_exists(spark, out, loads.STATEMENT_SCHEMA).collect()}
    assert rows == {(7, 2024, 1): (2, 6.0, 5.0), (7, 2024, 2): (1, 6.0, 6.0), (8, None, None): (1, 7.0, 7.0)}


def test_a_load_that_broke_off_is_made_good(spark):
    d = run_dir(spark, "test-broken-load")
    delivery = spark.createDataFrame([(1, 7, 5.0, "2024-01-05")], FEED)
    loads.load_transactions(delivery, f"{d}/feed")
    assert loads.load_statements(delivery, f"{d}/feed", f"{d}/statements") == ["2024/1"]


def test_stored_tables_join_without_a_shuffle(spark, small):
    customers.customer_overview(spark, small)
    stored = customers.overview_of_stored(spark, "analytics.purchases_by_customer", "analytics.customers_by_customer")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan and "Exchange" not in plan


def test_buyers_are_counted_once_per_period(spark, small):
    rows = clean_transactions(read_table(spark, small, "transaction_records")).where("month(transaction_date) <= 2")
    path = run_dir(spark, "test-buyers")
    spending.store_daily_buyers(rows, path)
    spending.store_daily_buyers(rows.where("day(transaction_date) = 3"), path)
    got = {(r.period, r.period_start): (r.buyers, r.transactions) for r in spending.buyers_by_period(read_if_exists(spark, path, spending.DAILY_BUYERS_SCHEMA)).collect()}
    day = F.col("transaction_date")
    starts = {"day": day, "month": F.trunc(day, "month"), "year": F.trunc(day, "year"), "all": F.lit(rows.agg(F.min(day)).first()[0])}
    for period, start in starts.items():
        exact = rows.where(day.isNotNull()).groupBy(start.alias("start")).agg(F.count_distinct("customer_id").alias("buyers"), F.count("*").alias("n")).collect()
        assert sum(k[0] == period for k in got) == len(exact)
        for r in exact:
            buyers, transactions = got[period, r.start]
            assert transactions == r.n and abs(buyers - r.buyers) <= 0.05 * r.buyers
