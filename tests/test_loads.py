"""Repeated loads add each row once, however the rows are delivered."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators.enrichment import TRANSACTION_SCHEMA
from quarry.plans import loads, transactions
from quarry.session import read_table, run_dir
from quarry.sinks import files
from tests.plan_text import plan_text


def test_split_order_and_repeats_of_deliveries_do_not_matter(spark, odd):
    feed = read_table(spark, odd, "transaction_records").limit(3000)
    source = run_dir(spark, "test-feed")
    feed.write.parquet(f"{source}/transaction_records.parquet")
    feed = read_table(spark, source, "transaction_records")
    half = F.pmod(F.xxhash64(*feed.columns), F.lit(2))
    out = run_dir(spark, "test-loads")
    for rows in (feed.where(half == 1), feed, feed.where(half == 0), feed.where("false")):
        loads.load_transactions(rows, out)
    got = spark.read.schema(transactions.DERIVED_SCHEMA).parquet(out)
    want = transactions.derive_transaction_columns(transactions.clean_transactions(feed)).distinct()
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_loading_adds_files_only_where_rows_are_new(spark):
    schema = "transaction_id bigint, customer_id bigint, amount double, transaction_date string"
    out = run_dir(spark, "test-months")
    first = spark.createDataFrame([(1, 1, 5.0, "2024-01-05"), (2, 1, 6.0, "2024-02-05"), (3, 1, 7.0, None)], schema)
    loads.load_transactions(first, out)
    before = set(spark.read.parquet(out).inputFiles())
    loads.load_transactions(first.union(spark.createDataFrame([(1, 1, 5.5, "2024-01-05")], schema)), out)
    added = set(spark.read.parquet(out).inputFiles()) - before
    assert before and len(added) == 1 and "year=2024/month=1/" in added.pop()


def written_plans(monkeypatch):
    """Plans of what the loads write, in order."""
    plans, write = [], files.write_partitioned

    def noted(df, *args, **options):
        plans.append(plan_text(df))
        write(df, *args, **options)

    monkeypatch.setattr(files, "write_partitioned", noted)
    return plans


def test_new_rows_are_found_without_a_join(spark, tmp_path, monkeypatch):
    plans = written_plans(monkeypatch)
    rows = spark.createDataFrame([(1, 1, 5.0, "2024-01-01"), (1, 1, 5.0, "2024-01-01"), (2, 1, 7.0, None)], TRANSACTION_SCHEMA)
    for _ in range(2):
        loads.load_transactions(rows, str(tmp_path / "data"))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
    assert spark.read.parquet(str(tmp_path / "data")).count() == 2


def test_statements_load_new_rows_without_a_join(spark, tmp_path, monkeypatch):
    plans = written_plans(monkeypatch)
    rows = spark.createDataFrame([(1, 1, 5.0, "2024-01-01"), (2, 1, 7.0, "2024-01-02")], TRANSACTION_SCHEMA)
    for part in (rows.limit(1), rows):
        loads.load_statements(part, str(tmp_path / "data"), str(tmp_path / "statements"))
    assert len(plans) == 2 and not any("Join" in plan for plan in plans)
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "statements")).select("transactions", "revenue").collect()] == [(2, 12.0)]


def test_rows_are_compared_where_they_are_written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "PART_ROWS", 2)
    plans = written_plans(monkeypatch)
    rows = spark.createDataFrame([(n, 1, 5.0, "2024-01-01" if n % 7 else None) for n in range(20)], TRANSACTION_SCHEMA)
    for part in (rows.where("transaction_id < 9"), rows.union(rows), rows):
        loads.load_transactions(part, str(tmp_path / "data"))
    assert len(plans) == 3 and all("REPARTITION_BY_COL" in plan and "ENSURE_REQUIREMENTS" not in plan for plan in plans)
    assert sorted(r.transaction_id for r in spark.read.parquet(str(tmp_path / "data")).collect()) == list(range(20))
