"""The enrichment job end to end on small hand-made CSV feeds (made-up records)."""

import datetime as dt

import pytest

from quarry.operators.enrichment import attach_customers, clean_customers
from quarry.plans import enrichment
from quarry.session import run_dir
from quarry.sinks.files import write_csv
from tests.plan_text import plan_text

# Made-up transactions: a valid row and its re-sent copy, an unknown customer,
# zero and negative amounts, NaN, a null id, bad and padded dates.
TX = [
    (1, 11, 1200.0, "2024-02-29"),
    (1, 11, 1200.0, "2024-02-29"),
    (2, 13, 500.0, "2023-02-30"),
    (3, 99, 1000.0, " 2024-01-05"),
    (4, 11, 0.0, "2024-01-01"),
    (5, 11, -3.0, "2024-01-01"),
    (6, 13, float("nan"), "2024-01-01"),
    (None, 13, 10.0, "2024-01-01"),
    (7, 15, 700.5, None),
    (8, None, 20.0, "2024-03-01"),
]
# Made-up customers: a duplicated id with conflicting rows, nulls, an empty category.
CU = [
    (11, "Ann", None, "Retail"),
    (11, "Ann", "Lee", "Online"),
    (13, None, None, ""),
    (15, " Bo ", "Kim", None),
]


def test_enrichment_job(spark):
    d = run_dir(spark, "enrich-test")
    write_csv(spark.createDataFrame(TX, "transaction_id bigint, customer_id bigint, amount double, "
                                        "transaction_date string"), f"{d}/tx")
    write_csv(spark.createDataFrame(CU, "customer_id bigint, first_name string, last_name string, "
                                        "category string"), f"{d}/cu")
    metrics = {r.step: r for r in enrichment.run_enrichment(spark, f"{d}/tx", f"{d}/cu", f"{d}/out").collect()}
    got = sorted((tuple(r) for r in enrichment.read_enriched(spark, f"{d}/out").collect()),
                 key=lambda r: (r[1], repr(r)))
    assert got == [
        (11, 1, 1200.0, dt.date(2024, 2, 29), "High", 2024, 2, "Ann", "Lee", "Ann Lee", "Online"),
        (11, 1, 1200.0, dt.date(2024, 2, 29), "High", 2024, 2, "Ann", "Lee", "Ann Lee", "Online"),
        (13, 2, 500.0, None, "Low", None, None, "Unknown", "Unknown", "Unknown Unknown", None),
        (99, 3, 1000.0, None, "Medium", None, None, None, None, "", None),
        (15, 7, 700.5, None, "Medium", None, None, " Bo ", "Kim", " Bo  Kim", "Unknown"),
    ]
    assert metrics["read_transactions"].rows_out == len(TX)
    assert metrics["clean_transactions"].rows_out == 5
    assert metrics["clean_customers"].rows_out == 3
    assert metrics["write"].rows_out == 5


def test_published_files_are_packed_tightly(spark):
    d = run_dir(spark, "enrich-packed")
    write_csv(spark.createDataFrame(TX, "transaction_id bigint, customer_id bigint, amount double, transaction_date string"), f"{d}/tx")
    write_csv(spark.createDataFrame(CU, "customer_id bigint, first_name string, last_name string, category string"), f"{d}/cu")
    enrichment.run_enrichment(spark, f"{d}/tx", f"{d}/cu", f"{d}/out")
    files = enrichment.read_enriched(spark, f"{d}/out").inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_names_are_looked_up_behind_the_shuffle_by_category(spark):
    tx = spark.createDataFrame(TX, "transaction_id bigint, customer_id bigint, amount double, transaction_date string")
    cu = clean_customers(spark.createDataFrame(CU, "customer_id bigint, first_name string, last_name string, category string"))
    plan = attach_customers(tx, cu, broadcast=True, by_category=True)
    text = plan_text(plan, "simple")
    shuffle = text.index("REBALANCE")
    assert "BroadcastHashJoin" in text[:shuffle] and "BroadcastHashJoin" in text[shuffle:]
    want = attach_customers(tx, cu, broadcast=False)
    for broadcast in (True, False):
        got = attach_customers(tx, cu, broadcast=broadcast, by_category=True).select(*want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_enrichment_job_fails_cleanly(spark):
    d = run_dir(spark, "enrich-missing")
    with pytest.raises(Exception):
        enrichment.run_enrichment(spark, f"{d}/nope", f"{d}/nope2", f"{d}/out")


def test_application_entry_point(spark):
    d = run_dir(spark, "enrich-main")
    write_csv(spark.createDataFrame(TX, "transaction_id bigint, customer_id bigint, amount double, "
                                        "transaction_date string"), f"{d}/tx")
    write_csv(spark.createDataFrame(CU, "customer_id bigint, first_name string, last_name string, "
                                        "category string"), f"{d}/cu")
    assert enrichment.main([f"{d}/tx", f"{d}/cu", f"{d}/out"]) == 0
    assert enrichment.read_enriched(spark, f"{d}/out").count() == 5
    assert enrichment.main([f"{d}/tx", "", f"{d}/out2"]) == 1
    assert enrichment.main([f"{d}/missing", f"{d}/cu", f"{d}/out3"]) == 1
    assert spark.range(1).count() == 1  # the test session is still running
