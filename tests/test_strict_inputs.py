"""Dates, message bodies, samples and enrichment runs on awkward input (made-up records)."""

import datetime as dt

import pytest

from quarry.functions.dates import parse_date
from quarry.operators.ordering import sample_file_rows
from quarry.plans import enrichment
from quarry.session import run_dir
from quarry.sinks.files import write_csv


def test_date_with_trailing_line_break_is_no_date(spark):
    df = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",), ("\n2024-01-05",), ("2024-01-05\r\n",)], "d string")
    assert [r.x for r in df.select(parse_date("d").alias("x")).collect()] == [dt.date(2024, 1, 5), None, None, None]


def test_sample_does_not_depend_on_splits(spark):
    path = f"{run_dir(spark, 'sample-test')}/t"
    spark.range(200_000).selectExpr("id % 1000 as v").coalesce(2).write.option("parquet.block.size", 65536).parquet(path)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = set()
    try:
        for size in ("128m", "200k", "70k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.add(tuple(sorted(r.v for r in sample_file_rows(spark.read.parquet(path), 0.05, 7).collect())))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == 1 and abs(len(found.pop()) - 10_000) < 5 * 98


@pytest.mark.parametrize("broadcast", [True, False])
def test_enrichment_with_a_chosen_join(spark, broadcast):
    d = run_dir(spark, "enrich-choice")
    tx = spark.createDataFrame([(1, 11, 5.0, "2024-02-29")], "transaction_id bigint, customer_id bigint, amount double, transaction_date string")
    write_csv(tx, f"{d}/tx")
    write_csv(spark.createDataFrame([(11, "Ann", "Lee", "Retail")], "customer_id bigint, first_name string, last_name string, category string"), f"{d}/cu")
    enrichment.run_enrichment(spark, f"{d}/tx", f"{d}/cu", f"{d}/out", broadcast=broadcast)
    assert [r.full_name for r in enrichment.read_enriched(spark, f"{d}/out").collect()] == ["Ann Lee"]


def test_quarantine_is_empty_when_every_customer_is_known(spark):
    d = run_dir(spark, "known-customers")
    spark.createDataFrame([(1, 11, 5.0, "2024-02-29")], "transaction_id bigint, customer_id bigint, amount double, transaction_date string").write.parquet(f"{d}/transaction_records.parquet")
    spark.createDataFrame([(11, "Ann", "Lee", "Retail")], "customer_id bigint, first_name string, last_name string, category string").write.parquet(f"{d}/customer_records.parquet")
    assert enrichment.unmatched_transactions_quarantine_job(spark, d).count() == 0
