"""File sources and sinks: lossless round trips, save modes, partition pruning, jobs."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry import sinks, sources
from quarry.session import run_dir
from quarry.sinks.files import OPEN_FILES_CONF, write_partitioned
from tests.plan_text import plan_text

# Made-up contact rows with awkward text: delimiters, quotes, line breaks, blanks.
AWKWARD = [
    ("0001", 'Doe, "Jo"', "a\nb", "  pad  ", "", "NULL"),
    ("0002", None, "\ttab", "ß straße", "0044", "x" * 3000),
    ("0002", None, "\ttab", "ß straße", "0044", "x" * 3000),
    ("0003", "", None, ",", '"', "\r\n"),
]
DDL = "record_no string, full_name string, email string, city string, phone string, note string"


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_csv_round_trip_is_lossless(spark):
    df = spark.createDataFrame(AWKWARD, DDL)
    out = run_dir(spark, "csv-test")
    sinks.write_csv(df, out)
    back = sources.read_csv_strings(spark, out, **sources.LOSSLESS_CSV_READ)
    assert back.columns == df.columns and rows(back) == rows(df)


def test_typed_csv_binds_by_position_and_checks_the_header(spark):
    df = spark.createDataFrame([(1, "a", 1.5, "2024-01-02"), (2, None, float("nan"), None)],
                               "id bigint, name string, amount double, date string")
    df = df.withColumn("date", F.to_date("date"))
    out = run_dir(spark, "typed-csv")
    sinks.write_csv(df, out)
    back = sources.read_csv_typed(spark, out, "id bigint, name string, amount double, date date",
                                  **sources.LOSSLESS_CSV_READ)
    assert repr(rows(back)) == repr(rows(df))
    with pytest.raises(Exception):
        sources.read_csv_typed(spark, out, "id bigint, nom string, amount double, date date",
                               **sources.LOSSLESS_CSV_READ).collect()
    headerless = run_dir(spark, "headerless")
    df.select("id", "name").write.options(**sinks.LOSSLESS_CSV_WRITE).csv(headerless)
    back = sources.read_csv_typed(spark, headerless, "id bigint, name string", header=False,
                                  **sources.LOSSLESS_CSV_READ)
    assert rows(back) == rows(df.select("id", "name"))


def test_json_array_documents(spark):
    d = run_dir(spark, "json-doc")
    # A made-up profile document: null struct, null address, empty and null-holding arrays.
    doc = ('[\n  {"id": 1, "details": {"address": null, "phone": "5"}, "items": []},\n'
           '  {"id": 2, "details": null, "items": [null, "a"]},\n  {"id": 3}\n]')
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.text(d)
    schema = "id bigint, details struct<address:struct<city:string>,phone:string>, items array<string>"
    got = sorted(tuple(r) for r in sources.read_json(spark, d, schema=schema).collect())
    assert got[0][1].address is None and got[0][2] == []
    assert got[1][1] is None and got[1][2] == [None, "a"]
    assert got[2][1:] == (None, None)


def test_save_modes(spark):
    df = spark.range(3)
    path = run_dir(spark, "modes")
    sinks.write_with_mode(df, path, "overwrite")
    sinks.write_with_mode(df, path, "append")
    assert spark.read.parquet(path).count() == 6
    sinks.write_with_mode(df, path, "ignore")
    assert spark.read.parquet(path).count() == 6
    with pytest.raises(AnalysisException):
        sinks.write_with_mode(df, path, "errorifexists")
    with pytest.raises(ValueError):
        sinks.write_with_mode(df, path, "sometimes")


def test_partition_pruning_reads_only_selected_directories(spark):
    df = spark.range(100).select((F.col("id") % 4).cast("int").alias("m"), F.col("id"))
    path = run_dir(spark, "parts")
    sinks.write_partitioned(df, path, ["m"])
    sel = sources.read_partitions(spark, path, F.col("m") == 2)
    assert sel.count() == 25
    text = plan_text(sel)
    assert "PartitionFilters: [isnotnull(m" in text and "= 2)" in text


def test_orc_and_avro_round_trips(spark):
    df = spark.createDataFrame([(1, "a", None), (2, None, 2.5)], "id bigint, s string, v double")
    for write, read in ((sinks.write_orc, sources.read_orc), (sinks.write_avro, sources.read_avro)):
        path = run_dir(spark, "fmt")
        write(df, path)
        assert rows(read(spark, path)) == rows(df)


def test_files_kept_open_hold_the_same_rows(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "cast(id % 7 as string) as k")
    before = spark.conf.get(OPEN_FILES_CONF)
    for n in (0, 3, 50):
        write_partitioned(df, str(tmp_path / f"{n}"), ["k"], open_files=n)
        got = spark.read.schema("id bigint, k string").parquet(str(tmp_path / f"{n}"))
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, df.collect()))
        assert spark.conf.get(OPEN_FILES_CONF) == before
