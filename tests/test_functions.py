"""Column helpers on small, hand-made rows (edge cases included)."""

import datetime as dt

from pyspark.sql import functions as F

from quarry import functions as qf
from quarry.operators.nested import parse_json_column
from quarry.plans.customers import save_catalog_table


def col_values(spark, values, ddl, expr):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_parse_date_is_strict(spark):
    vals = ["2024-02-29", "2023-02-30", "2023-13-01", "2023-5-1", "2023/05/01", "01-05-2023",
            "2023-05-01 10:00:00", " 2023-05-01", "2023-05-01\t", "", None, "20231-01-01"]
    got = col_values(spark, vals, "s string", qf.parse_date("s"))
    assert got[0] == dt.date(2024, 2, 29)
    assert got[1:] == [None] * (len(vals) - 1)


def test_tiers_differ_on_null_and_nan(spark):
    vals = [500.0, 500.01, 1000.0, 1000.01, None, float("nan")]
    assert col_values(spark, vals, "a double", qf.risk_level("a")) == [
        "LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW", "HIGH"]
    assert col_values(spark, vals, "a double", qf.amount_category("a")) == [
        "Low", "Medium", "Medium", "High", None, "Low"]


def test_is_adult(spark):
    assert col_values(spark, [17, 18, 21, 22, None, -1, 999], "a int", qf.is_adult("a")) == [
        False, True, True, True, None, False, True]


def test_trims_differ(spark):
    vals = ["\t Ab\n", "  Ab  ", " Ab ", None, "\x00x\x1f"]
    assert col_values(spark, vals, "s string", qf.standardize_text("s")) == [
        "\t ab\n", "ab", " ab ", None, "\x00x\x1f"]
    assert col_values(spark, vals, "s string", qf.normalize_string("s")) == [
        "ab", "ab", " ab ", None, "x"]


def test_digits_only(spark):
    vals = ["(020) 55-1", "none", "", None, "+1 (555) 010-2345"]
    assert col_values(spark, vals, "s string", qf.digits_only("s")) == [
        "020551", "", "", None, "15550102345"]


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([("a", "b"), (None, "b"), ("a", None), (None, None), (" a", "")],
                               "f string, l string")
    got = [r[0] for r in df.select(qf.full_name("f", "l")).collect()]
    assert got == ["a b", "b", "a", "", " a "]


def test_case_mapping_follows_unicode_defaults(spark):
    vals = ["straße", "İstanbul", "ÅSA", None]
    assert col_values(spark, vals, "s string", qf.uppercase("s")) == [
        "STRASSE", "İSTANBUL", "ÅSA", None]
    assert col_values(spark, vals, "s string", qf.lowercase("s")) == [
        v.lower() if v is not None else None for v in vals]


def test_scale_amount_and_ingest_date(spark):
    vals = [10.0, None, float("nan")]
    got = col_values(spark, vals, "a double", qf.scale_amount("a", 1.1))
    assert got[0] == 10.0 * 1.1 and got[1] is None and got[2] != got[2]
    got = col_values(spark, [1], "a int", qf.ingest_date("2024-03-05"))
    assert got == [dt.date(2024, 3, 5)]


def test_sql_function_registration(spark):
    qf.register_sql_functions(spark)
    got = spark.sql("SELECT normalizeString(concat(char(9), ' Ab', char(10))) AS v, "
                    "normalizeString(NULL) AS n").first()
    assert got.v == "ab" and got.n is None
    from tests.plan_text import plan_text

    assert "Python" not in plan_text(spark.sql("SELECT normalizeString(cast(id AS string)) FROM range(3)"))


def test_date_part(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 9),), (None,)], "d date")
    got = df.select(qf.date_part("d", "year"), qf.date_part("d", "month")).collect()
    assert [tuple(r) for r in got] == [(2024, 3), (None, None)]
    assert dict(df.select(qf.date_part("d", "year").alias("y")).dtypes)["y"] == "int"


def test_builtin_helpers_stay_in_the_jvm(spark):
    from tests.plan_text import plan_text

    df = spark.sql("SELECT ' A ' AS s, 5.0D AS a, 20 AS n")
    out = df.select(qf.normalize_string("s"), qf.standardize_text("s"), qf.amount_category("a"),
                    qf.risk_level("a"), qf.is_adult("n"), qf.digits_only("s"), F.lit(1))
    plan = plan_text(out)
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_parse_json_column(spark):
    df = spark.createDataFrame([('{"a": 1, "b": {"c": "x"}}',), ("{}",), (None,)], "body string")
    parsed = parse_json_column(df, "body", "a long, b struct<c: string>", "value")
    assert parsed.columns == ["body", "value"]
    assert [r.value and (r.value.a, r.value.b and r.value.b.c) for r in parsed.collect()] == [(1, "x"), (None, None), None]
    assert parse_json_column(df, "body", "a long").schema["body"].dataType.simpleString() == "struct<a:bigint>"


def test_catalog_tables_lie_apart_from_run_folders(spark, small):
    files = save_catalog_table(spark, small).inputFiles()
    assert files and not any("quarry-runs" in f for f in files)
