"""Jobs over payments booked against people (``payment_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quarry.functions.dates import ingest_date
from quarry.functions.tiers import scale_amount
from quarry.operators.components import connected_components
from quarry.operators.hierarchy import organisations
from quarry.operators.joins import broadcast_if_small, join_multi_key, join_select
from quarry.session import read_table, run_dir, stored
from quarry.sinks.files import SAVE_MODES, write_avro, write_with_mode
from quarry.sources.files import read_avro


def _payments(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "payment_records")


def linked_payer_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of people tied together by payments for each other, directly or through others.

    Payments are first counted per pair of people, so a tie costs one row
    however often it was paid.
    """
    pairs = stored(_payments(spark, base).where("cust_id <> id").groupBy("id", "cust_id").agg(
        F.count(F.lit(1)).alias("n")), "payer-pairs")
    groups = connected_components(pairs.select(F.col("id").alias("a"), F.col("cust_id").alias("b")))
    sizes = groups.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("people"))
    people = groups.unionByName(sizes.select(F.col("root").alias("node"), "root")).withColumnRenamed("node", "id")
    none = F.lit(0).cast("long")
    sides = F.explode(F.array(F.struct(F.col("id").alias("who"), F.col("n").alias("paid"), none.alias("billed")),
                              F.struct(F.col("cust_id").alias("who"), none.alias("paid"), F.col("n").alias("billed"))))
    counts = pairs.select(sides.alias("s")).groupBy(F.col("s.who").alias("id")).agg(
        F.sum("s.paid").alias("paid_for_others"), F.sum("s.billed").alias("paid_by_others"))
    return people.join(sizes, "root").join(counts, "id").select("id", F.col("root").alias("group_id"), "people", "paid_for_others", "paid_by_others")


def amount_in_usd(spark: SparkSession, base: str, rate: float = 1.1) -> DataFrame:
    return _payments(spark, base).select("payment_id", "amount",
                                         scale_amount("amount", rate).alias("amount_usd"))


def stamp_ingest_date(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Every payment with the run's ingest date (default: today in UTC)."""
    return _payments(spark, base).withColumn("ingest_date", ingest_date(as_of))


def daily_payment_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per order date: payments, total amount, third-party and unbilled payments."""
    p = _payments(spark, base)
    return p.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("total_amount"),
        F.count_if(F.col("cust_id").isNotNull() & (F.col("cust_id") != F.col("id"))).alias("third_party"),
        F.count_if(F.col("cust_id").isNull()).alias("unbilled"),
    )


def join_people_payments(spark: SparkSession, base: str) -> DataFrame:
    """People matched to payments billed to them on their record date (two keys)."""
    people = read_table(spark, base, "person_records").select(
        F.col("id").alias("person_id"), "name", "date")
    pay = _payments(spark, base).select(
        "payment_id", F.col("id").alias("payer_id"), "cust_id", "order_date", "amount")
    return join_multi_key(people, pay, [("person_id", "cust_id"), ("date", "order_date")])


def join_people_payment_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Each person's id and name beside the amount of every payment they made."""
    return join_select(read_table(spark, base, "person_records"), _payments(spark, base),
                       [("id", "id")], ["id", "name"], ["amount"])


def organisation_payment_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per manager: people below them, direct and indirect, and what these people paid."""
    paid = _payments(spark, base).groupBy(F.col("id").alias("member")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    members = organisations(read_table(spark, base, "person_records"))
    return members.join(paid, "member", "left").groupBy(F.col("manager").alias("manager_id")).agg(
        F.count(F.lit(1)).alias("people"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("payments"),
        F.sum("amount").alias("total_amount"),
    )


def payment_orphans(spark: SparkSession, base: str) -> DataFrame:
    """Per order date: payments whose payer, or whose billed person, is unknown.

    Person ids are reduced to distinct values first (map-side), then joined
    to the payments twice; a null billed person is not an orphan.
    """
    pay = _payments(spark, base)
    ids = read_table(spark, base, "person_records").select("id").distinct()
    side, _ = broadcast_if_small(ids)
    payer = side.select(F.col("id").alias("payer_known")).withColumn("payer_ok", F.lit(True))
    billed = side.select(F.col("id").alias("billed_known")).withColumn("billed_ok", F.lit(True))
    tagged = (
        pay.join(payer, pay["id"] == payer["payer_known"], "left")
        .join(billed, pay["cust_id"] == billed["billed_known"], "left")
    )
    unknown_payer = F.col("payer_ok").isNull()
    unknown_billed = F.col("cust_id").isNotNull() & F.col("billed_ok").isNull()
    return (
        tagged.where(unknown_payer | unknown_billed)
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(unknown_payer).alias("unknown_payer"),
            F.count_if(unknown_billed).alias("unknown_billed"),
            F.sum("amount").alias("amount"),
        )
    )


def write_avro_files(spark: SparkSession, base: str) -> DataFrame:
    out = run_dir(spark, "payments-avro")
    write_avro(_payments(spark, base), out)
    return read_avro(spark, out)


MODE_COPIES_SCHEMA = "mode string, payment_id bigint, copies bigint"


def write_save_modes(spark: SparkSession, base: str) -> DataFrame:
    """Per save mode: write the payments with overwrite, then again with the mode,
    and count each payment's copies in the read-back.  ``errorifexists`` must
    raise on the second write and leave the first output alone."""
    pay = _payments(spark, base)
    out = run_dir(spark, "save-modes")
    results = []
    for mode in SAVE_MODES:
        path = f"{out}/{mode}"
        write_with_mode(pay, path, "overwrite")
        try:
            write_with_mode(pay, path, mode)
        except AnalysisException:
            if mode != "errorifexists":
                raise
        else:
            if mode == "errorifexists":
                raise RuntimeError("errorifexists wrote over an existing path")
        results.append(
            spark.read.parquet(path).groupBy("payment_id").agg(F.count(F.lit(1)).alias("copies"))
            .select(F.lit(mode).alias("mode"), "payment_id", "copies")
        )
    df = results[0]
    for r in results[1:]:
        df = df.unionByName(r)
    return df


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ----------------------------------------------------------------------------

AMOUNT_IN_USD_SQL = """SELECT payment_id, amount, amount * CAST('1.1' AS DOUBLE) AS amount_usd
FROM payment_records"""

DAILY_PAYMENT_RECONCILIATION_SQL = """SELECT order_date, count(*)::BIGINT AS n,
       sum(amount) AS total_amount,
       count(*) FILTER (WHERE cust_id IS NOT NULL AND cust_id <> id)::BIGINT AS third_party,
       count(*) FILTER (WHERE cust_id IS NULL)::BIGINT AS unbilled
FROM payment_records GROUP BY order_date"""

JOIN_PEOPLE_PAYMENTS_SQL = """SELECT p.id AS person_id, p.name, p.date, y.payment_id,
       y.id AS payer_id, y.cust_id, y.order_date, y.amount
FROM person_records p JOIN payment_records y ON p.id = y.cust_id AND p.date = y.order_date"""

JOIN_PEOPLE_PAYMENT_AMOUNTS_SQL = """SELECT p.id, p.name, y.amount
FROM person_records p JOIN payment_records y ON p.id = y.id"""

ALL_PAYMENTS_SQL = "SELECT * FROM payment_records"

# Payments with an unknown payer or an unknown (non-null) billed person, per order date.
PAYMENT_ORPHANS_SQL = """
WITH ids AS (SELECT DISTINCT id FROM person_records),
t AS (
  SELECT p.*, p.id NOT IN (SELECT id FROM ids) AS unknown_payer,
         p.cust_id IS NOT NULL AND p.cust_id NOT IN (SELECT id FROM ids) AS unknown_billed
  FROM payment_records p)
SELECT order_date, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE unknown_payer)::BIGINT AS unknown_payer,
       count(*) FILTER (WHERE unknown_billed)::BIGINT AS unknown_billed,
       sum(amount) AS amount
FROM t WHERE unknown_payer OR unknown_billed GROUP BY order_date"""

SAVE_MODES_SQL = """
SELECT 'overwrite' AS mode, payment_id, 1::BIGINT AS copies FROM payment_records
UNION ALL SELECT 'append', payment_id, 2 FROM payment_records
UNION ALL SELECT 'ignore', payment_id, 1 FROM payment_records
UNION ALL SELECT 'errorifexists', payment_id, 1 FROM payment_records"""

ORGANISATION_PAYMENT_TOTALS_SQL = """
WITH RECURSIVE lines AS (SELECT DISTINCT manager_id, id FROM person_records WHERE manager_id IS NOT NULL),
below AS (
  SELECT manager_id, id FROM lines
  UNION SELECT b.manager_id, l.id FROM below b JOIN lines l ON l.manager_id = b.id)
SELECT b.manager_id, count(DISTINCT b.id)::BIGINT AS people, count(p.payment_id)::BIGINT AS payments,
       sum(p.amount) AS total_amount
FROM below b LEFT JOIN payment_records p ON p.id = b.id
WHERE b.id <> b.manager_id GROUP BY b.manager_id"""

LINKED_PAYER_GROUPS_SQL = """
WITH RECURSIVE ties AS (SELECT id AS a, cust_id AS b FROM payment_records WHERE cust_id <> id),
links AS (SELECT a, b FROM ties UNION SELECT b, a FROM ties),
reached AS (SELECT a AS id, a AS other FROM links UNION SELECT r.id, l.b FROM reached r JOIN links l ON r.other = l.a)
SELECT id, min(other) AS group_id, count(*)::BIGINT AS people,
       (SELECT count(*) FROM ties WHERE a = id)::BIGINT AS paid_for_others, (SELECT count(*) FROM ties WHERE b = id)::BIGINT AS paid_by_others
FROM reached GROUP BY id"""
