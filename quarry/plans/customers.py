"""Jobs joining the transaction feed with the customer master (``customer_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import full_name
from quarry.operators.enrichment import FILL_SLACK_BYTES, clean_customers, clean_transactions
from quarry.operators.joins import (
    hashed_side,
    join_anti,
    join_broadcast,
    join_copartitioned as _join_copartitioned,
    join_full,
    join_inner,
    join_left,
    join_lookup,
    join_right,
    join_semi,
)
from quarry.session import catalog_dir, read_table
from quarry.plans.enrichment import VALID_TRANSACTIONS_CTE
from quarry.sinks.files import save_bucketed_table, save_table

JOINED_COLUMNS = ["customer_id", "transaction_id", "amount", "transaction_date",
                  "first_name", "last_name", "category"]


def _pair(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "transaction_records"), read_table(spark, base, "customer_records")


def _pair_to_look_up(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """Both tables; the join finds customers by hash, so a very active one's transactions are not sorted in one task."""
    tx, cu = _pair(spark, base)
    return tx, hashed_side(cu)


def join_inner_customers(spark: SparkSession, base: str) -> DataFrame:
    return join_inner(*_pair_to_look_up(spark, base), "customer_id").select(*JOINED_COLUMNS)


def join_left_customers(spark: SparkSession, base: str) -> DataFrame:
    return join_left(*_pair_to_look_up(spark, base), "customer_id").select(*JOINED_COLUMNS)


def join_right_customers(spark: SparkSession, base: str) -> DataFrame:
    return join_right(*_pair_to_look_up(spark, base), "customer_id").select(*JOINED_COLUMNS)


def join_full_customers(spark: SparkSession, base: str) -> DataFrame:
    return join_full(*_pair_to_look_up(spark, base), "customer_id").select(*JOINED_COLUMNS)


def join_semi_customers(spark: SparkSession, base: str) -> DataFrame:
    return join_semi(*_pair(spark, base), "customer_id")


def join_anti_customers(spark: SparkSession, base: str) -> DataFrame:
    return join_anti(*_pair(spark, base), "customer_id")


def join_broadcast_customers(spark: SparkSession, base: str) -> DataFrame:
    return join_broadcast(*_pair(spark, base), "customer_id").select(*JOINED_COLUMNS)


def join_lookup_customers(spark: SparkSession, base: str) -> DataFrame:
    tx, cu = _pair(spark, base)
    return join_lookup(tx, clean_customers(cu), "customer_id", bound=cu, slack_per_row=FILL_SLACK_BYTES).select(*JOINED_COLUMNS)


def join_copartitioned(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Both sides hash-partitioned on customer_id; very active customers fill several partitions."""
    tx, cu = _pair(spark, base)
    return _join_copartitioned(tx, cu, "customer_id", n, split_hot=True).select(*JOINED_COLUMNS)


def conflicting_customer_records(spark: SparkSession, base: str) -> DataFrame:
    """Customer ids whose rows disagree: rows, distinct versions and distinct segments.

    Exact copies are not conflicts.  Rows are first reduced to distinct
    versions with their multiplicity, then to one row per id; both steps
    combine map-side.
    """
    cu = read_table(spark, base, "customer_records")
    versions = cu.groupBy(*cu.columns).agg(F.count(F.lit(1)).alias("c"))
    return (
        versions.groupBy("customer_id")
        .agg(
            F.sum("c").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            # Distinct segments, a missing one counting as one more.
            (F.countDistinct("category") + F.max(F.col("category").isNull().cast("long")))
            .alias("n_categories"),
        )
        .where(F.col("n_versions") > 1)
    )


def customer_full_names(spark: SparkSession, base: str) -> DataFrame:
    cu = read_table(spark, base, "customer_records")
    return cu.select("customer_id", "first_name", "last_name",
                     full_name("first_name", "last_name").alias("full_name"))


def updates_per_customer(messages: DataFrame) -> DataFrame:
    """Per customer named in a message key (``cust-<customer_id>``): updates received and the latest one."""
    text = F.col("key").cast("string")
    customer = F.substring(text, len("cust-") + 1, 30).try_cast("bigint")
    named = messages.dropDuplicates(["topic", "partition", "offset"]).select(
        F.when(text == F.concat(F.lit("cust-"), customer.cast("string")), customer).alias("customer_id"), "timestamp")
    return named.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("updates"), F.max("timestamp").alias("last_update"))


def store_by_customer(spark: SparkSession, base: str, purchases: str, customers: str, buckets: int | None = None) -> None:
    """Store valid transactions, and customers with their updates, as tables divided alike by ``customer_id``."""
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    location = catalog_dir(spark)
    tx, cu = _pair(spark, base)
    save_bucketed_table(clean_transactions(tx), purchases, "customer_id", buckets, location)
    known = clean_customers(cu).select("customer_id", full_name("first_name", "last_name").alias("full_name"), "category")
    updates = updates_per_customer(read_table(spark, base, "message_records"))
    save_bucketed_table(known.join(updates, "customer_id", "full"), customers, "customer_id", buckets, location)


def overview_of_stored(spark: SparkSession, purchases: str, customers: str) -> DataFrame:
    """One row per customer from the tables of ``store_by_customer``.

    Each task reads a customer's bucket of both tables, so neither the sums nor
    the join shuffle anything, however often the tables are used.
    """
    bought = spark.table(purchases).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("total_amount"), F.max("transaction_date").alias("last_purchase"))
    none = F.lit(0).cast("long")
    return bought.join(spark.table(customers), "customer_id", "full").select(
        "customer_id", "full_name", "category", F.coalesce("transactions", none).alias("transactions"), "total_amount", "last_purchase",
        F.coalesce("updates", none).alias("updates"), "last_update")


def customer_overview(spark: SparkSession, base: str) -> DataFrame:
    """One row per customer: name, category, purchases and profile updates."""
    tables = ("analytics.purchases_by_customer", "analytics.customers_by_customer")
    store_by_customer(spark, base, *tables)
    return overview_of_stored(spark, *tables)


def save_catalog_table(spark: SparkSession, base: str) -> DataFrame:
    """Replace catalog table ``analytics.customers`` and read it back by name from SQL."""
    location = catalog_dir(spark)
    save_table(read_table(spark, base, "customer_records"), "analytics.customers", location)
    return spark.sql("SELECT * FROM analytics.customers")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ----------------------------------------------------------------------------

_PAIR_COLUMNS = """t.transaction_id, t.amount, t.transaction_date, c.first_name, c.last_name, c.category"""

JOIN_INNER_SQL = f"""SELECT t.customer_id, {_PAIR_COLUMNS}
FROM transaction_records t JOIN customer_records c ON t.customer_id = c.customer_id"""

JOIN_LEFT_SQL = f"""SELECT t.customer_id, {_PAIR_COLUMNS}
FROM transaction_records t LEFT JOIN customer_records c ON t.customer_id = c.customer_id"""

JOIN_RIGHT_SQL = f"""SELECT c.customer_id, {_PAIR_COLUMNS}
FROM transaction_records t RIGHT JOIN customer_records c ON t.customer_id = c.customer_id"""

JOIN_FULL_SQL = f"""SELECT coalesce(t.customer_id, c.customer_id) AS customer_id, {_PAIR_COLUMNS}
FROM transaction_records t FULL JOIN customer_records c ON t.customer_id = c.customer_id"""

JOIN_SEMI_SQL = """SELECT * FROM transaction_records t
WHERE EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = t.customer_id)"""

JOIN_ANTI_SQL = """SELECT * FROM transaction_records t
WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = t.customer_id)"""

CUSTOMER_FULL_NAMES_SQL = """SELECT customer_id, first_name, last_name,
       concat_ws(' ', first_name, last_name) AS full_name FROM customer_records"""

ALL_CUSTOMERS_SQL = "SELECT * FROM customer_records"

CONFLICTING_CUSTOMER_RECORDS_SQL = """
WITH v AS (
  SELECT customer_id, first_name, last_name, category, count(*) AS c
  FROM customer_records GROUP BY ALL)
SELECT customer_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       (count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS n_categories
FROM v GROUP BY customer_id HAVING count(*) > 1"""

CUSTOMER_OVERVIEW_SQL = "WITH " + VALID_TRANSACTIONS_CTE + """,
bought AS (
  SELECT customer_id, count(*)::BIGINT AS transactions, sum(amount) AS total_amount, max(transaction_date) AS last_purchase
  FROM valid GROUP BY customer_id),
known AS (
  SELECT customer_id, min((coalesce(first_name, 'Unknown'), coalesce(last_name, 'Unknown'), coalesce(category, 'Unknown'))) AS c
  FROM customer_records GROUP BY customer_id),
named AS (
  SELECT DISTINCT topic, "partition", "offset", timestamp, TRY_CAST(substr(decode(key), 6) AS BIGINT) AS customer_id
  FROM message_records WHERE regexp_full_match(decode(key), 'cust-(0|-?[1-9][0-9]*)')),
updated AS (
  SELECT customer_id, count(*)::BIGINT AS updates, max(timestamp) AS last_update FROM named WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT customer_id, CASE WHEN c IS NOT NULL THEN concat_ws(' ', c[1], c[2]) END AS full_name, c[3] AS category,
       coalesce(transactions, 0) AS transactions, total_amount, last_purchase, coalesce(updates, 0) AS updates, last_update
FROM bought FULL JOIN known USING (customer_id) FULL JOIN updated USING (customer_id)"""
