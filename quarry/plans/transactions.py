"""Jobs over the daily transaction feed (``transaction_records``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import parse_date
from quarry.operators.aggregates import reduce_by_key, row_count as _row_count
from quarry.operators.audit import profile_table as _profile_table
from quarry.operators.enrichment import (
    attach_customers,
    clean_customers,
    clean_transactions,
    derive_transaction_columns,
)
from quarry.operators.ordering import estimate_rows, limit_rows, sample_file_rows, sort_rows
from quarry.operators.partitioning import cache_reused, partition_sizes, repartition_by_key, spread_by_key
from quarry.operators.windows import window_time_series
from quarry.plans.enrichment import DERIVED_TRANSACTIONS_CTE, VALID_TRANSACTIONS_CTE
from quarry.session import read_table, run_dir
from quarry.sinks.files import write_partitioned
from quarry.sources.files import read_parquet

log = logging.getLogger(__name__)

DERIVED_SCHEMA = (
    "transaction_id bigint, customer_id bigint, amount double, transaction_date date, "
    "amount_category string, year int, month int"
)
SAMPLE_SEED = 42


def _tx(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "transaction_records")


def row_count(spark: SparkSession, base: str) -> DataFrame:
    return _row_count(_tx(spark, base), "n")


def read_parquet_table(spark: SparkSession, base: str) -> DataFrame:
    return read_parquet(spark, f"{base.rstrip('/')}/transaction_records.parquet")


def parse_transaction_dates(spark: SparkSession, base: str) -> DataFrame:
    return _tx(spark, base).select(
        "transaction_id", "transaction_date", parse_date("transaction_date").alias("parsed_date")
    )


def transaction_year_month(spark: SparkSession, base: str) -> DataFrame:
    return derive_transaction_columns(clean_transactions(_tx(spark, base))).select(
        "transaction_id", "transaction_date", "year", "month"
    )


def customer_spend_totals(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum, minimum and maximum of valid amounts per customer (partial, then final)."""
    return reduce_by_key(
        clean_transactions(_tx(spark, base)),
        "customer_id",
        [
            F.count(F.lit(1)).alias("n"),
            F.sum("amount").alias("total_amount"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        ],
    )


def customer_activity_span(spark: SparkSession, base: str) -> DataFrame:
    """First and last booking day, valid transactions and distinct active days per customer."""
    dated = clean_transactions(_tx(spark, base)).where(F.col("transaction_date").isNotNull())
    days = spread_by_key(dated.select("customer_id", "transaction_date"), "customer_id", "transaction_date")
    return days.groupBy("customer_id", "transaction_date").agg(F.count(F.lit(1)).alias("n")).groupBy("customer_id").agg(
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("active_days"),
    )


def customer_running_totals(spark: SparkSession, base: str) -> DataFrame:
    """Per customer in booking order: previous amount, running total, 3-row moving mean."""
    dated = clean_transactions(_tx(spark, base)).where(F.col("transaction_date").isNotNull())
    series = window_time_series(
        dated,
        ["customer_id"],
        [F.col("transaction_date").asc(), F.col("transaction_id").asc(), F.col("amount").asc()],
        "amount",
    )
    return series.select(
        "customer_id", "transaction_id", "transaction_date", "amount",
        "prev_amount", "running_total", "moving_avg_3",
    )


def flag_late(dated: DataFrame, lag_days: int = 14) -> DataFrame:
    """Flag transactions booked well before the feed's high-water mark.

    The feed arrives in transaction_id order.  A row is late when a row with
    the same or a smaller id has a booking day more than ``lag_days`` after its
    own.  So each day needs one number only: the smallest id among the days
    that far after it.  These come from one small table with a row per day.
    """
    first = dated.groupBy("transaction_date").agg(F.min("transaction_id").alias("_id"))
    after = Window.orderBy(F.unix_date("transaction_date")).rangeBetween(lag_days + 1, Window.unboundedFollowing)
    since = first.select("transaction_date", F.min("_id").over(after).alias("_late_from"))
    late = F.coalesce(F.col("transaction_id") >= F.col("_late_from"), F.lit(False))
    return dated.join(F.broadcast(since), "transaction_date").select(*dated.columns, late.alias("is_late"))


def late_transaction_report(spark: SparkSession, base: str, lag_days: int = 14) -> DataFrame:
    """Per customer and booking month: valid dated transactions, late ones and their amount."""
    dated = clean_transactions(_tx(spark, base)).where(F.col("transaction_date").isNotNull())
    flagged = flag_late(dated, lag_days)
    return flagged.groupBy(
        "customer_id",
        F.year("transaction_date").alias("year"),
        F.month("transaction_date").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_late").alias("n_late"),
        F.coalesce(F.sum(F.when(F.col("is_late"), F.col("amount"))), F.lit(0.0)).alias("late_amount"),
    )


def sort_by_amount(spark: SparkSession, base: str) -> DataFrame:
    """Whole feed by amount, largest first: NaN first, nulls last."""
    return sort_rows(_tx(spark, base), [F.col("amount").desc_nulls_last()])


def top_transactions(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    return limit_rows(clean_transactions(_tx(spark, base)), k, [F.col("amount").desc_nulls_last()])


def sample_transactions(spark: SparkSession, base: str, fraction: float = 0.01,
                        seed: int = SAMPLE_SEED) -> DataFrame:
    return sample_file_rows(_tx(spark, base), fraction, seed)


def estimate_row_count(spark: SparkSession, base: str, fraction: float = 0.01,
                       seed: int = SAMPLE_SEED) -> DataFrame:
    return estimate_rows(_tx(spark, base), fraction, seed)


def conflicting_transaction_ids(spark: SparkSession, base: str) -> DataFrame:
    """Transaction ids sent more than once with differing content.

    Rows are first reduced to distinct versions with their multiplicity, then
    to one row per id.
    """
    tx = _tx(spark, base).where(F.col("transaction_id").isNotNull())
    # one shuffle by id serves both groupings
    versions = spread_by_key(tx, "transaction_id").groupBy(*tx.columns).agg(F.count(F.lit(1)).alias("c"))
    return (
        versions.groupBy("transaction_id")
        .agg(
            F.sum("c").alias("n_rows"),
            F.count(F.lit(1)).alias("n_versions"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
        .where(F.col("n_versions") > 1)
        .select("transaction_id", "n_rows", "n_versions", "min_amount", "max_amount")
    )


def repartition_by_customer(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    return repartition_by_key(_tx(spark, base), "customer_id", n)


def partition_skew(spark: SparkSession, base: str, n: int | None = None) -> DataFrame:
    """Rows per partition after partitioning the feed by customer_id.

    The partition count is fixed (default: the session's shuffle partitions)
    so adaptive execution does not merge partitions before they are measured.
    """
    n = n or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return partition_sizes(repartition_by_key(_tx(spark, base), "customer_id", n))


def profile_table(spark: SparkSession, base: str) -> DataFrame:
    return _profile_table(_tx(spark, base))


def write_partitioned_year_month(spark: SparkSession, base: str) -> DataFrame:
    """Derived transactions as Parquet directories by year, then month; read back."""
    out = run_dir(spark, "by-month")
    derived = derive_transaction_columns(clean_transactions(_tx(spark, base)))
    write_partitioned(derived, out, ["year", "month"], mode="overwrite", cluster=True)
    return spark.read.schema(DERIVED_SCHEMA).parquet(out)


TIER_COUNT_SCHEMA = "amount_category string, n bigint"


def cache_reused_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Clean and derive once; feed the tier counts and the category join from one kept copy.

    The kept rows live in memory and spill to disk; the input is scanned once
    for both consumers and the copy is released before returning.  The tier
    counts (at most three rows) are returned; the joined rows are written.
    """
    derived = derive_transaction_columns(clean_transactions(_tx(spark, base)))
    kept = cache_reused(derived)
    try:
        tiers = kept.groupBy("amount_category").agg(F.count(F.lit(1)).alias("n")).collect()
        cu = read_table(spark, base, "customer_records")
        joined = attach_customers(kept, clean_customers(cu), raw_customers=cu)
        write_partitioned(joined, run_dir(spark, "tier-join"), ["category"], mode="overwrite", cluster=True)
    finally:
        kept.unpersist()
    return spark.createDataFrame([(r["amount_category"], r["n"]) for r in tiers], TIER_COUNT_SCHEMA)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result is fixed exactly.
# ----------------------------------------------------------------------------

ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM transaction_records"

ALL_TRANSACTIONS_SQL = "SELECT * FROM transaction_records"

PARSE_TRANSACTION_DATES_SQL = """
SELECT transaction_id, transaction_date,
       CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE END AS parsed_date
FROM transaction_records"""

TRANSACTION_YEAR_MONTH_SQL = "WITH " + DERIVED_TRANSACTIONS_CTE + """
SELECT transaction_id, transaction_date, year, month FROM derived"""

CUSTOMER_SPEND_TOTALS_SQL = "WITH " + VALID_TRANSACTIONS_CTE + """
SELECT customer_id, count(*)::BIGINT AS n, sum(amount) AS total_amount,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM valid GROUP BY customer_id"""

CUSTOMER_ACTIVITY_SPAN_SQL = "WITH " + VALID_TRANSACTIONS_CTE + """
SELECT customer_id, min(transaction_date) AS first_date, max(transaction_date) AS last_date,
       count(*)::BIGINT AS n, count(DISTINCT transaction_date)::BIGINT AS active_days
FROM valid WHERE transaction_date IS NOT NULL GROUP BY customer_id"""

CUSTOMER_RUNNING_TOTALS_SQL = "WITH " + VALID_TRANSACTIONS_CTE + """
SELECT customer_id, transaction_id, transaction_date, amount,
       lag(amount) OVER w AS prev_amount,
       sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total,
       avg(amount) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS moving_avg_3
FROM valid WHERE transaction_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_id, amount)"""

CONFLICTING_TRANSACTION_IDS_SQL = """
WITH v AS (
  SELECT transaction_id, customer_id, amount, transaction_date, count(*) AS c
  FROM transaction_records WHERE transaction_id IS NOT NULL GROUP BY ALL)
SELECT transaction_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM v GROUP BY transaction_id HAVING count(*) > 1"""

PROFILE_TABLE_SQL = """
SELECT 1 AS position, 'transaction_id' AS column_name, 'bigint' AS data_type,
       count(*)::BIGINT AS row_count, count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS null_count
FROM transaction_records
UNION ALL SELECT 2, 'customer_id', 'bigint', count(*), count(*) FILTER (WHERE customer_id IS NULL)
FROM transaction_records
UNION ALL SELECT 3, 'amount', 'double', count(*), count(*) FILTER (WHERE amount IS NULL)
FROM transaction_records
UNION ALL SELECT 4, 'transaction_date', 'string', count(*), count(*) FILTER (WHERE transaction_date IS NULL)
FROM transaction_records"""

DERIVED_TRANSACTIONS_SQL = "WITH " + DERIVED_TRANSACTIONS_CTE + " SELECT * FROM derived"

TIER_COUNTS_SQL = "WITH " + DERIVED_TRANSACTIONS_CTE + """
SELECT amount_category, count(*)::BIGINT AS n FROM derived GROUP BY amount_category"""

# Late bookings: a day more than 14 days before the latest day among rows with
# the same or a smaller transaction_id.
LATE_TRANSACTION_REPORT_SQL = "WITH " + VALID_TRANSACTIONS_CTE + """,
dated AS (SELECT * FROM valid WHERE transaction_date IS NOT NULL),
per_id AS (SELECT transaction_id, max(transaction_date) AS d FROM dated GROUP BY transaction_id),
marks AS (SELECT transaction_id, max(d) OVER (ORDER BY transaction_id
          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark FROM per_id),
flagged AS (
  SELECT t.customer_id, t.amount, t.transaction_date,
         t.transaction_date < m.mark - INTERVAL 14 DAY AS is_late
  FROM dated t JOIN marks m USING (transaction_id))
SELECT customer_id, CAST(year(transaction_date) AS INTEGER) AS year,
       CAST(month(transaction_date) AS INTEGER) AS month, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE is_late)::BIGINT AS n_late,
       coalesce(sum(amount) FILTER (WHERE is_late), 0.0) AS late_amount
FROM flagged GROUP BY ALL"""

