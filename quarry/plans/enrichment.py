"""Transaction enrichment: the flagship job and the reports built on its output.

The job reads the daily transaction feed and the customer master as CSV,
cleans both, derives each transaction's size tier and month, attaches the
customer's names and segment, and publishes Parquet partitioned by category.

Plan shape: each input is scanned once.  The cleaned customer dimension is
computed once, kept, measured and - when under the broadcast bound - shipped
to every task, so the join doesn't shuffle the transaction feed; the write
shuffles it once, by category, for few large files per directory.  Above the
bound the join falls back to a sort-merge join, where adaptive execution
splits the partitions of very active customers.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.functions.dates import parse_date
from quarry.functions.segments import canonical_segment
from quarry.operators.audit import StepRecorder
from quarry.operators.enrichment import (
    CUSTOMER_SCHEMA,
    FILL_SLACK_BYTES,
    TRANSACTION_SCHEMA,
    attach_customers,
    clean_customers,
    clean_transactions,
    derive_transaction_columns,
)
from quarry.operators.joins import broadcast_if_small, join_anti, join_lookup
from quarry.operators.partitioning import spread_by_key
from quarry.session import catalog_dir, read_table, run_dir
from quarry.sinks.files import save_table, write_partitioned
from quarry.sinks.jdbc import write_jdbc_batched
from quarry.sources.files import LOSSLESS_CSV_READ, read_csv_typed

log = logging.getLogger(__name__)

ENRICHED_SCHEMA = (
    "customer_id bigint, transaction_id bigint, amount double, transaction_date date, "
    "amount_category string, year int, month int, first_name string, last_name string, "
    "full_name string, category string"
)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """Read the published data set; category is read as text, whatever its values."""
    return spark.read.schema(ENRICHED_SCHEMA).parquet(path)


def run_enrichment(
    spark: SparkSession,
    transactions_path: str,
    customers_path: str,
    out_path: str,
    multiline: bool = False,
    broadcast: bool | None = None,
) -> DataFrame:
    """Run the enrichment job end to end and return its stage metrics table.

    Inputs are CSV with header read through declared schemas (the booking day
    as text); the output replaces ``out_path``.  Row counts are observed while
    the data flows, so counting costs no extra scan.  ``multiline`` is only
    needed when quoted values hold line breaks (such files are not split).
    Any error is logged and re-raised; the caller's session is left running.
    """
    opts = dict(LOSSLESS_CSV_READ, multiLine=str(multiline).lower())
    rec = StepRecorder()
    kept = None
    try:
        t0 = time.monotonic()
        tx_raw = rec.mark(read_csv_typed(spark, transactions_path, TRANSACTION_SCHEMA, **opts), "tx_in")
        cu_raw = rec.mark(read_csv_typed(spark, customers_path, CUSTOMER_SCHEMA, **opts), "cu_in")
        tx_clean = rec.mark(clean_transactions(tx_raw), "tx_clean")
        cu_clean = rec.mark(clean_customers(cu_raw), "cu_clean")

        # The dimension is computed once, kept, and measured before it is broadcast.
        kept = cu_clean.persist(StorageLevel.MEMORY_AND_DISK)
        used_broadcast = broadcast_if_small(kept)[1] if broadcast is None else broadcast
        t1 = time.monotonic()

        # Columns that follow from others are derived behind the shuffle by category.
        enriched = rec.mark(
            derive_transaction_columns(attach_customers(tx_clean, kept, used_broadcast, by_category=True)), "joined"
        )
        write_partitioned(enriched, out_path, ["category"], mode="overwrite", open_files=50, compression="zstd")
        t2 = time.monotonic()
        log.info("customers read: %d rows", rec.rows("cu_in"))
        log.info("transactions read: %d rows", rec.rows("tx_in"))
        log.info("enrichment written to %s (broadcast join: %s)", out_path, used_broadcast)
    except Exception:
        log.exception("enrichment job failed")
        raise
    finally:
        if kept is not None:
            kept.unpersist()

    # Steps that ran inside one action share its wall time.
    dim_s, main_s = t1 - t0, t2 - t1
    return rec.table(spark, [
        ("read_transactions", "tx_in", "tx_in", main_s),
        ("read_customers", "cu_in", "cu_in", dim_s),
        ("clean_transactions", "tx_in", "tx_clean", main_s),
        ("clean_customers", "cu_in", "cu_clean", dim_s),
        ("join", "tx_clean", "joined", main_s),
        ("write", "joined", "joined", main_s),
    ])


def enriched_rows(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """The rows the enrichment job publishes, without writing them.

    Same columns and values as the read-back: an empty category becomes null,
    as it does in the partitioned data set.
    """
    out = attach_customers(derive_transaction_columns(clean_transactions(transactions)),
                           clean_customers(customers), raw_customers=customers)
    return out.withColumn("category", F.expr("nullif(category, '')")).select(
        "customer_id", "transaction_id", "amount", "transaction_date", "amount_category",
        "year", "month", "first_name", "last_name", "full_name", "category",
    )


def category_summary(enriched: DataFrame) -> DataFrame:
    """Per category (null is a group): total rows, mean and maximum amount."""
    return enriched.groupBy("category").agg(
        F.count(F.lit(1)).alias("total"),
        F.avg("amount").alias("avg_amount"),
        F.max("amount").alias("max_amount"),
    )


def monthly_category_revenue(spend: DataFrame) -> DataFrame:
    """Revenue and transaction count per category and calendar month (dated rows), from ``customer_spend``."""
    return (
        spend.where(F.col("year").isNotNull())
        .groupBy("category", "year", "month")
        .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    )


def customer_spend(transactions: DataFrame, customers: DataFrame, period: Sequence[str] = ("year", "month")) -> DataFrame:
    """Transactions and revenue per customer and ``period`` of the enriched rows, with the customer's category.

    The feed is summed up before it meets the customers, so only one row per
    customer and period takes part in the join; without a period, one per customer.
    """
    spend = derive_transaction_columns(clean_transactions(transactions)).groupBy("customer_id", *period).agg(
        F.count(F.lit(1)).alias("n"), F.sum("amount").alias("revenue"))
    category = clean_customers(customers).select("customer_id", "category")
    return join_lookup(spend, category, "customer_id", bound=customers, slack_per_row=FILL_SLACK_BYTES)


#: Columns of each level of the revenue report.
REVENUE_LEVELS = (("category", "year", "month"), ("category", "year"), ("category",), ("year", "month"), ("year",), ())


def revenue_subtotals(spend: DataFrame) -> DataFrame:
    """Transactions, customers and revenue on every level, from ``customer_spend``.

    ``level`` names the columns that a row is grouped by, which tells a
    subtotal from a group whose category or month is null.

    A customer has one category and one row per month, so it is counted in each
    row on levels with a month, in its first row of a year on levels with a
    year, and in its very first row on the others.  No level has to gather
    distinct ids.
    """
    columns = REVENUE_LEVELS[0]
    in_year = F.row_number().over(Window.partitionBy("customer_id", "year").orderBy("month"))
    in_all = F.row_number().over(Window.partitionBy("customer_id").orderBy("year", "month"))
    marked = spread_by_key(spend, "customer_id").select("*", (in_year == 1).alias("opens_year"), (in_all == 1).alias("opens_all"))
    customers = (F.when(F.grouping("month") == 0, F.count(F.lit(1)))
                 .when(F.grouping("year") == 0, F.count_if("opens_year")).otherwise(F.count_if("opens_all")))
    totals = marked.groupingSets([[F.col(c) for c in level] for level in REVENUE_LEVELS], *columns).agg(
        F.grouping_id(*columns).alias("grouping"), F.sum("n").alias("transactions"),
        customers.alias("customers"), F.sum("revenue").alias("revenue"))
    # each column left out sets its bit, the first column's being the highest
    named = {sum(4 >> i for i, c in enumerate(columns) if c not in level): ", ".join(level) or "all" for level in REVENUE_LEVELS}
    names = F.create_map(*[F.lit(x) for pair in named.items() for x in pair])
    return totals.select(names[F.col("grouping").cast("int")].alias("level"), *columns, "transactions", "customers", "revenue")


#: Columns of the revenue calendar.
MONTHS = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")


def revenue_calendar(spend: DataFrame) -> DataFrame:
    """Revenue per category and year with a column per calendar month (null: no transaction), from ``customer_spend``.

    The months are declared, so no job has to look for them first.
    """
    months = spend.where(F.col("year").isNotNull()).groupBy("category", "year").pivot("month", list(range(1, 13))).agg(F.sum("revenue"))
    return months.toDF("category", "year", *MONTHS)


def top_customers(spend: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` customers with the greatest spend per category (ties: smaller id), from ``customer_spend``.

    Spend is first reduced to one row per (category, customer).  The filter on
    ``row_number`` lets Spark keep only the top ``k`` per category inside each
    task before the shuffle, so a large category never gathers in one task.
    """
    totals = spend.groupBy("category", "customer_id").agg(F.sum("revenue").alias("total_amount"))
    w = Window.partitionBy("category").orderBy(F.desc("total_amount"), F.asc("customer_id"))
    return (
        totals.withColumn("position", F.row_number().over(w))
        .where(F.col("position") <= k)
        .select("category", F.col("position").cast("int"), "customer_id", "total_amount")
    )


def segment_revenue(spend: DataFrame) -> DataFrame:
    """Transactions and revenue per canonical customer segment, from ``customer_spend``.

    Dirty category spellings (case, blanks, placeholders) fold onto the known
    segments; transactions without a customer count as 'Unknown'.
    """
    return (
        spend.withColumn("segment", canonical_segment("category"))
        .groupBy("segment")
        .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"))
    )


def unmatched_transactions(clean: DataFrame, customers: DataFrame) -> DataFrame:
    """Valid transactions whose customer is absent from the customer master."""
    ids = customers.select("customer_id")
    side, _ = broadcast_if_small(ids)
    return join_anti(clean, side, "customer_id")


def cleaning_audit(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows affected by each cleaning rule of the enrichment job: ``rule, rows``.

    One pass per input.  The feed is reduced to its distinct rows with their
    multiplicity (combined map-side); every rule is a property of a row, so
    its count is the multiplicity-weighted sum over distinct rows, and the
    duplicate count is rows minus distinct rows.  The customer master is
    reduced to one row per id the same way.
    """
    t = F.col
    missing = (
        t("transaction_id").isNull() | t("customer_id").isNull() | t("amount").isNull()
        | F.isnan(t("amount"))
    )
    parsed = parse_date("transaction_date")
    tx_rules = {
        "missing_required": missing,
        "amount_not_positive": ~missing & (t("amount") <= 0),
        "date_unparsed": t("transaction_date").isNotNull() & parsed.isNull(),
        "date_missing": t("transaction_date").isNull(),
    }
    versions = transactions.groupBy(*transactions.columns).agg(F.count(F.lit(1)).alias("_c"))
    tx_counts = versions.agg(
        *[F.sum(F.when(cond, t("_c")).otherwise(0)).alias(name) for name, cond in tx_rules.items()],
        (F.sum("_c") - F.count(F.lit(1))).alias("duplicate_transaction_row"),
    )
    filled = t("first_name").isNull() | t("last_name").isNull() | t("category").isNull()
    per_id = customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(filled).alias("_f")
    )
    cu_counts = per_id.agg(
        F.sum("_f").alias("customer_filled"),
        (F.sum("_c") - F.count(F.lit(1))).alias("customer_duplicate_id"),
    )

    def as_rows(counts: DataFrame) -> DataFrame:
        names = counts.columns
        entries = F.array(*[F.struct(F.lit(n).alias("rule"), F.coalesce(t(n), F.lit(0)).cast("long")
                                     .alias("rows")) for n in names])
        return counts.select(F.explode(entries).alias("e")).select("e.rule", "e.rows")

    return as_rows(tx_counts).unionByName(as_rows(cu_counts))


# ----------------------------------------------------------------------------
# Jobs over the record tables of one data set folder (``base``).
# ----------------------------------------------------------------------------

def _inputs(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, "transaction_records"), read_table(spark, base, "customer_records")


def _published_spend(spark: SparkSession, base: str, period: Sequence[str] = ("year", "month")) -> DataFrame:
    """Spend per customer and period under the category that the published data set has: an empty one is null."""
    return customer_spend(*_inputs(spark, base), period).withColumn("category", F.expr("nullif(category, '')"))


def clean_transactions_job(spark: SparkSession, base: str) -> DataFrame:
    return clean_transactions(read_table(spark, base, "transaction_records"))


def clean_customers_job(spark: SparkSession, base: str) -> DataFrame:
    return clean_customers(read_table(spark, base, "customer_records"))


def derive_transaction_columns_job(spark: SparkSession, base: str) -> DataFrame:
    return derive_transaction_columns(clean_transactions(read_table(spark, base, "transaction_records")))


def monthly_category_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return monthly_category_revenue(_published_spend(spark, base))


def revenue_subtotals_job(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by customer category, year and month, with all subtotals."""
    return revenue_subtotals(customer_spend(*_inputs(spark, base)))


def revenue_calendar_job(spark: SparkSession, base: str) -> DataFrame:
    """Revenue by customer category and year, month beside month."""
    return revenue_calendar(_published_spend(spark, base))


def canonical_category_revenue_job(spark: SparkSession, base: str) -> DataFrame:
    return segment_revenue(_published_spend(spark, base, ()))


def top_customers_per_category_job(spark: SparkSession, base: str) -> DataFrame:
    return top_customers(_published_spend(spark, base, ()), 3)


def cleaning_audit_job(spark: SparkSession, base: str) -> DataFrame:
    return cleaning_audit(*_inputs(spark, base))


def unmatched_transactions_quarantine_job(spark: SparkSession, base: str) -> DataFrame:
    """Split valid transactions into matched rows and a quarantine in one pass.

    Both land in one output folder (``matched=true`` and ``matched=false``);
    the quarantine is returned as read back, which opens only its own directory.
    """
    tx, cu = _inputs(spark, base)
    known = cu.select("customer_id").distinct().withColumn("matched", F.lit(True))
    side, _ = broadcast_if_small(known)
    tagged = clean_transactions(tx).join(side, "customer_id", "left").withColumn(
        "matched", F.coalesce(F.col("matched"), F.lit(False))
    )
    out = run_dir(spark, "quarantine")
    write_partitioned(tagged, out, ["matched"], mode="overwrite")
    return spark.read.schema(
        "transaction_id bigint, customer_id bigint, amount double, transaction_date date, matched boolean"
    ).parquet(out).where("not matched").drop("matched")


def publish_category_summary(
    summary: DataFrame,
    table: str = "analytics.transactions_summary",
    jdbc_url: str | None = None,
    jdbc_table: str = "transactions_summary",
    jdbc_props: dict[str, str] | None = None,
    location: str | None = None,
    writers: int = 4,
) -> None:
    """Replace the catalog table and append to the database table.

    The database append uses ``writers`` parallel connections, batches of
    5000 rows and read-committed isolation; URL and credentials come from
    the caller.  Without a URL only the catalog table is published.
    """
    save_table(summary, table, location)
    if jdbc_url:
        # The stored table, so that the summary is computed once.
        write_jdbc_batched(summary.sparkSession.table(table), jdbc_url, jdbc_table, n=writers, batch=5000,
                           isolation="READ_COMMITTED", **(jdbc_props or {}))
    else:
        log.warning("no database URL given; %s published to the catalog only", table)


def category_summary_to_warehouse_job(spark: SparkSession, base: str) -> DataFrame:
    """Summarise enriched rows (before writing, so '' stays '') and publish them.

    Database settings come from the session: ``quarry.warehouse.url``,
    ``quarry.warehouse.user`` and ``quarry.warehouse.password``.
    """
    tx, cu = _inputs(spark, base)
    rows = attach_customers(derive_transaction_columns(clean_transactions(tx)), clean_customers(cu),
                            raw_customers=cu)
    url = spark.conf.get("quarry.warehouse.url", None)
    props = {k: spark.conf.get(f"quarry.warehouse.{k}", None) for k in ("user", "password")}
    publish_category_summary(category_summary(rows), jdbc_url=url,
                             jdbc_props={k: v for k, v in props.items() if v},
                             location=catalog_dir(spark))
    return spark.table("analytics.transactions_summary")


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs whose result is fixed exactly.
# ----------------------------------------------------------------------------

# Valid transactions with the booking day parsed strictly as yyyy-MM-dd.
VALID_TRANSACTIONS_CTE = """valid AS (
  SELECT transaction_id, customer_id, amount,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE END AS transaction_date
  FROM transaction_records
  WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount IS NOT NULL
    AND NOT isnan(amount) AND amount > 0)"""

# Valid transactions with size tier, year and month.
DERIVED_TRANSACTIONS_CTE = VALID_TRANSACTIONS_CTE + """,
derived AS (
  SELECT transaction_id, customer_id, amount, transaction_date,
         CASE WHEN amount > 1000 THEN 'High' WHEN amount > 500 THEN 'Medium' ELSE 'Low' END
           AS amount_category,
         CAST(year(transaction_date) AS INTEGER) AS year,
         CAST(month(transaction_date) AS INTEGER) AS month
  FROM valid)"""

CLEAN_TRANSACTIONS_SQL = "WITH " + VALID_TRANSACTIONS_CTE + " SELECT * FROM valid"

DERIVE_TRANSACTION_COLUMNS_SQL = "WITH " + DERIVED_TRANSACTIONS_CTE + " SELECT * FROM derived"

UNMATCHED_TRANSACTIONS_SQL = "WITH " + VALID_TRANSACTIONS_CTE + """
SELECT * FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = v.customer_id)"""

CLEANING_AUDIT_SQL = """
WITH t AS (
  SELECT *,
         transaction_id IS NULL OR customer_id IS NULL OR amount IS NULL OR isnan(amount) AS missing,
         CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(transaction_date, '%Y-%m-%d')::DATE END AS parsed
  FROM transaction_records)
SELECT 'missing_required' AS rule, count(*) FILTER (WHERE missing)::BIGINT AS rows FROM t
UNION ALL SELECT 'amount_not_positive', count(*) FILTER (WHERE NOT missing AND amount <= 0) FROM t
UNION ALL SELECT 'date_unparsed', count(*) FILTER (WHERE transaction_date IS NOT NULL AND parsed IS NULL) FROM t
UNION ALL SELECT 'date_missing', count(*) FILTER (WHERE transaction_date IS NULL) FROM t
UNION ALL SELECT 'duplicate_transaction_row',
  (SELECT count(*) FROM transaction_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transaction_records))
UNION ALL SELECT 'customer_filled', count(*) FILTER (WHERE first_name IS NULL OR last_name IS NULL OR category IS NULL)
  FROM customer_records
UNION ALL SELECT 'customer_duplicate_id', count(*) - count(DISTINCT customer_id) FROM customer_records"""

# Enriched transactions with their customer's category.
ENRICHED_CATEGORY_CTE = DERIVED_TRANSACTIONS_CTE + """,
filled AS (
  SELECT customer_id, min((coalesce(first_name, 'Unknown'), coalesce(last_name, 'Unknown'), coalesce(category, 'Unknown'))) AS c
  FROM customer_records GROUP BY customer_id),
enriched AS (SELECT derived.*, c[3] AS category FROM derived LEFT JOIN filled USING (customer_id))"""

REVENUE_SUBTOTALS_SQL = "WITH " + ENRICHED_CATEGORY_CTE + """
SELECT CASE GROUPING(category, year, month) WHEN 0 THEN 'category, year, month' WHEN 1 THEN 'category, year' WHEN 3 THEN 'category'
       WHEN 4 THEN 'year, month' WHEN 5 THEN 'year' ELSE 'all' END AS level,
       category, year, month, count(*)::BIGINT AS transactions, count(DISTINCT customer_id)::BIGINT AS customers, sum(amount) AS revenue
FROM enriched GROUP BY GROUPING SETS ((category, year, month), (category, year), (category), (year, month), (year), ())"""

REVENUE_CALENDAR_SQL = "WITH " + ENRICHED_CATEGORY_CTE + " SELECT nullif(category, '') AS category, year, " + ", ".join(
    f"sum(amount) FILTER (WHERE month = {i}) AS {name}" for i, name in enumerate(MONTHS, 1)) + " FROM enriched WHERE year IS NOT NULL GROUP BY 1, 2"


def main(argv: list[str] | None = None) -> int:
    """Run the enrichment job as an application: ``TX_CSV CUSTOMERS_CSV OUT``.

    Returns 0 on success and 1 on failure.  A session started here is
    stopped at the end, whatever happened; a session already running in the
    process is left alone.
    """
    import sys

    args = sys.argv[1:] if argv is None else argv
    if len(args) != 3 or not all(args):
        log.error("usage: enrichment TX_CSV CUSTOMERS_CSV OUT")
        return 1
    own = SparkSession.getActiveSession() is None
    spark = SparkSession.builder.appName("transaction-enrichment").getOrCreate()
    try:
        metrics = run_enrichment(spark, *args)
        for r in metrics.collect():
            log.info("%s: %d in, %d out", r.step, r.rows_in, r.rows_out)
        return 0
    except Exception:
        return 1
    finally:
        if own:
            spark.stop()


if __name__ == "__main__":
    raise SystemExit(main())
