"""Reports on how customers spend over time (``transaction_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.enrichment import clean_transactions, derive_transaction_columns
from quarry.operators.partitioning import spread_by_key
from quarry.plans.enrichment import DERIVED_TRANSACTIONS_CTE, VALID_TRANSACTIONS_CTE
from quarry.session import read_table, run_dir
from quarry.sinks.files import replace_partitions
from quarry.sources.files import read_if_exists


def _valid(spark: SparkSession, base: str) -> DataFrame:
    return clean_transactions(read_table(spark, base, "transaction_records"))


def customer_retention(spark: SparkSession, base: str) -> DataFrame:
    """Per month of first purchase: customers who bought again each later month, and their revenue.

    The feed is reduced to one row per customer and month first, so the window
    over a customer sees no more rows than there are months.
    """
    month = F.trunc("transaction_date", "month")
    active = (_valid(spark, base).where(F.col("transaction_date").isNotNull())
              .groupBy("customer_id", month.alias("month")).agg(F.sum("amount").alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = active.withColumn("cohort_month", first).groupBy(
        "cohort_month", since.alias("months_since")
    ).agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue"))
    # Every customer of a cohort bought in its first month, so that row counts the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_since", "customers",
                          (F.col("customers") / size).alias("retention"), "revenue")


def daily_revenue_trend(spark: SparkSession, base: str, n: int = 7) -> DataFrame:
    """Daily revenue per amount tier with its mean over the last ``n`` days that had any."""
    if n < 1:
        raise ValueError("a moving average spans at least one day")
    daily = (derive_transaction_columns(_valid(spark, base)).where(F.col("transaction_date").isNotNull())
             .groupBy("amount_category", "transaction_date")
             .agg(F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("revenue")))
    recent = Window.partitionBy("amount_category").orderBy("transaction_date").rowsBetween(1 - n, 0)
    return daily.withColumn("moving_avg", F.avg("revenue").over(recent))


#: Log2 of a buyer sketch's registers: a standard error of 0.6 %, and at most 32 KB a day.
SKETCH_PRECISION = 15
DAILY_BUYERS_SCHEMA = "buyers binary, transactions bigint, transaction_date date"


def store_daily_buyers(transactions: DataFrame, path: str) -> None:
    """Store one summary per booking day of ``transactions``, replacing that of the same day: who bought (a sketch), and how often."""
    daily = transactions.where(F.col("transaction_date").isNotNull()).groupBy("transaction_date").agg(
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"), F.count(F.lit(1)).alias("transactions"))
    replace_partitions(daily.select("buyers", "transactions", "transaction_date"), path, ["transaction_date"])


def buyers_by_period(daily: DataFrame) -> DataFrame:
    """Different buyers per day, month, year and overall, from stored daily summaries alone.

    Sketches of several days merge into the sketch of all their buyers, so a
    customer who comes back counts once.
    """
    day = F.col("transaction_date")
    starts = {"day": day, "month": F.trunc(day, "month"), "year": F.trunc(day, "year"), "all": F.lit(None).cast("date")}
    periods = F.explode(F.array(*[F.struct(F.lit(name).alias("period"), start.alias("start")) for name, start in starts.items()]))
    return daily.select("*", periods.alias("p")).groupBy("p").agg(
        F.min(day).alias("first_day"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"), F.sum("transactions").alias("transactions")
    ).select("p.period", F.coalesce("p.start", "first_day").alias("period_start"), "buyers", "transactions")


def buyers_per_period(spark: SparkSession, base: str) -> DataFrame:
    """Different buyers and transactions per day, month, year and overall."""
    path = run_dir(spark, "daily-buyers")
    store_daily_buyers(_valid(spark, base), path)
    return buyers_by_period(read_if_exists(spark, path, DAILY_BUYERS_SCHEMA))


def usual_amounts(valid: DataFrame) -> DataFrame:
    """Per customer the median amount, the lower of the two middle values if there are two.

    Counts per narrow amount band tell in which band the median lies; only the
    distinct amounts of that band are then put in order.  So a customer with a
    large share of the feed is never sorted as a whole.  The feed is divided by
    customer and band once, and all steps but the search for the band stay there.
    """
    banded = valid.select("customer_id", F.floor(F.log2("amount") * 64).alias("band"), "amount")
    amounts = spread_by_key(banded, "customer_id", "band").groupBy("customer_id", "band", "amount").agg(F.count(F.lit(1)).alias("n"))
    by_band = Window.partitionBy("customer_id").orderBy("band")
    middle = F.floor((F.sum("n").over(Window.partitionBy("customer_id")) + 1) / 2)
    counts = spread_by_key(amounts.groupBy("customer_id", "band").agg(F.sum("n").alias("n")), "customer_id")
    bands = (counts.select("customer_id", "band", "n", F.sum("n").over(by_band).alias("upto"), middle.alias("middle"))
             .where("upto >= middle and upto - n < middle")
             .select("customer_id", "band", F.expr("middle - (upto - n)").alias("place")))
    in_band = Window.partitionBy("customer_id", "band").orderBy("amount")
    return (amounts.join(bands.hint("shuffle_hash"), ["customer_id", "band"])
            .withColumn("upto", F.sum("n").over(in_band))
            .where("upto >= place")
            .groupBy("customer_id").agg(F.min("amount").alias("usual_amount")))


def unusual_transactions(spark: SparkSession, base: str, factor: float = 10) -> DataFrame:
    """Transactions above ``factor`` times their customer's median amount, for review."""
    valid = _valid(spark, base)
    # One row per customer is looked up by hash, so the feed is not sorted.
    return (valid.join(usual_amounts(valid).hint("shuffle_hash"), "customer_id")
            .where(F.col("amount") > factor * F.col("usual_amount"))
            .select(*valid.columns, "usual_amount"))


@F.udtf(returnType="customer_id bigint, opened_on date, last_on date, transactions bigint, amount double")
class GroupCases:
    """Groups a customer's days, which come in order, into cases of at most a number of days.

    Where a case begins depends on where the one before it began, so no window
    expression can tell.  Only the open case is held.  Undated rows come first
    and form a case of their own.
    """

    def __init__(self):
        self.case = None

    def eval(self, row, days: int):
        day = row["day"]
        opened_on = self.case and self.case[1]
        if self.case and (day == opened_on or opened_on and (day - opened_on).days < days):
            _, _, _, transactions, amount = self.case
            self.case = (row["customer_id"], opened_on, day, transactions + row["transactions"], amount + row["amount"])
            return
        if self.case:
            yield self.case
        self.case = (row["customer_id"], day, day, row["transactions"], row["amount"])

    def terminate(self):
        if self.case:
            yield self.case


def review_cases(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Unusual transactions bundled for review: a case opens with a customer's first one and takes those of the next ``days`` days.

    They are summed up per day first, so a customer never has more rows than
    there are booking days.
    """
    daily = unusual_transactions(spark, base).groupBy("customer_id", F.col("transaction_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("amount"))
    return GroupCases(daily.asTable().partitionBy("customer_id").orderBy("day"), F.lit(days))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ----------------------------------------------------------------------------

CUSTOMER_RETENTION_SQL = "WITH " + VALID_TRANSACTIONS_CTE + """,
dated AS (
  SELECT customer_id, amount, date_trunc('month', transaction_date)::DATE AS month,
         min(date_trunc('month', transaction_date)::DATE) OVER (PARTITION BY customer_id) AS cohort_month
  FROM valid WHERE transaction_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since,
       count(DISTINCT customer_id)::BIGINT AS customers,
       count(DISTINCT customer_id) / any_value(size) AS retention, sum(amount) AS revenue
FROM dated JOIN sizes USING (cohort_month) GROUP BY ALL"""

# Seven days.
DAILY_REVENUE_TREND_SQL = "WITH " + DERIVED_TRANSACTIONS_CTE + """,
daily AS (
  SELECT amount_category, transaction_date, count(*)::BIGINT AS transactions, sum(amount) AS revenue
  FROM derived WHERE transaction_date IS NOT NULL GROUP BY ALL)
SELECT *, avg(revenue) OVER (PARTITION BY amount_category ORDER BY transaction_date
                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS moving_avg
FROM daily"""

# Ten times the lower median.
UNUSUAL_TRANSACTIONS_CTE = VALID_TRANSACTIONS_CTE + """,
placed AS (
  SELECT customer_id, amount, row_number() OVER (PARTITION BY customer_id ORDER BY amount) AS place,
         count(*) OVER (PARTITION BY customer_id) AS n
  FROM valid),
usual AS (SELECT customer_id, amount AS usual_amount FROM placed WHERE place = (n + 1) // 2),
unusual AS (
  SELECT transaction_id, customer_id, amount, transaction_date, usual_amount
  FROM valid JOIN usual USING (customer_id) WHERE amount > 10 * usual_amount)"""
UNUSUAL_TRANSACTIONS_SQL = "WITH " + UNUSUAL_TRANSACTIONS_CTE + " SELECT * FROM unusual"

# Thirty days.
REVIEW_CASES_SQL = "WITH RECURSIVE " + UNUSUAL_TRANSACTIONS_CTE + """,
openings AS (
  SELECT customer_id, min(transaction_date) AS opened_on FROM unusual WHERE transaction_date IS NOT NULL GROUP BY customer_id
  UNION ALL
  SELECT customer_id, min(transaction_date) FROM openings JOIN unusual USING (customer_id)
  WHERE transaction_date >= opened_on + 30 GROUP BY customer_id),
in_case AS (
  SELECT unusual.*, (SELECT max(opened_on) FROM openings o WHERE o.customer_id = unusual.customer_id AND opened_on <= transaction_date) AS opened_on
  FROM unusual)
SELECT customer_id, opened_on, max(transaction_date) AS last_on, count(*)::BIGINT AS transactions, sum(amount) AS amount
FROM in_case GROUP BY customer_id, opened_on"""
