"""Loads that run again and again and add only what is new to a partitioned data set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.operators.enrichment import clean_transactions, derive_transaction_columns
from quarry.plans.enrichment import DERIVED_TRANSACTIONS_CTE
from quarry.plans.messages import message_stream, run_to_completion
from quarry.plans.transactions import DERIVED_SCHEMA
from quarry.session import run_dir
from quarry.sinks.files import append_missing_rows, restate_partitions
from quarry.sources.files import read_if_exists
from quarry.sources.kafka import stream_read_kafka
from quarry.streaming.messages import parsed_messages

LOADED_MESSAGE_SCHEMA = (
    "topic string, partition int, offset bigint, timestamp timestamp, key string, id bigint, "
    "details struct<address:struct<city:string>,phone:string>, items array<string>, event_date date"
)

STATEMENT_SCHEMA = "customer_id bigint, transactions bigint, revenue double, largest_amount double, year int, month int"
DAILY_BURST_SCHEMA = "key string, started_at timestamp, ended_at timestamp, updates bigint, event_date date"


def load_transactions(delivery: DataFrame, output: str) -> list[str]:
    """Clean one delivery of the feed and add its new rows to ``output``, by year and month.

    Late rows join the months loaded earlier and repeated rows are stored
    once, so neither the order of deliveries nor loading one twice matters.
    A corrected transaction stands beside the earlier row.  Returns the months
    (``year/month``) that the delivery has rows for.
    """
    return append_missing_rows(derive_transaction_columns(clean_transactions(delivery)), output, ["year", "month"])


def customer_statements(transactions: DataFrame) -> DataFrame:
    """Per customer and month: transactions, revenue and the largest amount."""
    return transactions.groupBy("customer_id", "year", "month").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("revenue"), F.max("amount").alias("largest_amount"))


def load_statements(delivery: DataFrame, transactions: str, statements: str) -> list[str]:
    """Load one delivery (see ``load_transactions``) and restate the customers' monthly statements.

    Only months for which the delivery brought new transactions are computed
    and replaced; the files of all others stay.  Returns those months.
    """
    months = load_transactions(delivery, transactions)
    loaded = read_if_exists(delivery.sparkSession, transactions, DERIVED_SCHEMA)
    return restate_partitions(loaded, statements, ["year", "month"], customer_statements, "transactions", months)


def daily_bursts(updates: DataFrame, pause_seconds: int) -> DataFrame:
    """Per key and day: stretches of updates without a pause of more than ``pause_seconds``."""
    # A session takes in what comes before its end, so the end lies just behind the longest pause.
    session = F.session_window("timestamp", f"{pause_seconds * 1_000_000 + 1} microseconds")
    return updates.groupBy("event_date", "key", session).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count(F.lit(1)).alias("updates")
    ).select("key", "started_at", "ended_at", "updates", "event_date")


def load_update_bursts(records: DataFrame, output: str, checkpoint: str, pause_seconds: int = 1800) -> None:
    """Group a stream's waiting records into bursts per key, and end; ``read_update_bursts`` gives the result.

    Records may come again or years late: they are kept by event date, each
    once, and the bursts of the dates that a batch changes are replaced.  So the
    stream has no state that grows, and a batch that runs again changes nothing.
    """
    spark = records.sparkSession
    rows = records.where(F.col("key").isNotNull()).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key"), "timestamp", utc_day("timestamp").alias("event_date"))

    def add(batch: DataFrame, _: int) -> None:
        days = append_missing_rows(batch, f"{output}/updates", ["event_date"], ["topic", "partition", "offset"])
        updates = read_if_exists(spark, f"{output}/updates", rows.schema)
        restate_partitions(updates, f"{output}/bursts", ["event_date"], lambda df: daily_bursts(df, pause_seconds), "updates", days)

    run_to_completion(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def read_update_bursts(spark: SparkSession, output: str, pause_seconds: int = 1800) -> DataFrame:
    """Bursts that ``load_update_bursts`` stored; those that go on past midnight are put together."""
    parts = read_if_exists(spark, f"{output}/bursts", DAILY_BURST_SCHEMA)
    order = Window.partitionBy("key").orderBy("started_at")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(order))
    first = F.coalesce(pause > pause_seconds * 1_000_000, F.lit(True)).cast("long")
    return (parts.withColumn("first", first).withColumn("burst", F.sum("first").over(order)).groupBy("key", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("updates").alias("updates")).drop("burst"))


def customer_update_bursts(spark: SparkSession, base: str) -> DataFrame:
    """Bursts of profile updates per customer key, from the message feed read as a stream."""
    d = run_dir(spark, "update-bursts")
    load_update_bursts(message_stream(spark, base), f"{d}/data", f"{d}/checkpoint")
    return read_update_bursts(spark, f"{d}/data")


def load_messages(records: DataFrame, output: str, checkpoint: str) -> None:
    """Add a stream's waiting records to ``output``, by event date, and end.

    The next run with the same ``checkpoint`` carries on where this one
    stopped.  A record delivered again, in this run or a later one, is found in
    its date's partition and left out, so no state grows with the stream.
    """
    rows = parsed_messages(records).withColumn("event_date", utc_day("timestamp"))

    def add(batch: DataFrame, _: int) -> None:
        append_missing_rows(batch, output, ["event_date"], ["topic", "partition", "offset"])

    run_to_completion(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
                      .trigger(availableNow=True).start())


def load_topics(spark: SparkSession, servers: str, topics: Sequence[str], output: str, checkpoint: str) -> None:
    """Scheduled job: load what is new in ``topics`` (see ``load_messages``)."""
    load_messages(stream_read_kafka(spark, servers, ",".join(topics)), output, checkpoint)


# Reference SQL (DuckDB): the data set after all deliveries.
LOADED_TRANSACTIONS_SQL = "WITH " + DERIVED_TRANSACTIONS_CTE + " SELECT DISTINCT * FROM derived"

# The statements after all deliveries.
CUSTOMER_STATEMENTS_SQL = "WITH " + DERIVED_TRANSACTIONS_CTE + """
SELECT customer_id, year, month, count(*)::BIGINT AS transactions, sum(amount) AS revenue, max(amount) AS largest_amount
FROM (SELECT DISTINCT * FROM derived) GROUP BY ALL"""

# A record opens a burst when more than 30 minutes lie between it and the one before.
UPDATE_BURSTS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, timestamp FROM message_records WHERE key IS NOT NULL),
marked AS (
  SELECT *, coalesce(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) > 1800000000, true)::INT AS first
  FROM r WINDOW w AS (PARTITION BY key ORDER BY timestamp, topic, "partition", "offset")),
placed AS (
  SELECT *, sum(first) OVER (PARTITION BY key ORDER BY timestamp, topic, "partition", "offset") AS burst FROM marked)
SELECT key, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*)::BIGINT AS updates
FROM placed GROUP BY key, burst"""
