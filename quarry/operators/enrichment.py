"""Building blocks of the transaction enrichment job.

Transactions are the large fact feed; customers are the dimension.  Each step
is a ``DataFrame -> DataFrame`` function so it can be tested and reused alone
and chained with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.dates import date_part, parse_date
from quarry.functions.text import full_name
from quarry.functions.tiers import amount_category
from quarry.operators.cleaning import drop_nulls_in, fill_nulls
from quarry.operators.joins import broadcast_if_small

# Declared input schemas: no inference scan, ids stay 64-bit, the booking day
# stays text until it is parsed strictly.
TRANSACTION_SCHEMA = (
    "transaction_id bigint, customer_id bigint, amount double, transaction_date string"
)
CUSTOMER_SCHEMA = "customer_id bigint, first_name string, last_name string, category string"

REQUIRED_TRANSACTION_COLUMNS = ("transaction_id", "customer_id", "amount")
CUSTOMER_DEFAULTS = {"first_name": "Unknown", "last_name": "Unknown", "category": "Unknown"}


def clean_transactions(df: DataFrame) -> DataFrame:
    """Valid transactions with their booking day parsed.

    Keeps rows with transaction_id, customer_id and amount present, amount not
    NaN and above 0.  ``transaction_date`` becomes a date only when the whole
    text is a real ``yyyy-MM-dd`` day, otherwise null; the row stays.
    """
    return (
        drop_nulls_in(df, REQUIRED_TRANSACTION_COLUMNS)
        .where(F.col("amount") > 0)
        .withColumn("transaction_date", parse_date("transaction_date"))
    )


def clean_customers(df: DataFrame) -> DataFrame:
    """One row per customer_id with null names and category set to 'Unknown'.

    Of several rows for one customer the smallest (first_name, last_name,
    category) after filling is kept, so all three fields come from one row and
    reruns give the same choice.  Runs as an aggregation with a map-side
    partial step, so a customer repeated many times costs one row per task.
    """
    filled = fill_nulls(df.select("customer_id", "first_name", "last_name", "category"),
                        CUSTOMER_DEFAULTS)
    pick = F.min(F.struct("first_name", "last_name", "category")).alias("_c")
    return filled.groupBy("customer_id").agg(pick).select(
        "customer_id", "_c.first_name", "_c.last_name", "_c.category"
    )


def derive_transaction_columns(df: DataFrame) -> DataFrame:
    """Add ``amount_category`` (High / Medium / Low), ``year`` and ``month``."""
    return df.withColumns(
        {
            "amount_category": amount_category("amount"),
            "year": date_part("transaction_date", "year"),
            "month": date_part("transaction_date", "month"),
        }
    )


# Filling the three text fields with 'Unknown' adds at most this many bytes a row.
FILL_SLACK_BYTES = 3 * len("Unknown")


def attach_customers(transactions: DataFrame, customers: DataFrame, broadcast: bool | None = None,
                     raw_customers: DataFrame | None = None, by_category: bool = False) -> DataFrame:
    """Left lookup of each transaction's customer, then ``full_name``.

    The customer side is broadcast when it measures under the broadcast
    bound (``broadcast=None``), always (``True``) or never (``False``); a
    transaction without a customer keeps null names and an empty full_name.
    Given ``raw_customers`` (the input of ``clean_customers``), the size
    check measures that scan instead of computing the dedup twice.

    ``by_category`` gathers the rows by category, for a write partitioned by
    it.  Broadcast names are looked up after that shuffle, so it moves narrow rows.
    """
    if broadcast is None:
        _, broadcast = broadcast_if_small(customers, bound=raw_customers, slack_per_row=FILL_SLACK_BYTES)
    sides = [customers]
    if by_category and broadcast:
        sides = [customers.select("customer_id", "category"), customers.drop("category")]
    found = transactions
    for i, side in enumerate(sides):
        found = found.join(F.broadcast(side) if broadcast else side, "customer_id", "left")
        if by_category and i == 0:
            found = found.hint("rebalance", "category")
    return found.withColumn("full_name", full_name("first_name", "last_name"))
