"""Jobs over nested customer profiles (``profile_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import normalize_string
from quarry.operators.nested import explode_items, flatten_fields
from quarry.session import read_table, run_dir
from quarry.sinks.files import write_json
from quarry.sources.files import read_json
from quarry.streaming.messages import parsed_messages

PROFILE_SCHEMA = (
    "id bigint, details struct<address:struct<city:string>,phone:string>, items array<string>"
)


def _profiles(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "profile_records")


def flatten_profile_fields(spark: SparkSession, base: str) -> DataFrame:
    return flatten_fields(_profiles(spark, base), ["details.address.city", "details.phone"], keep=["id"])


def explode_profile_items(spark: SparkSession, base: str) -> DataFrame:
    return explode_items(_profiles(spark, base).select("id", "items"), "items", "item")


def city_item_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each product appears in profiles, per city (exact city text).

    Exploded elements are counted with a map-side partial count, so a city
    holding a quarter of all profiles costs one partial row per task.
    """
    items = _profiles(spark, base).select(
        F.col("details.address.city").alias("city"), F.explode("items").alias("item")
    )
    return items.where(F.col("item").isNotNull()).groupBy("city", "item").agg(
        F.count(F.lit(1)).alias("n")
    )


def apply_updates(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Profiles (id, details, items) after all update messages, with ``updated_at``.

    A message replaces the fields it carries, so a profile needs only the
    latest details and the latest items sent for it.  Copies and messages
    applied before change nothing.
    """
    sent = F.struct("timestamp", "offset", "partition", "topic")
    updates = parsed_messages(records).where(F.col("id").isNotNull()).groupBy("id").agg(
        F.max_by("details", F.when(F.col("details").isNotNull(), sent)).alias("new_details"),
        F.max_by("items", F.when(F.col("items").isNotNull(), sent)).alias("new_items"),
        F.max("timestamp").alias("updated_at"),
    )
    return stored.join(updates, "id", "full").select(
        "id", F.coalesce("new_details", "details").alias("details"),
        F.coalesce("new_items", "items").alias("items"), "updated_at")


def refresh_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Stored profiles brought up to date with all update messages received."""
    return apply_updates(_profiles(spark, base), read_table(spark, base, "message_records"))


def city_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Profile cities spelt more than one way (letter case, surrounding blanks).

    One row per spelling of a city whose normalised form (blanks and control
    characters trimmed, lower-cased) has several spellings: ``city_key``,
    ``spelling`` and ``profiles``.  Both groupings combine map-side, so a
    city holding a quarter of the profiles costs one partial row per task.
    """
    city = F.col("details.address.city")
    spellings = (
        _profiles(spark, base).where(city.isNotNull())
        .groupBy(normalize_string(city).alias("city_key"), city.alias("spelling"))
        .agg(F.count(F.lit(1)).alias("profiles"))
    )
    multi = spellings.groupBy("city_key").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") > 1)
    return spellings.join(multi.select("city_key"), "city_key", "left_semi")


def write_json_lines(spark: SparkSession, base: str) -> DataFrame:
    """Profiles as JSON Lines (replacing the path), read back with the table's schema."""
    out = run_dir(spark, "profiles-json")
    write_json(_profiles(spark, base), out)
    return read_json(spark, out, schema=PROFILE_SCHEMA, multiline=False)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ----------------------------------------------------------------------------

FLATTEN_PROFILE_FIELDS_SQL = """SELECT id, details.address.city AS city, details.phone AS phone
FROM profile_records"""

EXPLODE_PROFILE_ITEMS_SQL = "SELECT id, items, unnest(items) AS item FROM profile_records"

CITY_ITEM_COUNTS_SQL = """SELECT city, item, count(*)::BIGINT AS n
FROM (SELECT details.address.city AS city, unnest(items) AS item FROM profile_records)
WHERE item IS NOT NULL GROUP BY city, item"""

ALL_PROFILES_SQL = "SELECT * FROM profile_records"
