"""Jobs over the change log of people's status and balance (``person_versions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.dates import utc_day
from quarry.session import read_table


def person_status_changes(spark: SparkSession, base: str) -> DataFrame:
    """People whose newest version has another status or balance than the one before it.

    Tasks pass on at most two versions per person, so a long history costs little.
    """
    log = read_table(spark, base, "person_versions").dropDuplicates(["id", "version"])
    newest = Window.partitionBy("id").orderBy(F.desc("version"))
    values = F.struct("status", "amount", "changed_at")
    last_two = log.withColumn("_n", F.row_number().over(newest)).where("_n <= 2").groupBy("id").agg(
        F.max_by(values, "version").alias("new"), F.min_by(values, "version").alias("old"),
        F.count(F.lit(1)).alias("versions"))
    same = F.col("new.status").eqNullSafe(F.col("old.status")) & F.col("new.amount").eqNullSafe(F.col("old.amount"))
    return last_two.where((F.col("versions") == 2) & ~same).select(
        "id", F.col("old.status").alias("old_status"), F.col("new.status").alias("new_status"),
        F.col("old.amount").alias("old_amount"), F.col("new.amount").alias("new_amount"), "new.changed_at")


def person_status_periods(spark: SparkSession, base: str) -> DataFrame:
    """The periods in which each person had one status, from the change log in order of version.

    A version opens a period if its status differs from the one before; only
    these versions are numbered off, so amounts and gaps don't matter.
    """
    log = read_table(spark, base, "person_versions").dropDuplicates(["id", "version"])
    history = Window.partitionBy("id").orderBy("version")
    opens = (F.row_number().over(history) == 1) | ~F.col("status").eqNullSafe(F.lag("status").over(history))
    marked = log.select("id", "version", "status", "changed_at", opens.alias("opens"), F.lag("version").over(history).alias("before"),
                        F.max("version").over(Window.partitionBy("id")).alias("newest"))
    return marked.where("opens").select(
        "id", "status", F.col("version").alias("first_version"), F.coalesce(F.lead("before").over(history), "newest").alias("last_version"),
        F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(history).alias("valid_to"))


def reconcile_people_export(spark: SparkSession, base: str) -> DataFrame:
    """Ids whose export rows aren't all current by the change log, or that only the log has.

    Both sides are first reduced to their distinct values per id, so repeated
    rows and long histories are carried through the join once.
    """
    values = ["id", "status", "amount"]
    log = read_table(spark, base, "person_versions")
    newest = log.groupBy("id").agg(F.max("version").alias("newest_version"))
    known = log.groupBy(*values).agg(F.max("version").alias("version")).withColumnRenamed("id", "_id")
    export = read_table(spark, base, "person_records").groupBy(*values).agg(F.count(F.lit(1)).alias("n")).alias("e")
    known = known.alias("k")
    same = (F.col("id") == F.col("_id")) & F.col("e.status").eqNullSafe(F.col("k.status")) & F.col("e.amount").eqNullSafe(F.col("k.amount"))
    judged = export.join(known, same, "left").select("id", "n", "version").join(newest, "id", "full")
    current, none = F.col("version") == F.col("newest_version"), F.lit(0).cast("long")
    count = lambda rule: F.coalesce(F.sum(F.when(rule, F.col("n"))), none)
    return judged.groupBy("id").agg(
        count(current).alias("current_rows"), count(~current).alias("outdated_rows"), count(F.col("version").isNull()).alias("unexplained_rows"),
        F.max("newest_version").alias("newest_version")).where("current_rows = 0 or outdated_rows + unexplained_rows > 0")


def payment_payer_status(spark: SparkSession, base: str) -> DataFrame:
    """Every payment with the payer's status on the day of the order.

    The change log becomes one row per person and day of change, each in force
    until the next such day; a payment then meets at most one of them.
    """
    log = read_table(spark, base, "person_versions").where(F.col("changed_at").isNotNull())
    by_day = log.groupBy(F.col("id").alias("_person"), utc_day("changed_at").alias("_from")).agg(
        F.max_by(F.struct("status", "changed_at"), F.struct("changed_at", "version")).alias("_v"))
    in_force = by_day.withColumn("_to", F.lead("_from").over(Window.partitionBy("_person").orderBy("_from")))
    day = F.col("order_date")
    during = (F.col("id") == F.col("_person")) & (day >= F.col("_from")) & (F.col("_to").isNull() | (day < F.col("_to")))
    payments = read_table(spark, base, "payment_records").select("payment_id", "id", "order_date", "amount")
    return payments.join(in_force, during, "left").select(
        *payments.columns, F.col("_v.status").alias("status"), F.col("_v.changed_at").alias("status_since"))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).
# ----------------------------------------------------------------------------

PERSON_STATUS_CHANGES_SQL = """
WITH log AS (SELECT DISTINCT * FROM person_versions),
steps AS (
  SELECT *, lag(status) OVER w AS old_status, lag(amount) OVER w AS old_amount,
         row_number() OVER w AS n, count(*) OVER (PARTITION BY id) AS versions
  FROM log WINDOW w AS (PARTITION BY id ORDER BY version))
SELECT id, old_status, status AS new_status, old_amount, amount AS new_amount, changed_at
FROM steps WHERE n = versions AND n > 1
  AND (status IS DISTINCT FROM old_status OR amount IS DISTINCT FROM old_amount)"""

PAYMENT_PAYER_STATUS_SQL = """
WITH found AS (
  SELECT p.payment_id, v.status, v.changed_at,
         row_number() OVER (PARTITION BY p.payment_id ORDER BY v.changed_at DESC, v.version DESC) AS n
  FROM payment_records p JOIN person_versions v
    ON p.id = v.id AND CAST(v.changed_at AS DATE) <= p.order_date)
SELECT p.payment_id, p.id, p.order_date, p.amount, f.status, f.changed_at AS status_since
FROM payment_records p LEFT JOIN found f ON f.payment_id = p.payment_id AND f.n = 1"""

PERSON_STATUS_PERIODS_SQL = """
WITH log AS (SELECT DISTINCT * FROM person_versions),
marked AS (
  SELECT *, (row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w)::INT AS opens
  FROM log WINDOW w AS (PARTITION BY id ORDER BY version)),
placed AS (SELECT *, sum(opens) OVER (PARTITION BY id ORDER BY version) AS period FROM marked),
periods AS (
  SELECT id, period, any_value(status) AS status, min(version) AS first_version, max(version) AS last_version,
         arg_min(struct_pack(at := changed_at), version).at AS valid_from
  FROM placed GROUP BY id, period)
SELECT id, status, first_version, last_version, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY period) AS valid_to FROM periods"""

RECONCILE_PEOPLE_EXPORT_SQL = """
WITH newest AS (SELECT id, max(version) AS newest_version FROM person_versions GROUP BY id),
judged AS (
  SELECT p.id, (SELECT max(version) FROM person_versions v
                WHERE v.id = p.id AND v.status IS NOT DISTINCT FROM p.status AND v.amount IS NOT DISTINCT FROM p.amount) AS version
  FROM person_records p)
SELECT id, count(*) FILTER (WHERE version = newest_version)::BIGINT AS current_rows,
       count(*) FILTER (WHERE version < newest_version)::BIGINT AS outdated_rows,
       count(*) FILTER (WHERE in_export AND version IS NULL)::BIGINT AS unexplained_rows, max(newest_version) AS newest_version
FROM (SELECT *, true AS in_export FROM judged) FULL JOIN newest USING (id)
GROUP BY id HAVING current_rows = 0 OR outdated_rows + unexplained_rows > 0"""
