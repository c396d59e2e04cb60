"""Jobs over the people export (``person_records``) and its reporting lines."""

from __future__ import annotations

import logging
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import (
    amount_category as _amount_category,
    ingest_date,
    is_adult as _is_adult,
    lowercase,
    normalize_string,
    register_sql_functions,
    scale_amount,
    standardize_text,
    digits_only,
)
from quarry.operators.aggregates import group_summary
from quarry.operators.cleaning import (
    dedup_by_key,
    dedup_rows as _dedup_rows,
    drop_nulls_any,
    drop_nulls_in,
    drop_outliers,
    fill_nulls,
    replace_values,
)
from quarry.operators.hierarchy import direct_reports, reporting_chain as _reporting_chain
from quarry.operators.joins import join_self
from quarry.operators.nested import uppercase_all
from quarry.operators.projection import (
    add_columns,
    drop_columns,
    filter_above,
    filter_all,
    filter_not_null,
    select_rename,
    sql_query,
    with_risk_level,
)
from quarry.operators.python import apply_vectorized, flat_map_rows
from quarry.operators.windows import rank_in_group
from quarry.session import read_table, run_dir
from quarry.sinks.files import write_orc, write_partitioned
from quarry.sources.files import LOSSLESS_CSV_READ, read_csv_typed, read_orc

log = logging.getLogger(__name__)

PERSON_SCHEMA = (
    "id bigint, name string, age int, phone string, status string, amount double, "
    "last_login date, category string, date date, manager_id bigint, raw_column string"
)

ACTIVE_BY_CATEGORY_SQL = (
    "SELECT category, count(*) AS n FROM people WHERE status = 'active' GROUP BY category"
)
NORMALIZE_NAMES_SQL = "SELECT id, normalizeString(name) AS clean_name FROM people"


def _people(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "person_records")


def category_summary(spark: SparkSession, base: str) -> DataFrame:
    return group_summary(_people(spark, base), "category", "amount")


def rank_amount_in_category(spark: SparkSession, base: str) -> DataFrame:
    """Row numbers per category by amount, largest first (NaN first, nulls last)."""
    df = _people(spark, base).select("id", "category", "amount")
    return rank_in_group(df, ["category"], [F.col("amount").desc_nulls_last()], out="rank")


def drop_rows_any_null(spark: SparkSession, base: str) -> DataFrame:
    return drop_nulls_any(_people(spark, base))


def drop_rows_missing_id_amount(spark: SparkSession, base: str) -> DataFrame:
    return drop_nulls_in(_people(spark, base), ["id", "amount"])


def fill_defaults(spark: SparkSession, base: str) -> DataFrame:
    return fill_nulls(_people(spark, base), {"amount": 0, "status": "Unknown"})


def replace_status_placeholders(spark: SparkSession, base: str) -> DataFrame:
    return replace_values(_people(spark, base), "status", {"N/A": "Unknown", "-": "Unknown"})


def dedup_rows(spark: SparkSession, base: str) -> DataFrame:
    return _dedup_rows(_people(spark, base))


def dedup_by_id(spark: SparkSession, base: str) -> DataFrame:
    return dedup_by_key(_people(spark, base), ["id"])


def drop_amount_outliers(spark: SparkSession, base: str) -> DataFrame:
    return drop_outliers(_people(spark, base), "amount", 0, 10000)


def select_rename_people(spark: SparkSession, base: str) -> DataFrame:
    return select_rename(_people(spark, base), {"id": "id", "name": "customer_name"})


def add_people_columns(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return add_columns(_people(spark, base), {
        "ingest_date": ingest_date(as_of),
        "name_lower": lowercase("name"),
        "amount_usd": scale_amount("amount", 1.1),
    })


def drop_raw_column(spark: SparkSession, base: str) -> DataFrame:
    return drop_columns(_people(spark, base), "raw_column", "no_such_column")


def filter_adults(spark: SparkSession, base: str) -> DataFrame:
    return filter_above(_people(spark, base), "age", 21)


def filter_active_users(spark: SparkSession, base: str) -> DataFrame:
    return filter_all(_people(spark, base), F.col("status") == "active",
                      F.col("last_login").isNotNull())


def filter_amount_present(spark: SparkSession, base: str) -> DataFrame:
    return filter_not_null(_people(spark, base), "amount")


def risk_level(spark: SparkSession, base: str) -> DataFrame:
    return with_risk_level(_people(spark, base).select("id", "amount"), "amount")


def sql_view_query(spark: SparkSession, base: str) -> DataFrame:
    """Active people per category, in SQL over a session-scoped view ``people``."""
    return sql_query(spark, ACTIVE_BY_CATEGORY_SQL, people=_people(spark, base))


def lowercase_names(spark: SparkSession, base: str) -> DataFrame:
    return _people(spark, base).select("id", "name", lowercase("name").alias("name_lower"))


def standardize_names(spark: SparkSession, base: str) -> DataFrame:
    return _people(spark, base).select("id", "name", standardize_text("name").alias("name_clean"))


def clean_phone_digits(spark: SparkSession, base: str) -> DataFrame:
    return _people(spark, base).select("id", "phone", digits_only("phone").alias("phone_clean"))


def normalize_names(spark: SparkSession, base: str) -> DataFrame:
    return _people(spark, base).select("id", normalize_string("name").alias("normalized_name"))


def register_sql_normalize(spark: SparkSession, base: str) -> DataFrame:
    """``normalizeString`` registered for the session and called from SQL text."""
    register_sql_functions(spark)
    return sql_query(spark, NORMALIZE_NAMES_SQL, people=_people(spark, base))


def is_adult(spark: SparkSession, base: str) -> DataFrame:
    return _people(spark, base).select("id", "age", _is_adult("age").alias("is_adult"))


def amount_category(spark: SparkSession, base: str) -> DataFrame:
    return _people(spark, base).select("id", "amount",
                                       _amount_category("amount").alias("amount_category"))


def uppercase_all_strings(spark: SparkSession, base: str) -> DataFrame:
    return uppercase_all(_people(spark, base))


def employee_manager_names(spark: SparkSession, base: str) -> DataFrame:
    return join_self(_people(spark, base), "id", "manager_id", "name", "manager_name")


def manager_span_of_control(spark: SparkSession, base: str) -> DataFrame:
    return direct_reports(_people(spark, base))


def reporting_chain(spark: SparkSession, base: str) -> DataFrame:
    return _reporting_chain(_people(spark, base))


# ----------------------------------------------------------------------------
# Custom Python logic, batched through Arrow.
# ----------------------------------------------------------------------------

def name_match_key(names: pd.Series) -> pd.Series:
    """Compatibility-normalised, case-folded name with inner whitespace collapsed.

    Full-width letters, ligatures and other compatibility forms fold to
    their plain equivalents ('ﬁ' to 'fi', 'Ｍ' to 'm'), 'ß' folds to 'ss', and
    any run of whitespace becomes one space.  Spark has no built-in for
    Unicode compatibility normalisation, hence the vectorised Python.
    """
    def key(s):
        if s is None or (isinstance(s, float) and pd.isna(s)):
            return None
        return " ".join(unicodedata.normalize("NFKC", s).casefold().split())

    return names.map(key)


def vectorized_scalar(spark: SparkSession, base: str) -> DataFrame:
    """Person names with a match key computed over Arrow batches (``name_match_key``)."""
    df = _people(spark, base).select("id", "name")
    return apply_vectorized(df, "name", name_match_key, "string", out="name_key")


NAME_TOKEN_SCHEMA = "id bigint, position int, token string"


def name_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each person's name as zero or more rows, one per whitespace-separated token.

    Tokens are normalised as in ``name_match_key``; a null or blank name
    gives no row.
    """
    for pdf in batches:
        ids, pos, toks = [], [], []
        for pid, name in zip(pdf["id"].tolist(), pdf["name"].tolist()):
            if name is None or (isinstance(name, float) and pd.isna(name)):
                continue
            for i, tok in enumerate(unicodedata.normalize("NFKC", name).casefold().split()):
                ids.append(pid)
                pos.append(i + 1)
                toks.append(tok)
        yield pd.DataFrame(
            {"id": pd.Series(ids, dtype="int64"), "position": pd.Series(pos, dtype="int32"),
             "token": pd.Series(toks, dtype="object")}
        )


def flat_map_name_tokens(spark: SparkSession, base: str) -> DataFrame:
    return flat_map_rows(_people(spark, base).select("id", "name"), name_tokens, NAME_TOKEN_SCHEMA)


# ----------------------------------------------------------------------------
# Files.
# ----------------------------------------------------------------------------

def write_orc_files(spark: SparkSession, base: str) -> DataFrame:
    """Write the people export as ORC (replacing the path) and read it back."""
    out = run_dir(spark, "people-orc")
    write_orc(_people(spark, base), out)
    return read_orc(spark, out)


def run_standardize(spark: SparkSession, in_path: str, out_path: str,
                    schema: str = PERSON_SCHEMA, multiline: bool = True) -> int:
    """Single-table job: people CSV -> ``name_clean`` -> drop null amounts ->
    Parquet partitioned by category (replacing ``out_path``).

    The CSV is read with header through a declared schema; the input schema
    and the output row count (observed during the write) are logged.
    Returns the number of rows written.
    """
    from pyspark.sql import Observation

    df = read_csv_typed(spark, in_path, schema, **dict(LOSSLESS_CSV_READ, multiLine=str(multiline).lower()))
    log.info("input schema: %s", df.schema.simpleString())
    obs = Observation("standardize")
    out = (
        df.withColumn("name_clean", standardize_text("name"))
        .where(F.col("amount").isNotNull())
        .observe(obs, F.count(F.lit(1)).alias("rows"))
    )
    write_partitioned(out, out_path, ["category"], mode="overwrite", cluster=True)
    rows = int(obs.get.get("rows", 0))
    log.info("standardize job wrote %d rows", rows)
    return rows


STANDARDIZED_SCHEMA = (
    "id bigint, name string, age int, phone string, status string, amount double, "
    "last_login date, date date, manager_id bigint, raw_column string, name_clean string, "
    "category string"
)


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB).  Name case mapping is left out: DuckDB's Unicode
# case tables differ from the JVM's (for example for 'İ' and 'ß').
# ----------------------------------------------------------------------------

PERSON_COLUMNS = ("id, name, age, phone, status, amount, last_login, category, date, "
                  "manager_id, raw_column")

CATEGORY_SUMMARY_SQL = """SELECT category, count(*)::BIGINT AS total, avg(amount) AS avg_amount,
       max(amount) AS max_amount FROM person_records GROUP BY category"""

DROP_ROWS_ANY_NULL_SQL = """SELECT * FROM person_records
WHERE id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL AND phone IS NOT NULL
  AND status IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount) AND last_login IS NOT NULL
  AND category IS NOT NULL AND date IS NOT NULL AND manager_id IS NOT NULL AND raw_column IS NOT NULL"""

DROP_ROWS_MISSING_ID_AMOUNT_SQL = """SELECT * FROM person_records
WHERE id IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)"""

FILL_DEFAULTS_SQL = """SELECT id, name, age, phone, coalesce(status, 'Unknown') AS status,
       CASE WHEN amount IS NULL OR isnan(amount) THEN 0.0 ELSE amount END AS amount,
       last_login, category, date, manager_id, raw_column FROM person_records"""

REPLACE_STATUS_PLACEHOLDERS_SQL = """SELECT id, name, age, phone,
       CASE WHEN status IN ('N/A', '-') THEN 'Unknown' ELSE status END AS status,
       amount, last_login, category, date, manager_id, raw_column FROM person_records"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM person_records"

DROP_AMOUNT_OUTLIERS_SQL = """SELECT * FROM person_records
WHERE amount >= 0 AND amount <= 10000 AND NOT isnan(amount)"""

SELECT_RENAME_SQL = "SELECT id, name AS customer_name FROM person_records"

DROP_RAW_COLUMN_SQL = "SELECT * EXCLUDE (raw_column) FROM person_records"

FILTER_ADULTS_SQL = "SELECT * FROM person_records WHERE age > 21"

FILTER_ACTIVE_USERS_SQL = """SELECT * FROM person_records
WHERE status = 'active' AND last_login IS NOT NULL"""

FILTER_AMOUNT_PRESENT_SQL = "SELECT * FROM person_records WHERE amount IS NOT NULL"

RISK_LEVEL_SQL = """SELECT id, amount,
       CASE WHEN amount > 1000 THEN 'HIGH' WHEN amount > 500 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM person_records"""

SQL_VIEW_QUERY_SQL = """SELECT category, count(*)::BIGINT AS n FROM person_records
WHERE status = 'active' GROUP BY category"""

CLEAN_PHONE_DIGITS_SQL = """SELECT id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_clean
FROM person_records"""

IS_ADULT_SQL = "SELECT id, age, age >= 18 AS is_adult FROM person_records"

AMOUNT_CATEGORY_SQL = """SELECT id, amount,
       CASE WHEN amount IS NULL THEN NULL WHEN isnan(amount) THEN 'Low'
            WHEN amount > 1000 THEN 'High' WHEN amount > 500 THEN 'Medium' ELSE 'Low' END
         AS amount_category
FROM person_records"""

EMPLOYEE_MANAGER_NAMES_SQL = """SELECT e.id, e.name, m.name AS manager_name
FROM person_records e JOIN person_records m ON e.manager_id = m.id"""

MANAGER_SPAN_OF_CONTROL_SQL = """SELECT manager_id, count(DISTINCT id)::BIGINT AS n_reports,
       manager_id IN (SELECT id FROM person_records) AS manager_known
FROM person_records WHERE manager_id IS NOT NULL AND id <> manager_id GROUP BY manager_id"""

REPORTING_CHAIN_SQL = """
WITH RECURSIVE nodes AS (SELECT id, max(manager_id) AS p FROM person_records GROUP BY id),
edges AS (
  SELECT n.id, CASE WHEN m.id IS NOT NULL AND m.id <> n.id THEN m.id END AS nxt
  FROM nodes n LEFT JOIN nodes m ON n.p = m.id),
walk(start, cur, depth, visited) AS (
  SELECT id, id, 0, [id] FROM edges
  UNION ALL
  SELECT w.start, e.nxt, w.depth + 1, list_append(w.visited, e.nxt)
  FROM walk w JOIN edges e ON e.id = w.cur
  WHERE e.nxt IS NOT NULL AND NOT list_contains(w.visited, e.nxt))
SELECT start AS id, arg_max(cur, depth) AS top_id, max(depth)::INTEGER AS depth
FROM walk GROUP BY start"""

ALL_PEOPLE_SQL = "SELECT * FROM person_records"
