"""Measurements of tables and jobs, returned as tables rather than log lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def profile_table(df: DataFrame, log_files: bool = True) -> DataFrame:
    """One row per column: position, column_name, data_type, row_count, null_count.

    All counts come from a single aggregate pass.  NaN is a value, not null.
    """
    if log_files:
        log.info("profiling a table read from %d input files", len(df.inputFiles()))
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(
        *[
            F.struct(
                F.lit(i + 1).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_n{i}").alias("null_count"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select("_rows", F.explode(entries).alias("e")).select(
        F.col("e.position").cast("int").alias("position"),
        "e.column_name",
        "e.data_type",
        F.col("_rows").alias("row_count"),
        "e.null_count",
    )


def rule_counts(df: DataFrame, rules: dict[str, object]) -> DataFrame:
    """Rows each rule (a boolean Column) holds for, in one pass: ``rule, rows``."""
    agg = df.agg(*[F.count_if(cond).alias(f"_r{i}") for i, cond in enumerate(rules.values())])
    entries = F.array(
        *[F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("rows"))
          for i, name in enumerate(rules)]
    )
    return agg.select(F.explode(entries).alias("e")).select("e.rule", "e.rows")


def surplus_rows(df: DataFrame, keys: list[str] | None = None, rule: str = "duplicates") -> DataFrame:
    """Rows minus distinct ``keys`` (all columns by default) as one ``rule, rows`` row.

    One grouping with a map-side partial count; no second pass for the total.
    """
    keys = keys or df.columns
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("c"))
        .agg((F.sum("c") - F.count(F.lit(1))).alias("rows"))
        .select(F.lit(rule).alias("rule"), F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    )


STEP_METRICS_SCHEMA = "step string, rows_in bigint, rows_out bigint, error_rate double, seconds double"


class StepRecorder:
    """Row counts per pipeline step, observed while the job's own actions run.

    ``mark(df, name)`` returns ``df`` with a row counter attached; the counts
    arrive with the action that computes the rows, so measuring costs no
    extra pass over the data.  ``table(spark, steps)`` turns them into
    ``step, rows_in, rows_out, error_rate, seconds``.
    """

    def __init__(self) -> None:
        from pyspark.sql import Observation

        self._observation = Observation
        self._obs: dict[str, object] = {}

    def mark(self, df: DataFrame, name: str) -> DataFrame:
        obs = self._observation(name)
        self._obs[name] = obs
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    def rows(self, name: str) -> int:
        return int(self._obs[name].get.get("rows", 0))

    def table(self, spark, steps: list[tuple[str, str, str, float]]) -> DataFrame:
        """``steps``: (step, marker counted in, marker counted out, seconds)."""
        out = []
        for step, m_in, m_out, seconds in steps:
            n_in, n_out = self.rows(m_in), self.rows(m_out)
            out.append((step, n_in, n_out, (1.0 - n_out / n_in) if n_in else 0.0, float(seconds)))
        return spark.createDataFrame(out, STEP_METRICS_SCHEMA)
