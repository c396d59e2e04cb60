"""Session-level helpers: where jobs may put intermediate and output data.

On a cluster, every path an executor writes must be visible to all nodes, so
jobs never pick a machine-local temporary folder.  They derive their working
folders from the shared folder the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session that names none gets a folder inside its warehouse.  On a
    cluster the setting is required: a path chosen here might exist on one
    machine only.
    """
    path = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all nodes share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = ensure_checkpoint_dir(spark, f"{warehouse.rstrip('/')}/_quarry_work")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use ``default`` as the checkpoint folder only when the session names none."""
    current = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not current:
        spark.sparkContext.setCheckpointDir(default)
        current = spark.sparkContext.getCheckpointDir() or default
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(current)
    return current


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/quarry-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate to the shared folder and read it back, so that lost executors cost no recomputation."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def catalog_dir(spark: SparkSession) -> str:
    """A fresh folder for a new catalog database, apart from the folders of runs, which may be cleared."""
    return f"{shared_dir(spark)}/quarry-catalog/{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of one table stored as ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str):
    """Read one Parquet table of a data set folder."""
    return spark.read.parquet(table_path(base, name))
