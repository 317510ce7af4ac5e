"""Session settings the jobs rely on and where they keep checkpoints and tables.

Jobs never pick a machine-local folder. They use the folder the cluster names
in ``spark.checkpoint.dir`` (a shared file system or object store), and fall
back to a folder below ``spark.sql.warehouse.dir`` only in a local session
without that setting. On a cluster a missing setting is an error.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def prepare(spark: SparkSession) -> SparkSession:
    """Settings every job needs: UTC session time and adaptive execution.

    All feed times are UTC epoch milliseconds, so timestamps are rendered and
    compared in UTC. Adaptive execution re-plans joins from runtime sizes and
    splits skewed join partitions (one user makes a large share of the log).
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session, set up as its checkpoint folder."""
    path = spark.conf.get(CHECKPOINT_CONF, None)
    if not path:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = warehouse.rstrip("/") + "/_cadence"
        spark.conf.set(CHECKPOINT_CONF, path)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder.

    Each call returns a new path, so a run never touches the output of an
    earlier one.
    """
    return f"{shared_dir(spark)}/runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once to a fresh folder and read back from there.

    Later steps see the same rows, and joins are planned by their true size, which
    is unknown before: a join with a few rows then does not shuffle the other side.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
