"""Session helpers: where jobs keep their durable intermediate state.

Streaming checkpoints, idempotent batch outputs and cut lineage all live under the
shared folder named by ``spark.checkpoint.dir``.  It must be visible to every
executor (HDFS, object store, NFS).  When it is unset, the session's streaming
checkpoint root and then its warehouse folder (both cluster-wide settings) are used;
the library never picks a machine-local temporary folder itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for durable job state, taken from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_thermoflow_work"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/thermoflow/{job}/{uuid.uuid4().hex}"


def cut_lineage(df, job: str):
    """``df`` with its lineage cut: a reliable checkpoint when the session has a checkpoint
    folder, otherwise a Parquet table written under the shared work root and read back."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint()
    path = new_run_dir(spark, job) + "/table"
    df.write.parquet(path)
    return spark.read.parquet(path)
