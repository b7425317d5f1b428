"""Reading the corpus tables and keeping intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermoflow.session import new_run_dir
from thermoflow.sources.tables import table_path


def corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the corpus tables (``<folder>/<table>.parquet``) as it is stored."""
    return spark.read.parquet(table_path(folder, table))


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored as a table in the shared work folder and read back.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
