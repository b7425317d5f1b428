"""Fixed schemas and readers for the raw inputs.

Every reader passes an explicit schema: nothing is inferred from data, so a changed or
corrupt file fails loudly instead of changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SENSOR_READINGS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("ts_sec", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

SENSOR_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

TOPIC_RECORDS = T.StructType(
    [
        T.StructField("rec_key", T.BinaryType()),
        T.StructField("rec_value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("rec_offset", T.LongType()),
        T.StructField("rec_time", T.TimestampType()),
        T.StructField("time_type", T.IntegerType()),
    ]
)

WORD_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# One-column schema of a plain text folder, one row per line.
TEXT_LINES = T.StructType([T.StructField("value", T.StringType())])

SCHEMAS = {
    "sensor_readings": SENSOR_READINGS,
    "sensor_lines": SENSOR_LINES,
    "topic_records": TOPIC_RECORDS,
    "word_lines": WORD_LINES,
}


def table_path(folder: str, table: str) -> str:
    """Location of ``table`` inside a folder of Parquet tables (``<folder>/<table>.parquet``)."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Batch read of one of the raw tables with its fixed schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder as ``value STRING``, one row per line."""
    return spark.read.schema(TEXT_LINES).text(path)


def _on_file_system(spark: SparkSession, path: str):
    """The path and the file system it lies on, as Hadoop objects."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop, hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _file_status(spark: SparkSession, path: str):
    """What the path's own file system knows of it, or ``None`` where there is nothing."""
    hadoop, files = _on_file_system(spark, path)
    return files.getFileStatus(hadoop) if files.exists(hadoop) else None


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    hadoop, files = _on_file_system(spark, path)
    return [s.getPath().getName() for s in files.listStatus(hadoop)] if files.exists(hadoop) else []


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, on any file system Spark can read."""
    return _file_status(spark, path) is not None


def _stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder to watch and an optional file-name filter.

    A file source watches folders; a table stored as one file is watched through its
    parent folder with a name filter.  A missing table raises.
    """
    status = _file_status(spark, path)
    if status is None:
        raise FileNotFoundError(f"no table at {path}")
    if status.isDirectory():
        return path, None
    parent, _, name = path.rpartition("/")
    return parent or ".", name


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of a landed Parquet table with its fixed schema.

    New files in the table's folder become new micro-batches; progress is kept in the
    query checkpoint, so a restarted query reads each file once.
    """
    where, name_filter = _stream_location(spark, table_path(folder, table))
    reader = spark.readStream.schema(SCHEMAS[table])
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(where)


def stream_text(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder of text files as ``value STRING``."""
    reader = spark.readStream.schema(TEXT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)
