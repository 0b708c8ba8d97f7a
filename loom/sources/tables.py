"""The input tables and their fixed schemas.

Tables are read with an explicit schema, never inferred, so a file whose
columns drift fails at the scan instead of producing wrong results later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOLLOWS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("follower_id", T.LongType()),
    T.StructField("followed_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

GRAPH_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

MATRIX_ENTRIES = T.StructType([
    T.StructField("i", T.LongType()),
    T.StructField("j", T.LongType()),
    T.StructField("v", T.DoubleType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

CENTROIDS = T.StructType([
    T.StructField("cid", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
])

KEYED_VALUES = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("value", T.DoubleType()),
])

EMPLOYEES = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("dno", T.LongType()),
    T.StructField("address", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("dno", T.LongType()),
])

STAFF_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("employee_id", T.LongType()),
    T.StructField("dno", T.LongType()),
    T.StructField("effective_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "follows": FOLLOWS,
    "graph_lines": GRAPH_LINES,
    "m_entries": MATRIX_ENTRIES,
    "n_entries": MATRIX_ENTRIES,
    "dense_m": MATRIX_ENTRIES,
    "dense_n": MATRIX_ENTRIES,
    "points": POINTS,
    "centroids": CENTROIDS,
    "keyed_values": KEYED_VALUES,
    "employees": EMPLOYEES,
    "departments": DEPARTMENTS,
    "staff_changes": STAFF_CHANGES,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder: ``<dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan a Parquet file or folder with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan table ``name`` of a data folder with its fixed schema."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet folder as a stream of files; a single file streams as one.

    Spark's file stream source watches folders, so a single-file table is
    streamed as its folder filtered to that file name.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    from loom.sources import fs
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


# Files per micro-batch when a stream starts on a large backlog; catch-up
# runs (availableNow) split the backlog into batches of this many files.
DEFAULT_FILES_PER_TRIGGER = 1000


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Read table ``name`` of a data folder as a stream with its fixed schema."""
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name],
                          max_files_per_trigger)
