"""Streams over keyed values and employees, and batch merges into the
distinct follow-edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loom.operators import follows as follow_ops
from loom.operators import relational as relational_ops
from loom.sources.change_log import ChangeLog
from loom.streaming.batches import start

SUMS = T.StructType([T.StructField("key", T.LongType()),
                     T.StructField("total", T.DoubleType()),
                     T.StructField("n_values", T.LongType())])


def mean_table(spark: SparkSession, state_dir: str) -> ChangeLog:
    return ChangeLog(spark, state_dir, ["key"], SUMS, {"total": "sum", "n_values": "sum"})


def group_mean_stream(source: DataFrame, state_dir: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep per-key sums and counts of non-NULL values; the mean is their ratio."""
    table = mean_table(source.sparkSession, state_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        sums = (batch.filter(F.col("value").isNotNull()).groupBy("key")
                .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("n_values")))
        table.append(sums, batch_id)
    return start(source.writeStream.foreachBatch(apply), checkpoint, available_now)


def current_means(table: ChangeLog) -> DataFrame:
    return table.read().select("key", (F.col("total") / F.col("n_values")).alias("mean"), "n_values")


def employee_department_stream(employees: DataFrame, departments: DataFrame, out_dir: str,
                               checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream-static join of arriving employee rows to the departments table,
    appended to Parquet files under ``out_dir`` by the exactly-once file sink."""
    matches = relational_ops.equi_join(employees, departments)
    return start(matches.writeStream.format("parquet").option("path", out_dir)
                 .outputMode("append"), checkpoint, available_now)


EDGES = T.StructType([T.StructField("user_id", T.LongType()),
                      T.StructField("follower_id", T.LongType()),
                      T.StructField("first_followed_at", T.TimestampType()),
                      T.StructField("n_rows", T.LongType())])


def edge_table(spark: SparkSession, path: str) -> ChangeLog:
    """The distinct follow-edge table keyed by (user_id, follower_id)."""
    return ChangeLog(spark, path, ["user_id", "follower_id"], EDGES, {"first_followed_at": "min", "n_rows": "sum"})


def merge_follow_batch(table: ChangeLog, follows: DataFrame, batch_id: str) -> bool:
    """Add a batch of follow rows to the edge table: the earliest event time counts and
    row counts add up. A batch id merged before is ignored, so reloading a batch changes nothing."""
    return table.append(follow_ops.edge_summary(follows), batch_id, combined=True)
