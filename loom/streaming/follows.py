"""Streams over follow rows: validated ingest, running per-follower counts
and their degree histogram, event de-duplication and hourly counts.

``source`` is a streaming DataFrame with the follows schema. Each function
starts the query and returns it; pass ``available_now=False`` to keep it
running.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loom.functions.timing import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_SECOND, is_late
from loom.operators import follows as ops
from loom.sources import fs
from loom.sources.change_log import ChangeLog
from loom.sources.keyed_table import Snapshots, merge_by_key
from loom.sources.tables import FOLLOWS, stream_parquet
from loom.streaming.batches import read_batches, start, write_batch

COUNTS = T.StructType([T.StructField("follower_id", T.LongType()),
                       T.StructField("degree", T.LongType())])
EVENT_KEY = ["user_id", "follower_id", "followed_at"]
EVENTS = T.StructType([T.StructField("user_id", T.LongType()),
                       T.StructField("follower_id", T.LongType()),
                       T.StructField("followed_at", T.TimestampType()),
                       T.StructField("first_loaded_at", T.TimestampType())])
HOURS = T.StructType([T.StructField("window_start", T.TimestampType()),
                      T.StructField("n_follows", T.LongType())])
FOLLOW_ROWS = FOLLOWS


# -- ingest ------------------------------------------------------------------

def ingest_follows(source: DataFrame, table_dir: str, checkpoint: str,
                   available_now: bool = True) -> StreamingQuery:
    """Good rows to ``<table_dir>/ingested``, rows with no follower to
    ``<table_dir>/quarantine``; copies and redeliveries stay separate rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch.filter(F.col("follower_id").isNotNull()), f"{table_dir}/ingested", batch_id)
            write_batch(batch.filter(F.col("follower_id").isNull()), f"{table_dir}/quarantine", batch_id)
        finally:
            batch.unpersist()
    return start(source.writeStream.foreachBatch(write), checkpoint, available_now)


def ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir}/ingested", FOLLOW_ROWS).select(*FOLLOW_ROWS.names)


def quarantined(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_batches(spark, f"{table_dir}/quarantine", FOLLOW_ROWS).select(*FOLLOW_ROWS.names)


# -- running counts ----------------------------------------------------------

def counts_table(spark: SparkSession, state_dir: str) -> ChangeLog:
    return ChangeLog(spark, state_dir, ["follower_id"], COUNTS, {"degree": "sum"})


def follow_counts_stream(source: DataFrame, state_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep ``follower_id, degree`` current: each micro-batch's counts are stored as
    changes, which add up when the table is read. The degree histogram follows from it
    (``current_histogram``)."""
    table = counts_table(source.sparkSession, state_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.append(ops.follow_counts(batch), batch_id)
    return start(source.writeStream.foreachBatch(apply), checkpoint, available_now)


def current_histogram(spark: SparkSession, state_dir: str) -> DataFrame:
    """``degree, n_users`` of the counts stored by ``follow_counts_stream``."""
    return ops.degree_histogram(counts_table(spark, state_dir).read())


# -- daily follower growth ---------------------------------------------------

JOINED = T.StructType([T.StructField("user_id", T.LongType()),
                       T.StructField("follower_id", T.LongType()),
                       T.StructField("day", T.DateType())])
GROWTH = T.StructType([T.StructField("user_id", T.LongType()),
                       T.StructField("day", T.DateType()),
                       T.StructField("n_new", T.LongType()),
                       T.StructField("n_total", T.LongType())])


def growth_store(spark: SparkSession, state_dir: str) -> Snapshots:
    """Each follower's joining day, and the history made from them, stored by day."""
    return Snapshots(spark, state_dir, {"joined": JOINED, "history": GROWTH}, partition_by={"history": "day"})


def add_to_growth(store: Snapshots, rows: DataFrame, batch_id: int | str) -> bool:
    """Bring the stored history up to date with a batch of follow rows.

    A follower joins on the day of its earliest event, however late that arrives:
    it then moves to the earlier day, and the totals from there on rise. A batch
    id that was added before is ignored, and so is a row seen before.
    """
    if store.is_applied(batch_id):
        return False
    joined = merge_by_key(store.read("joined"), ops.joining_days(rows), ["user_id", "follower_id"],
                          {"day": "min"}).persist()
    try:
        # An account has one row per day at most, so no window is large.
        so_far = Window.partitionBy("user_id").orderBy("day")
        history = (joined.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n_new"))
                   .withColumn("n_total", F.sum("n_new").over(so_far)).hint("rebalance", "day"))
        return store.commit({"joined": joined, "history": history}, batch_id)
    finally:
        joined.unpersist()


def follower_growth_stream(source: DataFrame, state_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep each account's daily new and total followers current."""
    store = growth_store(source.sparkSession, state_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        add_to_growth(store, batch, batch_id)
    return start(source.writeStream.foreachBatch(apply), checkpoint, available_now)


# -- de-duplicated events ----------------------------------------------------
#
# Both streams use Spark's event-time watermark on followed_at. Rows more than
# the lateness limit behind their event are dropped explicitly; the watermark
# trails the latest event time by the limit plus a little slack for rows that
# arrive slightly out of order, so every kept row is on time for it. State for
# an event or an hour is dropped once the watermark passes it, which bounds
# the state by the lateness limit.
#
# A finite input (a table, a backfill) is declared complete by writing one
# end-of-input row into the job's control folder, which the stream reads next
# to its source: ids -1 and an event time no real row has. It moves the
# watermark past every open event and hour, so they are written; its own
# group and hour never close, so it never reaches the output.

END_OF_INPUT = dt.datetime(9999, 12, 31, tzinfo=dt.timezone.utc)


def declare_input_complete(spark: SparkSession, control_dir: str) -> None:
    """Let the streams reading ``control_dir`` finalise everything they hold."""
    spark.createDataFrame([(-1, -1, END_OF_INPUT, END_OF_INPUT)], FOLLOW_ROWS) \
        .write.mode("append").parquet(control_dir)


def _kept_rows(source: DataFrame, control_dir: str, limit_micros: int,
               disorder_micros: int) -> DataFrame:
    spark = source.sparkSession
    fs.mkdirs(spark, control_dir)
    rows = source.unionByName(stream_parquet(spark, control_dir, FOLLOW_ROWS))
    delay = f"{(limit_micros + disorder_micros) // MICROS_PER_SECOND} seconds"
    return (rows.withWatermark("followed_at", delay)
            .filter(F.col("follower_id").isNotNull() & F.col("followed_at").isNotNull()
                    & ~is_late(F.col("followed_at"), F.col("loaded_at"), limit_micros)))


def dedup_follow_events(source: DataFrame, out_dir: str, control_dir: str, checkpoint: str,
                        available_now: bool = True, limit_micros: int = MICROS_PER_DAY,
                        disorder_micros: int = MICROS_PER_HOUR) -> StreamingQuery:
    """Append each follow event once to Parquet files under ``out_dir``.

    An event is a distinct (user_id, follower_id, followed_at) among kept
    rows; it is written once the watermark passes its event time, when every
    copy of it has arrived, with the least arrival time among them.
    """
    events = (_kept_rows(source, control_dir, limit_micros, disorder_micros)
              .groupBy(*EVENT_KEY).agg(F.min("loaded_at").alias("first_loaded_at")))
    return start(events.writeStream.format("parquet").option("path", out_dir)
                 .outputMode("append"), checkpoint, available_now)


def events(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(EVENTS).parquet(out_dir)


def hourly_follows_stream(source: DataFrame, out_dir: str, control_dir: str, checkpoint: str,
                          available_now: bool = True, limit_micros: int = MICROS_PER_DAY,
                          disorder_micros: int = MICROS_PER_HOUR) -> StreamingQuery:
    """Count de-duplicated follow events per UTC hour of event time.

    Each hour is appended to Parquet under ``out_dir`` once, when the
    watermark passes its end and its count can no longer change.
    """
    hours = (_kept_rows(source, control_dir, limit_micros, disorder_micros)
             .dropDuplicates(EVENT_KEY)
             .groupBy(F.window("followed_at", "1 hour"))
             .agg(F.count(F.lit(1)).alias("n_follows"))
             .select(F.col("window.start").alias("window_start"), "n_follows"))
    return start(hours.writeStream.format("parquet").option("path", out_dir)
                 .outputMode("append"), checkpoint, available_now)


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(HOURS).parquet(out_dir)
