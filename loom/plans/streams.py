"""The incrementally maintained tables, run over a data folder.

Each streaming query starts from a fresh checkpoint, streams its table's
files, runs until it has caught up with all of them (an ``availableNow``
trigger) and returns the result table the stream maintains. The distinct
follow-edge table is maintained by batch merges instead of a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loom.operators import clustering as kmeans_ops
from loom.session import fresh_dir
from loom.sources.tables import read_table, stream_table
from loom.streaming import clustering as cluster_streams
from loom.streaming import follows as follow_streams
from loom.streaming import matrix as matrix_streams
from loom.streaming import tables as table_streams
from loom.streaming.batches import run_until_caught_up


def _dirs(spark: SparkSession, name: str) -> tuple[str, str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/checkpoint", f"{base}/state", f"{base}/output"


def follows_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow rows ingested by a stream; rows with no follower quarantined."""
    checkpoint, _, out = _dirs(spark, "follows-ingest")
    run_until_caught_up(follow_streams.ingest_follows(
        stream_table(spark, data_dir, "follows"), out, checkpoint))
    return follow_streams.ingested(spark, out)


def follow_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-follower row counts kept by a stream."""
    checkpoint, state, _ = _dirs(spark, "follow-counts")
    run_until_caught_up(follow_streams.follow_counts_stream(
        stream_table(spark, data_dir, "follows"), state, checkpoint))
    return follow_streams.counts_table(spark, state).read()


def degree_distribution_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower degree histogram kept by a stream."""
    checkpoint, state, _ = _dirs(spark, "degree-distribution-stream")
    run_until_caught_up(follow_streams.follow_counts_stream(
        stream_table(spark, data_dir, "follows"), state, checkpoint))
    return follow_streams.current_histogram(spark, state)


def follower_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and total followers of every account, for each day on which it won any."""
    checkpoint, state, _ = _dirs(spark, "follower-growth")
    run_until_caught_up(follow_streams.follower_growth_stream(
        stream_table(spark, data_dir, "follows"), state, checkpoint))
    return follow_streams.growth_store(spark, state).read("history")


def dedup_follow_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each follow event once, without redeliveries, copies or late rows.

    The stream catches up with the table, then the input is declared complete
    so the events still held by the watermark are written.
    """
    checkpoint, state, out = _dirs(spark, "dedup-follow-events")
    control = f"{state}/control"

    def catch_up() -> None:
        run_until_caught_up(follow_streams.dedup_follow_events(
            stream_table(spark, data_dir, "follows", max_files_per_trigger=None), out, control, checkpoint))
    catch_up()
    follow_streams.declare_input_complete(spark, control)
    catch_up()
    return follow_streams.events(spark, out)


def hourly_follows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """New follow events per UTC hour of event time.

    The stream catches up with the table, then the input is declared complete
    so the hours still open are written.
    """
    checkpoint, state, out = _dirs(spark, "hourly-follows")
    control = f"{state}/control"

    def catch_up() -> None:
        run_until_caught_up(follow_streams.hourly_follows_stream(
            stream_table(spark, data_dir, "follows", max_files_per_trigger=None), out, control, checkpoint))
    catch_up()
    follow_streams.declare_input_complete(spark, control)
    catch_up()
    return follow_streams.hourly_counts(spark, out)


def group_mean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean value per key kept by a stream."""
    checkpoint, state, _ = _dirs(spark, "group-mean-stream")
    run_until_caught_up(table_streams.group_mean_stream(
        stream_table(spark, data_dir, "keyed_values"), state, checkpoint))
    return table_streams.current_means(table_streams.mean_table(spark, state))


def employee_department_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving employee rows joined to the departments table."""
    checkpoint, _, out = _dirs(spark, "employee-department-stream")
    run_until_caught_up(table_streams.employee_department_stream(
        stream_table(spark, data_dir, "employees"), read_table(spark, data_dir, "departments"),
        out, checkpoint))
    return spark.read.parquet(out)


def distinct_follow_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct follow-edge table after merging the follows table into it
    (merging the same batch a second time changes nothing)."""
    table = table_streams.edge_table(spark, fresh_dir(spark, "distinct-follow-edges"))
    follows = read_table(spark, data_dir, "follows")
    table_streams.merge_follow_batch(table, follows, "follows")
    table_streams.merge_follow_batch(table, follows, "follows")
    return table.read()


def assign_nearest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving points assigned to the nearest given centroid."""
    checkpoint, _, out = _dirs(spark, "assign-nearest-stream")
    centres = kmeans_ops.collect_centres(read_table(spark, data_dir, "centroids"))
    run_until_caught_up(cluster_streams.assign_nearest_stream(
        stream_table(spark, data_dir, "points"), centres, out, checkpoint))
    return spark.read.parquet(out)


def streaming_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroids moved by arriving points, starting from the given ones."""
    checkpoint, state, _ = _dirs(spark, "streaming-kmeans")
    centres = kmeans_ops.collect_centres(read_table(spark, data_dir, "centroids"))
    run_until_caught_up(cluster_streams.streaming_kmeans(
        stream_table(spark, data_dir, "points"), centres, state, checkpoint))
    return cluster_streams.centre_table(spark, state).read()


def matrix_product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored product M x N after the M entries arrive and are merged in."""
    checkpoint, state, _ = _dirs(spark, "matrix-product-upsert")
    run_until_caught_up(matrix_streams.matrix_product_stream(
        stream_table(spark, data_dir, "m_entries"), read_table(spark, data_dir, "n_entries"),
        state, checkpoint))
    return matrix_streams.product_table(spark, state).read()


# DuckDB statements of the final results of the streams.

# Timestamps are returned as UTC wall-clock values without a zone, as Spark
# returns them.
FOLLOWS_INGEST_SQL = """
SELECT user_id, follower_id, timezone('UTC', followed_at) AS followed_at,
       timezone('UTC', loaded_at) AS loaded_at
FROM follows WHERE follower_id IS NOT NULL
"""

_KEPT_EVENTS = """
FROM follows
WHERE follower_id IS NOT NULL AND followed_at IS NOT NULL
  AND epoch_us(loaded_at) - epoch_us(followed_at) <= 86400000000
"""

DEDUP_FOLLOW_EVENTS_SQL = f"""
SELECT user_id, follower_id, timezone('UTC', followed_at) AS followed_at,
       timezone('UTC', min(loaded_at)) AS first_loaded_at
{_KEPT_EVENTS}
GROUP BY user_id, follower_id, followed_at
"""

HOURLY_FOLLOWS_SQL = f"""
SELECT make_timestamp(CAST(floor(epoch_us(followed_at) / 3600000000) AS BIGINT) * 3600000000) AS window_start,
       CAST(count(*) AS BIGINT) AS n_follows
FROM (SELECT DISTINCT user_id, follower_id, followed_at {_KEPT_EVENTS})
GROUP BY 1
"""
