"""Queries over the follows table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loom.operators import follows as ops
from loom.operators import influence
from loom.session import fresh_dir
from loom.sources.stages import save_stage
from loom.sources.tables import read_table


def _follows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "follows")


def follow_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per follower: how many accounts each account follows, repeats included."""
    return ops.follow_counts(_follows(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each d, how many accounts have exactly d follow rows."""
    return ops.degree_distribution(_follows(spark, data_dir))


def followers_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct followers of each account, self-follows ignored."""
    return ops.followers_per_user(_follows(spark, data_dir))


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each f, how many accounts have exactly f distinct followers."""
    return ops.in_degree_distribution(_follows(spark, data_dir))


def top_followed_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 accounts with the most distinct followers, ranked."""
    return ops.top_followed(_follows(spark, data_dir), 100)


def mutual_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of accounts that follow each other."""
    return ops.mutual_follows(_follows(spark, data_dir))


def two_hop_follows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per follower, distinct accounts reached over two follow links.

    The distinct edges are written once as a stage table and joined with
    themselves from there, so the follows are scanned and shuffled once.
    """
    edges = save_stage(ops.distinct_edges(_follows(spark, data_dir)),
                       fresh_dir(spark, "two-hop-edges"))
    return ops.two_hop_reach(edges)


def follow_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to ten accounts to follow next for every follower, by common follows."""
    edges = save_stage(ops.distinct_edges(_follows(spark, data_dir)), fresh_dir(spark, "recommendation-edges"))
    return ops.recommendations(edges)


def account_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Influence of every account, where follows by influential accounts count more."""
    work_dir = fresh_dir(spark, "influence")
    edges = save_stage(ops.distinct_edges(_follows(spark, data_dir)), f"{work_dir}/edges")
    return influence.account_influence(edges, work_dir)


def clean_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower degree distribution over distinct edges without self-follows."""
    return ops.clean_degree_distribution(_follows(spark, data_dir))


def late_follow_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded more than 24 hours after their event, per UTC event day."""
    return ops.late_rows_by_day(_follows(spark, data_dir))


def follows_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row validation report on the follows table."""
    return ops.quality_report(_follows(spark, data_dir))


def approx_distinct_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct followers and distinct followed accounts."""
    return ops.approx_distinct_accounts(_follows(spark, data_dir))


def approx_follow_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate percentiles of follow rows per follower."""
    return ops.follow_count_quantiles(_follows(spark, data_dir))


def approx_top_followed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-followed accounts by follow rows."""
    return ops.top_followed_by_rows(_follows(spark, data_dir), 100)


def sampled_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree distribution estimated from a 1% Bernoulli sample of followers."""
    return ops.sampled_degree_distribution(_follows(spark, data_dir), 0.01, 42)


# DuckDB statements of the same results as the queries above.

_USABLE = "follower_id IS NOT NULL"
_EDGES = (f"SELECT DISTINCT user_id, follower_id FROM follows "
          f"WHERE {_USABLE} AND follower_id <> user_id")

FOLLOW_COUNTS_SQL = f"""
SELECT follower_id, CAST(count(*) AS BIGINT) AS degree
FROM follows WHERE {_USABLE} GROUP BY follower_id
"""

DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, CAST(count(*) AS BIGINT) AS n_users
FROM ({FOLLOW_COUNTS_SQL}) GROUP BY degree
"""

FOLLOWERS_PER_USER_SQL = f"""
SELECT user_id, CAST(count(*) AS BIGINT) AS n_followers
FROM ({_EDGES}) GROUP BY user_id
"""

IN_DEGREE_DISTRIBUTION_SQL = f"""
SELECT n_followers, CAST(count(*) AS BIGINT) AS n_users
FROM ({FOLLOWERS_PER_USER_SQL}) GROUP BY n_followers
"""

TOP_FOLLOWED_USERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n_followers DESC, user_id) AS INTEGER) AS rank,
         user_id, n_followers
  FROM ({FOLLOWERS_PER_USER_SQL})
) WHERE rank <= 100
"""

MUTUAL_FOLLOWS_SQL = f"""
WITH e AS ({_EDGES})
SELECT a.follower_id AS user_a, a.user_id AS user_b
FROM e a JOIN e b ON a.user_id = b.follower_id AND a.follower_id = b.user_id
WHERE a.follower_id < a.user_id
"""

TWO_HOP_FOLLOWS_SQL = f"""
WITH e AS ({_EDGES})
SELECT e1.follower_id AS follower_id, CAST(count(DISTINCT e2.user_id) AS BIGINT) AS n_two_hop
FROM e e1 JOIN e e2 ON e1.user_id = e2.follower_id
WHERE e2.user_id <> e1.follower_id
GROUP BY e1.follower_id
"""

CLEAN_DEGREE_DISTRIBUTION_SQL = f"""
SELECT degree, CAST(count(*) AS BIGINT) AS n_users FROM (
  SELECT follower_id, count(*) AS degree FROM ({_EDGES}) GROUP BY follower_id
) GROUP BY degree
"""

_DELAY_US = "(epoch_us(loaded_at) - epoch_us(followed_at))"

LATE_FOLLOW_ROWS_SQL = f"""
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(followed_at) / 86400000000) AS INTEGER) AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_late,
       CAST(max({_DELAY_US}) // 1000000 AS BIGINT) AS max_delay_seconds
FROM follows
WHERE followed_at IS NOT NULL AND {_DELAY_US} > 86400000000
GROUP BY 1
"""

FOLLOWS_QUALITY_REPORT_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE follower_id IS NULL) AS BIGINT) AS null_follower,
       CAST(count(*) FILTER (WHERE followed_at IS NULL) AS BIGINT) AS null_followed_at,
       CAST(count(*) FILTER (WHERE user_id = follower_id) AS BIGINT) AS self_loops,
       CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM follows)) AS BIGINT) AS extra_copies,
       CAST(count(*) FILTER (WHERE follower_id IS NOT NULL AND followed_at IS NOT NULL)
            - (SELECT count(*) FROM (SELECT DISTINCT user_id, follower_id, followed_at FROM follows
                                     WHERE follower_id IS NOT NULL AND followed_at IS NOT NULL))
            AS BIGINT) AS redelivered,
       CAST(count(*) FILTER (WHERE followed_at IS NOT NULL AND {_DELAY_US} > 86400000000) AS BIGINT) AS late
FROM follows
"""

# Timestamps are returned as UTC wall-clock values without a zone, as Spark
# returns them.
DISTINCT_FOLLOW_EDGES_SQL = f"""
SELECT user_id, follower_id, timezone('UTC', min(followed_at)) AS first_followed_at,
       CAST(count(*) AS BIGINT) AS n_rows
FROM follows WHERE {_USABLE} GROUP BY user_id, follower_id
"""

FOLLOW_RECOMMENDATIONS_SQL = f"""
WITH edges AS ({_EDGES}),
candidates AS (
  SELECT a.follower_id, b.user_id, count(*) AS n_common
  FROM edges a JOIN edges b ON b.follower_id = a.user_id
  WHERE b.user_id <> a.follower_id
  GROUP BY ALL)
SELECT follower_id,
       CAST(row_number() OVER (PARTITION BY follower_id ORDER BY n_common DESC, user_id) AS INTEGER) AS rank,
       user_id, CAST(n_common AS BIGINT) AS n_common
FROM candidates ANTI JOIN edges USING (follower_id, user_id)
QUALIFY rank <= 10
"""

FOLLOWER_GROWTH_SQL = f"""
WITH joined AS (
  SELECT user_id, follower_id, CAST(timezone('UTC', min(followed_at)) AS DATE) AS day
  FROM follows WHERE {_USABLE} AND follower_id <> user_id AND followed_at IS NOT NULL
  GROUP BY ALL)
SELECT user_id, day, CAST(count(*) AS BIGINT) AS n_new,
       CAST(sum(count(*)) OVER (PARTITION BY user_id ORDER BY day) AS BIGINT) AS n_total
FROM joined GROUP BY user_id, day
"""
