"""Histories over a data folder, loaded in several batches as they would arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators.activity import activity_over_days
from loom.operators.histories import degree_history
from loom.session import fresh_dir
from loom.sources.tables import read_table
from loom.streaming import histories as stores

LOADS = 3


def _loads(rows: DataFrame, by: str) -> dict[str, DataFrame]:
    part = F.pmod(F.xxhash64(by), F.lit(LOADS))
    return {f"load-{n}": rows.where(part == n) for n in range(LOADS)}


def degree_distribution_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The follower degree distribution at the end of each month, from stored monthly counts."""
    log = stores.monthly_log(spark, fresh_dir(spark, "degree-history"))
    for load, rows in _loads(read_table(spark, data_dir, "follows"), "loaded_at").items():
        stores.add_follows(log, rows, load)
    log.compact()
    return degree_history(log.read())


def follower_activity_28_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day, the accounts that followed or were followed in the last 28 days, and how late rows arrive."""
    log = stores.activity_log(spark, fresh_dir(spark, "follower-activity"))
    for load, rows in _loads(read_table(spark, data_dir, "follows"), "loaded_at").items():
        stores.add_activity(log, rows, load)
    return activity_over_days(log.read(), days=28)


def staff_department_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who worked in which department and when, from the feed of staff changes."""
    base = fresh_dir(spark, "staff-history")
    log = stores.staff_log(spark, f"{base}/changes")
    for load, rows in _loads(read_table(spark, data_dir, "staff_changes"), "change_id").items():
        stores.add_staff_changes(log, rows, load)
    return stores.publish_history(log, f"{base}/history")


# DuckDB statements of the same results.

DEGREE_DISTRIBUTION_HISTORY_SQL = """
WITH gained AS (
  SELECT follower_id, date_trunc('month', timezone('UTC', loaded_at)) AS month, count(*) AS n
  FROM follows WHERE follower_id IS NOT NULL GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month FROM gained),
degrees AS (
  SELECT m.month, follower_id, CAST(sum(n) AS BIGINT) AS degree
  FROM months m JOIN gained g ON g.month <= m.month GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, degree, CAST(count(*) AS BIGINT) AS n_users FROM degrees GROUP BY ALL
"""

STAFF_DEPARTMENT_HISTORY_SQL = """
WITH entries AS (
  SELECT * FROM staff_changes WHERE effective_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY employee_id, effective_at
                             ORDER BY change_id DESC, loaded_at DESC, dno DESC NULLS LAST) = 1),
moves AS (
  SELECT *, lag(dno) OVER (PARTITION BY employee_id ORDER BY effective_at) AS before FROM entries
  QUALIFY dno IS DISTINCT FROM before),
stays AS (
  SELECT employee_id, dno, timezone('UTC', effective_at) AS valid_from,
         timezone('UTC', lead(effective_at) OVER (PARTITION BY employee_id ORDER BY effective_at)) AS valid_to
  FROM moves)
SELECT * FROM stays WHERE dno IS NOT NULL
"""
