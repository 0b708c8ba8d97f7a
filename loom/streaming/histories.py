"""Stored histories that grow load by load. Each load appends its changes only, in any
order, and loading it again changes nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.operators import histories as ops
from loom.operators.activity import daily_summaries
from loom.sources.change_log import ChangeLog
from loom.sources.stages import save_stage
from loom.sources.tables import STAFF_CHANGES
from loom.streaming.batches import read_batches, write_batch

MONTHLY = T.StructType([T.StructField("follower_id", T.LongType()), T.StructField("month", T.DateType()),
                        T.StructField("n", T.LongType())])
ENTRIES = T.StructType([
    T.StructField("employee_id", T.LongType()), T.StructField("effective_at", T.TimestampType()),
    T.StructField("entry", T.StructType([STAFF_CHANGES["change_id"], STAFF_CHANGES["loaded_at"], STAFF_CHANGES["dno"]]))])

DAILY = T.StructType([T.StructField("day", T.DateType()), T.StructField("followers", T.BinaryType()),
                      T.StructField("followed", T.BinaryType()), T.StructField("delays", T.BinaryType())])


def activity_log(spark: SparkSession, path: str) -> ChangeLog:
    """A summary of the follow rows of each day; late rows are merged into the days they belong to."""
    return ChangeLog(spark, path, ["day"], DAILY, {"followers": "distinct", "followed": "distinct", "delays": "quantiles"})


def add_activity(log: ChangeLog, follows: DataFrame, load: str) -> bool:
    return log.append(daily_summaries(follows), load)


def monthly_log(spark: SparkSession, path: str) -> ChangeLog:
    """Follow rows per follower and month of arrival; ``degree_history`` of it shows every month."""
    return ChangeLog(spark, path, ["follower_id", "month"], MONTHLY, {"n": "sum"})


def add_follows(log: ChangeLog, follows: DataFrame, load: str) -> bool:
    return log.append(ops.monthly_follow_counts(follows), load)


def staff_log(spark: SparkSession, path: str) -> ChangeLog:
    """The entry that counts for each employee and instant."""
    return ChangeLog(spark, path, ["employee_id", "effective_at"], ENTRIES, {"entry": "max"})


def add_staff_changes(log: ChangeLog, changes: DataFrame, load: str) -> bool:
    """Store a load of staff changes; those without an effective time go to a quarantine beside it."""
    if log.is_applied(load):
        return False
    write_batch(changes.where("effective_at is null"), f"{log.path}/quarantine", load)
    return log.append(ops.staff_entries(changes), load)


def quarantined_changes(log: ChangeLog) -> DataFrame:
    return read_batches(log.spark, f"{log.path}/quarantine", STAFF_CHANGES).select(*STAFF_CHANGES.names)


def publish_history(log: ChangeLog, path: str) -> DataFrame:
    """Write who worked where and when, as the loads so far have it, to the table at ``path``."""
    return save_stage(ops.department_stays(log.read()).orderBy(F.col("employee_id"), "valid_from"), path)
