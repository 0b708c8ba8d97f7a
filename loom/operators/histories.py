"""Tables that show how things stood over time, made from dated changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.functions.timing import utc_day


def monthly_follow_counts(follows: DataFrame) -> DataFrame:
    """``follower_id, month, n``: usable rows of each follower by the UTC month in which they were loaded."""
    month = F.trunc(utc_day(F.col("loaded_at")), "month").alias("month")
    return (follows.where("follower_id is not null").groupBy("follower_id", month)
            .agg(F.count(F.lit(1)).alias("n")))


def degree_history(counts: DataFrame) -> DataFrame:
    """``month, degree, n_users``: the degree distribution at the end of each month of ``monthly_follow_counts``.

    A follower leaves its old degree and enters the new one in the months in which it
    gained rows, so only these moves are added up, not every follower in every month.
    """
    last = counts.agg(F.max("month")).first()[0]
    so_far = Window.partitionBy("follower_id").orderBy("month")
    after = counts.select("month", "n", F.sum("n").over(so_far).alias("degree"))
    moves = after.select("month", F.inline(F.array(
        F.struct("degree", F.lit(1).alias("n")), F.struct((F.col("degree") - F.col("n")).alias("degree"),
                                                          F.lit(-1).alias("n")))))
    changes = moves.where("degree > 0").groupBy("degree", "month").agg(F.sum("n").alias("n"))
    of_degree = Window.partitionBy("degree").orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(of_degree), -1), F.lit(last).cast("date"))
    states = changes.select("month", until.alias("until"), "degree", F.sum("n").over(of_degree).alias("n_users"))
    return states.where("n_users > 0").select(
        F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("month"), "degree", "n_users")


def staff_entries(changes: DataFrame) -> DataFrame:
    """``employee_id, effective_at, entry``: the entry that counts for each employee and instant: that
    with the greatest number, then the latest arrival, then the greatest department. Entries
    without an instant are left out."""
    return (changes.where("effective_at is not null").groupBy("employee_id", "effective_at")
            .agg(F.max(F.struct("change_id", "loaded_at", "dno")).alias("entry")))


def department_stays(entries: DataFrame) -> DataFrame:
    """``employee_id, dno, valid_from, valid_to``: each unbroken stay of an employee in a department.

    An entry that names the current department changes nothing, one without a
    department ends the stay. ``valid_to`` is null while the stay lasts.
    """
    by_time = Window.partitionBy("employee_id").orderBy("effective_at")
    rows = entries.select("employee_id", "effective_at", F.col("entry.dno").alias("dno"))
    moves = rows.select("*", F.lag("dno").over(by_time).alias("before")).where("not dno <=> before")
    return (moves.select("employee_id", "dno", F.col("effective_at").alias("valid_from"),
                         F.lead("effective_at").over(by_time).alias("valid_to"))
            .where("dno is not null"))
