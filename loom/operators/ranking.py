"""Row numbers over a whole table, without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loom.sources.stages import save_stage


def number_rows(rows: DataFrame, order: list[str | Column], path: str, into: str = "at") -> DataFrame:
    """``rows`` with their place in ``order``, from 0, as column ``into``; written to ``path``.

    The rows are sorted over all tasks. Each numbers its own share, and the sizes of
    the shares before it, one number per task, say where the share begins.
    """
    local = F.monotonically_increasing_id()
    saved = save_stage(rows.orderBy(*order).withColumn(into, local), path)
    # Spark puts the task's number above the lower 33 bits.
    task = F.shiftright(into, 33)
    begins, total = [], 0
    for number, size in sorted(saved.groupBy(task.alias("task")).count().collect()):
        begins.append((number, total - (number << 33)))
        total += size
    shifts = rows.sparkSession.createDataFrame(begins, "_task long, _shift long")
    return (saved.join(F.broadcast(shifts), task == F.col("_task"))
            .withColumn(into, F.col(into) + F.col("_shift")).drop("_task", "_shift"))
