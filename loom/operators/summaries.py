"""Small weighted summaries of 2-D points for clustering them later.

A summary replaces neighbouring points by their mean, weighted with their number. What
that loses in any clustering's cost is the spread of the points around these means, so
the cell with the greatest spread is always split next. Summaries are made task by task
and combined like points with weights, so separate loads can be added up without
reading their points again.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUMMARY_SCHEMA = "x double, y double, weight double"
_HELD = 200_000     # points that a task holds before it summarises them
_FAN_IN = 16        # summaries that one task combines


def shrink(points: np.ndarray, rows: int) -> np.ndarray:
    """At most ``rows`` weighted means for ``points``, whose columns are x, y and weight."""
    if len(points) <= rows:
        return points

    def cell(members: np.ndarray) -> tuple:
        weight = members[:, 2]
        mean = weight @ members[:, :2] / weight.sum()
        spread = weight @ (members[:, :2] - mean) ** 2
        return -spread.sum(), next(order), int(spread.argmax()), mean, members

    order = iter(range(2 * rows + 1))  # decides between equal spreads
    cells = [cell(points)]
    while len(cells) < rows and cells[0][0] < 0:
        _, _, axis, mean, members = cells[0]
        low = members[:, axis] <= mean[axis]
        if low.all():  # the points differ by less than rounding
            break
        heapq.heapreplace(cells, cell(members[low]))
        heapq.heappush(cells, cell(members[~low]))
    return np.array([(*mean, members[:, 2].sum()) for *_, mean, members in cells])


def summarise_points(points: DataFrame, rows: int = 10_000) -> DataFrame:
    """``x, y, weight``: at most ``rows`` weighted points that stand for all of ``points``.

    ``points`` have ``x`` and ``y``, and a ``weight`` if they are summaries themselves: the
    union of several summaries gives that of all their points. Points without a
    coordinate are left out. Tasks keep twice as many rows as the result.
    """
    def reduce(keep: int):
        def run(batches):
            held, size = [np.empty((0, 3))], 0
            for batch in batches:
                held.append(np.column_stack([column.to_numpy() for column in batch.columns]))
                size += len(batch)
                if size >= _HELD:
                    held = [shrink(np.concatenate(held), keep)]
                    size = len(held[0])
            x, y, weight = shrink(np.concatenate(held), keep).T
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in (x, y, weight)], names=["x", "y", "weight"])
        return run

    weight = F.col("weight").cast("double") if "weight" in points.columns else F.lit(1.0)
    found = points.where("x is not null and y is not null").select("x", "y", weight.alias("weight"))
    tasks = found.rdd.getNumPartitions()
    found = found.mapInArrow(reduce(2 * rows), SUMMARY_SCHEMA)
    while tasks > _FAN_IN:
        tasks = -(-tasks // _FAN_IN)
        found = found.repartition(tasks).mapInArrow(reduce(2 * rows), SUMMARY_SCHEMA)
    return found.repartition(1).mapInArrow(reduce(rows), SUMMARY_SCHEMA)
