"""Per-batch output folders and running a stream to the end of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loom.sources import fs

_PREFIX = "batch="


def batch_folder(path: str, batch_id: int | str) -> str:
    label = f"{batch_id:010d}" if isinstance(batch_id, int) else str(batch_id)
    return f"{path.rstrip('/')}/{_PREFIX}{label}"


def write_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write one micro-batch's rows; a replay of the batch overwrites them."""
    df.write.mode("overwrite").parquet(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All completely written batch folders under ``path`` as one table."""
    done = [f"{path.rstrip('/')}/{name}" for name in fs.list_names(spark, path)
            if name.startswith(_PREFIX) and fs.is_complete(spark, f"{path.rstrip('/')}/{name}")]
    if not done:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*done)


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    dropped = sum(state["numRowsDroppedByWatermark"] for progress in query.recentProgress
                  for state in progress["stateOperators"])
    if dropped:
        raise RuntimeError(f"{dropped} rows came after the watermark had passed their event time; "
                           "read the backlog as one batch, or allow for more disorder")
    return query


def start(stream, checkpoint: str, available_now: bool = True, query_name: str | None = None,
          processing_time: str | None = None) -> StreamingQuery:
    """Start a DataStreamWriter with a checkpoint and a trigger.

    ``available_now`` processes everything present and stops (a catch-up
    run); otherwise the query keeps running on ``processing_time``.
    """
    writer = stream.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
