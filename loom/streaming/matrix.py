"""A stored matrix product kept current as new entries of M arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loom.operators import matrix as ops
from loom.sources.change_log import ChangeLog
from loom.sources.tables import MATRIX_ENTRIES
from loom.streaming.batches import start


def product_table(spark: SparkSession, path: str) -> ChangeLog:
    return ChangeLog(spark, path, ["i", "j"], MATRIX_ENTRIES, {"v": "sum"})


def apply_m_batch(table: ChangeLog, m_batch: DataFrame, n: DataFrame, batch_id: int | str) -> bool:
    """Add a batch of M entries to the stored product M x N.

    The batch's products with N are summed per cell and stored as changes, which
    are added to the cells there when the product is read. The product
    is linear in M, so any split of M into batches gives the same result; a
    batch id applied before is ignored.
    """
    return table.append(ops.matmul(m_batch, n), batch_id, combined=True)


def matrix_product_stream(m_entries: DataFrame, n: DataFrame, table_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch of streamed M entries to the stored product."""
    table = product_table(m_entries.sparkSession, table_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_m_batch(table, batch, n, batch_id)
    return start(m_entries.writeStream.foreachBatch(apply), checkpoint, available_now)


