"""Stage tables: intermediate results a job keeps so a restart can skip work.

A stage is a Parquet folder. It counts as complete only when Spark's write
finished and left its ``_SUCCESS`` marker; an incomplete folder is rebuilt by
overwriting it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loom.sources import fs


def stage_complete(spark: SparkSession, path: str) -> bool:
    return fs.is_complete(spark, path)


def save_stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and continue from the written copy.

    Reading back cuts the lineage, so later steps and retries start from the
    stage instead of recomputing it, and a lost executor loses nothing.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def reuse_or_build(spark: SparkSession, path: str,
                   build: Callable[[], DataFrame]) -> tuple[DataFrame, bool]:
    """The stage at ``path`` if complete, else ``build()`` saved there.

    Returns the stage and whether it was reused.
    """
    if stage_complete(spark, path):
        return spark.read.parquet(path), True
    return save_stage(build(), path), False
