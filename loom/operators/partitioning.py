"""Partitioning helpers for steps whose output is much larger than their input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """``df`` over at least one partition per core.

    Spark sizes scan tasks by input bytes, so a small table (one file) is read
    by one task. That is right for a step that shrinks the data, and wrong for
    one that multiplies it (a fan-out join) or scans it many times (k-means
    rounds). A table with fewer partitions than cores is spread evenly once;
    a large table already has enough partitions and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
