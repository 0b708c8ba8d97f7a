"""Stage tables laid out in buckets by id, so that joins between them move no rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def bucketed_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame, str, str], DataFrame]]:
    """Gives ``save(df, path, key)``, which writes a stage in as many buckets as shuffles have partitions.

    What a shuffle on a key returns can be joined to such a table where it lies. The
    tables are known to Spark's catalog inside the ``with`` block only; their files stay.
    """
    count, names = int(spark.conf.get("spark.sql.shuffle.partitions")), []

    def save(df: DataFrame, path: str, key: str) -> DataFrame:
        names.append(f"loom_{uuid.uuid4().hex}")
        df.write.mode("overwrite").bucketBy(count, key).option("path", path).saveAsTable(names[-1])
        return spark.table(names[-1])

    try:
        yield save
    finally:
        for name in names:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
