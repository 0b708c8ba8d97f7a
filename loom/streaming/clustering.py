"""Streams over 2-D points: nearest-centre assignment and streaming k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loom.functions.geometry import SUMS_SCHEMA, cluster_sums
from loom.operators import clustering as ops
from loom.sources.keyed_table import KeyedTable
from loom.streaming.batches import start

WEIGHTED = T.StructType([T.StructField("cid", T.LongType()),
                         T.StructField("x", T.DoubleType()),
                         T.StructField("y", T.DoubleType()),
                         T.StructField("weight", T.DoubleType())])


def assign_nearest_stream(points: DataFrame, centres: Sequence[ops.Centre], out_dir: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Assign arriving points to the nearest fixed centre, appended to Parquet
    under ``out_dir``. The centre set travels with the scoring function, so
    this is a stateless map."""
    assigned = ops.assign_nearest(points, centres)
    return start(assigned.writeStream.format("parquet").option("path", out_dir)
                 .outputMode("append"), checkpoint, available_now)


def centre_table(spark: SparkSession, state_dir: str) -> KeyedTable:
    return KeyedTable(spark, state_dir, ["cid"], WEIGHTED)


def streaming_kmeans(points: DataFrame, start_centres: Sequence[ops.Centre], state_dir: str,
                     checkpoint: str, decay: float = 1.0,
                     available_now: bool = True) -> StreamingQuery:
    """Mini-batch k-means: each micro-batch moves every centre towards the mean
    of its newly assigned points.

    A centre with weight w and m new points of sum s moves to
    (x * w * decay + s) / (w * decay + m) and gets weight w * decay + m; with
    decay 1 it is the running mean of every point it has received. Start
    centres have weight 0, so the first points replace them. Centres that
    receive nothing keep their place.
    """
    spark = points.sparkSession
    table = centre_table(spark, state_dir)
    if table.version() is None:
        table.replace(spark.createDataFrame([(c, x, y, 0.0) for c, x, y in start_centres], WEIGHTED))

    def apply(batch: DataFrame, batch_id: int) -> None:
        if table.is_applied(batch_id):
            return
        current = {r.cid: (r.x, r.y, r.weight) for r in table.read().collect()}
        centres = sorted((cid, v[0], v[1]) for cid, v in current.items())
        usable = ops.usable_points(batch).select("x", "y")
        sums = {r.cid: (r.m, r.sx, r.sy) for r in
                usable.mapInPandas(cluster_sums(centres), SUMS_SCHEMA).groupBy("cid")
                .agg(F.sum("n").alias("m"), F.sum("sum_x").alias("sx"), F.sum("sum_y").alias("sy"))
                .collect()}
        rows = []
        for cid, (x, y, w) in sorted(current.items()):
            kept = w * decay
            m, sx, sy = sums.get(cid, (0, 0.0, 0.0))
            if m:
                rows.append((cid, (x * kept + sx) / (kept + m), (y * kept + sy) / (kept + m), kept + m))
            else:
                rows.append((cid, x, y, kept))
        table.replace(spark.createDataFrame(rows, WEIGHTED), batch_id=batch_id)
    return start(points.writeStream.foreachBatch(apply), checkpoint, available_now)
