"""Seeds that lie far apart in a graph, and the parts around them.

Each next seed is the vertex farthest from all earlier ones. The hops to the nearest
seed are kept for every vertex; a new seed's walk goes on only through vertices that
it reaches in fewer hops, so later walks stay short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators.skew import DealtEdges, deal_edges
from loom.sources.buckets import bucketed_stages

_REACHED = "id bigint, hops int"


@dataclass
class SpreadSeeds:
    """Seeds in order of choice, and each vertex with its nearest one."""
    seeds: list[tuple[int, int, int | None]]    # rank from 1, id, hops to the nearest earlier seed
    nearest: DataFrame                          # id, hops, rank


def _next_level(links: DealtEdges, levels: list[DataFrame], nearest: DataFrame) -> DataFrame:
    """``id, hops`` for the vertices one hop beyond the last of ``levels``.

    Everything lies in buckets by id already. The joins are made there, so that no
    level is gathered on the driver to be sent to all tasks.
    """
    hops = len(levels)
    reached = links.join(levels[-1].select(F.col("id").alias("src")).hint("shuffle_hash")).select(F.col("dst").alias("id")).distinct()
    reached = reached.hint("shuffle_hash").join(
        nearest.where(F.col("hops").isNull() | (F.col("hops") > hops)).select("id"), "id")
    # Links go both ways, so a neighbour lies at most one hop nearer to the start.
    for known in levels[-2:]:
        reached = reached.join(known.select("id").hint("shuffle_hash"), "id", "left_anti")
    return reached.select("id", F.lit(hops).alias("hops"))


def _walk(save, links: DealtEdges, start: int, nearest: DataFrame, path: str, farthest: int | None = None) -> DataFrame:
    """``id, hops`` for the vertices that are nearer to ``start`` than to any seed in ``nearest``.

    ``farthest`` is the greatest number of hops in ``nearest``, where known.
    """
    spark = nearest.sparkSession
    levels = [save(nearest.where(F.col("id") == start).select("id", F.lit(0).alias("hops")), f"{path}/hops=0", "id")]
    while len(levels) != farthest and not levels[-1].isEmpty():
        hops = len(levels)
        levels.append(save(_next_level(links, levels, nearest), f"{path}/hops={hops}", "id"))
    return spark.read.schema(_REACHED).parquet(*(f"{path}/hops={h}" for h in range(len(levels))))


def spread_seeds(spark: SparkSession, vertices: DataFrame, links: DataFrame, work_dir: str, k: int = 10) -> SpreadSeeds:
    """Up to ``k`` seeds among ``vertices (id)``, which ``links (src, dst)`` connect with each other.

    ``links`` holds each link once in each direction, and none from a vertex to itself. The first seed
    is the vertex farthest from the one with most links. Ties go to the least id. A vertex
    belongs to its nearest seed, and to the earlier one of two that are equally near.
    """
    degrees = vertices.select("id").join(links.groupBy(F.col("src").alias("id")).count(), "id", "left")
    hub = degrees.orderBy(F.desc_nulls_last("count"), "id").first()
    dealt = deal_edges(links.select("src", "dst"))
    seeds: list[tuple[int, int, int | None]] = []
    try:
        with bucketed_stages(spark) as save:
            unseen = vertices.select("id", F.lit(None).cast("int").alias("hops"), F.lit(None).cast("int").alias("rank"))
            nearest = save(unseen.repartition("id"), f"{work_dir}/nearest-0", "id")
            if hub is not None:
                far = _walk(save, dealt, hub.id, nearest, f"{work_dir}/from-hub").orderBy(F.desc("hops"), "id").first()
                seeds.append((1, far.id, None))
            while seeds:
                rank, seed, farthest = seeds[-1]
                found = (_walk(save, dealt, seed, nearest, f"{work_dir}/from-{rank}", farthest)
                         .withColumnRenamed("hops", "new"))
                nearest = save(nearest.join(found.hint("shuffle_hash"), "id", "left").select(
                    "id", F.coalesce("new", "hops").alias("hops"),
                    F.when(F.col("new").isNotNull(), rank).otherwise(F.col("rank")).alias("rank")),
                    f"{work_dir}/nearest-{rank}", "id")
                far = nearest.orderBy(F.desc("hops"), "id").first()
                if rank == k or far.hops == 0:
                    break
                seeds.append((rank + 1, far.id, far.hops))
            return SpreadSeeds(seeds, spark.read.schema("id bigint, hops int, rank int")
                               .parquet(f"{work_dir}/nearest-{len(seeds)}"))
    finally:
        dealt.release()
