"""Connected components of a graph given as rows of linked ids.

The links are rewired round by round until every component is a star around
its least id: first each vertex hands its larger neighbours to the least vertex
it knows, then its smaller ones. The number of rounds grows with the logarithm
of the component sizes, not with their diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.sources.stages import save_stage


def _least_neighbour(links: DataFrame, path: str) -> DataFrame:
    """The least of a vertex and its neighbours. Written to a table, so that the
    join that follows reads two plain shuffles and Spark can split a hub."""
    least = links.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return save_stage(least, path)


def connected_components(edges: DataFrame, work_dir: str) -> DataFrame:
    """``(vertex, component)`` for every id in the links ``(u, v)`` of ``edges``.

    ``component`` is the least id that can be reached, itself included. Links
    count in both directions; repeated links change nothing; a link to itself
    keeps its vertex in the result; links with a null end are left out. Each
    round is written under ``work_dir``.
    """
    edges = edges.select(F.col("u").cast("long"), F.col("v").cast("long")).na.drop()
    links = save_stage(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                       .distinct(), f"{work_dir}/links")
    vertices = links.select(F.explode(F.array("u", "v")).alias("vertex")).distinct()
    links = links.where("u <> v")
    before, turn = None, 0
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = _least_neighbour(both, f"{work_dir}/large-least-{turn}")
        large = save_stage(both.join(least, "u").where("v > u")
                           .select(F.col("v").alias("u"), F.col("least").alias("v")).distinct(),
                           f"{work_dir}/large-{turn}")
        least = _least_neighbour(large, f"{work_dir}/small-least-{turn}")
        small = large.join(least, "u").where("v <> least").select(
            F.col("v").alias("u"), F.col("least").alias("v"))
        links = save_stage(small.unionByName(least.select("u", F.col("least").alias("v"))).distinct(),
                           f"{work_dir}/links-{turn}")
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if mark == before:
            break
        before, turn = mark, turn + 1
    return vertices.join(links.withColumnRenamed("u", "vertex"), "vertex", "left").select(
        "vertex", F.coalesce("v", "vertex").alias("component"))
