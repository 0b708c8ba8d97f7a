"""Joins whose hot keys are split by the rows they make."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def up_to(count: Column) -> Column:
    """One row for each of 0, 1, ... ``count`` - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def split_join(left: DataFrame, right: DataFrame, key: str, rows_per_side: int = 1500) -> DataFrame:
    """Inner join on ``key`` in which no part of a hot key makes much more than ``rows_per_side`` squared rows.

    A hot key is small in bytes, so adaptive execution does not see it. Its rows
    are counted on both sides first. Where their product is large, each side is
    dealt into blocks of about ``rows_per_side`` rows, and every block of one side
    meets every block of the other. Equal rows fall into one block.
    """
    sizes = (left.groupBy(key).agg(F.count(F.lit(1)).alias("_l"))
             .join(right.groupBy(key).agg(F.count(F.lit(1)).alias("_r")), key)
             .where(F.col("_l") * F.col("_r") > rows_per_side ** 2)
             .select(key, F.ceil(F.col("_l") / rows_per_side).alias("_left_blocks"),
                     F.ceil(F.col("_r") / rows_per_side).alias("_right_blocks")))

    def dealt(side: DataFrame, mine: str, other: str) -> DataFrame:
        columns = [F.col(c) for c in side.columns]
        own = F.pmod(F.xxhash64(*columns), F.coalesce(f"_{mine}_blocks", F.lit(1)))
        return side.join(sizes, key, "left").select(
            *columns, own.alias(f"_{mine}"), up_to(F.coalesce(f"_{other}_blocks", F.lit(1))).alias(f"_{other}"))

    return (dealt(left, "left", "right").join(dealt(right, "right", "left"), [key, "_left", "_right"])
            .drop("_left", "_right"))


@dataclass
class DealtEdges:
    """Edges laid out by source once, for many joins with changing sets of vertices.

    The layout is cached: a join sends only the vertices to it. A lost executor's
    share is built again from the edges' own files. ``release`` frees the cache.
    """

    edges: DataFrame            # src, _part and the other columns; without hubs, no _part
    hubs: DataFrame | None      # src, _parts: sources whose edges lie in several parts

    def join(self, vertices: DataFrame) -> DataFrame:
        """The edges that start at ``vertices (src, ...)``, with the columns of both."""
        if self.hubs is None:
            return vertices.join(self.edges, "src")
        sent = vertices.join(self.hubs, "src", "left").select(
            *vertices.columns, up_to(F.coalesce("_parts", F.lit(1))).alias("_part"))
        return sent.join(self.edges, ["src", "_part"]).drop("_part")

    def release(self) -> None:
        self.edges.unpersist()
        if self.hubs is not None:
            self.hubs.unpersist()


def deal_edges(edges: DataFrame, rows_per_part: int = 1_000_000) -> DealtEdges:
    """Lay out ``edges (src, dst, ...)`` by source, each hub in parts of about ``rows_per_part`` edges."""
    hubs = (edges.groupBy("src").agg(F.ceil(F.count(F.lit(1)) / rows_per_part).alias("_parts"))
            .where("_parts > 1").persist())
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if hubs.isEmpty():
        hubs.unpersist()
        return DealtEdges(edges.repartition(tasks, "src").persist(), None)
    dealt = (edges.join(hubs, "src", "left")
             .withColumn("_part", F.pmod(F.xxhash64("dst"), F.coalesce("_parts", F.lit(1)))).drop("_parts")
             .repartition(tasks, "src", "_part").persist())
    return DealtEdges(dealt, hubs)
