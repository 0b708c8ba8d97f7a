"""Graph parts of nearly equal size with few links between them.

The vertices start in runs of ascending ids. In each round every vertex counts its
neighbours in each part and wants to move where it has most of them. Moving two
linked vertices at once could separate them, so a round divides the parts into
givers and takers: vertices leave givers for takers only, and then all of them may
move together and still no round raises the number of cut links.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators.ranking import number_rows
from loom.operators.skew import deal_edges
from loom.sources.stages import save_stage


@dataclass
class BalancedSplit:
    """Parts of a graph, and what is known about them."""
    parts: DataFrame        # id, part
    sizes: list[int]        # vertices of each part
    cut: int                # links between different parts
    cut_before: int         # the same for the runs of ascending ids
    rounds: int


def _takers(wishes: list[tuple[int, int, int]], k: int) -> set[int]:
    """The division into givers and takers that serves the most of ``(part, target, gain)``.

    Two different numbers differ in some binary digit, so one of these divisions serves
    any given wish.
    """
    divisions = [{p for p in range(k) if p >> bit & 1 == side}
                 for bit in range(max(1, (k - 1).bit_length())) for side in (0, 1)]
    return max(divisions, key=lambda d: sum(gain for part, to, gain in wishes if part not in d and to in d))


def balanced_split(spark: SparkSession, vertices: DataFrame, links: DataFrame, work_dir: str, k: int = 10,
                   slack: float = 0.05, unsettled: float = 0.005) -> BalancedSplit:
    """Split ``vertices (id)`` into ``k`` parts of at most (1 + ``slack``) / k of them, rounded up.

    ``links (src, dst)`` holds each link once in each direction, and none from a vertex to itself. The
    rounds end when at most the share ``unsettled`` of the vertices could lower the cut by moving
    alone to a part that is not full. Each round is written under ``work_dir``.
    """
    numbered = number_rows(vertices.select("id"), ["id"], f"{work_dir}/vertices")
    n = numbered.count()
    # Exact for a slack given in thousandths, where a product of doubles could round up once too often.
    limit = -(-n * (1000 + round(slack * 1000)) // (1000 * k))
    short, longer = n // k, n % k       # the first `longer` runs hold one vertex more
    head = longer * (short + 1)
    run = (F.when(F.col("at") < head, F.floor(F.col("at") / (short + 1)))
           .otherwise(longer + F.floor((F.col("at") - head) / max(short, 1))))
    parts = save_stage(numbered.select("id", run.cast("int").alias("part")), f"{work_dir}/parts-0")
    dealt = deal_edges(links.select("src", "dst"))
    counts = [F.count(F.when(F.col("part") == p, 1)).alias(f"n{p}") for p in range(k)]
    rounds, first_cut = 0, None
    try:
        while True:
            sizes = {r.part: r["count"] for r in parts.groupBy("part").count().collect()}
            sizes = [sizes.get(p, 0) for p in range(k)]
            # The greatest count wins, then the least part.
            options = [F.struct(F.col(f"n{p}").alias("n"), F.lit(-p).alias("to")) for p in range(k) if sizes[p] < limit]
            best = F.array_max(F.array(*options)) if options else F.lit(None).cast("struct<n:long,to:int>")
            near = F.array(*(f"n{p}" for p in range(k)))
            own = F.get(near, F.col("part"))
            around = dealt.join(parts.withColumnRenamed("id", "src")).groupBy(F.col("dst").alias("id")).agg(*counts)
            wishes = save_stage(parts.join(around, "id").select(
                "id", "part", (-best["to"]).alias("to"), (best["n"] - own).alias("gain"),
                (sum(F.col(f"n{p}") for p in range(k)) - own).alias("away")), f"{work_dir}/wishes-{rounds}")
            table = wishes.groupBy("part", "to").agg(
                F.sum(F.greatest("gain", F.lit(0))).alias("gain"), F.count_if(F.col("gain") > 0).alias("n"),
                F.sum("away").alias("away")).collect()
            cut = sum(r.away for r in table) // 2
            first_cut = cut if first_cut is None else first_cut
            table = [r for r in table if r.n]
            if sum(r.n for r in table) <= unsettled * n:
                return BalancedSplit(parts, sizes, cut, first_cut, rounds)
            takers = _takers([(r.part, r.to, r.gain) for r in table], k)
            moves = wishes.where((F.col("gain") > 0) & F.col("to").isin(*takers) & ~F.col("part").isin(*takers))
            coming = {p: sum(r.n for r in table if r.to == p and r.part not in takers) for p in takers}
            if any(coming[p] > limit - sizes[p] for p in takers if coming[p]):
                moves = _admitted(moves, coming, {p: limit - sizes[p] for p in takers}, f"{work_dir}/moves-{rounds}")
            rounds += 1
            parts = save_stage(parts.join(moves.select("id", "to"), "id", "left")
                               .select("id", F.coalesce("to", "part").alias("part")), f"{work_dir}/parts-{rounds}")
    finally:
        dealt.release()


def _admitted(moves: DataFrame, coming: dict[int, int], room: dict[int, int], path: str) -> DataFrame:
    """The moves that fit into their parts, those that gain most first."""
    ends, before = [], 0
    for part in sorted(coming):
        ends.append((part, before + room[part]))
        before += coming[part]
    lasts = moves.sparkSession.createDataFrame(ends, "to int, _end long")
    numbered = number_rows(moves, ["to", F.desc("gain"), "id"], path)
    return numbered.join(F.broadcast(lasts), "to").where("at < _end").drop("at", "_end")
