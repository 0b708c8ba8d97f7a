"""Exact top-k inner products as a Voronoi join.

Queries are grouped by their nearest pivot. For a query ``q`` at most ``reach``
from its pivot ``p``, the score ``q.x`` lies within ``reach * |x|`` of ``p.x``. So a
few summary values per group bound the k-th best score from below, and a vector
is sent to a group only if its best possible score there gets that far. Each
group is then solved with plain matrix products, block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.sources.stages import save_stage

BLOCK_ROWS = 2048


def integer_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, codes)``: each component ``x`` as ``floor(scale * x)``.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return rows.where("vec_id is not null and embedding is not null").where(finite).select(
        F.col("vec_id").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("codes"))


def _matrix(column, width: int) -> np.ndarray:
    """Rows of a list column, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width)[None, :] < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; in floating point where that holds every partial sum."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2 ** 53 else a @ b.T


def _best(scores: np.ndarray, k: int):
    """Row and column of the ``k`` best of each row, ties to the left."""
    k = min(k, scores.shape[1])
    least = np.partition(scores, -k, axis=1)[:, -k]
    for row, limit in enumerate(least):
        above = np.flatnonzero(scores[row] > limit)
        yield row, np.concatenate([above, np.flatnonzero(scores[row] == limit)[:k - len(above)]])


def top_k_join(vectors: DataFrame, is_query, work_dir: str, k: int = 5, n_pivots: int = 16,
               splits: int = 16) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best vectors for each query.

    ``vectors (vec_id, codes)`` are integer vectors and ``is_query`` is a condition
    on them. A query's candidates are all vectors with another id; ties go to the
    smaller id; with fewer than ``k`` candidates all are returned. Shorter vectors
    count as filled up with zeros. Rows that repeat a query's id are queries too,
    and their results are merged into one. ``n_pivots`` vectors reach the driver;
    each group's vectors are dealt to ``splits`` tasks.
    """
    vectors = save_stage(vectors.withColumn("query", is_query), f"{work_dir}/vectors")
    facts = vectors.agg(F.max(F.size("codes")), F.count(F.when(F.col("query"), 1))).first()
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if not facts[0] or not facts[1]:
        return empty
    width = facts[0]
    repeats = vectors.where("query").groupBy("vec_id").count().agg(F.max("count")).first()[0]
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "codes").limit(n_pivots).select("codes").toArrow()
    pivots = np.unique(_matrix(chosen.column(0).combine_chunks(), width), axis=0).astype(float)

    def nearest(x):
        gaps = (pivots ** 2).sum(axis=1)[None, :] - 2 * (x @ pivots.T)
        group = gaps.argmin(axis=1)
        return group, np.sqrt(((x - pivots[group]) ** 2).sum(axis=1))

    def radii(batches):
        for batch in batches:
            group, gap = nearest(_matrix(batch.column(0), width).astype(float))
            yield pa.RecordBatch.from_arrays([pa.array(group), pa.array(gap)], names=["part", "gap"])

    reach = np.full(len(pivots), np.nan)
    for part, gap in (vectors.where("query").select("codes").mapInArrow(radii, "part long, gap double")
                      .groupBy("part").agg(F.max("gap")).collect()):
        reach[part] = gap * (1 + 1e-9)
    used = np.flatnonzero(~np.isnan(reach))
    need = k + repeats

    def bounds(x, side):
        """The least (side -1) or greatest (side 1) score of each vector in each used group."""
        size = np.sqrt((x ** 2).sum(axis=1))
        middle = x @ pivots[used].T
        return middle + side * (size[:, None] * reach[used] + 1e-9 * np.abs(middle) + 1)

    def summaries(batches):
        best = np.full((len(used), 0), 0.0)
        for batch in batches:
            low = bounds(_matrix(batch.column(0), width).astype(float), -1).T
            best = -np.sort(-np.concatenate([best, low], axis=1), axis=1)[:, :need]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(used)), best.shape[1])), pa.array(best.ravel())], names=["part", "low"])

    order = Window.partitionBy("part").orderBy(F.desc("low"))
    floor = np.full(len(used), -np.inf)
    for part, low in (vectors.select("codes").mapInArrow(summaries, "part long, low double")
                      .withColumn("n", F.row_number().over(order)).where(F.col("n") == need)
                      .select("part", "low").collect()):
        floor[part] = low

    def blocks(as_queries: bool):
        def deal(batches):
            for batch in batches:
                for at in range(0, len(batch), BLOCK_ROWS):
                    some = batch.slice(at, BLOCK_ROWS)
                    ids, x = some.column(0).to_numpy(), _matrix(some.column(1), width)
                    if as_queries:
                        wanted = nearest(x.astype(float))[0][:, None] == used[None, :]
                    else:
                        wanted = bounds(x.astype(float), 1) >= floor
                    parts = [(g, np.flatnonzero(wanted[:, g])) for g in np.flatnonzero(wanted.any(axis=0))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(g) for g, _ in parts], pa.int64()),
                         pa.array([ids[rows].tobytes() for _, rows in parts], pa.binary()),
                         pa.array([x[rows].tobytes() for _, rows in parts], pa.binary())],
                        names=["part", "ids", "codes"])
        return deal

    block = "part long, ids binary, codes binary"
    data = vectors.select("vec_id", "codes").mapInArrow(blocks(False), block).withColumn(
        "split", F.pmod(F.xxhash64("ids"), F.lit(splits)))
    queries = (vectors.where("query").select("vec_id", "codes").mapInArrow(blocks(True), block)
               .select("part", F.col("ids").alias("query_ids"), F.col("codes").alias("query_codes"),
                       F.explode(F.sequence(F.lit(0).cast("long"), F.lit(splits - 1).cast("long"))).alias("split")))

    def solve(batches):
        for batch in batches:
            found = []
            for row in zip(*(batch.column(i).to_pylist() for i in range(4))):
                query_ids, q, ids, x = (np.frombuffer(value, np.int64) for value in row)
                order = np.argsort(ids, kind="stable")
                ids, x = ids[order], x.reshape(-1, width)[order]
                scores = _products(q.reshape(-1, width), x)
                # A query's own rows may take places, so as many more are kept.
                for i, best in _best(scores, need):
                    best = best[ids[best] != query_ids[i]]
                    found.append((np.full(len(best), query_ids[i]), ids[best], scores[i, best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    local = (queries.join(data, ["part", "split"]).select("query_ids", "query_codes", "ids", "codes")
             .mapInArrow(solve, "query_id long, vec_id long, score long"))
    if repeats > 1:
        local = local.distinct()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return local.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
