"""Matrix products block by block, for matrices with few empty cells.

Entries are stored as blocks of cells. Two blocks that meet are multiplied at once
inside a task, so what is shuffled afterwards is one sum for each cell and inner block,
not a row for each product. Blocks are long on the inner side, which keeps these sums few.
For very sparse matrices ``loom.operators.matrix.matmul`` does less work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.operators.matrix import sum_cells
from loom.operators.skew import split_join
from loom.sources.stages import save_stage

_SUMS = "row_block long, col_block long, at array<int>, v array<double>"


@dataclass(frozen=True)
class Sizes:
    """Rows of M, inner indices and columns of N that one block spans."""

    rows: int = 256
    inner: int = 1024
    cols: int = 256


def store_blocks(entries: DataFrame, rows: int, cols: int, path: str) -> DataFrame:
    """Write ``entries (i, j, v)`` in blocks: ``row_block, col_block, i, j, v`` with one list of each per block.

    ``i`` and ``j`` count from the block's corner. Repeated coordinates are added up
    first, so a block holds at most ``rows * cols`` cells. Indices may be negative;
    entries without an index or a value are left out.
    """
    cells = sum_cells(entries.select("i", "j", "v").na.drop())
    blocks = cells.groupBy(F.floor(F.col("i") / rows).alias("row_block"), F.floor(F.col("j") / cols).alias("col_block"))
    packed = blocks.agg(F.collect_list(F.struct(F.pmod("i", F.lit(rows)).cast("int").alias("i"),
                                                F.pmod("j", F.lit(cols)).cast("int").alias("j"), "v")).alias("cells"))
    return save_stage(packed.select("row_block", "col_block", "cells.i", "cells.j", "cells.v"), path)


def _grids(shape: tuple[int, int], i: np.ndarray, j: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block's values with zeros in between, and ones where it has entries."""
    values, filled = np.zeros(shape), np.zeros(shape, np.float32)
    values[i, j], filled[i, j] = v, 1
    return values, filled


def block_sums(m_blocks: DataFrame, n_blocks: DataFrame, sizes: Sizes = Sizes()) -> DataFrame:
    """``row_block, col_block, at, v``: what each inner block adds to each block of the product.

    ``at`` numbers the cells of a block row by row; only cells with a matching pair of
    entries are listed. An inner block that meets many others is split over tasks.
    """
    def multiply(batches):
        for batch in batches:
            for row in range(len(batch)):
                row_block, col_block, *lists = (column[row] for column in batch.columns)
                i, k, a, k2, j, b = (values.values.to_numpy() for values in lists)
                left, left_filled = _grids((sizes.rows, sizes.inner), i, k, a)
                right, right_filled = _grids((sizes.inner, sizes.cols), k2, j, b)
                at = np.flatnonzero(left_filled @ right_filled).astype(np.int32)
                values = (left @ right).ravel()[at]
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row_block.as_py()]), pa.array([col_block.as_py()]),
                         pa.ListArray.from_arrays([0, len(at)], at), pa.ListArray.from_arrays([0, len(at)], values)],
                        names=["row_block", "col_block", "at", "v"])

    left = m_blocks.select("row_block", F.col("col_block").alias("inner"), F.col("i").alias("mi"),
                           F.col("j").alias("mk"), F.col("v").alias("a"))
    right = n_blocks.select(F.col("row_block").alias("inner"), "col_block", F.col("i").alias("nk"),
                            F.col("j").alias("nj"), F.col("v").alias("b"))
    pairs = split_join(left, right, "inner", rows_per_side=4)
    return pairs.select("row_block", "col_block", "mi", "mk", "a", "nk", "nj", "b").mapInArrow(multiply, _SUMS)


def _product_blocks(sums: DataFrame, sizes: Sizes, give: Callable, schema: str) -> DataFrame:
    """Add up the ``sums`` of each block of the product and pass it to ``give(i, j, values, at)``.

    ``i`` and ``j`` are the indices of the block's corner. One block is held at a time.
    """
    def add(batches) -> Iterator[pa.RecordBatch]:
        key, values, filled = None, None, None

        def close():
            at = np.flatnonzero(filled)
            return give(key[0] * sizes.rows, key[1] * sizes.cols, values, at)

        for batch in batches:
            for row in range(len(batch)):
                found = (batch.column(0)[row].as_py(), batch.column(1)[row].as_py())
                if found != key:
                    if key is not None:
                        yield close()
                    key, values = found, np.zeros(sizes.rows * sizes.cols)
                    filled = np.zeros(len(values), bool)
                at = batch.column(2)[row].values.to_numpy()
                values[at] += batch.column(3)[row].values.to_numpy()
                filled[at] = True
        if key is not None:
            yield close()

    together = sums.repartition("row_block", "col_block").sortWithinPartitions("row_block", "col_block")
    return together.mapInArrow(add, schema)


def block_matmul(m: DataFrame, n: DataFrame, work_dir: str, sizes: Sizes = Sizes()) -> DataFrame:
    """``i, j, v``: the product M x N, equal to ``matmul`` of the same entries. Blocks are kept under ``work_dir``."""
    m_blocks = store_blocks(m, sizes.rows, sizes.inner, f"{work_dir}/m")
    n_blocks = store_blocks(n, sizes.inner, sizes.cols, f"{work_dir}/n")

    def cells(i, j, values, at):
        return pa.RecordBatch.from_pydict({"i": i + at // sizes.cols, "j": j + at % sizes.cols, "v": values[at]})

    return _product_blocks(block_sums(m_blocks, n_blocks, sizes), sizes, cells, "i long, j long, v double")


def best_columns(m: DataFrame, n: DataFrame, work_dir: str, k: int = 10, sizes: Sizes = Sizes()) -> DataFrame:
    """``i, rank, j, score``: for each row of M x N its ``k`` greatest cells, ties by ascending ``j``.

    Only cells with a matching pair of entries take part. Each block of the product
    passes on the ``k`` best cells of its rows, so the product itself is never written or shuffled.
    """
    m_blocks = store_blocks(m, sizes.rows, sizes.inner, f"{work_dir}/m")
    n_blocks = store_blocks(n, sizes.inner, sizes.cols, f"{work_dir}/n")

    def best(i, j, values, at):
        row, col = np.divmod(at, sizes.cols)
        order = np.lexsort((col, -values[at], row))
        row, col, score = row[order], col[order], values[at][order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        return pa.RecordBatch.from_pydict({"i": i + row[kept], "j": j + col[kept], "score": score[kept]})

    cells = _product_blocks(block_sums(m_blocks, n_blocks, sizes), sizes, best, "i long, j long, score double")
    order = Window.partitionBy("i").orderBy(F.desc("score"), "j")
    return (cells.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("i", "rank", "j", "score"))
