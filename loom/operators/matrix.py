"""Sparse matrices in coordinate form: bags of ``(i, j, v)`` rows.

No shape is stored or checked. Repeated coordinates add up, and a cell whose
products cancel keeps its row with v = 0; a cell with no matching pair has no
row.

The product joins M's column index to N's row index. When N is small Spark
broadcasts it (its size is measured at planning time, and again at run time
by adaptive execution), so M is never shuffled for the join and a hot inner
index cannot overload one task; otherwise hot indices are split by the number
of products they make. Products are summed per cell map-side before the only shuffle,
on (i, j).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.partitioning import spread
from loom.operators.products import combine_products
from loom.operators.skew import split_join


def sum_cells(entries: DataFrame) -> DataFrame:
    """``i, j, v``: one row per cell, repeated coordinates added up."""
    return entries.groupBy("i", "j").agg(F.sum("v").alias("v"))


def _sides(m: DataFrame, n: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (m.select(F.col("i"), F.col("j").alias("k"), F.col("v").alias("a")),
            n.select(F.col("i").alias("k"), F.col("j"), F.col("v").alias("b")))


def partial_products(m: DataFrame, n: DataFrame) -> DataFrame:
    """``i, k, j, v``: a row per pair of an M row (i, k, a) and an N row (k, j, b).

    The product can be far larger than M (every M entry meets a whole row of
    N), so a small M is spread over all cores before the join instead of
    leaving the whole fan-out to the one task that scans it.
    """
    return split_join(*_sides(spread(m), n), "k").select("i", "k", "j", (F.col("a") * F.col("b")).alias("v"))


def sum_products(products: DataFrame) -> DataFrame:
    """``i, j, v``: partial products summed per cell."""
    return products.groupBy("i", "j").agg(F.sum("v").alias("v"))


def sum_products_in_order(products: DataFrame, products_per_task: int = 2_000_000) -> DataFrame:
    """``sum_products`` in ascending order of i, then j.

    One shuffle serves the sums and the order: each task gets a range of cells. Only
    where cells have many products each are these summed before it. ``products`` is
    read several times.
    """
    total, cells = products.agg(F.count(F.lit(1)), F.approx_count_distinct(F.xxhash64("i", "j"))).first()
    if total > 4 * cells:
        products = sum_products(products)
    tasks = max(products.sparkSession.sparkContext.defaultParallelism, -(-total // products_per_task))
    return sum_products(products.repartitionByRange(tasks, "i", "j")).sortWithinPartitions("i", "j")


def matmul(m: DataFrame, n: DataFrame) -> DataFrame:
    """``i, j, v``: the product M x N. The cells of a row i are made and summed in one task."""
    return combine_products(*_sides(m, n), "k", "i", lambda products, i: products.groupBy(*i, "j").agg(
        F.sum(F.col("a") * F.col("b")).alias("v")).select("i", "j", "v"))


def row_fanout(m: DataFrame, n: DataFrame) -> DataFrame:
    """``k, m_rows, n_rows, products``: partial products made per inner index.

    The per-index counts size the join: an index whose product count is a
    large share of the total is the one a sort-merge join has to split.
    """
    left = m.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("m_rows"))
    right = n.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (left.join(right, "k")
            .select("k", "m_rows", "n_rows", (F.col("m_rows") * F.col("n_rows")).alias("products")))


def product_lines(product: DataFrame) -> DataFrame:
    """``i, j, line``: ``(i,j)<TAB>v`` text per cell."""
    from loom.functions.formatting import cell_line
    return product.select("i", "j", cell_line(F.col("i"), F.col("j"), F.col("v")).alias("line"))


def sorted_lines(product: DataFrame, at_most: int | None = None, cells_per_task: int = 2_000_000) -> DataFrame:
    """``product_lines`` in ascending order of i, then j. Cells are sorted as numbers, which take less room than text.

    A task sorts about ``cells_per_task`` cells, however large the product is. ``at_most`` is a
    number of cells that ``product`` does not exceed; without it they are counted.
    """
    cells = product.count() if at_most is None else at_most
    tasks = max(product.sparkSession.sparkContext.defaultParallelism, -(-cells // cells_per_task))
    return product_lines(product.repartitionByRange(tasks, "i", "j").sortWithinPartitions("i", "j"))
