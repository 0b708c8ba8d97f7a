"""Queries over the sparse matrices M (``m_entries``) and N (``n_entries``), and over
the dense ones (``dense_m``, ``dense_n``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import blocks
from loom.operators import matrix as ops
from loom.session import fresh_dir
from loom.sources.tables import read_table


def _m(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "m_entries")


def _n(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "n_entries")


def sum_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """M with repeated coordinates added into one entry per cell."""
    return ops.sum_cells(_m(spark, data_dir))


def partial_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product of matching M and N entries, before summing."""
    return ops.partial_products(_m(spark, data_dir), _n(spark, data_dir))


def matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """M x N as typed cells."""
    return ops.matmul(_m(spark, data_dir), _n(spark, data_dir))


def matrix_product_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """M x N as ``(i,j)<TAB>v`` lines with their cell keys, for sorted output."""
    # A cell has at least one pair, and pairs are counted without making them.
    pairs = matrix_row_fanout(spark, data_dir).agg(F.sum("products")).first()[0]
    return ops.sorted_lines(matrix_product(spark, data_dir), at_most=pairs or 0)


def matrix_row_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial products per inner index, to size and balance the join."""
    return ops.row_fanout(_m(spark, data_dir), _n(spark, data_dir))


def dense_matrix_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product of the dense matrices, multiplied block by block."""
    return blocks.block_matmul(read_table(spark, data_dir, "dense_m"), read_table(spark, data_dir, "dense_n"),
                               fresh_dir(spark, "dense-product"))


def row_best_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each row of the dense M, the ten columns of the dense N that score highest with it."""
    return blocks.best_columns(read_table(spark, data_dir, "dense_m"), read_table(spark, data_dir, "dense_n"),
                               fresh_dir(spark, "best-matches"), k=10)


# DuckDB statements of the same results.

SUM_CELLS_SQL = "SELECT i, j, sum(v) AS v FROM m_entries GROUP BY i, j"

PARTIAL_PRODUCTS_SQL = """
SELECT m.i AS i, m.j AS k, n.j AS j, m.v * n.v AS v
FROM m_entries m JOIN n_entries n ON m.j = n.i
"""

MATRIX_PRODUCT_SQL = f"SELECT i, j, sum(v) AS v FROM ({PARTIAL_PRODUCTS_SQL}) GROUP BY i, j"

MATRIX_ROW_FANOUT_SQL = """
SELECT m.k, m.m_rows, n.n_rows, m.m_rows * n.n_rows AS products
FROM (SELECT j AS k, CAST(count(*) AS BIGINT) AS m_rows FROM m_entries GROUP BY j) m
JOIN (SELECT i AS k, CAST(count(*) AS BIGINT) AS n_rows FROM n_entries GROUP BY i) n ON m.k = n.k
"""

DENSE_MATRIX_PRODUCT_SQL = "SELECT m.i, n.j, sum(m.v * n.v) AS v FROM dense_m m JOIN dense_n n ON m.j = n.i GROUP BY m.i, n.j"

ROW_BEST_MATCHES_SQL = f"""
SELECT i, CAST(row_number() OVER (PARTITION BY i ORDER BY v DESC, j) AS INTEGER) AS rank, j, v AS score
FROM ({DENSE_MATRIX_PRODUCT_SQL}) QUALIFY rank <= 10
"""
