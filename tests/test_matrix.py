"""Sparse matrix product against DuckDB and NumPy, with hand-made cases."""

from __future__ import annotations

import numpy as np
import pytest

from loom.operators import blocks
from loom.operators import matrix as ops
from loom.plans import matrix as plans
from loom.session import fresh_dir
from loom.sources.tables import MATRIX_ENTRIES
from tests.compare import check_query

EXACT = [
    (plans.sum_cells, plans.SUM_CELLS_SQL),
    (plans.partial_products, plans.PARTIAL_PRODUCTS_SQL),
    (plans.matrix_product, plans.MATRIX_PRODUCT_SQL),
    (plans.matrix_row_fanout, plans.MATRIX_ROW_FANOUT_SQL),
    (plans.dense_matrix_product, plans.DENSE_MATRIX_PRODUCT_SQL),
    (plans.row_best_matches, plans.ROW_BEST_MATCHES_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    check_query(spark, query, sql, odd_dir)


def _m(spark, rows):
    return spark.createDataFrame(rows, MATRIX_ENTRIES)


def test_repeats_add_and_cancelled_cells_stay(spark):
    m = _m(spark, [(0, 0, 1.0), (0, 0, 1.0), (0, 1, -1.0), (1, 1, 3.0), (2, 5, 9.0)])
    n = _m(spark, [(0, 0, 2.0), (1, 0, 4.0), (1, 1, 5.0)])
    assert sorted(ops.matmul(m, n).collect()) == [(0, 0, 0.0), (0, 1, -5.0), (1, 0, 12.0), (1, 1, 15.0)]


def test_product_equals_numpy(spark):
    rng = np.random.default_rng(3)
    a = rng.integers(-3, 4, size=(6, 5)).astype(float) * (rng.random((6, 5)) < 0.5)
    b = rng.integers(-3, 4, size=(5, 4)).astype(float) * (rng.random((5, 4)) < 0.5)
    coo = lambda x: [(int(i), int(j), float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    got = {(r.i, r.j): r.v for r in ops.matmul(_m(spark, coo(a)), _m(spark, coo(b))).collect()}
    want = a @ b
    # Every cell with a matching pair is present, and values agree.
    pairs = {(i, j) for i in range(6) for j in range(4)
             if any(a[i, k] != 0 and b[k, j] != 0 for k in range(5))}
    assert set(got) == pairs
    assert all(abs(got[c] - want[c]) < 1e-9 for c in got)


def test_lines_layout(spark):
    m = _m(spark, [(0, 1, 2.0)])
    n = _m(spark, [(1, 3, 2.5)])
    (row,) = ops.product_lines(ops.matmul(m, n)).collect()
    assert row.line == "(0,3)\t5.0"


def test_cells_are_sorted_before_they_are_text(spark):
    lines = ops.sorted_lines(_m(spark, [(1, 0, 2.0), (0, 12, 1.0), (0, 3, 2.5)]))
    assert [r.line for r in lines.collect()] == ["(0,3)\t2.5", "(0,12)\t1.0", "(1,0)\t2.0"]
    plan = lines._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("AS line") < plan.index("Sort [")


@pytest.mark.parametrize("at_most", [None, 4000])
def test_tasks_that_sort_lines_grow_in_number_not_in_size(spark, at_most):
    product = spark.range(4000).selectExpr("(id * 7) % 50 as i", "id div 50 as j", "0.5D as v")
    lines = ops.sorted_lines(product, at_most, cells_per_task=100)
    parts = lines.select("i", "j").rdd.glom().map(lambda rows: [tuple(r) for r in rows]).collect()
    assert len(parts) == 40 and max(map(len, parts)) < 400
    assert [cell for part in parts for cell in part] == [(i, j) for i in range(50) for j in range(80)]


def test_blocks_give_the_same_product(spark, odd_dir):
    """Sparse entries with repeats, cancelled cells, negative indices and nulls, in blocks of all shapes."""
    rng = np.random.default_rng(6)
    rows = lambda n: [(int(i), int(j), float(v)) for i, j, v in rng.integers(-9, 10, (n, 3))]
    m, n = _m(spark, rows(150) + [(0, 1, 2.0), (0, 1, -2.0), (None, 1, 1.0), (50, 1, None)]), _m(spark, rows(150))
    want = sorted(ops.matmul(m.na.drop(), n).collect())
    for sizes in (blocks.Sizes(), blocks.Sizes(4, 3, 5), blocks.Sizes(1, 1, 1)):
        assert sorted(blocks.block_matmul(m, n, fresh_dir(spark, "t"), sizes).collect()) == want
    best = {}
    for i, j, v in sorted(want, key=lambda c: (c[0], -c[2], c[1])):
        best.setdefault(i, []).append((i, len(best.get(i, [])) + 1, j, v))
    got = blocks.best_columns(m, n, fresh_dir(spark, "t"), 3, blocks.Sizes(4, 3, 5)).collect()
    assert sorted(map(tuple, got)) == sorted(row for rows in best.values() for row in rows[:3])
    assert blocks.block_matmul(m.where("false"), n, fresh_dir(spark, "t")).count() == 0


def test_a_shared_inner_index_shuffles_one_sum_for_each_cell(spark):
    m = spark.range(40_000).selectExpr("id div 200 as i", "id % 200 as j", "id % 7 / 2 as v")
    work_dir, sizes = fresh_dir(spark, "t"), blocks.Sizes()
    sums = blocks.block_sums(blocks.store_blocks(m, sizes.rows, sizes.inner, f"{work_dir}/m"),
                             blocks.store_blocks(m, sizes.inner, sizes.cols, f"{work_dir}/n"))
    assert sums.selectExpr("sum(size(at))").first()[0] == 200 * 200  # 8 million products


@pytest.mark.parametrize("repeats", [1, 20])
def test_products_are_summed_in_order_by_one_shuffle(spark, repeats):
    cells = [(i, j) for i in (3, 1, None, 2) for j in (12, 3, None)]
    products = spark.createDataFrame([(*cell, 0.5) for cell in cells * repeats], "i long, j long, v double")
    got = ops.sum_products_in_order(products, products_per_task=5)
    want = sorted(cells, key=lambda cell: [(x is not None, x or 0) for x in cell])
    assert [tuple(r) for r in got.collect()] == [(*cell, 0.5 * repeats) for cell in want]
    if repeats == 1:
        plan = got._jdf.queryExecution().toString()
        assert "rangepartitioning" in plan and "hashpartitioning" not in plan
