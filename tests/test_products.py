"""Products of sparse tables, combined where their pairs are made."""

from __future__ import annotations

import re

import pytest

from loom.operators import follows, matrix


def _exchanges(df, column: str) -> list[str]:
    """The shuffles of ``df`` that deal rows by ``column`` and another one."""
    return re.findall(rf"hashpartitioning\({column}#\d+L?, \w+#\d+L?,", df._jdf.queryExecution().toString())


def test_recommended_candidates_are_not_shuffled(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "user_id long, follower_id long")
    assert _exchanges(follows.recommendations(edges), "a") == []


def test_two_hop_pairs_are_not_shuffled(spark):
    edges = spark.createDataFrame([(1, 2), (2, 3)], "user_id long, follower_id long")
    assert _exchanges(follows.two_hop_reach(edges), "a") == []


def test_matrix_products_are_not_shuffled(spark):
    m = spark.createDataFrame([(0, 1, 2.0), (1, 0, 1.0)], "i long, j long, v double")
    assert _exchanges(matrix.matmul(m, m), "i") == []


def _joins(df) -> int:
    return len(re.findall(r"\bJoin ", df._jdf.queryExecution().optimizedPlan().toString()))


def test_matrix_products_need_few_joins(spark):
    """Every join of a chain keeps its sorted rows in the memory of the same task."""
    m = spark.createDataFrame([(0, 1, 2.0), (1, 0, 1.0)], "i long, j long, v double")
    assert _joins(matrix.matmul(m, m)) <= 3
