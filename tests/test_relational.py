"""Grouped mean and the employee/department join against DuckDB, with
hand-made many-to-many and NULL cases."""

from __future__ import annotations

import pytest

from loom.operators import relational as ops
from loom.plans import relational as plans
from loom.sources.tables import DEPARTMENTS, EMPLOYEES, KEYED_VALUES
from tests.compare import check_query

EXACT = [
    (plans.group_mean, plans.GROUP_MEAN_SQL),
    (plans.employee_departments, plans.EMPLOYEE_DEPARTMENTS_SQL),
    (plans.employee_department_join, plans.EMPLOYEE_DEPARTMENT_JOIN_SQL),
    (plans.employee_department_names, plans.EMPLOYEE_DEPARTMENT_NAMES_SQL),
    (plans.employees_without_department, plans.EMPLOYEES_WITHOUT_DEPARTMENT_SQL),
    (plans.department_headcount, plans.DEPARTMENT_HEADCOUNT_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    check_query(spark, query, sql, odd_dir)


def test_mean_skips_nulls_and_counts_copies(spark):
    df = spark.createDataFrame([(7, 1.5), (7, 2.5), (7, 2.5), (8, -4.0), (9, None)], KEYED_VALUES)
    assert sorted(ops.group_mean(df).collect()) == [(7, 6.5 / 3, 3), (8, -4.0, 1)]


def test_join_is_many_to_many_and_drops_nulls(spark):
    emp = spark.createDataFrame([("Ada", 1, "a"), ("Bo", 1, "b"), ("Cy", 2, "c"), ("Di", 9, "d"),
                                 (" Ed ", None, None)], EMPLOYEES)
    dept = spark.createDataFrame([("Ops", 1), ("Lab", 1), ("Art", 2), ("Law", 3)], DEPARTMENTS)
    assert sorted(ops.equi_join(emp, dept).collect()) == [
        (1, "Ada", "Lab"), (1, "Ada", "Ops"), (1, "Bo", "Lab"), (1, "Bo", "Ops"), (2, "Cy", "Art")]
    assert sorted(r.name for r in ops.employees_without_department(emp, dept).collect()) == [" Ed ", "Di"]
    assert sorted(ops.department_headcount(emp, dept).collect()) == [
        ("Art", 2, 1), ("Lab", 1, 2), ("Law", 3, 0), ("Ops", 1, 2)]


def test_a_number_shared_on_both_sides_is_split(spark):
    employees = spark.range(3000).selectExpr("concat('e', id) as name", "7L as dno", "'a' as address")
    departments = spark.range(2000).selectExpr("concat('d', id) as name", "7L as dno")
    pairs = ops.equi_join(employees, departments)
    assert pairs.count() == 6_000_000
    assert "_left" in pairs._jdf.queryExecution().optimizedPlan().toString()
