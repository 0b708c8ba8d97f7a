"""Queries over ``keyed_values`` and the ``employees``/``departments`` pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loom.operators import relational as ops
from loom.sources.tables import read_table


def group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count of the non-NULL values per key."""
    return ops.group_mean(read_table(spark, data_dir, "keyed_values"))


def _pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "employees"), read_table(spark, data_dir, "departments")


def employee_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee/department matches with the employee's address."""
    return ops.employee_departments(*_pair(spark, data_dir))


def employee_department_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee/department matches: number, employee name, department name."""
    return ops.equi_join(*_pair(spark, data_dir))


def employee_department_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches as ``ename dname`` lines."""
    return ops.join_names(employee_department_join(spark, data_dir))


def employees_without_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows that match no department."""
    return ops.employees_without_department(*_pair(spark, data_dir))


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee rows per department row, zero included."""
    return ops.department_headcount(*_pair(spark, data_dir))


# DuckDB statements of the same results.

GROUP_MEAN_SQL = """
SELECT key, avg(value) AS mean, CAST(count(*) AS BIGINT) AS n_values
FROM keyed_values WHERE value IS NOT NULL GROUP BY key
"""

EMPLOYEE_DEPARTMENTS_SQL = """
SELECT e.dno, e.name AS ename, d.name AS dname, e.address
FROM employees e JOIN departments d ON e.dno = d.dno
"""

EMPLOYEE_DEPARTMENT_JOIN_SQL = """
SELECT e.dno, e.name AS ename, d.name AS dname
FROM employees e JOIN departments d ON e.dno = d.dno
"""

EMPLOYEE_DEPARTMENT_NAMES_SQL = """
SELECT e.name || ' ' || d.name AS line
FROM employees e JOIN departments d ON e.dno = d.dno
"""

EMPLOYEES_WITHOUT_DEPARTMENT_SQL = """
SELECT name, dno, address FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM departments d WHERE d.dno = e.dno)
"""

DEPARTMENT_HEADCOUNT_SQL = """
SELECT d.name AS dname, d.dno,
       CAST((SELECT count(*) FROM employees e WHERE e.dno = d.dno) AS BIGINT) AS n_employees
FROM departments d
"""

GROUP_MEAN_BY_KEY_SQL = """
SELECT key, avg(value) AS mean FROM keyed_values WHERE value IS NOT NULL GROUP BY key
"""
