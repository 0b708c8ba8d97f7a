"""Grouped mean and the employee/department equi-join.

Strings are carried exactly as stored: no trimming, case folding or Unicode
normalisation, and they play no part in matching. A NULL department number
matches nothing. The departments side is usually small and is broadcast when
Spark's size check allows. A number shared by many employees and many departments is
split over tasks by the pairs it makes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.skew import split_join


def group_mean(values: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """``key, mean, n_values`` over non-NULL values; copies count separately."""
    return (values.filter(F.col(value).isNotNull())
            .groupBy(key)
            .agg(F.avg(value).alias("mean"), F.count(F.lit(1)).alias("n_values")))


def employee_departments(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``dno, ename, dname, address``: every employee/department pair with
    equal non-NULL numbers (many-to-many)."""
    emp = employees.filter(F.col("dno").isNotNull()).select(
        "dno", F.col("name").alias("ename"), "address")
    dept = departments.filter(F.col("dno").isNotNull()).select(
        "dno", F.col("name").alias("dname"))
    # The rows of a stream are joined as they arrive; its keys cannot be counted first.
    pairs = emp.join(dept, "dno") if employees.isStreaming else split_join(emp, dept, "dno")
    return pairs.select("dno", "ename", "dname", "address")


def equi_join(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``dno, ename, dname``: the join without the address (it is pruned
    before the scan)."""
    return employee_departments(employees, departments).select("dno", "ename", "dname")


def join_names(matches: DataFrame) -> DataFrame:
    """``line``: ``ename dname`` with one space between, names as stored."""
    return matches.select(F.concat(F.col("ename"), F.lit(" "), F.col("dname")).alias("line"))


def employees_without_department(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``name, dno, address``: employee rows with no department (NULL or
    unknown number), copies kept."""
    dept = departments.filter(F.col("dno").isNotNull()).select("dno")
    return employees.join(dept, "dno", "left_anti").select("name", "dno", "address")


def department_headcount(employees: DataFrame, departments: DataFrame) -> DataFrame:
    """``dname, dno, n_employees``: employee rows per department row, 0 included."""
    counts = (employees.filter(F.col("dno").isNotNull())
              .groupBy("dno").agg(F.count(F.lit(1)).alias("n_employees")))
    return (departments.join(counts, "dno", "left")
            .select(F.col("name").alias("dname"), "dno",
                    F.coalesce("n_employees", F.lit(0).cast("bigint")).alias("n_employees")))
