"""The batch jobs run over a data folder, each in fresh scratch folders.

The ``*_resume`` queries run their job twice with the same arguments: the
first run stops after its stage is saved, the second finishes from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loom.plans import jobs
from loom.session import fresh_dir
from loom.sources.tables import table_path


def _expect_reused(report: jobs.JobReport, stage: str) -> None:
    if stage not in report.reused:
        raise RuntimeError(f"the restarted job did not reuse its {stage} stage")


def _dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_dir(spark, name)
    return f"{base}/temp", f"{base}/output"


def degree_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follower degree distribution, written as ``degree<TAB>n_users`` lines."""
    temp, out = _dirs(spark, "degree-distribution")
    return jobs.run_degree_distribution(spark, table_path(data_dir, "follows"), temp, out).result


def degree_distribution_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree distribution finished from a saved per-follower counts stage."""
    temp, out = _dirs(spark, "degree-distribution")
    path = table_path(data_dir, "follows")
    jobs.run_degree_distribution(spark, path, temp, out, stop_after_counts=True)
    report = jobs.run_degree_distribution(spark, path, temp, out)
    _expect_reused(report, "counts")
    return report.result


def matrix_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse product M x N, written as sorted ``(i,j)<TAB>v`` lines."""
    temp, out = _dirs(spark, "matrix-product")
    return jobs.run_matrix_product(spark, table_path(data_dir, "m_entries"),
                                   table_path(data_dir, "n_entries"), temp, out).result


def matrix_product_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix product finished from a saved partial-products stage."""
    temp, out = _dirs(spark, "matrix-product")
    m, n = table_path(data_dir, "m_entries"), table_path(data_dir, "n_entries")
    jobs.run_matrix_product(spark, m, n, temp, out, stop_after_products=True)
    report = jobs.run_matrix_product(spark, m, n, temp, out)
    _expect_reused(report, "products")
    return report.result


def graph_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph partition sizes, written as ``seed<TAB>n_vertices`` lines."""
    temp, out = _dirs(spark, "graph-partition")
    return jobs.run_graph_partition(spark, table_path(data_dir, "graph_lines"), temp, out).result


def graph_partition_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph partition continued from the rounds saved before a stop."""
    temp, out = _dirs(spark, "graph-partition")
    path = table_path(data_dir, "graph_lines")
    jobs.run_graph_partition(spark, path, temp, out, stop_after_round=3)
    report = jobs.run_graph_partition(spark, path, temp, out)
    if not any(stage.startswith("rounds 0") for stage in report.reused):
        raise RuntimeError("the restarted job did not reuse its rounds")
    return report.result


def kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five k-means rounds; the final centroids as two-decimal lines."""
    _, out = _dirs(spark, "kmeans")
    return jobs.run_kmeans(spark, table_path(data_dir, "points"),
                           table_path(data_dir, "centroids"), out).result


def group_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per key, written as ``key<TAB>mean`` lines."""
    temp, out = _dirs(spark, "group-mean")
    return jobs.run_group_mean(spark, table_path(data_dir, "keyed_values"), temp, out).result


def employee_department_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee/department join, written as ``dno<TAB>ename dname`` lines."""
    _, out = _dirs(spark, "employee-department-join")
    return jobs.run_employee_department_join(spark, table_path(data_dir, "employees"),
                                             table_path(data_dir, "departments"), out).result


def employee_department_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee/department join, written as ``ename dname`` lines."""
    _, out = _dirs(spark, "employee-department-names")
    return jobs.run_employee_department_names(spark, table_path(data_dir, "employees"),
                                              table_path(data_dir, "departments"), out).result
