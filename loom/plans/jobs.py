"""Batch jobs with files in and files out.

Each job reads its inputs from paths, keeps intermediate stage tables in a
``temp_dir`` and writes its report under ``output_dir``. Run again with the
same arguments, a job reuses every stage that completed (Spark wrote its
``_SUCCESS`` marker) and rebuilds any other, so a stopped job finishes
without redoing finished work and without counting anything twice. The
``stop_after_*`` arguments end a run after a given stage on purpose.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loom.operators import clustering as kmeans_ops
from loom.operators import follows as follow_ops
from loom.operators import graph as graph_ops
from loom.operators import matrix as matrix_ops
from loom.operators import relational as relational_ops
from loom.session import fresh_dir
from loom.sources import fs
from loom.sources.sinks import write_lines, write_sorted_tsv
from loom.sources.stages import reuse_or_build, save_stage, stage_complete
from loom.sources.tables import (CENTROIDS, DEPARTMENTS, EMPLOYEES, FOLLOWS, GRAPH_LINES,
                                 KEYED_VALUES, MATRIX_ENTRIES, POINTS, read_parquet)


@dataclass
class JobReport:
    """What a job run produced."""
    result: DataFrame | None                 # typed result rows (None if stopped early)
    output_dir: str | None
    rejected_rows: int = 0                   # input rows set aside as invalid
    reused: list[str] = field(default_factory=list)   # stages taken from an earlier run
    stopped: bool = False


def run_degree_distribution(spark: SparkSession, follows_path: str, temp_dir: str,
                            output_dir: str, stop_after_counts: bool = False) -> JobReport:
    """Follower degree distribution: ``degree<TAB>n_users`` in ascending degree.

    Stage: ``counts`` (follower_id, degree). Rows without a follower are set aside
    as its one row with a NULL id, so with that stage complete the follows table
    is not read again.
    """
    report = JobReport(None, None)
    stage, reused = reuse_or_build(
        spark, f"{temp_dir}/counts",
        lambda: read_parquet(spark, follows_path, FOLLOWS).groupBy("follower_id").agg(
            F.count(F.lit(1)).alias("degree")))
    nobody = stage.where("follower_id is null").first()
    report.rejected_rows = nobody["degree"] if nobody else 0
    counts = stage.where("follower_id is not null")
    if reused:
        report.reused.append("counts")
    if stop_after_counts:
        report.stopped = True
        return report
    hist = follow_ops.degree_histogram(counts)
    # d distinct degrees need at least 1 + 2 + ... + d rows, so a table of N
    # rows has fewer than sqrt(2N) of them: the report is small.
    write_sorted_tsv(hist, output_dir, ["degree"], ["n_users"], small=True)
    report.result, report.output_dir = hist, output_dir
    return report


def run_matrix_product(spark: SparkSession, m_path: str, n_path: str, temp_dir: str,
                       output_dir: str, stop_after_products: bool = False) -> JobReport:
    """Sparse product M x N: ``(i,j)<TAB>v`` lines ordered by i, then j.

    Stages: ``products`` (i, j, v), one row per matching pair, with which the
    matrices are not read again; and ``product``, their sums per cell.
    """
    report = JobReport(None, None)
    products_path = f"{temp_dir}/products"

    def build() -> DataFrame:
        m = read_parquet(spark, m_path, MATRIX_ENTRIES)
        n = read_parquet(spark, n_path, MATRIX_ENTRIES)
        return matrix_ops.partial_products(m, n).select("i", "j", "v")

    products, reused = reuse_or_build(spark, products_path, build)
    if reused:
        report.reused.append("products")
    if stop_after_products:
        report.stopped = True
        return report
    report.output_dir, product_path = output_dir, f"{temp_dir}/product"
    if stage_complete(spark, product_path):
        report.result = spark.read.parquet(product_path)
        write_lines(matrix_ops.sorted_lines(report.result), output_dir)
        return report
    # The stage and the lines are written from the same cells, summed and sorted once.
    cells = matrix_ops.sum_products_in_order(products).persist(StorageLevel.DISK_ONLY)
    try:
        report.result = save_stage(cells, product_path)
        write_lines(matrix_ops.product_lines(cells), output_dir)
    finally:
        cells.unpersist()
    return report


def run_graph_partition(spark: SparkSession, lines_path: str, temp_dir: str, output_dir: str,
                        k: int = 10, max_depth: int = 8,
                        stop_after_round: int | None = None) -> JobReport:
    """Graph partition of adjacency lines (a ``line_no, line`` table):
    ``seed<TAB>n_vertices`` lines in ascending seed.

    Stages: parsed and rejected lines (the quarantine, with line numbers),
    edges, vertices and one table per BFS round.
    """
    from loom.plans.graph import partition_lines
    lines = read_parquet(spark, lines_path, GRAPH_LINES)
    done_before = graph_ops.last_complete_round(spark, f"{temp_dir}/rounds")
    part = partition_lines(spark, lines, temp_dir, k, max_depth, stop_after_round)
    report = JobReport(None, None, rejected_rows=part.rejected.count())
    if done_before >= 0:
        report.reused.append(f"rounds 0-{done_before}")
    if stop_after_round is not None and part.run.last_round <= stop_after_round \
            and part.run.last_round < max_depth:
        report.stopped = True
        return report
    sizes = save_stage(graph_ops.partition_sizes(part.labels), f"{temp_dir}/sizes")
    # One line per seed plus the unreached part: at most k + 1 lines.
    write_sorted_tsv(sizes, output_dir, ["seed"], ["n_vertices"], small=True)
    report.result, report.output_dir = sizes, output_dir
    return report


def run_kmeans(spark: SparkSession, points_path: str, centroids_path: str, output_dir: str,
               rounds: int = 5) -> JobReport:
    """Five k-means rounds from the given centroids; one ``<TAB>x<TAB>y`` line
    per final centroid, in no particular order."""
    # Points with a missing coordinate are counted while the first round
    # scans the table, not by a scan of their own.
    seen = Observation("points-without-coordinates")
    points = read_parquet(spark, points_path, POINTS).observe(
        seen, F.sum((F.col("x").isNull() | F.col("y").isNull()).cast("long")).alias("n"))
    usable = kmeans_ops.usable_points(points)
    start = kmeans_ops.collect_centres(read_parquet(spark, centroids_path, CENTROIDS))
    run = kmeans_ops.kmeans(usable, start, rounds, score_final=False)
    lines = kmeans_ops.report_lines(kmeans_ops.centres_frame(spark, run.final))
    write_lines(lines, output_dir, "line")
    rejected = int(seen.get["n"] or 0) if rounds > 0 and start else 0
    return JobReport(lines.select("line"), output_dir, rejected_rows=rejected)


def run_group_mean(spark: SparkSession, values_path: str, temp_dir: str,
                   output_dir: str) -> JobReport:
    """Mean per key: ``key<TAB>mean`` in ascending key. Rows with a NULL value
    are set aside and counted in the same scan that computes the means."""
    stage, _ = reuse_or_build(
        spark, f"{temp_dir}/means",
        lambda: read_parquet(spark, values_path, KEYED_VALUES).groupBy("key").agg(
            F.avg("value").alias("mean"), F.count_if(F.col("value").isNull()).alias("rejected")))
    rejected = stage.agg(F.sum("rejected")).first()[0] or 0
    means = stage.where("mean is not null").select("key", "mean")
    write_sorted_tsv(means, output_dir, ["key"], ["mean"])
    return JobReport(means, output_dir, rejected_rows=rejected)


def _join_inputs(spark: SparkSession, employees_path: str, departments_path: str):
    return (read_parquet(spark, employees_path, EMPLOYEES),
            read_parquet(spark, departments_path, DEPARTMENTS))


def run_employee_department_join(spark: SparkSession, employees_path: str,
                                 departments_path: str, output_dir: str) -> JobReport:
    """Equi-join on department number: ``dno<TAB>ename dname`` in ascending dno."""
    matches = save_stage(relational_ops.equi_join(*_join_inputs(spark, employees_path, departments_path)),
                         fresh_dir(spark, "matches"))
    line = F.concat_ws("\t", F.col("dno").cast("string"),
                       F.concat(F.col("ename"), F.lit(" "), F.col("dname")))
    write_lines(matches.select("dno", line.alias("line")), output_dir, "line", order_by=["dno", "line"])
    return JobReport(matches, output_dir)


def run_employee_department_names(spark: SparkSession, employees_path: str,
                                  departments_path: str, output_dir: str) -> JobReport:
    """The same join as ``ename dname`` lines in unordered part files."""
    matches = relational_ops.equi_join(*_join_inputs(spark, employees_path, departments_path))
    lines = relational_ops.join_names(matches)
    write_lines(lines, output_dir, "line")
    return JobReport(lines, output_dir)


def read_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """The lines a job wrote, as a ``line`` column."""
    if not fs.exists(spark, output_dir):
        raise FileNotFoundError(output_dir)
    return spark.read.text(output_dir).withColumnRenamed("value", "line")
