"""Batch jobs: written report lines, stage reuse on restart, rebuilding of
incomplete stages, and the set-aside counts."""

from __future__ import annotations

import os

from loom.plans import follows as follow_plans
from loom.plans import jobs
from loom.plans import matrix as matrix_plans
from loom.plans import relational as relational_plans
from loom.sources.tables import table_path
from tests.compare import assert_same_rows, duck, local_dir


def _dirs(spark):
    base = local_dir(spark, "test-job")
    return f"{base}/temp", f"{base}/out"


def _lines(spark, path):
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    out = []
    for name in files:
        with open(os.path.join(path, name), encoding="utf-8") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_degree_job_writes_sorted_lines_and_resumes(spark, odd_dir):
    temp, out = _dirs(spark)
    follows = table_path(odd_dir, "follows")
    first = jobs.run_degree_distribution(spark, follows, temp, out, stop_after_counts=True)
    assert first.stopped and first.rejected_rows == duck(
        odd_dir, "SELECT count(*) FROM follows WHERE follower_id IS NULL")[0][0]
    # The restart must not read follows again: give it a path that does not exist.
    second = jobs.run_degree_distribution(spark, follows + ".missing", temp, out)
    assert "counts" in second.reused
    want = sorted(duck(odd_dir, follow_plans.DEGREE_DISTRIBUTION_SQL))
    assert _lines(spark, out) == [f"{d}\t{n}" for d, n in want]
    assert_same_rows(second.result.collect(), want)


def test_incomplete_stage_is_rebuilt(spark, small_dir):
    temp, out = _dirs(spark)
    os.makedirs(f"{temp}/counts")
    # A leftover part file without a _SUCCESS marker, as a stopped write leaves
    # it; its bytes are made up for the test.
    with open(f"{temp}/counts/part-00000.parquet", "wb") as fh:
        fh.write(b"not parquet")
    report = jobs.run_degree_distribution(spark, table_path(small_dir, "follows"), temp, out)
    assert "counts" not in report.reused
    assert_same_rows(report.result.collect(), duck(small_dir, follow_plans.DEGREE_DISTRIBUTION_SQL))


def test_matrix_job_resumes_from_products(spark, odd_dir):
    temp, out = _dirs(spark)
    m, n = table_path(odd_dir, "m_entries"), table_path(odd_dir, "n_entries")
    jobs.run_matrix_product(spark, m, n, temp, out, stop_after_products=True)
    report = jobs.run_matrix_product(spark, m + ".missing", n + ".missing", temp, out)
    assert "products" in report.reused
    want = duck(odd_dir, matrix_plans.MATRIX_PRODUCT_SQL)
    assert_same_rows(report.result.collect(), want)
    lines = _lines(spark, out)
    keys = [tuple(int(x) for x in line.split("\t")[0][1:-1].split(",")) for line in lines]
    assert keys == sorted(keys) and len(keys) == len(want)
    again = jobs.run_matrix_product(spark, m + ".missing", n + ".missing", temp, out)
    assert_same_rows(again.result.collect(), want)
    assert _lines(spark, out) == lines


def test_graph_job_report(spark, small_dir):
    from loom.plans import graph as graph_plans
    temp, out = _dirs(spark)
    report = jobs.run_graph_partition(spark, table_path(small_dir, "graph_lines"), temp, out)
    want = sorted(duck(small_dir, graph_plans.GRAPH_PARTITION_SIZES_SQL))
    assert _lines(spark, out) == [f"{s}\t{n}" for s, n in want]
    assert report.rejected_rows == len(duck(small_dir, graph_plans.REJECTED_GRAPH_LINES_SQL))


def test_group_mean_and_join_jobs(spark, odd_dir):
    temp, out = _dirs(spark)
    report = jobs.run_group_mean(spark, table_path(odd_dir, "keyed_values"), temp, out)
    assert report.rejected_rows == duck(odd_dir, "SELECT count(*) FROM keyed_values WHERE value IS NULL")[0][0]
    keys = [int(line.split("\t")[0]) for line in _lines(spark, out)]
    assert keys == sorted(keys)
    _, out2 = _dirs(spark)
    jobs.run_employee_department_join(spark, table_path(odd_dir, "employees"),
                                      table_path(odd_dir, "departments"), out2)
    lines = _lines(spark, out2)
    want = duck(odd_dir, relational_plans.EMPLOYEE_DEPARTMENT_JOIN_SQL)
    assert sorted(lines) == sorted(f"{d}\t{e} {n}" for d, e, n in want)
    assert [int(x.split("\t")[0]) for x in lines] == sorted(int(x.split("\t")[0]) for x in lines)


def test_report_reader(spark, small_dir):
    temp, out = _dirs(spark)
    jobs.run_group_mean(spark, table_path(small_dir, "keyed_values"), temp, out)
    lines = [r.line for r in jobs.read_report(spark, out).collect()]
    assert sorted(lines) == sorted(_lines(spark, out))
