"""Jobs whose input is headerless comma-separated text. Each one returns its typed
result and writes the report lines to ``output_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.functions.formatting import tab_separated
from loom.operators import clustering, relational
from loom.sources.sinks import write_lines
from loom.sources.stages import save_stage
from loom.sources.tables import DEPARTMENTS, KEYED_VALUES, POINTS
from loom.sources.text import parse_delimited, read_adjacency_text, read_delimited

XY = T.StructType([POINTS["x"], POINTS["y"]])


def kmeans_of_text(spark: SparkSession, points_path: str, centroids_path: str, output_dir: str,
                   rounds: int = 5) -> DataFrame:
    """``cid, x, y`` after ``rounds`` k-means rounds over lines ``x,y``.

    A start centroid's cid is its line position, from 0. The report has one
    ``<TAB>x<TAB>y`` line with two decimals for each centroid left.
    """
    # Centroids are the model: a short file, numbered in one task.
    numbered = read_adjacency_text(spark, centroids_path).withColumn(
        "cid", F.row_number().over(Window.orderBy("line_no")) - 1)
    lines = [(r.cid, r.line) for r in numbered.select("cid", "line").collect()]
    start = parse_delimited(spark.createDataFrame(lines, "cid long, value string").select(
        F.concat_ws(",", "cid", "value").alias("value")), T.StructType([T.StructField("cid", T.LongType()), *XY]))
    points = read_delimited(spark, points_path, XY)
    run = clustering.kmeans(points, clustering.collect_centres(start), rounds, score_final=False)
    centres = clustering.centres_frame(spark, run.final)
    write_lines(clustering.report_lines(centres), output_dir, "line", order_by=["cid"], small=True)
    return centres


def group_mean_of_text(spark: SparkSession, path: str, output_dir: str) -> DataFrame:
    """``key, mean`` over lines ``key,value``, also written as ``key<TAB>mean`` in key order."""
    means = save_stage(relational.group_mean(read_delimited(spark, path, KEYED_VALUES)).select("key", "mean"), f"{output_dir}-table")
    write_lines(means.select("key", tab_separated(F.col("key"), F.col("mean")).alias("line")), output_dir, "line", order_by=["key"])
    return means


def join_of_text(spark: SparkSession, employees_path: str, departments_path: str, output_dir: str) -> DataFrame:
    """``dno, ename, dname`` for lines ``name,dno,address`` and ``name,dno`` with equal numbers,
    also written as ``dno<TAB>ename dname`` in ascending dno."""
    employees = read_delimited(spark, employees_path, DEPARTMENTS).withColumn("address", F.lit(None).cast("string"))
    matches = save_stage(relational.equi_join(employees, read_delimited(spark, departments_path, DEPARTMENTS)),
                         f"{output_dir}-table")
    line = F.concat_ws("\t", F.col("dno").cast("string"), F.concat("ename", F.lit(" "), "dname"))
    write_lines(matches.select("dno", line.alias("line")), output_dir, "line", order_by=["dno", "line"])
    return matches
