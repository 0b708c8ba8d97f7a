"""Headerless delimited text and adjacency lines.

Text is scanned with ``spark.read.text`` and split with built-in expressions;
the CSV reader is avoided on purpose because it skips blank lines and turns
empty numbers into NULL, while these formats must reject such lines.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.functions.parsing import integer_list


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",",
                    text_col: str = "value") -> DataFrame:
    """Typed rows from delimited lines: field n becomes column n of ``schema``.

    Extra trailing fields are ignored. A line with too few fields, or a
    numeric field that does not parse (an empty one included), raises an
    error naming the line, whatever the session's ANSI setting: a malformed
    input must not turn into NULLs.
    """
    text = F.col(text_col)
    parts = F.split(text, re.escape(sep))
    columns = []
    for n, field in enumerate(schema.fields):
        raw = F.get(parts, n)
        value = raw if isinstance(field.dataType, T.StringType) else F.trim(raw).try_cast(field.dataType)
        bad = raw.isNull() | value.isNull()
        message = F.concat(F.lit(f"field {n + 1} ({field.name}) is missing or malformed in line: "),
                           F.coalesce(text, F.lit("<null>")))
        columns.append(F.when(bad, F.raise_error(message)).otherwise(value)
                       .cast(field.dataType).alias(field.name))
    return lines.select(*columns)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   sep: str = ",") -> DataFrame:
    """Scan a file or folder of headerless delimited text into a typed table."""
    return parse_delimited(spark.read.text(path), schema, sep)


def check_lines(lines: DataFrame, line_col: str = "line",
                order_col: str = "line_no") -> DataFrame:
    """``line_no, valid, id, adjacent, line`` for adjacency lines.

    For a valid line, ``id`` is the first field and ``adjacent`` the rest in
    order (repeats kept) and ``line`` is NULL; for an invalid line ``id`` and
    ``adjacent`` are NULL and ``line`` is the text as stored.
    """
    checked = lines.select(F.col(order_col).alias("line_no"),
                           F.col(line_col).alias("_text"),
                           integer_list(F.col(line_col)).alias("_p"))
    valid = F.col("_p.valid")
    return checked.select(
        "line_no", valid.alias("valid"),
        F.when(valid, F.element_at("_p.values", 1)).alias("id"),
        F.when(valid, F.slice("_p.values", 2, F.size("_p.values"))).alias("adjacent"),
        F.when(~valid, F.col("_text")).alias("line"))


def split_adjacency(lines: DataFrame, line_col: str = "line",
                    order_col: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """Split adjacency lines into (parsed, rejected).

    ``parsed``: ``line_no, id, adjacent`` for each valid line (the first field
    is the vertex id, the rest its neighbours in order, repeats kept).
    ``rejected``: ``line_no, line`` for each invalid line, text as stored.
    Together they hold every input line exactly once.
    """
    checked = check_lines(lines, line_col, order_col)
    parsed = checked.filter(F.col("valid")).select("line_no", "id", "adjacent")
    rejected = checked.filter(~F.col("valid")).select("line_no", "line")
    return parsed, rejected


def read_adjacency_text(spark: SparkSession, path: str) -> DataFrame:
    """Adjacency lines from a text file or folder, numbered in file order.

    The line number is a struct of file path, block start and a per-partition
    increasing id, so ordering by it follows the file however it is split.
    """
    text = spark.read.text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"))
    return text.select(F.struct("_file", "_block", "_row").alias("line_no"), "line")
