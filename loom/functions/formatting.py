"""Report-line formatting. Numbers are formatted by Spark (Java's Formatter),
which rounds half away from zero on the decimal form: 0.125 prints as 0.13."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(value: Column) -> Column:
    """A double with exactly two decimals and a leading minus when negative."""
    return F.format_string("%.2f", value)


def tab_separated(*values: Column) -> Column:
    """Fields joined by TAB; numbers in plain decimal (no padding)."""
    return F.concat_ws("\t", *[v.cast("string") for v in values])


def centroid_line(x: Column, y: Column) -> Column:
    """``<TAB>x<TAB>y`` with two decimals each."""
    return F.concat(F.lit("\t"), two_decimals(x), F.lit("\t"), two_decimals(y))


def cell_line(i: Column, j: Column, v: Column) -> Column:
    """``(i,j)<TAB>v`` for one matrix cell; v in Java's shortest double form."""
    return F.concat(F.lit("("), i.cast("string"), F.lit(","), j.cast("string"),
                    F.lit(")\t"), v.cast("string"))
