"""Writers for report lines and sorted key/value text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_lines(df: DataFrame, path: str, line: str | Column = "line",
                order_by: Sequence[str | Column] | None = None,
                small: bool = False) -> None:
    """Write one text line per row.

    With ``order_by`` the output is sorted: a large result is
    range-partitioned, so reading the part files in name order gives the lines
    in order. ``small`` declares the result small enough for one task (a
    histogram, a per-seed report); it is then sorted in a single part file
    without the sampling pass a range partition needs, while the step that
    produced it keeps its parallelism.
    """
    out = df
    if small:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    out = out.select(line if not isinstance(line, str) else out[line])
    out.write.mode("overwrite").text(path)


def write_sorted_tsv(df: DataFrame, path: str, keys: Sequence[str],
                     values: Sequence[str], small: bool = False) -> None:
    """``key<TAB>value`` lines in ascending order of the typed keys."""
    from loom.functions.formatting import tab_separated
    from pyspark.sql import functions as F
    cols = [F.col(c) for c in list(keys) + list(values)]
    write_lines(df, path, tab_separated(*cols), order_by=list(keys), small=small)
