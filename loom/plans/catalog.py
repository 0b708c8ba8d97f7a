"""Every named query of the package by name, for running one from the
command line: ``python -m loom query NAME DATA_DIR OUTPUT_DIR``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loom.plans import follows

Query = Callable[[SparkSession, str], DataFrame]


def _public(module) -> dict[str, Query]:
    names = [n for n in dir(module) if not n.startswith("_")]
    return {n: getattr(module, n) for n in names
            if callable(getattr(module, n)) and getattr(getattr(module, n), "__module__", "") == module.__name__
            and n not in NOT_QUERIES}


# Helpers in the plan modules that are not queries of (spark, data_dir).
NOT_QUERIES = {"partition_lines", "five_round_kmeans", "Partition"}


def queries() -> dict[str, Query]:
    found: dict[str, Query] = {}
    return dict(sorted(found.items()))
