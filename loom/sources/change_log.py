"""Keyed tables stored as changes that are combined when they are read.

A batch appends its own changes and nothing else, so it costs the same however large
the table has become. Reading combines the changes of each key by one rule per column.
Parts of similar size are folded into one now and then; a part that is much larger than
all newer ones together stays as it is.

Layout::

    <path>/parts/<name>/              Parquet files: the changes of a batch, or several folded
    <path>/_commits/0000000003.json   the parts that make up version 3, and the batches in it
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.sources import fs
from loom.sources.keyed_table import Commits

#: How the changes of a column combine. The last two are for sketches of distinct values and of quantiles.
_RULES = {"sum": F.sum, "min": F.min, "max": F.max, "distinct": F.hll_union_agg, "quantiles": F.kll_merge_agg_double}


class ChangeLog(Commits):
    """A table with one row per ``keys``; ``rules`` says how each other column of
    ``schema`` combines its changes: sum, min, max, distinct or quantiles."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType,
                 rules: Mapping[str, str], fold_after: int = 8):
        super().__init__(spark, path)
        self.keys, self.schema, self.rules, self.fold_after = list(keys), schema, dict(rules), fold_after
        if {*self.keys, *self.rules} != set(schema.names) or not set(self.rules.values()) <= set(_RULES):
            raise ValueError(f"every column is a key or has one of the rules {sorted(_RULES)}")

    def _combined(self, changes: DataFrame) -> DataFrame:
        found = changes.groupBy(*self.keys).agg(*(_RULES[rule](c).alias(c) for c, rule in self.rules.items()))
        return found.select(*(F.col(f.name).cast(f.dataType) for f in self.schema.fields))

    def _read(self, parts: list[dict]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.path}/parts/{part['name']}" for part in parts))

    def _write(self, changes: DataFrame, combined: bool = False) -> dict:
        name, counted = uuid.uuid4().hex, Observation()
        typed = changes.select(*(F.col(f.name).cast(f.dataType) for f in self.schema.fields)) if combined else None
        (typed or self._combined(changes)).observe(counted, F.count(F.lit(1)).alias("n")) \
            .write.parquet(f"{self.path}/parts/{name}")
        return {"name": name, "rows": counted.get["n"]}

    def read(self, version: int | None = None) -> DataFrame:
        """The table as it is now, or as it was at an earlier ``version``. Changes that fold
        to nothing, such as sums of 0, keep their row."""
        parts = self.record(version).get("parts", [])
        return self._read(parts) if len(parts) == 1 else self._combined(self._read(parts))

    def append(self, changes: DataFrame, batch_id: int | str, combined: bool = False) -> bool:
        """Add a batch of changes (any number per key). A batch that is in already changes nothing.

        ``combined`` says that no key has more than one change, so that they are written as they come.
        """
        if self.is_applied(batch_id):
            return False
        self._commit({"parts": [*self.record().get("parts", []), self._write(changes, combined)]}, batch_id)
        parts = self.record()["parts"]
        small = next((i for i in range(len(parts) - 1, 0, -1)
                      if parts[i - 1]["rows"] > 2 * sum(part["rows"] for part in parts[i:])), 0)
        if len(parts) - small > self.fold_after:
            self._fold(small)
        return True

    def compact(self) -> None:
        """Fold all changes into one part. Earlier versions stay readable."""
        if len(self.record().get("parts", [])) > 1:
            self._fold(0)

    def _fold(self, start: int) -> None:
        parts = self.record()["parts"]
        self._commit({"parts": [*parts[:start], self._write(self._read(parts[start:]))]})
