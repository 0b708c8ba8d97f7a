"""Versioned snapshots and keyed tables with idempotent, batch-tagged upserts.

A snapshot store keeps one or more named Parquet datasets. Every change
writes a complete new version of all of them and then commits it by writing
one small commit file that says which batches are in, plus free-form metadata.
A stream numbers its batches in order, so the last number stands for all of
them; loads have names, which are listed. Readers use the newest committed
version, so a crash during a write is invisible; a batch that is in already is
skipped, so replaying it (a restarted stream, a rerun load) changes nothing; and datasets that
must change together (running counts and their histogram, a de-duplication
state and the counts it feeds) change in one commit.

Layout::

    <path>/v0000000003/<dataset>/   Parquet files of version 3
    <path>/_commits/0000000003.json

A change rewrites the datasets in full. Tables whose changes can be combined later
are kept as a ``loom.sources.change_log.ChangeLog`` instead.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loom.sources import fs

# How an upsert combines a stored value with an incoming one.
MERGE_RULES = ("sum", "min", "max", "replace")


class Commits:
    """Numbered commit files under ``path``. Each says which batches are in so far; the
    newest one counts. A stream numbers its batches in order, a load has a name."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.path}/_commits"

    def version(self) -> int | None:
        names = [n for n in fs.list_names(self.spark, self._commit_dir()) if n.endswith(".json")]
        return max((int(n[:-5]) for n in names), default=None)

    def record(self, version: int | None = None) -> dict:
        version = self.version() if version is None else version
        if version is None:
            return {"version": None, "last_batch": -1, "loads": [], "meta": {}}
        return json.loads(fs.read_text(self.spark, f"{self._commit_dir()}/{version:010d}.json"))

    def is_applied(self, batch_id: int | str) -> bool:
        record = self.record()
        return batch_id <= record["last_batch"] if isinstance(batch_id, int) else batch_id in record["loads"]

    def _next_version(self) -> int:
        version = self.version()
        return 0 if version is None else version + 1

    def _commit(self, changes: Mapping, batch_id: int | str | None = None) -> None:
        """Write the next commit file: the last one with ``changes`` and the batch added."""
        version, current = self._next_version(), self.record()
        record = {**current, "version": version, **changes,
                  "last_batch": batch_id if isinstance(batch_id, int) else current["last_batch"],
                  "loads": current["loads"] + ([batch_id] if isinstance(batch_id, str) else [])}
        fs.write_text(self.spark, f"{self._commit_dir()}/{version:010d}.json", json.dumps(record))


class Snapshots(Commits):
    def __init__(self, spark: SparkSession, path: str, schemas: Mapping[str, T.StructType],
                 keep_versions: int = 2, partition_by: Mapping[str, str] | None = None):
        super().__init__(spark, path)
        self.partition_by = dict(partition_by or {})    # dataset -> column its folders are split by
        self.schemas = dict(schemas)
        self.keep_versions = max(1, keep_versions)
        self._written: list[int] = []    # versions this object wrote in this run

    def _version_dir(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def meta(self) -> dict:
        return dict(self.record()["meta"])

    def read(self, name: str) -> DataFrame:
        schema = self.schemas[name]
        version = self.version()
        if version is None:
            return self.spark.createDataFrame([], schema)
        return (self.spark.read.schema(schema).parquet(f"{self._version_dir(version)}/{name}")
                .select(*schema.names))

    def commit(self, frames: Mapping[str, DataFrame], batch_id: int | str | None = None,
               meta: Mapping | None = None) -> bool:
        """Write ``frames`` (every dataset) as the next version and commit it.

        Returns False, writing nothing, when ``batch_id`` was applied before.
        """
        if set(frames) != set(self.schemas):
            raise ValueError(f"a commit writes every dataset: {sorted(self.schemas)}")
        if batch_id is not None and self.is_applied(batch_id):
            return False
        version = self._next_version()
        for name, df in frames.items():
            columns = [F.col(f.name).cast(f.dataType) for f in self.schemas[name].fields]
            writer = df.select(*columns).write.mode("overwrite")
            if name in self.partition_by:
                writer = writer.partitionBy(self.partition_by[name])
            writer.parquet(f"{self._version_dir(version)}/{name}")
        self._commit({"meta": {**self.meta(), **(meta or {})}}, batch_id)
        self._written.append(version)
        self._drop_old(version)
        return True

    def _drop_old(self, version: int) -> None:
        # Superseded data folders are removed only if this object wrote them in
        # this run; folders left by earlier runs are kept.
        for old in [v for v in self._written if v <= version - self.keep_versions]:
            fs.delete(self.spark, self._version_dir(old))
            self._written.remove(old)


class KeyedTable(Snapshots):
    """One dataset keyed by ``keys`` that takes merge-rule upserts."""

    DATASET = "data"

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str],
                 schema: T.StructType, keep_versions: int = 2):
        super().__init__(spark, path, {self.DATASET: schema}, keep_versions)
        self.keys = list(keys)
        self.schema = schema

    def read(self, name: str = DATASET) -> DataFrame:
        return super().read(name)

    def replace(self, df: DataFrame, batch_id: int | str | None = None, meta: Mapping | None = None) -> bool:
        """Commit ``df`` as the whole new content."""
        return self.commit({self.DATASET: df}, batch_id, meta)

    def merged(self, updates: DataFrame, rules: Mapping[str, str]) -> DataFrame:
        """The table with ``updates`` (at most one row per key) merged in."""
        return merge_by_key(self.read(), updates, self.keys, rules)

    def upsert(self, updates: DataFrame, rules: Mapping[str, str],
               batch_id: int | str | None = None, meta: Mapping | None = None) -> bool:
        """Merge ``updates`` into the table; skipped if the batch was applied.

        ``rules`` maps each value column to sum, min, max or replace.
        """
        if batch_id is not None and self.is_applied(batch_id):
            return False
        return self.replace(self.merged(updates, rules), batch_id, meta)


def merge_by_key(old: DataFrame, updates: DataFrame, keys: Sequence[str],
                 rules: Mapping[str, str]) -> DataFrame:
    """Full outer merge of ``updates`` into ``old`` on ``keys`` by per-column rules."""
    for rule in rules.values():
        if rule not in MERGE_RULES:
            raise ValueError(f"unknown merge rule {rule!r}")
    left = old.select(*keys, *rules, F.lit(True).alias("_old"))
    right = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in rules],
                           F.lit(True).alias("_new"))
    joined = left.join(right, list(keys), "full_outer")
    columns: list[Column] = [F.col(k) for k in keys]
    for name, rule in rules.items():
        columns.append(_combine(rule, F.col(name), F.col(f"_new_{name}"),
                                F.col("_old").isNotNull(), F.col("_new").isNotNull()).alias(name))
    return joined.select(*columns)


def _combine(rule: str, old: Column, new: Column, has_old: Column, has_new: Column) -> Column:
    if rule == "replace":
        return F.when(has_new, new).otherwise(old)
    if rule == "sum":
        return F.when(has_old & has_new, old + new).when(has_new, new).otherwise(old)
    if rule == "min":
        return F.least(old, new)
    return F.greatest(old, new)
