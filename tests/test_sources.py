"""Text scans, report writers, stage tables and keyed-table upserts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T
from loom.sources.keyed_table import KeyedTable
from loom.sources.sinks import write_sorted_tsv
from loom.sources.stages import reuse_or_build, save_stage
from loom.sources.text import read_delimited
from tests.compare import local_dir

PAIR = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])


def _text(spark, lines, name="in.txt"):
    folder = local_dir(spark, "test-text")
    os.makedirs(folder)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_delimited_reads_leading_fields(spark):
    df = read_delimited(spark, _text(spark, ["1,2,3", " 4 , 5"]), PAIR)
    assert sorted(df.collect()) == [(1, 2), (4, 5)]


# Made-up malformed lines for the test.
@pytest.mark.parametrize("line", ["1", "1,", "1,x", ""])
def test_delimited_rejects_bad_lines(spark, line):
    path = _text(spark, ["1,2", line, "3,4"])
    with pytest.raises(PySparkException):
        read_delimited(spark, path, PAIR).collect()


def test_tab_separated_counts(spark):
    schema = T.StructType([T.StructField("follower_id", T.LongType()),
                           T.StructField("degree", T.LongType())])
    df = read_delimited(spark, _text(spark, ["10\t3", "11\t1"]), schema, sep="\t")
    assert sorted(df.collect()) == [(10, 3), (11, 1)]


def test_sorted_tsv_and_stage_round_trip(spark):
    df = spark.createDataFrame([(3, 1), (1, 7), (20, 2), (2, 5)], PAIR)
    out = local_dir(spark, "test-tsv")
    write_sorted_tsv(df, out, ["a"], ["b"])
    back = read_delimited(spark, out, PAIR, sep="\t")
    assert back.collect() == [(1, 7), (2, 5), (3, 1), (20, 2)]
    stage = local_dir(spark, "test-stage")
    assert sorted(save_stage(df, stage).collect()) == sorted(df.collect())
    calls = []
    again, reused = reuse_or_build(spark, stage, lambda: calls.append(1) or df)
    assert reused and not calls and again.count() == 4


def test_keyed_table_rules_and_batch_ledger(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("total", T.LongType()),
                           T.StructField("low", T.LongType()), T.StructField("last", T.LongType())])
    table = KeyedTable(spark, local_dir(spark, "test-keyed"), ["k"], schema)
    rules = {"total": "sum", "low": "min", "last": "replace"}
    assert table.upsert(spark.createDataFrame([(1, 5, 5, 5), (2, 1, 1, 1)], schema), rules, "b1")
    assert table.upsert(spark.createDataFrame([(1, 2, 2, 2), (3, 9, 9, 9)], schema), rules, "b2")
    assert not table.upsert(spark.createDataFrame([(1, 2, 2, 2)], schema), rules, "b2")
    assert sorted(table.read().collect()) == [(1, 7, 2, 2), (2, 1, 1, 1), (3, 9, 9, 9)]
    assert table.record()["loads"] == ["b1", "b2"]


def test_keyed_table_keeps_only_the_last_number_of_a_stream(spark):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    table = KeyedTable(spark, local_dir(spark, "test-numbered"), ["k"], schema)
    one = spark.createDataFrame([(1, 1)], schema)
    assert [table.upsert(one, {"n": "sum"}, batch) for batch in (0, 1, 1, 0, 2, "load")] == [
        True, True, False, False, True, True]
    assert table.read().collect() == [(1, 4)]
    assert (table.record()["last_batch"], table.record()["loads"]) == (2, ["load"])
