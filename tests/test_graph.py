"""Adjacency parsing and graph partitioning against DuckDB, hand-made cases
for the parsing rules and the tie rules, and a plain BFS as a second oracle."""

from __future__ import annotations

import random
from collections import deque

import pytest
from pyspark.sql import functions as F
from loom.operators.skew import deal_edges, split_join
from loom.plans import graph as plans
from loom.sources.tables import GRAPH_LINES
from loom.sources.text import split_adjacency
from tests.compare import assert_same_rows, check_query, local_dir

EXACT = [
    (plans.parse_adjacency, plans.PARSE_ADJACENCY_SQL),
    (plans.rejected_graph_lines, plans.REJECTED_GRAPH_LINES_SQL),
    (plans.adjacency_to_edges, plans.ADJACENCY_TO_EDGES_SQL),
    (plans.seed_vertices, plans.SEED_VERTICES_SQL),
    (plans.bfs_first_round, plans.BFS_FIRST_ROUND_SQL),
    (plans.adjacency_degree_distribution, plans.ADJACENCY_DEGREE_DISTRIBUTION_SQL),
    (plans.bfs_labels, plans.BFS_LABELS_SQL),
    (plans.partition_sizes_by_depth, plans.PARTITION_SIZES_BY_DEPTH_SQL),
    (plans.graph_partition_sizes, plans.GRAPH_PARTITION_SIZES_SQL),
    (plans.graph_partition_lines, plans.GRAPH_PARTITION_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    check_query(spark, query, sql, odd_dir)


def test_two_hop_paths_match_sql(spark, small_dir):
    check_query(spark, plans.adjacency_two_hop_paths, plans.ADJACENCY_TWO_HOP_PATHS_SQL, small_dir)


def test_follower_partition_matches_sql(spark, small_dir):
    check_query(spark, plans.follower_graph_partition, plans.FOLLOWER_GRAPH_PARTITION_SQL, small_dir)


def _lines(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), GRAPH_LINES)


def test_parsing_rules(spark):
    # Made-up lines for the test, several of them deliberately malformed.
    texts = ["7", "7,8,8,", " 5 , 6 ", "7,,8", "", "   ", "1;2", "1,x",
             "1,98765432109876543210", "9223372036854775807,-9223372036854775808", "3,4,,", ",,"]
    parsed, rejected = split_adjacency(_lines(spark, texts))
    got = {r.line_no: (r.id, list(r.adjacent)) for r in parsed.collect()}
    assert got == {0: (7, []), 1: (7, [8, 8]), 2: (5, [6]),
                   9: (9223372036854775807, [-9223372036854775808]), 10: (3, [4])}
    assert sorted(r.line_no for r in rejected.collect()) == [3, 4, 5, 6, 7, 8, 11]


def _plain_bfs(lines, k=10, max_depth=8):
    adj, order = {}, []
    for text in lines:
        ids = [int(t) for t in text.rstrip(",").split(",")]
        adj.setdefault(ids[0], []).extend(ids[1:])
        if ids[0] not in order:
            order.append(ids[0])
    seeds = order[:k]
    label = {s: (0, s) for s in seeds}
    frontier = deque(sorted(seeds))
    for depth in range(1, max_depth + 1):
        offers = {}
        for v in frontier:
            for w in adj.get(v, []):
                if w not in label:
                    offers[w] = min(offers.get(w, label[v][1]), label[v][1])
        for w, s in offers.items():
            label[w] = (depth, s)
        frontier = deque(offers)
        if not offers:
            break
    rows = {v: (-1, None) for v in adj}
    rows.update({v: (s, d) for v, (d, s) in label.items()})
    return sorted((v, s, d) for v, (s, d) in rows.items())


def test_partition_matches_plain_bfs(spark, small_dir):
    from loom.sources.tables import read_table
    lines = read_table(spark, small_dir, "graph_lines")
    parsed, _ = split_adjacency(lines)
    valid = [r.line for r in lines.join(parsed.select("line_no"), "line_no").orderBy("line_no").collect()]
    clean = [",".join(t.strip() for t in v.rstrip(",").split(",")) for v in valid]
    labels = plans.bfs_labels(spark, small_dir).collect()
    assert sorted(tuple(r) for r in labels) == _plain_bfs(clean)


def test_resume_continues_after_last_complete_round(spark, small_dir):
    from loom.sources.tables import read_table
    lines = read_table(spark, small_dir, "graph_lines")
    full = plans.partition_lines(spark, lines, _tmp(spark)).labels.collect()
    stage = _tmp(spark)
    first = plans.partition_lines(spark, lines, stage, stop_after_round=3)
    assert first.run.last_round == 3
    second = plans.partition_lines(spark, lines, stage)
    assert second.run.rounds_run == second.run.last_round - 3
    assert_same_rows(second.labels.collect(), full)


def _tmp(spark):
    return local_dir(spark, "test")


def test_incomplete_round_is_redone(spark, small_dir):
    import os
    from loom.sources.tables import read_table
    lines = read_table(spark, small_dir, "graph_lines")
    full = plans.partition_lines(spark, lines, _tmp(spark)).labels.collect()
    stage = _tmp(spark)
    plans.partition_lines(spark, lines, stage, stop_after_round=2)
    # A stop during round 3 leaves its folder without a _SUCCESS marker; the
    # part file here is made up for the test.
    partial = f"{stage}/rounds/round=003"
    os.makedirs(partial)
    with open(f"{partial}/part-00000.parquet", "wb") as fh:
        fh.write(b"partial")
    again = plans.partition_lines(spark, lines, stage)
    assert again.run.rounds_run == again.run.last_round - 2
    assert_same_rows(again.labels.collect(), full)


def test_negative_ids_are_ordinary(spark):
    part = plans.partition_lines(spark, _lines(spark, ["-5,1", "1,2", "7"]), _tmp(spark), k=1)
    assert sorted(part.labels.collect()) == [(-5, -5, 0), (1, -5, 1), (2, -5, 2), (7, -1, None)]


def test_line_of_any_length(spark):
    line = ",".join(map(str, range(300_000)))
    parsed, rejected = split_adjacency(_lines(spark, [line, line + ",x"]))
    assert [(r.id, len(r.adjacent)) for r in parsed.collect()] == [(0, 299_999)]
    assert rejected.count() == 1


def test_components_by_hand(spark):
    from loom.operators.components import connected_components
    links = [(1, 2), (2, 3), (9, 8), (8, 7), (7, 30), (5, 5), (-4, 6), (2, 1), (None, 3)]
    links += [(i, i + 1) for i in range(100, 160)]
    found = dict(connected_components(spark.createDataFrame(links, "u long, v long"), _tmp(spark)).collect())
    assert found == ({1: 1, 2: 1, 3: 1, 9: 7, 8: 7, 7: 7, 30: 7, 5: 5, -4: -4, 6: -4}
                     | {i: 100 for i in range(100, 161)})


def test_split_join_keeps_all_pairs(spark):
    left = spark.createDataFrame([(1, i) for i in range(50)] + [(2, 0), (3, 0)], "k long, a long")
    right = spark.createDataFrame([(1, i) for i in range(40)] + [(2, 0), (2, 0), (4, 1)], "k long, b long")
    got = sorted(split_join(left, right, "k", rows_per_side=10).select("k", "a", "b").collect())
    assert got == sorted(left.join(right, "k").select("k", "a", "b").collect())


def test_later_rounds_do_not_shuffle_the_edges(spark):
    edges = spark.createDataFrame([(1, d) for d in range(50)] + [(2, 1), (2, 3)], "src long, dst long")
    dealt = deal_edges(edges, rows_per_part=10)
    try:
        assert [tuple(r) for r in dealt.hubs.collect()] == [(1, 5)]
        found = dealt.join(spark.createDataFrame([(1, 7), (2, 8), (9, 9)], "src long, seed long"))
        assert sorted((r.src, r.dst, r.seed) for r in found.collect()) == sorted(
            [(1, d, 7) for d in range(50)] + [(2, 1, 8), (2, 3, 8)])
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # as for large tables
        many = dealt.join(spark.range(1 << 20).select(F.col("id").alias("src")))
        plan = many._jdf.queryExecution().executedPlan().toString().splitlines()
        at = next(i for i, line in enumerate(plan) if "InMemoryTableScan" in line and "dst" in line)
        depth, above = len(plan[at]), []
        for line in reversed(plan[:at + 1]):
            indent = len(line) - len(line.lstrip(" :+-"))
            if indent < depth:
                depth = indent
                above.append(line)
        assert any("Join" in line for line in above)
        assert not any("Exchange" in line for line in above)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        dealt.release()
