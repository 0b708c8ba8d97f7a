"""Balanced parts and far-apart seeds, next to plain Python versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from loom.operators.balance import balanced_split
from loom.operators.ranking import number_rows
from loom.operators.skew import deal_edges
from loom.operators.spread_seeds import _next_level, spread_seeds
from loom.plans import graph as plans
from loom.session import fresh_dir
from loom.sources.tables import read_table
from loom.sources.text import split_adjacency


def _neighbours(spark, data_dir: str) -> dict[int, set[int]]:
    found: dict[int, set[int]] = {}
    for row in split_adjacency(read_table(spark, data_dir, "graph_lines"))[0].collect():
        for other in [row.id, *row.adjacent]:
            found.setdefault(row.id, set()).add(other)
            found.setdefault(other, set()).add(row.id)
    return {v: near - {v} for v, near in found.items()}


def _hops(near: dict[int, set[int]], start: int) -> dict[int, int]:
    hops, level = {start: 0}, [start]
    while level:
        level = list({w for v in level for w in near[v] if w not in hops})
        hops |= dict.fromkeys(level, max(hops.values()) + 1)
    return hops


def _plain_seeds(near: dict[int, set[int]], k: int) -> list[tuple]:
    left, members = set(near), []
    while left:
        piece = set(_hops(near, min(left)))
        left -= piece
        members = max(members, sorted(piece), key=len)      # the earlier piece stays on a tie
    if not members:
        return []
    hub = min(members, key=lambda v: (-len(near[v]), v))
    away = _hops(near, hub)
    seeds = [(min(members, key=lambda v: (-away[v], v)), None)]
    walks = [_hops(near, seeds[0][0])]
    while len(seeds) < k:
        far = min(members, key=lambda v: (-min(w[v] for w in walks), v))
        hops = min(w[far] for w in walks)
        if not hops:
            break
        seeds.append((far, hops))
        walks.append(_hops(near, far))
    sizes = Counter(min(range(len(walks)), key=lambda i: (walks[i][v], i)) for v in members)
    return [(i + 1, seed, hops, sizes[i]) for i, (seed, hops) in enumerate(seeds)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_far_apart_seeds(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = sorted(tuple(r) for r in plans.spread_seed_partition(spark, data_dir).collect())
    assert rows == _plain_seeds(_neighbours(spark, data_dir), 10)


def test_seeds_of_a_chain_and_of_nothing(spark):
    chain = [(i, i + 1) for i in range(-3, 6)]
    links = spark.createDataFrame(chain + [(b, a) for a, b in chain], "src long, dst long")
    found = spread_seeds(spark, spark.range(-3, 7), links, fresh_dir(spark, "chain"), k=3)
    # All inner vertices have two links; the hub is the least of them.
    assert found.seeds == [(1, 6, None), (2, -3, 9), (3, 1, 4)]
    assert sorted(r.id for r in found.nearest.where("rank = 3").collect()) == [0, 1, 2, 3]
    alone = spread_seeds(spark, spark.range(1), links.limit(0), fresh_dir(spark, "alone"))
    assert alone.seeds == [(1, 0, None)]
    assert spread_seeds(spark, spark.range(0), links.limit(0), fresh_dir(spark, "none")).seeds == []


def test_levels_of_a_walk_are_not_broadcast(spark):
    links = deal_edges(spark.createDataFrame([(0, 1), (1, 0), (1, 2), (2, 1)], "src long, dst long"))
    level = _next_level(links, [spark.createDataFrame([(0, 0)], "id long, hops int")],
                        spark.createDataFrame([(0, None), (1, None), (2, None)], "id long, hops int"))
    assert "Broadcast" not in level._jdf.queryExecution().executedPlan().toString()
    assert level.collect() == [(1, 1)]
    links.release()


def _check_split(near: dict[int, set[int]], parts: dict[int, int], k: int = 10) -> int:
    ids, n = sorted(near), len(near)
    assert sorted(parts) == ids and set(parts.values()) <= set(range(k))
    limit, sizes = -(-21 * n // (20 * k)), Counter(parts.values())
    assert max(sizes.values(), default=0) <= limit

    def cut(of):
        return sum(of[v] != of[w] for v in near for w in near[v]) // 2

    runs = [n // k + (i < n % k) for i in range(k)]
    plain = dict(zip(ids, (p for p, size in enumerate(runs) for _ in range(size))))
    assert cut(parts) <= cut(plain)
    restless = 0
    for v in near:
        around = Counter(parts[w] for w in near[v])
        restless += any(around[p] > around[parts[v]] for p in range(k) if sizes[p] < limit)
    assert restless <= 0.005 * n
    return cut(parts)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_balanced_parts(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    _check_split(_neighbours(spark, data_dir), dict(plans.balanced_graph_partition(spark, data_dir).collect()))


def test_groups_with_mixed_ids_are_put_together(spark):
    rng = random.Random(4)
    near = {v: set() for v in range(200)}
    for _ in range(3000):
        a, b = rng.randrange(200), rng.randrange(200)
        if a != b and (a % 4 == b % 4 or rng.random() < 0.05):
            near[a].add(b)
            near[b].add(a)
    links = spark.createDataFrame([(a, b) for a in near for b in near[a]], "src long, dst long")
    split = balanced_split(spark, spark.range(200), links, fresh_dir(spark, "mixed"), k=4)
    assert _check_split(near, dict(split.parts.collect()), k=4) == split.cut < split.cut_before
    few = balanced_split(spark, spark.range(3), links.limit(0), fresh_dir(spark, "few"))
    assert sorted(few.parts.collect()) == [(0, 0), (1, 1), (2, 2)] and few.cut == 0
    assert balanced_split(spark, spark.range(0), links.limit(0), fresh_dir(spark, "none")).sizes == [0] * 10


def test_row_numbers_have_no_gaps(spark):
    rows = spark.range(1000).selectExpr("id * 7919 % 1000 as v").repartition(13)
    got = number_rows(rows, ["v"], fresh_dir(spark, "numbers")).collect()
    assert sorted(r.at for r in got) == list(range(1000)) and all(r.at == r.v for r in got)
