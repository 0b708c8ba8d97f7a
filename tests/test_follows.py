"""Follow analytics against their DuckDB statements, on the regular and the
odd tables, plus hand-made edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from loom.operators import follows as ops
from loom.operators import influence
from loom.operators.influence import account_influence
from loom.plans import follows as plans
from loom.session import fresh_dir
from loom.sources.tables import FOLLOWS
from tests.compare import assert_same_rows, check_query, duck

EXACT = [
    (plans.follow_counts, plans.FOLLOW_COUNTS_SQL),
    (plans.degree_distribution, plans.DEGREE_DISTRIBUTION_SQL),
    (plans.followers_per_user, plans.FOLLOWERS_PER_USER_SQL),
    (plans.in_degree_distribution, plans.IN_DEGREE_DISTRIBUTION_SQL),
    (plans.top_followed_users, plans.TOP_FOLLOWED_USERS_SQL),
    (plans.mutual_follows, plans.MUTUAL_FOLLOWS_SQL),
    (plans.two_hop_follows, plans.TWO_HOP_FOLLOWS_SQL),
    (plans.follow_recommendations, plans.FOLLOW_RECOMMENDATIONS_SQL),
    (plans.clean_degree_distribution, plans.CLEAN_DEGREE_DISTRIBUTION_SQL),
    (plans.late_follow_rows, plans.LATE_FOLLOW_ROWS_SQL),
    (plans.follows_quality_report, plans.FOLLOWS_QUALITY_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", EXACT, ids=[q.__name__ for q, _ in EXACT])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    check_query(spark, query, sql, odd_dir)


@pytest.mark.parametrize("query,sql", EXACT[:3], ids=[q.__name__ for q, _ in EXACT[:3]])
def test_matches_sql_on_small_tables(spark, small_dir, query, sql):
    check_query(spark, query, sql, small_dir)


def _rows(spark, rows):
    return spark.createDataFrame(rows, FOLLOWS)


T0 = dt.datetime(2026, 1, 1, 0, 0, tzinfo=dt.timezone.utc)


def test_degrees_count_copies_and_self_follows(spark):
    # (user_id, follower_id) pairs with a repeated edge, a self-follow and a NULL follower.
    edges = [(1, 10), (2, 10), (2, 10), (1, 11), (12, 12), (3, 13), (4, 13), (5, None)]
    df = _rows(spark, [(u, f, T0, T0) for u, f in edges])
    assert sorted(ops.follow_counts(df).collect()) == [(10, 3), (11, 1), (12, 1), (13, 2)]
    assert sorted(ops.degree_distribution(df).collect()) == [(1, 2), (2, 1), (3, 1)]
    assert sorted(ops.clean_degree_distribution(df).collect()) == [(1, 1), (2, 2)]


def test_mutual_pairs_once_each(spark):
    edges = [(1, 2), (2, 1), (2, 1), (3, 1), (4, 4), (5, 6), (6, 5), (7, None)]
    df = _rows(spark, [(u, f, T0, T0) for u, f in edges])
    assert sorted(ops.mutual_follows(df).collect()) == [(1, 2), (5, 6)]


def test_two_hop_excludes_self(spark):
    # a follows b: row (user_id=b, follower_id=a). 1->2, 2->1, 2->3, 1->3
    edges = [(2, 1), (1, 2), (3, 2), (3, 1)]
    df = _rows(spark, [(u, f, T0, T0) for u, f in edges])
    # 1 reaches via 2: {1, 3} minus itself -> {3}; 2 reaches via 1: {2, 3} -> {3}
    assert sorted(ops.two_hop_follows(df).collect()) == [(1, 1), (2, 1)]


def test_late_rows_strictly_over_a_day(spark):
    day = dt.timedelta(days=1)
    rows = [(1, 2, T0, T0 + day), (1, 3, T0, T0 + day + dt.timedelta(microseconds=1)),
            (1, 4, None, T0 + 5 * day), (1, 5, T0 + day, T0 + 3 * day + dt.timedelta(seconds=1.5))]
    out = sorted(ops.late_rows_by_day(_rows(spark, rows)).collect())
    assert [(r.day, r.n_late, r.max_delay_seconds) for r in out] == [
        (dt.date(2026, 1, 1), 1, 86400), (dt.date(2026, 1, 2), 1, 2 * 86400 + 1)]


def test_quality_report_counts(spark):
    t1 = T0 + dt.timedelta(hours=1)
    rows = [(1, 2, T0, t1), (1, 2, T0, t1), (1, 2, T0, t1 + dt.timedelta(hours=2)),
            (1, None, T0, t1), (3, 3, None, t1), (4, 5, T0, T0 + dt.timedelta(days=2))]
    (r,) = ops.quality_report(_rows(spark, rows)).collect()
    assert r.asDict() == {"n_rows": 6, "null_follower": 1, "null_followed_at": 1,
                          "self_loops": 1, "extra_copies": 1, "redelivered": 2, "late": 1}


def test_approximations_meet_their_bounds(spark, odd_dir):
    (exact,) = duck(odd_dir, "SELECT count(DISTINCT follower_id), count(DISTINCT user_id) FROM follows")
    (est,) = plans.approx_distinct_followers(spark, odd_dir).collect()
    assert abs(est.n_followers - exact[0]) <= 0.05 * exact[0]
    assert abs(est.n_users - exact[1]) <= 0.05 * exact[1]

    degrees = sorted(r[0] for r in duck(odd_dir, "SELECT count(*) FROM follows WHERE follower_id "
                                                 "IS NOT NULL GROUP BY follower_id"))
    n = len(degrees)
    import math
    for q, d in plans.approx_follow_count_quantiles(spark, odd_dir).collect():
        ranks = [i + 1 for i, v in enumerate(degrees) if v == d]
        target = math.ceil(q * n)
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n

    counts = dict(duck(odd_dir, "SELECT user_id, count(*) FROM follows WHERE follower_id "
                                "IS NOT NULL GROUP BY user_id"))
    total = sum(counts.values())
    top = plans.approx_top_followed(spark, odd_dir).collect()
    assert len({r.user_id for r in top}) == len(top) <= 100
    for r in top:
        assert abs(r.n_rows_est - counts[r.user_id]) <= 0.001 * total
    hundredth = sorted(counts.values(), reverse=True)[min(99, len(counts) - 1)]
    listed = {r.user_id for r in top}
    assert all(u in listed for u, c in counts.items() if c > hundredth + 0.002 * total)


def test_sample_keeps_whole_followers(spark, odd_dir):
    out = plans.sampled_degree_distribution(spark, odd_dir).collect()
    degrees = {r[0] for r in duck(odd_dir, "SELECT count(*) FROM follows WHERE follower_id "
                                           "IS NOT NULL GROUP BY follower_id")}
    (n,) = duck(odd_dir, "SELECT count(DISTINCT follower_id) FROM follows")[0]
    assert all(r.degree in degrees for r in out)
    kept = sum(r.n_users_est for r in out) / 100
    assert abs(kept - 0.01 * n) <= 4 * (0.01 * n) ** 0.5 + 2


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    from loom.sources.tables import read_table
    df = read_table(spark, odd_dir, "follows")
    a = ops.two_hop_follows(df).collect()
    b = ops.two_hop_follows(df.repartition(13)).collect()
    assert_same_rows(a, b)


def test_top_followed_breaks_ties_by_least_id(spark):
    # (user_id, follower_id): users 7 and 3 have two distinct followers each,
    # 9 has one; a self-follow and a repeat do not count.
    edges = [(7, 1), (7, 2), (7, 2), (3, 1), (3, 2), (9, 9), (9, 4)]
    df = _rows(spark, [(u, f, T0, T0) for u, f in edges])
    got = [tuple(r) for r in ops.top_followed(df, 2).collect()]
    assert sorted(got) == [(1, 3, 2), (2, 7, 2)]
    assert sorted(tuple(r) for r in ops.top_followed(df, 100).collect()) == [(1, 3, 2), (2, 7, 2), (3, 9, 1)]


def test_sample_depends_on_id_and_seed_only(spark, odd_dir):
    from loom.sources.tables import read_table
    df = read_table(spark, odd_dir, "follows")
    a = sorted(ops.sampled_degree_distribution(df, 0.05, 7).collect())
    b = sorted(ops.sampled_degree_distribution(df.repartition(11), 0.05, 7).collect())
    c = sorted(ops.sampled_degree_distribution(df, 0.05, 8).collect())
    assert a == b and a != c


def test_distinct_estimates_ignore_null_followers(spark):
    rows = [(1, 10), (1, 11), (2, 10), (3, None), (3, None)]
    df = _rows(spark, [(u, f, T0, T0) for u, f in rows])
    (r,) = ops.approx_distinct_accounts(df).collect()
    assert (r.n_followers, r.n_users) == (2, 3)


def test_recommendations_by_hand(spark):
    # 1 follows 2 and 3; both follow 4; 3 also follows 5, 2 and 1.
    edges = [(2, 1), (3, 1), (4, 2), (4, 3), (5, 3), (2, 3), (1, 3)]
    df = spark.createDataFrame(edges, "user_id long, follower_id long")
    assert sorted(map(tuple, ops.recommendations(df, 1).collect())) == [(1, 1, 4, 2)]
    assert sorted(map(tuple, ops.recommendations(df).collect())) == [(1, 1, 4, 2), (1, 2, 5, 1)]


def _influence(edges: list[tuple[int, int]]) -> dict[int, float]:
    """Influence by plain repetition over a dictionary."""
    ids = {i for edge in edges for i in edge}
    follows = {i: [u for u, f in edges if f == i] or list(ids) for i in ids}
    value = {i: 1 / len(ids) for i in ids}
    for _ in range(300 if ids else 0):
        new = dict.fromkeys(ids, 0.15 / len(ids))
        for i, targets in follows.items():
            for t in targets:
                new[t] += 0.85 * value[i] / len(targets)
        value = new
    return value


@pytest.mark.parametrize("edges", [
    [(2, 1), (3, 1), (3, 2), (4, 3), (1, 5), (6, 5), (5, 6)], [(1, 2)], []], ids=["mixed", "one-link", "empty"])
def test_influence_solves_its_equations(spark, edges):
    df = spark.createDataFrame(edges, "user_id long, follower_id long")
    got = dict(map(tuple, account_influence(df, fresh_dir(spark, "test-influence")).collect()))
    assert got == pytest.approx(_influence(edges), rel=1e-6)


def test_influence_is_sent_once_to_each_part(spark):
    edges = spark.range(1, 3001).selectExpr("id as user_id", "id % 2 * -1 as follower_id")
    layout = influence._layout(edges, 4).selectExpr("sum(size(send)) as sent", "sum(size(taken)) as links").first()
    assert layout.links == 3000 and layout.sent == 2 * 4
