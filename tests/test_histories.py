"""Tables kept as changes, and the histories stored in them."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import types as T

from loom.operators.activity import activity_over_days, daily_summaries
from loom.operators.histories import degree_history
from loom.plans import histories as plans
from loom.session import fresh_dir
from loom.sources.change_log import ChangeLog
from loom.sources.tables import read_table
from loom.streaming import histories as stores
from tests.compare import assert_same_rows, check_query, duck

ROWS = T.StructType([T.StructField("k", T.LongType()), T.StructField("total", T.LongType()),
                     T.StructField("low", T.LongType())])


def _log(spark, fold_after=3):
    return ChangeLog(spark, fresh_dir(spark, "test-log"), ["k"], ROWS, {"total": "sum", "low": "min"}, fold_after)


def test_changes_are_combined_when_read(spark):
    rng, log, want = random.Random(1), _log(spark), {}
    states = []
    for batch in range(12):
        rows = [(rng.randrange(20), n := rng.randrange(-5, 9), n) for _ in range(rng.choice([0, 3, 30]))]
        for _ in range(2):  # the second time changes nothing
            log.append(spark.createDataFrame(rows, ROWS), batch)
        for k, total, low in rows:
            want[k] = (want.get(k, (0, 99))[0] + total, min(want.get(k, (0, 99))[1], low))
        states.append((log.version(), dict(want)))
        assert {r.k: (r.total, r.low) for r in log.read().collect()} == want
    assert len(log.record()["parts"]) <= 6
    log.compact()
    assert len(log.record()["parts"]) == 1
    for version, state in states:
        assert {r.k: (r.total, r.low) for r in log.read(version).collect()} == state


def test_a_small_batch_leaves_the_large_part_alone(spark):
    log = _log(spark)
    log.append(spark.range(5000).selectExpr("id as k", "1L as total", "id as low"), "all")
    large = log.record()["parts"][0]
    for batch in range(10):
        log.append(spark.createDataFrame([(batch, 1, -1)], ROWS), f"day-{batch}")
        assert log.record()["parts"][0] == large and len(log.record()["parts"]) <= 7
    assert log.read().where("low = -1 and total = 2").count() == 10


def test_rules_are_checked(spark):
    with pytest.raises(ValueError):
        ChangeLog(spark, fresh_dir(spark, "t"), ["k"], ROWS, {"total": "sum"})


@pytest.mark.parametrize("query,sql", [
    (plans.degree_distribution_history, plans.DEGREE_DISTRIBUTION_HISTORY_SQL),
    (plans.staff_department_history, plans.STAFF_DEPARTMENT_HISTORY_SQL)])
def test_matches_sql_on_odd_tables(spark, odd_dir, query, sql):
    check_query(spark, query, sql, odd_dir)


def test_loads_in_any_order_and_twice(spark, odd_dir):
    changes = read_table(spark, odd_dir, "staff_changes")
    follows = read_table(spark, odd_dir, "follows")
    staff, months = stores.staff_log(spark, fresh_dir(spark, "t")), stores.monthly_log(spark, fresh_dir(spark, "t"))
    for n in (4, 0, 3, 4, 1, 2, 0):
        stores.add_staff_changes(staff, changes.where(f"pmod(change_id, 5) = {n}"), f"part-{n}")
        stores.add_follows(months, follows.where(f"pmod(user_id, 5) = {n}"), f"part-{n}")
    assert_same_rows(stores.publish_history(staff, fresh_dir(spark, "t")).collect(),
                     duck(odd_dir, plans.STAFF_DEPARTMENT_HISTORY_SQL))
    assert_same_rows(degree_history(months.read()).collect(), duck(odd_dir, plans.DEGREE_DISTRIBUTION_HISTORY_SQL))
    assert stores.quarantined_changes(staff).count() == changes.where("effective_at is null").count() > 0


def test_a_month_without_loads_repeats_the_one_before(spark):
    rows = [(1, "2026-01-01", 2), (2, "2026-01-01", 1), (2, "2026-04-01", 1)]
    counts = spark.createDataFrame(rows, "follower_id long, month string, n long").selectExpr(
        "follower_id", "cast(month as date) as month", "n")
    got = sorted((str(r.month), r.degree, r.n_users) for r in degree_history(counts).collect())
    assert got == [(f"2026-0{m}-01", d, 1) for m in (1, 2, 3) for d in (1, 2)] + [("2026-04-01", 2, 2)]
    assert degree_history(counts.where("n > 9")).count() == 0


def _exact_activity(data_dir):
    """Distinct accounts and all delays of every 28-day range, counted in full."""
    return duck(data_dir, """
        WITH r AS (SELECT CAST(timezone('UTC', followed_at) AS DATE) AS day, user_id, follower_id,
                          (epoch_us(loaded_at) - epoch_us(followed_at)) / 1e6 AS delay
                   FROM follows WHERE follower_id IS NOT NULL AND followed_at IS NOT NULL),
        days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r)
        SELECT d.day, count(DISTINCT follower_id), count(DISTINCT user_id), list(delay ORDER BY delay)
        FROM days d LEFT JOIN r ON r.day BETWEEN d.day - 27 AND d.day GROUP BY d.day""")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_activity_is_close_to_full_counts(spark, odd_dir, small_dir, folder):
    data_dir = odd_dir if folder == "odd" else small_dir
    got = {r.day: r for r in plans.follower_activity_28_days(spark, data_dir).collect()}
    want = _exact_activity(data_dir)
    assert set(got) == {day for day, *_ in want}
    for day, followers, followed, delays in want:
        row = got[day]
        assert abs(row.n_followers - followers) <= max(2, followers * .05)
        assert abs(row.n_followed - followed) <= max(2, followed * .05)
        delays = [d for d in delays if d is not None]
        if delays:
            rank, slack = math.ceil(.95 * len(delays)), .01 * len(delays)
            near = delays[math.ceil(rank - slack) - 1:math.floor(rank + slack)]
            assert near[0] * (1 - 1e-6) <= row.delay_p95 <= near[-1] * (1 + 1e-6)
        else:
            assert row.delay_p95 is None


def test_activity_of_few_rows_is_exact(spark):
    rows = [(1, 2, "2026-01-01 10:00:00", s) for s in range(1, 21)] + [(1, 3, "2026-03-01 00:00:00", 7)]
    follows = spark.createDataFrame(rows, "user_id long, follower_id long, t string, s int").selectExpr(
        "user_id", "follower_id", "cast(t as timestamp) as followed_at",
        "cast(t as timestamp) + make_dt_interval(0, 0, 0, s) as loaded_at")
    got = {str(r.day): tuple(r)[1:] for r in activity_over_days(daily_summaries(follows)).collect()}
    assert len(got) == 60 and got["2026-01-01"] == got["2026-01-28"] == (1, 1, 19.0)
    assert got["2026-01-29"] == (0, 0, None) and got["2026-03-01"] == (1, 1, 7.0)
    assert activity_over_days(daily_summaries(follows.where("user_id > 9"))).count() == 0
