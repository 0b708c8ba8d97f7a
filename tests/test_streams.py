"""Streams: final results equal the batch queries, and restarts (including a
replayed micro-batch) neither lose nor repeat rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import pyarrow.parquet as pq
import pytest
from loom.plans import follows as follow_plans
from loom.plans import matrix as matrix_plans
from loom.plans import streams
from loom.sources.tables import FOLLOWS, read_table, stream_parquet
from loom.streaming import follows as follow_streams
from loom.streaming import matrix as matrix_streams
from loom.streaming import tables as table_streams
from loom.streaming.batches import run_until_caught_up
from tests.compare import assert_same_rows, duck, local_dir


def _split_by_arrival(src: str, folder: str, parts: int) -> list[str]:
    """Copy a follows file into ``parts`` files in arrival order, with
    increasing modification times so a file stream reads them in order."""
    table = pq.read_table(src).sort_by("loaded_at")
    size = -(-table.num_rows // parts)
    paths = []
    for k in range(parts):
        path = os.path.join(folder, f"part-{k:03d}.parquet")
        pq.write_table(table.slice(k * size, size), path)
        os.utime(path, (1_700_000_000 + k, 1_700_000_000 + k))
        paths.append(path)
    return paths


def _forget_last_commit(checkpoint: str) -> None:
    """Make the next run replay the last micro-batch, as after a crash
    between the sink's write and the stream's own commit."""
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def _staged_run(spark, odd_dir, start_query):
    base = local_dir(spark, "test-stream")
    landing = f"{base}/landing"
    hidden = f"{base}/later"
    os.makedirs(landing)
    os.makedirs(hidden)
    paths = _split_by_arrival(os.path.join(odd_dir, "follows.parquet"), hidden, 4)
    for p in paths[:2]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    checkpoint = f"{base}/checkpoint"
    run_until_caught_up(start_query(stream_parquet(spark, landing, FOLLOWS, 1), base, checkpoint))
    _forget_last_commit(checkpoint)
    for p in paths[2:]:
        os.rename(p, os.path.join(landing, os.path.basename(p)))
    run_until_caught_up(start_query(stream_parquet(spark, landing, FOLLOWS, 1), base, checkpoint))
    _forget_last_commit(checkpoint)
    run_until_caught_up(start_query(stream_parquet(spark, landing, FOLLOWS, 1), base, checkpoint))
    return base


def test_counts_survive_restart_and_replay(spark, odd_dir):
    base = _staged_run(spark, odd_dir, lambda src, b, ck: follow_streams.follow_counts_stream(
        src, f"{b}/state", ck))
    got = follow_streams.current_histogram(spark, f"{base}/state").collect()
    assert_same_rows(got, duck(odd_dir, follow_plans.DEGREE_DISTRIBUTION_SQL))


def test_ingest_survives_restart_and_replay(spark, odd_dir):
    base = _staged_run(spark, odd_dir, lambda src, b, ck: follow_streams.ingest_follows(
        src, f"{b}/table", ck))
    good = follow_streams.ingested(spark, f"{base}/table").collect()
    bad = follow_streams.quarantined(spark, f"{base}/table").collect()
    assert_same_rows(good, duck(odd_dir, streams.FOLLOWS_INGEST_SQL))
    assert len(bad) == duck(odd_dir, "SELECT count(*) FROM follows WHERE follower_id IS NULL")[0][0]


def test_dedup_and_hours_survive_restart_and_replay(spark, odd_dir):
    def dedup(src, b, ck):
        return follow_streams.dedup_follow_events(src, f"{b}/events", f"{b}/control", ck)

    base = _staged_run(spark, odd_dir, dedup)
    held = follow_streams.events(spark, f"{base}/events").count()
    _finish(spark, base, dedup)
    assert held < len(duck(odd_dir, streams.DEDUP_FOLLOW_EVENTS_SQL))
    assert_same_rows(follow_streams.events(spark, f"{base}/events").collect(),
                     duck(odd_dir, streams.DEDUP_FOLLOW_EVENTS_SQL))

    def hourly(src, b, ck):
        return follow_streams.hourly_follows_stream(src, f"{b}/hours", f"{b}/control", ck)

    base = _staged_run(spark, odd_dir, hourly)
    early = follow_streams.hourly_counts(spark, f"{base}/hours").collect()
    assert early, "hours well past the lateness limit are written before the input ends"
    _finish(spark, base, hourly)
    assert_same_rows(follow_streams.hourly_counts(spark, f"{base}/hours").collect(),
                     duck(odd_dir, streams.HOURLY_FOLLOWS_SQL))


def _finish(spark, base, start_query):
    """Declare the input complete (twice, which must change nothing) and let
    the stream write what it still holds."""
    for _ in range(2):
        follow_streams.declare_input_complete(spark, f"{base}/control")
        run_until_caught_up(start_query(stream_parquet(spark, f"{base}/landing", FOLLOWS, 1),
                                        base, f"{base}/checkpoint"))


def test_upserts_ignore_repeated_batches(spark, odd_dir):
    m = read_table(spark, odd_dir, "m_entries")
    n = read_table(spark, odd_dir, "n_entries")
    table = matrix_streams.product_table(spark, local_dir(spark, "test-upsert"))
    assert matrix_streams.apply_m_batch(table, m.filter("i < 10000500"), n, "low")
    assert matrix_streams.apply_m_batch(table, m.filter("i >= 10000500"), n, "high")
    assert not matrix_streams.apply_m_batch(table, m.filter("i < 10000500"), n, "low")
    assert_same_rows(table.read().collect(), duck(odd_dir, matrix_plans.MATRIX_PRODUCT_SQL))

    edges = table_streams.edge_table(spark, local_dir(spark, "test-edges"))
    follows = read_table(spark, odd_dir, "follows")
    cut = "loaded_at < timestamp'2026-03-15 00:00:00'"
    table_streams.merge_follow_batch(edges, follows.filter(cut), "early")
    table_streams.merge_follow_batch(edges, follows.filter(f"NOT ({cut})"), "late")
    table_streams.merge_follow_batch(edges, follows.filter(cut), "early")
    assert_same_rows(edges.read().collect(), duck(odd_dir, follow_plans.DISTINCT_FOLLOW_EDGES_SQL))


def test_late_rows_correct_the_growth_history(spark):
    def rows(*events):
        return spark.createDataFrame(
            [(u, f, dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc), None) for u, f, day in events], FOLLOWS)
    store = follow_streams.growth_store(spark, local_dir(spark, "test-growth"))
    assert follow_streams.add_to_growth(store, rows((1, 10, 5), (1, 11, 6), (1, 1, 2)), "a")
    assert follow_streams.add_to_growth(store, rows((1, 11, 3), (1, 10, 7), (1, 12, 6)), "b")
    assert not follow_streams.add_to_growth(store, rows((1, 13, 1)), "a")
    assert sorted((r.user_id, r.day.day, r.n_new, r.n_total) for r in store.read("history").collect()) == [
        (1, 3, 1, 1), (1, 5, 1, 2), (1, 6, 1, 3)]


def test_batches_are_grouped_once(spark, monkeypatch):
    from loom.session import fresh_dir
    from loom.sources.change_log import ChangeLog
    from loom.streaming import matrix, tables
    grouped = []
    monkeypatch.setattr(ChangeLog, "_combined", lambda self, changes: grouped.append(self.keys) or changes)
    edges = tables.edge_table(spark, fresh_dir(spark, "edges"))
    follows = spark.sql("select 1L user_id, 2L follower_id, timestamp'2026-01-01' followed_at from range(3)")
    assert tables.merge_follow_batch(edges, follows, "a")
    assert [(r.user_id, r.follower_id, r.n_rows) for r in edges.read().collect()] == [(1, 2, 3)]
    cells = matrix.product_table(spark, fresh_dir(spark, "cells"))
    m = spark.createDataFrame([(0, 0, 2.0), (0, 0, 1.0)], "i long, j long, v double")
    assert matrix.apply_m_batch(cells, m, m, "a")
    assert [tuple(r) for r in cells.read().collect()] == [(0, 0, 9.0)]
    assert grouped == []
