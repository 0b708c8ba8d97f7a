"""The command-line runner, in its own process."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

from tests.compare import duck
from loom.plans.graph import GRAPH_PARTITION_SIZES_SQL


def test_graph_partition_from_the_command_line(small_dir):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    work = tempfile.mkdtemp(prefix="loom-cli-")
    env = dict(os.environ, PYTHONPATH=repo)
    subprocess.run([sys.executable, "-m", "loom", "graph-partition",
                    os.path.join(small_dir, "graph_lines.parquet"), f"{work}/temp", f"{work}/out"],
                   check=True, env=env, cwd=work, capture_output=True, timeout=600)
    lines = []
    for name in sorted(os.listdir(f"{work}/out")):
        if name.startswith("part-"):
            with open(f"{work}/out/{name}", encoding="utf-8") as fh:
                lines += fh.read().splitlines()
    assert lines == [f"{s}\t{n}" for s, n in sorted(duck(small_dir, GRAPH_PARTITION_SIZES_SQL))]


def test_hourly_stream_from_the_command_line(small_dir):
    from loom.plans.streams import HOURLY_FOLLOWS_SQL
    import pyarrow.parquet as pq
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    work = tempfile.mkdtemp(prefix="loom-cli-")
    env = dict(os.environ, PYTHONPATH=repo)
    subprocess.run([sys.executable, "-m", "loom", "stream", "hourly-follows",
                    os.path.join(small_dir, "follows.parquet"), f"{work}/state", "--once",
                    "--end-of-input"], check=True, env=env, cwd=work, capture_output=True, timeout=600)
    got = sorted((r["window_start"], r["n_follows"])
                 for r in pq.read_table(f"{work}/state/hours").to_pylist())
    want = sorted((ts, n) for ts, n in duck(small_dir, HOURLY_FOLLOWS_SQL))
    assert got == want
