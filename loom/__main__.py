"""Command-line runner for the batch jobs.

    python -m loom degree-distribution FOLLOWS TEMP_DIR OUTPUT_DIR
    python -m loom matrix-product M N TEMP_DIR OUTPUT_DIR
    python -m loom graph-partition GRAPH_LINES TEMP_DIR OUTPUT_DIR [--seeds 10] [--depth 8]
    python -m loom kmeans POINTS CENTROIDS OUTPUT_DIR [--rounds 5]
    python -m loom group-mean KEYED_VALUES TEMP_DIR OUTPUT_DIR
    python -m loom join EMPLOYEES DEPARTMENTS OUTPUT_DIR [--names-only]
    python -m loom stream NAME SOURCE STATE_DIR [--once] [--end-of-input]
    python -m loom query NAME DATA_DIR OUTPUT_DIR

``query`` runs one named query (``python -m loom query --list``) over a
folder of ``<table>.parquet`` files and writes its result as Parquet.

Streams (NAME): ingest-follows, follow-counts, degree-histogram,
dedup-follows, hourly-follows, group-mean. SOURCE is a folder of Parquet
files (or one file) with the follows or keyed_values schema; checkpoint,
state and output live under STATE_DIR. ``--once`` catches up with the files
present and stops; ``--end-of-input`` then declares the input complete, so
the de-duplicating and hourly streams write what they still hold.

Inputs are Parquet tables with the fixed schemas of ``loom.sources.tables``.
Run it through spark-submit on a cluster; rerunning a stopped job with the
same arguments resumes from its complete stages.
"""

from __future__ import annotations

import argparse
import sys

from loom.plans import jobs
from loom.session import build_session


def _follows_stream(start):
    def run(spark, source, state_dir, once):
        from loom.sources.tables import FOLLOWS, stream_parquet
        return start(stream_parquet(spark, source, FOLLOWS), state_dir, once)
    return run


def _ingest(src, d, once):
    from loom.streaming import follows
    return follows.ingest_follows(src, f"{d}/table", f"{d}/checkpoint", once)


def _counts(src, d, once):
    from loom.streaming import follows
    return follows.follow_counts_stream(src, f"{d}/state", f"{d}/checkpoint", once)


def _dedup(src, d, once):
    from loom.streaming import follows
    return follows.dedup_follow_events(src, f"{d}/events", f"{d}/control", f"{d}/checkpoint", once)


def _hourly(src, d, once):
    from loom.streaming import follows
    return follows.hourly_follows_stream(src, f"{d}/hours", f"{d}/control", f"{d}/checkpoint", once)


def _group_mean(spark, source, d, once):
    from loom.sources.tables import KEYED_VALUES, stream_parquet
    from loom.streaming import tables
    return tables.group_mean_stream(stream_parquet(spark, source, KEYED_VALUES),
                                    f"{d}/state", f"{d}/checkpoint", once)


STREAMS = {
    "ingest-follows": _follows_stream(_ingest),
    "follow-counts": _follows_stream(_counts),
    "degree-histogram": _follows_stream(_counts),
    "dedup-follows": _follows_stream(_dedup),
    "hourly-follows": _follows_stream(_hourly),
    "group-mean": _group_mean,
}


def run_stream(spark, args) -> None:
    from loom.streaming.batches import run_until_caught_up
    from loom.streaming.follows import declare_input_complete
    query = STREAMS[args.name](spark, args.source, args.state_dir, args.once)
    if not args.once:
        query.awaitTermination()
        return
    run_until_caught_up(query)
    if args.end_of_input and args.name in ("dedup-follows", "hourly-follows"):
        declare_input_complete(spark, f"{args.state_dir}/control")
        run_until_caught_up(STREAMS[args.name](spark, args.source, args.state_dir, True))
    print(f"caught up; state under {args.state_dir}", file=sys.stderr)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="loom")
    sub = parser.add_subparsers(dest="job", required=True)
    p = sub.add_parser("degree-distribution")
    p.add_argument("follows"), p.add_argument("temp_dir"), p.add_argument("output_dir")
    p = sub.add_parser("matrix-product")
    for name in ("m", "n", "temp_dir", "output_dir"):
        p.add_argument(name)
    p = sub.add_parser("graph-partition")
    p.add_argument("graph_lines"), p.add_argument("temp_dir"), p.add_argument("output_dir")
    p.add_argument("--seeds", type=int, default=10)
    p.add_argument("--depth", type=int, default=8)
    p = sub.add_parser("kmeans")
    p.add_argument("points"), p.add_argument("centroids"), p.add_argument("output_dir")
    p.add_argument("--rounds", type=int, default=5)
    p = sub.add_parser("group-mean")
    p.add_argument("values"), p.add_argument("temp_dir"), p.add_argument("output_dir")
    p = sub.add_parser("join")
    p.add_argument("employees"), p.add_argument("departments"), p.add_argument("output_dir")
    p.add_argument("--names-only", action="store_true")
    p = sub.add_parser("query")
    p.add_argument("name", nargs="?")
    p.add_argument("data_dir", nargs="?"), p.add_argument("output_dir", nargs="?")
    p.add_argument("--list", action="store_true")
    p = sub.add_parser("stream")
    p.add_argument("name", choices=sorted(STREAMS))
    p.add_argument("source"), p.add_argument("state_dir")
    p.add_argument("--once", action="store_true")
    p.add_argument("--end-of-input", action="store_true")
    args = parser.parse_args(argv)

    if args.job == "query" and (args.list or not args.name):
        from loom.plans.catalog import queries
        print("\n".join(queries()))
        return 0
    spark = build_session(f"loom-{args.job}")
    if args.job == "query":
        from loom.plans.catalog import queries
        if not (args.data_dir and args.output_dir):
            parser.error("query needs NAME DATA_DIR OUTPUT_DIR")
        queries()[args.name](spark, args.data_dir).write.mode("overwrite").parquet(args.output_dir)
        spark.stop()
        return 0
    if args.job == "stream":
        run_stream(spark, args)
        spark.stop()
        return 0
    if args.job == "degree-distribution":
        report = jobs.run_degree_distribution(spark, args.follows, args.temp_dir, args.output_dir)
    elif args.job == "matrix-product":
        report = jobs.run_matrix_product(spark, args.m, args.n, args.temp_dir, args.output_dir)
    elif args.job == "graph-partition":
        report = jobs.run_graph_partition(spark, args.graph_lines, args.temp_dir, args.output_dir,
                                          args.seeds, args.depth)
    elif args.job == "kmeans":
        report = jobs.run_kmeans(spark, args.points, args.centroids, args.output_dir, args.rounds)
    elif args.job == "group-mean":
        report = jobs.run_group_mean(spark, args.values, args.temp_dir, args.output_dir)
    elif args.names_only:
        report = jobs.run_employee_department_names(spark, args.employees, args.departments,
                                                    args.output_dir)
    else:
        report = jobs.run_employee_department_join(spark, args.employees, args.departments,
                                                   args.output_dir)
    print(f"wrote {report.output_dir}; rows set aside: {report.rejected_rows}; "
          f"stages reused: {', '.join(report.reused) or 'none'}", file=sys.stderr)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
