"""Queries over the adjacency-line graph (``graph_lines``) and the graph
partition of the follower graph."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loom.operators import follows as follow_ops
from loom.operators import graph as ops
from loom.operators.balance import balanced_split
from loom.operators.components import connected_components
from loom.operators.partitioning import spread
from loom.operators.spread_seeds import spread_seeds
from loom.session import fresh_dir
from loom.sources.stages import reuse_or_build, save_stage
from loom.sources.tables import read_table
from loom.sources.text import check_lines, split_adjacency

SEEDS = 10
MAX_DEPTH = 8


def _split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return split_adjacency(read_table(spark, data_dir, "graph_lines"))


def parse_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid adjacency lines as ``line_no, id, adjacent``; the others are saved as a quarantine."""
    parsed, rejected = _split(spark, data_dir)
    save_stage(rejected, f"{fresh_dir(spark, 'rejected-lines')}/quarantine")
    return parsed


def rejected_graph_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that do not parse, as ``line_no, line``."""
    return _split(spark, data_dir)[1]


def adjacency_to_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``src, dst`` row per neighbour entry of a valid line."""
    return ops.adjacency_to_edges(_split(spark, data_dir)[0])


def seed_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten distinct ids in line order."""
    return ops.seed_vertices(_split(spark, data_dir)[0], SEEDS)


def bfs_first_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices one hop from a seed, each with its least such seed.

    The parsed lines and the seeds are written as stage tables first, so the
    lines are parsed once and the seeds, read twice, are computed once.
    """
    stage_dir = fresh_dir(spark, "bfs-first-round")
    parsed = save_stage(_split(spark, data_dir)[0], f"{stage_dir}/parsed")
    seeds = save_stage(ops.seed_vertices(parsed, SEEDS), f"{stage_dir}/seeds")
    return ops.expand_frontier(seeds, ops.adjacency_to_edges(parsed), [seeds], 1)


def adjacency_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per out-degree (neighbour entries over all of a vertex's lines)."""
    return ops.out_degree_distribution(_split(spark, data_dir)[0])


def adjacency_two_hop_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed two-step path counts per vertex pair.

    The edge counts are written once as a stage table and joined with
    themselves from there, so the lines are parsed and shuffled once.
    """
    weights = save_stage(ops.edge_weights(adjacency_to_edges(spark, data_dir)),
                         fresh_dir(spark, "two-hop-weights"))
    return ops.square_weights(weights)


@dataclass
class Partition:
    """A finished (or deliberately stopped) partitioning run."""
    labels: DataFrame          # id, seed, depth
    run: ops.BfsRun
    rejected: DataFrame        # line_no, line


def partition_lines(spark: SparkSession, lines: DataFrame, stage_dir: str,
                    k: int = SEEDS, max_depth: int = MAX_DEPTH,
                    stop_after_round: int | None = None, quarantine: bool = True) -> Partition:
    """Partition the graph of adjacency ``lines`` (``line_no, line``).

    Stage tables under ``stage_dir``: the checked lines (valid ones parsed,
    invalid ones kept as text for the quarantine) or, without ``quarantine``,
    just the parsed lines; the edge table; then one table per BFS round.
    Complete stages are reused, so calling this again with the same folder
    resumes a stopped run.
    """
    if quarantine:
        # One parse of every line: valid lines keep their ids, invalid ones
        # their text, in a single stage.
        checked, _ = reuse_or_build(spark, f"{stage_dir}/checked", lambda: check_lines(lines))
        parsed = checked.filter(F.col("valid")).select("line_no", "id", "adjacent")
        rejected = checked.filter(~F.col("valid")).select("line_no", "line")
    else:
        parsed, _ = reuse_or_build(spark, f"{stage_dir}/parsed", lambda: split_adjacency(lines)[0])
        rejected = split_adjacency(lines)[1]
    edges, _ = reuse_or_build(spark, f"{stage_dir}/edges",
                              lambda: ops.adjacency_to_edges(spread(parsed)))
    run = ops.grow_partitions(spark, edges, ops.seed_vertices(parsed, k),
                              f"{stage_dir}/rounds", max_depth, stop_after_round)
    return Partition(ops.labels_of(spark, run, ops.line_vertices(parsed)), run, rejected)


def _partition(spark: SparkSession, data_dir: str) -> Partition:
    return partition_lines(spark, read_table(spark, data_dir, "graph_lines"),
                           fresh_dir(spark, "graph-partition"), quarantine=False)


def bfs_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with its nearest seed within eight hops (-1 if none)."""
    return _partition(spark, data_dir).labels


def graph_partition_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges inside each part and between parts: ``src_seed, dst_seed, n_edges``."""
    labels = save_stage(bfs_labels(spark, data_dir), f"{fresh_dir(spark, 'partition-cut')}/labels")
    edges = ops.edge_weights(ops.adjacency_to_edges(_split(spark, data_dir)[0]))
    for end in ("src", "dst"):
        seeds = labels.select(F.col("id").alias(end), F.col("seed").alias(f"{end}_seed"))
        edges = edges.join(seeds, end, "left").fillna(ops.UNREACHED_SEED, [f"{end}_seed"])
    return edges.groupBy("src_seed", "dst_seed").agg(F.sum("w").alias("n_edges"))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with the least id of its connected component."""
    parsed = _split(spark, data_dir)[0]
    links = parsed.select(F.col("id").alias("u"), F.explode(F.concat("adjacent", F.array("id"))).alias("v"))
    found = connected_components(links, fresh_dir(spark, "components"))
    return found.select(F.col("vertex").alias("id"), "component")


def _two_way(spark: SparkSession, data_dir: str, stage_dir: str) -> tuple[DataFrame, DataFrame]:
    """``id``: every id in a valid line; ``src, dst``: each link between two different ids, once per direction."""
    parsed = _split(spark, data_dir)[0]
    named = save_stage(parsed.select("id", F.explode(F.concat("adjacent", F.array("id"))).alias("other")).distinct(),
                       f"{stage_dir}/named")
    ends = named.select(F.explode(F.array(F.struct(F.col("id").alias("src"), F.col("other").alias("dst")),
                                          F.struct(F.col("other").alias("src"), F.col("id").alias("dst")))).alias("e"))
    links = save_stage(ends.select("e.*").where("src <> dst").distinct(), f"{stage_dir}/links")
    return named.select(F.col("other").alias("id")).distinct(), links


def balanced_graph_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vertex with one of ten parts of nearly equal size that few links leave.

    Each part's size and the number of links between parts are saved as a report.
    """
    stage_dir = fresh_dir(spark, "balanced-partition")
    vertices, links = _two_way(spark, data_dir, stage_dir)
    split = balanced_split(spark, vertices, links, stage_dir, SEEDS)
    save_stage(spark.createDataFrame([(part, size, split.cut) for part, size in enumerate(split.sizes)],
                                     "part int, n_vertices long, cut long"), f"{stage_dir}/report")
    return split.parts


def spread_seed_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten seeds far apart in the largest component, each with the number of vertices nearest to it."""
    stage_dir = fresh_dir(spark, "spread-seeds")
    vertices, links = _two_way(spark, data_dir, stage_dir)
    members = save_stage(connected_components(
        links.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .union(vertices.select("id", F.col("id").alias("v"))), f"{stage_dir}/components"), f"{stage_dir}/members")
    largest = members.groupBy("component").count().orderBy(F.desc("count"), "component").limit(1)
    inside = save_stage(members.join(F.broadcast(largest), "component").select(F.col("vertex").alias("id")),
                        f"{stage_dir}/inside")
    # A link never leaves its component.
    links = links.join(inside.withColumnRenamed("id", "src"), "src", "left_semi")
    found = spread_seeds(spark, inside, links, stage_dir, SEEDS)
    seeds = spark.createDataFrame(found.seeds, "rank int, seed long, hops int")
    sizes = found.nearest.groupBy("rank").agg(F.count("*").alias("n_vertices"))
    return seeds.join(sizes, "rank").select("rank", "seed", "hops", "n_vertices")


def partition_sizes_by_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reached vertices per seed and hop count."""
    return ops.partition_sizes_by_depth(bfs_labels(spark, data_dir))


def graph_partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per part, the unreached part (-1) included."""
    return ops.partition_sizes(bfs_labels(spark, data_dir))


def graph_partition_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The partition report as numbered ``seed<TAB>size`` lines."""
    return ops.partition_report(graph_partition_sizes(spark, data_dir))


def follower_graph_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per part when the ten most-followed accounts spread along
    follow links (account to follower) for up to eight hops."""
    follows = read_table(spark, data_dir, "follows")
    stage_dir = fresh_dir(spark, "follower-partition")
    edges, _ = reuse_or_build(
        spark, f"{stage_dir}/edges",
        lambda: follow_ops.distinct_edges(follows).select(
            F.col("user_id").alias("src"), F.col("follower_id").alias("dst")))
    vertices, _ = reuse_or_build(
        spark, f"{stage_dir}/vertices",
        lambda: edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct())
    # Seeds: the accounts with most distinct followers, counted on the edge
    # stage (each edge is a distinct account-follower pair).
    seeds = (edges.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("n"))
             .orderBy(F.col("n").desc(), F.col("id").asc()).limit(SEEDS)
             .select("id", F.col("id").alias("seed"), F.lit(0).alias("depth")))
    run = ops.grow_partitions(spark, edges, seeds, f"{stage_dir}/rounds", MAX_DEPTH)
    labels = ops.labels_of(spark, run, vertices)
    return ops.partition_sizes(labels, "n_accounts")


# DuckDB statements of the same results. Parsing mirrors loom.functions.parsing; the
# partition is a recursive walk of (vertex, seed, depth) triples up to depth 8
# that keeps, per vertex, the least depth and then the least seed.

_PARSE_CTES = r"""
checked AS (
  SELECT line_no, line,
         regexp_full_match(t, ' *[-+]?[0-9]+ *(, *[-+]?[0-9]+ *)*') AS shaped,
         list_transform(string_split(t, ','), lambda x: TRY_CAST(trim(x) AS BIGINT)) AS nums
  FROM (SELECT line_no, line, regexp_replace(line, ',+$', '') AS t FROM graph_lines)
),
parsed AS (
  SELECT line_no, nums[1] AS id, nums[2:] AS adjacent FROM checked
  WHERE shaped AND list_count(nums) = len(nums)
),
edges AS (SELECT id AS src, unnest(adjacent) AS dst FROM parsed),
seeds AS (
  SELECT id, id AS seed, CAST(0 AS INTEGER) AS depth
  FROM (SELECT id, min(line_no) AS first_line FROM parsed GROUP BY id ORDER BY first_line LIMIT 10)
)"""

_LABEL_CTES = r"""
reach(id, seed, depth) AS (
  SELECT id, seed, depth FROM seeds
  UNION
  SELECT e.dst, r.seed, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.depth < 8
),
best AS (SELECT id, min(depth) AS depth FROM reach GROUP BY id),
lab AS (
  SELECT r.id, min(r.seed) AS seed, r.depth FROM reach r JOIN best b ON r.id = b.id AND r.depth = b.depth
  GROUP BY r.id, r.depth
),
labels AS (
  SELECT v.id, coalesce(l.seed, -1) AS seed, CAST(l.depth AS INTEGER) AS depth
  FROM (SELECT id FROM vertices UNION SELECT id FROM lab) v LEFT JOIN lab l ON v.id = l.id
)"""

PARSE_ADJACENCY_SQL = f"WITH {_PARSE_CTES} SELECT line_no, id, adjacent FROM parsed"

REJECTED_GRAPH_LINES_SQL = f"""WITH {_PARSE_CTES}
SELECT line_no, line FROM checked WHERE NOT (shaped AND list_count(nums) = len(nums))"""

ADJACENCY_TO_EDGES_SQL = f"WITH {_PARSE_CTES} SELECT src, dst FROM edges"

SEED_VERTICES_SQL = f"WITH {_PARSE_CTES} SELECT id, seed, depth FROM seeds"

BFS_FIRST_ROUND_SQL = f"""WITH {_PARSE_CTES}
SELECT e.dst AS id, min(s.seed) AS seed, CAST(1 AS INTEGER) AS depth
FROM seeds s JOIN edges e ON e.src = s.id
WHERE e.dst NOT IN (SELECT id FROM seeds)
GROUP BY e.dst"""

ADJACENCY_DEGREE_DISTRIBUTION_SQL = f"""WITH {_PARSE_CTES}
SELECT degree, CAST(count(*) AS BIGINT) AS n_vertices
FROM (SELECT id, CAST(sum(len(adjacent)) AS BIGINT) AS degree FROM parsed GROUP BY id)
GROUP BY degree"""

ADJACENCY_TWO_HOP_PATHS_SQL = f"""WITH {_PARSE_CTES}
SELECT e1.src AS src, e2.dst AS dst, CAST(count(*) AS BIGINT) AS n_paths
FROM edges e1 JOIN edges e2 ON e1.dst = e2.src GROUP BY e1.src, e2.dst"""

_GRAPH_LABELS = f"""WITH RECURSIVE {_PARSE_CTES},
vertices AS (SELECT DISTINCT id FROM parsed),
{_LABEL_CTES}"""

BFS_LABELS_SQL = f"{_GRAPH_LABELS} SELECT id, seed, depth FROM labels"

PARTITION_SIZES_BY_DEPTH_SQL = f"""{_GRAPH_LABELS}
SELECT seed, depth, CAST(count(*) AS BIGINT) AS n_vertices
FROM labels WHERE depth IS NOT NULL GROUP BY seed, depth"""

GRAPH_PARTITION_SIZES_SQL = f"""{_GRAPH_LABELS}
SELECT seed, CAST(count(*) AS BIGINT) AS n_vertices FROM labels GROUP BY seed"""

GRAPH_PARTITION_LINES_SQL = f"""{_GRAPH_LABELS},
sizes AS (SELECT seed, count(*) AS n FROM labels GROUP BY seed)
SELECT CAST(row_number() OVER (ORDER BY seed) AS INTEGER) AS pos,
       CAST(seed AS VARCHAR) || chr(9) || CAST(n AS VARCHAR) AS line
FROM sizes"""

FOLLOWER_GRAPH_PARTITION_SQL = f"""WITH RECURSIVE
edges AS (
  SELECT DISTINCT user_id AS src, follower_id AS dst FROM follows
  WHERE follower_id IS NOT NULL AND follower_id <> user_id
),
seeds AS (
  SELECT id, id AS seed, CAST(0 AS INTEGER) AS depth FROM (
    SELECT src AS id, count(*) AS n FROM edges GROUP BY src ORDER BY n DESC, id LIMIT 10)
),
vertices AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
{_LABEL_CTES}
SELECT seed, CAST(count(*) AS BIGINT) AS n_accounts FROM labels GROUP BY seed"""
