"""SimHash near-duplicates by exact comparison of fingerprint tiles.

Equal fingerprints are one vertex. Distinct fingerprints are gathered into tiles
by the population counts of their 16-bit lanes. Two fingerprints that differ in
``d`` bits have lane counts that differ by ``d`` in all at most, so only tiles
whose counts are that close are compared: every pair in them, by exclusive-or and
bit count. Each pair of tiles reports links that span its groups, never all pairs.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.operators.components import connected_components
from loom.sources.stages import save_stage

LANES, LANE_BITS = 4, 16
_BLOCK = 1 << 15


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash over the word shingles of ``text``, A-Z lower-cased.

    Shingles are hashed with XXH64 (seed 42), repeats counted. A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    count = max(len(words) - shingle_words + 1, 1)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    votes = np.zeros(64, np.int64)
    for start in range(0, count, _BLOCK):
        hashes = np.fromiter((digest(join(words[i:i + shingle_words]), 42)
                              for i in range(start, min(start + _BLOCK, count))), np.uint64)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)``, the 64 bits held in a signed long."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def score(batches):
        for batch in batches:
            marks = np.fromiter((text_fingerprint(text.as_py(), shingle_words) for text in batch.column(1)),
                                np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, fingerprint long")


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(i, j)`` that connect whatever pairs within ``radius`` connect.

    ``i`` indexes ``left`` and ``j`` ``right``; with ``same`` they are one tile.
    At most one link is kept for each fingerprint that joins a group.
    """
    shift = 0 if same else len(left)
    group = np.arange(shift + len(right))
    kept: list[tuple[int, int]] = []

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    step = max(1, (1 << 20) // max(len(right), 1))
    for start in range(0, len(left), step):
        near = np.bitwise_count(left[start:start + step, None] ^ right[None, :]) <= radius
        for i in np.flatnonzero(near.any(axis=1)):
            mine = top(start + i)
            others = np.flatnonzero(near[i]) + shift
            others = others[group[others] != mine]
            for j in others[others != start + i] if same else others:
                root = top(j)
                if root != mine:
                    kept.append((start + i, j - shift))
                    low, high = min(root, mine), max(root, mine)
                    group[high] = mine = low
            group[others] = mine
    if not kept:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return tuple(np.array(kept, np.int64).T)


def _neighbour_steps(radius: int) -> list[int]:
    """Differences between lane-count keys of tiles within ``radius``, each pair of tiles once."""
    base = LANE_BITS + 1 + 2 * radius
    steps = {sum(d * base ** i for i, d in enumerate(lanes))
             for lanes in itertools.product(range(-radius, radius + 1), repeat=LANES)
             if sum(map(abs, lanes)) <= radius}
    return sorted(s for s in steps if s >= 0)


def near_links(marks: DataFrame, radius: int, tile_rows: int = 2048) -> DataFrame:
    """Links ``(u, v)`` between the ids of fingerprints at most ``radius`` bits apart.

    ``marks (id, fingerprint)`` holds each fingerprint once. A tile holds about
    ``tile_rows`` fingerprints: larger sets of equal lane counts are split.
    """
    base = LANE_BITS + 1 + 2 * radius
    key = sum(F.bit_count(F.shiftrightunsigned("fingerprint", LANE_BITS * i).bitwiseAND((1 << LANE_BITS) - 1))
              .cast("long") * base ** i for i in range(LANES))
    keyed = marks.withColumn("cell", key)
    # At most 17 ** 4 lane counts exist, whatever the number of documents.
    sizes = keyed.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
    tiles = (keyed.join(F.broadcast(sizes), "cell")
             .withColumn("tile", F.pmod(F.xxhash64("fingerprint", F.lit(7)), "tiles"))
             .groupBy("cell", "tile")
             .agg(F.collect_list(F.struct("fingerprint", "id")).alias("rows"))
             .select("cell", "tile", F.col("rows.fingerprint").alias("marks"), F.col("rows.id").alias("ids")))
    steps = F.array(*(F.lit(s).cast("long") for s in _neighbour_steps(radius)))
    first = tiles.select(F.col("cell").alias("a_cell"), F.col("tile").alias("a_tile"),
                         F.col("marks").alias("a_marks"), F.col("ids").alias("a_ids"),
                         F.explode(F.transform(steps, lambda s: s + F.col("cell"))).alias("cell"))
    pairs = first.join(tiles, "cell").where("a_cell < cell or a_tile <= tile").select(
        "a_marks", "a_ids", "marks", "ids", ((F.col("a_cell") == F.col("cell")) & (F.col("a_tile") == F.col("tile")))
        .alias("same"))

    def compare(batches):
        for batch in batches:
            u, v = [], []
            for row in range(len(batch)):
                a, a_ids, b, b_ids = (batch.column(i)[row].values.to_numpy() for i in range(4))
                i, j = spanning_links(a, b, radius, batch.column(4)[row].as_py())
                u.append(a_ids[i])
                v.append(b_ids[j])
            if u:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (u, v)], names=["u", "v"])

    return pairs.mapInArrow(compare, "u long, v long")


def near_duplicate_groups(docs: DataFrame, work_dir: str, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the least ``doc_id`` that links reach, itself included.
    Null texts count as empty, and all texts without words share fingerprint 0.
    Repeated rows stay and share a component. A row without an id takes part
    through equal fingerprints only, and its component is null if no row with an
    id has the same fingerprint. Other columns are ignored. Intermediate tables
    go under ``work_dir``.
    """
    marks = save_stage(fingerprints(docs, shingle_words), f"{work_dir}/fingerprints")
    distinct = save_stage(marks.where("doc_id is not null").groupBy("fingerprint")
                          .agg(F.min("doc_id").alias("id")), f"{work_dir}/distinct")
    found = connected_components(near_links(distinct, radius), f"{work_dir}/components")
    # Only fingerprints whose class is not their own least document are looked up.
    classes = save_stage(distinct.join(found, F.col("id") == F.col("vertex"), "left")
                         .select("fingerprint", F.coalesce("component", "id").alias("component_id")),
                         f"{work_dir}/classes")
    return marks.join(classes, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
