"""Influence of the accounts of a follower graph (PageRank).

Accounts are dealt into parts. Each part keeps its accounts and their links as plain
lists of positions, so that a round sends bare numbers between parts, without ids: what
an account's influence changed by, once to each part that holds accounts it follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from loom.sources.buckets import bucketed_stages
from loom.sources.stages import save_stage

#: Of each part: its accounts and how many each follows; the positions of the accounts whose
#: changes it sends, part after part, and where each part's end; for each link to its accounts, the
#: position of the change among all that it is sent, and that of the account.
_LAYOUT = ("part int, ids array<long>, follows array<int>, send array<int>, ends array<int>, "
           "taken array<int>, taker array<int>")
_STATE = "part int, influence array<double>, change double, to_all double"


def _one(values: np.ndarray) -> pa.Array:
    """A column of one row that holds the list ``values``."""
    return pa.ListArray.from_arrays(np.array([0, len(values)], np.int32), pa.array(values))


def _new_values(part: np.ndarray, account: np.ndarray) -> np.ndarray:
    """Where a pair of part and account differs from the one before it."""
    return np.concatenate([[True], (part[1:] != part[:-1]) | (account[1:] != account[:-1])])[:len(part)]


def _layout(edges: DataFrame, parts: int) -> DataFrame:
    """One row of ``_LAYOUT`` for each part that has accounts."""
    def part(account: str) -> Column:
        return F.pmod(F.xxhash64(account), F.lit(parts)).cast("int")

    def lists(table: pa.Table) -> pa.Table:
        there, mine, other, n = (table[c].to_numpy() for c in ("there", "mine", "other", "n"))
        ids, at = np.unique(mine, return_inverse=True)
        send = np.flatnonzero(n)
        send = send[np.lexsort((mine[send], there[send]))]
        # Both sides order what is sent from one part to another by the giver's id.
        links = np.flatnonzero(n == 0)
        links = links[np.lexsort((other[links], there[links]))]
        taken = np.cumsum(_new_values(there[links], other[links])) - 1
        columns = [ids, np.bincount(at[send], n[send], len(ids)).astype(np.int32), at[send].astype(np.int32),
                   np.searchsorted(there[send], np.arange(parts), "right").astype(np.int32),
                   taken.astype(np.int32), at[links].astype(np.int32)]
        return pa.Table.from_arrays([table["part"].combine_chunks()[:1], *map(_one, columns)],
                                    names=["part", "ids", "follows", "send", "ends", "taken", "taker"])

    def columns(mine: str, other: str) -> list[Column]:
        return [part(mine).alias("part"), part(other).alias("there"), F.col(mine).cast("long").alias("mine")]

    # An account that follows very many is one row for each part.
    gives = edges.groupBy(*columns("follower_id", "user_id")).agg(F.count(F.lit(1)).alias("n")).withColumn("other", F.lit(0).cast("long"))
    takes = edges.select(*columns("user_id", "follower_id"), F.lit(0).cast("long").alias("n"), F.col("follower_id").cast("long").alias("other"))
    return gives.unionByName(takes).groupBy("part").applyInArrow(lists, _LAYOUT)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    """Each row's part and, as arrays, its lists; None for a null."""
    for batch in batches:
        for row in range(len(batch)):
            part, *lists = (column[row] for column in batch.columns)
            yield [part.as_py(), *(x.values.to_numpy() if x.is_valid else None for x in lists)]


def _sent(states: DataFrame, kind: str) -> DataFrame:
    """``part, source, values``: what the accounts of ``source`` give to those of ``part``, as numbers of type ``kind``."""
    def send(batches):
        for source, now, before, follows, at, ends in _rows(batches):
            change = now if before is None else now - before
            values = (change[at] / follows[at]).astype(np.float64 if kind == "double" else np.float32)
            starts = np.concatenate([[0], ends]).astype(np.int32)
            full = pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(ends), dtype=np.int32)), pa.array(np.full(len(ends), source, np.int32)),
                 pa.ListArray.from_arrays(starts, pa.array(values))], names=["part", "source", "values"])
            yield full.filter(pa.array(np.diff(starts) > 0))

    return states.select("part", "now", "before", "follows", "send", "ends").mapInArrow(
        send, f"part int, source int, values array<{kind}>")


def account_influence(edges: DataFrame, work_dir: str, damping: float = 0.85, tolerance: float = 1e-8,
                      links_per_part: int = 500_000) -> DataFrame:
    """``user_id, influence`` for every account in the distinct ``edges (user_id, follower_id)``.

    An account gives its influence in equal shares to those it follows, or to all
    N accounts if it follows nobody. Influence is ``(1 - damping) / N`` plus
    ``damping`` times the shares received, and sums to 1. Rounds of giving are
    repeated until no account's influence changes by more than ``tolerance`` of
    itself. Each round is written under ``work_dir``; ``edges`` are read several
    times, so pass a materialised table. A part has about ``links_per_part`` links.
    """
    spark = edges.sparkSession
    parts = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-edges.count() // links_per_part))

    def take(start: float | None, to_all: float):
        """Adds what was given to each account; ``start`` stands for the influence before, if given."""
        def add(batches):
            for part, now, follows, taken, taker, values in _rows(batches):
                shares = np.bincount(taker, values[taken], len(now)) if values is not None else np.zeros(len(now))
                new = (now if start is None else start) + damping * (shares + to_all)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), _one(new), pa.array([np.abs(new / now - 1).max()]),
                     pa.array([new[follows == 0].sum()])], names=["part", "influence", "change", "to_all"])
        return add

    with bucketed_stages(spark) as save:
        layout = save(_layout(edges, parts), f"{work_dir}/layout", "part")
        accounts, to_all = layout.agg(F.sum(F.size("ids")), F.sum(F.size(F.filter("follows", lambda n: n == 0)))).first()
        # Influence is counted in units of 1 / N, so that values do not shrink as the graph grows.
        # Both sides of each join lie in the same buckets, so none is sent to all tasks.
        state = save(layout.select("part", F.transform("ids", lambda _: F.lit(1.0)).alias("influence")), f"{work_dir}/round-0", "part")
        before, to_all_before, rounds, change, settled = None, 0.0, 0, float("inf"), not accounts
        while change > tolerance and accounts or not settled:
            rounds += 1
            if change <= max(tolerance, 1e-6) and not settled:
                # Give everything once more in full, which removes what short numbers have rounded off.
                before, to_all_before, settled = None, 0.0, True
            now = layout.join(state.select("part", F.col("influence").alias("now")).hint("merge"), "part")
            both = (now.withColumn("before", F.lit(None).cast("array<double>")) if before is None
                    else now.join(before.select("part", F.col("influence").alias("before")).hint("merge"), "part"))
            # Later rounds send small corrections, for which short numbers are exact enough.
            given = _sent(both, "double" if before is None else "float").groupBy("part").agg(
                F.flatten(F.sort_array(F.collect_list(F.struct("source", "values"))).getField("values")).alias("values"))
            totals = Observation(f"influence-{rounds}")
            new = now.join(given.hint("merge"), "part", "left").select("part", "now", "follows", "taken", "taker", "values").mapInArrow(
                take(1 - damping if before is None else None, (to_all - to_all_before) / accounts), _STATE)
            before, state = state, save(new.observe(totals, F.max("change").alias("change"), F.sum("to_all").alias("to_all"))
                                        .select("part", "influence"), f"{work_dir}/round-{rounds}", "part")
            change, to_all_before, to_all = totals.get["change"], to_all, totals.get["to_all"]
        found = layout.join(state.hint("merge"), "part").select(F.inline(F.arrays_zip("ids", "influence")))
        return save_stage(found.select(F.col("ids").alias("user_id"), (F.col("influence") / (accounts or 1)).alias("influence")),
                          f"{work_dir}/influence")
