"""Exchange of sorted keys between runs of documents.

A run is a stretch of consecutive documents that fits in a task. It is written
once, to a file of its own under a number of its own, and a small table lists the
files. So each pass sees the same runs, however Spark deals them to tasks. Each
run sends its keys once, sorted, cut into slices of the key space and packed;
whoever merges a slice answers every run with a few bits per key. So a key that
occurs millions of times costs one entry per run, and no text is shuffled. The
answers lie in the shared folder, under the number of their run.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as pads
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.llm import files
from loom.sources.stages import save_stage

MESSAGE = "run long, slice int, payload binary"
_MESSAGE = pa.schema([("run", pa.int64()), ("slice", pa.int32()), ("payload", pa.binary())])
_RUN_BITS = 20


@dataclass
class Run:
    """Documents in ascending id; a missing id counts as the greatest."""

    number: int
    ids: np.ndarray
    texts: list[bytes]
    rows: pa.RecordBatch  # doc_id, text and the carried columns


@dataclass
class StagedRuns:
    """The runs of a table: ``table (run, file, n_bytes)`` has a row for each."""

    table: DataFrame
    count: int
    n_bytes: int

    def dealt(self) -> DataFrame:
        """The table with about one run to a task."""
        return self.table.repartitionByRange(max(self.count, 1), "run")


def stage_documents(docs: DataFrame, path: str, run_bytes: int, carry: Sequence[str] = ()) -> StagedRuns:
    """Write ``doc_id``, ``text`` and the columns ``carry`` in runs of about ``run_bytes`` of text."""
    def write(batches):
        first = TaskContext.get().partitionId() << _RUN_BITS
        held, size, count = [], 0, 0

        def close():
            rows = pa.Table.from_batches(held).combine_chunks()
            order = pc.sort_indices(rows, sort_keys=[("doc_id", "ascending")], null_placement="at_end")
            rows = rows.take(order).combine_chunks().to_batches()[0]
            # A repeated task writes files of its own; the table lists those of the one that counts.
            name = f"{path}/runs/{first + count}-{uuid.uuid4().hex[:12]}"
            with files.create(name) as out, pa.ipc.new_file(
                    out, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as sink:
                sink.write_batch(rows)
            return pa.RecordBatch.from_pydict({"run": [first + count], "file": [name], "n_bytes": [size]})

        for batch in batches:
            ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(), dtype=np.int64)
            at = done = 0
            while at < len(batch):
                stop = min(int(np.searchsorted(ends, done + run_bytes - size)) + 1, len(batch))
                held.append(batch.slice(at, stop - at))
                size += int(ends[stop - 1]) - done
                at, done = stop, int(ends[stop - 1])
                if size >= run_bytes:
                    yield close()
                    held, size, count = [], 0, count + 1
        if held:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *carry)
    table = save_stage(rows.mapInArrow(write, "run long, file string, n_bytes long"), f"{path}/table")
    count, n_bytes = table.agg(F.count("*"), F.sum("n_bytes")).first()
    return StagedRuns(table, count, n_bytes or 0)


def read_runs(batches) -> Iterator[Run]:
    """The runs that rows of a staged table name."""
    for batch in batches:
        for number, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            with files.open_random(name) as stored:
                rows = pa.ipc.open_file(stored).get_batch(0)
            ids = pc.fill_null(rows.column(0), np.iinfo(np.int64).max).to_numpy(zero_copy_only=False)
            texts = [text or b"" for text in rows.column(1).cast(pa.binary()).to_pylist()]
            yield Run(number, ids, texts, rows)


def filled(cuts: np.ndarray) -> list[int]:
    """The slices that hold something between their cuts, and the first one, so that every run sends some."""
    return np.union1d(np.flatnonzero(cuts[1:] > cuts[:-1]), [0]).astype(int).tolist()


def pack(values: np.ndarray) -> bytes:
    """Ascending unsigned integers as compressed byte planes of their differences."""
    steps = np.diff(values.astype("<u8"), prepend=np.uint64(0))
    return zlib.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def exchange(staged: StagedRuns, send: Callable, answer: Callable, path: str, slices: int) -> None:
    """Let runs send ``slices`` slices of keys, and store the answers to them under ``path``.

    ``send(run)`` yields ``(slice, payload)``, at least one; ``answer(payloads)`` gets all
    payloads of one slice, in the order of their runs, and yields a reply to each.
    """
    def scatter(batches):
        for run in read_runs(batches):
            for part, payload in send(run):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([run.number]), pa.array([part], pa.int32()), pa.array([payload], pa.binary())],
                    schema=_MESSAGE)

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("run")
        replies = pa.array(list(answer(table["payload"].to_pylist())), pa.binary())
        return pa.Table.from_arrays([table["run"], table["slice"], replies], schema=_MESSAGE)

    # As many tasks as slices, so that none grows with the table.
    dealt = staged.dealt().mapInArrow(scatter, MESSAGE).repartition(slices, "slice")
    replies = dealt.groupBy("slice").applyInArrow(gather, MESSAGE)
    replies.repartition(max(staged.count, 1), "run").write.partitionBy("run").parquet(path)


def answers(path: str, run: Run) -> list[tuple[int, bytes]]:
    """The replies to a run as ``(slice, reply)``, by slice. A run without any is an error."""
    fs, name = files.resolve(path)
    table = pads.dataset(f"{name}/run={run.number}", format="parquet", filesystem=fs).to_table()
    return [(row["slice"], row["payload"]) for row in table.sort_by("slice").to_pylist()]
