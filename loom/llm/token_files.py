"""Token ids as flat unsigned integer files with 64-bit document offsets.

A dataset is a folder of parts in ascending document order. Part ``p`` has
``p.bin``, the ids of its documents end to end, and ``p.idx``: the document ids
and then the offsets (in ids) where each document starts, with the total last,
all as little-endian 64-bit integers. The manifest names the parts and gives
each one's base, the number of ids in all parts before it.
"""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loom.llm import files
from loom.llm.byte_bpe import text_encoder
from loom.sources.stages import save_stage

#: Stored in place of a missing document id.
NO_ID = -(1 << 63)
PART_SCHEMA = "part int, path string, n_docs long, n_ids long, id_bytes int"


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, out_dir: str) -> DataFrame:
    """Encode every text of ``docs (doc_id, text)``, with ``end_id`` after each, into ``out_dir``.

    Returns the manifest ``(part, path, n_docs, n_ids, id_bytes, base)``, also
    saved as ``out_dir/manifest``. Null texts are empty; rows that repeat an id
    lie side by side; rows without an id come first and keep a null id. Each
    attempt of a task writes files of its own, and only finished ones are named.
    """
    def write(batches):
        encoder, part = text_encoder(tokenizer_path), TaskContext.get().partitionId()
        stem = f"{out_dir}/{part:06d}-{uuid.uuid4().hex[:12]}"
        end, out, ids, ends, total = np.array([end_id], encoder.dtype).tobytes(), None, [], [0], 0
        for batch in batches:
            out = out or files.create(stem + ".bin")
            ids.append(batch.column(0).fill_null(NO_ID).to_numpy())
            for text in batch.column(1):
                tokens = encoder.encode(text.as_py())
                out.write(tokens.tobytes() + end)
                total += len(tokens) + 1
                ends.append(total)
        if out:
            out.close()
            with files.create(stem + ".idx") as index:
                index.write(np.concatenate([*ids, ends]).astype("<i8").tobytes())
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "path": [stem], "n_docs": [len(ends) - 1],
                 "n_ids": [total], "id_bytes": pa.array([encoder.dtype.itemsize], pa.int32())})

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    parts = save_stage(ordered.mapInArrow(write, PART_SCHEMA), f"{out_dir}/parts")
    # One row per file: the running total over parts gives each part's base.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return save_stage(parts.withColumn("base", F.coalesce(F.sum("n_ids").over(before), F.lit(0))),
                      f"{out_dir}/manifest")


def read_documents(manifest: DataFrame, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32[, ids])`` for every stored document.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers, and ``ids_crc32`` is their checksum.
    """
    names = ["doc_id", "start", "n_tokens", "ids_crc32"] + ["ids"] * with_ids

    def read(batches):
        for batch in batches:
            for path, count, width, base in zip(*(batch.column(i).to_pylist() for i in range(4))):
                with files.open_random(path + ".idx") as index, files.open_random(path + ".bin") as stored:
                    places = np.frombuffer(index.read(), "<i8")
                    doc_ids, offsets = places[:count], places[count:]
                    for at in range(0, count, 1000):
                        some = offsets[at:at + 1001]
                        stored.seek(int(some[0]) * width)
                        ids = np.frombuffer(stored.read(int(some[-1] - some[0]) * width), f"<u{width}")
                        wide = [ids[a:b].astype("<u4").tobytes()
                                for a, b in zip(some - some[0], some[1:] - some[0])]
                        columns = [pa.array(doc_ids[at:at + 1000], mask=doc_ids[at:at + 1000] == NO_ID),
                                   pa.array(some[:-1] + base), pa.array(np.diff(some)),
                                   pa.array([zlib.crc32(x) for x in wide], pa.int64())]
                        yield pa.RecordBatch.from_arrays(columns + [pa.array(wide)] * with_ids, names=names)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    files_apart = manifest.repartition(manifest.sparkSession.sparkContext.defaultParallelism * 4, "part")
    return files_apart.select("path", "n_docs", "id_bytes", "base").mapInArrow(read, schema)
