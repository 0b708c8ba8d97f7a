"""Cost-balanced packing of tokenised documents into training sequences.

A sequence costs what its attention costs: a linear part for each token and a
quadratic part for each document piece in it. Documents are taken in descending
length and go to the cheapest sequence that still has room, so that sequences
take about equally long to train on.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loom.llm.byte_bpe import text_encoder

PIECE_SCHEMA = ("doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long")


def sequence_sizes(n_tokens: int, limit: int) -> np.ndarray:
    """Room for exactly ``n_tokens``: sequences of ``limit``, then falling powers of two."""
    rest = n_tokens % limit
    tail = [1 << bit for bit in reversed(range(rest.bit_length())) if rest >> bit & 1]
    return np.array([limit] * (n_tokens // limit) + tail, np.int64)


def balance(lengths: np.ndarray, limit: int, quadratic: float) -> tuple[list[tuple[int, ...]], int]:
    """Place documents of these lengths: ``(document, start, length, sequence, offset)`` each piece.

    Sequences are filled to the last token. A document is cut where it is longer
    than a sequence, or where no sequence has room for all of it. Also returns
    the number of sequences.
    """
    placed, pending = [], []
    full = 0
    for doc, length in enumerate(lengths.tolist()):
        whole = length // limit
        placed += [(doc, k * limit, limit, full + k, 0) for k in range(whole)]
        full += whole
        if length % limit:
            pending.append((-(length % limit), doc, whole * limit))
    heapq.heapify(pending)
    sizes = sequence_sizes(-sum(p[0] for p in pending), limit)
    room, cost = sizes.copy(), np.zeros(len(sizes))
    while pending:
        length, doc, start = heapq.heappop(pending)
        length = -length
        fits = room >= length
        if fits.any():
            best, part = int(np.where(fits, cost, np.inf).argmin()), length
        else:
            best = int(np.where(room > 0, cost, np.inf).argmin())
            part = int(room[best])
            heapq.heappush(pending, (part - length, doc, start + part))
        placed.append((doc, start, part, full + best, int(sizes[best] - room[best])))
        room[best] -= part
        cost[best] += part + quadratic * part * part
    return placed, full + len(sizes)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, limit: int = 2048,
                   quadratic: float = 1 / 2048, group_sequences: int = 1024) -> DataFrame:
    """Pack every text of ``docs (doc_id, text)``, each followed by ``end_id``.

    One row per piece: ``tokens`` (little-endian unsigned 32-bit ids) are the
    document's ids from ``start`` on, and lie in ``sequence_id`` from ``offset``
    on. ``quadratic`` weighs the squared piece length against the linear cost.
    Documents are balanced in groups of about ``group_sequences`` sequences as
    they are read, without a shuffle; each group ends in a few shorter sequences
    whose lengths are powers of two, so nothing is padded. ``limit`` may be any
    length. Null texts are empty (their end id alone); rows with a null or
    repeated id are documents of their own; other columns are ignored.
    """
    def pack(batches):
        encoder, sequence = text_encoder(tokenizer_path), None

        def flush(ids, tokens):
            nonlocal sequence
            placed, used = balance(np.array([len(t) for t in tokens]), limit, quadratic)
            for at in range(0, len(placed), 5000):
                doc, start, length, seq, offset = zip(*placed[at:at + 5000])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([ids[d] for d in doc], pa.int64()), "start": pa.array(start, pa.int64()),
                    "tokens": [tokens[d][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length)],
                    "doc_tokens": pa.array([len(tokens[d]) for d in doc], pa.int64()),
                    "sequence_id": pa.array([sequence + s for s in seq], pa.int64()),
                    "offset": pa.array(offset, pa.int64())})
            sequence += used

        ids, tokens, held = [], [], 0
        for batch in batches:
            if sequence is None and len(batch):
                sequence = batch.column(2)[0].as_py() << 40
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(np.append(encoder.encode(text.as_py()), np.array(end_id, encoder.dtype)))
                held += len(tokens[-1])
                if held >= group_sequences * limit:
                    yield from flush(ids, tokens)
                    ids, tokens, held = [], [], 0
        if ids:
            yield from flush(ids, tokens)

    # Numbers start from the partition that was read; the task may hold several of these.
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.spark_partition_id().cast("long").alias("part"))
    return rows.mapInArrow(pack, PIECE_SCHEMA)
