"""Repeated word windows, found by exact grouping behind a count-min sketch.

Every run of documents sketches its windows. The sketches are merged slice by
slice; a merged counter is never less than the true count, so a window it puts at
one occurs once, and only the others are grouped by their words. A word goes if
some window over it stands earlier in the corpus as well.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from loom.llm import files
from loom.llm.runs import answers, exchange, filled, read_runs, stage_documents
from loom.llm.sketch import Sketch, stir

_MIX = np.uint64(0x9E3779B97F4A7C15)


def window_hashes(words: list[bytes], size: int) -> np.ndarray:
    """One 64-bit hash for each ``size`` consecutive words."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    level = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    total, taken, span = None, 0, 1
    while True:
        if size & span:
            total = level if total is None else stir(
                total[:len(level) - taken] * _MIX + level[taken:taken + len(total)])
            taken += span
        span *= 2
        if span > size:
            return total[:len(words) - size + 1]
        level = stir(level[:-(span // 2)] * _MIX + level[span // 2:])


def _run_hashes(run, size: int) -> tuple[np.ndarray, np.ndarray]:
    """All window hashes of a run, and how many words each text has. Words are held for one text at a time."""
    hashes, counts = [np.empty(0, np.uint64)], []
    for text in run.texts:
        words = text.split()
        counts.append(len(words))
        hashes.append(window_hashes(words, size))
    return np.concatenate(hashes), np.array(counts)


def first_owners(payloads: list[bytes]):
    """Of equal keys from all runs, mark the one with the least document id (then the first run)."""
    parts = [np.frombuffer(p, "<u8").reshape(3, -1) for p in payloads]
    keys = np.concatenate(parts, axis=1)
    order = np.lexsort((keys[2], keys[1], keys[0]))
    high, low = keys[0][order], keys[1][order]
    first = np.ones(len(order), bool)
    first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    owner = np.empty(len(order), bool)
    owner[order] = first
    at = 0
    for part in parts:
        yield np.packbits(owner[at:at + part.shape[1]]).tobytes()
        at += part.shape[1]


def remove_repeated_windows(docs: DataFrame, work_dir: str, window_words: int = 20,
                            run_bytes: int = 1 << 24) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` without words that repeat earlier text.

    Words are cut at ASCII white space. A word is removed if it lies in a window of
    ``window_words`` words that also starts earlier: in a document with a smaller
    id, or before in the same one. ``text`` holds the other words, joined by one
    space. Null texts are empty. Rows without an id come last; rows that repeat an
    id count in some fixed order. Other columns are ignored. Windows are compared
    by 128-bit hashes of their words; intermediate tables go under ``work_dir``.
    """
    staged = stage_documents(docs, f"{work_dir}/documents", run_bytes)
    slices = max(1, staged.n_bytes // (2 * run_bytes))
    sketch = Sketch.sized(staged.n_bytes // 6, slices)  # a word and its space take about six bytes

    exchange(staged, lambda run: sketch.send(_run_hashes(run, window_words)[0]), sketch.merge, f"{work_dir}/sketch",
             sketch.depth * slices)

    def keys(run):
        hashes, counts = _run_hashes(run, window_words)
        repeated = sketch.limits_passed(hashes, answers(f"{work_dir}/sketch", run)) > 0
        digest, join = xxhash.xxh3_128_digest, b" ".join
        raw, places, owner, done, at = bytearray(), [np.empty(0, np.int64)], [np.empty(0, np.int64)], 0, 0
        for number, (text, count) in enumerate(zip(run.texts, counts.tolist())):
            windows = max(count - window_words + 1, 0)
            mine = np.flatnonzero(repeated[done:done + windows])
            if len(mine):
                words = text.split()
                for i in mine.tolist():
                    raw += digest(join(words[i:i + window_words]))
                places.append(mine + at)
                owner.append(np.full(len(mine), number))
            done, at = done + windows, at + count
        places, owner = np.concatenate(places), np.concatenate(owner)
        high, low = np.frombuffer(raw, "<u8").reshape(-1, 2).T
        order = np.lexsort((places, low, high))
        high, low, places, owner = high[order], low[order], places[order], owner[order]
        fresh = np.ones(len(order), bool)
        fresh[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        # Where the windows are stays behind in a file; each slice carries its name.
        name = f"{work_dir}/places/{run.number}-{uuid.uuid4().hex[:12]}"
        with files.create(name) as out:
            out.write(places.astype("<u4").tobytes() + np.packbits(fresh).tobytes())
        # With the sign bit turned, unsigned numbers sort like the ids.
        owners = run.ids[owner[fresh]].view(np.uint64) ^ np.uint64(1 << 63)
        entries = np.stack([high[fresh], low[fresh], owners])
        cuts = np.searchsorted(entries[0], np.array([(i << 64) // slices for i in range(slices)], np.uint64))
        cuts = np.append(cuts, entries.shape[1])
        for part in filled(cuts):
            yield part, name.encode() + b"\0" + entries[:, cuts[part]:cuts[part + 1]].tobytes()

    def own(payloads):
        names, bodies = zip(*(p.split(b"\0", 1) for p in payloads))
        for name, body, reply in zip(names, bodies, first_owners(list(bodies))):
            yield name + b"\0" + (len(body) // 24).to_bytes(8, "little") + reply

    exchange(staged, keys, own, f"{work_dir}/owners", slices)

    def clean(batches):
        for run in read_runs(batches):
            counts = [len(text.split()) for text in run.texts]
            change = np.zeros(sum(counts) + 1, np.int32)
            bits = []
            for _, reply in answers(f"{work_dir}/owners", run):
                name, body = reply.split(b"\0", 1)
                bits.append(np.unpackbits(np.frombuffer(body[8:], np.uint8), count=int.from_bytes(body[:8], "little")))
            with files.open_random(name.decode()) as stored:
                raw = stored.read()
            count = len(raw) * 8 // 33
            places = np.frombuffer(raw[:4 * count], "<u4").astype(np.int64)
            fresh = np.unpackbits(np.frombuffer(raw[4 * count:], np.uint8), count=count).astype(bool)
            stays = np.zeros(count, bool)
            stays[fresh] = np.concatenate(bits).astype(bool)
            later = places[~stays]
            np.add.at(change, later, 1)
            np.add.at(change, later + window_words, -1)
            gone = np.cumsum(change[:-1]) > 0
            at = 0
            for first in range(0, len(counts), 1000):
                rows = []
                for text, count in zip(run.texts[first:first + 1000], counts[first:first + 1000]):
                    flags, words = gone[at:at + count], text.split()
                    at += count
                    kept = [w for w, drop in zip(words, flags.tolist()) if not drop] if flags.any() else words
                    rows.append((b" ".join(kept).decode(), count, count - len(kept)))
                text, count, removed = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [run.rows.column(0).slice(first, 1000), pa.array(text, pa.string()),
                     pa.array(count, pa.int64()), pa.array(removed, pa.int64())],
                    names=["doc_id", "text", "n_words", "n_removed"])

    return staged.dealt().mapInArrow(clean, "doc_id long, text string, n_words long, n_removed long")
