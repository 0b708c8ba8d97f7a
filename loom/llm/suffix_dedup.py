"""Repeated byte passages by a distributed merge sort of suffixes.

Sorting every suffix of a corpus would move each byte dozens of times. Here only
suffixes at anchors are sorted: places where the hash of the next ``ANCHOR``
bytes is the least within some window. Every window has one anchor that its
content alone decides, so equal windows meet at equal anchors.

Runs of documents drop anchors that occur once, sort the suffixes at the others
and send them front-coded: each one without the prefix it shares with the one
before. Loser trees merge the runs and carry the known common prefixes along, so
no byte of them is compared again. Among suffixes that agree on an anchor, each
window's first occurrence is found, and the runs learn which of theirs are later.

An anchor that very many places share would bring all their surroundings to one
task. Its windows are sent one by one instead, dealt by their own content.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loom.llm import files
from loom.llm.runs import answers, exchange, filled, read_runs, stage_documents
from loom.llm.sketch import Sketch, stir

ANCHOR = 32
_BATCH = 1 << 20
_COMMON = 1 << 12  # anchors at more places than this have their windows dealt one by one
_BASE = 0x9E3779B97F4A7C15


def _sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``size`` consecutive values."""
    span = 1
    while 2 * span <= size:
        values = pick(values[:-span], values[span:])
        span *= 2
    return pick(values[:len(values) - size + span], values[size - span:]) if size > span else values


def anchors(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of texts laid end to end: place, hash, and the first and last start of
    the windows that each one stands for. Every window inside a text has one anchor."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    nothing = np.empty(0, np.int64)
    if len(data) < window:
        return nothing, nothing.astype(np.uint64), nothing, nothing
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    hashes, span, power = data.astype(np.uint64) + np.uint64(1), 1, _BASE
    while span < ANCHOR:
        hashes = hashes[:-span] * np.uint64(power) + hashes[span:]
        span, power = 2 * span, power * power % (1 << 64)
    hashes = stir(hashes) | np.uint64(1)
    reach = window - ANCHOR  # places in a window after the first at which an anchor may lie
    least = _sliding(hashes, reach + 1, np.minimum)
    stop = np.repeat(ends, sizes)[:len(least)]
    least[np.arange(len(least)) + window > stop] = 0
    around = np.concatenate([np.zeros(reach, np.uint64), least, np.zeros(reach, np.uint64)])
    places = np.flatnonzero(hashes == _sliding(around, reach + 1, np.maximum))
    marks = hashes[places]
    text = np.searchsorted(ends, places, side="right")
    first = np.maximum(places - reach, (ends - sizes)[text])
    last = np.minimum(places, ends[text] - window)
    # A window belongs to its least hash, the leftmost of equal ones.
    for side in (-1, 1):
        open_ = np.arange(len(places))
        step = 0
        while len(open_):
            step += side
            open_ = open_[(open_ + step >= 0) & (open_ + step < len(places))]
            gap = np.abs(places[open_ + step] - places[open_])
            open_, gap = open_[gap <= reach], gap[gap <= reach]
            other, mine = marks[open_ + step], marks[open_]
            beaten = other <= mine if side < 0 else other < mine
            hit = open_[beaten]
            if side < 0:
                first[hit] = np.maximum(first[hit], places[hit + step] + 1)
            else:
                last[hit] = np.minimum(last[hit], places[hit + step] - reach - 1)
            open_ = open_[~beaten]
    return places, marks, first, last


def _text_batches(texts: list[bytes]) -> Iterator[tuple[int, int, list[bytes]]]:
    """``(first text, its place in the run, texts)`` for stretches of about a megabyte."""
    start, held, at = 0, 0, 0
    for i, text in enumerate(texts, 1):
        held += len(text)
        if held >= _BATCH or i == len(texts):
            yield start, at, texts[start:i]
            start, at, held = i, at + held, 0


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    size = min(len(a), len(b))
    differs = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differs.bit_length() + 7) // 8


def front_code(suffixes: list[bytes]) -> bytes:
    """Sorted suffixes (up to 255 bytes each) without the prefixes they share."""
    shared = [0, *map(shared_prefix, suffixes, suffixes[1:])][:len(suffixes)]
    tails = b"".join([s[n:] for s, n in zip(suffixes, shared)])
    return bytes(shared) + bytes(map(len, suffixes)) + tails


def front_decode(coded: bytes, start: int, count: int) -> Iterator[tuple[bytes, int]]:
    """The suffixes coded from ``start`` on, one by one, each with the length it shares with the one before."""
    sizes, at, last = start + count, start + 2 * count, b""
    for common, size in zip(coded[start:sizes], coded[sizes:at]):
        last = last[:common] + coded[at:at + size - common]
        at += size - common
        yield last, common


def merge_runs(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """Merge sorted runs: ``(run, suffix, prefix shared with the suffix before)``.

    A loser tree over the runs. Each waiting suffix knows the prefix it shares with
    the last winner; the longer one wins unseen, and equal ones are compared only
    from there on. Of each run, only the waiting suffix is held.
    """
    count = 1 << max(len(runs) - 1, 0).bit_length()
    over = (None, 0)
    heads: list[bytes | None] = [next(run, over)[0] for run in runs] + [None] * (count - len(runs))
    common, losers = [0] * count, [0] * count

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser learns what it shares with the winner."""
        x, y = heads[a], heads[b]
        if y is None or x is None:
            return (a, b) if y is None else (b, a)
        if common[a] != common[b]:
            return (a, b) if common[a] > common[b] else (b, a)
        known = common[a]
        met = shared_prefix(x, y, known)
        if x[met:met + 1] < y[met:met + 1] or x[met:] == y[met:] and a < b:
            common[b] = met
            return a, b
        common[a] = met
        return b, a

    winners = [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while heads[winner] is not None:
        yield winner, heads[winner], common[winner]
        heads[winner], common[winner] = next(runs[winner], over)
        node = (winner + count) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2


class _Slice:
    """What one run sent of a slice of suffixes; windows start out as first occurrences."""

    def __init__(self, payload: bytes):
        self.name, body = payload.split(b"\0", 1)
        self.alike, body = body[0], zlib.decompress(body[1:])
        count = int.from_bytes(body[:8], "little")
        self.facts = np.frombuffer(body[8:8 + 20 * count], "<i8,<i8,<i4")
        sizes = self.facts["f2"].astype(np.int64)
        self.left_at = np.cumsum(np.concatenate([[0], sizes >> 8])) + 8 + 20 * count
        self.flag_at = np.cumsum(np.concatenate([[0], sizes & 255]))
        self.body, self.read = body, 0
        self.first = bytearray(b"\1") * int(self.flag_at[-1])
        self.suffixes = front_decode(body, int(self.left_at[-1]), count)

    def next(self) -> int:
        self.read += 1
        return self.read - 1


def first_occurrences(payloads: list[bytes], window: int) -> Iterator[bytes]:
    """Merge one slice of all runs; tell each run which of its windows occur nowhere before.

    Each payload says how many equal first bytes make suffixes a group.
    """
    slices = [_Slice(payload) for payload in payloads]

    def settle(group: list[tuple[int, int, bytes]]) -> None:
        """Windows of suffixes that share an anchor: the earliest of equal ones is first."""
        seen: set[bytes] = set()
        places = []
        for run, i, suffix in group:
            mine = slices[run]
            doc, start, _ = mine.facts[i].item()
            places.append((doc, run, start, i, mine.body[mine.left_at[i]:mine.left_at[i + 1]] + suffix))
        places.sort()
        for _, run, _, i, text in places:
            mine = slices[run]
            for k, flag in enumerate(range(mine.flag_at[i], mine.flag_at[i + 1])):
                part = text[k:k + window]
                if part in seen:
                    mine.first[flag] = 0
                else:
                    seen.add(part)

    group: list[tuple[int, int, bytes]] = []
    for run, suffix, common in merge_runs([mine.suffixes for mine in slices]):
        if common < slices[0].alike:
            if len(group) > 1:
                settle(group)
            group = []
        group.append((run, slices[run].next(), suffix))
    if len(group) > 1:
        settle(group)
    for mine in slices:
        yield (mine.name + b"\0" + len(mine.first).to_bytes(8, "little")
               + np.packbits(np.frombuffer(mine.first, np.uint8)).tobytes())


def remove_repeated_passages(docs: DataFrame, work_dir: str, window: int = 100,
                             run_bytes: int = 1 << 23, carry: Sequence[str] = (), as_text: bool = False) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` without bytes that repeat earlier text.

    Texts are UTF-8 bytes. A byte is removed if it lies in a string of ``window``
    bytes that also starts earlier: in a document with a smaller id, or before in
    the same one. ``kept`` holds the other bytes, which may cut a character; with
    ``as_text`` it is a string, without the characters that were cut. ``n_spans`` counts the stretches removed. Null texts are empty. Rows without an
    id come last; rows that repeat an id count in some fixed order. The columns
    ``carry`` follow each row's result, others are ignored. ``window`` is between
    ``2 * ANCHOR`` and 128. Intermediate tables go under ``work_dir``.
    """
    staged = stage_documents(docs, f"{work_dir}/documents", run_bytes, carry)
    slices = max(1, staged.n_bytes // (2 * run_bytes))
    sketch = Sketch.sized(2 * staged.n_bytes // (window - ANCHOR), slices, limits=(1, _COMMON))

    def scan(run):
        return [(first, at, texts, anchors(texts, window)) for first, at, texts in _text_batches(run.texts)]

    exchange(staged,
             lambda run: sketch.send(np.concatenate([found[1] for _, _, _, found in scan(run)])),
             sketch.merge, f"{work_dir}/anchors", sketch.depth * slices)

    def suffixes(run):
        scanned = scan(run)
        passed = sketch.limits_passed(np.concatenate([s[3][1] for s in scanned]), answers(f"{work_dir}/anchors", run))
        known: set[tuple[bytes, int]] = set()
        entries, owners, starts, counts, homes, where = [], [], [], [], [], []
        copies, copied = [], []  # later copies within the run: place and number of windows
        done = 0

        def add(key, doc, start, count, home, place):
            if key in known:
                copies.append(place)
                copied.append(count)
                return
            known.add(key)
            entries.append(key)
            owners.append(doc)
            starts.append(start)
            counts.append(count)
            homes.append(home)
            where.append(place)

        dealt: set[tuple[bytes, int]] = set()
        for first_text, at, texts, (places, marks, first, last) in scanned:
            limits = passed[done:done + len(places)]
            use = np.flatnonzero((limits > 0) & (first <= last))
            done += len(places)
            data = b"".join(texts)
            begins = np.cumsum([0, *map(len, texts)])
            text = np.searchsorted(begins, places[use], side="right") - 1
            for place, a, b, doc, start, home, common in zip(
                    places[use].tolist(), first[use].tolist(), last[use].tolist(),
                    run.ids[first_text + text].tolist(), (first[use] - begins[text]).tolist(),
                    (marks[use] % np.uint64(slices)).tolist(), (limits[use] > 1).tolist()):
                key = (data[a:b + window], place - a)
                if not common:
                    add(key, doc, start, b - a + 1, home, at + a)
                elif key in dealt:
                    copies.append(at + a)
                    copied.append(b - a + 1)
                else:
                    dealt.add(key)
                    for i in range(b - a + 1):
                        single = key[0][i:i + window]
                        add((single, 0), doc, start + i, 1, slices + zlib.crc32(single) % slices, at + a + i)
        order = sorted(range(len(entries)), key=lambda e: (homes[e], entries[e][0][entries[e][1]:]))
        # Where the windows are stays behind in a file; each slice carries its name.
        name = f"{work_dir}/places/{run.number}-{uuid.uuid4().hex[:12]}"
        with files.create(name) as out:
            out.write(len(copies).to_bytes(8, "little") + np.array(copies, "<u4").tobytes() + bytes(copied)
                      + np.array([where[e] for e in order], "<u4").tobytes() + bytes([counts[e] for e in order]))
        cuts = np.searchsorted(np.array(homes, np.int64)[order], np.arange(2 * slices + 1))
        for part in filled(cuts):
            mine = order[cuts[part]:cuts[part + 1]]
            facts = np.array([(owners[e], starts[e], entries[e][1] << 8 | counts[e]) for e in mine], "<i8,<i8,<i4")
            body = (len(mine).to_bytes(8, "little") + facts.tobytes()
                    + b"".join([entries[e][0][:entries[e][1]] for e in mine])
                    + front_code([entries[e][0][entries[e][1]:] for e in mine]))
            yield part, name.encode() + b"\0" + bytes([ANCHOR if part < slices else window]) + zlib.compress(body, 1)

    exchange(staged, suffixes, lambda p: first_occurrences(p, window), f"{work_dir}/first",
             2 * slices)

    def clean(batches):
        for run in read_runs(batches):
            ends = np.cumsum([0, *map(len, run.texts)])
            change = np.zeros(ends[-1] + 1, np.int32)
            replies = [reply.split(b"\0", 1) for _, reply in answers(f"{work_dir}/first", run)]
            with files.open_random(replies[0][0].decode()) as stored:
                raw = stored.read()
            size = int.from_bytes(raw[:8], "little")
            copies = np.frombuffer(raw[8:8 + 4 * size], "<u4").astype(np.int64)
            copied = np.frombuffer(raw[8 + 4 * size:8 + 5 * size], np.uint8)
            rest = raw[8 + 5 * size:]
            where = np.frombuffer(rest[:len(rest) // 5 * 4], "<u4").astype(np.int64)
            ends_of = np.cumsum(np.frombuffer(rest[len(rest) // 5 * 4:], np.uint8), dtype=np.int64)
            is_first = np.concatenate([
                np.unpackbits(np.frombuffer(bits[8:], np.uint8), count=int.from_bytes(bits[:8], "little"))
                for _, bits in replies])
            # Later copies within the run go whole; of the first one, the windows that stand earlier elsewhere.
            np.add.at(change, copies, 1)
            np.add.at(change, copies + copied - 1 + window, -1)
            for first in range(0, len(is_first), _BATCH):
                later = np.flatnonzero(is_first[first:first + _BATCH] == 0) + first
                entry = np.searchsorted(ends_of, later, side="right")
                later += where[entry] - np.where(entry, ends_of[entry - 1], 0)
                np.add.at(change, later, 1)
                np.add.at(change, later + window, -1)
            gone = np.cumsum(change[:-1], out=change[:-1]) > 0
            del change
            for at in range(0, len(run.texts), 1000):
                rows = []
                for text, a, b in zip(run.texts[at:at + 1000], ends[at:], ends[at + 1:]):
                    mine = gone[a:b]
                    removed = int(mine.sum())
                    kept = np.frombuffer(text, np.uint8)[~mine].tobytes() if removed else text
                    rows.append((kept.decode(errors="ignore") if as_text else kept, len(text), removed,
                                 int(np.diff(mine, prepend=False)[mine].sum())))
                kept, n_bytes, n_removed, n_spans = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [run.rows.column(0).slice(at, 1000), pa.array(kept, pa.string() if as_text else pa.binary()),
                     pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()),
                     *(column.slice(at, 1000) for column in run.rows.columns[2:])],
                    names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans", *carry])

    kind = "string" if as_text else "binary"
    result = StructType.fromDDL(f"doc_id long, kept {kind}, n_bytes long, n_removed long, n_spans long")
    return staged.dealt().mapInArrow(clean, StructType([*result, *docs.select(*carry).schema]))
