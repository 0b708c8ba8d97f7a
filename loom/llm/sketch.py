"""A count-min sketch in slices, built from runs and merged without the driver.

Each row of the sketch has ``width`` cells. A run sends its occupied cells, and
how often it filled those that it filled more than once; merged counters are never
below the true counts, so what they put at one is unique. Runs learn which of a few
limits their cells are above.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from loom.llm.runs import filled, pack, unpack

_MIX = np.uint64(0x9E3779B97F4A7C15)


def stir(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(31))) * _MIX
    return x ^ (x >> np.uint64(29))


@dataclass(frozen=True)
class Sketch:
    slices: int
    slice_width: int
    depth: int = 2
    limits: tuple[int, ...] = (1,)  # ascending; counters stop right above the last

    @classmethod
    def sized(cls, expected: int, slices: int, cells_per_value: int = 6, depth: int = 2,
              limits: tuple[int, ...] = (1,)) -> Sketch:
        return cls(slices, max(1 << 12, -(-expected * cells_per_value // slices)), depth, limits)

    def _cells(self, hashes: np.ndarray, row: int) -> np.ndarray:
        return stir(hashes + np.uint64(row + 1)) % np.uint64(self.slices * self.slice_width)

    def _cuts(self, cells: np.ndarray) -> np.ndarray:
        return np.searchsorted(cells, np.arange(self.slices + 1, dtype=np.uint64) * np.uint64(self.slice_width))

    def send(self, hashes: np.ndarray) -> Iterator[tuple[int, bytes]]:
        """The sketch of one run, as ``(slice, payload)``."""
        for row in range(self.depth):
            cells = np.sort(self._cells(hashes, row))
            fresh = np.flatnonzero(np.diff(cells, prepend=~np.uint64(0)))
            times = np.minimum(np.diff(fresh, append=len(cells)), self.limits[-1] + 1)
            again = times > 1
            cells = cells[fresh]
            cuts = self._cuts(cells)
            for part in filled(cuts):
                a, b = cuts[part:part + 2]
                packed = pack(cells[a:b] - np.uint64(part * self.slice_width)) if b > a else b""
                yield (row * self.slices + part, len(packed).to_bytes(8, "little") + packed
                       + np.packbits(again[a:b]).tobytes()
                       + zlib.compress(times[a:b][again[a:b]].astype("<u4").tobytes(), 1))

    def merge(self, payloads: list[bytes]) -> Iterator[bytes]:
        """Add up one slice of all runs; tell each run which of its cells are above each limit."""
        most = self.limits[-1] + 1
        counts = np.zeros(self.slice_width, np.min_scalar_type(2 * most))
        cells = []
        for payload in payloads:
            size = int.from_bytes(payload[:8], "little")
            mine = unpack(payload[8:8 + size]) if size else np.empty(0, np.uint64)
            rest = 8 + size + -(-len(mine) // 8)
            times = np.ones(len(mine), counts.dtype)
            again = np.unpackbits(np.frombuffer(payload[8 + size:rest], np.uint8), count=len(mine)).astype(bool)
            times[again] = np.frombuffer(zlib.decompress(payload[rest:]), "<u4")
            counts[mine] = np.minimum(counts[mine] + times, most)
            cells.append(mine)
        for mine in cells:
            yield b"".join([np.packbits(counts[mine] > limit).tobytes() for limit in self.limits])

    def limits_passed(self, hashes: np.ndarray, replies: list[tuple[int, bytes]]) -> np.ndarray:
        """How many of the limits each value of a run is above in every row of the merged sketch."""
        answered = dict(replies)
        found = np.full(len(hashes), len(self.limits), np.uint8)
        for row in range(self.depth):
            cells, inverse = np.unique(self._cells(hashes, row), return_inverse=True)
            cuts = self._cuts(cells)
            passed = [np.unpackbits(np.frombuffer(answered[row * self.slices + part], np.uint8)
                                    .reshape(len(self.limits), -1), axis=1, count=cuts[part + 1] - cuts[part])
                      .sum(axis=0, dtype=np.uint8) for part in filled(cuts) if cuts[part + 1] > cuts[part]]
            passed.append(np.empty(0, np.uint8))
            found = np.minimum(found, np.concatenate(passed)[inverse])
        return found
