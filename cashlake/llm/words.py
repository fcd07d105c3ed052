"""Vectorised handling of words in Arrow string columns.

A text column is taken apart in windows of whole documents, some hundred kilobytes at a time. Words
are spans of the window's UTF-8 bytes with a 64-bit hash each, so that repeated words can be
recognised, and worked on once, without making a Python string for each of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken apart about so many bytes at a time; arrays made from them are up to 30 times as large.
WINDOW_BYTES = 1 << 18
#: Space and the control characters from tab to carriage return.
WHITE_SPACE = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


#: For indexing by bytes: A to Z become a to z.
LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit ``values`` over the whole word (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = _powers(_BASE, WINDOW_BYTES + 1)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), WINDOW_BYTES + 1)


@dataclass
class TextWindow:
    """Whole documents of one batch: ``first`` is the batch row of the first one, ``data``
    their bytes, ``bounds`` where each begins in ``data``, and the end of the last one."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.bounds) - 1


def text_windows(column: pa.Array, window_bytes: int = WINDOW_BYTES) -> Iterator[TextWindow]:
    """Cut a string column into windows of about ``window_bytes``; null counts as empty. A
    longer document gets a window of its own."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + window_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextWindow(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def split_words(window: TextWindow, separators: Sequence[int] = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of every run of bytes other than ``separators``."""
    space = np.zeros(256, bool)
    space[list(separators)] = True
    solid = ~space[window.data]
    before = np.zeros(len(solid), bool)
    before[1:] = solid[:-1]
    cuts = window.bounds[:-1][window.bounds[:-1] < len(solid)]
    before[cuts] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.zeros(len(solid), bool)
    after[:-1] = solid[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    return starts, ends, rows_of(window, starts)


def rows_of(window: TextWindow, starts: np.ndarray) -> np.ndarray:
    """Row within the window of each (ascending) byte position."""
    counts = np.diff(np.searchsorted(starts, window.bounds))
    return np.repeat(np.arange(window.rows), counts)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of ``data``; equal bytes have equal hashes wherever they
    stand. Spans are ascending and don't overlap. They are hashed about a window at a time."""
    out = np.zeros(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        base = int(starts[k])
        stop = max(int(np.searchsorted(ends, base + WINDOW_BYTES, side="right")), k + 1)
        size = int(ends[stop - 1]) - base
        powers, inverses = _POWERS, _INVERSES
        if size > WINDOW_BYTES:  # one very long span
            powers, inverses = _powers(_BASE, size), np.ones(1, np.uint64)
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:base + size]] * powers[:size], out=sums[1:])
        a, b = starts[k:stop] - base, ends[k:stop] - base
        out[k:stop] = mix64((sums[b] - sums[a]) * inverses[a] + (b - a).astype(np.uint64))
        k = stop
    return out


class Memo:
    """Numbers distinct hashes from 1, up to about ``limit`` of them; forgets all when full.

    ``slots`` calls ``learn`` with the positions of hashes not seen before, in the order in
    which they get their numbers, so that the owner can store one result for each number.
    """

    def __init__(self, limit: int, learn: Callable[[np.ndarray], None], forget: Callable[[], None]):
        self.limit, self.learn, self.forget = limit, learn, forget
        self._clear(limit)

    def _clear(self, limit: int) -> None:
        self.size = 0
        self.keys = np.zeros(limit + 1, np.uint64)
        self.table = np.zeros(1 << (2 * limit).bit_length(), np.int32)
        self.mask = np.uint64(len(self.table) - 1)
        self.forget()

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & self.mask
        found = self.table[place]
        wrong = np.flatnonzero((found != 0) & (self.keys[found] != hashes))
        while wrong.size:
            place[wrong] = (place[wrong] + np.uint64(1)) & self.mask
            found[wrong] = self.table[place[wrong]]
            wrong = wrong[(found[wrong] != 0) & (self.keys[found[wrong]] != hashes[wrong])]
        return found

    def _insert(self, fresh: np.ndarray) -> None:
        numbers = np.arange(self.size + 1, self.size + 1 + len(fresh), dtype=np.int32)
        self.keys[numbers] = fresh
        place, left = fresh & self.mask, np.arange(len(fresh))
        while left.size:
            free = left[self.table[place[left]] == 0]
            self.table[place[free]] = numbers[free]
            left = left[self.table[place[left]] != numbers[left]]
            place[left] = (place[left] + np.uint64(1)) & self.mask
        self.size += len(fresh)

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash."""
        found = self._find(hashes)
        missing = np.flatnonzero(found == 0)
        if not missing.size:
            return found
        fresh, first = np.unique(hashes[missing], return_index=True)
        if self.size + len(fresh) > self.limit:
            self._clear(max(self.limit, len(np.unique(hashes))))
            missing = np.arange(len(hashes))
            fresh, first = np.unique(hashes, return_index=True)
        self.learn(missing[first])
        self._insert(fresh)
        found[missing] = self._find(hashes[missing])
        return found
