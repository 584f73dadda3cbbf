"""Disk-backed arrays and a priority queue for tasks whose data does not fit in memory.

Data is stored in anonymous temporary files in the executor's local spill directories, which are deleted when
their objects are garbage collected. No other task reads them, so a retried task simply recreates them.
"""

from __future__ import annotations

import os
import tempfile
import weakref
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np


class SpillArray:
    """A disk-backed array of rows of the given ``shape``, written sequentially and read in blocks or memory-mapped."""

    def __init__(self, dtype: np.dtype, shape: tuple[int, ...] = ()) -> None:
        self.dtype = np.dtype(dtype)
        self._shape = shape
        self._length = 0
        self._row_bytes = self.dtype.itemsize * int(np.prod(shape))
        local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
        self._file = tempfile.TemporaryFile(
            dir=local_dirs[os.getpid() % len(local_dirs)] or None
        )
        weakref.finalize(self, self._file.close)

    def __len__(self) -> int:
        return self._length

    def append(self, rows: np.ndarray) -> range:
        """Append rows and return their index range."""
        self._file.seek(self._length * self._row_bytes)
        self._file.write(np.ascontiguousarray(rows, self.dtype))
        self._length += len(rows)
        return range(self._length - len(rows), self._length)

    def blocks(
        self, block_size: int, row_range: range | None = None, backward: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield the rows in ``row_range`` (all by default) in blocks of at most ``block_size``."""
        row_range = range(self._length) if row_range is None else row_range
        for start in (
            reversed(row_range[::block_size]) if backward else row_range[::block_size]
        ):
            block = np.empty(
                (min(block_size, row_range.stop - start), *self._shape), self.dtype
            )
            self._file.seek(start * self._row_bytes)
            self._file.readinto(block)
            yield block[::-1] if backward else block

    def mapped(self, length: int | None = None) -> np.ndarray:
        """Return the rows as a memory-mapped array, zero-padded to ``length``."""
        self._file.flush()
        return np.asarray(
            np.memmap(
                self._file,
                self.dtype,
                "r+",
                shape=(length or self._length, *self._shape),
            )
        )


class SpillQueue:
    """A priority queue of tuples, keyed by their first element, that keeps about ``capacity`` of them in memory.

    ``bounds`` range-partitions the keys into *buckets*, which are popped one at a time in ascending order.
    Each bucket is a FIFO queue whose older entries spill to disk, so tuples with equal keys keep their
    insertion order. Keys beyond the last bucket are never returned.
    """

    def __init__(
        self, bounds: np.ndarray, dtype: np.dtype, width: int, capacity: int
    ) -> None:
        self._bounds = bounds
        self._capacity = capacity
        self._in_memory = 0
        self._tape = SpillArray(dtype, (width,))
        self._nothing = np.empty((0, width), dtype)
        self._held: dict[int, list[np.ndarray]] = defaultdict(list)
        self._spilled: dict[int, list[range]] = defaultdict(list)

    def size(self, bucket: int) -> int:
        return sum(
            map(len, chain(self._spilled.get(bucket, ()), self._held.get(bucket, ())))
        )

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must already be sorted by key."""
        offsets = np.searchsorted(tuples[:, 0], self._bounds)
        for bucket in np.flatnonzero(np.diff(offsets)).tolist():
            self._held[bucket].append(
                tuples[offsets[bucket] : offsets[bucket + 1]].copy()
            )
        self._in_memory += offsets[-1] - offsets[0]
        if self._in_memory > self._capacity:
            for bucket, chunks in self._held.items():
                self._spilled[bucket].append(self._tape.append(np.concatenate(chunks)))
            self._held.clear()
            self._in_memory = 0

    def pop_blocks(self, bucket: int, block_size: int) -> Iterator[np.ndarray]:
        """Drain a bucket in blocks of about ``block_size`` tuples. Tuples pushed later are left for the next call."""
        spilled = self._spilled.pop(bucket, [])
        buffered = self._held.pop(bucket, [])
        self._in_memory -= sum(map(len, buffered))
        chunks, count = [], 0
        for chunk in chain(
            *(self._tape.blocks(block_size, row_range) for row_range in spilled),
            buffered,
        ):
            chunks.append(chunk)
            if (count := count + len(chunk)) >= block_size:
                yield np.concatenate(chunks)
                chunks, count = [], 0
        if chunks:
            yield np.concatenate(chunks)

    def pop(self, bucket: int) -> np.ndarray:
        """Remove and return a bucket's tuples in insertion order. The bucket must fit in memory."""
        return next(self.pop_blocks(bucket, max(self.size(bucket), 1)), self._nothing)
