"""NumPy building blocks for code that runs inside tasks."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_FACTOR = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_FACTOR = np.uint64(0x94D049BB133111EB)

COMPARISON_BATCH_SIZE = 1 << 14


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values = (values ^ (values >> 27)) * _SECOND_FACTOR
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of runs of these lengths, the number of its run and its place in that run."""
    runs = np.repeat(np.arange(len(lengths)), lengths)
    return runs, np.arange(len(runs)) - lengths_to_offsets(lengths)[runs]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and where the last one ends."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """A stable ``argsort``, several times faster, for integers that leave room in 63 bits for their own index."""
    bits = len(keys).bit_length()
    return np.sort(keys.astype(np.int64) << bits | np.arange(len(keys))) & (
        (1 << bits) - 1
    )


def sliding_window_extrema(
    pick: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """The minimum or maximum of every ``width`` values in a row."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = pick(values[:-step], values[step:])
        covered = covered + step
    return values


def common_extension_lengths(
    text: np.ndarray,
    ours: np.ndarray,
    theirs: np.ndarray,
    step: int = 1,
    limit: int = 0,
) -> np.ndarray:
    """For how many symbols, up to any ``limit``, the text is the same from each two different positions on.

    The text's last symbol must be unique. It also ends a comparison that goes backwards, with ``step`` -1.
    """
    lengths = np.zeros(len(ours), np.int64)
    going = np.arange(len(ours))
    done = 0
    limit = limit or len(text)
    while len(going) and done < limit:
        width = min(
            max(min(done, COMPARISON_BATCH_SIZE // len(going)), 1), limit - done
        )
        ahead = step * np.arange(done, done + width)[:, None]
        same = text.take(ours[going] + ahead, mode="wrap") == text.take(
            theirs[going] + ahead, mode="wrap"
        )
        throughout, done = same.all(axis=0), done + width
        if width > 1:
            lengths[going] += same.argmin(axis=0)
        going = going[throughout]
        lengths[going] = done
    return lengths


class RangeMinimumTable:
    """The least of any range of values in constant time, from the minima of all ranges of each power of two."""

    def __init__(self, values: np.ndarray) -> None:
        self._table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        self._table[0] = values
        for level, (shorter, longer) in enumerate(pairwise(self._table)):
            count = len(values) - (2 << level) + 1
            np.minimum(
                shorter[:count], shorter[1 << level :][:count], out=longer[:count]
            )

    def between(self, firsts: np.ndarray, lasts: np.ndarray | int) -> np.ndarray:
        """The least value from each first place up to and including its last."""
        # The exponent of a double is the floor of its binary logarithm.
        levels = ((lasts - firsts + 1).astype(np.float64).view(np.int64) >> 52) - 1023
        rows = levels * self._table.shape[1]
        return np.minimum(
            self._table.take(rows + firsts),
            self._table.take(rows + lasts + 1 - (1 << levels)),
        )


class KeyTable:
    """A small set of well-mixed 64-bit keys, for looking up many values of which few are in it."""

    FILTER_BITS = 18

    def __init__(self, keys: np.ndarray) -> None:
        self.keys = np.unique(np.asarray(keys, np.uint64))
        self._may_hold = np.zeros(1 << self.FILTER_BITS, bool)
        self._may_hold[self._slots(self.keys)] = True

    def _slots(self, values: np.ndarray) -> np.ndarray:
        return (values >> (64 - self.FILTER_BITS)).view(np.int64)

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The positions of the ``values`` that are keys, and each one's place in ``keys``."""
        positions = np.flatnonzero(self._may_hold[self._slots(values)])
        places = np.searchsorted(self.keys, values[positions]).clip(
            max=len(self.keys) - 1
        )
        held = self.keys[places] == values[positions]
        return positions[held], places[held]

    def holds(self, values: np.ndarray) -> np.ndarray:
        held = np.zeros(len(values), bool)
        held[self.find(values)[0]] = True
        return held
