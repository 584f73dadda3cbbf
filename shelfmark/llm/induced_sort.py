"""Build a shard's suffix and LCP arrays by external-memory induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is *L-type* if it sorts after the next suffix and *S-type* otherwise. An *LMS* (leftmost S-type)
suffix is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an ascending pass over
the alphabet induces the order of the L-type suffixes, and a descending pass that of the S-type suffixes.
Each suffix popped from the priority queue pushes its predecessor in the text, as a tuple of first symbol,
position, and longest common prefix (LCP) with the previous entry in the queue.

Running the same two passes on unsorted LMS suffixes sorts and names the LMS substrings. The names form a
reduced text of at most half the length, which is sorted recursively to get the LMS order and LCP values.

Only a few blocks of tuples are held in memory, regardless of shard size. Tuples are streamed through spill
files; each recursion level's text and LMS positions are memory-mapped for random access.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush
from itertools import chain, pairwise

import numpy as np

from shelfmark.llm.arrays import (
    RangeMinimumTable,
    common_extension_lengths,
    is_run_start,
    stable_argsort,
)
from shelfmark.llm.spill import SpillQueue, SpillArray

# Approximate memory per tuple in a block, including derived arrays and its share of the queues.
BYTES_PER_TUPLE = 640
BLOCKS_PER_QUEUE = 4
# Each band has a fixed overhead, but larger bands induce more suffixes locally, one at a time.
# The costs balance when the band size is about this multiple of the square root of the level's text length.
BAND_FACTOR = 14
SHORT_PREFIX = 32

SYMBOL, POSITION, LCP = range(3)
# Sort order within a symbol: suffixes induced by earlier bands, then those induced locally, then seeds.
_QUEUED, _LOCAL, _SEED = range(3)


def sort_suffixes(
    chunks: Iterable[np.ndarray], memory_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the suffixes of a text given as byte chunks, and return them in blocks in descending order.

    Each block holds the suffix positions and each suffix's LCP with the previous one in that order.
    """
    block_size = max(memory_bytes // BYTES_PER_TUPLE, 1)
    text = SpillArray(np.int16)
    counts = np.zeros(256, np.int64)
    for chunk in chunks:
        for start in range(0, len(chunk), block_size):
            text.append(chunk[start : start + block_size].astype(np.int16) + 1)
            counts += np.bincount(chunk[start : start + block_size], minlength=256)
    text.append(np.zeros(1))
    samples = (
        np.searchsorted(
            np.cumsum(counts),
            np.arange(0, counts.sum(), _band_size(len(text), block_size)),
            "right",
        )
        + 1
    )
    level = _RecursionLevel(
        text.mapped(), _compute_band_bounds(samples, 257), block_size
    )
    return ((tuples[:, POSITION], tuples[:, LCP]) for tuples in level.sorted_suffixes())


def _band_size(length: int, block_size: int) -> int:
    return min(BAND_FACTOR * math.isqrt(length), max(block_size // 2, 1))


def _compute_band_bounds(samples: np.ndarray, alphabet_size: int) -> np.ndarray:
    """Compute band bounds from symbol quantiles, so that each band is either small or has a single symbol."""
    symbols, counts = np.unique(samples, return_counts=True)
    return np.unique(
        np.concatenate([[0, 1, alphabet_size], symbols, symbols[counts > 1] + 1])
    )


class _RecursionLevel:
    """A text of positive symbols ending in a 0 sentinel, with ``bounds`` partitioning its alphabet into bands."""

    def __init__(self, text: np.ndarray, bounds: np.ndarray, block_size: int) -> None:
        self.text = text
        self.bounds = bounds
        self.block = block_size
        self.dtype = np.int32 if len(text) < 1 << 28 else np.int64

    def queue(self, bounds: np.ndarray, width: int = 3) -> SpillQueue:
        return SpillQueue(bounds, self.dtype, width, BLOCKS_PER_QUEUE * self.block)

    def sorted_suffixes(self) -> Iterator[np.ndarray]:
        """Return the tuples of all suffixes except the sentinel, in descending order."""
        lms_positions = self._valleys()
        seeds = [self._tuples(np.array([len(self.text) - 1]), 0)]
        if len(lms_positions) > 1:
            reduced_suffixes = self._turned(
                self._reduced(lms_positions).sorted_suffixes()
            )
            seeds = chain(
                seeds, self._expanded(reduced_suffixes, lms_positions.mapped())
            )
        return (tuples for tuples, _ in self._induce(seeds))

    def _tuples(self, positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        return np.stack(
            np.broadcast_arrays(self.text.take(positions), positions, lcp),
            axis=1,
            dtype=self.dtype,
        )

    def _valleys(self) -> SpillArray:
        """Find the LMS positions, where symbols decrease and, after any repeats, increase. Includes the sentinel."""
        text = self.text
        lms_positions = SpillArray(self.dtype)
        run_starts = np.empty(0, np.int64)
        for start in range(1, len(text), self.block):
            chunk = text[start - 1 : start + self.block]
            run_starts = np.append(
                run_starts[-1:], start + np.flatnonzero(chunk[1:] != chunk[:-1])
            )
            is_descent = text[run_starts] < text[run_starts - 1]
            lms_positions.append(
                run_starts[:-1].compress(is_descent[:-1] & ~is_descent[1:])
            )
        lms_positions.append(np.array([len(text) - 1]))
        return lms_positions

    def _induce(
        self, seeds: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Induce all suffixes in descending order, with an S-type mask, from LMS blocks sorted by symbol."""
        l_type_blocks = (
            tuples.compress(is_induced, axis=0)
            for tuples, is_induced in _InductionPass(self, 1).run(seeds)
        )
        return _InductionPass(self, -1).run(self._turned(l_type_blocks))

    def _turned(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Reverse sorted tuples, negating the symbols and shifting each LCP to the other suffix of its pair."""
        buffer, carry = SpillArray(self.dtype, (3,)), 0
        for tuples in blocks:
            buffer.append(tuples)
        for tuples in buffer.blocks(self.block, backward=True):
            shifted_lcp = np.append(carry, tuples[:, LCP])
            yield np.stack(
                [-tuples[:, SYMBOL], tuples[:, POSITION], shifted_lcp[:-1]],
                axis=1,
                dtype=self.dtype,
            )
            carry = shifted_lcp[-1]

    def _reduced(self, lms_positions: SpillArray) -> _RecursionLevel:
        """Build the next recursion level, whose text replaces each LMS substring with its rank."""
        text = self.text
        length = len(self.text)
        sample_stride = _band_size(len(lms_positions), self.block)
        # Seeds with the same symbol get an effectively infinite LCP, which propagates to all equal LMS substrings.
        seeds = (
            self._tuples(chunk[stable_argsort(text.take(chunk))], length)
            for chunk in lms_positions.blocks(self.block)
        )
        position_bounds = np.arange(0, length + self.block, self.block)
        by_position = self.queue(position_bounds, 2)
        samples = []
        num_groups = 0
        last_group_id = 0
        last_name = len(lms_positions)
        next_rank = len(lms_positions) - 1
        for tuples, is_s_type in self._induce(seeds):
            group_ids = num_groups + np.cumsum(tuples[:, LCP] < length)
            rows = np.flatnonzero(
                is_s_type & (text.take(tuples[:, POSITION] - 1) > -tuples[:, SYMBOL])
            )
            num_groups = group_ids[-1]
            if len(rows):
                ranks = next_rank - np.arange(len(rows))
                positions = tuples[rows, POSITION]
                names = np.minimum.accumulate(
                    np.where(
                        np.diff(group_ids[rows], prepend=last_group_id),
                        ranks,
                        last_name,
                    )
                )
                name_pairs = np.stack([positions, names], axis=1, dtype=self.dtype)
                by_position.push(name_pairs.take(stable_argsort(positions), axis=0))
                samples.append(names[next_rank % sample_stride :: sample_stride].copy())
                last_group_id = group_ids[rows[-1]]
                last_name = names[-1]
                next_rank = next_rank - len(rows)

        reduced_text = SpillArray(self.dtype)
        for name_pairs in map(by_position.pop, range(len(position_bounds) - 1)):
            reduced_text.append(name_pairs[stable_argsort(name_pairs[:, 0]), 1])
        return _RecursionLevel(
            reduced_text.mapped(len(lms_positions)),
            _compute_band_bounds(np.concatenate(samples), len(lms_positions)),
            self.block,
        )

    def _expanded(
        self, reduced_suffixes: Iterable[np.ndarray], lms_positions: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Map sorted reduced suffixes to LMS suffixes, extending each LCP into the first mismatched LMS substrings."""
        prev_index = len(lms_positions) - 1
        for tuples in reduced_suffixes:
            indices = tuples[:, POSITION]
            reduced_lcp = tuples[:, LCP]
            starts = lms_positions[indices + reduced_lcp]
            prev_starts = lms_positions[
                np.append(prev_index, indices[:-1]) + reduced_lcp
            ]
            extensions = common_extension_lengths(
                self.text, starts, prev_starts, limit=SHORT_PREFIX
            )
            # Many suffixes can reach the same pair of long LMS substrings, so deduplicate pairs before comparing.
            if len(long_rows := np.flatnonzero(extensions == SHORT_PREFIX)):
                pairs, inverse = np.unique(
                    [starts[long_rows], prev_starts[long_rows]],
                    axis=1,
                    return_inverse=True,
                )
                extensions[long_rows] = common_extension_lengths(self.text, *pairs)[
                    inverse.ravel()
                ]
            positions = lms_positions[indices]
            prev_index = indices[-1]
            yield self._tuples(positions, starts - positions + extensions)


class _InductionPass:
    """One induction pass over the alphabet: ascending, or descending with ``sign`` -1 and all symbols negated."""

    def __init__(self, level: _RecursionLevel, sign: int) -> None:
        self._text = level.text
        self._block = level.block
        self._sign = sign
        self._bounds = level.bounds if sign > 0 else 1 - level.bounds[:0:-1]
        self._queue, self._seeds = level.queue(self._bounds), level.queue(self._bounds)
        self._last_position = np.array([len(level.text) - 1])
        # Symbols induced so far by the current symbol, and the minimum LCP since each was last induced.
        self._induced = self._since = np.empty(0, level.dtype)

    def run(
        self, seeds: Iterable[np.ndarray]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted blocks of seeds and induced suffixes, each with a mask marking the induced tuples."""
        for tuples in seeds:
            self._seeds.push(tuples)
        for band, (low, high) in enumerate(pairwise(self._bounds.tolist())):
            if high - low == 1:
                yield from self._stream_symbol(band, low)
            elif self._queue.size(band) or self._seeds.size(band):
                yield self._sort_band(band, high)

    def _stream_symbol(
        self, band: int, symbol: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Stream a single-symbol band of any size. Each queue round extends the symbol's leading run by one."""
        for queue, is_induced in ((self._queue, True), (self._seeds, False)):
            while num_pending := queue.size(band):
                for block_index, tuples in enumerate(
                    queue.pop_blocks(band, self._block)
                ):
                    if block_index == 0:
                        tuples[:1, LCP] = common_extension_lengths(
                            self._text, self._last_position, tuples[:1, POSITION]
                        )
                    num_popped = len(tuples)
                    if is_induced and num_popped == num_pending:
                        tuples = self._with_equal_rounds(tuples)
                    self._push_predecessors(
                        tuples,
                        symbol + (not is_induced),
                        spent=len(tuples) - num_popped,
                    )
                    yield tuples, np.full(len(tuples), is_induced)

    def _with_equal_rounds(self, tuples: np.ndarray) -> np.ndarray:
        """Batch a round with the following rounds in which no suffix drops out, to speed up long runs."""
        positions = tuples[:, POSITION]
        max_extra_rounds = self._block // len(tuples)
        if (
            not max_extra_rounds
            or (self._text[positions - 1] != self._text[positions[0]]).any()
        ):
            return tuples
        num_rounds = (
            1
            + common_extension_lengths(
                self._text, positions, positions - 1, step=-1, limit=max_extra_rounds
            ).min()
        )
        shifts = np.arange(num_rounds, dtype=tuples.dtype)[:, None, None] * np.array(
            [0, -1, 1], tuples.dtype
        )
        return (tuples + shifts).reshape(-1, 3)

    def _sort_band(self, band: int, high: int) -> tuple[np.ndarray, np.ndarray]:
        """Sort a small multi-symbol band in memory, using a heap for suffixes induced within the band."""
        queued = self._queue.pop(band)
        seeds = self._seeds.pop(band)
        tuples, kinds = np.concatenate([queued, seeds]), np.repeat(
            [_QUEUED, _SEED], [len(queued), len(seeds)]
        )
        prev_symbols = self._sign * self._text.take(tuples[:, POSITION] - 1)
        rows = np.flatnonzero(
            (prev_symbols >= tuples[:, SYMBOL] + (kinds == _SEED))
            & (prev_symbols < high)
        )
        rows = rows[stable_argsort(tuples[rows, SYMBOL])]
        heap = list(
            zip(
                *(
                    column.tolist()
                    for column in (
                        tuples[rows, SYMBOL],
                        kinds[rows],
                        rows,
                        tuples[rows, POSITION],
                    )
                )
            )
        )
        text = memoryview(self._text)
        sign = self._sign
        local = []
        while heap:
            _, _, inducer_row, position = heappop(heap)
            symbol = sign * text[position - 1]
            if symbol <= sign * text[position - 2] < high:
                heappush(
                    heap, (symbol, _LOCAL, len(tuples) + len(local) // 3, position - 1)
                )
            local += symbol, position - 1, inducer_row

        tuples = np.concatenate([tuples, np.array(local, tuples.dtype).reshape(-1, 3)])
        keys = 3 * tuples[:, SYMBOL] + np.append(
            kinds, np.full(len(local) // 3, _LOCAL)
        )
        order = stable_argsort(keys)
        tuples, keys = tuples.take(order, axis=0), keys[order]
        self._fill_prefixes(tuples, keys, order, is_local=order >= len(kinds))
        self._push_predecessors(tuples, high)
        return tuples, (order < len(queued)) | (order >= len(kinds))

    def _fill_prefixes(
        self,
        tuples: np.ndarray,
        keys: np.ndarray,
        order: np.ndarray,
        is_local: np.ndarray,
    ) -> None:
        """Fill in a sorted band's LCP values in place. On entry, a local tuple's LCP field holds its inducer's row."""
        symbols, positions, lcp = tuples.T.copy()
        is_new_symbol = is_run_start(symbols)
        is_new_key = is_run_start(keys)
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        rows = np.flatnonzero(is_local & ~is_new_key)
        lows = inverse_order[lcp[rows - 1]]
        highs = inverse_order[lcp[rows]]
        lcp[rows], lcp[is_new_symbol] = 1, 0
        # Suffixes of different kinds diverge within the run of their first symbol.
        kind_boundaries = np.flatnonzero(is_new_key & ~is_new_symbol)
        lcp[kind_boundaries] = common_extension_lengths(
            self._text, positions[kind_boundaries - 1], positions[kind_boundaries]
        )
        lcp_view = memoryview(lcp)
        same_symbol = symbols[lows] == symbols[highs]
        for row, low, high in zip(
            rows[same_symbol].tolist(),
            lows[same_symbol].tolist(),
            highs[same_symbol].tolist(),
        ):
            lcp_view[row] = 1 + min(lcp_view[low + 1 : high + 1])
        tuples[:, LCP] = lcp

    def _push_predecessors(
        self, tuples: np.ndarray, min_symbol: int, spent: int = 0
    ) -> None:
        """Enqueue each predecessor whose symbol is at least ``min_symbol``, skipping the first ``spent`` tuples.

        Its LCP with the last suffix enqueued for the same symbol is one plus the LCP of their two inducers.
        """
        positions = tuples[:, POSITION] - 1
        prev_symbols = self._sign * self._text.take(positions)
        rows = spent + np.flatnonzero(prev_symbols[spent:] >= min_symbol)
        rows = rows[stable_argsort(prev_symbols[rows])]
        symbols = prev_symbols[rows].astype(tuples.dtype)
        run_starts = np.flatnonzero(is_run_start(symbols))
        range_min = RangeMinimumTable(
            np.append(tuples[:, LCP], tuples.dtype.type(np.iinfo(tuples.dtype).max))
        )
        range_starts = np.append(0, rows + 1)[:-1]
        range_starts[run_starts] = 0
        lcp = range_min.between(range_starts, rows)

        seen_symbols = np.union1d(self._induced, symbols[run_starts])
        min_lcp = np.zeros_like(seen_symbols)
        current_indices = np.searchsorted(seen_symbols, symbols[run_starts])
        min_lcp[np.searchsorted(seen_symbols, self._induced)] = self._since
        lcp[run_starts] = np.minimum(lcp[run_starts], min_lcp[current_indices])
        min_lcp = np.minimum(min_lcp, tuples[:, LCP].min())
        min_lcp[current_indices] = range_min.between(
            rows[np.roll(run_starts, -1) - 1] + 1, len(tuples)
        )
        self._induced, self._since, self._last_position = (
            seen_symbols[min_lcp > 0],
            min_lcp[min_lcp > 0],
            positions[-1:] + 1,
        )
        self._queue.push(np.stack([symbols, positions[rows], lcp + 1], axis=1))
