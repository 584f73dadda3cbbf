"""A suffix array over the tokens of one shard of texts, with vectorized multi-pattern search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfmark.llm.arrays import (
    RangeMinimumTable,
    common_extension_lengths,
    is_run_start,
)

NO_TOKEN = -1


class SuffixArray:
    """A suffix array whose ``order`` holds the start positions of the suffixes of ``tokens`` in sorted order.

    Tokens are non-negative integers. Each text must end in a unique sentinel token, so that
    comparisons never cross into the next text.
    """

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens.astype(np.int64)
        self.order = _sort_suffixes(self.tokens)

    def search(
        self, pattern: np.ndarray, max_length: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Match up to ``max_length`` tokens of every suffix of ``pattern``, which must end in ``NO_TOKEN``.

        For each ``length`` from 1, yield the length, the ``starts`` in the pattern whose next ``length``
        tokens match, and the range ``[low, high)`` of ``order`` that holds their occurrences.
        """
        starts = np.flatnonzero(pattern != NO_TOKEN)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        for depth in range(max_length):
            targets = pattern[starts + depth]
            low = self._first_at_least(targets, depth, low, high)
            high = self._first_at_least(targets + 1, depth, low, high)
            has_match = low < high
            if not has_match.any():
                return
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            yield depth + 1, starts, low, high

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: the longest common prefix length of each suffix in ``order`` and its predecessor.

        Most LCP values are one less than that of the suffix a token earlier. Only the irreducible values need
        comparisons, which take O(n log n) time in total (Kärkkäinen, Manzini and Puglisi, 2009).
        """
        tokens = self.tokens
        positions = np.arange(len(self.tokens))
        predecessors = np.empty_like(self.order)
        predecessors[self.order] = np.roll(self.order, 1)
        irreducible = np.flatnonzero(
            (tokens[positions - 1] != tokens[predecessors - 1])
            & (tokens == tokens[predecessors])
        )
        match_ends = positions.copy()
        match_ends[irreducible] += common_extension_lengths(
            tokens, irreducible, predecessors[irreducible]
        )
        return (np.maximum.accumulate(match_ends) - positions)[self.order]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Run vectorized lower-bound binary searches in ranges whose suffixes share their first ``depth`` tokens."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) >> 1
            is_below = self.tokens[self.order[middle] + depth] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low


def find_longest_matches(
    tokens: np.ndarray, starts: np.ndarray, sources: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each start's longest match length against ``sources``, and the earliest source with that match.

    ``starts`` and ``sources`` are positions in ``tokens``. The best match is the nearest source on one side of
    a start in the suffix array, and ties lie in the surrounding range where the LCP is at least that length.
    """
    index = SuffixArray(tokens)
    ranks = np.argsort(index.order)
    lcp_table = RangeMinimumTable(np.append(index.common_prefixes(), 0))
    start_ranks = ranks[starts]
    source_ranks = np.concatenate([[-1], np.sort(ranks[sources]), [len(tokens)]])
    successors = np.searchsorted(source_ranks, start_ranks)
    lengths = np.maximum(
        lcp_table.between(source_ranks[successors - 1] + 1, start_ranks),
        lcp_table.between(start_ranks + 1, source_ranks[successors]),
    )

    low, high = start_ranks, start_ranks
    for step in 1 << np.arange(len(tokens).bit_length())[::-1]:
        next_low = np.maximum(low - step, -1)
        next_high = np.minimum(high + step, len(tokens))
        low = np.where(lcp_table.between(next_low + 1, low) >= lengths, next_low, low)
        high = np.where(
            lcp_table.between(high + 1, next_high) >= lengths, next_high, high
        )
    source_positions = np.full(len(tokens), len(tokens))
    source_positions[ranks[sources]] = sources
    return lengths, RangeMinimumTable(source_positions).between(low, high)


def _sort_suffixes(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied (Larsson and Sadakane, 2007)."""
    size = len(tokens)
    token_bits = max(int(tokens.max(initial=0)).bit_length(), 8)
    depth = 63 // token_bits
    padded = np.pad(tokens, (0, depth))
    keys = sum(
        padded[offset : offset + size] << token_bits * (depth - 1 - offset)
        for offset in range(depth)
    )

    order = np.arange(size)
    rank = np.empty(size, np.int64)
    tied = np.arange(size)
    while len(tied):
        sort_order = np.argsort(keys)
        suffixes = order[tied][sort_order]
        order[tied] = suffixes
        starts_run = is_run_start(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(np.where(starts_run, tied, 0))
        still_tied = ~(starts_run & np.append(starts_run[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes] * size + rank[suffixes + depth]
        depth *= 2
    return order
