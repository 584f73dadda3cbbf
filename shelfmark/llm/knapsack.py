"""Choose how many documents of each length to select so that their total length fits a token budget."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Minimum budget reserved for the exact solver, whose dynamic programming table has one entry per token.
EXACT_BUDGET = 1 << 15


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many of the ``counts`` documents to select for each of the distinct, positive ``lengths``.

    Most of a large budget is allocated proportionally to preserve the length distribution.
    The remainder is solved as a bounded knapsack problem.
    """
    proportional_budget = budget - max(EXACT_BUDGET, 2 * int(lengths.max(initial=0)))
    selected = (
        _allocate_proportionally(lengths, counts, proportional_budget)
        if proportional_budget > 0
        else np.zeros_like(counts)
    )
    return selected + nearest_subset_sum(
        lengths, counts - selected, budget - int(lengths @ selected), rng
    )


def nearest_subset_sum(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the counts whose total length is closest to ``budget``, preferring the smaller total on ties.

    Lengths are tried in random order to avoid bias when there are many exact solutions.
    """
    bundles = [
        (index, size)
        for index in rng.permutation(len(lengths))
        for size in _bundle_sizes(counts[index])
    ]
    # Overshooting by more than the budget itself, or by a whole document, is never optimal.
    capacity = budget + min(budget, int(lengths.max(initial=0))) + 1
    reachable = np.arange(capacity) == 0
    last_bundle = np.zeros(capacity, np.int32)
    for bundle_index, (index, size) in enumerate(bundles):
        if reachable[budget]:
            break
        weight = int(lengths[index]) * size
        if weight < capacity:
            new_totals = (
                np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
            )
            reachable[new_totals] = True
            last_bundle[new_totals] = bundle_index

    totals = np.flatnonzero(reachable)
    total = totals[np.argmin(np.abs(totals - budget))]
    selected = np.zeros_like(counts)
    while total:
        index, size = bundles[last_bundle[total]]
        selected[index] += size
        total -= lengths[index] * size
    return selected


def _bundle_sizes(count: int) -> Iterator[int]:
    """Split ``count`` into powers of two and a remainder, whose subset sums cover 0 through ``count``."""
    size, remaining = 1, int(count)
    while remaining > 0:
        yield min(size, remaining)
        size, remaining = 2 * size, remaining - size


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length within ``budget``, carrying remainders to the next shorter length."""
    total_tokens = int(lengths @ counts)
    selected = np.zeros_like(counts)
    cumulative_tokens = allocated_tokens = 0
    for index in np.argsort(-lengths):
        length = int(lengths[index])
        count = int(counts[index])
        cumulative_tokens += length * count
        selected[index] = min(
            count,
            (cumulative_tokens * budget // total_tokens - allocated_tokens) // length,
        )
        allocated_tokens += length * int(selected[index])
    return selected
