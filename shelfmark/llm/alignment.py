"""Text fingerprinting by winnowing, and banded local alignment of two word sequences."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from shelfmark.llm.arrays import GOLDEN_RATIO_64, sliding_window_extrema
from shelfmark.llm.words import sliding_uint64_windows

GRAM_LETTERS = 8
WINNOW_WINDOW = 8
# Two texts that share this many consecutive letters are guaranteed to share a fingerprint.
GUARANTEED_LETTERS = GRAM_LETTERS + WINNOW_WINDOW - 1

MATCH, MISMATCH, GAP = 2, -1, -1


def winnow(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of each window's minimum-hash n-grams (Schleimer, Wilkerson and Aiken, 2003)."""
    if len(letters) < GUARANTEED_LETTERS:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    hashes = sliding_uint64_windows(letters)[: 1 - GRAM_LETTERS] * GOLDEN_RATIO_64
    min_hashes = sliding_window_extrema(np.minimum, hashes, WINNOW_WINDOW)
    positions = np.flatnonzero(
        hashes
        == sliding_window_extrema(
            np.maximum, np.pad(min_hashes, WINNOW_WINDOW - 1), WINNOW_WINDOW
        )
    )
    # Minima are skewed towards small values, so rehash them to spread them over the full range.
    return positions, hashes[positions] * GOLDEN_RATIO_64


def align(
    template: Sequence, text: Sequence, min_offset: int, max_offset: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best banded Smith-Waterman alignment of ``template`` and ``text``.

    The text position minus the template position must be between ``min_offset`` and ``max_offset``, inclusive.
    Returns the alignment score and the (template, text) positions of the matching words.
    """
    scores: dict[tuple[int, int], int] = {}
    for i, word in enumerate(template):
        for j in range(max(i + min_offset, 0), min(i + max_offset + 1, len(text))):
            diagonal = scores.get((i - 1, j - 1), 0) + (
                MATCH if word == text[j] else MISMATCH
            )
            score = max(
                diagonal,
                scores.get((i - 1, j), 0) + GAP,
                scores.get((i, j - 1), 0) + GAP,
            )
            if score > 0:
                scores[i, j] = score

    i, j = best_cell = max(scores, key=scores.get, default=(0, 0))
    matches = []
    while score := scores.get((i, j), 0):
        is_match = template[i] == text[j]
        if score == scores.get((i - 1, j - 1), 0) + (MATCH if is_match else MISMATCH):
            matches += [(i, j)] * is_match
            i, j = i - 1, j - 1
        elif score == scores.get((i - 1, j), 0) + GAP:
            i -= 1
        else:
            j -= 1
    return scores.get(best_cell, 0), matches[::-1]
