"""Compute MinHash bands, odd sketches and exact intersection sizes for sets of word shingles."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np

from shelfmark.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix,
    is_run_start,
    expand_runs,
)
from shelfmark.llm.words import WHITESPACE_TRANSLATION, TokenizedTexts

SKETCH_BITS = 512
SKETCH_LONGS = SKETCH_BITS // 64
MAX_SAMPLES = 288
# False negative rate for a pair exactly at the threshold. Applies to the bands and the sketches separately.
MISS_RATE = 1e-6
MATMUL_BLOCK_COLUMNS = 4096

SIGNATURE_TYPE = "struct<size: bigint, fingerprint: binary, bands: array<bigint>, sketch: array<bigint>>"


class ShingleSets:
    """Each text's distinct shingles as 64-bit hashes. Set ``i`` is ``values[bounds[i] : bounds[i + 1]]``.

    A text with fewer than ``width`` words produces a single shingle containing all of them.
    """

    def __init__(self, texts: list[bytes], width: int) -> None:
        words = TokenizedTexts(texts, WHITESPACE_TRANSLATION)
        hashes = words.hashes()
        word_counts = words.counts()
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
        )
        text_ids, positions = expand_runs(shingle_counts)
        first_word = words.bounds[text_ids] + positions
        text_lengths = word_counts[text_ids]
        values = mix(hashes[first_word])
        for offset in range(1, width):
            values = mix(
                values
                + hashes.take(first_word + offset, mode="clip")
                * (offset < text_lengths)
            )

        bounds = lengths_to_offsets(shingle_counts)
        for start, end in pairwise(bounds.tolist()):
            values[start:end].sort()
        is_distinct = is_run_start(values) | (positions == 0)
        self.values = values[is_distinct]
        self.bounds = lengths_to_offsets(is_distinct)[bounds]
        self.sizes = np.diff(self.bounds)

    def overlaps(self) -> np.ndarray:
        """Return pairwise intersection sizes as a square matrix. Only off-diagonal entries are meaningful."""
        sort_order = np.argsort(self.values)
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[sort_order]
        starts_run = is_run_start(self.values[sort_order])
        is_shared = ~(starts_run & np.append(starts_run[1:], True))
        set_ids = set_ids[is_shared]
        columns = np.cumsum(starts_run[is_shared]) - 1

        overlaps = np.zeros((len(self.sizes), len(self.sizes)), np.int64)
        column_count = int(columns.max(initial=-1)) + 1
        for block_start in range(0, column_count, MATMUL_BLOCK_COLUMNS):
            entries = slice(
                *np.searchsorted(
                    columns, [block_start, block_start + MATMUL_BLOCK_COLUMNS]
                )
            )
            membership = np.zeros(
                (
                    len(self.sizes),
                    min(MATMUL_BLOCK_COLUMNS, column_count - block_start),
                ),
                np.float32,
            )
            membership[set_ids[entries], columns[entries] - block_start] = 1
            overlaps += (membership @ membership.T).astype(np.int64)
        return overlaps


@dataclass(frozen=True)
class LshScheme:
    """MinHash LSH and sketch parameters for finding pairs with a Jaccard similarity of at least ``threshold``.

    An *odd sketch* (Mitzenmacher, Pagh and Pham, 2014) flips one bit for each MinHash sample. Samples
    shared by two sets cancel in the XOR of their sketches, so all its bits encode the few that differ,
    and its population count estimates high similarities almost as accurately as the full samples.
    """

    width: int
    threshold: Fraction
    bands: int
    band_rows: int

    @classmethod
    def tuned(cls, width: int, threshold: float) -> LshScheme:
        """Build the scheme with the most rows per band that meets ``MISS_RATE`` within ``MAX_SAMPLES`` samples."""
        if width < 1 or not 0.1 <= threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be from 0.1 to 1"
            )

        def count_required_bands(rows: int) -> int:
            return math.ceil(
                math.log(MISS_RATE) / math.log1p(-min(threshold, 0.99) ** rows)
            )

        rows = max(
            rows
            for rows in range(1, 33)
            if rows * count_required_bands(rows) <= MAX_SAMPLES
        )
        return cls(
            width,
            Fraction(threshold).limit_denominator(10_000),
            count_required_bands(rows),
            rows,
        )

    @property
    def samples(self) -> int:
        return self.bands * self.band_rows

    def sign(self, texts: list[bytes]) -> list[tuple]:
        """Return a ``SIGNATURE_TYPE`` tuple per text. Equal sets share a fingerprint; an empty set has only a size."""
        sets = ShingleSets(texts, self.width)
        non_empty = np.flatnonzero(sets.sizes)
        starts = sets.bounds[non_empty]
        fingerprints = np.stack(
            [
                np.add.reduceat(sets.values, starts),
                np.add.reduceat(mix(sets.values), starts),
            ],
            1,
        )

        # Multiplying by an odd number permutes the odd 32-bit numbers.
        seeds = mix(np.arange(1, self.samples + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
        hashes32 = sets.values.astype(np.uint32) | 1
        minhashes = np.stack(
            [
                np.minimum.reduceat(hashes32 * factor, starts)
                for factor in seeds.astype(np.uint32) | 1
            ],
            1,
        )
        samples = mix(minhashes ^ seeds)
        bands = (
            samples.reshape(len(non_empty), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        bit_indices = (samples % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
            len(non_empty)
        )[:, None]
        parities = (
            np.bincount(bit_indices.ravel(), minlength=SKETCH_BITS * len(non_empty)) & 1
        )
        sketches = np.packbits(parities).view(np.int64).reshape(-1, SKETCH_LONGS)

        signatures = [(0, None, None, None)] * len(texts)
        for row, text_id in enumerate(non_empty.tolist()):
            signatures[text_id] = (
                sets.sizes[text_id],
                fingerprints[row].tobytes(),
                bands[row],
                sketches[row],
            )
        return signatures

    def reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Check whether ``numerator / denominator`` is at least the threshold, using exact arithmetic."""
        return (
            numerator * self.threshold.denominator
            >= denominator * self.threshold.numerator
        )

    def max_distance(self, miss_rate: float = MISS_RATE) -> int:
        """Return the sketch distance that a pair at the threshold exceeds with probability at most ``miss_rate``.

        Each sample differs with probability ``1 - similarity``, in which case it flips two random bits.
        """
        similarity = float(self.threshold)
        distances = np.arange(SKETCH_BITS + 1)
        conditional_pmf = (distances == 0).astype(float)
        distance_pmf = np.zeros(len(distances))
        for mismatches in range(self.samples + 1):
            probability = (1 - similarity) ** mismatches * similarity ** (
                self.samples - mismatches
            )
            distance_pmf += (
                math.comb(self.samples, mismatches) * probability * conditional_pmf
            )
            for _ in range(2):
                cleared_mass = conditional_pmf * distances / SKETCH_BITS
                conditional_pmf = np.roll(cleared_mass, -1) + np.roll(
                    conditional_pmf - cleared_mass, 1
                )
        return int(np.searchsorted(np.cumsum(distance_pmf), 1 - miss_rate))


def sketch_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between each ``left`` sketch and each ``right`` sketch."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_bits, right_bits in zip(
        left.view(np.uint64).T, np.ascontiguousarray(right.view(np.uint64).T)
    ):
        distances += np.bitwise_count(left_bits[:, None] ^ right_bits)
    return distances
