"""Vectorized tokenization of text chunks, without allocating a Python object per word.

The translation tables are used with ``bytes.translate`` to map every separator to a space.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from shelfmark.llm.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix, expand_runs

SPACE = ord(" ")


def build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators)).lower()


# Both tables lowercase A-Z. The first splits on ASCII whitespace, the second also on ASCII punctuation.
WHITESPACE_TRANSLATION = build_translation_table(b" \t\n\v\f\r")
ALPHANUMERIC_TRANSLATION = build_translation_table(
    bytes(byte for byte in range(128) if not chr(byte).isalnum())
)

# ``encode_single_byte`` maps non-ASCII letters to one of 64 codes per case, and this table case-folds them.
OTHER_UPPER, OTHER_LOWER = 128, 192
SINGLE_BYTE_TRANSLATION = (
    ALPHANUMERIC_TRANSLATION[:OTHER_UPPER] + ALPHANUMERIC_TRANSLATION[OTHER_LOWER:] * 2
)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def encode_single_byte(texts: Sequence[str]) -> list[bytes]:
    """Encode texts with one byte per code point, so byte offsets match the original character offsets.

    ASCII is unchanged. Other letters and digits are hashed to a code that preserves their case, other
    whitespace becomes a space, and everything else becomes ``?``.
    """
    points = code_points("".join(texts))
    non_ascii_indices = np.flatnonzero(points > 127)
    unique_points, inverse = np.unique(points[non_ascii_indices], return_inverse=True)
    codes = points.astype(np.uint8)
    codes[non_ascii_indices] = np.array(
        [_to_single_byte_code(chr(point)) for point in unique_points], np.uint8
    )[inverse]
    joined = codes.tobytes()
    bounds = lengths_to_offsets([len(text) for text in texts]).tolist()
    return [joined[start:end] for start, end in zip(bounds, bounds[1:])]


def _to_single_byte_code(character: str) -> int:
    if not character.isalnum():
        return SPACE if character.isspace() else ord("?")
    return (OTHER_UPPER if character.isupper() else OTHER_LOWER) + ord(
        character.lower()[0]
    ) % 64


def sliding_uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each offset as a little-endian uint64, zero-padded past the end."""
    return np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )


class TokenizedTexts:
    """A batch of texts tokenized into words. Text ``i`` spans word indices ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are byte offsets into both ``joined``, where text ``i`` begins at ``offsets[i]``,
    and ``folded``, which is ``joined`` with the translation table applied.
    """

    def __init__(self, texts: Sequence[bytes], translation_table: bytes) -> None:
        self.joined = b"\n".join([b"", *texts, b""])
        self.folded = np.frombuffer(self.joined.translate(translation_table), np.uint8)
        self.offsets = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
        self._in_word = self.folded != SPACE
        transitions = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self.starts = transitions[::2] + 1
        self.ends = transitions[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def letters(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all words concatenated without separators, and the word offsets into that array."""
        return self.folded[self._in_word], lengths_to_offsets(self.ends - self.starts)

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary."""
        data, bounds = self.letters()
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(bounds), pa.py_buffer(data)],
        )
        encoded = words.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, independent of the other texts in the batch."""
        lengths = self.ends - self.starts
        block_counts = (lengths + 7) >> 3
        word_idx, block_idx = expand_runs(block_counts)
        remaining = lengths[word_idx] - 8 * block_idx
        blocks = sliding_uint64_windows(self.folded)[
            self.ends[word_idx] - remaining
        ] << (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
        return np.add.reduceat(
            mix(blocks ^ (remaining.view(np.uint64) * GOLDEN_RATIO_64)),
            lengths_to_offsets(block_counts)[:-1],
        )
