"""Detect license text in documents, using winnowing to generate candidates and banded alignment to score them.

The template fingerprints form a small inverted index that is broadcast, so the corpus is read once and
never shuffled. Fingerprints shared by a document and a template (seeds) at similar offsets form a candidate,
and those offsets define the band for word-level alignment. Case, punctuation, line breaks and comment
markers are ignored, and split words such as "Non-Commercial" are rejoined.

Extra words in the document are also checked. A notice is never assigned a license if it is negated, has an
unexpected word in the license name, or adds a qualifier or restriction. SPDX tags are parsed, not aligned.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shelfmark.llm.alignment import GUARANTEED_LETTERS, align, winnow
from shelfmark.llm.arrays import KeyTable, is_run_start, expand_runs
from shelfmark.llm.license_templates import (
    FILLER_WORDS,
    NAME,
    QUALIFIERS,
    RESTRICTIONS,
    SPELLING_VARIANTS,
    TITLE,
    WORDING,
    Template,
    standard_templates,
)
from shelfmark.llm.spdx import find_tagged_licenses
from shelfmark.llm.tasks import map_texts, broadcast_with_code, with_row_struct
from shelfmark.llm.words import (
    SINGLE_BYTE_TRANSLATION,
    TokenizedTexts,
    encode_single_byte,
)

# Limits the size of the broadcast index. The full SPDX license list uses about half of this.
MAX_TEMPLATE_CHARACTERS = 10_000_000
# Minimum fraction of a template's fingerprints that a document region must contain to be aligned.
MIN_SEED_SHARE = 0.25
# In words: the band's padding around its seeds, and the maximum offset gap between a candidate's seeds.
BAND_MARGIN = 4
MAX_DRIFT = 24
MIN_SPLIT_LETTERS = 6

# The SPDX term for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"

# Matches a negation just before a license name, as in "is no longer available under the ...".
_NEGATION_PATTERN = re.compile(
    r"(?:\b(?:(?:can)?not|never|no\s+longer|formerly)|n['’]t)(?!\s+only)(?:\s+\w+){0,2}(?:\s+under(?:\s+\w+)?)?\s+\Z",
    re.IGNORECASE,
)
_NEGATION_CONTEXT_CHARACTERS = 80

_MATCHES_SCHEMA = (
    "array<struct<start: bigint, end: bigint, license: string, coverage: double>>"
)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Return each document as a ``row`` struct, with the license ``matches`` in its full ``text`` sorted by position.

    A match has a ``start`` and an exclusive ``end`` in code points, a ``license``, and a ``coverage``:
    the fraction of the template's words matched in order. Overlaps are resolved by alignment score, then
    coverage, then license sort order. A notice that is negated, or contradicts every template it
    resembles, is reported as ``NOASSERTION``. Each license in an SPDX tag is a match.

    Null and empty texts have no matches. Each row is scanned independently of its other columns, and
    empty input produces empty output.
    """
    index = broadcast_with_code(
        documents.sparkSession, TemplateIndex(templates or standard_templates())
    )

    def scan_batch(texts: list[bytes]) -> list[list[tuple]]:
        return index.value.scan(
            [text.decode(errors="replace") for text in texts], min_coverage
        )

    return with_row_struct(
        documents, matches=map_texts(scan_batch, documents.text, _MATCHES_SCHEMA)
    )


class _Match(NamedTuple):
    score: int
    first_word: int
    last_word: int
    license: str
    coverage: float
    kind: str
    template: int
    contradicted: bool


class _FingerprintedTexts:
    """The tokenized ``words`` and fingerprint ``hashes`` of a batch, with a lookup of each fingerprint's first word."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.words = TokenizedTexts(encode_single_byte(texts), SINGLE_BYTE_TRANSLATION)
        letters, self._word_bounds = self.words.letters()
        self._positions, self.hashes = winnow(letters)

    def word_of(self, fingerprint_indices: np.ndarray | slice) -> np.ndarray:
        return (
            np.searchsorted(
                self._word_bounds, self._positions[fingerprint_indices], "right"
            )
            - 1
        )

    def spelled(self, start: int, end: int) -> list[bytes]:
        return (
            self.words.folded[self.words.starts[start] : self.words.ends[end - 1]]
            .tobytes()
            .split()
        )


class TemplateIndex:
    """Inverted index from each fingerprint to the templates and word positions where it occurs."""

    def __init__(self, templates: Sequence[Template]) -> None:
        if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
            raise ValueError(
                f"templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all"
            )
        fingerprints = [_FingerprintedTexts([template.text]) for template in templates]
        self._sizes = np.array([len(fp.hashes) for fp in fingerprints])
        if not self._sizes.all():
            raise ValueError(
                f"a template needs at least {GUARANTEED_LETTERS} letters and digits"
            )
        self._templates = list(templates)
        self._words = [fp.spelled(0, len(fp.words)) for fp in fingerprints]
        self._required = [_word_set(template.required) for template in templates]
        self._harmless = [
            FILLER_WORDS | _word_set(f"{template.license} {template.required}")
            for template in templates
        ]

        hashes = np.concatenate([fp.hashes for fp in fingerprints])
        hash_order = np.argsort(hashes, kind="stable")
        self._table = KeyTable(hashes)
        self._posting_bounds = np.append(
            np.searchsorted(hashes[hash_order], self._table.keys), len(hashes)
        )
        self._posting_template = expand_runs(self._sizes)[0][hash_order]
        self._posting_word = np.concatenate(
            [fp.word_of(slice(None)) for fp in fingerprints]
        )[hash_order]

    def scan(self, texts: Sequence[str], min_coverage: float) -> list[list[tuple]]:
        """Return the ``(start, end, license, coverage)`` matches for each text."""
        batch = _FingerprintedTexts(texts)
        words = batch.words
        matches_by_text: dict[int, list[_Match]] = defaultdict(list)
        for text_idx, template_idx, low, high in self._candidates(batch):
            start = max(low, words.bounds[text_idx])
            end = min(
                high + len(self._words[template_idx]) + BAND_MARGIN,
                words.bounds[text_idx + 1],
            )
            matches_by_text[text_idx] += self._matches(
                template_idx, batch.spelled(start, end), start, low, high, min_coverage
            )

        def to_result(match: _Match, text_idx: int) -> tuple:
            start = int(words.starts[match.first_word] - words.offsets[text_idx])
            end = int(words.ends[match.last_word] - words.offsets[text_idx])
            negated = match.kind == NAME and _NEGATION_PATTERN.search(
                texts[text_idx], max(start - _NEGATION_CONTEXT_CHARACTERS, 0), start
            )
            return (
                start,
                end,
                UNKNOWN_LICENSE if negated else match.license,
                match.coverage,
            )

        aligned = (
            [
                to_result(match, i)
                for match in _resolve_overlapping_matches(matches_by_text[i])
            ]
            for i in range(len(texts))
        )
        tagged = ([(*tag, 1.0) for tag in find_tagged_licenses(text)] for text in texts)
        return [sorted(matches + tags) for matches, tags in zip(aligned, tagged)]

    def _candidates(
        self, batch: _FingerprintedTexts
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the text index, template index and band bounds wherever enough seeds have similar offsets."""
        hit_indices, key_indices = self._table.find(batch.hashes)
        seed_hits, posting_offsets = expand_runs(
            np.diff(self._posting_bounds)[key_indices]
        )
        postings = self._posting_bounds[key_indices][seed_hits] + posting_offsets
        word_indices = batch.word_of(hit_indices)[seed_hits]
        seed_offsets = word_indices - self._posting_word[postings]
        seeds = np.array(
            [
                seed_offsets,
                self._posting_template[postings],
                batch.words.text_of(word_indices),
            ]
        )
        order = np.lexsort(seeds)
        (offsets, template_ids, text_ids), postings = seeds[:, order], postings[order]

        is_group_start = (
            is_run_start(text_ids)
            | is_run_start(template_ids)
            | (np.diff(offsets, prepend=0) > MAX_DRIFT)
        )
        bounds = np.append(np.flatnonzero(is_group_start), len(is_group_start))
        min_seeds = MIN_SEED_SHARE * self._sizes[template_ids[bounds[:-1]]]
        for group in np.flatnonzero(np.diff(bounds) >= min_seeds):
            start, end = bounds[group], bounds[group + 1]
            if len(np.unique(postings[start:end])) >= min_seeds[group]:
                # Many consecutive notices form a single seed group. Overlapping bands keep the alignment cost linear.
                band_edges = [
                    *range(offsets[start], offsets[end - 1] + 1, MAX_DRIFT),
                    offsets[end - 1],
                ]
                for low, high in pairwise(band_edges):
                    high = min(high + MAX_DRIFT, offsets[end - 1])
                    yield int(text_ids[start]), int(template_ids[start]), int(
                        low
                    ) - BAND_MARGIN, int(high) + BAND_MARGIN

    def _matches(
        self,
        template_idx: int,
        passage: list[bytes],
        offset: int,
        low: int,
        high: int,
        min_coverage: float,
    ) -> Iterator[_Match]:
        """Yield the template's alignments with a passage that starts at word ``offset``, best first."""
        template_words = self._words[template_idx]
        required = self._required[template_idx]
        _normalize_spelling(passage, set(template_words))
        while required <= (passage_words := set(passage)):
            if (
                sum(word in passage_words for word in template_words)
                / len(template_words)
                < min_coverage
            ):
                return
            score, pairs = align(
                template_words, passage, int(low - offset), int(high - offset)
            )
            if not pairs or len(pairs) / len(template_words) < min_coverage:
                return
            first, last = pairs[0][1], pairs[-1][1]
            if required <= {template_words[template_pos] for template_pos, _ in pairs}:
                license_id, _, _, kind = self._templates[template_idx]
                coverage = len(pairs) / len(template_words)
                contradicted = self._contradicts(template_idx, passage, pairs)
                yield _Match(
                    score,
                    offset + first,
                    offset + last,
                    license_id,
                    coverage,
                    kind,
                    template_idx,
                    contradicted,
                )
            passage[first : last + 1] = [b""] * (last + 1 - first)

    def _contradicts(
        self, template_idx: int, passage: list[bytes], pairs: list[tuple[int, int]]
    ) -> bool:
        """Return whether the passage's unaligned words may indicate a different license than the template's."""
        template_words = self._words[template_idx]
        allowed = self._harmless[template_idx]
        aligned = {pos for _, pos in pairs}
        if any(
            passage[pos] in RESTRICTIONS
            for pos in range(pairs[0][1], pairs[-1][1])
            if pos not in aligned
        ):
            return True
        name_positions = [
            pos
            for template_pos, pos in pairs
            if template_words[template_pos] in self._required[template_idx]
        ]
        if not name_positions:
            return False
        extra_words = {
            passage[pos]
            for pos in range(name_positions[0], name_positions[-1])
            if passage[pos] and pos not in aligned
        } - allowed
        if self._templates[template_idx].kind == WORDING:
            return not QUALIFIERS.isdisjoint(extra_words)
        next_word = next(
            (
                word
                for word in passage[name_positions[-1] + 1 :]
                if word and word not in allowed
            ),
            None,
        )
        return (
            bool(extra_words)
            or next_word in QUALIFIERS
            and self._templates[template_idx].license.startswith("CC-")
        )


def _word_set(text: str) -> set[bytes]:
    return set(encode_single_byte([text])[0].translate(SINGLE_BYTE_TRANSLATION).split())


def _normalize_spelling(passage: list[bytes], template_words: set[bytes]) -> None:
    """Normalize spelling variants and rejoin split words in place, padding with empty tokens to preserve positions."""
    for start in range(len(passage)):
        for n_tokens in (3, 2, 1) if passage[start] else ():
            joined = b"".join(passage[start : start + n_tokens])
            word = SPELLING_VARIANTS.get(joined, joined)
            if len(word) >= MIN_SPLIT_LETTERS and (
                word in template_words or word in QUALIFIERS or word in RESTRICTIONS
            ):
                passage[start : start + n_tokens] = [word, b"", b""][
                    : min(n_tokens, len(passage) - start)
                ]
                break


def _resolve_overlapping_matches(matches: list[_Match]) -> Iterator[_Match]:
    """Keep the best of any overlapping matches, ignoring incidental mentions of licenses in a full license text."""
    # A band may cover only the part of a template after a restriction, so use each template's most complete alignment.
    best_per_template = _select_non_overlapping(matches, lambda match: match.template)
    matches = [
        (
            match._replace(score=0, license=UNKNOWN_LICENSE)
            if match.contradicted
            else match
        )
        for match in best_per_template
    ]
    if any(match.kind == TITLE and match.score for match in matches):
        matches = [
            match for match in matches if match.kind != NAME or match.coverage == 1
        ]
    return _select_non_overlapping(matches, lambda _: 0)


def _select_non_overlapping(
    matches: list[_Match], group_key: Callable[[_Match], int]
) -> Iterator[_Match]:
    """Greedily select non-overlapping matches within each ``group_key`` group, best first."""
    covered_words: dict[int, set[int]] = defaultdict(set)
    for match in sorted(
        matches,
        key=lambda match: (
            -match.score,
            -match.coverage,
            match.license,
            match.first_word,
        ),
    ):
        span = range(match.first_word, match.last_word + 1)
        if covered_words[group_key(match)].isdisjoint(span):
            covered_words[group_key(match)].update(span)
            yield match
