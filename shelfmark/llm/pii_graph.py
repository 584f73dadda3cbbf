"""Build the skip-chain graph used to tag person names, usernames, ID numbers and secrets.

Lowercase words with no contextual evidence of PII are clamped to the label ``other``. This splits the
chain at those words without changing any marginals, and keeps only about one word in eight as a node.

Every node has features for its word shape and any preceding cue word. Capitalised words also have hashed
lexical features (*traits*): the word, its affixes, its run of capitalised words, and the context of that run.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import replace

import numpy as np

from shelfmark.llm.arrays import KeyTable, mix, is_run_start
from shelfmark.llm.pii_patterns import Span, find_pattern_spans
from shelfmark.llm.skip_chain import Graph
from shelfmark.llm.words import (
    SINGLE_BYTE_TRANSLATION,
    OTHER_LOWER,
    OTHER_UPPER,
    TokenizedTexts,
    sliding_uint64_windows,
    encode_single_byte,
)

LEARNED_KINDS = ("person", "handle", "id", "secret")
LABELS = ("other", *LEARNED_KINDS)

# Cue words that often precede PII, grouped by class. Filler words may appear between a cue and the value.
CUES = {
    "title": "dr dra frau herr mlle mme mr mrs ms prof sr sra".split(),
    "naming": """appelle author contact dear heiße llamo madame miss monsieur name named nom nombre patient regards
        señor señora signed sincerely""".split(),
    "login": "benutzername identifiant login nickname user username usuario".split(),
    "numbering": "account ausweis compte cuenta dni iban konto pasaporte passeport passport reisepass ssn".split(),
    "unlocking": "apikey bearer clave contraseña kennwort key passe passwd password passwort pwd secret token".split(),
    "filler": "es est id is ist no nr number nummer numéro número".split(),
}
_FILLER_CLASS = len(CUES)
# CSS at-rules and doc comment tags, which start with "@" but are not usernames.
AT_KEYWORDS = "charset font import keyframes media page param property return returns see supports throws".split()

# Edge types, in order: adjacent words separated by a space or by a joiner, a word and its previous occurrence,
# a word and its first cued occurrence, and a word and a similar cued word.
# Matching is case-insensitive. Words are similar if they share a stem.
EDGE_KINDS = SPACED, JOINED, REPEATED, INTRODUCED, SIMILAR = range(5)
STEM_LENGTH = 7

(
    _LOWER,
    _CAPITALISED,
    _INITIAL,
    _UPPER,
    _SHORT_NUMBER,
    _LONG_NUMBER,
    _MIXED,
    _LONG_MIXED,
) = range(8)
_SPACE, _JOINER, _AT_SIGN, _STOP, _COMMA, _COLON, _QUOTED_VALUE, _OTHER_GAP = range(8)
_IN_TEXT, _IN_MAILBOX, _IN_PATTERN = range(3)
LONG_NUMBER_DIGITS = 6
LONG_MIXED_LENGTH = 16

# Each of the six feature templates combines three attributes with values below 8.
_FEATURE_SHAPE = (6, 8, 8, 8)
NO_FEATURE = int(np.prod(_FEATURE_SHAPE))
FEATURE_COUNT = NO_FEATURE + 1
AFFIX_LENGTH = 3

_HAS_LOWER, _HAS_UPPER, _HAS_DIGIT = 1, 2, 4
_PERSONAL_MAILBOX = re.compile(
    r"(?:[A-Za-z]{2,}+[._-][A-Za-z]{2,}+|[A-Za-z]++[0-9]++)@"
)


def _character_class(code: int) -> int:
    if code >= OTHER_UPPER:
        return _HAS_LOWER if code >= OTHER_LOWER else _HAS_UPPER
    return (
        _HAS_LOWER * chr(code).islower()
        + _HAS_UPPER * chr(code).isupper()
        + _HAS_DIGIT * chr(code).isdigit()
    )


def hash_words(words: Iterable[str]) -> np.ndarray:
    return TokenizedTexts(
        encode_single_byte(list(words)), SINGLE_BYTE_TRANSLATION
    ).hashes()


_CHARACTER_CLASSES = bytes(map(_character_class, range(256)))
_CUE_KEYS = hash_words(word for words in CUES.values() for word in words)
_AT_RULES = KeyTable(hash_words(AT_KEYWORDS))
_CUE_TABLE = KeyTable(_CUE_KEYS)
_CUE_CLASSES = np.repeat(
    np.arange(len(CUES)) + 1, [len(words) for words in CUES.values()]
)[np.argsort(_CUE_KEYS)]


class MentionGraph:
    """Graph for a batch of texts, with regex matches in ``patterns``. Initials and ``common_words`` get no skip edges."""

    def __init__(self, texts: Sequence[str], common_words: KeyTable) -> None:
        self.patterns = [find_pattern_spans(text) for text in texts]
        self._words = words = TokenizedTexts(
            encode_single_byte(texts), SINGLE_BYTE_TRANSLATION
        )
        hashes = words.hashes()
        shape = self._shapes()
        region = self._settings(texts)
        own_cue, preceding_cue = self._cues(hashes)
        is_common = common_words.holds(hashes) | (own_cue > 0)
        text_bytes = np.frombuffer(words.joined, np.uint8)

        # Propagate the cue before the first word of a name to its second and third words.
        is_capitalised = (shape == _CAPITALISED) | (shape == _INITIAL)
        continues_run = self._previous(is_capitalised) & is_capitalised
        inherited_cue = self._previous(preceding_cue) * continues_run
        inherited_cue = np.maximum(
            inherited_cue, self._previous(inherited_cue) * continues_run
        )
        is_at_mention = text_bytes[words.starts - 1] == ord("@")
        is_at_mention[is_at_mention] = ~_AT_RULES.holds(hashes[is_at_mention])
        is_cued = (
            (preceding_cue > 0)
            | (inherited_cue > 0)
            | (region == _IN_MAILBOX)
            | is_at_mention
        )
        skip_eligible = (
            ~is_common & (words.ends - words.starts > 1) & (region != _IN_PATTERN)
        )
        text_word_keys = hashes + np.repeat(
            mix(np.arange(len(texts), dtype=np.uint64)), words.counts()
        )
        matches_cued = KeyTable(text_word_keys[is_cued & skip_eligible]).holds(
            text_word_keys
        )
        self._nodes = nodes = np.flatnonzero(
            ((shape != _LOWER) | is_cued | matches_cued) & (region != _IN_PATTERN)
        )

        separator = self._gaps(text_bytes)
        separator[
            (separator == _STOP)
            & self._previous((shape == _INITIAL) & (is_cued | continues_run))[nodes]
        ] = _SPACE
        self._in_text = region[nodes] == _IN_TEXT
        self._chained = (np.diff(nodes, prepend=-2) == 1) & (separator <= _JOINER)
        shape = shape[nodes]
        preceding_cue = preceding_cue[nodes]
        is_common = is_common[nodes]
        templates = [
            (shape, is_common, region[nodes]),
            (shape, separator, preceding_cue),
            (shape, separator, inherited_cue[nodes]),
            (preceding_cue, is_common, 0),
            (inherited_cue[nodes], is_common, 0),
            (own_cue[nodes], 0, 0),
        ]
        features = [
            np.ravel_multi_index((i, *attributes), _FEATURE_SHAPE)
            for i, attributes in enumerate(templates)
        ]
        right = np.flatnonzero(self._chained)
        chain_edges = (
            right - 1,
            right,
            np.where(separator[right] == _JOINER, JOINED, SPACED),
        )
        skip_edges = _build_skip_edges(
            np.flatnonzero(skip_eligible[nodes]), text_word_keys[nodes], is_cued[nodes]
        )
        self._capitals = capitalised = np.flatnonzero(
            is_capitalised[nodes] & ~is_common
        )
        self._traits, stems = self._describe(
            nodes[capitalised], hashes, separator[capitalised]
        )
        stems += text_word_keys[nodes[capitalised]] - hashes[nodes[capitalised]]
        similarity_edges = _build_similarity_edges(
            capitalised, stems, text_word_keys[nodes], is_cued[nodes]
        )
        self._graph = Graph(
            np.array(features),
            *map(np.concatenate, zip(chain_edges, *skip_edges, similarity_edges)),
        )

    def graph(self, vocabulary: KeyTable) -> Graph:
        """Return the graph with the lexical features in ``vocabulary`` added, indexed from ``FEATURE_COUNT``."""
        positions, vocab_indices = vocabulary.find(self._traits.ravel())
        rows, columns = np.unravel_index(positions, self._traits.shape)
        lexical_features = np.full((len(self._traits), len(self._nodes)), NO_FEATURE)
        lexical_features[rows, self._capitals[columns]] = FEATURE_COUNT + vocab_indices
        return replace(
            self._graph,
            features=np.concatenate([self._graph.features, lexical_features]),
        )

    def shared_traits(self, min_texts: int) -> KeyTable:
        """Return lexical features seen in at least ``min_texts`` texts. Features unique to one text would overfit."""
        text_ids = np.broadcast_to(
            self._words.text_of(self._nodes[self._capitals]).view(np.uint64),
            self._traits.shape,
        )
        features, counts = np.unique(
            np.unique([self._traits.ravel(), text_ids.ravel()], axis=1)[0],
            return_counts=True,
        )
        return KeyTable(features[counts >= min_texts])

    def _describe(
        self, word_indices: np.ndarray, hashes: np.ndarray, separator: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashed lexical features (one row per template) and stems for the given capitalised words."""
        words = self._words
        starts_run = (np.diff(word_indices, prepend=-2) > 1) | (separator > _JOINER)
        run_ids = np.cumsum(starts_run) - 1
        first = word_indices[starts_run][run_ids]
        last = word_indices[np.roll(starts_run, -1)][run_ids]
        separator = separator[starts_run][run_ids]
        text_ids = words.text_of(word_indices)

        def get_word_hashes(indices: np.ndarray) -> np.ndarray:
            return hashes.take(indices, mode="clip") * (
                (indices >= words.bounds[text_ids])
                & (indices < words.bounds[text_ids + 1])
            )

        starts = words.starts[word_indices]
        ends = words.ends[word_indices]
        windows = sliding_uint64_windows(words.folded)

        def pack_substrings(start: np.ndarray, length: np.ndarray) -> np.ndarray:
            return windows[start] << (64 - 8 * length).view(np.uint64)

        affix_length = np.minimum(ends - starts, AFFIX_LENGTH)
        # Any word is capitalised at the start of a sentence, so single-word runs there get separate features.
        starts_sentence = (separator == _STOP) | (separator == _OTHER_GAP)
        is_single_opener = starts_sentence & (first == last)
        last_offset = np.minimum(last - first, 3)
        offset = np.minimum(word_indices - first, 3)
        templates = [
            (hashes[word_indices], is_single_opener),
            (pack_substrings(starts, affix_length), is_single_opener),
            (pack_substrings(ends - affix_length, affix_length), is_single_opener),
            (hashes[first] * (word_indices > first), offset > 0),
            (hashes[last] * (word_indices < last), starts_sentence & (offset == 0)),
            (
                get_word_hashes(word_indices + 1) * (word_indices < last),
                starts_sentence & (offset == 0),
            ),
            (get_word_hashes(first - 1) * ~starts_sentence, separator),
            (
                (mix(get_word_hashes(first - 2)) + get_word_hashes(first - 1))
                * ~starts_sentence,
                separator,
            ),
            (
                get_word_hashes(last + 1)
                * (np.frombuffer(words.joined, np.uint8)[words.ends[last]] == ord(" ")),
                last_offset > 2,
            ),
            ((4 * last_offset + offset).view(np.uint64), starts_sentence),
            (
                (hashes[first] == get_word_hashes(first + 1)).astype(np.uint64),
                last_offset > 0,
            ),
        ]
        features = [
            mix(mix(key) + (16 * context + i).view(np.uint64))
            for i, (key, context) in enumerate(templates)
        ]
        is_plural = (words.folded[ends - 1] == ord("s")) & (
            ends - starts > AFFIX_LENGTH
        )
        return np.array(features), mix(
            pack_substrings(starts, np.minimum(ends - starts - is_plural, STEM_LENGTH))
        )

    def labels_of(self, spans: Sequence[Sequence[Span]]) -> np.ndarray:
        """Convert each text's ground-truth spans to node labels."""
        labels = np.zeros(len(self._words), np.int64)
        for text_id, text_spans in enumerate(spans):
            for kind, start, end in text_spans:
                if kind in LEARNED_KINDS:
                    labels[self._words_within(text_id, start, end)] = LABELS.index(kind)
        return labels[self._nodes]

    def spans_of(self, labels: np.ndarray) -> list[list[Span]]:
        """Convert node labels to spans for each text, merging chained nodes that share a label.

        Regex matches come first, followed by the labelled spans sorted by kind and start offset.
        """
        labels = labels * self._in_text
        starts_run = is_run_start(labels) | ~self._chained
        first_nodes = np.flatnonzero(starts_run & (labels > 0))
        last_nodes = np.flatnonzero(np.roll(starts_run, -1) & (labels > 0))
        words = self._words
        spans = [list(matches) for matches in self.patterns]
        for label, first, last in sorted(
            zip(labels[first_nodes], self._nodes[first_nodes], self._nodes[last_nodes])
        ):
            text_id = words.text_of(first)
            start = words.starts[first] - words.offsets[text_id]
            end = words.ends[last] - words.offsets[text_id]
            spans[text_id].append(Span(LABELS[label], int(start), int(end)))
        return spans

    def _words_within(self, text_id: int, start: int, end: int) -> slice:
        return slice(
            *np.searchsorted(
                self._words.starts,
                self._words.offsets[text_id] + np.array([start, end]),
            )
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with zero at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self._words.bounds[:-1][self._words.counts() > 0]] = 0
        return shifted

    def _shapes(self) -> np.ndarray:
        words = self._words
        char_classes = np.frombuffer(
            words.joined.translate(_CHARACTER_CLASSES), np.uint8
        )
        class_mask = np.bitwise_or.reduceat(char_classes, words.starts)
        shapes = {
            _LOWER: class_mask == _HAS_LOWER,
            _INITIAL: (class_mask == _HAS_UPPER) & (words.ends - words.starts == 1),
            _UPPER: class_mask == _HAS_UPPER,
            _CAPITALISED: (class_mask == _HAS_UPPER + _HAS_LOWER)
            & (char_classes[words.starts] == _HAS_UPPER),
            _LONG_NUMBER: (class_mask == _HAS_DIGIT)
            & (words.ends - words.starts >= LONG_NUMBER_DIGITS),
            _SHORT_NUMBER: class_mask == _HAS_DIGIT,
            _LONG_MIXED: words.ends - words.starts >= LONG_MIXED_LENGTH,
        }
        return np.select(
            list(shapes.values()), np.array(list(shapes), np.uint8), np.uint8(_MIXED)
        )

    def _settings(self, texts: Sequence[str]) -> np.ndarray:
        """Return each word's region: plain text, regex match or name-like email local part.

        Name-like local parts are marked separately because they provide evidence for tagging other words.
        """
        region = np.full(len(self._words), _IN_TEXT, np.uint8)
        for text_id, spans in enumerate(self.patterns):
            for kind, start, end in spans:
                region[self._words_within(text_id, start, end)] = _IN_PATTERN
                if kind == "email" and (
                    local_part := _PERSONAL_MAILBOX.match(texts[text_id], start, end)
                ):
                    region[self._words_within(text_id, *local_part.span())] = (
                        _IN_MAILBOX
                    )
        return region

    def _cues(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's own cue class and that of its preceding cue, skipping up to two filler words."""
        own_cue = np.zeros(len(hashes), np.uint8)
        positions, cue_indices = _CUE_TABLE.find(hashes)
        own_cue[positions] = _CUE_CLASSES[cue_indices]
        preceding_cue = self._previous(own_cue)
        for _ in range(2):
            preceding_cue = np.where(
                preceding_cue == _FILLER_CLASS,
                self._previous(preceding_cue),
                preceding_cue,
            )
        return own_cue, preceding_cue * (preceding_cue != _FILLER_CLASS)

    def _gaps(self, text_bytes: np.ndarray) -> np.ndarray:
        """Classify the separator between each node and the preceding word."""
        words, nodes = self._words, self._nodes
        starts = words.starts[nodes]
        previous_ends = words.ends[nodes - 1]
        first_char = text_bytes[previous_ends]
        is_single_char = starts - previous_ends == 1
        has_previous = self._previous(np.ones(len(words), bool))[nodes]
        # In config files and code, a space or closing quote may precede the ":" or "=".
        is_assignment = np.isin(first_char, list(b":=")) | ~is_single_char & np.isin(
            text_bytes.take(previous_ends + 1, mode="clip"), list(b":=")
        )
        separators = {
            _AT_SIGN: text_bytes[starts - 1] == ord("@"),
            _OTHER_GAP: ~has_previous,
            _SPACE: is_single_char & (first_char == ord(" ")),
            _JOINER: is_single_char & np.isin(first_char, list(b"-_.'")),
            _STOP: first_char == ord("."),
            _COMMA: first_char == ord(","),
            _QUOTED_VALUE: is_assignment
            & np.isin(text_bytes[starts - 1], list(b"'\"")),
            _COLON: is_assignment,
        }
        return np.select(list(separators.values()), list(separators), _OTHER_GAP)


def _build_skip_edges(
    nodes: np.ndarray, text_word_keys: np.ndarray, is_cued: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Link each word to its previous occurrence and its first cued occurrence.

    This adds at most two edges per occurrence and keeps all occurrences of a cued word within two hops of a cue.
    """
    nodes, starts_group, anchors = _group_nodes_by_key(
        nodes, text_word_keys[nodes], is_cued
    )
    repeats = np.flatnonzero(~starts_group)
    links_to_anchor = anchors != nodes
    return [
        (nodes[repeats - 1], nodes[repeats], np.full(len(repeats), REPEATED)),
        (
            anchors[links_to_anchor],
            nodes[links_to_anchor],
            np.full(links_to_anchor.sum(), INTRODUCED),
        ),
    ]


def _build_similarity_edges(
    nodes: np.ndarray,
    stems: np.ndarray,
    text_word_keys: np.ndarray,
    is_cued: np.ndarray,
) -> tuple:
    """Link the first cued word with each stem to its variants, such as plurals or typos."""
    nodes, _, anchors = _group_nodes_by_key(nodes, stems, is_cued)
    is_variant = text_word_keys[anchors] != text_word_keys[nodes]
    return anchors[is_variant], nodes[is_variant], np.full(is_variant.sum(), SIMILAR)


def _group_nodes_by_key(
    nodes: np.ndarray, keys: np.ndarray, is_cued: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the nodes sorted by key, a mask of group starts, and each node's anchor.

    The anchor is the group's first cued node, or the node itself if the group has none.
    """
    order = np.argsort(keys, kind="stable")
    nodes = nodes[order]
    starts_group = is_run_start(keys[order])
    sentinel = len(is_cued)
    anchors = np.minimum.reduceat(
        np.where(is_cued[nodes], nodes, sentinel), np.flatnonzero(starts_group)
    )[np.cumsum(starts_group) - 1]
    return nodes, starts_group, np.where(anchors == sentinel, nodes, anchors)
