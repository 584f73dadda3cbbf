"""Extract the main text of web pages with a two-pass, rule-based block classifier (based on Pomikálek, 2011).

The first pass scores each block independently on link density, length and stop-word density, then adjusts
the score for the surrounding markup (``page_layout``). The second pass classifies uncertain blocks using
their nearest good or bad neighbours. Blocks are always kept or dropped in full.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from shelfmark.llm.html_blocks import HEADINGS, Block, Element, parse_page
from shelfmark.llm.page_layout import Layout
from shelfmark.llm.stop_words import STOP_WORDS
from shelfmark.llm.tasks import map_texts

GOOD = "good"
PLAUSIBLE = "plausible"
DOUBTFUL = "doubtful"
BAD = "bad"

# Text-only block scores. A total score of at least ``PROSE`` is good, and at least ``SENTENCE`` is plausible.
PROSE, SENTENCE, FRAGMENT, LINKS = 5, 3, 0, -9
MAX_BAD_SCORE = -2


@dataclass(frozen=True)
class ExtractionThresholds:
    """Thresholds for the first pass. Lengths are in characters."""

    max_link_density: float = 0.5
    sentence_link_density: float = 0.8
    good_link_density: float = 0.25
    short_length: int = 70
    long_length: int = 200
    some_stop_words: float = 0.1
    many_stop_words: float = 0.2
    stop_words: frozenset[str] = STOP_WORDS

    def is_paragraph(self, block: Block) -> bool:
        return (
            len(block.text) >= self.short_length
            and block.link_density <= self.good_link_density
        )

    def points(self, block: Block) -> int:
        """Score a block on its own text, ignoring the surrounding layout."""
        if block.link_density > self.max_link_density and block.element.tag != "h1":
            # One link gives a short sentence a high link density, but unlike a menu it has text outside the link.
            is_sentence = (
                block.link_density < self.sentence_link_density
                and block.text.endswith((".", "!", "?"))
            )
            return FRAGMENT if is_sentence else LINKS
        if not self.is_paragraph(block):
            return FRAGMENT
        words = block.text.lower().split()
        stop_word_density = sum(
            word.strip(string.punctuation) in self.stop_words for word in words
        ) / len(words)
        if (
            stop_word_density >= self.many_stop_words
            and len(block.text) >= self.long_length
        ):
            return PROSE
        return SENTENCE if stop_word_density >= self.some_stop_words else FRAGMENT


def main_text(
    html: Column, thresholds: ExtractionThresholds = ExtractionThresholds()
) -> Column:
    """Return all of the page's content blocks in order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed to a single space.
    A null or empty page, or one without content blocks, returns an empty string. Malformed markup is
    parsed on a best-effort basis, and there is no limit on page length or nesting depth.
    """

    def extract_batch(pages: list[bytes]) -> list[str]:
        return [
            "\n\n".join(
                extract_content_blocks(page.decode(errors="replace"), thresholds)
            )
            for page in pages
        ]

    return map_texts(extract_batch, html, "string")


def extract_main_text(
    pages: DataFrame, thresholds: ExtractionThresholds = ExtractionThresholds()
) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column holding its ``main_text``. Duplicate rows are preserved.

    An existing ``text`` column is overwritten and other columns pass through. Empty input produces empty output.
    """
    return pages.withColumn("text", main_text(pages.html, thresholds)).drop("html")


def extract_content_blocks(
    html: str, thresholds: ExtractionThresholds = ExtractionThresholds()
) -> list[str]:
    """Return the text of each block in the page's main content."""
    blocks, elements = parse_page(html)
    text_scores = list(map(thresholds.points, blocks))
    paragraph_flags = list(map(thresholds.is_paragraph, blocks))
    # Headings often link to their own article. Unlike headings in a link list, these directly precede a paragraph.
    for i, (block, precedes_paragraph) in enumerate(zip(blocks, paragraph_flags[1:])):
        if precedes_paragraph and block.element.tag in HEADINGS:
            text_scores[i] = max(text_scores[i], FRAGMENT)
    layout = Layout(
        blocks, elements, paragraph_flags, [score == PROSE for score in text_scores]
    )
    # Drop ads and sidebars identified by their markup, so they do not affect neighbouring blocks.
    labelled = [
        (label, block)
        for block, text_score, layout_score in zip(blocks, text_scores, layout.evidence)
        if (label := _classify_score(text_score + layout_score)) != BAD
        or layout_score > MAX_BAD_SCORE
    ]
    # If no block is good, fall back to plausible ones, then to length and link density (languages without a stop list).
    for is_fallback in (
        lambda label, _: label == PLAUSIBLE,
        lambda _, block: thresholds.is_paragraph(block),
    ):
        if all(label != GOOD for label, _ in labelled):
            labelled = [
                (GOOD if is_fallback(label, block) else label, block)
                for label, block in labelled
            ]

    sentinel = (GOOD if layout.shows_article else BAD, None)
    before = _forward_fill_labels(labelled, sentinel)
    after = reversed(list(_forward_fill_labels(reversed(labelled), sentinel)))
    return [
        block.text
        for (label, block), *neighbours in zip(labelled, before, after)
        if _should_keep_block(label, block, neighbours)
    ]


def _classify_score(score: int) -> str:
    if score >= SENTENCE:
        return GOOD if score >= PROSE else PLAUSIBLE
    return BAD if score <= MAX_BAD_SCORE else DOUBTFUL


def _forward_fill_labels(
    labelled: Iterable[tuple[str, Block]], fill_value: tuple
) -> Iterator[tuple]:
    for label, block in labelled:
        yield fill_value
        if label in (GOOD, BAD):
            fill_value = label, block


def _should_keep_block(
    label: str, block: Block, neighbours: list[tuple[str, Block | None]]
) -> bool:
    """Return whether to keep a block, given the nearest good or bad block on each side."""
    if label in (GOOD, BAD):
        return label == GOOD
    good_neighbours = [
        neighbour
        for neighbour_label, neighbour in neighbours
        if neighbour_label == GOOD
    ]
    if len(good_neighbours) != 1:
        return bool(good_neighbours)
    # A block between content and boilerplate is kept only if there is further evidence that it is content.
    is_content_heading = block.element.tag in HEADINGS and neighbours[1][0] == GOOD
    is_sibling = good_neighbours[0] is None or _are_siblings(
        block.element, good_neighbours[0].element
    )
    return (
        label == PLAUSIBLE
        or is_content_heading
        or is_sibling
        and not block.link_density
    )


def _are_siblings(left: Element, right: Element) -> bool:
    return (
        left is right or left.parent is right.parent and left.tag == right.tag != "div"
    )
