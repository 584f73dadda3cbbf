"""Score each block of a page as main content or boilerplate, based on its markup.

Tags, classes and ids can mislead: a wrapper may be named "content-sidebar", a form may wrap the whole page,
or a section may be about "related work". Markup hints are therefore validated against the text they enclose.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, product

from shelfmark.llm.html_blocks import HEADINGS, Block, Element, name_words

IN_ARTICLE_SCORE = 2
# An ambiguous class or id carries only a small penalty if the container has paragraphs.
AMBIGUOUS_NAME_ON_PROSE_SCORE = -1
AMBIGUOUS_NAME_SCORE = -4
OUTSIDE_ARTICLE_SCORE = -7
BOILERPLATE_SCORE = -9

# Minimum paragraphs for a container with the title to count as an article rather than an article header.
ARTICLE_PARAGRAPHS = 3

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
COMMENT_NAMES = frozenset("comment comments disqus replies".split())
BOILERPLATE_NAMES = COMMENT_NAMES | frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs byline consent cookie cookies copyright
    footer gdpr masthead menu modal nav navbar navigation newsletter pager pagination popup promo sidebar signup
    sponsor sponsored subscribe toolbar topbar""".split()
)
# Keywords that refer to a topic or a generic component as often as to boilerplate.
AMBIGUOUS_NAMES = frozenset(
    "discussion foot notice recommended related reply share sharing side social widget".split()
)
CONTENT_NAMES = frozenset("article content entry main post story".split())

# Compound names that add a position prefix or container suffix to a keyword, e.g. "sitefooter" or "commentlist".
_POSITION_PREFIXES = ("", *"bottom left main page right site sub top".split())
_CONTAINER_SUFFIXES = (
    "",
    *"area bar block box form links list section wrap wrapper".split(),
)
_BOILERPLATE_KEYWORD_BY_NAME = {
    "".join(parts): parts[1]
    for parts in product(
        _POSITION_PREFIXES, sorted(BOILERPLATE_NAMES), _CONTAINER_SUFFIXES
    )
}

# Comment section headings. The ``certain`` group matches a comment count or a prompt to leave a comment.
_COMMENTS = "(?:comments?|responses?|replies|kommentare?|commentaires?|coment[aá]rios?)"
_COMMENTS_HEADING = re.compile(
    rf"(?:(?P<certain>\d+ {_COMMENTS}(?: (?:on|to) [\"“].*)?|{_COMMENTS} ?\(\d+\)|leave a (?:comment|reply))"
    r"|(?:readers?'? )?comments|kommentare|commentaires|coment[aá]rios):?",
    re.IGNORECASE,
)

_CONTAINER_TAGS = frozenset("article center div form section table tbody td tr".split())
# These precede the article, so they end up enclosing it if their end tag is missing.
_HEADER_NAV_TAGS = frozenset(["header", "nav"])
_QUOTING_TAGS = ("blockquote", "figure")
_TITLE_TAGS = ("h1", "h2", "h3")


class BlockPrefixSums:
    """Prefix sums of a per-block value, for looking up its total within any element."""

    def __init__(self, values: Iterable[int]) -> None:
        self._before = list(accumulate(values, initial=0))
        self.overall = self._before[-1]

    def __getitem__(self, element: Element) -> int:
        return self._before[element.end] - self._before[element.first]

    def before(self, element: Element) -> int:
        return self._before[element.first]


class Layout:
    """Layout analysis of a page: a score per block (``evidence``) and whether an article was found (``shows_article``).

    Markup hints are validated against two per-block text flags: ``paragraphs`` and its subset ``clearly_prose``.
    """

    def __init__(
        self,
        blocks: list[Block],
        elements: list[Element],
        paragraphs: Sequence[bool],
        clearly_prose: Sequence[bool],
    ) -> None:
        self._blocks, (self._page, *self._inner) = blocks, elements
        self._paragraphs = paragraphs
        self._clearly_prose = clearly_prose
        self._lengths = [
            round(len(block.text) * (1 - block.link_density)) for block in blocks
        ]
        self._vague: set[Element] = set()
        self._set_aside = self._with_contents(self._furniture())
        article_roots = self._article_boxes()
        self.shows_article = bool(article_roots)

        in_article = self._with_contents(article_roots)
        paragraph_counts = BlockPrefixSums(paragraphs)
        ambiguous = self._with_contents(self._vague)
        ambiguous_without_prose = self._with_contents(
            element for element in self._vague if not paragraph_counts[element]
        )

        def score_block(block: Block) -> int:
            container = block.element
            position_score = (
                IN_ARTICLE_SCORE
                if container in in_article
                else OUTSIDE_ARTICLE_SCORE * self.shows_article
            )
            if container in self._set_aside:
                return position_score + BOILERPLATE_SCORE
            is_likely_boilerplate = (
                container in ambiguous_without_prose
                or not BOILERPLATE_NAMES.isdisjoint(block.wrapped_in)
            )
            return position_score + (
                AMBIGUOUS_NAME_SCORE
                if is_likely_boilerplate
                else AMBIGUOUS_NAME_ON_PROSE_SCORE * (container in ambiguous)
            )

        self.evidence = list(map(score_block, blocks))

    def _with_contents(self, roots: Iterable[Element]) -> set[Element]:
        subtree_elements = set(roots)
        for element in self._inner if subtree_elements else ():
            if element.parent in subtree_elements:
                subtree_elements.add(element)
        return subtree_elements

    def _totals(self, values: Iterable[int], excluded: set[Element]) -> BlockPrefixSums:
        return BlockPrefixSums(
            0 if block.element in excluded else value
            for block, value in zip(self._blocks, values)
        )

    def _headings(self, tags: Iterable[str], excluded: set[Element]) -> BlockPrefixSums:
        return self._totals(
            (block.element.tag in tags for block in self._blocks), excluded
        )

    def _furniture(self) -> set[Element]:
        """Return the elements clearly marked as boilerplate, except those whose text shows they contain the article."""
        comments = self._replies()
        flagged = set()
        in_content = set()
        for element in self._inner:
            keywords = self._telling_words(element) if element.names else ()
            # A header inside an article holds its title and lead, and a quotation's footer holds its attribution.
            is_article_header = element.tag == "header" and element.parent in in_content
            is_attribution = (
                element.tag == "footer" and element.parent.tag in _QUOTING_TAGS
            )
            has_boilerplate_tag = element.tag in BOILERPLATE_TAGS and not (
                is_article_header or is_attribution
            )
            if not COMMENT_NAMES.isdisjoint(keywords) or self._announces_comments(
                element
            ):
                if not self._is_chapter(element):
                    comments.add(element)
            elif has_boilerplate_tag or keywords or element.role in BOILERPLATE_ROLES:
                flagged.add(element)
            if (
                element.parent in in_content
                or element.tag in ("article", "section")
                or _is_content(element)
            ):
                in_content.add(element)
        paragraph_counts = BlockPrefixSums(self._paragraphs)
        candidates = {
            e
            for e in flagged | comments
            if e.tag in _CONTAINER_TAGS
            or e.tag in _HEADER_NAV_TAGS
            and paragraph_counts[e] > 1
        }
        if not candidates:
            return flagged | comments

        in_comments = self._with_contents(comments)
        in_boilerplate = self._with_contents(flagged | comments)
        text_lengths = self._totals(self._lengths, in_comments)
        unflagged_lengths = self._totals(self._lengths, in_boilerplate)
        heading_counts, title_counts = (
            self._headings(tags, set()) for tags in (HEADINGS, ["h1"])
        )
        semantic_roots = [
            e
            for e in self._inner
            if e.tag == "main" or e.tag == "article" and e not in comments
        ]
        has_explicit_content = any(
            unflagged_lengths[element] for element in semantic_roots
        )

        def contains_article(container: Element) -> bool:
            may_wrap_article = (
                container.tag == "form"
                or heading_counts[container]
                or paragraph_counts[container] > 1
            )
            return (
                bool(may_wrap_article)
                and not has_explicit_content
                and 2 * text_lengths[container] > text_lengths.overall
            )

        exempt: set[Element | None] = {
            e for e in semantic_roots if e.tag == "main" or title_counts[e]
        }
        for element in reversed(self._inner):
            if element in exempt:
                exempt.add(element.parent)
        boilerplate = (
            flagged - exempt - set(filter(contains_article, candidates))
        ) | comments
        if (
            has_explicit_content
            or self._totals(self._paragraphs, self._with_contents(boilerplate)).overall
        ):
            return boilerplate - exempt
        # If the page has no other content, treat the apparent comments as the article.
        return (
            boilerplate
            - exempt
            - {
                e
                for e in candidates & comments
                if e.parent not in in_comments and paragraph_counts[e]
            }
        )

    def _opening_heading(self, element: Element) -> Block | None:
        first_block = (
            self._blocks[element.first] if element.first < element.end else None
        )
        return (
            first_block if first_block and first_block.element.tag in HEADINGS else None
        )

    def _reads_on(self, element: Element) -> bool:
        """Return whether body text directly follows the element's first block. Comments have their own containers."""
        heading, *following = (
            block.element for block in self._blocks[element.first : element.first + 2]
        )
        return any(
            e.tag in ("p", "pre") and e.parent is heading.parent for e in following
        )

    def _announces_comments(self, element: Element) -> bool:
        """Return whether a container starts with a comment section heading."""
        heading = element.tag in _CONTAINER_TAGS and self._opening_heading(element)
        match = heading and _COMMENTS_HEADING.fullmatch(heading.text)
        return bool(match and (match["certain"] or not self._reads_on(element)))

    def _is_chapter(self, element: Element) -> bool:
        """Return whether an element is a section of body text followed by a sibling section of body text."""
        heading = (
            element.tag == "section"
            and element.end < len(self._blocks)
            and self._opening_heading(element)
        )
        if (
            not heading
            or (next_heading := self._blocks[element.end].element).tag
            != heading.element.tag
        ):
            return False
        next_section = next_heading.parent
        is_sibling = (
            next_section.tag == "section" and next_section.parent is element.parent
        )
        return is_sibling and self._reads_on(element) and self._reads_on(next_section)

    def _telling_words(self, element: Element) -> set[str]:
        """Return the clear boilerplate keywords in an element's class and id. Track ambiguous elements in ``_vague``."""
        heading = self._opening_heading(element)
        heading_words = set(name_words(heading.text)) if heading else set()
        has_content_hint = element.tag == "main" or any(
            CONTENT_NAMES.issuperset(name) for name in element.names
        )
        keywords: set[str] = set()
        for name in element.names:
            # An id that repeats the element's own heading is just a link anchor.
            if (
                name == element.id
                and heading_words.issuperset(name)
                and COMMENT_NAMES.isdisjoint(name)
            ):
                continue
            matches = {
                _BOILERPLATE_KEYWORD_BY_NAME[word]
                for word in name
                if word in _BOILERPLATE_KEYWORD_BY_NAME
            }
            if (
                matches
                and not has_content_hint
                and (
                    name[-1] in _BOILERPLATE_KEYWORD_BY_NAME
                    or CONTENT_NAMES.isdisjoint(name)
                )
            ):
                keywords |= matches
            elif matches or not AMBIGUOUS_NAMES.isdisjoint(name):
                self._vague.add(element)
        if element.tag in HEADINGS or element.tag == "body":
            self._vague.discard(element)
            return keywords & COMMENT_NAMES if element.tag in HEADINGS else set()
        return keywords

    def _replies(self) -> set[Element]:
        """Return untitled articles that are nested in another article or follow titled text."""
        articles = [element for element in self._inner if element.tag == "article"]
        title_counts = self._headings(_TITLE_TAGS[:2], set()) if articles else None
        if len(articles) < 2 and all(title_counts[article] for article in articles):
            return set()
        in_articles = self._with_contents(articles)
        excluded = in_articles | self._with_contents(
            e for e in self._inner if e.tag in BOILERPLATE_TAGS - {"form"}
        )
        page_title_counts = self._headings(_TITLE_TAGS[:2], excluded)
        paragraph_counts = self._totals(self._paragraphs, excluded)
        trailing = (
            e
            for e in articles
            if not title_counts[e]
            and page_title_counts.before(e)
            and paragraph_counts.before(e) > 1
        )
        # Live blog entries have plain-text titles, whereas teaser titles are links.
        plain_title_counts = BlockPrefixSums(
            b.element.tag in _TITLE_TAGS[:2] and not b.link_density
            for b in self._blocks
        )
        return {
            *trailing,
            *(
                e
                for e in articles
                if e.parent in in_articles and not plain_title_counts[e]
            ),
        }

    def _article_boxes(self) -> list[Element]:
        """Return the containers that make up the article, using the strongest available signal."""
        text_lengths = self._totals(self._lengths, self._set_aside)
        containers = [
            e
            for e in self._inner
            if text_lengths[e] and e.tag not in HEADINGS and e.tag not in ("body", "p")
        ]
        articles = [e for e in containers if e.tag == "article"]
        has_enough_text = (
            4 * sum(text_lengths[article] for article in articles)
            >= text_lengths.overall
        )
        for tag in _TITLE_TAGS:
            title_counts = self._headings([tag], self._set_aside)
            titled = [article for article in articles if title_counts[article]]
            # Short articles after the page's own title are teasers for other pages.
            if titled and (
                tag == "h1"
                or has_enough_text
                or not self._has_titled_text_before(titled[0])
            ):
                return titled
        if has_enough_text and articles:
            return articles

        # Without an article tag, a container must include all text that is clearly prose.
        prose_counts, paragraph_counts = (
            self._totals(flags, self._set_aside)
            for flags in (self._clearly_prose, self._paragraphs)
        )
        candidates = [
            e
            for e in containers
            if prose_counts[e] == prose_counts.overall or e.tag == "main"
        ]
        large = {e for e in containers if 2 * text_lengths[e] >= text_lengths.overall}
        for tag in _TITLE_TAGS[:2]:
            title_counts = self._headings([tag], self._set_aside)
            titled_candidates = [
                e
                for e in candidates
                if title_counts[e]
                and (title_counts[e] == title_counts.overall or e in large)
            ]
            if eligible := [
                e
                for e in titled_candidates
                if e in large or paragraph_counts[e] >= ARTICLE_PARAGRAPHS
            ]:
                return eligible[-1:]
        return [e for e in candidates if e in large and _is_content(e)][:1]

    def _has_titled_text_before(self, element: Element) -> bool:
        title_counts = self._headings(_TITLE_TAGS, self._set_aside)
        paragraph_counts = self._totals(self._paragraphs, self._set_aside)
        return bool(title_counts.before(element) and paragraph_counts.before(element))


def _is_content(element: Element) -> bool:
    has_content_name = any(not CONTENT_NAMES.isdisjoint(name) for name in element.names)
    return has_content_name or element.tag == "main" or element.role in CONTENT_NAMES
