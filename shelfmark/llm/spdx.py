"""Parse the license expressions in SPDX tags, which use exact identifiers and need no text alignment."""

from __future__ import annotations

import re
from collections.abc import Iterator

_NAME = r"[A-Za-z0-9]+(?:[.:-][A-Za-z0-9]+)*\+?"
_TAG = re.compile(r"SPDX-License-Identifier:[ \t(]*", re.IGNORECASE)
_TERM = re.compile(rf"({_NAME})(?:[ \t]+(?:WITH|with)[ \t]+({_NAME}))?")
_OPERATOR = re.compile(r"[ \t)]+(?:AND|and|OR|or)[ \t(]+")


def find_tagged_licenses(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the start, end and identifier of each license in each tag, including any ``WITH`` exception."""
    for tag in _TAG.finditer(text) if "ifier:" in text or "IFIER:" in text else ():
        previous_match: re.Match | None = tag
        while previous_match and (term := _TERM.match(text, previous_match.end())):
            yield *term.span(), " WITH ".join(filter(None, term.groups()))
            previous_match = _OPERATOR.match(text, term.end())
