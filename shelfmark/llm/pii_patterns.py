"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped
without retrying its substrings. Every search runs in linear time.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return valid matches sorted by kind (in ``PATTERN_KINDS`` order), then by start offset."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in (
            ("ip", _IP, _is_ip),
            ("card", _CARD, _is_card),
            ("phone", _PHONE, _is_phone),
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by matching each domain and scanning backwards for the local part.

    Matching the local part first would take quadratic time on long words.
    """
    previous_end = 0
    for domain in _AT_DOMAIN.finditer(text):
        min_start = max(previous_end, text.rfind("@", previous_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
            previous_end = domain.end()


def _is_ip(match: str) -> bool:
    return all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _NOT_DIGIT.sub("", match)
    luhn_terms = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        13 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
    )


def _is_phone(match: str) -> bool:
    return 9 <= len(_NOT_DIGIT.sub("", match)) <= 15
