"""PII entity types, and strict regex patterns for those with a fixed format."""

from typing import NamedTuple

import regex

ENTITY_TYPES = ("email", "ip", "card", "phone", "ssn", "person")
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)

_NON_DIGIT_PATTERN = regex.compile("[^0-9]")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum, which is a multiple of ten for a valid card number."""
    return sum(map(int, digits[::-2])) + sum(
        LUHN_DOUBLED_DIGITS[int(digit)] for digit in digits[-2::-2]
    )


def _is_valid_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_valid_card(match: str) -> bool:
    digits = _NON_DIGIT_PATTERN.sub("", match)
    return 13 <= len(digits) <= 19 and luhn_checksum(digits) % 10 == 0


def _is_valid_phone(match: str) -> bool:
    return 9 <= len(_NON_DIGIT_PATTERN.sub("", match)) <= 15


# Regex and validator for each entity type. The lookbehinds do not affect the matches. They keep the search linear
# by preventing retries from inside a run of characters that has already failed to match.
PATTERNS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (
        regex.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
        _is_valid_ip,
    ),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), _is_valid_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_valid_phone),
}


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each entity type. Invalid matches are dropped, not retried."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
