"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

import regex

# One regex per identifier kind. The leading lookbehinds keep matching linear on long runs of letters or digits.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(PATTERNS)

_COMPILED_PATTERNS = {
    kind: regex.compile(pattern) for kind, pattern in PATTERNS.items()
}
_PREFILTER_PATTERN = re.compile("[0-9@]")
_NON_DIGIT_PATTERN = re.compile("[^0-9]")


class Identifier(NamedTuple):
    """A detected identifier with its code point offsets (end exclusive) and normalised value."""

    kind: str
    start: int
    end: int
    value: str


def find_identifiers(text: str) -> list[Identifier]:
    """Return the leftmost matches of each kind that pass validation, sorted by start, then by ``KINDS`` order.

    Matches of the same kind never overlap, and substrings of an invalid match are not retried.
    """
    if not _PREFILTER_PATTERN.search(text):
        return []
    identifiers = [
        Identifier(kind, *match.span(), value)
        for kind, pattern in _COMPILED_PATTERNS.items()
        for match in pattern.finditer(text)
        if (value := _validate_and_normalise(kind, match[0]))
    ]
    return sorted(identifiers, key=lambda identifier: identifier.start)


def _validate_and_normalise(kind: str, raw_value: str) -> str | None:
    if kind == "email":
        return raw_value.lower()
    if kind == "ip":
        octets = [octet.lstrip("0") or "0" for octet in raw_value.split(".")]
        return (
            ".".join(octets)
            if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
            else None
        )
    digits = _NON_DIGIT_PATTERN.sub("", raw_value)
    is_valid = (
        12 <= len(digits) <= 19 and _passes_luhn(digits)
        if kind == "card"
        else 9 <= len(digits) <= 15
    )
    return digits if is_valid else None


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
