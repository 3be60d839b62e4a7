"""Base regex patterns for email addresses, IPv4 addresses, payment cards and international phone numbers."""

from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")

# The lookbehinds only skip start positions that would fail anyway, which keeps the search linear on very long words.
_EMAIL_PATTERN = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
_IP_PATTERN = regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = regex.compile(r"[0-9](?:[ -]?[0-9]++)++")
_PHONE_PATTERN = regex.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Invalid matches are dropped without a retry."""
    searches = [
        ("email", _EMAIL_PATTERN.finditer(text) if "@" in text else [], bool),
        ("ip", _IP_PATTERN.finditer(text), _has_valid_octets),
        ("card", _CARD_PATTERN.finditer(text), is_card_number),
        (
            "phone",
            _PHONE_PATTERN.finditer(text),
            lambda value: 9 <= len(_extract_digits(value)) <= 15,
        ),
    ]
    return [
        Span(kind, *match.span())
        for kind, matches, is_valid in searches
        for match in matches
        if is_valid(match[0])
    ]


def is_email(value: str) -> bool:
    return bool(_EMAIL_PATTERN.fullmatch(value))


def is_card_number(value: str) -> bool:
    """Return whether the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def _has_valid_octets(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)
