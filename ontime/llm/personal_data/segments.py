"""Candidate segment generation and segment-level feature extraction.

A candidate is any sequence of at most ``MAX_TOKENS`` tokens on one line that starts with a word, a number or an
opening parenthesis and ends with a word or a number. Only the model decides which candidates are personal data.
"""

import ipaddress
import re
from collections.abc import Hashable, Iterator
from itertools import accumulate

from ontime.llm.personal_data.patterns import is_card_number, is_email

MAX_TOKENS = 8
CONTEXT_TOKENS = 4
PREFIX_LENGTH = 4
LENGTH_STEP = 4
MAX_LENGTH_STEPS = 12
MAX_DIGITS = 20
MIXED_SHAPE = "mixed"

# The first alternative is a fast path for tokens that the second would also match.
_SPACED_TOKEN_PATTERN = re.compile(
    r" [a-z]++(?= )|\s*+(?:[\[(](?:at|dot)[\])]|\+?\w(?:[\w.@%+/:'-]*\w)?|\S)"
)
_REPEATED_CHAR_PATTERN = re.compile(r"(.)\1*(?=\1)")


class Passage:
    """A tokenised text. ``pieces`` holds each token with its leading whitespace."""

    def __init__(self, text: str, pieces: list[str]):
        self.text, self.pieces = text, pieces
        self._ends: list[int] = []
        self._shapes: dict[int, str] = {}

    def __len__(self) -> int:
        return len(self.pieces)

    def stops(self, first: int) -> Iterator[int]:
        """Yield the exclusive end index of each candidate segment that starts at token ``first``."""
        if not can_begin(self._token(first)):
            return
        for last in range(first, min(first + MAX_TOKENS, len(self))):
            if last > first and "\n" in self.pieces[last]:
                return
            if can_end(self.pieces[last]):
                yield last + 1

    def extent(self, first: int, stop: int) -> tuple[int, int]:
        self._ends = self._ends or list(accumulate(map(len, self.pieces)))
        return self._ends[first] - len(self._token(first)), self._ends[stop - 1]

    def features(self, first: int, stop: int) -> list[Hashable]:
        """Extract the features of a segment. Each feature needs a matching upper-bound term in ``ceilings``."""
        start, end = self.extent(first, stop)
        value = self.text[start:end]
        shapes = [self._shape(i) for i in range(first, stop)]
        pattern = get_char_pattern(value)
        classes = "".join(sorted(set(pattern)))
        is_card = not classes.strip("9 -") and is_card_number(value)
        is_single_token = stop - first == 1
        left_context = [
            "",
            "",
            *(
                piece.lstrip().lower()
                for piece in self.pieces[max(0, first - CONTEXT_TOKENS) : first]
            ),
        ]
        cues = ["", "", *filter(str.isidentifier, left_context)]
        return [
            ("tokens", stop - first),
            ("shape", get_word_shape(pattern)),
            ("pattern", pattern),
            ("classes", classes, stop - first),
            ("length", classes, min(len(value) // LENGTH_STEP, MAX_LENGTH_STEPS)),
            (
                "digits",
                min(pattern.count("9"), MAX_DIGITS),
                "a" in classes or "A" in classes,
            ),
            (
                "checks",
                is_card,
                is_single_token and _is_address(value),
                is_single_token and is_email(value),
            ),
            ("plain words", shapes.count("a")),
            ("first", shapes[0]),
            ("last", shapes[-1]),
            ("prefix", get_prefix(value, pattern)),
            ("last word", self._token(stop - 1).lower()),
            ("before", left_context[-1]),
            ("two before", left_context[-2], left_context[-1]),
            ("cue", cues[-1]),
            ("earlier cue", cues[-2]),
            ("shape before", self._shape(first - 1) if first else ""),
            ("shape after", self._shape(stop) if stop < len(self) else ""),
        ]

    def _token(self, index: int) -> str:
        return self.pieces[index].lstrip()

    def _shape(self, index: int) -> str:
        if index not in self._shapes:
            self._shapes[index] = get_word_shape(get_char_pattern(self._token(index)))
        return self._shapes[index]


def passages(text: str) -> Iterator[Passage]:
    """Tokenise the text and yield it as a single passage. Blank text yields nothing."""
    if pieces := _SPACED_TOKEN_PATTERN.findall(text.rstrip()):
        yield Passage(text, pieces)


def can_begin(token: str) -> bool:
    return token == "(" or can_end(token)


def can_end(token: str) -> bool:
    return token[-1].isalnum()


class _CharacterClasses(dict):
    def __missing__(self, code: int) -> str:
        c = chr(code)
        return self.setdefault(
            code,
            "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c,
        )


_CHAR_CLASSES = _CharacterClasses()


def get_char_pattern(value: str) -> str:
    """Replace digits with ``9``, uppercase letters with ``A`` and other letters with ``a``."""
    return value.translate(_CHAR_CLASSES)


def get_word_shape(pattern: str) -> str:
    """Collapse repeated characters in a pattern. Alphanumeric shapes longer than three characters become ``mixed``."""
    shape = _REPEATED_CHAR_PATTERN.sub("", pattern)
    return MIXED_SHAPE if len(shape) > 3 and shape.isalnum() else shape


def get_prefix(value: str, pattern: str) -> str:
    return (value if value[0].isalpha() else pattern)[:PREFIX_LENGTH]


def _is_address(value: str) -> bool:
    if value.count(".") != 3 and value.count(":") < 2:
        return False
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
