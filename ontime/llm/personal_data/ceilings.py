"""Vectorised upper bounds on the scores of all segments in a passage, derived from the model weights.

An entity that scores lower than its tokens would as plain text, for all neighbouring labels, is never in an optimal
labelling. Pruning segments whose upper bound is below that score therefore does not change the decoded result.
Most features contribute their exact weight. Those that are expensive to compute contribute their maximum possible
weight, given the segment's character classes, its first token or the preceding tokens.
"""

import string
import struct
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from itertools import product

import numpy as np

from ontime.llm.personal_data.segments import (
    CONTEXT_TOKENS,
    LENGTH_STEP,
    MAX_DIGITS,
    MAX_LENGTH_STEPS,
    MAX_TOKENS,
    MIXED_SHAPE,
    PREFIX_LENGTH,
    Passage,
    can_begin,
    can_end,
    get_char_pattern,
    get_prefix,
    get_word_shape,
)

_TOKENS_AT_ONCE = 2048
_MAX_CACHE_ENTRIES = 600_000
_MAX_CACHED_LENGTH = 100
# Scores are summed in float32. This fraction of the largest weight is well above the possible rounding error.
_ROUNDING_TOLERANCE = 1e-3

# Character class bitmasks have one bit per common class and a shared bit for all other classes.
_CHAR_CLASS_BITS = {
    character: 2 << i for i, character in enumerate("9Aa \t" + string.punctuation)
}
_OTHER_CLASS_BIT = 1
_LETTER_MASK = _CHAR_CLASS_BITS["a"] | _CHAR_CLASS_BITS["A"]

# Per-token record layout: the weight row index for each role, then the values aggregated over a segment.
_ROLES = [
    "first",
    "prefix",
    "last",
    "last word",
    "before",
    "pair from",
    "pair to",
    "shape before",
    "shape after",
]
_CUE_ROLES = ["cue", "earlier cue"]
_COUNT_FIELDS = ["is cue", "is plain", "digits", "breaks line", "gap", "length"]
_TOKEN_FEATURE_DTYPE = np.dtype(
    [(name, "i4") for name in _ROLES + _CUE_ROLES + _COUNT_FIELDS]
    + [("classes", "i8"), ("spaces", "i8")]
)
_STRUCT_FORMAT = f"={len(_TOKEN_FEATURE_DTYPE) - 2}i2q"
_TOKEN_OFFSETS = np.arange(MAX_TOKENS)[:, None]


class _MemoCache(dict):
    """A memoisation cache that stores results for short keys only and is cleared when full."""

    def __init__(self, function: Callable):
        self._function = function

    def __missing__(self, key: str | bytes):
        value = self._function(key)
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        if len(key) <= _MAX_CACHED_LENGTH:
            self[key] = value
        return value


class ScoreUpperBounds:
    """Lookup tables of model weights for bounding segment scores. The column for label 0 (plain text) is omitted."""

    def __init__(
        self, rows: dict[Hashable, int], weights: np.ndarray, transitions: np.ndarray
    ):
        rows_by_key = defaultdict(lambda: [0])
        for feature, row in rows.items():
            for key in _bounding_keys(*feature):
                rows_by_key[key].append(row)
        max_weights = [
            weights[group_rows].max(axis=0) for group_rows in rows_by_key.values()
        ]
        self._rows = rows | {
            key: row for row, key in enumerate(rows_by_key, len(weights))
        }
        self._weights = np.vstack(
            [weights, *max_weights, np.full(len(transitions), -np.inf)]
        )[:, 1:].astype(np.float32)
        self._never = len(self._weights) - 1

        self._known = np.array(
            sorted({key[1] for key in rows_by_key if isinstance(key[1], int)} | {-1})
        )
        spelling_bounds, class_bounds = zip(
            *map(self._of_classes, self._known.tolist())
        )
        self._any_spelling = np.array(spelling_bounds)
        self._by_classes = np.concatenate(class_bounds)
        incoming = transitions[:, 1:] - transitions[:, :1]
        outgoing = (transitions[1:] - transitions[:1]).T
        self._after_plain, self._before_plain = (
            gains.max(axis=0) - gains[0] for gains in (incoming, outgoing)
        )
        tolerance = _ROUNDING_TOLERANCE * max(
            abs(weights).max(), abs(transitions).max()
        )
        self._by_counts = self._of_counts(
            incoming.max(axis=0) + outgoing.max(axis=0) + tolerance, transitions[0, 0]
        )
        self._traits, self._forms = _MemoCache(self._traits_of), _MemoCache(
            self._form_of
        )
        self._spellings = _MemoCache(self._spelling_rows)
        # Intern the packed records, since most words have the same features as many others.
        self._records = _MemoCache(bytes)

    def contenders(self, passage: Passage) -> Iterator[tuple[int, int]]:
        """Yield the sorted ``(first, stop)`` token ranges that could be entities in the optimal labelling."""
        padded = [""] * CONTEXT_TOKENS + passage.pieces + [""] * MAX_TOKENS
        for start in range(0, len(passage), _TOKENS_AT_ONCE):
            pieces = padded[
                start : start + CONTEXT_TOKENS + _TOKENS_AT_ONCE + MAX_TOKENS
            ]
            firsts, stops = self._contenders_among(pieces) + (start - CONTEXT_TOKENS)
            yield from sorted(zip(firsts.tolist(), stops.tolist()))

    def _contenders_among(self, pieces: list[str]) -> np.ndarray:
        """Return the first and stop token indices of the segments in a chunk that survive pruning.

        ``gains`` bounds the score relative to plain text, indexed by length - 1, first token and label.
        No segment starts in the first ``CONTEXT_TOKENS`` or last ``MAX_TOKENS`` pieces. Positions outside the text
        are padded with empty strings.
        """
        features = np.frombuffer(
            b"".join(map(self._traits.__getitem__, pieces)), _TOKEN_FEATURE_DTYPE
        )
        firsts = np.arange(CONTEXT_TOKENS, len(pieces) - MAX_TOKENS)
        lasts = firsts + _TOKEN_OFFSETS
        first = features[CONTEXT_TOKENS:-MAX_TOKENS]
        previous = features[CONTEXT_TOKENS - 1 : -MAX_TOKENS - 1]

        def sum_per_segment(name: str) -> np.ndarray:
            prefix_sums = features[name].cumsum()
            return (
                prefix_sums.take(lasts)
                - prefix_sums[CONTEXT_TOKENS - 1 : -MAX_TOKENS - 1]
            )

        start_rows = [
            first["first"],
            first["prefix"],
            previous["before"],
            previous["shape before"],
        ]
        bigram_bounds = self._weights.take(
            [features["pair from"].take(firsts - 2), previous["pair to"]], axis=0
        ).min(axis=0)
        end_rows = [
            features["last"][:-1],
            features["last word"][:-1],
            features["shape after"][1:],
        ]
        gains = self._weights.take(end_rows, axis=0).sum(axis=0).take(lasts, axis=0)
        gains += (
            self._weights.take(
                [*start_rows, *self._cue_rows(features, firsts)], axis=0
            ).sum(axis=0)
            + bigram_bounds
        )

        class_masks = (features["classes"] | features["spaces"]).take(lasts)
        class_masks[0] = first["classes"]
        for offset in range(1, MAX_TOKENS):
            class_masks[offset] |= class_masks[offset - 1]
        mask_indices = self._known.searchsorted(class_masks, "right") - 1
        mask_indices *= self._known.take(mask_indices) == class_masks
        length_buckets = np.clip(
            (sum_per_segment("length") - first["gap"]) // LENGTH_STEP,
            0,
            MAX_LENGTH_STEPS,
        )
        gains += self._by_classes.take(
            (mask_indices * MAX_TOKENS + _TOKEN_OFFSETS) * (MAX_LENGTH_STEPS + 1)
            + length_buckets,
            axis=0,
        )

        count_rows = (
            _TOKEN_OFFSETS * (MAX_TOKENS + 1) + sum_per_segment("is plain")
        ) * (MAX_DIGITS + 1)
        count_rows = (
            count_rows + np.minimum(sum_per_segment("digits"), MAX_DIGITS)
        ) * 2 + (class_masks & _LETTER_MASK > 0)
        count_rows[sum_per_segment("breaks line") > first["breaks line"]] = -1
        gains += self._by_counts.take(count_rows, axis=0)

        offsets, positions = np.divmod(
            np.unique(np.flatnonzero(gains >= 0) // gains.shape[2]), len(firsts)
        )
        segments = np.array([positions, positions + offsets + 1]) + CONTEXT_TOKENS
        gains = gains[offsets, positions]
        spelling_bounds = self._any_spelling[mask_indices[offsets, positions]]
        is_viable = self._can_win(segments, gains, len(pieces))
        segments = segments[:, is_viable]
        if not is_viable.any():
            return segments
        refined_gains = (gains - spelling_bounds)[is_viable] + self._spelling(
            pieces, features, segments
        )
        return segments[:, self._can_win(segments, refined_gains, len(pieces))]

    def _can_win(
        self, segments: np.ndarray, gains: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        """Return a mask of the segments that can still score at least as high as plain text, given their neighbours.

        A side with no adjacent candidate must border plain text. Near chunk boundaries, candidates from other
        chunks may be adjacent.
        """
        firsts, stops = segments
        is_start, is_stop = np.zeros((2, n_tokens), bool)
        is_start[firsts] = is_start[-MAX_TOKENS:] = is_stop[stops] = is_stop[
            : CONTEXT_TOKENS + MAX_TOKENS
        ] = True
        penalties = (
            ~is_stop[firsts, None] * self._after_plain
            + ~is_start[stops, None] * self._before_plain
        )
        return (gains >= penalties).any(axis=1)

    def _spelling(
        self, pieces: list[str], features: np.ndarray, segments: np.ndarray
    ) -> np.ndarray:
        """Return the sum of the exact shape and pattern weights for each segment."""
        pattern, (starts, ends) = get_char_pattern("".join(pieces)), features[
            "length"
        ].cumsum().take(segments - 1)
        char_ranges = zip(
            (starts + features["gap"].take(segments[0])).tolist(), ends.tolist()
        )
        rows = np.frombuffer(
            b"".join(
                [self._spellings[pattern[start:end]] for start, end in char_ranges]
            ),
            np.int32,
        )
        return self._weights.take(rows[::2], axis=0) + self._weights.take(
            rows[1::2], axis=0
        )

    def _spelling_rows(self, pattern: str) -> bytes:
        return struct.pack(
            "=2i",
            self._row("shape", get_word_shape(pattern)),
            self._row("pattern", pattern),
        )

    def _cue_rows(
        self, features: np.ndarray, firsts: np.ndarray
    ) -> Iterator[np.ndarray]:
        cue_positions = np.concatenate([[-1, -1], np.flatnonzero(features["is cue"])])
        n_prior_cues = features["is cue"].cumsum().take(firsts - 1)
        for role, positions in zip(
            _CUE_ROLES,
            [cue_positions.take(n_prior_cues + 1), cue_positions.take(n_prior_cues)],
        ):
            yield np.where(
                positions >= firsts - CONTEXT_TOKENS,
                features[role][positions],
                self._row(role, ""),
            )

    def _traits_of(self, piece: str) -> bytes:
        token, get_row = piece.lstrip(), self._rows.get
        pattern = get_char_pattern(piece)
        word = token.lower()
        first_row, last_row, before_row, after_row, *counts = self._forms[pattern]
        prefix = get_prefix(token, pattern.lstrip()) if token else ""
        record = struct.pack(
            _STRUCT_FORMAT,
            first_row if token and can_begin(token) else self._never,
            get_row(
                ("prefix" if len(prefix) == PREFIX_LENGTH else "prefix from", prefix), 0
            ),
            last_row if token and can_end(token) else self._never,
            get_row(("last word", word), 0),
            get_row(("before", word), 0),
            get_row(("pair from", word), 0),
            get_row(("pair to", word), 0),
            before_row,
            after_row,
            get_row(("cue", word), 0),
            get_row(("earlier cue", word), 0),
            word.isidentifier(),
            *counts,
        )
        return self._records[record]

    def _form_of(self, raw_pattern: str) -> tuple[int, ...]:
        """Return the token features that depend only on the character pattern, including leading whitespace."""
        pattern = raw_pattern.lstrip()
        shape = get_word_shape(pattern)
        gap = raw_pattern.removesuffix(pattern)
        rows = (
            self._row(role, shape)
            for role in ["first", "last", "shape before", "shape after"]
        )
        return (
            *rows,
            shape == "a",
            pattern.count("9"),
            "\n" in gap,
            len(gap),
            len(raw_pattern),
            _char_class_mask(pattern),
            _char_class_mask(gap),
        )

    def _of_classes(self, class_mask: int) -> tuple[np.ndarray, np.ndarray]:
        """Return bounds for shape and pattern, and for all class-dependent features by token count and length bucket.

        A mask of -1 represents any set of character classes that has no weights.
        """

        def get_class_weight(name: str, count: int) -> np.ndarray:
            classes = "".join(
                sorted(
                    character
                    for character, bit in _CHAR_CLASS_BITS.items()
                    if class_mask & bit
                )
            )
            return self._weight(
                *(
                    (f"{name} with", class_mask)
                    if class_mask & _OTHER_CLASS_BIT
                    else (name, classes)
                ),
                count,
            )

        def get_outcomes(required: str, allowed: str | None = None) -> list[bool]:
            can_match = class_mask & _char_class_mask(required) and not (
                allowed and class_mask & ~(_char_class_mask(allowed) | _OTHER_CLASS_BIT)
            )
            return [False, True] if class_mask < 0 or can_match else [False]

        shapes = [
            ("shape", MIXED_SHAPE) if is_mixed else ("shape with", class_mask)
            for is_mixed in get_outcomes("9Aa½", "9Aa")
        ]
        checks = [
            ("checks", *results)
            for results in product(
                get_outcomes("9", "9 -"), get_outcomes(".:"), get_outcomes("@")
            )
        ]
        spelling_bound = self._most(shapes) + self._weight("pattern with", class_mask)
        by_tokens = np.array(
            [get_class_weight("classes", offset + 1) for offset in range(MAX_TOKENS)]
        )
        by_length = np.array(
            [
                get_class_weight("length", bucket)
                for bucket in range(MAX_LENGTH_STEPS + 1)
            ]
        )
        return spelling_bound, np.concatenate(
            spelling_bound + self._most(checks) + by_tokens[:, None] + by_length
        )

    def _of_counts(
        self, boundary_gains: np.ndarray, plain_transition: float
    ) -> np.ndarray:
        """Tabulate transition and feature scores by token, plain word and digit counts, and presence of letters.

        The last row is ``-inf`` and is used to exclude invalid segments.
        """
        cases = list(
            product(
                range(MAX_TOKENS),
                range(MAX_TOKENS + 1),
                range(MAX_DIGITS + 1),
                [False, True],
            )
        )
        rows = [
            [
                self._row("tokens", offset + 1),
                self._row("plain words", n_plain),
                self._row("digits", n_digits, has_letters),
            ]
            for offset, n_plain, n_digits, has_letters in cases
        ]
        transition_gains = boundary_gains - np.array(cases)[:, :1] * plain_transition
        return np.vstack(
            [
                self._weights[rows].sum(axis=1) + transition_gains,
                self._weights[self._never],
            ]
        ).astype(np.float32)

    def _row(self, *feature: Hashable) -> int:
        return self._rows.get(feature, 0)

    def _weight(self, *feature: Hashable) -> np.ndarray:
        return self._weights[self._row(*feature)]

    def _most(self, features: list[tuple]) -> np.ndarray:
        return np.max([self._weight(*feature) for feature in features], axis=0)


def _bounding_keys(name: str, *values) -> list[Hashable]:
    """Return the coarser keys under which a feature is grouped to compute upper bounds."""
    if name in ("shape", "pattern", "classes", "length"):
        return [(f"{name} with", _char_class_mask(values[0]), *values[1:])]
    if name == "prefix":
        return [
            ("prefix from", values[0][:length]) for length in range(1, PREFIX_LENGTH)
        ]
    return (
        [("pair from", values[0]), ("pair to", values[1])]
        if name == "two before"
        else []
    )


def _char_class_mask(pattern: str) -> int:
    return sum(
        {
            _CHAR_CLASS_BITS.get(character, _OTHER_CLASS_BIT)
            for character in set(pattern)
        }
    )
