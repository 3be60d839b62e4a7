"""Fuzzy-match keys for 64-bit fingerprints, based on the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one of 4,096 codewords, its nearest codeword. Decoding a
word and its 23 neighbours gives one or six codeword indices, called its nearby indices. Two words within distance 2
share a nearby index, that of an intermediate word; at distance 1, each word's nearest codeword is nearby for the
other. See Berkovich and El-Qawasmeh, "Reversing the error-correction scheme for a fault-tolerant indexing", 2000.

Fingerprints are split into three segments. If two fingerprints are within distance 4, by the pigeonhole principle

* one segment is equal and another differs in at most two bits, so a segment and a nearby index match; or
* two segments differ in one bit and the third in at most two, so three indices match, including a nearest
  codeword on each side.
"""

from itertools import combinations, permutations, product

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_NEARBY = 6
# Bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_KIND_SHIFT = 3 * _INDEX_BITS


class GolayKeys:
    """Generate fuzzy-match keys from precomputed syndrome decoding tables."""

    def __init__(self) -> None:
        error_weights = range(4)
        error_patterns = np.array(
            [
                sum(1 << bit for bit in bits)
                for n in error_weights
                for bits in combinations(range(_WORD_BITS), n)
            ]
        )
        error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
        # The code is linear, so the XOR offsets from a word to its nearby codewords depend only on its syndrome.
        flip_masks = np.array([0, *(1 << bit for bit in range(_WORD_BITS))])
        xor_offsets = (
            flip_masks
            ^ error_patterns[_compute_syndromes(error_patterns[:, None] ^ flip_masks)]
        ) >> _CHECK_BITS
        self._steps = np.full((len(error_patterns), _NEARBY), -1)
        for syndrome, row in enumerate(xor_offsets.tolist()):
            distinct_offsets = list(dict.fromkeys(row))
            self._steps[syndrome, : len(distinct_offsets)] = distinct_offsets

    def nearby(self, words: np.ndarray) -> np.ndarray:
        """Return a row of nearby codeword indices for each 23-bit word, nearest first and padded with -1."""
        xor_offsets = self._steps[_compute_syndromes(words)]
        return np.where(
            xor_offsets < 0, -1, xor_offsets ^ (words >> _CHECK_BITS)[:, None]
        )

    def keys(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of keys and their fingerprints, with about 100 keys per fingerprint.

        Missing indices are -1, so any key built from one is negative and is filtered out.
        """
        segments = [
            (fingerprints >> bit_offset) & ((1 << width) - 1)
            for bit_offset, width in _SEGMENTS
        ]
        nearby_indices = [
            self.nearby(segment << (_WORD_BITS - width))
            for segment, (_, width) in zip(segments, _SEGMENTS)
        ]
        columns = [
            (nearby_indices[0][:, a] << 2 * _INDEX_BITS)
            | (nearby_indices[1][:, b] << _INDEX_BITS)
            | nearby_indices[2][:, c]
            for a, b, c in product(range(_NEARBY), repeat=3)
            if 0 in (a, b, c)
        ]
        for kind, (exact_segment, fuzzy_segment) in enumerate(
            permutations(range(3), 2), start=1
        ):
            columns.extend(
                (kind << _KIND_SHIFT)
                | (segments[exact_segment] << _INDEX_BITS)
                | nearby_indices[fuzzy_segment].T
            )
        keys = np.stack(columns, axis=1)
        return keys[keys >= 0], np.repeat(fingerprints, (keys >= 0).sum(axis=1))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words
