"""Suffix array construction for a text shard, and substring search across shards.

Sorting follows Larsson and Sadakane, "Faster suffix sorting", 2007. Longest common prefix (LCP) computation follows
Kasai et al., "Linear-time longest-common-prefix computation in suffix arrays", 2001.
"""

from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_FIELD_BITS = 21
MAX_SHARD_BYTES = (1 << _FIELD_BITS) - 1
_LANE_LENGTH = 32
_PROBE_BATCH_SIZE = 1 << 15
_TAG_BITS = 22
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, in lexicographic order.

    Uses prefix doubling. The first pass sorts by as many symbols as fit in a key. Each later pass sorts only the
    groups that are still tied, by the rank ``depth`` bytes ahead, which doubles the depth.
    """
    size = len(text)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    keys, depth = _pack_leading_symbols(text)
    suffix_array = np.arange(size, dtype=np.int32)
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys = (keys << _FIELD_BITS) | suffixes
        keys.sort()
        suffixes = keys & MAX_SHARD_BYTES
        keys = keys >> _FIELD_BITS
        is_group_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate((slots + 1) * is_group_start[:-1])
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = (ranks[suffixes].astype(np.int64) << _FIELD_BITS) | ranks.take(
            suffixes + depth, mode="clip"
        )
        depth *= 2
    return suffix_array


def _pack_leading_symbols(text: np.ndarray) -> tuple[np.ndarray, int]:
    """Return each suffix's leading symbols as an integer key, and the symbols per key. Symbol 0 marks end of text."""
    alphabet = np.cumsum(np.bincount(text, minlength=256) > 0)
    symbol_bits = max(1, int(alphabet[-1]).bit_length())
    depth = 2 * _FIELD_BITS // symbol_bits
    symbols = np.concatenate([alphabet[text], np.zeros(depth, np.int64)])
    keys = np.zeros(len(text), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(text)]
    return keys, depth


def compute_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in ``suffix_array``, capped at ``limit`` bytes.

    A suffix's LCP is at most one less than that of the suffix starting one byte earlier, so the comparison resumes
    from there. The text is split into lanes to vectorize these steps. Most comparisons end within eight bytes;
    only the rest scan ``limit`` bytes.
    """
    size = len(text)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    padded = np.concatenate([text, np.zeros(limit + 8, np.uint8)])
    words = pack_bytes(padded)
    windows = sliding_window_view(padded, limit + 1)
    lengths = np.zeros(size, np.int32)
    lcp = np.zeros(-(-size // _LANE_LENGTH), np.int64)
    for step in range(_LANE_LENGTH):
        positions = np.arange(step, size, _LANE_LENGTH)
        prev_positions = predecessors[step::_LANE_LENGTH]
        max_lcp = np.minimum(size - np.maximum(positions, prev_positions), limit)
        lcp = np.minimum(np.maximum(lcp[: len(positions)] - 1, 0), max_lcp)
        positions = positions + lcp
        prev_positions = prev_positions + lcp
        diff_bits = words[positions] ^ words[prev_positions]
        matched_bytes = (np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3).astype(
            np.int64
        )
        long_matches = np.flatnonzero((diff_bits == 0) & (lcp + 8 < max_lcp))
        mismatches = (
            windows[positions[long_matches]] != windows[prev_positions[long_matches]]
        )
        mismatches[:, limit] = True
        matched_bytes[long_matches] = mismatches.argmax(axis=1)
        lengths[step::_LANE_LENGTH] = lcp = np.minimum(lcp + matched_bytes, max_lcp)
    return lengths[suffix_array]


def _overlapping_view(text: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view with one ``dtype`` value at every byte offset of the text, zero-padded at the end."""
    padded = np.concatenate([text, np.zeros(dtype.itemsize, np.uint8)])
    return np.ndarray(len(text), dtype, padded, strides=(1,))


def pack_bytes(text: np.ndarray, width: int = 8) -> np.ndarray:
    """Pack the ``width`` bytes starting at each offset into a 64-bit word."""
    return _overlapping_view(text, np.dtype("<u8")) << np.uint64(64 - 8 * width)


class Shard:
    """A suffix array index over concatenated text chunks. A window is a ``length``-byte substring of one chunk."""

    def __init__(self, chunks: Sequence[bytes], length: int):
        text = np.frombuffer(b"".join(chunks), np.uint8)
        self.sizes = np.array([len(chunk) for chunk in chunks])
        self.starts = np.cumsum(self.sizes) - self.sizes
        self._strings = _overlapping_view(text, np.dtype(f"S{length}"))
        self._order = build_suffix_array(text)
        is_window = np.arange(len(text)) + length <= np.repeat(
            self.starts + self.sizes, self.sizes
        )
        self._tags = _hash_window_ends(text, length)
        self._has_tag = np.zeros(1 << _TAG_BITS, bool)
        self._has_tag[self._tags[is_window]] = True
        groups = np.cumsum(compute_lcp_array(text, self._order, length) < length)
        window_counts = np.bincount(groups, is_window[self._order])[groups]
        self._equals_a_window = window_counts > 0
        is_window[self._order[window_counts > 1]] = False
        self.lone_windows = np.flatnonzero(is_window)

    def piece_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1

    def found_in(self, other: "Shard", positions: np.ndarray) -> np.ndarray:
        """Return a mask of the windows at ``positions`` that also occur in ``other``.

        Binary-searches the other shard's suffix array. Prefiltering by hash tag skips most searches that would miss.
        """
        found = other._has_tag[self._tags[positions]]
        suffix_array = other._order.astype(np.intp)
        candidates = np.flatnonzero(found)
        for start in range(0, len(candidates), _PROBE_BATCH_SIZE):
            batch = candidates[start : start + _PROBE_BATCH_SIZE]
            probes = self._strings[positions[batch]]
            slots = (
                np.searchsorted(
                    other._strings, probes, side="right", sorter=suffix_array
                )
                - 1
            )
            found[batch] = (
                other._strings[suffix_array[slots]] == probes
            ) & other._equals_a_window[slots]
        return found


def _hash_window_ends(text: np.ndarray, length: int) -> np.ndarray:
    """Compute a short hash of the leading and trailing bytes of the ``length``-byte window at each offset."""
    width = min(length, 8)
    words = pack_bytes(text, width)
    mixed = (
        ((words * ODD_MULTIPLIER) >> np.uint64(16)) ^ np.roll(words, width - length)
    ) * ODD_MULTIPLIER
    return (mixed >> np.uint64(64 - _TAG_BITS)).astype(np.int32)
