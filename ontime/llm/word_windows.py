"""Sliding word windows, grouped into pieces so that most windows can be compared in bulk.

Each window's anchor is its minimum n-gram hash, as in winnowing (Schleimer et al., 2003). A piece is a span of
consecutive windows anchored at the same position. The anchor depends only on a window's words, so identical windows
belong to pieces with equal anchors, and never to the same piece.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

# One odd multiplier per word of an n-gram. The n-gram size affects only performance, never the result.
_HASH_MULTIPLIERS = np.array(
    [xxh3_64_intdigest(bytes([i])) | 1 for i in range(12)], np.uint64
)
_WINDOW_BATCH_SIZE = 1 << 14


def pieces(words: list[bytes], length: int) -> Iterator[tuple[int, int, bytes, int]]:
    """Yield ``(start, stop, digest, anchor)`` per piece. Each window of ``length`` words is in exactly one piece."""
    if len(words) < length:
        return
    multipliers = _HASH_MULTIPLIERS[:length]
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    ngram_hashes = np.correlate(word_hashes, multipliers).view(np.int64)
    candidates = sliding_window_view(ngram_hashes, length - len(multipliers) + 1)
    offsets = [
        candidates[i : i + _WINDOW_BATCH_SIZE].argmin(axis=1)
        for i in range(0, len(candidates), _WINDOW_BATCH_SIZE)
    ]
    anchor_idx = np.concatenate(offsets) + np.arange(len(candidates))
    starts = [0, *(np.flatnonzero(anchor_idx[1:] != anchor_idx[:-1]) + 1).tolist()]
    for (start, next_start), anchor in zip(
        pairwise([*starts, len(anchor_idx)]), ngram_hashes[anchor_idx[starts]].tolist()
    ):
        stop = next_start + length - 1
        yield start, stop, xxh3_128_digest(b" ".join(words[start:stop])), anchor


def windows(
    words: list[bytes], start: int, stop: int, length: int
) -> Iterator[tuple[int, int, bytes]]:
    """Yield ``(start, stop, digest)`` for each window in a piece."""
    for i in range(start, stop - length + 1):
        yield i, i + length, xxh3_128_digest(b" ".join(words[i : i + length]))
