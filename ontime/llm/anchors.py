"""Content-defined chunking that assigns the same anchor to identical windows in any two texts.

A window's anchor is the minimum hash of the n-grams it contains (Schleimer, Wilkerson and Aiken, "Winnowing",
2003). Adjacent windows usually share an anchor, so a text has far fewer runs than windows.
"""

from collections.abc import Iterator

import numpy as np

from ontime.llm.suffix_arrays import ODD_MULTIPLIER, pack_bytes

# Periodic text has the same anchor throughout, so runs longer than this are split.
MAX_RUN_WINDOWS = 1024
_WINDOW_BATCH_SIZE = 1 << 16


def iter_anchored_runs(
    text: bytes, length: int, gram: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(start, stop, anchor)`` runs that cover the start offset of every ``length``-byte window exactly once."""
    data = np.frombuffer(text, np.uint8)
    width = min(gram, 8)
    for offset in range(0, len(text) - length + 1, _WINDOW_BATCH_SIZE):
        chunk = data[offset : offset + _WINDOW_BATCH_SIZE + length - 1]
        hashes = _reduce_sliding_windows(
            pack_bytes(chunk, width)[: len(chunk) - width + 1],
            gram,
            _hash_pair,
            reach=width,
        )
        anchors = _reduce_sliding_windows(
            (hashes * ODD_MULTIPLIER).view(np.int64), length - gram + 1, np.minimum
        )
        run_starts = [0, *(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1).tolist()]
        for run_start, run_stop, anchor in zip(
            run_starts, [*run_starts[1:], len(anchors)], anchors[run_starts].tolist()
        ):
            for start in range(run_start, run_stop, MAX_RUN_WINDOWS):
                yield offset + start, offset + min(
                    start + MAX_RUN_WINDOWS, run_stop
                ), anchor


def _reduce_sliding_windows(
    values: np.ndarray, width: int, combine, reach: int = 1
) -> np.ndarray:
    """Combine values that each span ``reach`` positions into windows of ``width``, doubling the span at each step."""
    while reach < width:
        step = min(reach, width - reach)
        values = combine(values[:-step], values[step:])
        reach = reach + step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed
