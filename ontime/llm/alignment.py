"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

import numpy as np


def find_lcs_positions(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Return the indices in ``source`` of one longest common subsequence of the two arrays."""
    common_indices = np.flatnonzero(np.isin(source, target))
    return common_indices[
        _align(source[common_indices], target[np.isin(target, source)])
    ].tolist()


def _align(source: np.ndarray, target: np.ndarray) -> list[int]:
    """Return the LCS indices in ``source``, matching the common prefix and suffix first.

    Both are always part of an LCS, and for pages they account for most of it.
    """
    prefix_len = _common_prefix_length(source, target)
    suffix_len = _common_prefix_length(
        source[prefix_len:][::-1], target[prefix_len:][::-1]
    )
    middle_indices = _align_halves(
        source[prefix_len : len(source) - suffix_len],
        target[prefix_len : len(target) - suffix_len],
    )
    return [
        *range(prefix_len),
        *(prefix_len + idx for idx in middle_indices),
        *range(len(source) - suffix_len, len(source)),
    ]


def _align_halves(source: np.ndarray, target: np.ndarray) -> list[int]:
    if len(source) <= 1 or not len(target):
        return np.flatnonzero(np.isin(source, target)).tolist()
    mid = len(source) // 2
    split_idx = np.argmax(
        _compute_lcs_lengths(source[:mid], target)
        + _compute_lcs_lengths(source[mid:][::-1], target[::-1])[::-1]
    )
    return [
        *_align(source[:mid], target[:split_idx]),
        *(mid + idx for idx in _align(source[mid:], target[split_idx:])),
    ]


def _compute_lcs_lengths(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``source`` and each prefix of ``target``."""
    lengths = np.zeros(len(target) + 1, np.int32)
    for value in source:
        lengths[1:] = np.maximum.accumulate(
            np.where(target == value, lengths[:-1] + 1, lengths[1:])
        )
    return lengths


def _common_prefix_length(source: np.ndarray, target: np.ndarray) -> int:
    min_len = min(len(source), len(target))
    return int(np.append(source[:min_len] == target[:min_len], False).argmin())
