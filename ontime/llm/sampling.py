"""Seeded sampling that any task can reproduce independently: per-shard source counts and index permutations."""

import numpy as np

_FEISTEL_ROUNDS = 6


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def permute_indices(indices: np.ndarray, size: int, key: list[int]) -> np.ndarray:
    """Map indices through a pseudorandom permutation of ``range(size)`` without materializing the permutation.

    A Feistel network permutes the range rounded up to a power of four. Out-of-range values are permuted again
    until they fall within range (cycle walking).
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half_bits) - 1)
    subkeys = np.random.SeedSequence(key).generate_state(_FEISTEL_ROUNDS, np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys:
            left, right = right, left ^ (splitmix64_finalize(right ^ subkey) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def compute_shard_counts(
    quotas: np.ndarray, shard: int, shard_slots: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-source slot counts for all preceding shards combined and for this shard.

    The shard range is bisected repeatedly, and a multinomial draw seeded by the range allocates slots to its first
    half. A shard therefore needs only the draws on its own bisection path, and counts across shards sum to ``quotas``.
    """
    preceding_counts = np.zeros_like(quotas)
    first = 0
    stop = -(-int(quotas.sum()) // shard_slots)
    while stop - first > 1:
        middle = (first + stop) // 2
        left_counts = _draw_capped_multinomial(
            quotas,
            (middle - first) * shard_slots,
            np.random.default_rng([seed, first, stop]),
        )
        if shard < middle:
            quotas, stop = left_counts, middle
        else:
            preceding_counts = preceding_counts + left_counts
            quotas = quotas - left_counts
            first = middle
    return preceding_counts, quotas


def _draw_capped_multinomial(
    quotas: np.ndarray, slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts in proportion to the quotas, resampling any slots that exceed a quota."""
    counts = np.zeros_like(quotas)
    while unassigned := slots - counts.sum():
        capacity = quotas - counts
        counts += np.minimum(
            rng.multinomial(unassigned, capacity / capacity.sum()), capacity
        )
    return counts
