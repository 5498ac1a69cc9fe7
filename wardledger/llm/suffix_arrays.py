"""Suffix array construction and longest previous factor (LPF) computation for one partition of suffixes.

Among the suffixes that occur earlier in the corpus, the one with the longest common prefix (LCP) with a given
suffix is the nearest one to its left or right in the suffix array (Crochemore and Ilie, "Computing
Longest Previous Factor in linear time and applications", 2008).
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or -1 if none. Values must be non-negative."""
    # Sparse table: level k holds the minimum of the 2^k values ending at each index. A -1 sentinel ends every search.
    sparse_table = [np.concatenate([np.array([-1], values.dtype), values])]
    for level in range(len(values).bit_length() - 1):
        prev_level, step = sparse_table[-1], 1 << level
        sparse_table.append(
            np.concatenate(
                [prev_level[:step], np.minimum(prev_level[step:], prev_level[:-step])]
            )
        )
    indices = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        indices[np.flatnonzero(sparse_table[level][indices] >= values)] -= 1 << level
    return indices - 1


def find_next_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's next smaller value, or -1 if none. Values must be non-negative."""
    reversed_indices = find_previous_smaller(values[::-1].copy())[::-1]
    return np.where(reversed_indices < 0, -1, len(values) - 1 - reversed_indices)


def longest_previous_factors(
    data: np.ndarray, starts: np.ndarray, positions: np.ndarray, max_length: int
) -> np.ndarray:
    """For the suffix of `data` at each start offset, return its maximum LCP length with any earlier suffix.

    `positions` gives the suffixes' order in the corpus; suffixes with equal positions do not match each other.
    Only the first `max_length` bytes of each suffix are compared, which caps the result. They must be in bounds.
    """
    prefixes = sliding_window_view(data, max_length)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{max_length}").ravel(), kind="stable")
    prefixes = prefixes.take(suffix_array, axis=0)
    positions = positions[suffix_array]
    max_lcp = np.zeros(len(starts), np.int64)
    mismatch_mask = np.ones((len(starts), max_length + 1), bool)
    for neighbour_indices in (
        find_previous_smaller(positions),
        find_next_smaller(positions),
    ):
        mismatch_mask[:, :max_length] = prefixes != prefixes.take(
            neighbour_indices, axis=0
        )
        max_lcp = np.maximum(
            max_lcp, mismatch_mask.argmax(axis=1) * (neighbour_indices >= 0)
        )
    factors = np.empty_like(max_lcp)
    factors[suffix_array] = max_lcp
    return factors
