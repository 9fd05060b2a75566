"""Suffix arrays and longest common prefix (LCP) arrays for integer sequences.

The sequence must end in a unique sentinel, so that no suffix is a prefix of another.
"""

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order.

    Uses prefix doubling (Manber and Myers, 1993): suffixes that share their first `prefix_length`
    symbols are sorted by the rank of the suffix that follows. Each pass sorts only the suffixes
    that are still tied, so natural-language text needs just two or three full-size passes.
    """
    suffix_array = np.arange(len(symbols))
    ranks = np.empty(len(symbols), np.int64)
    tied_indices = np.arange(len(symbols))
    keys = symbols
    prefix_length = 1
    while len(tied_indices):
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        suffixes = suffix_array[tied_indices][sort_order]
        suffix_array[tied_indices] = suffixes
        is_group_start = np.r_[True, keys[1:] != keys[:-1], True]
        ranks[suffixes] = np.maximum.accumulate(
            np.where(is_group_start[:-1], tied_indices, 0)
        )
        is_tied = ~(is_group_start[:-1] & is_group_start[1:])
        tied_indices = tied_indices[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * len(symbols) + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array.

    Only irreducible values are computed directly: those of adjacent suffixes preceded by different
    symbols, which correspond to maximal repeats. Every other value is one less than that of the
    suffix starting one position earlier
    (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    preceding_symbols = symbols[suffix_array - 1]
    irreducible = np.flatnonzero(preceding_symbols[1:] != preceding_symbols[:-1])
    prev_suffixes = suffix_array[irreducible]
    next_suffixes = suffix_array[irreducible + 1]
    match_ends = np.arange(len(symbols))
    match_ends[next_suffixes] += _common_prefix_lengths(
        symbols, prev_suffixes, next_suffixes
    )
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def longest_repeat_lengths(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position.

    Suffixes that start with the same repeat form an LCP interval of the suffix array, and these
    intervals nest. A suffix's longest repeat is the depth of its innermost enclosing interval,
    which is the larger of its LCP values with its two neighbours.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.r_[build_lcp_array(symbols, suffix_array), 0]
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    return lengths


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each suffix pair's LCP length, comparing growing blocks until a mismatch is found."""
    lengths = np.zeros(len(left), np.int64)
    active = np.flatnonzero(symbols[left] == symbols[right])
    block_size = 2
    while len(active):
        offsets = lengths[active, None] + np.arange(block_size)
        left_symbols = symbols.take(left[active, None] + offsets, mode="clip")
        mismatches = left_symbols != symbols.take(
            right[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), block_size)
        active = active[~has_mismatch]
        block_size = min(2 * block_size, len(symbols) // max(len(active), 1))
    return lengths
