"""Find repeats in an integer sequence using its suffix array and longest common prefix (LCP) array."""

from typing import NamedTuple

import numpy as np

from trackloom.llm.kernels.arrays import run_start_mask

COMPARISONS_PER_STEP = 2**20


class Repeats(NamedTuple):
    """One start position and the length of each maximal repeat, plus a mask of the symbols covered by any repeat."""

    start: np.ndarray
    length: np.ndarray
    covered: np.ndarray


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. The last symbol must be a unique sentinel.

    Uses prefix doubling, re-sorting only the suffixes that are still tied in each pass.
    """
    order = np.argsort(symbols)
    rank = np.empty_like(order)
    unresolved = np.arange(len(order))
    keys = symbols[order]
    prefix_length = 1
    while len(unresolved):
        is_start = run_start_mask(keys)
        rank[order[unresolved]] = np.maximum.accumulate(
            np.where(is_start, unresolved, 0)
        )
        unresolved = unresolved[~(is_start & np.append(is_start[1:], True))]
        tied = order[unresolved]
        keys = rank[tied] * len(order) + rank[tied + prefix_length]
        by_key = np.argsort(keys)
        order[unresolved], keys, prefix_length = (
            tied[by_key],
            keys[by_key],
            2 * prefix_length,
        )
    return order


def _match_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the common prefix length of each suffix pair, comparing exponentially growing windows."""
    lengths = np.zeros_like(left)
    active = np.flatnonzero(symbols[left] == symbols[right])
    width = 1
    while len(active):
        width = max(1, min(2 * width, COMPARISONS_PER_STEP // len(active)))
        offsets = lengths[active] + np.arange(width)[:, None]
        equal = symbols.take(left[active] + offsets, mode="clip") == symbols.take(
            right[active] + offsets, mode="clip"
        )
        n_matched = np.logical_and.accumulate(equal).sum(axis=0)
        lengths[active] += n_matched
        active = active[n_matched == width]
    return lengths


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each suffix in `order` and its predecessor.

    Adjacent suffixes preceded by the same symbol have an LCP one less than the pair starting one position earlier.
    Only the other pairs are compared, in O(n log n) total (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    irreducible = np.flatnonzero(run_start_mask(symbols[order - 1]))[1:]
    match_ends = np.arange(len(order))
    match_ends[order[irreducible]] += _match_lengths(
        symbols, order[irreducible], order[irreducible - 1]
    )
    return np.maximum.accumulate(match_ends)[order] - order


def lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the prefix length, first rank and last rank of each LCP interval with a non-empty prefix."""
    lcp = np.append(lcp, 0)
    changes = np.flatnonzero(np.diff(lcp)) + 1
    stack, intervals = [(0, 0)], []
    for rank, length in zip(changes.tolist(), lcp[changes].tolist()):
        first = rank - 1
        while length < stack[-1][0]:
            prefix_length, first = stack.pop()
            intervals += prefix_length, first, rank - 1
        if length > stack[-1][0]:
            stack.append((length, first))
    return np.array(intervals, np.int64).reshape(-1, 3).T


def maximal_repeats(symbols: np.ndarray, min_length: int) -> Repeats:
    """Find repeats of at least `min_length` non-negative symbols that would lose an occurrence if extended."""
    symbols = np.append(symbols, -1)
    order = suffix_array(symbols)
    lcp = lcp_array(symbols, order)
    lcp[lcp < min_length] = 0

    length, first, last = lcp_intervals(lcp)
    left_changes = np.cumsum(run_start_mask(symbols[order - 1]))
    is_maximal = left_changes[last] > left_changes[first]

    # LCP intervals are nested. A suffix's innermost interval gives its longest span, which contains all the others.
    positions = np.arange(len(order))
    span_ends = positions.copy()
    span_ends[order] += np.maximum(lcp, np.append(lcp[1:], 0))
    covered = np.maximum.accumulate(span_ends) > positions
    return Repeats(order[first[is_maximal]], length[is_maximal], covered[:-1])
