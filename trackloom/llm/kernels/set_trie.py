"""Join two bounded blocks of sorted sets on Jaccard similarity, using a trie built over one of them."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from trackloom.llm.kernels.arrays import lengths_to_offsets


class Sets(NamedTuple):
    """Sorted sets, filtered to the elements that occur in at least two sets and encoded by dense rank."""

    elements: np.ndarray
    offsets: np.ndarray
    bits: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray) -> "Sets":
        """Build from the concatenation of each set's sorted values."""
        _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
        shared = (counts > 1)[inverse]
        set_idx = np.arange(len(lengths)).repeat(lengths)[shared]
        elements = (np.cumsum(counts > 1) - 1)[inverse[shared]]
        bits = np.zeros((len(lengths), elements.max(initial=0) // 64 + 1), np.uint64)
        np.bitwise_or.at(
            bits,
            (set_idx, elements // 64),
            np.uint64(1) << (elements % 64).astype(np.uint64),
        )
        offsets = lengths_to_offsets(np.bincount(set_idx, minlength=len(lengths)))
        return cls(elements, offsets, bits, set_idx << 32 | elements)

    def path(self, member: int) -> np.ndarray:
        """Return the elements of one set."""
        return self.elements[self.offsets[member] : self.offsets[member + 1]]

    def overlaps(
        self, members: np.ndarray, other: int, first: int, last: int
    ) -> np.ndarray:
        """Count the elements in `[first, last]` that each of `members` shares with `other`."""
        words = slice(first // 64, last // 64 + 1)
        mask = self.bits[other, words].copy()
        mask[0] &= 2**64 - (1 << first % 64)
        mask[-1] &= (2 << last % 64) - 1
        return np.bitwise_count(self.bits[members, words] & mask).sum(
            axis=1, dtype=np.int64
        )

    def remaining(self, members: np.ndarray, last: int) -> np.ndarray:
        """Count the elements greater than `last` in each of `members`."""
        return self.offsets[members + 1] - self.keys.searchsorted(
            members << 32 | last, "right"
        )


class Node(NamedTuple):
    """Node of a path-compressed trie. All `members` share a prefix of `depth` elements."""

    members: list[int]
    depth: int
    ending: list[int]
    children: list["Node"]


def build_trie(sets: Sets, members: Sequence[int]) -> Node:
    """Build a path-compressed trie over one or more of the sets."""
    paths = {member: sets.path(member) for member in members}
    roots: list[Node] = []
    stack = [
        (
            sorted(paths, key=lambda member: paths[member].astype(">u4").tobytes()),
            0,
            roots,
        )
    ]
    while stack:
        group, parent_depth, siblings = stack.pop()
        # Paths are sorted, so the common prefix of the first and last is shared by the whole group.
        first, last = paths[group[0]], paths[group[-1]]
        depth = min(len(first), len(last))
        if len(group) > 1 and len(
            mismatches := np.flatnonzero(
                first[parent_depth:depth] != last[parent_depth:depth]
            )
        ):
            depth = parent_depth + int(mismatches[0])
        node = Node(
            group,
            depth,
            [member for member in group if len(paths[member]) == depth],
            [],
        )
        siblings.append(node)
        branches = groupby(
            group[len(node.ending) :], key=lambda member: paths[member][depth]
        )
        stack += [(list(branch), depth, node.children) for _, branch in branches]
    return roots[0]


def find_similar_sets(
    sets: Sets,
    sizes: np.ndarray,
    indexed: np.ndarray,
    probes: np.ndarray,
    threshold: Fraction,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each `indexed` set that has matches, along with the matching `probes` that have a higher index.

    All probes traverse the trie together. The overlap with an edge is computed once for all sets below it. A probe is
    pruned from a subtree once it, or the subtree's longest path, has too few elements left to reach the threshold.
    """
    lengths = np.diff(sets.offsets)
    size_coef = threshold.numerator
    overlap_coef = threshold.numerator + threshold.denominator

    def meets_threshold(
        overlap: np.ndarray, members: np.ndarray, size: int
    ) -> np.ndarray:
        return overlap * overlap_coef >= (sizes[members] + size) * size_coef

    stack = [
        (build_trie(sets, indexed.tolist()), 0, probes, np.zeros(len(probes), np.int64))
    ]
    while stack:
        node, parent_depth, active, overlap = stack.pop()
        if node.depth > parent_depth:
            first, last = sets.path(node.members[0])[
                [parent_depth, node.depth - 1]
            ].tolist()
            probe_start = active.searchsorted(min(node.members), "right")
            active = active[probe_start:]
            overlap = overlap[probe_start:] + sets.overlaps(
                active, node.members[0], first, last
            )
            if node.children:
                max_remaining = np.minimum(
                    sets.remaining(active, last),
                    lengths[node.members].max() - node.depth,
                )
                is_candidate = meets_threshold(
                    overlap + max_remaining, active, sizes[node.members].min()
                )
                active, overlap = active[is_candidate], overlap[is_candidate]
        for member in node.ending:
            matches = active[
                meets_threshold(overlap, active, sizes[member]) & (active > member)
            ]
            if len(matches):
                yield member, matches
        if len(active):
            stack += [(child, node.depth, active, overlap) for child in node.children]
