"""Depth-limited deep-shallow suffix sorting (Manzini and Ferragina, "Engineering a lightweight suffix array
construction algorithm", 2004).

Suffixes are bucketed by their first two bytes and sorted by multikey quicksort down to a shallow depth. Groups
that are still tied share a long prefix and are sorted with blind tries, where each node skips the common prefix
of its suffixes and branches on one byte. Both phases advance all unresolved groups together, so each step takes
only a few vectorized array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tieout.llm.arrays import (
    pack_prefix_keys,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)

_KEY_BYTES = 8
_BYTE_VALUES = 256 ** np.arange(_KEY_BYTES, dtype=np.uint64)


class _SuffixGroups(NamedTuple):
    """Groups of tied suffixes stored contiguously, with each group's size and start index in the suffix array."""

    suffixes: np.ndarray
    sizes: np.ndarray
    ranks: np.ndarray

    def where(self, mask: np.ndarray) -> _SuffixGroups:
        return _SuffixGroups(
            self.suffixes[np.repeat(mask, self.sizes)],
            self.sizes[mask],
            self.ranks[mask],
        )

    @staticmethod
    def joined(parts: list[_SuffixGroups]) -> _SuffixGroups:
        return _SuffixGroups(*map(np.concatenate, zip(*parts)))


def _multikey_quicksort(
    keys: np.ndarray, groups: _SuffixGroups, shallow_depth: int
) -> _SuffixGroups:
    """Sort each group by three-way partitioning on a pivot key. Only the equal partition advances to the next key."""
    depths = np.zeros(len(groups.sizes), np.int64)
    finished = []
    rng = np.random.default_rng(0)
    while True:
        is_active = (groups.sizes > 1) & (depths < shallow_depth)
        finished.append(groups.where(~is_active & (groups.sizes > 0)))
        if not is_active.any():
            return _SuffixGroups.joined(finished)
        (suffixes, sizes, ranks), depths = groups.where(is_active), depths[is_active]
        starts = sizes_to_offsets(sizes)[:-1]
        key = keys.take(suffixes + np.repeat(depths, sizes))
        pivot = np.repeat(key[starts + (sizes * rng.random()).astype(np.int64)], sizes)
        is_less, is_greater = key < pivot, key > pivot
        num_less = np.add.reduceat(is_less, starts)
        num_greater = np.add.reduceat(is_greater, starts)
        partitions = [
            _SuffixGroups(suffixes.compress(is_less), num_less, ranks),
            _SuffixGroups(
                suffixes.compress(is_less == is_greater),
                sizes - num_less - num_greater,
                ranks + num_less,
            ),
            _SuffixGroups(
                suffixes.compress(is_greater), num_greater, ranks + sizes - num_greater
            ),
        ]
        groups = _SuffixGroups.joined(partitions)
        depths = np.concatenate([depths, depths + _KEY_BYTES, depths])


def _find_branch_depths(
    keys: np.ndarray, nodes: _SuffixGroups, shallow_depth: int, depth: int
) -> np.ndarray:
    """Return the first depth at which each node's suffixes differ, or ``depth`` if there is none."""
    starts = sizes_to_offsets(nodes.sizes)[:-1]
    branch_depths = np.full(len(nodes.sizes), depth)
    for offset in range(shallow_depth, depth, _KEY_BYTES):
        key = keys.take(nodes.suffixes + offset)
        diff_bits = np.bitwise_or.reduceat(
            key ^ np.repeat(key[starts], nodes.sizes), starts
        )
        first_mismatch = (
            offset + _KEY_BYTES - np.searchsorted(_BYTE_VALUES, diff_bits, "right")
        )
        branch_depths = np.where(
            diff_bits > 0, np.minimum(branch_depths, first_mismatch), branch_depths
        )
    return branch_depths


def _build_blind_tries(
    data: np.ndarray,
    keys: np.ndarray,
    nodes: _SuffixGroups,
    shallow_depth: int,
    depth: int,
) -> _SuffixGroups:
    """Build a trie per group, level by level, and return the leaves. A leaf's suffixes are equal up to ``depth``."""
    leaves = []
    while True:
        leaves.append(nodes.where(nodes.sizes == 1))
        nodes = nodes.where(nodes.sizes > 1)
        if not len(nodes.sizes):
            return _SuffixGroups.joined(leaves)
        branch_depths = _find_branch_depths(keys, nodes, shallow_depth, depth)
        leaves.append(nodes.where(branch_depths == depth))
        (suffixes, sizes, ranks), branch_depths = (
            nodes.where(branch_depths < depth),
            branch_depths[branch_depths < depth],
        )
        parents = np.repeat(np.arange(len(sizes)), sizes)
        edge_keys = parents * 256 + data[suffixes + branch_depths[parents]]
        edge_order = np.argsort(edge_keys, kind="stable")
        starts, child_sizes = find_runs(edge_keys[edge_order])
        nodes = _SuffixGroups(
            suffixes[edge_order],
            child_sizes,
            (ranks - sizes_to_offsets(sizes)[:-1])[parents[starts]] + starts,
        )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, shallow_depth: int = 16
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Return the suffix array and the start index of each run of equal prefixes. ``depth`` must be at least 2, and
    every suffix must be at least ``depth`` bytes long.
    """
    keys = pack_prefix_keys(data).astype(np.uint64)
    shallow_depth = min(shallow_depth, depth) // _KEY_BYTES * _KEY_BYTES
    bucket_keys = (keys.take(starts) >> 48).astype(np.uint16)
    bucket_order = np.argsort(bucket_keys, kind="stable")
    ranks, sizes = find_runs(bucket_keys[bucket_order])
    tied_groups = _multikey_quicksort(
        keys, _SuffixGroups(starts[bucket_order], sizes, ranks), shallow_depth
    )
    leaves = _build_blind_tries(data, keys, tied_groups, shallow_depth, depth)
    suffix_array = np.empty_like(starts)
    suffix_array[concat_ranges(leaves.ranks, leaves.sizes)] = leaves.suffixes
    return suffix_array, np.sort(leaves.ranks)
