"""An n-gram trie whose levels are Elias-Fano sequences (Pibiri and Venturini 2017).

Each level stores its nodes in sorted order, with pointers to the first child of each parent node. A child's word id is
offset by the last value of the previous context, so that the whole level forms one monotonically increasing sequence.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

import numpy as np

from arealis.llm.kernels.arrays import sizes_to_bounds, run_bounds
from arealis.llm.kernels.elias_fano import EliasFano, BitPackedArray


def argsort_paths(paths: np.ndarray) -> np.ndarray:
    """Return the indices that sort rows of unsigned word ids, using a radix sort on 16-bit digits."""
    return np.lexsort(
        np.ascontiguousarray(np.ascontiguousarray(paths[:, ::-1]).view("<u2").T)
    )


def level_bounds(paths: np.ndarray) -> list[np.ndarray]:
    """Return the node boundaries within the sorted paths for each trie level."""
    return [run_bounds(*paths.T[: depth + 1]) for depth in range(paths.shape[1])]


class Trie:
    def __init__(self, sections: Sequence[np.ndarray]):
        self._levels = [
            (EliasFano(*level[:2]), EliasFano(*level[2:4]), BitPackedArray(level[4]))
            for level in batched(sections, 5)
        ]

    @staticmethod
    def encode(paths: np.ndarray, values: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Encode sorted paths as trie sections. ``values`` holds one integer per node for each level."""
        sections = []
        parent_bounds = np.array([0, len(paths)])
        for depth, node_bounds in enumerate(level_bounds(paths)):
            pointers = np.searchsorted(node_bounds, parent_bounds)
            words = paths[node_bounds[:-1], depth].astype(np.int64) + 1
            deltas = np.diff(words, prepend=0)
            first_children = pointers[pointers < len(words)]
            deltas[first_children] = words[first_children]
            sections += [
                *EliasFano.encode(pointers),
                *EliasFano.encode(sizes_to_bounds(deltas)),
                BitPackedArray.encode(values[depth]),
            ]
            parent_bounds = node_bounds
        return sections

    def longest_match(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the length of each path's longest prefix in the trie, and the value of the last matched node.

        Adjacent paths share the lookups for their common prefix, so sorted input is fastest.
        """
        depths = np.zeros(len(paths), np.int64)
        matched_values = np.zeros(len(paths), np.int64)
        active_idx = np.arange(len(paths))
        node = np.zeros(len(paths), np.int64)
        for depth, (pointers, words, values) in enumerate(self._levels):
            word = paths[:, depth][active_idx]
            lookup_bounds = run_bounds(node, word)
            parent = node[lookup_bounds[:-1]]
            word = word[lookup_bounds[:-1]].astype(np.int64)
            context_bounds = run_bounds(parent)
            context = parent[context_bounds[:-1]]
            n_lookups = np.diff(context_bounds)
            base = words.at(pointers.at(context))
            end = pointers.at(context + 1)
            index, is_exact = words.successor(np.repeat(base, n_lookups) + word + 1)
            is_match = is_exact & (index <= np.repeat(end, n_lookups))
            child = index[is_match] - 1
            n_paths = np.diff(lookup_bounds)
            active_idx = active_idx[np.repeat(is_match, n_paths)]
            node = np.repeat(child, n_paths[is_match])
            depths[active_idx], matched_values[active_idx] = depth + 1, np.repeat(
                values.at(child), n_paths[is_match]
            )
        return depths, matched_values
