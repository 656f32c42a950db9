"""Prefix and bitmap filters for a Jaccard similarity join between two blocks of sets."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from arealis.kernels.arrays import (
    iter_range_pairs,
    expand_run_lengths,
    flatten_list_array,
)

MAX_TOKENS = 8_000_000

_SIGNATURE_BITS_PER_ITEM = 4
_WORDS_PER_CHUNK = 1 << 16


class RankedSets(NamedTuple):
    """Non-empty sets in one flat array, each stored as its items' ranks in ascending order (rarest first)."""

    ranks: np.ndarray
    sizes: np.ndarray

    @classmethod
    def read(cls, column: pa.Array) -> RankedSets:
        """Decode a list column of delta-encoded ranks."""
        deltas, sizes = flatten_list_array(column)
        prefix_sums = np.concatenate(
            [[0], np.cumsum(deltas.to_numpy(), dtype=np.int64)]
        )
        return cls(
            prefix_sums[1:] - np.repeat(prefix_sums[np.cumsum(sizes) - sizes], sizes),
            sizes,
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def overlaps(
    larger: RankedSets, smaller: RankedSets, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct candidate pairs as indexes into ``larger``, indexes into ``smaller`` and intersection sizes.

    The result includes every pair that meets ``threshold`` and whose second set is no larger than its first, but may
    also contain false positives.
    """
    if not len(larger.sizes) or not len(smaller.sizes):
        return (np.empty(0, np.int64),) * 3
    max_rank = max(larger.ranks.max(), smaller.ranks.max())
    n_words = min(_SIGNATURE_BITS_PER_ITEM * larger.sizes.max(), max_rank) // 64 + 1
    left_bitmaps = _build_bitmap_signatures(larger, n_words)
    right_bitmaps = _build_bitmap_signatures(smaller, n_words)
    candidates = [np.empty((2, 0), np.int64)]
    step = _WORDS_PER_CHUNK // n_words + 1
    for chunk in iter_candidate_pairs(larger, smaller, threshold):
        for start in range(0, len(chunk[0]), step):
            left, right = (side[start : start + step] for side in chunk)
            left_size = larger.sizes[left]
            right_size = smaller.sizes[right]
            hamming_distance = np.bitwise_count(
                left_bitmaps[left] ^ right_bitmaps[right]
            ).sum(axis=1, dtype=np.int64)
            max_overlap = (left_size + right_size - hamming_distance) // 2
            passes = (right_size <= left_size) & (
                max_overlap >= threshold * (left_size + right_size - max_overlap)
            )
            candidates.append(
                np.stack([left[passes] << 32 | right[passes], max_overlap[passes]])
            )
    pairs, max_overlap = np.concatenate(candidates, axis=1)
    pairs, first = np.unique(pairs, return_index=True)
    left, right = np.divmod(pairs, 1 << 32)
    # When every item maps to a distinct bit, the upper bound is the exact overlap.
    return (
        left,
        right,
        (
            max_overlap[first]
            if max_rank < 64 * n_words
            else _count_shared_items(larger, smaller, left, right)
        ),
    )


def iter_candidate_pairs(
    larger: RankedSets, smaller: RankedSets, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs, with one pair for each prefix token that two sets share.

    Sets that cover much of the item universe share many tokens. Falls back to a cross join when token matches
    outnumber the pairs of sets, or when there are too many tokens to hold in memory.
    """
    n_groups = int(smaller.sizes.min() * threshold / 2)
    overlap_ratio = threshold / (1 + threshold)
    min_other_sizes = smaller.sizes.min(), np.maximum(smaller.sizes, larger.sizes.min())
    prefixes = [
        _build_prefix_tokens(
            sets,
            np.maximum(
                threshold * sets.sizes, overlap_ratio * (sets.sizes + other_size)
            ),
            n_groups,
        )
        for sets, other_size in zip((larger, smaller), min_other_sizes)
    ]
    if all(prefixes):
        (left, left_tokens), (right, right_tokens) = prefixes
        start = np.searchsorted(right_tokens, left_tokens)
        stop = np.searchsorted(right_tokens, left_tokens, "right")
        if (stop - start).sum() <= len(larger.sizes) * len(smaller.sizes):
            return ((left[i], right[j]) for i, j in iter_range_pairs(start, stop))
    return iter_range_pairs(
        np.zeros_like(larger.sizes), np.full_like(larger.sizes, len(smaller.sizes))
    )


def _build_prefix_tokens(
    sets: RankedSets, min_overlap: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return ``(set indexes, tokens)`` sorted by token, or None if there would be more than ``MAX_TOKENS`` pairs.

    A token is a pair of prefix (rarest) items from the same group, or a single prefix item if ``n_groups`` is 0.
    """
    set_idx, position = expand_run_lengths(sets.sizes)
    in_prefix = position <= (sets.sizes + n_groups - min_overlap)[set_idx]
    set_idx, tokens = set_idx[in_prefix], sets.ranks[in_prefix]
    if n_groups:
        group, ranks = np.divmod(
            np.sort((set_idx * n_groups + tokens % n_groups) << 32 | tokens), 1 << 32
        )
        start = np.arange(len(group)) + 1
        stop = np.searchsorted(group, group, "right")
        if (stop - start).sum() > MAX_TOKENS:
            return None
        parts = [
            (set_idx[i], ranks[i] << 32 | ranks[j])
            for i, j in iter_range_pairs(start, stop)
        ]
        set_idx, tokens = map(np.concatenate, zip(*parts))
    order = np.argsort(tokens)
    return set_idx[order], tokens[order]


def _build_bitmap_signatures(sets: RankedSets, n_words: int) -> np.ndarray:
    """Build one XOR bitmap per set.

    Each item flips one bit, so the Hamming distance between two signatures is at most the size of the symmetric
    difference of their sets.
    """
    words = np.zeros(len(sets.sizes) * n_words, np.uint64)
    bits = np.uint64(1) << (sets.ranks & 63).astype(np.uint64)
    np.bitwise_xor.at(
        words, sets.owners() * n_words + (sets.ranks >> 6) % n_words, bits
    )
    return words.reshape(-1, n_words)


def _count_shared_items(
    larger: RankedSets, smaller: RankedSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    left_keys = larger.owners() << 32 | larger.ranks
    stop = np.cumsum(smaller.sizes)[right]
    counts = np.zeros(len(left), np.int64)
    for pair, item in iter_range_pairs(stop - smaller.sizes[right], stop):
        probe_keys = left[pair] << 32 | smaller.ranks[item]
        np.add.at(
            counts,
            pair[
                left_keys.take(np.searchsorted(left_keys, probe_keys), mode="clip")
                == probe_keys
            ],
            1,
        )
    return counts
